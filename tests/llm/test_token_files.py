import random
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from rollcall.llm import queries
from rollcall.llm.arrays import to_binary_array
from rollcall.llm.rans import (
    LANES,
    TOKENS_PER_SPAN,
    EncodedBlock,
    RansCodec,
    normalize_frequencies,
)
from rollcall.llm.token_files import NonContiguousStreamError, TokenFiles
from rollcall.llm.token_ids import TextEncoder, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

EOS_TOKEN_ID = 2
TEXT_FRAGMENTS = [
    *"Word word WORD it's 'S ' s re ... ,. !? ; : 12 3.5 é É ß İ ΑΣ J 中文 😀 < | > _".split(),
    *"\u030c\u0301\u0338\xa0\u2003\x1c\x85\x00\u037e",
    *[
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        " ",
        " ",
        " ",
        "\n",
        "\x0b",
        ".",
        ",",
    ],
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("word_bpe_49k.json")


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_skewed_ids(length, seed=0):
    return np.minimum(np.random.default_rng(seed).zipf(1.3, length), 70_000).astype(
        np.uint32
    )


def reference_decode(block, frequencies):
    """Decode a block with textbook rANS, one token at a time from the first checkpoint."""
    cumulative = np.cumsum(frequencies)
    total = int(frequencies.sum())
    states = np.frombuffer(block.checkpoints, "<i8")[1 : 1 + LANES].tolist()
    words = iter(np.frombuffer(block.words, "<u4").tolist())
    for position in range(block.n_tokens):
        quotient, slot = divmod(states[position % LANES], total)
        token = int(np.searchsorted(cumulative, slot, "right"))
        state = int(frequencies[token]) * (quotient + 1) + slot - int(cumulative[token])
        states[position % LANES] = (
            state if state >= 2**31 else state << 32 | next(words)
        )
        yield token
    assert states == [2**31] * LANES and next(words, None) is None


def test_blocks_round_trip_and_compress_close_to_entropy():
    lengths = [
        0,
        1,
        LANES - 1,
        LANES,
        TOKENS_PER_SPAN - 1,
        TOKENS_PER_SPAN,
        TOKENS_PER_SPAN + 1,
        12 * TOKENS_PER_SPAN + 5,
    ]
    blocks = [generate_skewed_ids(length, length) for length in lengths]
    counts = np.bincount(np.concatenate(blocks))
    frequencies = normalize_frequencies(counts)
    codec = RansCodec(frequencies)
    encoded = codec.encode(blocks)
    assert [ids.tolist() for ids in codec.decode(encoded)] == [
        ids.tolist() for ids in blocks
    ]
    assert list(reference_decode(encoded[-2], frequencies)) == blocks[-2].tolist()
    assert codec.encode(blocks[-2:-1]) == encoded[-2:-1]

    nonzero_counts = counts[counts > 0]
    entropy = -(nonzero_counts * np.log2(nonzero_counts / nonzero_counts.sum())).sum()
    assert (
        8 * sum(len(block.words) + len(block.checkpoints) for block in encoded)
        < 1.05 * entropy
    )


def test_decoding_can_start_at_any_checkpoint():
    ids = generate_skewed_ids(3 * TOKENS_PER_SPAN)
    codec = RansCodec(normalize_frequencies(np.bincount(ids)))
    (block,) = codec.encode([ids])
    checkpoint_size = len(block.checkpoints) // 3
    (middle_span,) = codec.decode(
        [
            EncodedBlock(
                TOKENS_PER_SPAN,
                block.checkpoints[checkpoint_size : 2 * checkpoint_size],
                block.words,
            )
        ]
    )
    assert middle_span.tolist() == ids[TOKENS_PER_SPAN : 2 * TOKENS_PER_SPAN].tolist()


def test_single_symbol_codec_emits_no_words_and_rejects_unknown_ids():
    codec = RansCodec(normalize_frequencies(np.array([0, 0, 9])))
    (block,) = codec.encode([np.full(1_000, 2)])
    assert block.words == b"" and codec.decode([block])[0].tolist() == [2] * 1_000
    for unknown_id in (1, 3):
        with pytest.raises(ValueError, match="no frequency"):
            codec.encode([np.array([2, unknown_id])])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(spark, name):
    rng = random.Random(0)
    tokenizer = load_tokenizer(name)
    encoder = TextEncoder(spark, tokenizer)
    assert encoder.by_words == name.startswith("word")
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 8))) for _ in range(6_000)
    ]
    for texts in (EDGE_CASE_TEXTS, [""], random_texts[:3_000], random_texts):
        ids, offsets = encoder.encode(to_binary_array(pa.array(texts)))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_encoder_matches_reference_tokenizer_on_unicode_and_trailing_punctuation(
    spark, tokenizer
):
    characters = [*map(chr, range(0x600)), *"\u1100\u1161\u212a\u1e9e"]
    texts = [f"{c} {c}{c} A{c} {c}b{c}, it's{c}" for c in characters]
    texts += [
        f"Süß{a}{b} да{a}" for a in string.punctuation for b in string.punctuation
    ]
    ids, offsets = TextEncoder(spark, tokenizer).encode(
        to_binary_array(pa.array(texts))
    )
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.fixture(scope="module")
def texts():
    corpus = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 150_000),
        *(generate_prose(n, n % 40, "bb") for n in range(300)),
    ]
    rows = [(7 * n - 500, text) for n, text in enumerate(corpus)]
    return [*rows, (None, "no id"), (-500, "same id"), *[rows[20]] * 100]


@pytest.fixture(scope="module")
def files(skewed_spark, texts, tokenizer, tmp_path_factory):
    files = TokenFiles(skewed_spark, str(tmp_path_factory.mktemp("tokens") / "set [1]"))
    documents_df = with_conflicting_columns(
        make_documents_df(skewed_spark, texts), ["part", "start", "ids", "a.b"]
    )
    files.write(documents_df, tokenizer, EOS_TOKEN_ID, block_tokens=500)
    return files


def test_documents_round_trip_in_order_without_gaps(files, texts, tokenizer):
    rows = sorted(files.read().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, (*reference_token_ids(tokenizer, text), EOS_TOKEN_ID))
        for doc_id, text in texts
    ]
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in rows) == to_multiset(
        expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(n for n, _ in texts if n is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) for row in rows[:-1]]),
    ]
    assert all(row.n_tokens == len(row.ids) for row in rows)

    blocks_table = pq.read_table(f"{files.path}/blocks")
    assert len(blocks_table["part"].unique()) > 1
    assert blocks_table["start"].to_pylist() == [
        0,
        *blocks_table["end"].to_pylist()[:-1],
    ]


def test_range_read_uses_predicate_pushdown_without_shuffle(files):
    rows = sorted(files.read().collect(), key=lambda row: row.start)
    range_df = files.read(rows[150].start + 1, rows[160].start + 1, packed=True)
    assert "LessThan(start," in get_physical_plan(
        range_df
    ) and "Exchange" not in get_physical_plan(range_df)
    actual = [
        (row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in range_df.collect()
    ]
    assert sorted(actual) == [(row.start, row.ids) for row in rows[150:161]]


def test_finds_documents_by_id(files, texts, tokenizer, monkeypatch):
    monkeypatch.setattr("rollcall.sources.keyed.SMALL_TABLE_BYTES", 0)
    existing_ids = {-500, texts[20][0], texts[200][0]}
    lookup_df = make_documents_df(
        files.spark, [(doc_id, None) for doc_id in (*existing_ids, -500, 10**12, None)]
    )
    actual = files.find(lookup_df).collect()
    expected = [
        (n, (*reference_token_ids(tokenizer, text), EOS_TOKEN_ID))
        for n, text in texts
        if n in existing_ids
    ]
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in actual) == to_multiset(
        expected
    )


def test_rejects_overwrite_and_detects_bit_flip(spark, tokenizer, tmp_path):
    files = TokenFiles(spark, str(tmp_path / "set"))
    documents_df = make_documents_df(spark, [(1, generate_prose(1, 500))])
    files.write(documents_df, tokenizer, EOS_TOKEN_ID)
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(documents_df, tokenizer, EOS_TOKEN_ID)

    # Simulate corruption by flipping one bit of the encoded data.
    (path,) = Path(files.path).glob("blocks/*/*.parquet")
    content = bytearray(path.read_bytes())
    content[content.index(pq.read_table(path)["words"][0].as_py()) + 40] ^= 1
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(PythonException, match="token 0 fails its checksum"):
        files.read().collect()


def test_empty_input_round_trips(spark, tokenizer):
    files = TokenFiles(spark)
    files.write(make_documents_df(spark, []), tokenizer, EOS_TOKEN_ID)
    assert files.read().collect() == []


def test_index_matches_reference_on_sample_data(spark, sample_data, tokenizer):
    data_dir = sample_data / "sf0.001"
    start = 0
    expected = []
    for row in (
        pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*reference_token_ids(tokenizer, row["text"]), EOS_TOKEN_ID], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    index_df = queries.token_file_index(spark, str(data_dir))
    assert index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert to_multiset(index_df) == to_multiset(expected)


@pytest.fixture(scope="module")
def sound_files(spark, tokenizer):
    files = TokenFiles(spark)
    files.write(
        make_documents_df(spark, [(n, generate_prose(n, 400)) for n in range(6)]),
        tokenizer,
        EOS_TOKEN_ID,
        1,
    )
    return files


def copy_with_modified_blocks(files, target_dir, transform):
    """Copy the files, applying ``transform`` to the blocks. Return the copy and original blocks."""
    source_dir = Path(files.path.removeprefix("file:"))
    blocks_table = pq.read_table(source_dir / "blocks", partitioning=None).sort_by(
        "start"
    )
    modified_table = pa.Table.from_pylist(
        transform(blocks_table.to_pylist()), blocks_table.schema
    )
    tables = {
        "blocks/part=0": modified_table,
        "frequencies": pq.read_table(source_dir / "frequencies"),
    }
    for subdir, table in tables.items():
        (target_dir / subdir).mkdir(parents=True)
        pq.write_table(table, target_dir / subdir / "copy.parquet")
    return TokenFiles(files.spark, str(target_dir)), blocks_table.to_pylist()


@pytest.mark.parametrize(("place", "copies"), [(0, 0), (2, 0), (5, 0), (0, 2), (5, 2)])
def test_missing_or_duplicate_block_fails_only_overlapping_reads(
    sound_files, tmp_path, place, copies
):
    def drop_or_duplicate_block(blocks):
        return [*blocks[:place], *[blocks[place]] * copies, *blocks[place + 1 :]]

    files, blocks = copy_with_modified_blocks(
        sound_files, tmp_path, drop_or_duplicate_block
    )
    with pytest.raises(
        NonContiguousStreamError, match=f"at token {blocks[place]['start']}$"
    ):
        files.read()
    unaffected_df = files.read(blocks[3]["start"] + 1, blocks[4]["end"])
    assert to_multiset(unaffected_df.select("doc_id")) == to_multiset([(3,), (4,)])


def test_reports_all_corrupt_blocks(sound_files, tmp_path):
    # Simulate several kinds of corruption.
    def corrupt_blocks(blocks):
        blocks[0]["words"] = blocks[0]["words"][:-7]
        blocks[2]["checkpoints"] = b"\xff" * len(blocks[2]["checkpoints"])
        blocks[3]["checkpoints"] = blocks[3]["checkpoints"][:-11]
        blocks[5]["checksum"] += 1
        return blocks

    files, blocks = copy_with_modified_blocks(sound_files, tmp_path, corrupt_blocks)
    expected = [(blocks[n]["start"], blocks[n]["end"], [n]) for n in (0, 2, 3, 5)]
    assert sorted(map(tuple, files.damaged_blocks().collect())) == expected
    assert sound_files.damaged_blocks().isEmpty()

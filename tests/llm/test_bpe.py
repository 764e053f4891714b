import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollcall.llm import bpe, queries
from rollcall.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, vocabulary, library):
    rng = random.Random(0)
    parts = [
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "　",
        "a",
        "the",
        "ll",
        "A",
        "1",
        ".",
    ]
    parts += ["'s", "'", "<|endoftext|>", "<|", "|>", "é", "中", "😀", "࢏", "=" * 70]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 10))) for _ in range(3_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab" * 20_000,
        *(generate_prose(0, 300, lang) for lang in ("aa", "bb", "cc")),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    documents = with_conflicting_columns(make_documents_df(spark, rows), ["ids"])
    result = bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect()
    normalized_rows = [(n, text or "") for n, text in rows]
    expected = [
        (n, library.encode(t, add_special_tokens=False).ids, t)
        for n, t in normalized_rows
    ]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_round_trip_digests_match_reference_tokenizer(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, None, "", "a", generate_prose(0, 300, "aa")]
    decoded = bpe.round_trip(
        make_documents_df(spark, list(enumerate(texts))), vocabulary
    )
    result = sorted(
        decoded.select("doc_id", *queries.compute_token_digests(decoded)).collect()
    )
    for row, text in zip(result, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("memory", [0, 2**20])
def test_word_cache_does_not_change_token_ids(vocabulary, library, monkeypatch, memory):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", memory)
    encoder = bpe.TextEncoder(vocabulary)
    for text in ["one two, three", "", "three two, four é", "one two, three", "é two"]:
        ((_, ids),) = encoder.encode(pa.array([text.encode()], pa.large_binary()))
        assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]


def test_decoding_malformed_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, library
):
    sequences = [
        library.encode("😀 中").ids[:-1],
        [50_256, 99_999, 64],
        [],
        [127, 127, 102],
    ]
    rows = [*enumerate(sequences), (8, None), (9, [None, -1, 64])]
    decoded = bpe.decode(
        create_small_dataframe(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [row.text for row in sorted(decoded.collect())] == [*expected, "", "a"]


def test_shared_prefix_is_encoded_once(vocabulary, monkeypatch):
    encoder = bpe.WordEncoder(vocabulary)
    suffixes = []
    original_extend = encoder._extend
    monkeypatch.setattr(
        encoder,
        "_extend",
        lambda *args: suffixes.append(args[2]) or original_extend(*args),
    )
    encoder.encode([b" international", b" internationally", b" internet", b" intern"])
    assert sorted(suffixes) == [b"", b" intern", b"ational", b"et", b"ly"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary.load("word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )

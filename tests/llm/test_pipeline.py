"""End-to-end tests for the corpus queries and pipeline. All secrets are fake."""

import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from rollcall.llm import bpe, queries
from rollcall.session import materialize, create_small_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_words,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_matches_sql, run_checks_in_background

SECRET = "0123456789abcdef" * 2
COLUMNS = {
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "quality_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "secret_findings": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint,"
    " base_sha256 string, spans string",
    "token_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint,"
    " kept_sha256 string",
    "shard_layout": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int,"
    " slot bigint, grown_shard int",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "near_duplicates": "doc_id bigint, n_shingles bigint, component_id bigint",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    base_texts = [
        generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 100)
        for n in range(200)
    ]
    text_with_secret = f'{generate_prose(300)} token = "{SECRET}" {generate_prose(301)}'
    return [
        *base_texts,
        base_texts[1],
        replace_words(base_texts[2], [50], "changed"),
        text_with_secret,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    sources = ["a", "b", None]
    documents = [
        (n, text, "aa" if n % 9 else None, sources[n % 3], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 != 0)) for n in range(150)] + [(150, None)]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), documents, labels)


@pytest.fixture(scope="module")
def reports(spark, folder, request):
    def run_query(job):
        result = getattr(queries, job)(spark, folder)
        rows = {row.doc_id: row for row in result.collect()}
        return ", ".join(map(" ".join, result.dtypes)), rows

    yield from run_checks_in_background(spark, run_query, request)


@pytest.mark.parametrize("job", COLUMNS)
def test_every_document_is_reported(reports, texts, job):
    schema, rows = reports[job].result()
    assert schema.startswith(COLUMNS[job])
    assert sorted(rows) == list(range(len(texts)))
    if job == "quality_scores":
        assert all(
            r.held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
            for n, r in rows.items()
        )
    elif job == "secret_findings":
        start = texts[202].index(SECRET)
        spans = f"assign:{start}:{start + 32},hex:{start}:{start + 32}"
        assert tuple(rows[202])[1:] == (1, 0, 1, sha256(spans), spans)
        assert tuple(rows[203])[1:] == (0, 0, 0, sha256(""), "")
    elif job == "token_round_trip":
        assert all(
            row.decoded_sha256 == sha256(texts[n] or "") for n, row in rows.items()
        )
        assert (rows[206].n_tokens, rows[206].ids_sha256) == (1, sha256("505"))
    elif job == "repeated_passages":
        assert tuple(rows[200])[2:] == (len(texts[200]), 1, sha256(""))
    elif job == "source_mix":
        total = sum(row.size for row in rows.values())
        assert sum(rows[n].target for n in range(3)) == pytest.approx(1.5 * total)


def test_nearest_embeddings_match_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result = queries.nearest_embeddings(spark, str(data_dir))
    assert_matches_sql(result, data_dir, queries.NEAREST_EMBEDDINGS_SQL)


def test_chained_stages_produce_expected_outputs(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = with_conflicting_columns(
        docs.union(docs.where("doc_id = 5")), ["score", "size", "copies", "ids"]
    )
    schema, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, folder))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    high_quality_ids = {n for n in range(200) if n % 4}
    assert id_counts["quality_classifier"].keys() & range(203) == high_quality_ids | {
        200,
        201,
        202,
    }
    assert id_counts["near_duplicates"].keys() & range(203) == high_quality_ids | {202}
    assert (
        id_counts["secret_scan"] == id_counts["near_duplicates"]
        and id_counts["secret_scan"][5] == 1
    )
    (redacted,) = (row for row in outputs["secret_scan"] if row.doc_id == 202)
    assert redacted.text == texts[202].replace(
        SECRET, "[SECRET]"
    ) and redacted.n_chars == len(redacted.text)
    assert (
        max(id_counts["source_mix"].values()) == 2
        and id_counts["bpe_encoding"] == id_counts["source_mix"]
    )
    tokens = bpe.Vocabulary.load().tokens
    mixed_texts = {r.doc_id: r.text for r in outputs["source_mix"]}
    for row in outputs["bpe_encoding"]:
        assert (
            b"".join(tokens[token_id] for token_id in row.ids).decode()
            == mixed_texts[row.doc_id]
        )


@pytest.fixture(scope="module")
def odd_rows():
    long_text = f"{generate_prose(7, 170_000)} {SECRET}"
    rows = [
        (
            n,
            generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 100),
            "aa",
            "a",
            1,
        )
        for n in range(40)
    ]
    rows += [
        (n, text, None, None, None)
        for n, text in enumerate([None, "", " \n", long_text], 300)
    ]
    return [*rows, rows[1], (None, generate_prose(400), None, "a", None)]


@pytest.fixture(scope="module")
def stages_alone(spark, folder, odd_rows, request):
    internal_columns = (
        "place _place blob_id _blob_id findings _findings COPIES _copies".split()
    )
    docs = with_conflicting_columns(
        create_small_dataframe(spark, odd_rows, DOCUMENTS_SCHEMA),
        ["meta.url", "ids", *internal_columns],
    )

    def run_stage(job):
        result = dict(corpus_pipeline.STAGES)[job](spark, docs, folder)
        rows = result.collect()
        if job != "bpe_encoding":
            assert result.dtypes == docs.dtypes
            assert {value for row in rows for value in row[5:]} == {"clash"}
        return rows

    yield from run_checks_in_background(spark, run_stage, request)


@pytest.mark.parametrize("job", dict(corpus_pipeline.STAGES))
def test_isolated_stage_handles_edge_case_rows_and_conflicting_columns(
    stages_alone, odd_rows, job
):
    rows = stages_alone[job].result()
    input_counts, output_counts = (
        Counter(row[0] for row in dataset) for dataset in (odd_rows, rows)
    )
    texts = {row[0]: row[1] for row in odd_rows}
    by_id = {row.doc_id: row for row in rows}
    if job == "quality_classifier":
        assert (
            output_counts[0],
            output_counts[1],
            output_counts[303],
            output_counts[None],
        ) == (0, 2, 1, 1)
        assert output_counts[300] == output_counts[301] == output_counts[302]
    elif job == "near_duplicates":
        assert output_counts == Counter(input_counts.keys() - {None})
    elif job == "secret_scan":
        redacted = texts[303].replace(SECRET, "[SECRET]")
        assert output_counts == input_counts and (
            by_id[303].text,
            by_id[303].n_chars,
        ) == (redacted, len(redacted))
        assert [(by_id[n].text, by_id[n].n_chars) for n in (300, 301)] == [
            (None, None),
            ("", 0),
        ]
    elif job == "source_mix":
        assert (
            not output_counts.keys() & {None, 300, 301, 302} and output_counts[303] >= 1
        )
        assert all(output_counts[n] <= 2 * input_counts[n] for n in input_counts)
    else:
        assert output_counts == input_counts and by_id[300].ids == by_id[301].ids == []
        assert all(
            row.decoded_sha256 == sha256(texts[row.doc_id] or "") for row in rows
        )


def test_pipeline_runs_on_empty_tables_and_leaves_one_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "rollcall.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
    assert len(list((tmp_path / "shared").iterdir())) == 1

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import udf

from rollcall.llm import queries
from rollcall.llm.source_divergence import audit_sources, compare_sources
from rollcall.llm.term_counts import TermCounts, letter_terms
from rollcall.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, measured, settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def reference_audit(rows, min_documents, top_terms=50):
    counts_by_group = defaultdict(Counter)
    docs_by_term = defaultdict(set)
    for doc_id, text, lang, source in rows:
        group = lang or "", source or ""
        terms = re.findall(
            r"[a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )
        counts_by_group[group].update(terms)
        for term in terms:
            docs_by_term[group[0], term].add((group, doc_id))

    frequent_terms = [
        key for key, docs in docs_by_term.items() if len(docs) >= min_documents
    ]

    def smoothed_distribution(lang, term_counts):
        vocabulary = [term for term_lang, term in frequent_terms if term_lang == lang]
        total = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocabulary
        }

    for (lang, source), term_counts in counts_by_group.items():
        counts_by_source = {
            other: counts
            for (other_lang, other), counts in counts_by_group.items()
            if other_lang == lang
        }
        p, q = smoothed_distribution(lang, term_counts), smoothed_distribution(
            lang, sum(counts_by_source.values(), Counter())
        )
        pairs = [
            (
                -sum(
                    abs(p[term] - share)
                    for term, share in smoothed_distribution(lang, counts).items()
                ),
                other,
            )
            for other, counts in counts_by_source.items()
            if other != source
        ]
        terms = [
            (q[term] - p[term], term)
            for term in p
            if term_counts[term] and p[term] > q[term]
        ]
        for section, items in (
            ("pair", sorted(pairs)),
            ("term", sorted(terms)[:top_terms]),
        ):
            for rank, (negated_score, item) in enumerate(items, 1):
                yield lang, source, section, item, -negated_score, rank


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)

    def add_noise(word):
        return rng.choice(["{}", "{}", "{},", "({})", "{0}-{0}", "7{}"]).format(
            word.title()
        )

    def generate_text(n):
        words = generate_prose(n, 12, "aa" if n % 3 else "bb").split()
        return " ".join(
            add_noise(word) if rng.random() < 0.5 else word for word in words
        )

    sources = ["hot", "hot", "hot", "é", "z", "", None]
    base_rows = [
        (n, generate_text(n), ["en", "de", None][n % 3], rng.choice(sources))
        for n in range(240)
    ]
    edge_case_rows = [
        (300 + n, text, "en", "odd") for n, text in enumerate(EDGE_CASE_TEXTS * 4)
    ]
    out_of_vocab_rows = [
        (400, "12 34", "en", "digits"),
        (401, "rare", "fi", "a"),
        (402, None, "fi", "b"),
    ]
    long_rows = [(500, "ka.lo" * 100_000, "en", "z"), (501, "mi " * 300_000, "en", "z")]
    null_id_rows = [(None, "nameless", "en", "z")] * 5
    return [
        *base_rows,
        *edge_case_rows,
        *out_of_vocab_rows,
        *long_rows,
        *null_id_rows,
        *base_rows[:3] * 4,
        (600, "x", "alone", "a"),
    ]


def test_audit_matches_reference(spark, rows):
    documents_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    documents_df = with_conflicting_columns(
        documents_df, ["group", "document", "count", "term", "size", "a.b"]
    )
    actual = to_multiset(audit_sources(documents_df, min_documents=4, top_terms=7))
    assert actual == to_multiset(reference_audit(rows, 4, 7))
    assert ("fi", "a", "pair", "b", 0, 1) in actual


def test_small_block_batch_and_tile_sizes_do_not_affect_results(skewed_spark, rows):
    documents_df = create_small_dataframe(
        skewed_spark, rows, DOCUMENTS_SCHEMA
    ).repartition(3)
    with settings(skewed_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        term_counts = TermCounts.of(
            documents_df.where("doc_id < 500"), 4, block_bytes=1_000
        )
        actual = to_multiset(compare_sources(term_counts, 5, 50, tile_cells=40))
    assert actual == to_multiset(
        reference_audit([row for row in rows if row[0] in range(500)], 4)
    )


def test_document_frequency_counts_each_document_once(spark):
    texts = ["cat Cat cat, dog", "cat. (cat) Dog", "dog!"]
    documents_df = create_small_dataframe(
        spark, [(n, t, "en", "a") for n, t in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    assert to_multiset(
        TermCounts.of(documents_df, 3).counts.select("term", "count")
    ) == to_multiset([("dog", 3)])


def test_each_distinct_chunk_is_tokenized_once(spark, rows):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(chunk):
        call_count.add(1)
        return chunk

    documents_df = create_small_dataframe(
        spark, rows[:240], DOCUMENTS_SCHEMA
    ).repartition(3)
    TermCounts.of(
        documents_df,
        4,
        lambda chunk: letter_terms(count_calls(chunk)),
        block_bytes=2_000,
    )
    assert call_count.value == len(
        {chunk for row in rows[:240] for chunk in row[1].split()}
    )


def test_scaled_probabilities_do_not_overflow_int64(spark):
    group_id, large_count = 2**32 + 1, 3 * 10**13
    groups = [("en", "a", group_id), ("en", "b", group_id + 1)]
    counts = [(group_id, "x", large_count, large_count), (group_id + 1, "y", 7, 7)]
    term_counts = TermCounts(
        create_small_dataframe(spark, groups, "lang string, source string, group long"),
        create_small_dataframe(
            spark, counts, "group long, term string, count long, language_count long"
        ),
    )
    distance = (
        10**9 * (large_count + 5) // (large_count + 10)
        - 10**9 * 5 // 17
        + 10**9 * 12 // 17
    )
    assert ("en", "a", "pair", "b", distance, 1) in to_multiset(
        compare_sources(term_counts, 5, 50)
    )


def test_many_sparse_sources_do_not_shuffle_dense_matrix(skewed_spark):
    num_sources, rng = 150, random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(3 * num_sources)]
    rows = [
        (n, " ".join(rng.sample(words, 3)), "en", f"site{n}")
        for n in range(num_sources)
    ]
    term_counts = TermCounts.of(
        create_small_dataframe(skewed_spark, rows, DOCUMENTS_SCHEMA), 1
    )
    report_df = compare_sources(term_counts, 5, 50, tile_cells=500)
    with measured(skewed_spark) as metrics:
        assert to_multiset(report_df) == to_multiset(reference_audit(rows, 1))
    # Each pair is aggregated once, joined to both source names and ranked in both directions.
    assert metrics["shuffled"] < 4 * num_sources**2


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_sources(create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)).collect()
        == []
    )


def test_report_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result_df = queries.source_divergence(spark, str(data_dir))
    assert_matches_sql(result_df, data_dir, queries.SOURCE_DIVERGENCE_SQL)

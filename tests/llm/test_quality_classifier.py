import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from rollcall.llm.arrays import to_binary_array, hash_windows, mix64
from rollcall.llm.quality_classifier import QualityClassifier, SubwordFeatures
from rollcall.llm.sampling import sample_labelled_documents
from rollcall.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_labelled_rows(ids):
    return [
        (
            n,
            generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n),
            int(n % 4 != 0),
        )
        for n in ids
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = make_labelled_rows(range(300))
    labels = [(n, label) for n, _, label in rows] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return make_documents_df(
        spark, [row[:2] for row in rows] * 2
    ), create_small_dataframe(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(training):
    return QualityClassifier.fit(*training)


def test_classifies_unseen_documents(spark, classifier):
    rows = make_labelled_rows(range(1_000, 1_200))
    documents = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows]), ["score", "label"]
    )
    filtered = classifier.keep_good(documents)
    assert filtered.columns == documents.columns
    assert {row.doc_id for row in filtered.collect()} == {
        n for n, _, label in rows if label
    }


def test_model_is_independent_of_partitioning(training, classifier):
    documents, labels = training
    retrained = QualityClassifier.fit(documents.repartition(5), labels.repartition(2))
    assert np.array_equal(retrained.embeddings, classifier.embeddings)


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 5_000) + " " + generate_low_quality_text(0) * 400,
    ]
    scored = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", classifier.score(col("text"))
    )
    scores = dict(scored.collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == scores[2]
    assert scores[len(texts) - 1] < 0.5


def test_scoring_and_training_average_the_same_features():
    subwords = SubwordFeatures(
        to_binary_array(
            pa.array(
                [*EDGE_CASE_TEXTS, generate_prose(1), generate_low_quality_text(2)]
            )
        ),
        1_000,
    )
    embeddings = np.random.default_rng(0).normal(size=1_000)
    expected = [weights @ embeddings[indices] for indices, weights in subwords.bags()]
    assert subwords.averages(embeddings) == pytest.approx(expected, abs=1e-6)


def test_sample_respects_row_and_size_limits(training):
    assert sample_labelled_documents(*training, 20, 10**6, seed=0).count() == 20
    sizes = [
        len(row.text)
        for row in sample_labelled_documents(*training, 999, 9_000, seed=0).collect()
    ]
    assert 8_000 < sum(sizes) <= 9_000


def test_untrained_classifier_returns_neutral_score(spark):
    documents = make_documents_df(spark, [(1, "text")])
    untrained = QualityClassifier.fit(
        make_documents_df(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert not untrained.is_trained
    assert documents.select(untrained.score(col("text"))).first()[0] == 0.5


def test_scores_match_reference_implementation(spark, classifier):
    def get_embedding_index(*values):
        hashes = np.array(values, np.uint64)
        hashes = hashes if len(values) == 1 else hash_windows(hashes, len(values))
        return int(mix64(hashes)[0]) % (len(classifier.embeddings) - 2) + 2

    def reference_score(text):
        indices, prev_hash = [0], 0
        for word in (text or "").encode().split():
            word_hash, code_points = xxhash.xxh3_64_intdigest(word), [
                *map(ord, f" {word.decode()} ")
            ]
            indices += [
                get_embedding_index(word_hash),
                (
                    1
                    if word_hash == prev_hash
                    else get_embedding_index(prev_hash, word_hash)
                ),
            ]
            for n in (2, 3, 4):
                indices += (
                    get_embedding_index(*code_points[i : i + n])
                    for i in range(len(code_points) - n + 1)
                )
            prev_hash = word_hash
        exp_logits = np.exp(
            classifier.embeddings[indices].mean(axis=0, dtype=float) @ classifier.output
        )
        return exp_logits[1] / exp_logits.sum()

    texts = [
        *EDGE_CASE_TEXTS[:7],
        generate_prose(900),
        generate_low_quality_text(901),
        generate_low_quality_text(902),
        "ka ka",
    ]
    scored = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", classifier.score(col("text"))
    )
    expected = dict(enumerate(map(reference_score, texts)))
    assert dict(scored.collect()) == pytest.approx(expected, abs=1e-5)

"""Turn a raw corpus into token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output and the table directory. Its result is
written as Parquet to the cluster's shared storage and read back, so losing an executor retries a
task without recomputing earlier stages. Every stage except the last preserves the input columns,
including extra columns with arbitrary names. All stages process long texts without truncation
and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, length

from rollcall.llm import bpe, jaccard_join, mixing, queries
from rollcall.llm.secret_scan import SecretScanStore
from rollcall.session import intermediate_scope, materialize_and_clean_up
from rollcall.sources.store import Store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep rows scoring at least 0.7.

    Null and empty texts are scored normally, and duplicate rows are kept or dropped together. If
    no document has a label, the input is returned unchanged. Other columns pass through.
    """
    classifier = queries.fit_quality_classifier(spark, docs, sf_dir)
    return classifier.keep_good(docs) if classifier.is_trained else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Texts without words are not grouped and are kept. Duplicate rows are reduced to one, and rows
    with a null id are dropped. Other columns pass through.
    """
    return jaccard_join.deduplicate_by_group(
        docs, jaccard_join.find_near_duplicate_groups(docs)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets, keeping every row, including duplicates.

    ``n_chars`` is recomputed from the redacted text, and nulls are preserved. Other columns pass
    through.
    """
    redacted = SecretScanStore(spark).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights.

    A null source is treated as a separate source. Texts without words and rows with a null id are
    dropped. Duplicate rows are each sampled up to twice. Other columns pass through.
    """
    pool = mixing.DocumentPool.of(docs, array("source"))
    return mixing.repeat(
        docs, pool.select(queries.compute_mix_targets(pool), queries.MAX_EPOCHS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count and round-trip digests.

    Null and empty texts produce no tokens. A document repeated by the mixing stage gets one row
    per occurrence. Other columns are ignored.
    """
    decoded = bpe.round_trip(docs, bpe.Vocabulary.load())
    return decoded.select("doc_id", "ids", *queries.compute_token_digests(decoded))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table. Only the final result is kept on disk."""
    docs = Store(spark, sf_dir).read("documents")
    with intermediate_scope(spark):
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            run_stage = partial(stage, spark, docs, sf_dir)
            docs = materialize_and_clean_up(
                spark, run_stage, lasting=stage_number == len(STAGES)
            )
    return docs

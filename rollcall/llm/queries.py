"""Queries that run each corpus operator on a data directory with its production settings.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). Results are narrow reports; where an operator produces texts,
spans or token ids, the report gives their counts and digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    to_json,
    transform,
)

from rollcall.llm import (
    bpe,
    jaccard_join,
    mixing,
    secret_scan,
    sharding,
    substring_dedup,
    top_k,
)
from rollcall.llm.columns import holdout_fold, text_or_empty
from rollcall.llm.conversation_repair import (
    ConversationRepair,
    compute_transcript_digests,
)
from rollcall.llm.language_id import LanguageIdentifier
from rollcall.llm.quality_classifier import KEEP_THRESHOLD, QualityClassifier
from rollcall.llm.quality_rules import TEXT_COUNT_COLUMNS, DecisionList
from rollcall.llm.source_divergence import audit_sources
from rollcall.llm.token_files import TokenFiles
from rollcall.llm.token_ids import load_tokenizer
from rollcall.sources.store import Store

NUM_SHARDS = 8
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2
EOS_TOKEN_ID = 2

# Reference SQL for validating ``nearest_embeddings`` with DuckDB.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        CAST(list_dot_product(q.weights, c.weights) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

# Reference SQL for validating ``source_divergence``.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc_id, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM occurrences
    GROUP BY ALL HAVING count(DISTINCT (source, doc_id)) >= 30
), counted AS (
    SELECT lang, source, term, in_lang, coalesce(n, 0) AS in_source
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL)
        USING (lang, source, term)
), shares AS (
    SELECT *,
        1 + 1000000000 * (in_source + 5)::HUGEINT // sum(in_source + 5) OVER own AS p,
        1 + 1000000000 * (in_lang + 5)::HUGEINT // sum(in_lang + 5) OVER own AS q
    FROM counted WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE in_source > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read("documents")


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Store(spark, data_dir)
        .read("labels")
        .select("doc_id", col("quality").alias("label"))
    )


def _is_quality_holdout() -> Column:
    return holdout_fold(4) == 2


def fit_quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityClassifier:
    """Fit the quality classifier on three quarters of the labels, holding out the rest."""
    labels = _read_quality_labels(spark, data_dir).where(~_is_quality_holdout())
    return QualityClassifier.fit(documents, labels)


def compute_mix_targets(pool: mixing.DocumentPool) -> DataFrame:
    """Allocate 150% of all words to sources by cycling weights 5, 2, 1, capped at two epochs."""
    weight = lit(list(SOURCE_WEIGHTS))[col("place") % len(SOURCE_WEIGHTS)]
    weighted = mixing.with_source_index(pool.source_sizes).withColumn("weight", weight)
    return mixing.with_capped_target(weighted, MIX_SIZE_RATIO * pool.size, MAX_EPOCHS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, predicted label and holdout flag."""
    documents = _read_documents(spark, data_dir)
    score = fit_quality_classifier(spark, documents, data_dir).score(col("text"))
    held_out = _is_quality_holdout().alias("held_out")
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the rules, and any rejection reason."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    classified = DecisionList.fit(
        documents, _read_quality_labels(spark, data_dir)
    ).apply(documents)
    return classified.select(
        "doc_id", *TEXT_COUNT_COLUMNS[:5], "base_failed", "kept", "rejected_by"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the two thirds not held out."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", holdout_fold(3) == 1)
    predictions = LanguageIdentifier.fit(documents.where(~col("held_out"))).identify(
        documents
    )
    return predictions.drop("text", "lang")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's secrets. Pass an earlier run's ``ledger`` to scan incrementally."""
    scanned = secret_scan.SecretScanStore(spark, ledger).scan(
        _read_documents(spark, data_dir)
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def compute_token_digests(decoded: DataFrame) -> list[Column]:
    """Return columns for the token count and the digests of the token ids and decoded text."""
    # Serialise to JSON and strip the brackets: unlike array_join, this allocates no string per id.
    ids_json = to_json(decoded["ids"]).cast("binary")
    ids_csv = substring(ids_json, 2, length(ids_json) - 2)
    return [
        size(decoded["ids"]).cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(decoded["text"], 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the 50,000-token byte-level vocabulary."""
    vocabulary = bpe.Vocabulary.load(folder=tokenizer_dir)
    decoded = bpe.round_trip(_read_documents(spark, data_dir), vocabulary)
    return decoded.select("doc_id", *compute_token_digests(decoded))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    vectors = top_k.quantize(Store(spark, data_dir).read("embeddings"))
    return top_k.top_k(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report the removals per document."""
    return substring_dedup.deduplicate_substrings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    checksum = crc32(text_or_empty()).alias("text_crc32")
    return sharding.assign_shards(
        _read_documents(spark, data_dir), NUM_SHARDS, keep=[checksum]
    ).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
        "group_key",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count each document adds to the mix, with its source's size and target."""
    pool = mixing.DocumentPool.of(_read_documents(spark, data_dir), array("source"))
    targets = compute_mix_targets(pool)
    sources = targets.select(array("source").alias("pattern"), "source_size", "target")
    selected = pool.beside_rows(pool.select(targets, MAX_EPOCHS), sources, "inner")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return selected.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(_read_documents(spark, data_dir))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's distance to same-language sources and its 50 most distinctive terms."""
    return audit_sources(_read_documents(spark, data_dir))


def build_repair_report(turns: DataFrame, expected_ids: DataFrame) -> DataFrame:
    """Report the faults, minimum-cost edits and repaired digest of each conversation in ``turns``.

    A ``conv_id`` in ``expected_ids`` with no turns gets zero counts and the empty string's digest.
    """
    repair = ConversationRepair.of(turns)
    parts = [
        expected_ids.select("conv_id"),
        repair.report(),
        compute_transcript_digests(repair.turns()),
    ]
    unioned = reduce(lambda acc, df: acc.unionByName(df, True), parts)
    *count_columns, audit_column, digest_column = unioned.columns[1:]
    return unioned.groupBy("conv_id").agg(
        *(coalesce(F.max(name), lit(0)).alias(name) for name in count_columns),
        coalesce(F.max(audit_column), lit("")).alias(audit_column),
        coalesce(F.max(digest_column), sha2(lit(""), 256)).alias("repaired_sha256"),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as compressed token files, then read back each one's location and CRC-32."""
    files = TokenFiles(spark, target)
    tokenizer = load_tokenizer("word_bpe_49k.json", tokenizer_dir)
    files.write(_read_documents(spark, data_dir), tokenizer, EOS_TOKEN_ID)
    return files.read(packed=True).withColumn("ids_crc32", crc32("ids")).drop("ids")

"""Per-source term counts, computed from whitespace-delimited chunks.

Most chunks in a corpus are duplicates. Each block of texts therefore only counts chunks per
document and shuffles the counts to buckets by chunk hash. Each globally distinct chunk becomes one
row and is tokenised once. Its terms are joined back to its counts, and Spark aggregates their
occurrences and distinct documents.

Once a chunk meets the document frequency threshold in a language (is *settled*), so do its terms,
regardless of which other chunks contain them. Its counts are then summed per source and its
document ids are dropped. This keeps the threshold exact, while even the most frequent chunk needs
only one count per source.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count_distinct,
    dense_rank,
    explode,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    shiftleft,
    shiftright,
    translate,
    xxhash64,
)

from rollcall.llm.arrays import (
    to_binary_array,
    distinct,
    flatten_bytes,
    to_list_array,
    find_run_offsets,
    iter_row_slices,
)
from rollcall.llm.columns import text_or_empty
from rollcall.llm.parcels import (
    choose_bucket_count,
    repartition_by_bucket,
    pack_by_bucket,
    apply_batches_per_group,
    unpack_column,
    unpack_to_numpy,
)
from rollcall.operators.skew import salted_join
from rollcall.session import intermediate_scope, materialize

# A term is a run of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

_THRESHOLD_MET_SENTINEL = -(2**63)
_NULL_ID_SENTINEL = _THRESHOLD_MET_SENTINEL + 1
_SOURCE_BITS = 32
_LANGUAGE_CLASSES = 1024
_BLOCKS_PER_BUCKET = 2
_BYTES_PER_COUNT = 8
_COUNT_FIELDS = "group array<long>, document array<long>, count array<long>"
_PACKED_COUNTS_SCHEMA = (
    f"bucket int, chunk array<binary>, length array<int>, {_COUNT_FIELDS}"
)


def letter_terms(chunk: Column) -> Column:
    """Extract all matches of ``TERM_PATTERN``, lowercasing ASCII letters only."""
    lowered = translate(chunk, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(TERM_PATTERN), 0)


def get_group_language_id() -> Column:
    """Extract the language id from the upper 32 bits of the ``group`` id."""
    return shiftright("group", _SOURCE_BITS)


@dataclass(frozen=True)
class TermCounts:
    """The ``group`` id of each ``lang`` and ``source`` pair, and the term counts of each group.

    ``counts`` has one row per retained ``term`` and ``group`` it occurs in, with its ``count`` in
    that group and its ``language_count`` across all groups of the language.
    """

    groups: DataFrame
    counts: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        min_documents: int,
        tokenise: Callable[[Column], Column] = letter_terms,
        block_bytes: int = 2**23,
    ) -> TermCounts:
        """Count the terms that occur in at least ``min_documents`` documents of their language.

        ``tokenise`` maps a chunk to an array of terms. A null ``text``, ``lang`` or ``source`` is
        treated as empty. Within a group, rows with the same ``doc_id`` (including null) form one
        document, and all their occurrences are counted. ``block_bytes`` controls batch and bucket
        sizes and does not affect the result.
        """
        texts = documents.select(
            *(coalesce(col(name), lit("")).alias(name) for name in ("lang", "source")),
            coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias(
                "document"
            ),
            text_or_empty().alias("text"),
        )
        groups = materialize(_assign_group_ids(texts), lasting=True)
        total_bytes = groups.agg(F.sum("size")).first()[0] or 0
        buckets = choose_bucket_count(
            texts, total_bytes, _BLOCKS_PER_BUCKET * block_bytes
        )
        emit_counts = partial(
            _emit_term_counts,
            min_documents=min_documents,
            buckets=buckets,
            size=block_bytes,
        )
        merge_counts = partial(
            _gather, min_documents=min_documents, size=block_bytes // _BYTES_PER_COUNT
        )

        with intermediate_scope(documents.sparkSession):
            joined = salted_join(texts, groups, ["lang", "source"], "inner")
            packed_counts = joined.select("group", "document", "text").mapInArrow(
                emit_counts, _PACKED_COUNTS_SCHEMA
            )
            packed_counts = repartition_by_bucket(packed_counts, buckets)
            chunks = apply_batches_per_group(
                packed_counts,
                ["bucket"],
                merge_counts,
                f"chunk binary, {_COUNT_FIELDS}",
            )
            terms = tokenise(col("chunk").cast("string"))
            tokenised = materialize(chunks.withColumn("terms", terms).drop("chunk"))
            counts = materialize(
                _filter_terms_by_document_frequency(tokenised, min_documents),
                lasting=True,
            )
        return cls(groups.drop("size"), counts)


def _assign_group_ids(texts: DataFrame) -> DataFrame:
    """Assign group ids, partitioning by language hash so no single task processes all groups."""
    sizes = texts.groupBy("lang", "source").agg(
        F.sum(octet_length("text")).alias("size")
    )
    bucketed = sizes.withColumn("class", pmod(xxhash64("lang"), lit(_LANGUAGE_CLASSES)))
    bucket_window = Window.partitionBy("class")
    rank = dense_rank().over(bucket_window.orderBy("lang")).cast("long")
    language_id = rank * _LANGUAGE_CLASSES + col("class")
    source_id = row_number().over(bucket_window.orderBy("lang", "source"))
    return bucketed.withColumn(
        "group", shiftleft(language_id, _SOURCE_BITS) + source_id
    ).drop("class")


def _filter_terms_by_document_frequency(
    chunks: DataFrame, min_documents: int
) -> DataFrame:
    """Aggregate chunk counts by term and keep terms that meet the document frequency threshold."""
    chunk_counts = chunks.select(
        "terms", inline(arrays_zip("group", "document", "count"))
    )
    group_counts = (
        chunk_counts.select(
            explode("terms").alias("term"), "group", "document", "count"
        )
        .groupBy("group", "term")
        .agg(
            F.sum("count").alias("count"),
            count_distinct("document").alias("documents"),
            bool_or(isnull("document")).alias("is_settled"),
        )
    )
    language_window = Window.partitionBy(get_group_language_id(), "term")
    meets_threshold = F.sum("documents").over(language_window) >= min_documents
    flagged = group_counts.select(
        *("group", "term", "count"),
        F.sum("count").over(language_window).alias("language_count"),
        (bool_or("is_settled").over(language_window) | meets_threshold).alias(
            "is_kept"
        ),
    )
    return flagged.where("is_kept").drop("is_kept")


class _ChunkCounts(NamedTuple):
    """Counts of distinct ``chunks``, sorted by chunk index, group and document."""

    chunks: pa.Array
    chunk: np.ndarray
    group: np.ndarray
    document: np.ndarray
    count: np.ndarray

    @classmethod
    def of_texts(cls, block: pa.RecordBatch) -> _ChunkCounts:
        block = block.sort_by([("group", "ascending"), ("document", "ascending")])
        chunk_lists = pc.ascii_split_whitespace(block["text"])
        chunks, chunk = distinct(chunk_lists.flatten())
        keys = (
            chunk.astype(np.int64) * len(block)
            + pc.list_parent_indices(chunk_lists).to_numpy()
        )
        keys, count = np.unique(keys, return_counts=True)
        chunk, row = np.divmod(keys, len(block))
        group, document = (
            block[name].to_numpy()[row] for name in ("group", "document")
        )
        return cls(chunks.cast(pa.binary()), chunk, group, document, count)

    @classmethod
    def of_parcels(cls, packed_tables: Sequence[pa.Table]) -> _ChunkCounts:
        table = pa.concat_tables(
            part.cast(packed_tables[-1].schema) for part in packed_tables
        )
        chunks, chunk = distinct(unpack_column(table, "chunk"))
        length, group, document, count = unpack_to_numpy(
            table, "length", *cls._fields[2:]
        )
        chunk = np.repeat(chunk, length)
        order = np.lexsort((document, group, chunk))
        return cls(chunks, chunk[order], group[order], document[order], count[order])

    def settled(self, min_documents: int) -> _ChunkCounts:
        """Sum counts per document, or per group where a chunk meets the threshold in a language."""
        totals = self._summed()
        offsets = find_run_offsets(totals.chunk, totals.group >> _SOURCE_BITS)
        already_met = np.logical_or.reduceat(
            totals.document == _THRESHOLD_MET_SENTINEL, offsets[:-1]
        )
        meets_threshold = np.repeat(
            already_met | (np.diff(offsets) >= min_documents), np.diff(offsets)
        )
        return totals._replace(
            document=np.where(meets_threshold, _THRESHOLD_MET_SENTINEL, totals.document)
        )._summed()

    def parcels(self, buckets: int) -> pa.Table:
        hashes = map(
            xxhash.xxh3_64_intdigest, self.chunks.to_numpy(zero_copy_only=False)
        )
        bucket = np.fromiter(hashes, np.uint64, len(self.chunks)) % np.uint64(buckets)
        packed = pack_by_bucket(
            bucket, chunk=self.chunks, length=np.bincount(self.chunk).astype(np.int32)
        )
        counts = pack_by_bucket(bucket[self.chunk], **self._counts())
        for name in self._counts():
            packed = packed.append_column(name, counts[name])
        return packed

    def by_chunk(self) -> pa.RecordBatch:
        """Return one row per chunk, with null document ids where the chunk meets the threshold."""
        masked = self._replace(
            document=pa.array(
                self.document, mask=self.document == _THRESHOLD_MET_SENTINEL
            )
        )
        offsets = find_run_offsets(self.chunk)
        counts = {
            name: to_list_array(values, offsets)
            for name, values in masked._counts().items()
        }
        return pa.record_batch({"chunk": self.chunks, **counts})

    def _counts(self) -> dict[str, np.ndarray]:
        return {"group": self.group, "document": self.document, "count": self.count}

    def _summed(self) -> _ChunkCounts:
        run_starts = find_run_offsets(self.chunk, self.group, self.document)[:-1]
        keys = self.chunk[run_starts], self.group[run_starts], self.document[run_starts]
        return _ChunkCounts(self.chunks, *keys, np.add.reduceat(self.count, run_starts))


def _emit_term_counts(
    batches: Iterator[pa.RecordBatch], min_documents: int, buckets: int, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_row_slices(
            flatten_bytes(to_binary_array(batch["text"]))[1], size
        ):
            counts = _ChunkCounts.of_texts(batch[rows]).settled(min_documents)
            yield from counts.parcels(buckets).to_batches()


def _gather(
    batches: Iterator[pa.RecordBatch], min_documents: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's counts whenever the buffer doubles, so frequent chunks do not accumulate."""
    buffer, n_buffered, limit = [], 0, size
    for batch in batches:
        if n_buffered > limit:
            merged = _ChunkCounts.of_parcels(buffer).settled(min_documents)
            buffer = [merged.parcels(1)]
            n_buffered = len(merged.count)
            limit = max(size, 2 * n_buffered)
        buffer.append(pa.table(batch))
        n_buffered += len(batch["count"].flatten())
    yield _ChunkCounts.of_parcels(buffer).settled(min_documents).by_chunk()

"""Exact substring deduplication across documents using suffix sorting.

A *window* is a byte string of the minimum match length. It is removed if it also occurs in a
document with a lower id. Identical windows are adjacent in a suffix array, but a corpus has too
many suffixes to sort on one machine, so they are partitioned by their window's *anchor* (its
minimizer): the minimum hash of its shorter substrings. Identical windows always share an anchor
and consecutive windows usually do, so each run of them is shuffled as one *segment* of text.

1. Shuffle anchors without text to find candidate segments, whose anchor is in multiple documents.
2. Extract the text covered by the candidates. No other text can contain a duplicate window.
3. Shuffle the extracted segments by anchor and sort the suffixes in each task (``suffix_sort``).
   In each run of identical windows, keep only those from the document with the lowest id.
4. Cogroup the duplicate spans with their documents and remove them.

Anchors only determine partitioning. Every removal is based on an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod

from rollcall.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    unflatten_bytes,
    distinct,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    mix64,
    iter_row_slices,
)
from rollcall.llm.columns import text_or_empty
from rollcall.llm.parcels import (
    choose_bucket_count,
    pack_by_bucket,
    apply_per_bucket,
    cogroup_by_bucket,
    unpack_column,
    unpack_to_numpy,
)
from rollcall.llm.suffix_sort import compute_suffix_ranks
from rollcall.session import intermediate_scope, materialize

_WORD_BYTES = 8
_MAX_ANCHOR_WORDS = 3
_BLOCK_BYTES = 2**16
_PACKED_BATCH_BYTES = 2**23
_SORT_BATCH_SIZE = 2**19
_MAX_HOT_ANCHORS = 100_000
_SAMPLED_BYTES_PER_BUCKET = 2**17

_POSITION_FIELDS = "doc_id array<long>, start array<int>"
_SPANS_SCHEMA = f"bucket int, {_POSITION_FIELDS}, windows array<int>"
_ANCHORS_SCHEMA = f"{_SPANS_SCHEMA}, anchor array<long>, is_shared array<boolean>"
_SEGMENTS_SCHEMA = f"{_SPANS_SCHEMA}, segment array<binary>, is_removed array<boolean>"
_PARTS_SCHEMA = "doc_id long, start int, text binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def deduplicate_substrings(
    documents: DataFrame, length: int = 50, *, bucket_bytes: int = 2**23
) -> DataFrame:
    """Remove substrings that already occur in a document with a lower id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept``
    bytes. A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that
    also occurs in a document with a lower id. Matches are found in the original input and never
    cross document boundaries. Repeats confined to one document are kept. Spans are maximal and
    end-exclusive. They may split a multi-byte character, which is why ``kept`` is binary.

    Rows with a null id are dropped. Rows with the same id are treated as one document: each is
    returned, and a span found in any of them is removed from all. ``bucket_bytes`` controls task
    size and does not affect the result.
    """
    if length < _WORD_BYTES:
        raise ValueError(f"The length must be at least {_WORD_BYTES}")
    text = text_or_empty().cast("binary").alias("text")
    texts_df = documents.select(col("doc_id").cast("long"), text)
    texts_df = texts_df.where(col("doc_id").isNotNull())
    num_doc_buckets = choose_bucket_count(
        texts_df, _count_text_bytes(texts_df), bucket_bytes
    )
    job = _SubstringDeduplicator(length, num_doc_buckets, buckets=num_doc_buckets)
    bucketed_df = texts_df.withColumn(
        "bucket", pmod("doc_id", lit(num_doc_buckets)).cast("int")
    )

    with intermediate_scope(texts_df.sparkSession):
        anchors_df = texts_df.withColumn("start", lit(0)).mapInArrow(
            job.send_anchors, _ANCHORS_SCHEMA
        )
        candidates_df = materialize(
            apply_per_bucket(anchors_df, job.mark_shared, _SPANS_SCHEMA)
        )
        parts_df = materialize(
            cogroup_by_bucket(bucketed_df, candidates_df, job.cut_out, _PARTS_SCHEMA)
        )

        # A segment takes about four bytes for each window that starts in it.
        total_bytes = _count_text_bytes(parts_df)
        job = replace(
            job, buckets=choose_bucket_count(parts_df, 4 * total_bytes, bucket_bytes)
        )
        job = replace(job, hot_anchors=_hot_anchors(parts_df, job, total_bytes))
        segments_df = parts_df.mapInArrow(job.send_segments, _SEGMENTS_SCHEMA)
        duplicates_df = materialize(
            apply_per_bucket(segments_df, job.find_repeats, _SPANS_SCHEMA), lasting=True
        )
    return cogroup_by_bucket(bucketed_df, duplicates_df, job.cut_away, _RESULT_SCHEMA)


def _count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def _hot_anchors(
    parts: DataFrame, job: _SubstringDeduplicator, total_bytes: int
) -> np.ndarray:
    """Return the sorted anchors estimated to have enough distinct segments to overload a bucket."""
    fraction = min(1.0, _SAMPLED_BYTES_PER_BUCKET * job.buckets / max(1, total_bytes))
    loads_df = parts.sample(fraction, seed=0).mapInArrow(
        job.weigh_anchors, "anchor long, load long"
    )
    totals_df = loads_df.groupBy("anchor").agg(F.sum("load").alias("load"))
    hot_df = totals_df.where(col("load") > fraction * total_bytes / job.buckets / 2)
    top_rows = hot_df.orderBy(desc("load"), "anchor").take(_MAX_HOT_ANCHORS)
    return np.sort(np.array([row.anchor for row in top_rows], np.int64))


class Segments(NamedTuple):
    """Runs of windows sharing an anchor, with their offsets in the batch buffer and document."""

    offset: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    def take(self, selection: np.ndarray) -> Segments:
        return Segments(*(column[selection] for column in self))


@dataclass(frozen=True)
class _SubstringDeduplicator:
    """Executor-side functions for each deduplication stage.

    ``homes`` is the bucket count for documents and spans; ``buckets`` is for anchors and segments.
    """

    length: int
    homes: int
    buckets: int
    hot_anchors: np.ndarray | None = None

    def send_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each segment's anchor and position to that anchor's bucket.

        An anchor already found in multiple documents locally needs no global check. One
        representative segment goes to its bucket to flag it as shared, and the rest are
        distributed evenly to avoid skew.
        """
        for _, segments in self._segments_of(batches):
            anchors, anchor_idx = distinct(segments.anchor)
            is_shared = _occurs_in_multiple_documents(
                anchor_idx, segments.doc_id, len(anchors)
            )
            representative = np.zeros(len(anchors), np.int64)
            representative[anchor_idx] = np.arange(len(anchor_idx))
            route_by_anchor = ~is_shared[anchor_idx] | (
                representative[anchor_idx] == np.arange(len(anchor_idx))
            )
            routing_keys = np.where(
                route_by_anchor,
                segments.anchor,
                _compute_balanced_routing_keys(segments),
            )
            yield from pack_by_bucket(
                routing_keys % self.buckets,
                doc_id=segments.doc_id,
                start=segments.start,
                windows=segments.windows,
                anchor=segments.anchor,
                is_shared=is_shared[anchor_idx],
            ).to_batches()

    def mark_shared(self, packed: pa.Table) -> pa.Table:
        doc_id, start, windows = unpack_to_numpy(packed, "doc_id", "start", "windows")
        anchor = unpack_column(packed, "anchor")
        anchors, anchor_idx = distinct(anchor)
        is_shared = _occurs_in_multiple_documents(anchor_idx, doc_id, len(anchors))
        is_shared[
            anchor_idx[
                unpack_column(packed, "is_shared").to_numpy(zero_copy_only=False)
            ]
        ] = True
        is_candidate = is_shared[anchor_idx]
        return self._send_home(
            doc_id[is_candidate], start[is_candidate], windows[is_candidate]
        )

    def cut_out(self, texts: pa.Table, candidate_spans: pa.Table) -> pa.Table:
        """Extract the maximal text ranges covered by the candidate spans."""
        data, text_offsets = flatten_bytes(to_binary_array(texts["text"]))
        is_covered, row_idx, start, end = self._cover(
            texts, text_offsets, candidate_spans
        )
        parts = unflatten_bytes(data[is_covered], lengths_to_offsets(end - start)).cast(
            pa.binary()
        )
        return pa.table(
            {"doc_id": texts["doc_id"].take(row_idx), "start": start, "text": parts}
        )

    def weigh_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the windows in each anchor's distinct segments, skipping anchors with only one."""
        for data, segments in self._segments_of(batches):
            _, first_idx = np.unique(
                distinct(self._bytes_of(data, segments))[1], return_index=True
            )
            anchors, anchor_idx = distinct(segments.anchor[first_idx])
            loads = np.bincount(
                anchor_idx, segments.windows[first_idx], len(anchors)
            ).astype(np.int64)
            has_multiple_segments = np.bincount(anchor_idx, minlength=len(anchors)) > 1
            yield pa.record_batch({"anchor": anchors, "load": loads}).filter(
                has_multiple_segments
            )

    def send_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route segments by anchor, splitting those with hot anchors into individual windows.

        Among identical segments in a batch, only those with the lowest document id need sorting.
        The rest are known duplicates, so they are distributed evenly without their bytes.
        """
        for data, segments in self._segments_of(batches):
            is_hot = np.isin(segments.anchor, self.hot_anchors)
            yield from self._pack_segments(data, segments.take(~is_hot))
            for windows in self._single_windows(data, segments.take(is_hot)):
                yield from self._pack_segments(data, windows)

    def find_repeats(self, packed: pa.Table) -> pa.Table:
        """Find runs of windows that also occur in a document with a lower id."""
        doc_id, start, windows = unpack_to_numpy(packed, "doc_id", "start", "windows")
        is_removed = unpack_column(packed, "is_removed").to_numpy(zero_copy_only=False)
        spans = [(doc_id[is_removed], start[is_removed], windows[is_removed])]
        doc_id = doc_id[~is_removed]
        start = start[~is_removed]
        windows = windows[~is_removed]

        unique_segments, segment_idx = distinct(
            unpack_column(packed, "segment").filter(~is_removed)
        )
        data, segment_offsets = flatten_bytes(to_binary_array(unique_segments))
        window_counts = np.diff(segment_offsets) - self.length + 1
        ranks = compute_suffix_ranks(
            data, concat_ranges(segment_offsets[:-1], window_counts), self.length
        )
        segment_min_doc_id = _min_per_group(segment_idx, doc_id, len(unique_segments))
        window_min_doc_id = _min_per_group(
            ranks, np.repeat(segment_min_doc_id, window_counts), len(ranks)
        )[ranks]

        first_window = lengths_to_offsets(window_counts)[segment_idx]
        for rows in iter_row_slices(lengths_to_offsets(windows), _SORT_BATCH_SIZE):
            row_idx = np.repeat(np.arange(rows.start, rows.stop), windows[rows])
            window_idx = concat_ranges(first_window[rows], windows[rows])
            is_duplicate = window_min_doc_id[window_idx] < doc_id[row_idx]
            runs = find_run_offsets(row_idx, is_duplicate)
            run_starts = runs[:-1][is_duplicate[runs[:-1]]]
            run_lengths = np.diff(runs)[is_duplicate[runs[:-1]]]
            run_rows = row_idx[run_starts]
            spans.append(
                (
                    doc_id[run_rows],
                    start[run_rows] + window_idx[run_starts] - first_window[run_rows],
                    run_lengths,
                )
            )
        return self._send_home(*map(np.concatenate, zip(*spans, strict=True)))

    def cut_away(self, texts: pa.Table, duplicate_spans: pa.Table) -> pa.Table:
        data, text_offsets = flatten_bytes(to_binary_array(texts["text"]))
        is_covered, row_idx, start, end = self._cover(
            texts, text_offsets, duplicate_spans
        )
        sizes = np.diff(text_offsets)
        num_rows = texts.num_rows
        remaining_sizes = sizes - np.bincount(row_idx, end - start, num_rows).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": sizes,
                "spans": to_list_array(
                    spans, lengths_to_offsets(np.bincount(row_idx, minlength=num_rows))
                ),
                "kept": unflatten_bytes(
                    data[~is_covered], lengths_to_offsets(remaining_sizes)
                ).cast(pa.binary()),
            }
        )

    def _segments_of(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, Segments]]:
        """Yield the batch buffer and its segments a few megabytes at a time, even for long texts."""
        for batch in batches:
            data, text_offsets = flatten_bytes(to_binary_array(batch["text"]))
            doc_id = batch["doc_id"].to_numpy()
            start = batch["start"].to_numpy()
            num_windows = len(data) - self.length + 1
            for chunk_start in range(0, num_windows, _PACKED_BATCH_BYTES):
                chunk_end = min(num_windows, chunk_start + _PACKED_BATCH_BYTES)
                blocks = [
                    self._runs(
                        data,
                        text_offsets,
                        block_start,
                        min(chunk_end, block_start + _BLOCK_BYTES),
                    )
                    for block_start in range(chunk_start, chunk_end, _BLOCK_BYTES)
                ]
                offset, windows, anchor, row_idx = map(
                    np.concatenate, zip(*blocks, strict=True)
                )
                offset_in_doc = (
                    start[row_idx] + offset - text_offsets[row_idx]
                ).astype(np.int32)
                yield data, Segments(
                    offset,
                    windows.astype(np.int32),
                    anchor,
                    doc_id[row_idx],
                    offset_in_doc,
                )

    def _runs(
        self, data: np.ndarray, text_offsets: np.ndarray, first: int, last: int
    ) -> tuple[np.ndarray, ...]:
        """Find same-anchor runs of windows that start in ``[first, last)`` and fit in one text."""
        anchors = _compute_anchors(data[first : last + self.length - 1], self.length)
        local_offsets = (
            text_offsets[
                slice(*np.searchsorted(text_offsets, [first, last + self.length]))
            ]
            - first
        )
        split_points = np.concatenate(
            [local_offsets, local_offsets - self.length + 1]
        ).clip(0, last - first)
        runs = np.union1d(find_run_offsets(anchors), split_points)
        offset = runs[:-1] + first
        row_idx = np.searchsorted(text_offsets, offset, "right") - 1
        in_bounds = offset + self.length <= text_offsets[row_idx + 1]
        return (
            offset[in_bounds],
            np.diff(runs)[in_bounds],
            anchors[runs[:-1][in_bounds]].view(np.int64),
            row_idx[in_bounds],
        )

    def _bytes_of(self, data: np.ndarray, segments: Segments) -> pa.Array:
        sizes = segments.windows + (self.length - 1)
        offsets = lengths_to_offsets(sizes)
        chunks = [
            data[concat_ranges(segments.offset[r], sizes[r])]
            for r in iter_row_slices(offsets, _SORT_BATCH_SIZE)
        ]
        return unflatten_bytes(np.concatenate([data[:0], *chunks]), offsets).cast(
            pa.binary()
        )

    def _single_windows(self, data: np.ndarray, hot: Segments) -> Iterator[Segments]:
        """Explode segments into single windows, each with a hash of all its bytes as its anchor."""
        for rows in iter_row_slices(lengths_to_offsets(hot.windows), _BLOCK_BYTES):
            chunk = hot.take(rows)
            offset, start = (
                concat_ranges(starts, chunk.windows)
                for starts in (chunk.offset, chunk.start)
            )
            hashes = np.zeros(len(offset), np.uint64)
            for byte_idx in range(self.length):
                hashes = hashes * GOLDEN_RATIO_64 + data[offset + byte_idx]
            doc_id = np.repeat(chunk.doc_id, chunk.windows)
            window_counts = np.ones(len(offset), np.int32)
            anchor = mix64(hashes).view(np.int64)
            yield Segments(
                offset, window_counts, anchor, doc_id, start.astype(np.int32)
            )

    def _pack_segments(
        self, data: np.ndarray, segments: Segments
    ) -> list[pa.RecordBatch]:
        unique_segments, segment_idx = distinct(self._bytes_of(data, segments))
        is_removed = (
            segments.doc_id
            > _min_per_group(segment_idx, segments.doc_id, len(unique_segments))[
                segment_idx
            ]
        )
        return pack_by_bucket(
            np.where(
                is_removed, _compute_balanced_routing_keys(segments), segments.anchor
            )
            % self.buckets,
            doc_id=segments.doc_id,
            start=segments.start,
            windows=segments.windows,
            segment=unique_segments.take(pa.array(segment_idx, mask=is_removed)),
            is_removed=is_removed,
        ).to_batches()

    def _send_home(
        self, doc_id: np.ndarray, start: np.ndarray, windows: np.ndarray
    ) -> pa.Table:
        start = start.astype(np.int32)
        windows = windows.astype(np.int32)
        return pack_by_bucket(
            doc_id % self.homes, doc_id=doc_id, start=start, windows=windows
        )

    def _cover(
        self, texts: pa.Table, text_offsets: np.ndarray, spans: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return a mask of the bytes in ``spans``, and each merged range's row, start and end."""
        doc_id, start, windows = unpack_to_numpy(spans, "doc_id", "start", "windows")
        text_ids = texts["doc_id"].to_numpy()
        id_order = np.argsort(text_ids)
        low, high = (
            np.searchsorted(text_ids[id_order], doc_id, side)
            for side in ("left", "right")
        )
        row_idx = id_order[concat_ranges(low, high - low)]
        span_starts = np.minimum(
            text_offsets[row_idx] + np.repeat(start, high - low),
            text_offsets[row_idx + 1],
        )
        span_ends = np.minimum(
            span_starts + np.repeat(windows, high - low) + self.length - 1,
            text_offsets[row_idx + 1],
        )

        open_spans = np.zeros(text_offsets[-1] + 1, np.int32)
        np.add.at(open_spans, span_starts, np.int32(1))
        np.add.at(open_spans, span_ends, np.int32(-1))
        is_covered = np.cumsum(open_spans, out=open_spans)[:-1] > 0
        runs = np.union1d(find_run_offsets(is_covered), text_offsets)
        span_starts, span_ends = (
            runs[:-1][is_covered[runs[:-1]]],
            runs[1:][is_covered[runs[:-1]]],
        )
        row_idx = np.searchsorted(text_offsets, span_starts, "right") - 1
        return (
            is_covered,
            row_idx,
            *(
                (positions - text_offsets[row_idx]).astype(np.int32)
                for positions in (span_starts, span_ends)
            ),
        )


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    num_words = max(1, min(_MAX_ANCHOR_WORDS, length // (2 * _WORD_BYTES)))
    word_hashes = (
        np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))
        * GOLDEN_RATIO_64
    )
    word_hashes ^= word_hashes >> np.uint64(32)
    num_substrings = len(data) - num_words * _WORD_BYTES + 1
    hashes = np.zeros(num_substrings, np.uint64)
    for offset in range(0, num_words * _WORD_BYTES, _WORD_BYTES):
        hashes += word_hashes[offset : offset + num_substrings]
        hashes *= GOLDEN_RATIO_64
    hashes_per_window = length - num_words * _WORD_BYTES + 1
    num_covered = 1
    while num_covered < hashes_per_window:
        step = min(num_covered, hashes_per_window - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step
    return hashes


def _min_per_group(
    group: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    min_values = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group, values)
    return min_values


def _occurs_in_multiple_documents(
    group: np.ndarray, doc_id: np.ndarray, num_groups: int
) -> np.ndarray:
    is_shared = np.zeros(num_groups, bool)
    is_shared[group[doc_id > _min_per_group(group, doc_id, num_groups)[group]]] = True
    return is_shared


def _compute_balanced_routing_keys(segments: Segments) -> np.ndarray:
    """Return routing keys that spread segments evenly and are deterministic across task retries."""
    position_keys = segments.doc_id.view(
        np.uint64
    ) * GOLDEN_RATIO_64 + segments.start.astype(np.uint64)
    return mix64(position_keys).view(np.int64)

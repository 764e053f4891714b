"""Shingle sets of texts, ordered by ascending document frequency across the corpus.

Texts are hashed into *home partitions* of a few megabytes. Each one pre-aggregates its shingle
counts and shuffles them into buckets by key. The buckets sum the partial counts and send back the
totals for shingles found in multiple texts. A shingle therefore costs at most one record per home
partition regardless of its frequency, so hot shingles cannot overload a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from rollcall.llm.arrays import (
    WordIndex,
    lengths_to_offsets,
    distinct,
    find,
    hash_windows,
    to_list_array,
    concat_ranges,
    mix64,
    sum_segments,
    iter_text_slices,
)
from rollcall.llm.parcels import (
    choose_bucket_count,
    pack_by_bucket,
    apply_per_bucket,
    cogroup_by_bucket,
    unpack_to_numpy,
)
from rollcall.session import materialize

PARITY_WORDS = 16

_HALF_HASH_BITS = np.uint64(32)
_PARTIAL_COUNTS_SCHEMA = "bucket int, key array<int>, count array<int>, home int"
_TOTAL_COUNTS_SCHEMA = "bucket int, key array<long>, count array<long>"
_PROFILE_SCHEMA = (
    "set_id long, digest binary, size long, unshared long,"
    " prefix array<long>, segments array<array<long>>, parities array<long>"
)


def build_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and its offsets.

    A shingle is ``shingle_size`` consecutive ASCII-lowercased words. A shorter text is one shingle.
    """
    shingle_sets = []
    for _, chunk in iter_text_slices(texts):
        words = WordIndex.of(
            pc.ascii_lower(chunk.view(pa.large_string())).view(pa.large_binary())
        )
        lengths = np.diff(words.bounds)
        padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
        padded = np.insert(
            words.hashes()[words.places], np.repeat(words.bounds[1:], padding), 0
        )
        hashes = mix64(hash_windows(padded, shingle_size))
        offsets = lengths_to_offsets(lengths + padding)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            shingles = np.sort(hashes[start : max(start, end - shingle_size + 1)])
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
    return np.concatenate([np.zeros(0, np.uint64), *shingle_sets]), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def profile_sets(
    texts: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    num_fragments: int,
    bucket_bytes: int,
) -> DataFrame:
    """Build a similarity join profile per distinct ``text``, with its ``set_id`` and ``digest``.

    ``size`` is the number of shingles, and ``unshared`` is the number found in no other text.
    ``prefix`` holds the rarest shared shingles for prefix filtering: texts that are at least
    ``threshold_pct`` percent similar have overlapping prefixes. ``segments`` holds the shared
    shingles split into ``num_fragments`` hash ranges. ``parities`` is a bitmap over 1,024 finer
    ranges, with a bit set where the range has an odd number of shared shingles. All three arrays
    are empty if the text has too few shared shingles to reach the threshold.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    profiler = _ShingleProfiler(
        shingle_size,
        threshold_pct,
        num_fragments,
        choose_bucket_count(texts, total_bytes, bucket_bytes),
    )
    partition_id = pmod(xxhash64("set_id"), lit(profiler.buckets)).cast("int")
    bucketed_df = texts.withColumn("bucket", partition_id)
    partial_counts_df = apply_per_bucket(
        bucketed_df.select("bucket", "text"), profiler.count, _PARTIAL_COUNTS_SCHEMA
    )
    total_counts_df = materialize(
        apply_per_bucket(partial_counts_df, profiler.answer, _TOTAL_COUNTS_SCHEMA)
    )
    return cogroup_by_bucket(
        bucketed_df, total_counts_df, profiler.profile, _PROFILE_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleProfiler:
    width: int
    percent: int
    fragments: int
    buckets: int

    def count(self, partition: pa.Table) -> pa.Table:
        hashes, _ = build_shingle_sets(partition["text"], self.width)
        keys, counts = np.unique(self._keys(hashes), return_counts=True)
        partial_counts = pack_by_bucket(
            keys >> 32, key=keys.astype(np.int32), count=counts.astype(np.int32)
        )
        return partial_counts.append_column(
            "home", pa.repeat(partition["bucket"][0], partial_counts.num_rows)
        )

    def answer(self, partial_counts: pa.Table) -> pa.Table:
        keys, counts = unpack_to_numpy(partial_counts, "key", "count")
        lengths = pc.list_value_length(partial_counts["key"]).to_numpy()
        partition_ids = np.repeat(partial_counts["home"].to_numpy(), lengths)
        _, key_idx = distinct(keys)
        totals = np.bincount(key_idx, counts).astype(np.int64)[key_idx]
        full_keys = partial_counts["bucket"][0].as_py() << 32 | keys.view(
            np.uint32
        ).astype(np.int64)
        return pack_by_bucket(
            partition_ids[totals > 1],
            key=full_keys[totals > 1],
            count=totals[totals > 1],
        )

    def profile(self, partition: pa.Table, total_counts: pa.Table) -> pa.Table:
        hashes, offsets = build_shingle_sets(partition["text"], self.width)
        keys, totals = unpack_to_numpy(total_counts, "key", "count")
        order = np.argsort(keys)
        counts = find(keys[order], totals[order], self._keys(hashes), 1)
        sizes = np.diff(offsets)
        unshared = sum_segments(counts == 1, offsets).astype(np.int64)
        min_overlap = -(-self.percent * sizes // 100)
        prefix_lengths = np.minimum(sizes, sizes - min_overlap + 1 - unshared).clip(0)

        row_idx = np.repeat(np.arange(len(sizes)), sizes)
        is_candidate = (counts > 1) & (prefix_lengths > 0)[row_idx]
        hashes = hashes[is_candidate]
        counts = counts[is_candidate]
        row_idx = row_idx[is_candidate]
        frequency_order = np.lexsort((counts, row_idx))
        row_starts = np.searchsorted(row_idx, np.arange(len(sizes)))
        prefixes = hashes[frequency_order[concat_ranges(row_starts, prefix_lengths)]]

        fragment_idx = (
            (hashes >> _HALF_HASH_BITS) * np.uint64(self.fragments) >> _HALF_HASH_BITS
        ).astype(np.int64)
        segment_idx = row_idx * self.fragments + fragment_idx
        segment_lengths = np.bincount(
            segment_idx, minlength=len(sizes) * self.fragments
        )
        segments = to_list_array(
            hashes.view(np.int64), lengths_to_offsets(segment_lengths)
        )
        parities = np.zeros((len(sizes), PARITY_WORDS), np.uint64)
        word_idx, bit_idx = np.divmod(
            (hashes >> _HALF_HASH_BITS) * np.uint64(64 * PARITY_WORDS)
            >> _HALF_HASH_BITS,
            64,
        )
        np.bitwise_xor.at(parities, (row_idx, word_idx), np.uint64(1) << bit_idx)
        parities = parities[prefix_lengths > 0].view(np.int64).ravel()
        return pa.table(
            {
                "set_id": partition["set_id"],
                "digest": partition["digest"],
                "size": sizes,
                "unshared": unshared,
                "prefix": to_list_array(
                    prefixes.view(np.int64), lengths_to_offsets(prefix_lengths)
                ),
                "segments": to_list_array(
                    segments, np.arange(len(sizes) + 1) * self.fragments
                ),
                "parities": to_list_array(
                    parities, lengths_to_offsets((prefix_lengths > 0) * PARITY_WORDS)
                ),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build an aggregation key from each hash's bucket id and its low 32 bits.

        Shingles with colliding keys are counted together. This can overestimate a frequency, but
        does so consistently across texts, so it adds a little work and never drops a match.
        """
        bucket = (hashes >> _HALF_HASH_BITS) % np.uint64(self.buckets)
        return (bucket << _HALF_HASH_BITS | hashes.astype(np.uint32)).view(np.int64)

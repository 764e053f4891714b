"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of query and
candidate blocks is processed in its own task. The task builds an inverted index of its candidates.
For each query, it accumulates the weighted postings of the query's terms into a dense score array
and selects the block's top k with a partial sort. Spark then merges those few rows per query.
Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rollcall.llm.arrays import lengths_to_offsets, find_run_offsets, sum_segments

# An inner product always fits in 64 bits if the product of the two vectors' norms is below this.
_MAX_SAFE_PRODUCT = 9.2e18
_INT64_END = 2**63
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
_DENSE_POSTING_THRESHOLD = 0.25
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)

Posting = tuple[np.ndarray | slice, np.ndarray]


def quantize(
    vectors: DataFrame, column: str = "embedding", scale: int = 256
) -> DataFrame:
    """Quantize dense vectors to sparse ones: ``vec_id``, ``terms`` and non-zero ``weights``.

    A component x gets the weight floor(scale * x), stored as a double, which represents it exactly
    at any magnitude. A vector is dropped if it or its id is null, or if it has a null or non-finite
    component. Vectors may differ in dimension; missing components are treated as zero.
    """

    def quantize_component(x: Column, term: Column) -> Column:
        scaled = x.cast("double") * scale
        weight = when(
            F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD, floor(scaled)
        ).otherwise(scaled)
        return struct(term.alias("term"), weight.alias("weight"))

    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_finite)
    entries = transform(column, quantize_component)
    sparse = valid_vectors.select(
        "vec_id", F.filter(entries, lambda e: e.weight != 0).alias("entries")
    )
    return sparse.select(
        col("vec_id").cast("long"),
        col("entries.term").alias("terms"),
        col("entries.weight").alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_block: int = 8_192,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, distinct ``terms`` and their integer-valued ``weights``. The
    candidate with the query's own id is excluded. Every other candidate is eligible, with a score
    of zero if it shares no term. Ranks start at 1, and ties go to the smaller id. Duplicate rows
    count once. The block sizes bound the rows per task and never change the result. Scores are
    exact, and the search fails with ``OverflowError`` if one does not fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    grid_rows = max(1, math.ceil(queries.count() / query_block))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    grid_cols = max(
        math.ceil(candidates.count() / candidate_block),
        math.ceil(parallelism / grid_rows),
    )

    def partition_blocks(
        vectors: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        block_id = (
            pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int").alias(block_col)
        )
        replica_id: Column = explode(sequence(lit(0), lit(num_replicas - 1))).alias(
            replica_col
        )
        replicated = vectors.select("vec_id", "terms", "weights", block_id, replica_id)
        # The compute cost per byte is high, so AQE must not coalesce these partitions.
        return replicated.repartition(grid_rows * grid_cols, "row", "column")

    query_groups = partition_blocks(
        queries, "row", grid_rows, "column", grid_cols
    ).groupBy("row", "column")
    candidate_groups = partition_blocks(
        candidates, "column", grid_cols, "row", grid_rows
    ).groupBy("row", "column")
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _HITS_SCHEMA.empty_table()
    candidate_vecs = _SparseVectors.of(candidates)
    query_vecs = _SparseVectors.of(queries)
    ids = candidate_vecs.ids
    max_norm = candidate_vecs.lengths.max()
    postings = _build_inverted_index(
        candidate_vecs.bounds, candidate_vecs.terms, candidate_vecs.narrow
    )
    hits = []
    for query_index, (query_id, query_norm) in enumerate(
        zip(query_vecs.ids, query_vecs.lengths, strict=True)
    ):
        entry_slice = query_vecs.entries(query_index)
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(
            query_vecs.terms[entry_slice].tolist(),
            query_vecs.narrow[entry_slice],
            strict=True,
        ):
            if term in postings:
                posting_rows, posting_weights = postings[term]
                scores[posting_rows] += weight * posting_weights
        eligible_rows = np.flatnonzero(ids != query_id)
        if query_norm * max_norm >= _MAX_SAFE_PRODUCT:
            query_weights = query_vecs.exact(query_index)
            for row in eligible_rows[
                query_norm * candidate_vecs.lengths[eligible_rows] >= _MAX_SAFE_PRODUCT
            ]:
                score = sum(
                    query_weights.get(term, 0) * w
                    for term, w in candidate_vecs.exact(row).items()
                )
                if not -_INT64_END <= score < _INT64_END:
                    raise OverflowError(
                        f"The score of {query_id} and {ids[row]} exceeds 64 bits"
                    )
                scores[row] = score
        top_rows = eligible_rows[_top_k_indices(scores[eligible_rows], k)]
        hits.append(
            np.stack(
                [np.full(len(top_rows), query_id), ids[top_rows], scores[top_rows]]
            )
        )
    return pa.table(list(np.concatenate(hits, axis=1)), _HITS_SCHEMA.names)


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: distinct ascending ids, entry offsets, terms and weights.

    ``narrow`` holds the weights that fit in 64 bits. A vector with any other weight has such a
    large norm (``lengths``) that all its scores are computed from the ``exact`` weights.
    """

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    narrow: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> _SparseVectors:
        ids, first_indices = np.unique(vectors["vec_id"].to_numpy(), return_index=True)
        terms, weights = (
            vectors[n].take(first_indices).combine_chunks()
            for n in ("terms", "weights")
        )
        offsets = lengths_to_offsets(terms.value_lengths().fill_null(0).to_numpy())
        terms = terms.flatten().to_numpy()
        weights = weights.flatten().to_numpy()
        magnitudes = np.minimum(np.abs(weights.astype(np.float64)), float(_INT64_END))
        int64_weights = np.where(magnitudes < float(_INT64_END), weights, 0).astype(
            np.int64
        )
        return cls(
            ids,
            offsets,
            terms,
            weights,
            int64_weights,
            np.sqrt(sum_segments(magnitudes**2, offsets)),
        )

    def entries(self, row: int) -> slice:
        return slice(self.bounds[row], self.bounds[row + 1])

    def exact(self, row: int) -> dict[int, int]:
        entry_slice = self.entries(row)
        return dict(
            zip(
                self.terms[entry_slice].tolist(),
                map(int, self.weights[entry_slice]),
                strict=True,
            )
        )


def _build_inverted_index(
    offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> dict[int, Posting]:
    """Map each term to its rows and weights. Long postings are stored densely for faster sums."""
    num_vectors = len(offsets) - 1
    order = np.argsort(terms, kind="stable")
    terms, weights = terms[order], weights[order]
    rows = np.repeat(np.arange(num_vectors), np.diff(offsets))[order]
    run_offsets = find_run_offsets(terms)
    postings: dict[int, Posting] = {}
    for start, end in zip(run_offsets[:-1], run_offsets[1:], strict=True):
        posting = (rows[start:end], weights[start:end])
        if end - start >= _DENSE_POSTING_THRESHOLD * num_vectors:
            dense = np.zeros(num_vectors, np.int64)
            dense[posting[0]] = posting[1]
            posting = (slice(None), dense)
        postings[int(terms[start])] = posting
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above_kth = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [above_kth, np.flatnonzero(scores == kth_score)[: k - len(above_kth)]]
    )

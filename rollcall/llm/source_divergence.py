"""Audit how each source's term distribution diverges from its language and from other sources.

For every source and language, each retained term has a ``share``: its smoothed relative frequency
in parts per billion. Sources are compared by the L1 distance between their shares, and a source's
distinctive terms are those whose share most exceeds the language's. Integer arithmetic makes the
results exactly reproducible. Terms are counted by chunk factorization in ``term_counts``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rollcall.llm.arrays import lengths_to_offsets, distinct
from rollcall.llm.parcels import apply_batches_per_group
from rollcall.llm.term_counts import TermCounts, get_group_language_id
from rollcall.operators.skew import salted_join, shuffle_partitions
from rollcall.session import materialize

SCALE = 10**9

_MIN_CELLS_PER_SOURCE = 128


def audit_sources(
    documents: DataFrame,
    *,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """Compare each language's sources on terms in at least ``min_documents`` of its documents.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows with part
    ``pair`` list every other source in the language and the distance to it. Rows with part
    ``term`` list the source's ``top_terms`` by excess over the language's share. Items are ranked
    by descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as empty. A source with no terms still gets its
    pairs, with distance 0 if the language retains no terms. Duplicate rows increase term counts
    but not document frequency. Empty input returns no rows, and other columns are not read.
    """
    return compare_sources(
        TermCounts.of(documents, min_documents), smoothing, top_terms
    )


def compare_sources(
    term_counts: TermCounts, smoothing: int, top_terms: int, tile_cells: int = 2**20
) -> DataFrame:
    """Build the ``audit_sources`` report from term counts. ``tile_cells`` only sets task size."""

    def smoothed_share(count: Column, total_col: str) -> Column:
        """Compute 1 + floor(SCALE * (count + smoothing) / (total + smoothing * vocabulary))."""
        numerator = (count + smoothing).cast("decimal(20)") * SCALE
        denominator = greatest(col(total_col) + smoothing * col("vocabulary"), lit(1))
        return call_function("div", numerator, denominator) + 1

    groups_df = materialize(_with_totals(term_counts, tile_cells), lasting=True)
    shares_df = salted_join(term_counts.counts, groups_df, "group", "inner")
    shares_df = shares_df.withColumn("share", smoothed_share(col("count"), "total"))

    excess = col("share") - smoothed_share(col("language_count"), "language_total")
    terms_df = shares_df.select(
        "lang", "source", col("term").alias("item"), excess.alias("value")
    )
    terms_df = _rank_items(terms_df.where(col("value") > 0), "term").where(
        col("rank") <= top_terms
    )
    pairs_df = _compute_pairwise_distances(
        shares_df, groups_df.withColumn("share", smoothed_share(lit(0), "total"))
    )
    return _rank_items(pairs_df, "pair").union(terms_df)


def _with_totals(term_counts: TermCounts, tile_cells: int) -> DataFrame:
    """Add each group's ``total`` and its language's total, vocabulary size and tile count."""
    counts_df = term_counts.counts.withColumn("language", get_group_language_id())
    group_totals_df = counts_df.groupBy("group").agg(F.sum("count").alias("total"))
    language_stats_df = counts_df.groupBy("language").agg(
        F.sum("count").alias("language_total"),
        count_distinct("term").alias("vocabulary"),
        F.count("*").alias("cells"),
    )
    num_cells = col("cells")
    num_sources = F.count("*").over(Window.partitionBy("language"))
    # Use enough tiles to saturate the cluster, capped so per-tile pair output does not dominate.
    parallelism = least(
        lit(shuffle_partitions(counts_df)),
        num_cells / num_sources / _MIN_CELLS_PER_SOURCE,
    )
    return (
        term_counts.groups.withColumn("language", get_group_language_id())
        .join(group_totals_df, "group", "left")
        .join(language_stats_df, "language", "left")
        .fillna(0, ["total", "language_total", "vocabulary", "cells"])
        .withColumn("tiles", floor(greatest(num_cells / tile_cells, parallelism)) + 1)
    )


def _rank_items(items_df: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    rank = row_number().over(window).alias("rank")
    return items_df.select(
        "lang", "source", lit(part).alias("part"), "item", "value", rank
    )


def _compute_pairwise_distances(
    shares_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Compute the L1 distance between every pair of sources within a language.

    The source-term matrix is partitioned by term into tiles. Each tile receives its stored shares
    and every group's default share for missing terms, and emits one partial distance per pair.
    The matrix is sparse: missing terms use no rows or memory, so many small sources need few tiles.
    """
    tile = pmod(xxhash64("term"), col("tiles")).alias("tile")
    all_tiles = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    cells_df = shares_df.select("language", tile, "group", "share", "term").unionByName(
        groups_df.select("language", all_tiles, "group", "share"),
        allowMissingColumns=True,
    )
    schema = "group long, other long, value long"
    partial_df = apply_batches_per_group(
        cells_df, ["language", "tile"], _compute_tile_distances, schema
    )
    distances_df = partial_df.groupBy("group", "other").agg(
        F.sum("value").alias("value")
    )
    other_sources_df = groups_df.select(
        col("group").alias("other"), col("source").alias("item")
    )
    reversed_pair = struct(col("other").alias("group"), col("group").alias("other"))
    symmetric_df = distances_df.select(
        inline(array(struct("group", "other"), reversed_pair)), "value"
    )
    labeled_df = symmetric_df.join(other_sources_df, "other")
    return labeled_df.join(groups_df.select("group", "lang", "source"), "group")


def _compute_tile_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each group's L1 distance to every group with a higher id, over one tile's terms.

    Starts from the other group's default share for all terms, then corrects for its stored cells.
    """
    cells = pa.Table.from_batches(batches).sort_by("group")
    default_rows = cells.filter(cells["term"].is_null())
    term_rows = cells.filter(cells["term"].is_valid())
    group_ids = default_rows["group"].to_numpy()
    default_shares = default_rows["share"].to_numpy()
    terms, term_idx = distinct(term_rows["term"].combine_chunks())
    shares = term_rows["share"].to_numpy()
    offsets = np.append(
        np.searchsorted(term_rows["group"].to_numpy(), group_ids), len(shares)
    )
    cell_defaults = np.repeat(default_shares, np.diff(offsets))
    for group_idx, (start, end) in enumerate(pairwise(offsets)):
        dense_shares = np.full(len(terms), default_shares[group_idx])
        dense_shares[term_idx[start:end]] = shares[start:end]
        aligned_shares = dense_shares[term_idx[end:]]
        others = slice(group_idx + 1, None)
        corrections = lengths_to_offsets(
            np.abs(aligned_shares - shares[end:])
            - np.abs(aligned_shares - cell_defaults[end:])
        )
        distances = _sum_absolute_differences(
            default_shares[others], dense_shares
        ) + np.diff(corrections[offsets[others] - end])
        group_column = np.full(len(distances), group_ids[group_idx])
        yield pa.record_batch(
            {"group": group_column, "other": group_ids[others], "value": distances}
        )


def _sum_absolute_differences(baselines: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the sum of absolute differences between each baseline and all ``shares``."""
    sorted_shares = np.sort(shares)
    num_below = np.searchsorted(sorted_shares, baselines)
    prefix_sums = lengths_to_offsets(sorted_shares)
    return (
        baselines * (2 * num_below - len(shares))
        + prefix_sums[-1]
        - 2 * prefix_sums[num_below]
    )

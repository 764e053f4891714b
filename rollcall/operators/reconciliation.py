"""Reconcile the measures of two tables by key, shuffling only the key ranges that differ.

Keys are bucketed into hash ranges. A single scan computes a checksum per range: the sum of each
measure value times a weight derived from its key, negated for the left table. The checksum is
independent of row order and of either table's aggregation level, so a rollup can be compared with
raw rows. Ranges with a zero checksum match. Mismatched ranges are subdivided while that is worth
another scan, and only their rows are grouped by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType

from rollcall.functions.names import quoted
from rollcall.session import create_small_dataframe

# Maximum hash ranges per pass. Bounds each task's shuffle output and the broadcast size.
MAX_RANGES = 2**16
# Up to this row count, shuffling is cheaper than another scan to subdivide the ranges.
FEW_ROWS = 10_000_000

_POSITION_BITS = 62
_MIN_SPLIT_BITS = 2
_INTEGER_DECIMAL_TYPE = "decimal(19)"


@dataclass(frozen=True)
class Measure:
    """The sum of the SQL expression ``value``, or its distinct count if ``distinct`` is set.

    The default counts all rows; a boolean expression counts matching rows. Summed values must be
    integral so that totals are exact. Nulls are ignored. ``right_value`` overrides ``value`` for
    the right table.
    """

    name: str
    value: str = "1"
    right_value: str | None = None
    distinct: bool = False


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    right_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per key and measure that differs between two tables.

    ``keys`` are SQL expressions, compared as strings with null-safe equality. The output columns
    are ``key_1``, ``key_2`` and so on, followed by ``measure_name``, ``left_value``,
    ``right_value`` and ``difference`` (right minus left). A key missing from one side has the value
    0 there. A mismatched range goes undetected with probability 2**-64.
    """
    right_keys = keys if right_keys is None else right_keys
    if not measures or len(right_keys) != len(keys):
        raise ValueError(
            "A comparison needs a measure, and equally many keys on both sides"
        )
    combined = _select_operands(left, keys, measures, -1).union(
        _select_operands(right, right_keys, measures, 1)
    )
    key_names = combined.columns[: len(keys)]
    totals = (
        (count_distinct if measure.distinct else F.sum)(f"value_{i}")
        for i, measure in enumerate(measures)
    )
    candidates = filter_mismatched_ranges(
        combined, key_names, _checksum(key_names, measures)
    )
    totals_by_side = candidates.groupBy(*key_names, "sign").agg(
        array(*totals).alias("totals")
    )

    def sum_side(sign: int) -> Column:
        return coalesce(F.sum(when(col("sign") == sign, col("total"))), lit(0))

    measure_name = lit([measure.name for measure in measures])[col("measure")]
    return (
        totals_by_side.select(
            *key_names, "sign", posexplode("totals").alias("measure", "total")
        )
        .groupBy(*key_names, measure_name.alias("measure_name"))
        .agg(sum_side(-1).alias("left_value"), sum_side(1).alias("right_value"))
        .withColumn("difference", col("right_value") - col("left_value"))
        .where(col("difference") != 0)
    )


def find_mismatched_keys(
    left: DataFrame, right: DataFrame, key: str, expected_mismatches: int = 0
) -> DataFrame:
    """Return each ``key`` whose rows differ, with its ``left_rows`` and ``right_rows`` counts.

    Rows are compared on all columns of ``left``, and duplicate counts must match too. Null is
    treated as a regular key. Only the keys and checksums of mismatched ranges are shuffled.

    If ``expected_mismatches`` exceeds the number of ranges, few ranges are likely to match, so the
    range-pruning scan is skipped. This hint does not affect the result.
    """
    row_hash = _null_safe_hash("row", list(map(quoted, left.columns))).alias("hash")

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            col(quoted(key)).alias("key"), lit(sign).alias("sign"), row_hash
        )

    # Sum the 32-bit halves separately so totals fit in longs, which are much faster than decimals.
    high, low = (
        shiftright(shiftleft("hash", shift), 32) * col("sign") for shift in (0, 32)
    )
    combined = select_signed_hashes(left, -1).union(select_signed_hashes(right, 1))
    candidates = (
        combined
        if expected_mismatches > MAX_RANGES
        else filter_mismatched_ranges(combined, ["key"], high, low)
    )
    return (
        candidates.groupBy("key")
        .agg(
            count_if(col("sign") < 0).alias("left_rows"),
            count_if(col("sign") > 0).alias("right_rows"),
            _any_sum_nonzero(high, low).alias("differs"),
        )
        .where("differs")
        .select(col("key").alias(key), "left_rows", "right_rows")
    )


def filter_mismatched_ranges(
    df: DataFrame, keys: Sequence[str], *checksums: Column
) -> DataFrame:
    """Return the rows in hash ranges where any of the ``checksums`` has a nonzero sum."""
    is_mismatched = _any_sum_nonzero(*checksums).alias("differs")
    hash_position = shiftrightunsigned(
        _null_safe_hash("place", keys), 64 - _POSITION_BITS
    )
    candidates, prefix_bits, mismatched_ranges = df, 0, [None]
    while mismatched_ranges:
        split_bits = min(
            (MAX_RANGES // len(mismatched_ranges)).bit_length() - 1,
            _POSITION_BITS - prefix_bits,
        )
        if split_bits < _MIN_SPLIT_BITS:
            break
        prefix_bits += split_bits
        range_id = shiftright(hash_position, _POSITION_BITS - prefix_bits).alias(
            "range"
        )
        range_stats = candidates.groupBy(range_id).agg(count("*"), is_mismatched)
        mismatched_ranges = range_stats.where("differs").drop("differs").collect()
        ranges_df = create_small_dataframe(
            df.sparkSession, mismatched_ranges, "range long, rows long"
        )
        candidates = df.select("*", range_id).join(
            broadcast(ranges_df), "range", "left_semi"
        )
        candidates = candidates.drop("range")
        # Use the median range size so a few hot keys, which cannot be split, don't skew the estimate.
        sizes = sorted(size for _, size in mismatched_ranges)
        if sizes and sizes[len(sizes) // 2] * len(sizes) <= FEW_ROWS:
            break
    return candidates


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum string."""
    return concat_ws(
        ":", count("*"), F.sum(_null_safe_hash("row", columns).cast("decimal(28)"))
    )


def _any_sum_nonzero(*checksums: Column) -> Column:
    return reduce(
        lambda acc, condition: acc | condition,
        (F.sum(checksum) != 0 for checksum in checksums),
    )


def _select_operands(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure], sign: int
) -> DataFrame:
    def build_operand(measure: Measure) -> Column:
        value = expr(sign > 0 and measure.right_value or measure.value)
        if measure.distinct:
            return value.cast("string")
        data_type = df.select(value).schema[0].dataType
        if not (
            isinstance(data_type, BooleanType | IntegralType)
            or getattr(data_type, "scale", None) == 0
        ):
            raise ValueError(
                f"The measure {measure.name} is {data_type.simpleString()}, not whole"
            )
        return value.cast("bigint")

    return df.select(
        *(expr(key).cast("string").alias(f"key_{i}") for i, key in enumerate(keys, 1)),
        *(
            build_operand(measure).alias(f"value_{i}")
            for i, measure in enumerate(measures)
        ),
        lit(sign).alias("sign"),
    )


def _null_safe_hash(salt: str, columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, since Spark's hash skips nulls."""
    return xxhash64(lit(salt), *map(isnull, columns), *columns)


def _checksum(keys: Sequence[str], measures: Sequence[Measure]) -> Column:
    """Return a row's checksum term. Distinct measures hash each value, so equal sums imply equal sets."""
    terms = []
    for i, measure in enumerate(measures):
        value_col = f"value_{i}"
        weight = _null_safe_hash(
            value_col, [*keys, value_col] if measure.distinct else keys
        )
        amount = (
            isnotnull(value_col) if measure.distinct else coalesce(value_col, lit(0))
        )
        terms.append(
            weight.cast(_INTEGER_DECIMAL_TYPE) * amount.cast(_INTEGER_DECIMAL_TYPE)
        )
    return reduce(lambda acc, term: acc + term, terms) * col("sign")

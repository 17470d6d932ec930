"""Range predicates for Parquet filter pushdown and data skipping."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

# A range filter contains at most about 2 ** _RANGE_BITS ranges.
_RANGE_BITS = 7


def build_range_filter(column: str, lookup_df: DataFrame) -> Column:
    """Build a range predicate on an integer ``column`` that covers every value in ``lookup_df``.

    ``lookup_df`` must have exactly one column.
    """
    values_df = lookup_df.toDF("value")
    low, high = values_df.selectExpr("min(value)", "max(value)").first()
    shift = max((high - low).bit_length() - _RANGE_BITS, 0) if low is not None else 0
    buckets_df = values_df.groupBy(shiftright("value", shift)).agg(
        F.min("value"), F.max("value")
    )
    return in_ranges(
        column,
        (bucket[1:] for bucket in buckets_df.collect()),
        max_gap=(1 << shift) // 4,
    )


def in_ranges(
    column: str, ranges: Iterable[tuple[int, int] | tuple[None, None]], max_gap: int = 0
) -> Column:
    """Build a predicate that matches an integer ``column`` against disjoint, inclusive ranges.

    A ``(None, None)`` range matches nulls.
    """
    ranges = set(ranges)
    merged_ranges: list[list[int]] = []
    for low, high in sorted(ranges - {(None, None)}):
        if merged_ranges and low - merged_ranges[-1][1] - 1 <= max_gap:
            merged_ranges[-1][1] = high
        else:
            merged_ranges.append([low, high])
    predicates = [
        f"{column} >= {low}L AND {column} <= {high}L" for low, high in merged_ranges
    ]
    if (None, None) in ranges:
        predicates.append(f"{column} IS NULL")
    return expr(" OR ".join(predicates) or "false")

"""Ranks, running aggregates and exact quantiles over groups of any size.

A window function processes each group in a single task. To avoid that bottleneck, these operators
split each group into consecutive slices and aggregate each slice to one row. Those rows give every
slice an offset (the aggregate of all preceding slices), so the row-level window only has to run
within a slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.functions.timestamps import to_fractional_weeks
from holdfast.operators.skew import find_hot_key_hashes, lookup_join
from holdfast.runtime import checkpoint
from holdfast.sources.sizing import repartition_by_key

SLICE_COLUMN = "_slice"

SortKeys = Sequence[Column | str]


def slice_by_range(
    df: DataFrame, by: Sequence[str], order: SortKeys, tasks: int | None = None
) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size, regardless of group skew.

    Spark samples the range boundaries, so the result is checkpointed to keep them the same for
    every consumer. ``tasks`` sets the number of slices; by default Spark chooses it.
    """
    partitioned = df.repartitionByRange(*([tasks] if tasks else []), *by, *order)
    return checkpoint(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def slice_by_week(df: DataFrame, time_column: str, parts: int = 1) -> DataFrame:
    """Assign slices by calendar week, splitting each week into ``parts`` equal intervals.

    This needs no shuffle, and bounds the slice size for groups with few rows per second.
    """
    return df.withColumn(
        SLICE_COLUMN, floor(to_fractional_weeks(col(time_column)) * parts)
    )


def deal_slices(
    sliced: DataFrame, probe: DataFrame, by: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition by group and slice, keeping slices only for the hot keys in ``probe``.

    Every other group fits in one task, so it becomes a single slice with a null ``SLICE_COLUMN``.
    """
    key_hash = xxhash64(*by)
    hot_hashes = find_hot_key_hashes(probe, key_hash, tasks)
    return repartition_by_key(
        sliced.withColumn(
            SLICE_COLUMN, when(key_hash.isin(hot_hashes), col(SLICE_COLUMN))
        ),
        tasks,
        *by,
        SLICE_COLUMN,
    )


def with_cumulative_aggregates(
    sliced: DataFrame,
    by: Sequence[str],
    order: SortKeys,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    tasks: int | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Add ``<name>_before``, the sum or maximum over all preceding rows in the group.

    Sums start at 0 and also get ``<name>_total``, the sum over the whole group. ``tasks`` sets the
    number of partitions for each shuffle; by default Spark chooses it. Set ``dealt`` if
    :func:`deal_slices` has already partitioned the input with the same ``tasks``: the rows then
    stay in place and only one row per slice is shuffled.
    """

    def maybe_repartition(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks and keys else df

    sums, maxima = sums or {}, maxima or {}
    agg_fns = {
        f"{name}_before": F.sum if name in sums else F.max for name in (*sums, *maxima)
    }
    inputs = sliced.withColumns(
        {f"{name}_before": expr for name, expr in {**sums, **maxima}.items()}
    )

    slice_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        maybe_repartition(inputs, *by, SLICE_COLUMN)
        .groupBy(*by, SLICE_COLUMN)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .transform(maybe_repartition, *by)
        .select(
            *by,
            SLICE_COLUMN,
            lit(True).alias("_carried"),
            *(
                agg_fn(name).over(preceding_slices).alias(name)
                for name, agg_fn in agg_fns.items()
            ),
            *(
                F.sum(f"{name}_before").over(all_slices).alias(f"{name}_total")
                for name in sums
            ),
        )
    )

    # Union each slice's offset in as an extra row that sorts first, seeding the running aggregate.
    if dealt:
        slice_offsets = maybe_repartition(slice_offsets, *by, SLICE_COLUMN)
    preceding_rows = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy(desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = {
        name: agg_fn(name).over(preceding_rows) for name, agg_fn in agg_fns.items()
    }
    for name in sums:
        running_aggs[f"{name}_before"] = coalesce(
            running_aggs[f"{name}_before"], lit(0)
        )
        running_aggs[f"{name}_total"] = F.max(f"{name}_total").over(preceding_rows)
    return (
        maybe_repartition(
            inputs.unionByName(slice_offsets, allowMissingColumns=True),
            *by,
            SLICE_COLUMN,
        )
        .withColumns(running_aggs)
        .where("_carried IS NULL")
        .drop("_carried")
    )


def with_running_sums(
    df: DataFrame, order: SortKeys, by: Sequence[str] = (), **sums: Column
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each entry in ``sums``.

    See :func:`with_cumulative_aggregates`.
    """
    return with_cumulative_aggregates(
        slice_by_range(df, by, order), by, order, sums
    ).drop(SLICE_COLUMN)


def with_row_number(
    df: DataFrame, order: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    return (
        with_running_sums(df, order, by, _rows=lit(1))
        .withColumns(
            {"position": col("_rows_before") + 1, "group_size": col("_rows_total")}
        )
        .drop("_rows_before", "_rows_total")
    )


def rank_by_count(
    counts: DataFrame, by: Sequence[str], item: Sequence[str]
) -> DataFrame:
    """Add each item's rank by descending count ``n`` as ``position``, and the group's ``total``.

    Ties share a rank. Only distinct counts are ranked: counts that sum to N have fewer than
    sqrt(2N) distinct values, which bounds the window size regardless of the number of items.
    """
    counts = checkpoint(counts.withColumn("_item", xxhash64(*item)))
    rank_window = Window.partitionBy(*by).orderBy(desc("n"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        counts.groupBy(*by, "n")
        .count()
        .select(
            *by,
            "n",
            (F.sum("count").over(rank_window) - col("count") + 1).alias("position"),
            F.sum(F.expr("n * count")).over(group_window).alias("total"),
        )
    )
    return lookup_join(counts, ranks, [*by, "n"], spread_by="_item").drop("_item")


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of non-null ``value`` per group, one column each.

    The result matches Spark's ``percentile`` without holding all of a group's values in one task.
    """
    histogram = df.where("value IS NOT NULL").groupBy(*by, "value").count()
    ranked = with_running_sums(histogram, ["value"], by, n=col("count"))

    def quantile(probability: float) -> Column:
        position = f"{probability!r}D * (n_total - 1)"
        lower = f"max(value) FILTER (WHERE n_before <= floor({position}))"
        upper = f"max(value) FILTER (WHERE n_before <= ceil({position}))"
        return F.expr(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
        )

    return ranked.groupBy(*by).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )

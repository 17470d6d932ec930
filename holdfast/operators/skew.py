"""Skew-resistant joins and aggregations for data where a few hot keys hold most of the rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    to_date,
    unix_date,
    xxhash64,
    zeroifnull,
)

from holdfast.runtime import checkpoint
from holdfast.sources.sizing import estimate_task_count

MAX_BROADCAST_ROWS = 2_000_000

SALT_COLUMN = "_salt"

# A key is hot if it alone would fill this fraction of an average shuffle partition. Salt buckets
# are much smaller than a partition, because hashing assigns them to partitions at random.
_HOT_KEY_PARTITION_FRACTION = 0.25
_SALT_BUCKETS_PER_PARTITION = 16

_SKETCHES_PER_MERGE = 1000

# The smallest share of rows that is detectable at Spark's maximum sketch size.
_MIN_HOT_KEY_SHARE = 1e-5

# Sample one row in this many; a key large enough to fill a task still shows up in the sample.
_SAMPLE_ONE_IN = 100

# Repartitions a large input, given a sample of its keys.
Partitioner = Callable[[DataFrame, DataFrame], DataFrame]


def find_heavy_hitters(
    rows: DataFrame, key: Column | str, share: float = 0.001
) -> DataFrame:
    """Return each ``item`` above ``share`` of the rows, with ``estimated_rows`` and ``total_rows``.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two levels.
    Estimates never undercount, and overcount by less than ``share / 2`` of the total.
    """
    num_candidates = round(2 / share)
    max_items_tracked = 5 * num_candidates
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    return (
        rows.select(key, merge_group)
        .toDF("key", "merge_group")
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so empty partitions emit no sketch; Spark would fail to serialise it.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (item, estimated_rows)",
            "n AS total_rows",
        )
        .where(col("estimated_rows") > col("total_rows") * share)
    )


def find_hot_key_hashes(rows: DataFrame, key_hash: Column, tasks: int) -> list[int]:
    """Return the ``key_hash`` values that would each fill much of one of ``tasks`` partitions."""
    share = max(_HOT_KEY_PARTITION_FRACTION / tasks, _MIN_HOT_KEY_SHARE)
    return [row.item for row in find_heavy_hitters(rows, key_hash, share).collect()]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a narrow ``lookup`` table that has few rows per join key.

    Uses a broadcast join if the lookup is small enough, and :func:`salted_join` otherwise.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    return salted_join(rows, lookup, join_keys, spread_by, how, sized_like).drop(
        SALT_COLUMN
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a narrow lookup table is small enough to broadcast."""
    estimated_bytes = _estimate_size_bytes(lookup)
    threshold = _get_broadcast_threshold(lookup)
    # The estimate is based on compressed file sizes and ignores fan-out, so trust it only if tiny.
    return estimated_bytes <= threshold and (
        estimated_bytes <= threshold / 16 or lookup.count() <= MAX_BROADCAST_ROWS
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, splitting each hot key's rows into salt buckets by ``spread_by``.

    Only the lookup rows of hot keys are replicated, once per bucket. The salt is a hash, so it is
    deterministic across task retries. If any key is hot, the result includes ``SALT_COLUMN``, and
    grouping by it and the join keys needs no further shuffle. Hot keys are detected in
    ``sized_like`` if given, which avoids computing an expensive ``rows`` twice.
    """
    if _estimate_size_bytes(lookup) <= _get_broadcast_threshold(lookup):
        lookup = lookup.hint("merge")
    num_buckets = _salt_buckets_per_key(
        rows if sized_like is None else sized_like, join_keys
    )
    if num_buckets is None:
        return rows.join(lookup, list(join_keys), how)
    salted_rows = rows.withColumn(SALT_COLUMN, pmod(F.hash(spread_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, SALT_COLUMN], how)


def dedupe_with_bounded_tasks(
    rows: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    row_id: str,
    range_by: str | None = None,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Apply ``aggregate``, which groups by a high-cardinality ``key``, in tasks of bounded size.

    Map-side aggregation would hold every key of an input split in memory. For a large input it is
    therefore used only for hot keys, and the other rows are repartitioned first: by range on the
    key column ``range_by``, if given. If the ``row_id`` column is present, hot key detection
    samples on it, skipping most rows before any derived columns are computed.

    Range partitioning makes Spark compute all rows once more to find the boundaries. A
    ``partitioner`` avoids this by reusing the sample taken for hot key detection. It also receives
    the pre-aggregated rows of the hot keys, so ``aggregate`` must be idempotent.
    """
    tasks = estimate_task_count(rows)
    if tasks is None:
        return aggregate(rows)
    sampling_id = (
        xxhash64(row_id) if row_id in rows.columns else monotonically_increasing_id()
    )
    sample = rows.where(sampling_id % _SAMPLE_ONE_IN == 0)
    key_hash = xxhash64(*key)
    if partitioner:
        sample = checkpoint(sample.select(*key))
    hot_hashes = find_hot_key_hashes(sample, key_hash, tasks)
    is_hot = key_hash.isin(hot_hashes)
    non_hot_rows = rows.where(~is_hot) if hot_hashes else rows

    def union_hot_aggregates(df: DataFrame) -> DataFrame:
        if not hot_hashes:
            return df
        return df.unionByName(aggregate(rows.where(is_hot)), allowMissingColumns=True)

    if partitioner:
        return aggregate(
            partitioner(union_hot_aggregates(non_hot_rows), sample.where(~is_hot))
        )
    if range_by:
        non_hot_rows = non_hot_rows.repartitionByRange(
            tasks, range_by, *(c for c in key if c != range_by)
        )
    else:
        non_hot_rows = non_hot_rows.repartition(tasks, *key)
    return union_hot_aggregates(aggregate(non_hot_rows))


def deal_by_day(
    rows: DataFrame, probe: DataFrame, key: Sequence[str], time_column: str, tasks: int
) -> DataFrame:
    """Range-partition by day into ``tasks`` equal partitions, estimated from the ``probe`` sample.

    A day that spans several partitions is split by a hash of ``key``, which includes the time. The
    partition id is added as ``SALT_COLUMN``, and grouping by it and the key needs no further
    shuffle.
    """
    day = zeroifnull(unix_date(to_date(time_column))).alias("_day")
    # There is one row per calendar day, so this stays small regardless of the input size.
    day_counts = (
        probe.groupBy(day)
        .agg(count("*").alias("_n"))
        .selectExpr(
            "*",
            "sum(_n) OVER (ORDER BY _day) - _n AS _before",
            "sum(_n) OVER () AS _total",
        )
    )
    position = col("_before") + pmod(xxhash64(*key), "_n")
    # A day missing from the sample has few rows, so it can go to any partition.
    partition_id = coalesce(
        floor(position * tasks / col("_total")), pmod("_day", lit(tasks))
    )
    return (
        rows.select("*", day)
        .join(broadcast(day_counts), "_day", "left")
        .select(*rows.columns, partition_id.cast("int").alias(SALT_COLUMN))
        .repartitionById(tasks, SALT_COLUMN)
    )


def get_salt_columns(df: DataFrame) -> list[str]:
    """Return the salt column added by :func:`salted_join` or :func:`deal_by_day`, if present."""
    return [SALT_COLUMN] if SALT_COLUMN in df.columns else []


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _salt_buckets_per_key(rows: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return each key's salt bucket count, proportional to its size, or ``None`` if no key is hot.

    Counts are rounded up to a power of two, so a few set lookups cover any number of keys.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = f"xxhash64({', '.join(join_keys)})"
    share = max(_HOT_KEY_PARTITION_FRACTION / num_partitions, _MIN_HOT_KEY_SHARE)
    hashes_by_bucket_count = defaultdict(list)
    for item, estimated_rows, total_rows in find_heavy_hitters(
        rows, expr(key_hash), share
    ).collect():
        num_buckets = math.ceil(
            estimated_rows / total_rows * num_partitions * _SALT_BUCKETS_PER_PARTITION
        )
        hashes_by_bucket_count[1 << (num_buckets - 1).bit_length()].append(f"{item}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_bucket_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None

"""Scale scan and shuffle parallelism with input size.

Spark sizes tasks by compressed bytes. Events take about 20 times that in a sort or hash table, and
more after fan-out, so the stages that buffer them set their own partition count.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import create_small_df

# Target input file bytes per task.
TASK_BYTES = 8 << 20

# A scan buffers its rows only once, before the shuffle, so a split can be a multiple of TASK_BYTES.
_TASKS_PER_SPLIT = 2
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"

# Spark reports unknown sizes as a value far above this threshold.
_UNKNOWN_SIZE_BYTES = 1 << 50


def estimate_task_count(*dfs: DataFrame, fan_out: int = 1) -> int | None:
    """Estimate the task count for ``fan_out`` times the input size, or ``None`` if one suffices."""
    tasks = -(-fan_out * sum(map(_estimate_input_bytes, dfs)) // TASK_BYTES)
    return (
        max(tasks, dfs[0].sparkSession.sparkContext.defaultParallelism)
        if tasks > 1
        else None
    )


def repartition_by_key(rows: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Hash-partition by ``key`` into ``tasks`` partitions, or let Spark choose if ``None``."""
    return rows.repartition(tasks, *key) if tasks else rows.repartition(*key)


def scan_with_small_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Apply a file ``scan`` with a bounded split size, so larger inputs produce more splits.

    A task that feeds a wide shuffle buffers its whole split. Split settings come from the session
    that created the scan, so large scans use a cloned session and leave ``spark`` unchanged.
    """
    rows = scan(spark)
    num_splits = -(-_estimate_input_bytes(rows) // (_TASKS_PER_SPLIT * TASK_BYTES))
    min_partitions = (
        spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    if num_splits <= int(min_partitions):
        return rows
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set(_MIN_PARTITION_NUM_KEY, num_splits)
    # A union inherits its left side's session, which keeps temp views in the caller's session.
    return create_small_df(spark, [], rows.schema).union(scan(scan_session))


def _estimate_input_bytes(rows: DataFrame) -> int:
    if rows.isStreaming:
        return 0
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)

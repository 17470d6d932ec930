"""Measure the cost of Spark jobs using the task metrics in the session's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the rows read by the stages that run inside the ``with`` block.

    On exit, ``total`` is the number of rows read from storage and ``shuffled`` the number read from
    shuffles. ``per_task`` is the highest mean number of shuffle rows read per task in any stage.
    """
    scala_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        spark.range(1, numPartitions=1).collect()
        scala_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds) + 1

    metrics = SimpleNamespace()
    first_stage_id = get_next_stage_id()
    yield metrics
    status_store = scala_context.statusStore()
    stages = []
    for stage_id in range(first_stage_id, get_next_stage_id()):
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
    # In a long session the status store evicts skipped stages first, which read no rows, and then
    # the oldest. If the stage before the block is retained, so is every stage that ran in it.
    assert spark.sparkContext.statusTracker().getStageInfo(
        first_stage_id - 1
    ), "stages were forgotten"
    metrics.total = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleReadRecords() for stage in stages)
    metrics.per_task = max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )

"""Fault injection helpers that simulate cluster failures partway through a job."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class Stopped(Exception):
    """Raised to abort a job at an injected failure point."""


def track_parquet_writes(
    monkeypatch: pytest.MonkeyPatch, stop_after: Callable[[str], bool]
) -> list[str]:
    """Record the path of each completed Parquet write, then crash if ``stop_after(path)`` is true."""
    written_paths = []
    original_write = DataFrameWriter.parquet

    def write_and_maybe_crash(
        writer: DataFrameWriter, path: str, *args, **kwargs
    ) -> None:
        original_write(writer, path, *args, **kwargs)
        written_paths.append(path)
        if stop_after(path):
            raise Stopped(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_maybe_crash)
    return written_paths


def run_with_restarts(
    job: Callable[[], DataFrame], max_attempts: int = 30
) -> DataFrame:
    """Run ``job``, restarting it after each simulated crash.

    Streaming queries wrap the crash in their own exception, so the message is checked too.
    """
    for _ in range(max_attempts):
        try:
            return job()
        except Exception as error:
            if not isinstance(error, Stopped) and Stopped.__name__ not in str(error):
                raise
    raise AssertionError(f"the job made no lasting progress in {max_attempts} attempts")


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

"""Materialise intermediate DataFrames in the cluster's shared storage."""

from pyspark.sql import DataFrame

from holdfast.runtime import resolve_output_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in shared storage and read it back.

    The table survives executor loss. Its upstream shuffles are no longer needed, so Spark is
    configured to delete their files immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = resolve_output_dir(spark, None)
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

"""Gap-based sessionisation of each merchant's events into episodes.

An episode is a row of ``merchant_id``, ``first_ts``, ``last_ts`` and any counters. A single event
is also an episode, so the same merge both builds episodes and adds late-arriving events to them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from holdfast.functions.timestamps import to_seconds

_EPISODE_COLUMNS = ("merchant_id", "first_ts", "last_ts")


def events_to_episodes(events: DataFrame, **counters: Column) -> DataFrame:
    """Convert each timestamped event into a single-event episode."""
    return events.select(
        "merchant_id",
        col("event_timestamp").alias("first_ts"),
        col("event_timestamp").alias("last_ts"),
        *(counter.cast("long").alias(name) for name, counter in counters.items()),
    )


def merge_episodes(episodes: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge episodes that overlap or are at most ``max_gap_seconds`` apart, summing their counters.

    Episodes that start in the same gap-sized time bucket always merge. Pre-aggregating them limits
    the window's input to one row per merchant and bucket, however many events the merchant has.
    """
    merge_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(
            F.sum(name).alias(name)
            for name in episodes.columns
            if name not in _EPISODE_COLUMNS
        ),
    ]
    start = to_seconds(col("first_ts"))
    end = to_seconds(col("last_ts"))
    merchant_window = Window.partitionBy("merchant_id").orderBy("first_ts")
    gap = start - F.max(end).over(
        merchant_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.groupBy(
            "merchant_id", floor(start / (max_gap_seconds + 1)).alias("slot")
        )
        .agg(*merge_aggs)
        .withColumn("is_new", gap > max_gap_seconds)
        .withColumn("episode", count_if("is_new").over(merchant_window))
        .groupBy("merchant_id", "episode")
        .agg(*merge_aggs)
        .drop("episode")
    )

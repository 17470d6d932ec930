"""Normalise and deduplicate the raw billing and activity logs into canonical events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, explode, expr, min_by

from holdfast.functions.canonical import (
    ascii_lower,
    canonical_app_type,
    canonical_subscription_type,
    plan_tier,
)
from holdfast.functions.timestamps import normalize_timestamp, iso_string_upper_bound
from holdfast.operators.skew import (
    SALT_COLUMN,
    Partitioner,
    dedupe_with_bounded_tasks,
    fits_broadcast,
    get_salt_columns,
    salted_join,
)

SUBSCRIPTION_VIEW = "v_sub_events_clean"
APP_VIEW = "v_app_events_clean"

# Deduplication key: app events that match on these columns after cleaning are duplicates.
EVENT_KEY = ("merchant_id", "event_timestamp", "event_type")


def _prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is not inlined into downstream filters.

    Catalyst pushes a filter below a projection by duplicating the projected expression, which would
    parse every row two or three times. It cannot push a filter below the generator of its column.
    """
    return explode(array(value))


def _with_canonical_columns(events: DataFrame, event_type: Column) -> DataFrame:
    """Normalise the type, then the timestamp, so rows filtered out by type are never parsed."""
    return events.withColumn(
        "event_type", _prevent_filter_pushdown(event_type)
    ).withColumn(
        "event_timestamp",
        _prevent_filter_pushdown(normalize_timestamp(col("event_timestamp"))),
    )


def clean_subscription_events(raw_events: DataFrame) -> DataFrame:
    """Normalise the billing log to UTC times, canonical types and plan tiers, keeping every row."""
    raw_type = col("event_type")
    events = raw_events.withColumn("event_type_raw", ascii_lower(raw_type))
    return _with_canonical_columns(
        events, canonical_subscription_type(raw_type)
    ).select(
        "event_id",
        "merchant_id",
        "event_timestamp",
        "event_type_raw",
        "event_type",
        "monthly_price",
        "plan_code_raw",
        plan_tier(col("plan_code_raw")).alias("plan_tier"),
    )


def normalize_app_events(raw_events: DataFrame) -> DataFrame:
    """Normalise the activity log to UTC times and canonical types, without deduplicating it.

    Operators take this form so that they can filter the log before the deduplication shuffle.
    """
    return _with_canonical_columns(raw_events, canonical_app_type(col("event_type")))


def filter_app_events_in_spans(
    raw_events: DataFrame, spans: DataFrame, *event_types: str
) -> DataFrame:
    """Return normalised events of the given types, joined to the merchant spans that contain them.

    A span runs from ``span_start``, which may be null, to ``span_end``, both inclusive.

    A small ``spans`` table is broadcast. ISO strings sort chronologically, to within a day for the
    time zone offset, so a string comparison drops most rows outside the span before parsing.
    Otherwise, events are parsed first and only their key columns are shuffled. Duplicates get the
    same salt, so :func:`dedupe_events_in_spans` can reuse that shuffle.
    """
    in_span = "event_timestamp <= span_end AND (span_start IS NULL OR event_timestamp >= span_start)"
    if not fits_broadcast(spans):
        events = filter_timestamped_events(
            normalize_app_events(raw_events), *event_types
        )
        joined = salted_join(
            events, spans, ["merchant_id"], "event_timestamp", sized_like=raw_events
        )
        return joined.where(in_span)
    spans_with_bounds = spans.select(
        "*",
        expr("coalesce(string(to_date(span_start) - 1), '') AS _lowest"),
        iso_string_upper_bound(col("span_end")).alias("_highest"),
    )
    candidates = raw_events.join(broadcast(spans_with_bounds), "merchant_id").where(
        "string(event_timestamp) BETWEEN _lowest AND _highest"
    )
    events = normalize_app_events(candidates.drop("_lowest", "_highest"))
    return filter_timestamped_events(events, *event_types).where(in_span)


def dedupe_events(
    events: DataFrame,
    key: Sequence[str] = EVENT_KEY,
    order_by: str = "event_id",
    range_by: str | None = None,
    dealer: Partitioner | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per key, nulls included.

    Using an aggregate collapses heavily duplicated rows before the shuffle, and Catalyst reduces it
    to a plain distinct when the caller uses only the key. A large log is returned range-partitioned
    by ``range_by``, if that names a key column, or partitioned by the ``dealer`` partitioner.
    """
    value_columns = [name for name in events.columns if name not in (*key, order_by)]

    def keep_first_per_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key, *get_salt_columns(df)).agg(
            F.min(order_by).alias(order_by),
            *(min_by(name, order_by).alias(name) for name in value_columns),
        )

    return dedupe_with_bounded_tasks(
        events, key, keep_first_per_key, order_by, range_by, dealer
    ).drop(SALT_COLUMN)


def clean_app_events(raw_events: DataFrame) -> DataFrame:
    """Normalise the activity log to UTC times and canonical types, then deduplicate it."""
    return dedupe_events(normalize_app_events(raw_events)).select(
        *EVENT_KEY, "metadata"
    )


def filter_timestamped_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events with a non-null timestamp, restricted to ``event_types`` if any are given."""
    events = events.where("event_timestamp IS NOT NULL")
    return events.where(col("event_type").isin(*event_types)) if event_types else events


def dedupe_app_events(
    events: DataFrame,
    *extra_columns: str,
    range_by: str | None = None,
    dealer: Partitioner | None = None,
) -> DataFrame:
    """Return one row per event key, plus ``extra_columns``, which must match across duplicates.

    A large log is returned range-partitioned by ``range_by``, if that names an event key column,
    or partitioned by the ``dealer`` partitioner.
    """

    def select_distinct(df: DataFrame) -> DataFrame:
        return df.select(*EVENT_KEY, *extra_columns).distinct()

    return dedupe_with_bounded_tasks(
        events, EVENT_KEY, select_distinct, "event_id", range_by, dealer
    )


def dedupe_events_in_spans(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate the output of :func:`filter_app_events_in_spans`, reusing its shuffle."""
    return (
        events.select(*EVENT_KEY, *extra_columns, *get_salt_columns(events))
        .distinct()
        .drop(SALT_COLUMN)
    )


def count_events(*event_types: str) -> Column:
    """Return an aggregate expression that counts events of the given types."""
    return count_if(col("event_type").isin(*event_types))


def first_event_time(event_type: str) -> Column:
    """Return an aggregate expression for the earliest timestamp of ``event_type``."""
    return expr(f"min(event_timestamp) FILTER (WHERE event_type = '{event_type}')")


def last_event_time(event_type: str) -> Column:
    """Return an aggregate expression for the latest timestamp of ``event_type``."""
    return expr(f"max(event_timestamp) FILTER (WHERE event_type = '{event_type}')")

"""Product usage over time. ``events`` is the normalised activity log, duplicates included."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    try_divide,
    unix_date,
)

from holdfast.functions.canonical import (
    ACTIVITY_TYPES,
    INTEGRATION_ERROR,
    PLAN_STATES,
    SMS_FAILED,
    SMS_TYPES,
)
from holdfast.functions.health import ratio_or_zero
from holdfast.functions.timestamps import start_of_day, month_start
from holdfast.operators.cleaning import (
    filter_app_events_in_spans,
    count_events,
    dedupe_app_events,
    dedupe_events_in_spans,
    filter_timestamped_events,
)
from holdfast.operators.ordered import (
    SLICE_COLUMN,
    with_cumulative_aggregates,
    deal_slices,
    slice_by_week,
)
from holdfast.operators.subscriptions import compute_state_changes
from holdfast.runtime import create_small_df
from holdfast.sources.sizing import estimate_task_count
from holdfast.sources.tables import checkpoint_as_parquet

# Sketches keep 2^14 hashes: counts are exact up to that many merchants, then within about 0.8%.
_HLL_LG_CONFIG_K = 14


def _day_span_bounds(first_day: Column, n_days: Column | int) -> list[Column]:
    """Return inclusive ``span_start`` and ``span_end`` for ``n_days`` days from ``first_day``."""
    last_second = start_of_day(first_day, n_days) - expr("INTERVAL 1 SECOND")
    return [start_of_day(first_day).alias("span_start"), last_second.alias("span_end")]


def monthly_usage(events: DataFrame) -> DataFrame:
    """Count distinct events per merchant, month and type. Null timestamps give a null month."""
    # Range partitioning by merchant puts most of a group's events in one task, so partial
    # aggregation reduces them to a single count before the next shuffle.
    return (
        dedupe_app_events(events, range_by="merchant_id")
        .groupBy(
            "merchant_id",
            month_start("event_timestamp").alias("usage_month"),
            "event_type",
        )
        .agg(count("*").alias("n"))
    )


def compute_activity_rates(
    merchants: DataFrame, raw_events: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Compute SMS attempts, failure rate and errors per day over each merchant's first days."""
    spans = merchants.select(
        "merchant_id", *_day_span_bounds(col("install_date"), horizon_days)
    )
    early_events = filter_app_events_in_spans(
        raw_events, spans, *SMS_TYPES, INTEGRATION_ERROR
    )
    rates = (
        dedupe_events_in_spans(early_events)
        .groupBy("merchant_id")
        .agg(
            count_events(*SMS_TYPES).alias("sms_attempts"),
            ratio_or_zero(count_events(SMS_FAILED), count_events(*SMS_TYPES)).alias(
                "fail_rate"
            ),
            (count_events(INTEGRATION_ERROR) / max(horizon_days, 1)).alias(
                "integration_error_rate"
            ),
        )
    )
    return merchants.select("merchant_id").join(rates, "merchant_id", "left").fillna(0)


def usage_by_plan_state(billing: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and active merchants per month, type and subscription state at event time.

    This as-of join unions both logs into one timeline and forward-fills the latest state, so its
    cost is the sum of a merchant's events and state changes rather than their product. A large
    timeline is shuffled once, by merchant (and by day for hot merchants), for both deduplication
    and the forward fill.
    """
    # Model each state change as an event whose type is the new state. The synthetic id lets the
    # skew probe sample state changes too.
    state_changes = compute_state_changes(billing).selectExpr(
        "merchant_id",
        "event_timestamp",
        "plan_state AS event_type",
        "plan_state IS NOT NULL AS is_change",
        "xxhash64(merchant_id, event_timestamp) AS event_id",
    )
    timeline = filter_timestamped_events(events).unionByName(
        state_changes, allowMissingColumns=True
    )
    # Each task buffers its events twice: in the deduplication hash table and in the window sort.
    num_tasks = (
        estimate_task_count(timeline, fan_out=2)
        if estimate_task_count(timeline)
        else None
    )
    deduped = dedupe_app_events(
        slice_by_week(timeline, "event_timestamp", parts=7 if num_tasks else 1),
        "is_change",
        SLICE_COLUMN,
        dealer=partial(deal_slices, by=["merchant_id"], tasks=num_tasks),
    )
    states = PLAN_STATES.values()
    with_state_times = with_cumulative_aggregates(
        deduped,
        by=["merchant_id"],
        order=["event_timestamp", desc("is_change")],
        maxima={
            state: expr(
                f"if(is_change AND event_type = '{state}', event_timestamp, NULL)"
            )
            for state in states
        },
        tasks=num_tasks,
        dealt=True,
    )
    latest_change_sql = f"greatest({', '.join(f'{state}_before' for state in states)})"
    when_clauses = " ".join(f"WHEN {state}_before THEN '{state}'" for state in states)
    return (
        with_state_times.where("is_change IS NOT TRUE")
        .groupBy(
            month_start("event_timestamp").alias("month_start"),
            expr(
                f"CASE {latest_change_sql} {when_clauses} ELSE 'none' END AS plan_state"
            ),
            "event_type",
        )
        .agg(count("*").alias("n"), count_distinct("merchant_id").alias("n_merchants"))
    )


def count_activity_before_cancel(
    merchants: DataFrame,
    periods: DataFrame,
    raw_events: DataFrame,
    lookback_days: int = 60,
) -> DataFrame:
    """Count events per type on each day before a merchant's first subscription ended.

    Each day includes only the merchants that had installed by then.
    """
    cancellations = checkpoint_as_parquet(
        periods.where("period_no = 1 AND end_ts IS NOT NULL")
        .join(merchants, "merchant_id")
        .selectExpr(
            "merchant_id",
            "to_date(end_ts) AS end_date",
            f"least(datediff(to_date(end_ts), install_date), {lookback_days:d}) AS observed_days",
        )
        .where("observed_days > 0")
    )
    observed_counts = (
        cancellations.groupBy("observed_days")
        .count()
        .select(expr("explode(sequence(1, observed_days)) AS days_before"), "count")
        .groupBy("days_before")
        .agg(F.sum("count").alias("n_observed"))
    )
    span_bounds = _day_span_bounds(
        date_sub("end_date", "observed_days"), col("observed_days")
    )
    spans = cancellations.select("merchant_id", "end_date", *span_bounds)
    pre_cancel_events = filter_app_events_in_spans(
        raw_events, spans, *ACTIVITY_TYPES
    ).withColumn("days_before", datediff("end_date", to_date("event_timestamp")))
    activity = (
        dedupe_events_in_spans(pre_cancel_events, "days_before")
        .groupBy("days_before", "event_type")
        .agg(
            count_distinct("merchant_id").alias("n_active"),
            count("*").alias("n_events"),
        )
    )
    day_type_grid = create_small_df(
        raw_events.sparkSession,
        [
            (day, event_type)
            for day in range(1, lookback_days + 1)
            for event_type in ACTIVITY_TYPES
        ],
        "days_before int, event_type string",
    )
    return (
        day_type_grid.join(observed_counts, "days_before", "left")
        .join(activity, day_type_grid.columns, "left")
        .fillna(0)
        .withColumn("events_per_merchant", try_divide("n_events", "n_observed"))
    )


def estimate_active_merchants(
    events: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct merchants per type over the trailing ``spans`` days, per day with events.

    Each type and day gets one mergeable sketch, so the log is read once and is never shuffled.
    """
    daily_sketches = (
        filter_timestamped_events(events, *ACTIVITY_TYPES)
        .groupBy("event_type", to_date("event_timestamp").alias("event_date"))
        .agg(theta_sketch_agg("merchant_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    date_window = Window.partitionBy("event_type").orderBy(unix_date("event_date"))
    return daily_sketches.select(
        "event_type",
        "event_date",
        *(
            theta_sketch_estimate(
                theta_union_agg("sketch", _HLL_LG_CONFIG_K).over(
                    date_window.rangeBetween(1 - span, 0)
                )
            ).alias(f"active_{span}d")
            for span in spans
        ),
    )

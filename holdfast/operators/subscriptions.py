"""Paid periods and subscription states derived from the cleaned billing log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct

from holdfast.config import PRO_PRICE
from holdfast.functions.canonical import CANCEL, PLAN_STATES, UPGRADE_PRO, plan_state
from holdfast.operators.cleaning import first_event_time, filter_timestamped_events
from holdfast.operators.ordered import with_cumulative_aggregates, slice_by_range
from holdfast.sources.sizing import estimate_task_count

_MERCHANT_KEY = ["merchant_id"]
_EVENT_ORDER = ["event_timestamp", "event_id"]


def build_paid_periods(
    billing: DataFrame, default_price: float = PRO_PRICE
) -> DataFrame:
    """Return one row per period from an upgrade to the next cancel; ``end_ts`` is null while open.

    A period is always open after an upgrade and never after a cancel. An event therefore changes
    the state exactly when its type differs from the previous event's, so no sequential state
    machine is needed.
    """
    events = filter_timestamped_events(billing, UPGRADE_PRO, CANCEL).selectExpr(
        *_MERCHANT_KEY,
        *_EVENT_ORDER,
        "monthly_price",
        f"event_type = '{UPGRADE_PRO}' AS opens",
    )
    tasks = estimate_task_count(billing)
    event_struct = struct(*_EVENT_ORDER, "opens")
    sliced = slice_by_range(events, _MERCHANT_KEY, _EVENT_ORDER, tasks)
    transitions = (
        with_cumulative_aggregates(
            sliced,
            _MERCHANT_KEY,
            _EVENT_ORDER,
            maxima={"event": event_struct},
            tasks=tasks,
        )
        .where("opens != coalesce(event_before.opens, false)")
        .drop("event_before")
    )
    numbered = with_cumulative_aggregates(
        transitions,
        _MERCHANT_KEY,
        _EVENT_ORDER,
        sums={"opened": expr("int(opens)")},
        tasks=tasks,
    ).withColumn("period_no", expr("int(opened_before) + int(opens)"))
    upgrade_price = expr("max(monthly_price) FILTER (WHERE opens)")
    return (
        (numbered.repartition(tasks, "merchant_id", "period_no") if tasks else numbered)
        .groupBy("merchant_id", "period_no")
        .agg(
            expr("max(event_timestamp) FILTER (WHERE opens) AS start_ts"),
            expr("max(event_timestamp) FILTER (WHERE NOT opens) AS end_ts"),
            coalesce(upgrade_price, lit(default_price)).alias("monthly_price"),
        )
    )


def compute_state_changes(billing: DataFrame) -> DataFrame:
    """Return the ``plan_state`` per merchant and event timestamp; the highest ``event_id`` wins."""
    return (
        filter_timestamped_events(billing, *PLAN_STATES)
        .groupBy("merchant_id", "event_timestamp")
        .agg(plan_state(max_by("event_type", "event_id")).alias("plan_state"))
    )


def get_current_states(billing: DataFrame) -> DataFrame:
    """Return each merchant's latest subscription state, with its first upgrade and cancel times.

    This is a single min/max aggregation, so it also works on streams with out-of-order events.
    """
    return (
        filter_timestamped_events(billing, *PLAN_STATES)
        .groupBy("merchant_id")
        .agg(
            F.max(
                struct(*_EVENT_ORDER, "event_type", "plan_tier", "monthly_price")
            ).alias("last"),
            first_event_time(UPGRADE_PRO).alias("first_upgrade_ts"),
            first_event_time(CANCEL).alias("first_cancel_ts"),
        )
        .select(
            "merchant_id",
            plan_state(col("last.event_type")).alias("plan_state"),
            col("last.event_timestamp").alias("state_ts"),
            "last.plan_tier",
            "last.monthly_price",
            "first_upgrade_ts",
            "first_cancel_ts",
        )
    )

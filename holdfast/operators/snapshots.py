"""Weekly snapshots of trailing-window health features for every paying merchant."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from holdfast.config import AS_OF, FeatureConfig
from holdfast.functions.canonical import ACTIVITY_TYPES, DASHBOARD_VIEW
from holdfast.functions.timestamps import (
    days,
    full_days_between,
    start_of_day,
    monday_of_week,
    to_fractional_weeks,
)
from holdfast.operators.cleaning import (
    EVENT_KEY,
    count_events,
    last_event_time,
    normalize_app_events,
    filter_timestamped_events,
)
from holdfast.operators.features import COUNT_FEATURES, with_ratios
from holdfast.operators.skew import dedupe_with_bounded_tasks
from holdfast.sources.schemas import NUMERIC_FEATURES
from holdfast.sources.sizing import repartition_by_key, estimate_task_count

SNAPSHOT_LABEL = "cancels_in_30d"
LABEL_DAYS = 30


def explode_paid_weeks(periods: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return one row per merchant and ``week`` whose Monday starts inside a paid period."""
    effective_end = least("end_ts", start_of_day(lit(as_of)))
    first_week = ceil(to_fractional_weeks(col("start_ts")))
    last_week = ceil(to_fractional_weeks(effective_end)) - 1
    return periods.where(first_week <= last_week).select(
        "merchant_id",
        explode(sequence(first_week, last_week)).alias("week"),
        col("start_ts").alias("paid_from"),
        col("end_ts").alias("paid_until"),
    )


def compute_weekly_recency(
    periods: DataFrame, events: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute only each snapshot's dashboard recency, which needs neither sales nor deduplication."""
    views = (
        filter_timestamped_events(events, DASHBOARD_VIEW)
        .groupBy(
            "merchant_id",
            ceil(to_fractional_weeks(col("event_timestamp"))).alias("week"),
        )
        .agg(last_event_time(DASHBOARD_VIEW).alias("last_view"))
    )
    weeks = explode_paid_weeks(periods, as_of).unionByName(
        views, allowMissingColumns=True
    )
    return _forward_fill_last_view(weeks).select(
        "merchant_id", "snapshot_date", "days_since_last_dashboard"
    )


def build_weekly_snapshots(
    periods: DataFrame,
    events: DataFrame,
    sales: DataFrame,
    as_of: date = AS_OF,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Build the numeric features and cancellation label as of the start of each paid Monday."""
    return _build_snapshots(
        explode_paid_weeks(periods, as_of), events, sales, as_of, config
    )


def build_snapshots_for_week(
    periods: DataFrame,
    raw_events: DataFrame,
    sales: DataFrame,
    monday: date,
    as_of: date = AS_OF,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Build one Monday's rows of :func:`build_weekly_snapshots`, reading only the relevant facts."""
    if monday.weekday() != 0:
        raise ValueError(f"snapshots are taken on Mondays, and {monday} is not one")
    window_start = monday - timedelta(days=config.window_days)
    # Filter on the raw string to allow predicate pushdown. A two-day margin covers any time zone.
    is_before_cutoff = col("event_timestamp") < str(monday + timedelta(days=2))
    events = normalize_app_events(raw_events.where(is_before_cutoff)).where(
        (col("event_type") == DASHBOARD_VIEW)
        | (to_date("event_timestamp") >= window_start)
    )
    recent_sales = sales.where(col("event_date").between(window_start, monday))
    paid_weeks = explode_paid_weeks(periods, as_of).where(
        monday_of_week(col("week")) == monday
    )
    return _build_snapshots(paid_weeks, events, recent_sales, as_of, config)


def _build_snapshots(
    paid_weeks: DataFrame,
    events: DataFrame,
    sales: DataFrame,
    as_of: date,
    config: FeatureConfig,
) -> DataFrame:
    """Build the snapshots for the given rows of :func:`explode_paid_weeks`.

    Facts are never joined to snapshot dates. Those that fall in the same snapshot windows are
    pre-aggregated, which leaves two rows per merchant and week, and only these rows are exploded.
    """

    def snapshot_week_bounds(start_ts: Column, known_at: Column) -> list[Column]:
        return [
            ceil(to_fractional_weeks(known_at)).alias("first_week"),
            floor(to_fractional_weeks(start_ts + days(config.window_days))).alias(
                "last_week"
            ),
        ]

    group_keys = "merchant_id", "first_week", "last_week"

    def aggregate_usage(df: DataFrame) -> DataFrame:
        """Deduplicate and count events in one shuffle, as duplicates share the same week bounds."""
        distinct_events = df.select(*EVENT_KEY, "first_week", "last_week").distinct()
        return distinct_events.groupBy(*group_keys).agg(
            *(
                count_events(event_type).alias(name)
                for name, event_type in COUNT_FEATURES.items()
            ),
            last_event_time(DASHBOARD_VIEW).alias("last_view"),
        )

    def aggregate_sales(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("recovered_sales_nzd").alias("recovered_sales_30d")
        )

    event_ts = col("event_timestamp")
    windowed_events = filter_timestamped_events(events, *ACTIVITY_TYPES).select(
        "*", *snapshot_week_bounds(event_ts, event_ts)
    )
    windowed_sales = sales.select(
        "*",
        *snapshot_week_bounds(
            start_of_day("event_date"), start_of_day("event_date", 1)
        ),
    )
    usage = dedupe_with_bounded_tasks(
        windowed_events, group_keys, aggregate_usage, "event_id"
    )
    revenue = dedupe_with_bounded_tasks(
        windowed_sales, group_keys, aggregate_sales, "id"
    )

    # If the window is shorter than a week, some facts fall in no window and only affect recency.
    exploded_week = expr(
        "explode(sequence(first_week, greatest(first_week, last_week)))"
    )
    facts = usage.unionByName(revenue, allowMissingColumns=True).unionByName(
        paid_weeks.withColumnRenamed("week", "first_week"), allowMissingColumns=True
    )
    weeks = (
        repartition_by_key(facts, estimate_task_count(events, sales), "merchant_id")
        .withColumn("week", exploded_week)
        .groupBy("merchant_id", "week")
        .agg(
            *(
                expr(
                    f"coalesce(sum({name}) FILTER (WHERE week <= last_week), 0) AS {name}"
                )
                for name in (*COUNT_FEATURES, "recovered_sales_30d")
            ),
            *(
                F.max(name).alias(name)
                for name in ("last_view", "paid_from", "paid_until")
            ),
        )
    )

    label_ts = start_of_day("snapshot_date", LABEL_DAYS)
    cancel_label = (col("paid_until") <= label_ts).eqNullSafe(True).cast("int")
    snapshots = _forward_fill_last_view(weeks).withColumn("is_pro_by_pred", lit(1))
    return with_ratios(snapshots, config.pro_price).select(
        "merchant_id",
        "snapshot_date",
        datediff("snapshot_date", to_date("paid_from")).alias("tenure_days"),
        *NUMERIC_FEATURES,
        when(label_ts < start_of_day(lit(as_of)), cancel_label).alias(SNAPSHOT_LABEL),
    )


def _forward_fill_last_view(weeks: DataFrame) -> DataFrame:
    """Forward-fill the latest dashboard view to compute recency, keeping only paid weeks.

    The window function sees at most two rows per merchant and calendar week.
    """
    latest_view = F.max("last_view").over(
        Window.partitionBy("merchant_id").orderBy("week")
    )
    return (
        weeks.withColumn("snapshot_date", monday_of_week(col("week")))
        .withColumn(
            "days_since_last_dashboard",
            full_days_between(latest_view, start_of_day("snapshot_date")),
        )
        .where("paid_from IS NOT NULL")
    )

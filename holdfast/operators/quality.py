"""Data quality reports for the event logs, the delivery feed and the sales time series."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    to_date,
    when,
)

from holdfast.functions.canonical import (
    APP_TYPE_RULES,
    SUBSCRIPTION_TYPE_RULES,
    canonical_app_type,
    canonical_subscription_type,
    first_matching_rule,
)
from holdfast.functions.timestamps import start_of_day, normalize_timestamp
from holdfast.operators.cleaning import (
    APP_VIEW,
    SUBSCRIPTION_VIEW,
    dedupe_events,
    normalize_app_events,
)
from holdfast.operators.features import compute_billing_milestones
from holdfast.operators.ordered import rank_by_count
from holdfast.operators.skew import lookup_join
from holdfast.sources.schemas import APP_EVENTS, SALES, SUBSCRIPTION_EVENTS


def count_event_types(clean_events: DataFrame) -> DataFrame:
    """Count cleaned app events by type."""
    return clean_events.groupBy("event_type").agg(count("*").alias("n"))


def count_plan_events(billing: DataFrame) -> DataFrame:
    """Count cleaned billing events by plan tier and type. Null tiers form their own group."""
    return billing.groupBy("plan_tier", "event_type").agg(count("*").alias("n"))


def count_clean_values(billing: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Return value counts for both event logs, most frequent first.

    Unrecognised spellings show up as rare values.
    """
    counts = count_plan_events(billing).withColumn("view_name", lit(SUBSCRIPTION_VIEW))
    counts = counts.unionByName(
        count_event_types(clean_events).withColumn("view_name", lit(APP_VIEW)),
        allowMissingColumns=True,
    )
    return (
        rank_by_count(counts, by=["view_name"], item=["plan_tier", "event_type"])
        .select("view_name", "plan_tier", "event_type", "n", "position")
        .orderBy("view_name", "position")
    )


def audit_spellings(raw_billing: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Report each raw event type's canonical form, invalid timestamps and dropped row count."""
    deduped_counts = (
        dedupe_events(
            normalize_app_events(raw_events.withColumn("raw_type", col("event_type")))
        )
        .groupBy("raw_type")
        .agg(count("*").alias("n_kept"))
    )
    app_summary = _summarize_spellings(
        APP_EVENTS.name, raw_events, canonical_app_type, APP_TYPE_RULES
    )
    app_summary = app_summary.join(deduped_counts, "raw_type", "left").selectExpr(
        *app_summary.columns, "n_rows - coalesce(n_kept, 0) AS n_dropped"
    )
    billing_summary = _summarize_spellings(
        SUBSCRIPTION_EVENTS.name,
        raw_billing,
        canonical_subscription_type,
        SUBSCRIPTION_TYPE_RULES,
    )
    return app_summary.unionByName(billing_summary.selectExpr("*", "0L AS n_dropped"))


def _summarize_spellings(
    table_name: str,
    events: DataFrame,
    canonicalize: Callable[[Column], Column],
    rules: Mapping[str, str],
) -> DataFrame:
    raw_type = col("raw_type")
    has_invalid_ts = normalize_timestamp(col("event_timestamp")).isNull()
    return (
        events.groupBy(col("event_type").alias("raw_type"))
        .agg(count("*").alias("n_rows"), count_if(has_invalid_ts).alias("n_bad_time"))
        .select(
            lit(table_name).alias("table_name"),
            raw_type,
            canonicalize(raw_type).alias("event_type"),
            first_matching_rule(raw_type, rules).isNotNull().alias("recognised"),
            "n_rows",
            "n_bad_time",
        )
    )


def compute_arrival_lags(
    deliveries: DataFrame, prediction_frame: DataFrame
) -> DataFrame:
    """Count deliveries by table and arrival lag band.

    ``n_missed_cutoff`` counts events that occurred by the merchant's ``prediction_ts`` but arrived
    after it.
    """
    parsed = deliveries.withColumn(
        "happened", normalize_timestamp(col("event_timestamp"))
    )
    cutoffs = prediction_frame.select("merchant_id", "prediction_ts")
    band = """CASE WHEN happened IS NULL THEN 'unreadable'
                   WHEN received_at < happened THEN 'early'
                   WHEN received_at < happened + INTERVAL 1 HOUR THEN 'under_1h'
                   WHEN received_at < happened + INTERVAL 1 DAY THEN 'under_1d'
                   WHEN received_at < happened + INTERVAL 7 DAYS THEN 'under_7d'
                   ELSE 'later' END AS band"""
    missed_cutoff = expr("happened <= prediction_ts AND received_at > prediction_ts")
    return (
        lookup_join(parsed, cutoffs, "merchant_id", spread_by="delivery_id", how="left")
        .groupBy("table_name", expr(band))
        .agg(count("*").alias("n"), count_if(missed_cutoff).alias("n_missed_cutoff"))
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy("table_name"))
        )
        .select("table_name", "band", "n", "share", "n_missed_cutoff")
    )


def find_sales_date_gaps(sales: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each merchant's first and last sales date."""
    # Deduplicate first, so each merchant's window partition has at most one row per date.
    next_date = lead("event_date").over(
        Window.partitionBy("merchant_id").orderBy("event_date")
    )
    return (
        sales.select("merchant_id", "event_date")
        .distinct()
        .withColumn("following", next_date)
        .selectExpr(
            "merchant_id",
            "date_add(event_date, 1) AS gap_start",
            "date_sub(following, 1) AS gap_end",
            "datediff(following, event_date) - 1L AS n_days",
        )
        .where("n_days > 0")
    )


def censor_after_cancel(
    billing: DataFrame, raw_events: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the raw app events and sales that precede each merchant's first cancellation.

    Events with an unparseable timestamp are kept. Sales on or after the cancellation date are
    dropped.
    """

    def to_common_schema(
        table_name: str, df: DataFrame, key: str, event_time: Column
    ) -> DataFrame:
        return df.select(
            lit(table_name).alias("table_name"),
            col(key).alias("row_id"),
            "merchant_id",
            event_time.alias("event_time"),
        )

    parsed_ts = normalize_timestamp(col("event_timestamp"))
    facts = to_common_schema(
        APP_EVENTS.name, raw_events, APP_EVENTS.key, parsed_ts
    ).unionByName(
        to_common_schema(SALES.name, sales, SALES.key, start_of_day("event_date"))
    )
    cancels = compute_billing_milestones(billing).selectExpr(
        "merchant_id", "first_cancel_ts AS cancel_ts"
    )
    sales_cutoff = when(
        col("table_name") == SALES.name, start_of_day(to_date("cancel_ts"))
    )
    is_censored = col("event_time") >= coalesce(sales_cutoff, "cancel_ts")
    return (
        lookup_join(
            facts, cancels.dropna(), "merchant_id", spread_by="row_id", how="left"
        )
        .where(~is_censored.eqNullSafe(True))
        .select(*facts.columns, "cancel_ts")
    )

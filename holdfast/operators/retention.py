"""Merchant conversion, retention, churn and recurring revenue metrics.

Window functions here run over aggregates (one row per month pair or duration in days), never over
raw events.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    least,
    lit,
    product,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.config import AS_OF, BILLING_CYCLE_DAYS
from holdfast.functions.canonical import CANCEL, TRIAL_START, UPGRADE_PRO
from holdfast.functions.timestamps import month_start
from holdfast.operators.cleaning import (
    first_event_time,
    last_event_time,
    filter_timestamped_events,
)
from holdfast.operators.features import compute_billing_milestones
from holdfast.operators.skew import lookup_join
from holdfast.runtime import checkpoint

# Inclusive range of days after install in which cancellations peak.
RETENTION_CLIFF = (60, 90)

_SPAN_COLUMNS = ("is_first", "start_month", "end_month")


def compute_tenure_buckets(
    merchants: DataFrame, billing: DataFrame, cliff: tuple[int, int] = RETENTION_CLIFF
) -> DataFrame:
    """Count first cancellations before, within and after the retention cliff."""
    cliff_start, cliff_end = cliff
    return (
        merchants.join(compute_billing_milestones(billing), "merchant_id")
        .selectExpr("datediff(to_date(first_cancel_ts), install_date) AS tenure")
        .selectExpr(
            f"count_if(tenure < {cliff_start:d}) AS before_cliff",
            f"count_if(tenure BETWEEN {cliff_start:d} AND {cliff_end:d}) AS within_cliff",
            f"count_if(tenure > {cliff_end:d}) AS after_cliff",
            "count(tenure) AS total",
        )
        .unpivot("total", None, "bucket", "n")
        .select("bucket", "n", try_divide("n", "total").alias("share"))
    )


def _to_month_spans(periods: DataFrame) -> DataFrame:
    return periods.select(
        "merchant_id",
        "monthly_price",
        expr("period_no = 1 AS is_first"),
        month_start("start_ts").alias("start_month"),
        month_start("end_ts").alias("end_month"),
    )


def _explode_months(spans: DataFrame, first_month: str) -> DataFrame:
    """Explode aggregated spans to one row per ``month``, from ``first_month`` to the latest one."""
    last_month = "max(greatest(start_month, end_month)) OVER ()"
    return (
        spans.withColumn(
            "last_age", expr(f"int(months_between({last_month}, {first_month}))")
        )
        .withColumn("months_since", expr("explode(sequence(0, last_age))"))
        .withColumn("month", add_months(first_month, "months_since"))
        .selectExpr(
            "*",
            "start_month < month AND coalesce(end_month >= month, true) AS open_at_start",
            "start_month <= month AND coalesce(end_month > month, true) AS open_at_close",
        )
    )


def compute_mrr_movements(periods: DataFrame) -> DataFrame:
    """Compute opening, new, returning, churned and closing MRR for each month."""
    spans = (
        _to_month_spans(periods)
        .groupBy(*_SPAN_COLUMNS)
        .agg(F.sum("monthly_price").alias("mrr"), count("*").alias("n"))
    )
    return (
        _explode_months(spans, "start_month")
        .groupBy(col("month").alias("month_start"))
        .agg(
            expr("sum(if(open_at_start, mrr, 0)) AS opening_mrr"),
            expr("sum(if(start_month = month AND is_first, mrr, 0)) AS new_mrr"),
            expr(
                "sum(if(start_month = month AND NOT is_first, mrr, 0)) AS returning_mrr"
            ),
            expr("sum(if(end_month = month, mrr, 0)) AS churned_mrr"),
            expr("sum(if(open_at_close, mrr, 0)) AS closing_mrr"),
            expr("sum(if(open_at_close, n, 0)) AS n_closing"),
        )
    )


def build_retention_triangle(periods: DataFrame) -> DataFrame:
    """Compute month-end retention for each monthly cohort of new Pro merchants."""
    # Duplicate spans start and end within one month, so they are never active at month end.
    # Deduplicating them is safe and bounds each merchant's window by the number of months.
    spans = (
        _to_month_spans(periods)
        .select("merchant_id", *_SPAN_COLUMNS)
        .distinct()
        .withColumn(
            "cohort_month", F.min("start_month").over(Window.partitionBy("merchant_id"))
        )
        .groupBy("cohort_month", *_SPAN_COLUMNS)
        .agg(count("*").alias("n"))
    )
    return (
        _explode_months(spans, "cohort_month")
        .groupBy("cohort_month", "months_since")
        .agg(
            expr("sum(if(is_first, n, 0)) AS cohort_size"),
            expr("sum(if(open_at_close, n, 0)) AS n_retained"),
        )
        .withColumn("retention", expr("n_retained / cohort_size"))
    )


def build_conversion_funnel(merchants: DataFrame, billing: DataFrame) -> DataFrame:
    """Build the install, trial, upgrade and cancellation funnel by install month and channel."""
    milestones = (
        filter_timestamped_events(billing, TRIAL_START, CANCEL)
        .groupBy("merchant_id")
        .agg(
            first_event_time(TRIAL_START).alias("trial"),
            last_event_time(CANCEL).alias("last_cancel"),
        )
        .where("trial IS NOT NULL")
    )
    conversions = (
        lookup_join(
            filter_timestamped_events(billing, UPGRADE_PRO),
            milestones,
            "merchant_id",
            spread_by="event_id",
        )
        .where("event_timestamp >= trial")
        .groupBy("merchant_id")
        .agg(F.min("event_timestamp").alias("conversion"))
    )
    # The exact median is safe for large groups: it keeps one counter per distinct number of days.
    return (
        merchants.join(milestones, "merchant_id", "left")
        .join(conversions, "merchant_id", "left")
        .groupBy(
            month_start("install_date").alias("install_month"), "acquisition_channel"
        )
        .agg(
            expr("count(*) AS n_installed"),
            expr("count(trial) AS n_trial"),
            expr("count(conversion) AS n_upgraded"),
            expr("count_if(last_cancel >= conversion) AS n_cancelled"),
            expr("try_divide(count(conversion), count(trial)) AS conversion_rate"),
            expr(
                "median(datediff(to_date(conversion), install_date)) AS median_days_to_upgrade"
            ),
        )
    )


def estimate_survival_curve(
    merchants: DataFrame,
    periods: DataFrame,
    by: str = "acquisition_channel",
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of first subscriptions.

    Subscriptions still active at ``as_of`` are right-censored.
    """
    start = to_date("start_ts")
    end = to_date("end_ts")
    cutoff = lit(as_of)
    is_cancelled = (end < cutoff).eqNullSafe(True)
    survival_window = Window.partitionBy(by).orderBy("duration_days")
    at_risk_window = Window.partitionBy(by).orderBy(desc("duration_days"))
    return (
        periods.where((col("period_no") == 1) & (start < cutoff))
        .join(merchants, "merchant_id")
        .groupBy(by, datediff(least(end, cutoff), start).alias("duration_days"))
        .agg(
            count_if(is_cancelled).alias("n_cancelled"),
            count_if(~is_cancelled).alias("n_censored"),
        )
        .withColumn(
            "n_at_risk", F.sum(expr("n_cancelled + n_censored")).over(at_risk_window)
        )
        .withColumn("hazard", expr("n_cancelled / n_at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(survival_window))
        .select(
            by,
            "duration_days",
            "n_at_risk",
            "n_cancelled",
            "n_censored",
            "hazard",
            "survival",
        )
    )


def estimate_lifetime_value(
    merchants: DataFrame,
    periods: DataFrame,
    by: str = "acquisition_channel",
    days: int = 365,
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate the paid days and revenue of a new subscription over its first ``days`` days.

    Expected paid days are the area under the group's curve from :func:`estimate_survival_curve`.
    Past the group's longest observed duration, the curve is extrapolated with the hazards pooled
    across all groups, and past those with the mean pooled hazard. Revenue uses the mean price of
    the group's first subscriptions.
    """
    curve = checkpoint(
        estimate_survival_curve(merchants, periods, by, as_of).withColumn(
            "cohort", struct(by)
        )
    )
    at_risk = "sum(n) OVER (ORDER BY duration_days DESC)"
    pooled_hazards = (
        curve.groupBy("duration_days")
        .agg(
            F.sum("n_cancelled").alias("lost"),
            expr("sum(n_cancelled + n_censored) AS n"),
        )
        .selectExpr("*", f"lost / {at_risk} AS pooled_hazard")
    )
    max_duration, mean_hazard = pooled_hazards.selectExpr(
        "max(duration_days)", "sum(lost) / sum(n * (duration_days + 1))"
    ).first()
    cohort_stats = (
        periods.where((col("period_no") == 1) & (to_date("start_ts") < as_of))
        .join(merchants, "merchant_id")
        .groupBy(struct(by).alias("cohort"))
        .agg(
            count("*").alias("n_subscriptions"),
            avg("monthly_price").alias("monthly_price"),
        )
        .join(
            curve.groupBy("cohort").agg(
                F.max("duration_days").alias("longest_observed_days")
            ),
            "cohort",
        )
    )
    duration = col("duration_days")
    hazard = (
        when(duration <= col("longest_observed_days"), col("hazard"))
        .when(duration <= lit(max_duration), col("pooled_hazard"))
        .otherwise(mean_hazard)
    )
    survival_window = Window.partitionBy("cohort").orderBy(duration)
    return (
        cohort_stats.withColumn(
            "duration_days", expr(f"explode(sequence(0, {days:d} - 1, 1))")
        )
        .join(curve, ["cohort", "duration_days"], "left")
        .join(pooled_hazards, "duration_days", "left")
        .withColumn(
            "still_paying", product(1 - zeroifnull(hazard)).over(survival_window)
        )
        .groupBy(
            f"cohort.{by}", "n_subscriptions", "longest_observed_days", "monthly_price"
        )
        .agg(F.sum("still_paying").alias("expected_paid_days"))
        .withColumn(
            "expected_revenue",
            expr(f"expected_paid_days * monthly_price / {BILLING_CYCLE_DAYS}"),
        )
    )


def compute_winback_rates(
    periods: DataFrame, horizons: Sequence[int] = (30, 60, 90), as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of each month's cancelled merchants that resubscribed within each horizon.

    A merchant with several cancellations in a month counts once, and is won back if it resubscribed
    after any of them. A cancellation only counts towards a horizon once that many days have
    elapsed, which keeps recent months comparable.
    """
    next_periods = periods.selectExpr(
        "merchant_id", "period_no - 1 AS period_no", "start_ts AS back_ts"
    )
    cancel_date = to_date("end_ts")
    is_won_back = datediff(to_date("back_ts"), cancel_date) <= col("within_days")
    return (
        periods.join(next_periods, ["merchant_id", "period_no"], "left")
        .withColumn("within_days", explode(lit(sorted(set(horizons)))))
        .where(date_add(cancel_date, "within_days") < as_of)
        .groupBy(
            month_start("end_ts").alias("cancel_month"), "within_days", "merchant_id"
        )
        .agg(bool_or(is_won_back).alias("came_back"))
        .groupBy("cancel_month", "within_days")
        .agg(count("*").alias("n_cancelled"), count_if("came_back").alias("n_returned"))
        .withColumn("winback_rate", expr("n_returned / n_cancelled"))
    )

"""Build the point-in-time feature table.

An assessment is a merchant at a prediction timestamp. Features are computed as of that timestamp.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    to_date,
    when,
)

from holdfast.config import AS_OF, FeatureConfig
from holdfast.functions.canonical import (
    ACTIVITY_TYPES,
    CANCEL,
    DASHBOARD_VIEW,
    INTEGRATION_ERROR,
    SMS_FAILED,
    SMS_SENT,
    UPGRADE_PRO,
)
from holdfast.functions.health import roi_ratio, sms_fail_rate
from holdfast.functions.timestamps import days, full_days_between, start_of_day
from holdfast.operators.cleaning import (
    EVENT_KEY,
    filter_app_events_in_spans,
    clean_subscription_events,
    dedupe_events_in_spans,
    first_event_time,
    last_event_time,
    filter_timestamped_events,
)
from holdfast.operators.skew import lookup_join, get_salt_columns
from holdfast.sources.schemas import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    LABEL,
    NUMERIC_FEATURES,
)
from holdfast.sources.tables import Tables

COUNT_FEATURES = {
    "dashboard_views_30d": DASHBOARD_VIEW,
    "sms_sent_30d": SMS_SENT,
    "sms_failed_30d": SMS_FAILED,
    "integration_errors_30d": INTEGRATION_ERROR,
}

USABLE = "usable"

_ASSESSMENT_KEY = ["merchant_id", "prediction_ts"]


def build_prediction_frame(
    merchants: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return each merchant with its prediction and label timestamps, both at midnight."""
    return merchants.select(
        "merchant_id",
        "install_date",
        start_of_day("install_date", config.prediction_day).alias("prediction_ts"),
        start_of_day("install_date", config.label_horizon_days).alias("label_ts"),
        *CATEGORICAL_FEATURES,
    )


def compute_billing_milestones(billing: DataFrame) -> DataFrame:
    """Compute ``first_upgrade_ts`` and ``first_cancel_ts`` per merchant from the cleaned log."""
    return (
        filter_timestamped_events(billing, UPGRADE_PRO, CANCEL)
        .groupBy("merchant_id")
        .agg(
            first_event_time(UPGRADE_PRO).alias("first_upgrade_ts"),
            first_event_time(CANCEL).alias("first_cancel_ts"),
        )
    )


def with_early_cancels(assessments: DataFrame, billing: DataFrame) -> DataFrame:
    """Add the :func:`compute_billing_milestones` columns and ``cancelled_by_pred``."""
    return assessments.join(
        compute_billing_milestones(billing), "merchant_id", "left"
    ).withColumn(
        "cancelled_by_pred", expr("coalesce(first_cancel_ts <= prediction_ts, false)")
    )


def with_labels(assessments: DataFrame, billing: DataFrame) -> DataFrame:
    """Add the Pro flag and the churn label to the output of :func:`with_early_cancels`.

    A cancellation does not clear the Pro flag, and it counts as churn however early it occurs.
    """
    return with_early_cancels(assessments, billing).withColumns(
        {
            "is_pro_by_pred": expr("if(first_upgrade_ts <= prediction_ts, 1, 0)"),
            LABEL: expr("if(first_cancel_ts <= label_ts, 1, 0)"),
        }
    )


def label_status(as_of: date = AS_OF) -> Column:
    """Classify a labelled row as usable for training, or give the reason it is not.

    A row is usable if the merchant had not cancelled by prediction time and the label window
    closed before ``as_of``.
    """
    return (
        when(col("cancelled_by_pred"), "cancelled_before_prediction")
        .when(col("label_ts") >= start_of_day(lit(as_of)), "label_unfinished")
        .otherwise(USABLE)
    )


def select_feature_events(
    assessments: DataFrame, raw_events: DataFrame, window_days: int = 30
) -> DataFrame:
    """Select the normalised app events that features depend on, joined to their assessments.

    These are the events ``in_window`` (both bounds inclusive) and all earlier dashboard views.
    """
    events = filter_app_events_in_spans(
        raw_events, _build_assessment_spans(assessments), *ACTIVITY_TYPES
    )
    return _filter_feature_events(
        events.select(*EVENT_KEY, "prediction_ts", *get_salt_columns(events)),
        window_days,
    )


def compute_windowed_usage(feature_events: DataFrame) -> DataFrame:
    """Compute the count features and ``last_dashboard_ts`` per assessment.

    Takes the output of :func:`select_feature_events`. The first aggregation deduplicates events
    and collapses all views from before the window into one row.
    """
    in_window_ts = expr("if(in_window, event_timestamp, NULL)")
    grouped = feature_events.groupBy(
        *_ASSESSMENT_KEY,
        *get_salt_columns(feature_events),
        "event_type",
        "in_window",
        in_window_ts,
    )
    return _aggregate_usage(
        grouped.agg(F.max("event_timestamp").alias("event_timestamp"))
    )


def compute_usage_from_clean_events(
    assessments: DataFrame, clean_events: DataFrame, window_days: int
) -> DataFrame:
    """Compute the same result as :func:`compute_windowed_usage` from an already cleaned log."""
    events = filter_timestamped_events(clean_events, *ACTIVITY_TYPES)
    joined = lookup_join(
        events, assessments.select(_ASSESSMENT_KEY), "merchant_id", "event_timestamp"
    )
    return _aggregate_usage(_filter_feature_events(joined, window_days))


def _build_assessment_spans(assessments: DataFrame, *extra_columns: str) -> DataFrame:
    span_bounds = (
        "CAST(NULL AS timestamp_ntz) AS span_start",
        "prediction_ts AS span_end",
    )
    return assessments.selectExpr(*_ASSESSMENT_KEY, *extra_columns, *span_bounds)


def _filter_feature_events(events: DataFrame, window_days: int) -> DataFrame:
    in_window = col("event_timestamp") >= col("prediction_ts") - days(window_days)
    return events.withColumn("in_window", in_window).where(
        f"event_timestamp <= prediction_ts AND (in_window OR event_type = '{DASHBOARD_VIEW}')"
    )


def _aggregate_usage(events: DataFrame, count_expr: str = "1") -> DataFrame:
    """Aggregate usage per assessment.

    Each input row represents ``count_expr`` distinct events and holds their latest timestamp.
    """
    return events.groupBy(_ASSESSMENT_KEY).agg(
        *(
            expr(
                f"sum(if(in_window AND event_type = '{event_type}', {count_expr}, 0)) AS {name}"
            )
            for name, event_type in COUNT_FEATURES.items()
        ),
        last_event_time(DASHBOARD_VIEW).alias("last_dashboard_ts"),
    )


def compute_windowed_revenue(
    assessments: DataFrame, sales: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute ``recovered_sales_30d`` and its two components for each assessment with sales.

    Both boundary dates are included, although sales on the last one occur after the midnight
    prediction timestamp. ``leaked_sales`` is that date's total and ``safe_sales_30d`` is the rest.
    """
    prediction_dates = assessments.selectExpr(
        *_ASSESSMENT_KEY, "to_date(prediction_ts) AS prediction_date"
    )
    return (
        lookup_join(sales, prediction_dates, "merchant_id", spread_by="id")
        .withColumn("age", datediff("prediction_date", "event_date"))
        .where(col("age").between(0, window_days))
        .groupBy(_ASSESSMENT_KEY)
        .agg(
            expr("sum(recovered_sales_nzd) AS recovered_sales_30d"),
            expr("sum(if(age > 0, recovered_sales_nzd, 0)) AS safe_sales_30d"),
            expr("sum(if(age = 0, recovered_sales_nzd, 0)) AS leaked_sales"),
        )
    )


def with_ratios(measures: DataFrame, pro_price: float) -> DataFrame:
    """Add the SMS failure rate and ROI ratio, derived from the counts, sales and Pro flag."""
    roi = roi_ratio(col("recovered_sales_30d"), col("is_pro_by_pred"), pro_price)
    return measures.withColumns(
        {
            "sms_fail_rate_30d": sms_fail_rate("sms_failed_30d", "sms_sent_30d"),
            "roi_ratio_30d": roi,
        }
    )


def join_features(
    labelled: DataFrame, usage: DataFrame, revenue: DataFrame, pro_price: float
) -> DataFrame:
    """Join usage and revenue to labelled assessments, filling missing counts and sales with zero.

    All three inputs have one row per assessment, so the joins cannot fan out.
    """
    measures = (
        labelled.join(usage, _ASSESSMENT_KEY, "left")
        .join(revenue, _ASSESSMENT_KEY, "left")
        .fillna(0, [*COUNT_FEATURES, "recovered_sales_30d"])
    )
    recency = full_days_between(col("last_dashboard_ts"), col("prediction_ts"))
    return with_ratios(measures, pro_price).withColumn(
        "days_since_last_dashboard", recency
    )


def build_labelled_features(
    tables: Tables,
    config: FeatureConfig = FeatureConfig(),
    assessments: DataFrame | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Build labels and features for ``assessments``, which defaults to one per merchant.

    ``usage`` is computed from the raw activity log unless provided.
    """
    if assessments is None:
        assessments = build_prediction_frame(tables.merchants, config)
    if usage is None:
        usage = compute_windowed_usage(
            select_feature_events(assessments, tables.app_events, config.window_days)
        )
    return join_features(
        with_labels(assessments, clean_subscription_events(tables.subscription_events)),
        usage,
        compute_windowed_revenue(assessments, tables.sales, config.window_days),
        config.pro_price,
    )


def build_health_features(
    tables: Tables, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """The feature table: one row per merchant, Pro or not."""
    return build_labelled_features(tables, config).select(*FEATURE_COLUMNS)


def features_by_prediction_day(
    tables: Tables,
    prediction_days: Sequence[int],
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Build the feature table for several prediction days in one scan of the fact tables.

    Events are joined, parsed and deduplicated once, and only their daily counts are fanned out.
    Windows end at midnight inclusive, so events at exactly midnight are counted separately from
    the rest of their day.
    """

    def explode_prediction_days(df: DataFrame) -> DataFrame:
        df = df.withColumn("prediction_day", explode(lit(sorted(set(prediction_days)))))
        return df.withColumn(
            "prediction_ts", start_of_day("install_date", col("prediction_day"))
        )

    latest_assessments = build_prediction_frame(
        tables.merchants, replace(config, prediction_day=max(prediction_days))
    )
    spans = _build_assessment_spans(latest_assessments, "install_date")
    event_date = to_date("event_timestamp")
    daily_counts = (
        dedupe_events_in_spans(
            filter_app_events_in_spans(tables.app_events, spans, *ACTIVITY_TYPES),
            "install_date",
        )
        .groupBy(
            "merchant_id",
            "install_date",
            "event_type",
            event_date,
            start_of_day(event_date) == col("event_timestamp"),
        )
        .agg(count("*").alias("n"), F.max("event_timestamp").alias("event_timestamp"))
    )
    usage = _aggregate_usage(
        _filter_feature_events(
            explode_prediction_days(daily_counts), config.window_days
        ),
        "n",
    )
    return build_labelled_features(
        tables, config, explode_prediction_days(latest_assessments), usage
    ).select("prediction_day", *FEATURE_COLUMNS)


def label_merchants(
    tables: Tables, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return categorical features, the Pro flag and the label without reading events or sales.

    Only the merchant table and the billing log are scanned.
    """
    return with_labels(
        build_prediction_frame(tables.merchants, config),
        clean_subscription_events(tables.subscription_events),
    )


def filter_pro_merchants(features: DataFrame) -> DataFrame:
    """Keep the merchants that had upgraded to Pro by prediction time."""
    return features.where("is_pro_by_pred = 1")


def training_cohort(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the Pro merchants' model inputs and label, followed by any ``extra_columns``."""
    return filter_pro_merchants(features).select(
        "merchant_id", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL, *extra_columns
    )


def unpivot_features(
    cohort: DataFrame, *id_columns: str, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per merchant and numeric feature."""
    as_doubles = cohort.selectExpr(
        *id_columns, *(f"double({name}) AS {name}" for name in features)
    )
    return as_doubles.unpivot(list(id_columns), list(features), "feature", "value")


def unpivot_categories(
    cohort: DataFrame,
    *id_columns: str,
    categories: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Unpivot to one (``category``, ``value``) row per merchant and categorical column."""
    return cohort.unpivot(list(id_columns), list(categories), "category", "value")

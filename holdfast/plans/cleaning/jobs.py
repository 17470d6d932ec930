"""Jobs that publish the cleaned logs and report on the quality of the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.config import FeatureConfig
from holdfast.operators import cleaning, quality
from holdfast.operators.features import build_prediction_frame
from holdfast.operators.validation import dedupe_deliveries
from holdfast.plans.inputs import JobInputs
from holdfast.sources.schemas import (
    APP_EVENTS,
    DELIVERY_COLUMNS,
    SUBSCRIPTION_EVENTS,
    union_all,
)
from holdfast.sources.tables import register_temp_view


def clean_subscription_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the billing log, with UTC times and canonical names, as ``v_sub_events_clean``."""
    return register_temp_view(
        JobInputs(spark, data_dir).billing(), cleaning.SUBSCRIPTION_VIEW
    )


def clean_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the activity log, cleaned and without repeats, as ``v_app_events_clean``."""
    events = cleaning.clean_app_events(JobInputs(spark, data_dir).app_events)
    return register_temp_view(events, cleaning.APP_VIEW)


def verify_clean_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for both cleaned logs, to reveal spellings that were not normalized."""
    inputs = JobInputs(spark, data_dir)
    events = cleaning.clean_app_events(inputs.app_events)
    return quality.count_clean_values(inputs.billing(), events)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw spelling's normalized value, invalid timestamps and dropped duplicates."""
    inputs = JobInputs(spark, data_dir)
    return quality.audit_spellings(inputs.subscription_events, inputs.app_events)


def late_arrival_profile(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Measure event arrival lag, and how many events missed their merchant's prediction time."""
    inputs = JobInputs(spark, data_dir)
    deliveries = union_all(
        inputs.staged(spec)
        .select(*DELIVERY_COLUMNS, "merchant_id", "event_timestamp")
        .withColumn("table_name", lit(spec.staged_name))
        for spec in (SUBSCRIPTION_EVENTS, APP_EVENTS)
    )
    prediction_frame = build_prediction_frame(inputs.merchants, config)
    return quality.compute_arrival_lags(dedupe_deliveries(deliveries), prediction_frame)


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing dates in each merchant's daily sales."""
    return quality.find_sales_date_gaps(JobInputs(spark, data_dir).sales)


def censor_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the activity and sales from before each merchant's first cancellation."""
    inputs = JobInputs(spark, data_dir)
    return quality.censor_after_cancel(
        inputs.billing(), inputs.app_events, inputs.sales
    )

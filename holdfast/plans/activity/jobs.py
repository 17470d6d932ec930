"""Jobs that report on app usage and failures."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import activity, friction
from holdfast.operators.skew import find_heavy_hitters
from holdfast.plans.inputs import JobInputs


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's cleaned events per calendar month and type."""
    return activity.monthly_usage(JobInputs(spark, data_dir).events())


def activity_rates(
    spark: SparkSession, data_dir: str, horizon_days: int = 90
) -> DataFrame:
    """Compute SMS attempts, failure rate and errors per day in each merchant's first ``horizon_days``."""
    inputs = JobInputs(spark, data_dir)
    return activity.compute_activity_rates(
        inputs.merchants, inputs.app_events, horizon_days
    )


def usage_by_plan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly usage by the subscription state as of each event."""
    inputs = JobInputs(spark, data_dir)
    return activity.usage_by_plan_state(inputs.billing(), inputs.events())


def activity_before_cancel(
    spark: SparkSession, data_dir: str, lookback_days: int = 60
) -> DataFrame:
    """Report usage and error trends in the days before Pro merchants cancel."""
    inputs = JobInputs(spark, data_dir)
    return activity.count_activity_before_cancel(
        inputs.merchants, inputs.periods(), inputs.app_events, lookback_days
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the causes of failed SMS and integration errors per month, to prioritise fixes."""
    return friction.rank_failure_reasons(JobInputs(spark, data_dir).events())


def sms_provider_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each SMS provider's daily failure rate and flag spikes above its trailing baseline."""
    return friction.detect_provider_incidents(JobInputs(spark, data_dir).events())


def sms_failures_after_errors(
    spark: SparkSession, data_dir: str, exposure_seconds: int = 3600
) -> DataFrame:
    """Test per merchant whether the SMS failure rate is higher just after an integration error."""
    return friction.compute_failure_rates_after_errors(
        JobInputs(spark, data_dir).events(), exposure_seconds
    )


def approx_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and monthly active merchants for each activity type."""
    return activity.estimate_active_merchants(JobInputs(spark, data_dir).events())


def approx_heavy_merchants(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter merchants in the raw activity log, which would skew any event average."""
    heavy_hitters = find_heavy_hitters(
        JobInputs(spark, data_dir).app_events, "merchant_id", share
    )
    return heavy_hitters.withColumnRenamed("item", "merchant_id")

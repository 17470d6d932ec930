"""Jobs that analyse the subscription lifecycle from trial to cancellation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import AS_OF
from holdfast.operators import retention
from holdfast.plans.inputs import JobInputs
from holdfast.runtime import checkpoint


def pro_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each merchant's paid periods from subscription events, including reactivations."""
    return JobInputs(spark, data_dir).periods()


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new, reactivated and churned monthly recurring revenue (MRR) for each month."""
    return retention.compute_mrr_movements(JobInputs(spark, data_dir).periods())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new Pro merchants paying in each later month."""
    return retention.build_retention_triangle(JobInputs(spark, data_dir).periods())


def trial_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the install, trial, upgrade and cancellation funnel by month and channel."""
    inputs = JobInputs(spark, data_dir)
    return retention.build_conversion_funnel(inputs.merchants, inputs.billing())


def churn_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate first-subscription survival curves per channel, right-censoring active ones."""
    inputs = JobInputs(spark, data_dir)
    return retention.estimate_survival_curve(
        inputs.merchants, inputs.periods(), as_of=as_of
    )


def channel_lifetime_value(
    spark: SparkSession, data_dir: str, days: int = 365, as_of: date = AS_OF
) -> DataFrame:
    """Estimate a new Pro subscription's lifetime value over its first ``days`` days, per channel."""
    inputs = JobInputs(spark, data_dir)
    return retention.estimate_lifetime_value(
        inputs.merchants, checkpoint(inputs.periods()), days=days, as_of=as_of
    )


def winback_rates(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute 30-, 60- and 90-day win-back rates by cancellation month."""
    return retention.compute_winback_rates(
        checkpoint(JobInputs(spark, data_dir).periods()), as_of=as_of
    )


def churn_tenure_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket first cancellations by tenure: before, during and after the day 60-90 retention cliff."""
    inputs = JobInputs(spark, data_dir)
    return retention.compute_tenure_buckets(inputs.merchants, inputs.billing())

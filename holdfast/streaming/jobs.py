"""Job entry points that process all available files for a stream and return its output table.

Scheduled runs with the same ``out_dir`` process only new files. ``max_files`` limits the number of
files per micro-batch. To run a stream continuously instead, call ``start`` on its class.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.streaming.friction import (
    ErrorsBeforeCancelStream,
    ErrorBurstStream,
    FrictionAlertStream,
    HourlyHealthStream,
)
from holdfast.streaming.ingestion import CleanEventStream, DeliveryStream
from holdfast.streaming.merchants import (
    DashboardInactivityStream,
    EarlyRiskStream,
    SubscriptionStateStream,
)


def stream_append_app_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest the activity feed, storing each valid event once and quarantining the rest."""
    return DeliveryStream(spark, data_dir, out_dir, max_files).catch_up()


def stream_clean_app_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update the cleaned activity log from raw events."""
    return CleanEventStream(spark, data_dir, out_dir, max_files).catch_up()


def stream_hourly_sms_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update hourly SMS and integration health metrics per country."""
    return HourlyHealthStream(spark, data_dir, out_dir, max_files).catch_up()


def stream_friction_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Alert on merchants with a week of mostly failing SMS or repeated integration errors."""
    return FrictionAlertStream(spark, data_dir, out_dir, max_files).catch_up()


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Sessionize each merchant's integration errors and failed SMS into bursts."""
    return ErrorBurstStream(spark, data_dir, out_dir, max_files).catch_up()


def stream_errors_before_cancel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Enrich each cancellation with the previous two weeks' failures, for win-back outreach."""
    return ErrorsBeforeCancelStream(spark, data_dir, out_dir, max_files).catch_up()


def stream_subscription_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update each merchant's subscription state from out-of-order billing events."""
    return SubscriptionStateStream(spark, data_dir, out_dir, max_files).catch_up()


def stream_early_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update the feature table and its scorecard risk from the three fact streams."""
    return EarlyRiskStream(spark, data_dir, out_dir, max_files).catch_up()


def stream_dashboard_silence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Detect when a merchant has not viewed the dashboard for two weeks, and when views resume."""
    return DashboardInactivityStream(spark, data_dir, out_dir, max_files).catch_up()

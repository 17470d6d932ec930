"""Jobs that build, refresh and backfill the feature tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import AS_OF, FeatureConfig
from holdfast.operators import features, incremental, validation
from holdfast.operators.profiling import audit_leakage
from holdfast.operators.snapshots import (
    build_snapshots_for_week,
    build_weekly_snapshots,
)
from holdfast.plans.inputs import JobInputs
from holdfast.runtime import resolve_output_dir
from holdfast.sources.tables import overwrite_partition, publish_table


def merchant_health_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Rebuild and store the feature table: one row per merchant, as known on its prediction day."""
    return JobInputs(spark, data_dir).store_features(
        resolve_output_dir(spark, out_dir), config
    )


def training_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Write the feature table and return the model features and label for Pro merchants."""
    return features.training_cohort(
        merchant_health_features(spark, data_dir, out_dir, config)
    )


def refresh_health_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Incrementally refresh the feature table, recomputing only merchants with new rows.

    The table is built first if it does not exist. Accepted staged records are persisted in
    ``out_dir`` for later refreshes, so the source tables are not modified. Returns the feature
    table with a flag for merchants that have appended rows.
    """
    inputs = JobInputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/refreshed_features"
    table = incremental.IncrementalFeatureTable(spark, path, inputs, config)
    table.refresh(validation.read_staged_records(inputs))
    return table.read()


def features_by_prediction_day(
    spark: SparkSession,
    data_dir: str,
    prediction_days: Sequence[int] = (15, 30, 45, 60, 75),
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Build features for several prediction days to assess how early churn can be predicted."""
    return features.features_by_prediction_day(
        JobInputs(spark, data_dir), prediction_days, config
    )


def weekly_health_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    week: date | None = None,
) -> DataFrame:
    """Write Monday health snapshots of paying merchants with a forward-looking cancellation label.

    The table is partitioned by week. If ``week`` (a Monday) is given, only that partition is
    overwritten.
    """
    inputs = JobInputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/weekly_health_snapshots"
    if week is None:
        snapshots = build_weekly_snapshots(
            inputs.periods(), inputs.events(), inputs.sales, as_of
        )
        return publish_table(snapshots, path, "snapshot_date")
    snapshots = build_snapshots_for_week(
        inputs.periods(), inputs.app_events, inputs.sales, week, as_of
    )
    return overwrite_partition(snapshots, path, "snapshot_date", week)


def leak_free_cohort(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Flag cohort rows with leaked or immature labels and add point-in-time sales."""
    inputs = JobInputs(spark, data_dir)
    prediction_frame = features.build_prediction_frame(inputs.merchants, config)
    revenue = features.compute_windowed_revenue(
        prediction_frame, inputs.sales, config.window_days
    )
    return audit_leakage(inputs.cohort_labels(config), revenue, as_of, config)

"""Temporary views for ad hoc SQL queries."""

from dataclasses import replace

from pyspark.sql import SparkSession

from holdfast.config import FeatureConfig
from holdfast.operators.cleaning import APP_VIEW, SUBSCRIPTION_VIEW, clean_app_events
from holdfast.plans.inputs import JobInputs
from holdfast.sources.schemas import FEATURE_COLUMNS, FEATURE_TABLE
from holdfast.sources.tables import register_temp_view


def register_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> list[str]:
    """Register temp views for the four source tables, both cleaned event logs and the feature table.

    If ``out_dir`` is given, the feature view reads the table that ``merchant_health_features``
    wrote there. Otherwise, features are computed at query time. Returns the view names.
    """
    inputs = JobInputs(spark, data_dir)
    if out_dir:
        config = replace(config, stored_table=f"{out_dir}/{FEATURE_TABLE}")
    views = {spec.name: df for spec, df in inputs.items()} | {
        SUBSCRIPTION_VIEW: inputs.billing(),
        APP_VIEW: clean_app_events(inputs.app_events),
        FEATURE_TABLE: inputs.features(config).select(*FEATURE_COLUMNS),
    }
    for name, df in views.items():
        register_temp_view(df, name)
    return list(views)

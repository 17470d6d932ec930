"""Derived input tables shared by multiple jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.config import FeatureConfig
from holdfast.operators.cleaning import clean_subscription_events, normalize_app_events
from holdfast.operators.features import (
    build_labelled_features,
    build_health_features,
    label_merchants,
    filter_pro_merchants,
    training_cohort,
    with_early_cancels,
)
from holdfast.operators.subscriptions import build_paid_periods
from holdfast.sources.data_folder import DataFolder
from holdfast.sources.schemas import FEATURE_COLUMNS, FEATURE_TABLE, to_ddl
from holdfast.sources.settings import check_settings, save_or_check_settings
from holdfast.sources.tables import read_table, write_table


class JobInputs(DataFolder):
    """A data folder with methods that derive common job inputs from its source tables."""

    def billing(self) -> DataFrame:
        """Return the cleaned subscription events."""
        return clean_subscription_events(self.subscription_events)

    def events(self) -> DataFrame:
        """Return the normalised app events, without deduplication."""
        return normalize_app_events(self.app_events)

    def periods(self) -> DataFrame:
        """Return each merchant's paid subscription periods."""
        return build_paid_periods(self.billing())

    def features(self, config: FeatureConfig) -> DataFrame:
        """Return the feature table with ``cancelled_by_pred``.

        Reads ``config.stored_table`` if it is set, and computes the features otherwise.
        """
        if config.stored_table is None:
            return build_labelled_features(self, config)
        check_settings(self.spark, config.stored_table, config.numbers)
        stored_df = read_table(self.spark, config.stored_table, to_ddl(FEATURE_COLUMNS))
        return with_early_cancels(stored_df, self.billing())

    def cohort(self, config: FeatureConfig, *extra_cols: str) -> DataFrame:
        """Return the model features and label for Pro merchants, followed by ``extra_cols``."""
        return training_cohort(self.features(config), *extra_cols)

    def labels(self, config: FeatureConfig) -> DataFrame:
        """Return the feature table's dates, categories and flags without reading app events or sales."""
        return (
            self.features(config)
            if config.stored_table
            else label_merchants(self, config)
        )

    def cohort_labels(self, config: FeatureConfig) -> DataFrame:
        """Return :meth:`labels` filtered to Pro merchants."""
        return filter_pro_merchants(self.labels(config))

    def store_features(self, out_dir: str, config: FeatureConfig) -> DataFrame:
        """Rebuild the feature table in ``out_dir`` and read it back with its declared schema."""
        path = f"{out_dir}/{FEATURE_TABLE}"
        write_table(build_health_features(self, config), path)
        save_or_check_settings(self.spark, path, config.numbers)
        return read_table(self.spark, path, to_ddl(FEATURE_COLUMNS))


def split_by_install(cohort: DataFrame, train_before: date) -> DataFrame:
    """Add an ``is_training`` flag for merchants that installed before ``train_before``."""
    return cohort.withColumn("is_training", col("install_date") < train_before)

"""Jobs that check the feature table and profile the Pro cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.config import SEED, TRAIN_CUTOFF_DATE, FeatureConfig
from holdfast.operators import profiling
from holdfast.operators.features import build_labelled_features
from holdfast.operators.sampling import sample_rows
from holdfast.plans.inputs import JobInputs
from holdfast.runtime import checkpoint
from holdfast.sources.schemas import LABEL


def verify_features(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Report the feature table's row count, churn rate and counts by Pro status and churn label."""
    return profiling.compute_label_balance(JobInputs(spark, data_dir).labels(config))


def sample_feature_rows(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    seed: int = SEED,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Sample random feature rows for a spot check, computing features only for the sample."""
    inputs = JobInputs(spark, data_dir)
    if config.stored_table:
        features = inputs.features(config)
    else:
        sampled_ids = [
            row.merchant_id
            for row in sample_rows(inputs.merchants, size, seed).collect()
        ]
        features = build_labelled_features(
            inputs.where(col("merchant_id").isin(sampled_ids)), config
        )
    output_cols = (
        "merchant_id",
        "is_pro_by_pred",
        "sms_fail_rate_30d",
        "roi_ratio_30d",
        LABEL,
    )
    return sample_rows(features.select(*output_cols), size, seed)


def cohort_sanity_stats(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute the cohort's size, feature means by label and exact quantiles."""
    return profiling.compute_sanity_stats(
        checkpoint(JobInputs(spark, data_dir).cohort(config))
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute approximate quantiles of each numeric feature by label, without a full sort."""
    return profiling.approx_quantiles_by_label(
        JobInputs(spark, data_dir).cohort(config)
    )


def churn_by_segment(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Aggregate churn over a cube of country, channel and industry, including subtotals."""
    return profiling.build_churn_cube(JobInputs(spark, data_dir).cohort_labels(config))


def failure_mode_matrix(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Break down churn and lost revenue by technical friction and low realised value."""
    return profiling.summarize_failure_modes(
        JobInputs(spark, data_dir).cohort(config), config
    )


def churn_by_feature_band(
    spark: SparkSession,
    data_dir: str,
    bands: int = 5,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Bin each numeric feature into bands and compute the churn rate per band."""
    return profiling.compute_churn_by_band(
        JobInputs(spark, data_dir).cohort(config), bands
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute pairwise correlations among numeric features and churn to find redundant features."""
    return profiling.compute_correlations(JobInputs(spark, data_dir).cohort(config))


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Measure feature drift between the training set and each later install month."""
    cohort = JobInputs(spark, data_dir).cohort(config, "install_date")
    return profiling.compute_population_stability(cohort, train_before)

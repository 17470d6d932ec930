"""Jobs that each run a single preprocessing step.

Steps that require fitting are fitted only on merchants that installed before ``train_before``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import SEED, TRAIN_CUTOFF_DATE, FeatureConfig, TrainingConfig
from holdfast.models import preprocessing
from holdfast.operators import sampling
from holdfast.plans.inputs import JobInputs, split_by_install
from holdfast.runtime import run_concurrently, checkpoint
from holdfast.sources.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TrainingConfig.test_fraction,
    seed: int = SEED,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Randomly hold out an exact fraction of the Pro cohort, stratified by label."""
    labels = checkpoint(
        JobInputs(spark, data_dir).cohort_labels(config).select("merchant_id", LABEL)
    )
    return sampling.stratified_split(labels, test_fraction, seed)


def balanced_class_weights(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Weight Pro merchants so that the churned and retained classes have equal total weight."""
    labels = checkpoint(
        JobInputs(spark, data_dir).cohort_labels(config).select("merchant_id", LABEL)
    )
    return sampling.with_balanced_weights(labels)


def impute_median(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Impute missing numeric features with exact medians from the training set."""
    cohort = JobInputs(spark, data_dir).cohort(config, "install_date")
    df = split_by_install(cohort, train_before)
    df = checkpoint(df.select("merchant_id", "is_training", *NUMERIC_FEATURES))
    return preprocessing.impute_numeric(
        df, preprocessing.fit_medians(df.where("is_training"))
    )


def impute_most_frequent(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Impute missing categorical features with the most frequent values in the training set."""
    df = _load_categories(JobInputs(spark, data_dir), train_before, config)
    return preprocessing.impute_categorical(
        df, preprocessing.fit_modes(df.where("is_training"))
    )


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """One-hot encode categorical features, with a named indicator per training set category."""
    df = _load_categories(JobInputs(spark, data_dir), train_before, config)
    vocabulary = preprocessing.Vocabulary.learn(df.where("is_training"))
    return preprocessing.build_indicator_rows(df, vocabulary)


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Assemble each Pro merchant's feature vector: imputed numerics, then one-hot indicators."""
    cohort = JobInputs(spark, data_dir).cohort(config, "install_date")
    df = checkpoint(split_by_install(cohort, train_before))
    train_df = df.where("is_training")
    medians, vocabulary = run_concurrently(
        spark,
        lambda: preprocessing.fit_medians(train_df),
        lambda: preprocessing.Vocabulary.learn(train_df),
    )
    assembled_df = preprocessing.with_model_input(df, medians, vocabulary)
    return assembled_df.select("merchant_id", "is_training", "features", LABEL)


def _load_categories(
    inputs: JobInputs, train_before: date, config: FeatureConfig
) -> DataFrame:
    df = split_by_install(inputs.cohort_labels(config), train_before)
    return checkpoint(df.select("merchant_id", "is_training", *CATEGORICAL_FEATURES))

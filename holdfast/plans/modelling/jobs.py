"""Jobs that train, validate, explain and apply churn models.

If either class is missing from the training data, probabilities are null and no coefficients are
produced.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.config import (
    AS_OF,
    TRAINING_PARTITIONS,
    SEED,
    TRAIN_CUTOFF_DATE,
    FeatureConfig,
    TrainingConfig,
)
from holdfast.models import churn, explain, hazard, reports, selection
from holdfast.models.boosting import with_boosted_probability
from holdfast.models.logistic import LogisticModel, with_probability
from holdfast.models.segments import segment_merchants
from holdfast.operators.features import training_cohort, compute_windowed_revenue
from holdfast.operators.sampling import TEST, TRAIN, stratified_split
from holdfast.operators.snapshots import compute_weekly_recency, build_weekly_snapshots
from holdfast.plans.inputs import JobInputs, split_by_install
from holdfast.plans.modelling.end_to_end import EndToEndRun
from holdfast.runtime import run_concurrently, resolve_output_dir, checkpoint
from holdfast.sources.schemas import LABEL
from holdfast.sources.sizing import estimate_task_count
from holdfast.sources.tables import publish_table


def train_churn_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train the baseline model, evaluate it on a holdout set and write its metrics and coefficients.

    The feature table is written first unless ``config.stored_table`` is set. Returns each
    merchant's split and score.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    inputs = JobInputs(spark, data_dir)
    if config.stored_table:
        cohort = inputs.cohort(config)
    else:
        cohort = training_cohort(inputs.store_features(output_dir, config))
    model, scores = churn.train_with_holdout(cohort, training)
    reports.write_coefficients_report(
        spark, f"{output_dir}/{reports.COEFFICIENTS_REPORT}", model
    )
    reports.write_metrics_report(
        f"{output_dir}/{reports.METRICS_REPORT}",
        scores.where(col("split") == TEST),
        {reports.BASELINE_TITLE: churn.PROBABILITY_COLUMN},
        training,
    )
    return scores


def churn_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Run ingestion, cleaning, feature engineering, training and reporting as a resumable pipeline.

    Reuse the same ``out_dir`` and settings to resume, or pass a new ``out_dir`` to start from
    scratch. Returns a single row of counts and holdout metrics.
    """
    run_dir = f"{resolve_output_dir(spark, out_dir)}/end_to_end"
    return EndToEndRun(JobInputs(spark, data_dir), run_dir, config, training).run()


def churn_coefficients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Fit the churn model on the full Pro cohort and write its per-feature coefficients to CSV."""
    model = churn.fit_churn_model(checkpoint(JobInputs(spark, data_dir).cohort(config)))
    path = f"{resolve_output_dir(spark, out_dir)}/{reports.COEFFICIENTS_REPORT}"
    reports.write_coefficients_report(spark, path, model)
    return explain.build_coefficient_table(spark, model)


def top_churn_drivers(
    spark: SparkSession,
    data_dir: str,
    top: int = 15,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Rank the strongest predictors of churn by coefficient and by standardised effect."""
    cohort = checkpoint(JobInputs(spark, data_dir).cohort(config))
    return explain.get_top_predictors(cohort, churn.fit_churn_model(cohort), top)


def risk_attribution(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Attribute each Pro merchant's risk to friction, engagement, value or profile features."""
    cohort = checkpoint(JobInputs(spark, data_dir).cohort(config))
    return explain.attribute_risk(cohort, churn.fit_churn_model(cohort))


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    config: FeatureConfig = FeatureConfig(),
    repeats: int = 20,
) -> DataFrame:
    """Rank features by the drop in AUC when each is permuted.

    Runtime grows with ``repeats``. One repeat is precise enough with 10,000 or more churners.
    """
    cohort = checkpoint(JobInputs(spark, data_dir).cohort(config))
    return explain.compute_permutation_importance(
        cohort, churn.fit_churn_model(cohort), seed, repeats
    )


def score_merchants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = TRAIN_CUTOFF_DATE,
    model_path: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Score every Pro merchant with a saved model and write the results.

    If ``model_path`` is omitted, a model is first fitted on merchants that installed before
    ``train_before`` and saved.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cohort = JobInputs(spark, data_dir).cohort(config, "install_date")
    cohort = checkpoint(split_by_install(cohort, train_before))
    if model_path is None and (
        fitted_model := churn.fit_churn_model(cohort, col("is_training"))
    ):
        model_path = f"{output_dir}/churn_model.json"
        fitted_model.save(spark, model_path)
    model = LogisticModel.load(spark, model_path) if model_path else None
    scores = churn.score(cohort, model).select(
        "merchant_id", "is_training", churn.PROBABILITY_COLUMN, "predicted"
    )
    return publish_table(scores, f"{output_dir}/merchant_scores")


def at_risk_merchants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.10,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Write the early-warning list of the highest-risk Pro merchants that can still be retained."""
    cohort = checkpoint(
        JobInputs(spark, data_dir).cohort(config, "prediction_ts", "cancelled_by_pred")
    )
    at_risk_df = churn.build_early_warning_list(
        cohort, churn.fit_churn_model(cohort), fraction
    )
    return publish_table(
        at_risk_df, f"{resolve_output_dir(spark, out_dir)}/at_risk_merchants"
    )


def tune_churn_penalty(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    seed: int = SEED,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Tune the model's regularisation strength with stratified cross-validation."""
    cohort = checkpoint(JobInputs(spark, data_dir).cohort(config))
    return selection.cross_validate_penalty(cohort, folds=folds, seed=seed)


def backtest_churn_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Backtest the model with quarterly retraining to measure out-of-time performance."""
    cohort = checkpoint(
        JobInputs(spark, data_dir).cohort(config, "install_date", "label_ts")
    )
    return selection.backtest_by_quarter(cohort, as_of)


def leakage_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    config: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Measure how much of the baseline's holdout AUC is due to leaked or immature labels."""
    inputs = JobInputs(spark, data_dir)
    features = inputs.features(config)
    if config.stored_table:
        revenue = compute_windowed_revenue(features, inputs.sales, config.window_days)
        features = features.join(
            revenue.select("merchant_id", "safe_sales_30d"), "merchant_id", "left"
        )
    cohort = checkpoint(
        training_cohort(features, "label_ts", "cancelled_by_pred", "safe_sales_30d")
    )
    return selection.compare_with_leak_free(cohort, as_of, config.pro_price, training)


def boosted_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Train a boosted-tree challenger and compare it with the baseline on the same holdout set.

    The trees are fitted in ``partitions`` tasks. Returns each merchant's split and probabilities.
    """
    cohort = checkpoint(JobInputs(spark, data_dir).cohort(config))
    split_df = checkpoint(
        stratified_split(cohort, training.test_fraction, training.seed)
    )
    is_training = col("split") == TRAIN
    baseline_model, challenger_scores = run_concurrently(
        spark,
        lambda: churn.fit_churn_model(split_df, is_training, training),
        lambda: with_boosted_probability(
            split_df,
            is_training,
            "challenger_probability",
            seed=training.seed,
            partitions=partitions,
        ),
    )
    scores = checkpoint(
        with_probability(
            challenger_scores, baseline_model, "baseline_probability"
        ).select(
            "merchant_id",
            LABEL,
            "split",
            "baseline_probability",
            "challenger_probability",
        )
    )
    reports.write_metrics_report(
        f"{resolve_output_dir(spark, out_dir)}/{reports.COMPARISON_REPORT}",
        scores.where(col("split") == TEST),
        {
            reports.BASELINE_TITLE: "baseline_probability",
            "Boosted trees": "challenger_probability",
        },
        training,
    )
    return scores


def merchant_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 4,
    seed: int = SEED,
    config: FeatureConfig = FeatureConfig(),
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Cluster Pro merchants by behaviour into outreach segments, with each segment's churn rate."""
    cohort = checkpoint(JobInputs(spark, data_dir).cohort(config))
    return segment_merchants(cohort, segments, seed, partitions)


def cancel_hazard_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict the 30-day cancellation probability of each currently paying merchant."""
    inputs = JobInputs(spark, data_dir)
    snapshots = build_weekly_snapshots(
        inputs.periods(), inputs.events(), inputs.sales, as_of
    )
    return hazard.predict_cancel_probabilities(snapshots, as_of)


def mrr_at_risk(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Estimate the expected MRR loss per channel within 30 days of the latest Monday snapshot."""
    inputs = JobInputs(spark, data_dir)
    periods = checkpoint(inputs.periods())
    snapshots = build_weekly_snapshots(periods, inputs.events(), inputs.sales, as_of)
    probabilities = hazard.predict_cancel_probabilities(snapshots, as_of)
    num_tasks = estimate_task_count(inputs.subscription_events, inputs.merchants)
    return hazard.compute_expected_revenue_loss(
        probabilities, periods, inputs.merchants, as_of, num_tasks
    )


def engagement_cancel_outlook(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, weeks: int = 26
) -> DataFrame:
    """Forecast the cancellation probability over the coming weeks for each engagement state."""
    inputs = JobInputs(spark, data_dir)
    snapshots = compute_weekly_recency(inputs.periods(), inputs.events(), as_of)
    return hazard.forecast_cancellations(snapshots, as_of, weeks)

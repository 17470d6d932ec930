"""Jobs that apply the fixed-weight scorecard and evaluate its early risk scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.config import AS_OF, FeatureConfig
from holdfast.operators import metrics, scorecard
from holdfast.operators.activity import compute_activity_rates
from holdfast.operators.features import USABLE, label_status
from holdfast.operators.revenue import compute_horizon_roi
from holdfast.plans.inputs import JobInputs
from holdfast.sources.schemas import CATEGORICAL_FEATURES, LABEL


def scorecard_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the risk scorecard to each merchant's first 90 days."""
    inputs = JobInputs(spark, data_dir)
    return scorecard.score_horizon_risk(
        compute_horizon_roi(inputs.merchants, inputs.sales),
        compute_activity_rates(inputs.merchants, inputs.app_events),
    )


def early_risk_scores(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Score and flag each Pro merchant as of its prediction day, without training a model."""
    return _compute_scores(JobInputs(spark, data_dir), config)


def top_risk_fraction(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.10,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Select and rank the top ``fraction`` of merchants by risk score."""
    top_risk_df = metrics.select_top_fraction(
        early_risk_scores(spark, data_dir, config), "risk", fraction
    )
    return top_risk_df.select("merchant_id", "position", "risk", LABEL)


def roc_auc(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute the exact ROC-AUC of the risk scores."""
    return metrics.roc_auc(early_risk_scores(spark, data_dir, config), "risk")


def auc_confidence_interval(
    spark: SparkSession,
    data_dir: str,
    confidence: float = 0.95,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Compute a confidence interval for the ROC-AUC of the risk scores."""
    return metrics.compute_auc_interval(
        early_risk_scores(spark, data_dir, config), "risk", confidence
    )


def roc_pr_curve(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute the full ROC and precision-recall curves for threshold selection."""
    return metrics.compute_roc_pr_curve(
        early_risk_scores(spark, data_dir, config), "risk"
    )


def precision_lift_at_k(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute precision, recall and lift for the top k percent of merchants by risk score."""
    return metrics.compute_precision_lift_at_k(
        early_risk_scores(spark, data_dir, config), "risk"
    )


def risk_decile_table(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compare predicted risk with observed churn in each risk decile."""
    return metrics.build_decile_table(
        early_risk_scores(spark, data_dir, config), "risk"
    )


def outreach_value(
    spark: SparkSession,
    data_dir: str,
    contact_cost: float = 10.0,
    save_rate: float = 0.2,
    months_saved: float = 6.0,
    as_of: date = AS_OF,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Estimate the net value of outreach by depth in the risk ranking, using known outcomes only.

    Each contact costs ``contact_cost``. A ``save_rate`` fraction of contacted churners is retained
    and pays for another ``months_saved`` months.
    """
    usable_df = (
        JobInputs(spark, data_dir).features(config).where(label_status(as_of) == USABLE)
    )
    scores = scorecard.early_risk_scores(usable_df, window_days=config.window_days)
    gain_per_churner = save_rate * months_saved * config.pro_price
    return metrics.compute_outreach_curve(
        scores, "risk", contact_cost, gain_per_churner
    )


def confusion_by_threshold(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute the confusion matrix at thresholds from 5% to 95%, in steps of 5%."""
    thresholds = [percent / 100 for percent in range(5, 100, 5)]
    scores = early_risk_scores(spark, data_dir, config)
    return metrics.compute_confusion_counts(scores, "risk", thresholds).select(
        expr("int(round(threshold * 100)) AS threshold_percent"), "tn", "fp", "fn", "tp"
    )


def classification_report(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Report per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    scores = early_risk_scores(spark, data_dir, config)
    return metrics.build_classification_report(
        metrics.compute_confusion_counts(scores, "risk")
    )


def segment_score_quality(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Evaluate ranking (AUC) and calibration (Brier score) by country, channel and industry."""
    scores = _compute_scores(JobInputs(spark, data_dir), config, *CATEGORICAL_FEATURES)
    return metrics.compute_segment_quality(scores, "risk").selectExpr(
        "dimension",
        "segment",
        "n_churn + n_stay AS n",
        "n_churn",
        "mean_score AS mean_risk",
        "brier",
        "auc",
    )


def _compute_scores(
    inputs: JobInputs, config: FeatureConfig, *extra_cols: str
) -> DataFrame:
    features = inputs.features(config)
    return scorecard.early_risk_scores(
        features, *extra_cols, window_days=config.window_days
    )

"""Fixed-weight churn risk scorecard, for use before any model has been trained."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from holdfast.functions.health import flag_at_threshold, ratio_or_zero, scorecard_risk
from holdfast.operators.features import filter_pro_merchants
from holdfast.sources.schemas import LABEL


def friction_rates(window_days: int = 30) -> dict[str, Column]:
    """Derive the scorecard's friction inputs from features: failures per attempt, errors per day."""
    return {
        "fail_rate": ratio_or_zero(
            "sms_failed_30d", expr("sms_sent_30d + sms_failed_30d")
        ),
        "error_rate": col("integration_errors_30d") / window_days,
    }


def early_risk(window_days: int = 30) -> Column:
    """Return a feature row's scorecard risk, rounded to six decimals; null for non-Pro merchants."""
    risk = scorecard_risk(roi=col("roi_ratio_30d"), **friction_rates(window_days))
    return when(col("is_pro_by_pred") == 1, F.round(risk, 6))


def early_risk_scores(
    features: DataFrame, *extra_columns: str, window_days: int = 30
) -> DataFrame:
    """Return each Pro merchant's risk, prediction and label, followed by any ``extra_columns``."""
    return (
        filter_pro_merchants(features)
        .withColumn("risk", early_risk(window_days))
        .select(
            "merchant_id",
            "risk",
            flag_at_threshold(col("risk")).alias("predicted"),
            LABEL,
            *extra_columns
        )
    )


def score_horizon_risk(roi: DataFrame, rates: DataFrame) -> DataFrame:
    """Score each merchant from the outputs of ``compute_horizon_roi`` and ``compute_activity_rates``."""
    inputs = roi.join(rates, "merchant_id").select(
        "merchant_id", "roi", "fail_rate", "integration_error_rate"
    )
    risk = scorecard_risk(
        roi=col("roi"),
        fail_rate=col("fail_rate"),
        error_rate=col("integration_error_rate"),
    )
    return inputs.withColumn("risk", risk)

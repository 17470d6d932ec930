"""Churn model explainability. Each function returns an empty DataFrame if the model is ``None``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    stddev_pop,
)

from holdfast.config import SEED
from holdfast.models.logistic import LogisticModel
from holdfast.models.preprocessing import MISSING_CATEGORY, impute_numeric
from holdfast.models.reports import rank_coefficients
from holdfast.operators.features import unpivot_categories, unpivot_features
from holdfast.operators.metrics import roc_auc
from holdfast.operators.ordered import with_row_number
from holdfast.operators.sampling import random_sort_keys
from holdfast.runtime import checkpoint, create_small_df
from holdfast.sources.schemas import CATEGORICAL_FEATURES, LABEL

# Features grouped by churn cause. Each cause calls for a different intervention.
CHURN_CAUSES = {
    "technical_friction": (
        "sms_failed_30d",
        "sms_fail_rate_30d",
        "integration_errors_30d",
    ),
    "engagement": ("dashboard_views_30d", "sms_sent_30d", "days_since_last_dashboard"),
    "value": ("recovered_sales_30d", "roi_ratio_30d"),
    "profile": CATEGORICAL_FEATURES,
}


def build_coefficient_table(
    spark: SparkSession, model: LogisticModel | None
) -> DataFrame:
    """Return one row per predictor, largest coefficient first, with the intercept on every row."""
    rows = [(*row, model.intercept) for row in rank_coefficients(model)]
    schema = "feature string, coef double, abs_coef double, intercept double"
    return create_small_df(spark, rows, schema)


def get_top_predictors(
    cohort: DataFrame, model: LogisticModel | None, top_n: int = 15
) -> DataFrame:
    """Return the predictors with the largest effect per unit (``raw``) and per standard deviation.

    Features are unscaled, so only the ``standardised`` ranking is comparable across features.
    """
    spark = cohort.sparkSession
    if model is None:
        schema = (
            "measure string, position int, feature string, coef double, strength double"
        )
        return create_small_df(spark, [], schema)
    numeric_stddevs = (
        unpivot_features(impute_numeric(cohort, model.fills), features=model.numeric)
        .groupBy("feature")
        .agg(stddev_pop("value").alias("deviation"))
    )
    # The windows below run on aggregated data, with one row per predictor.
    indicator_stddevs = (
        unpivot_categories(cohort, categories=list(model.vocabulary.values))
        .fillna(MISSING_CATEGORY)
        .groupBy("category", "value")
        .count()
        .withColumn("share", F.expr("count / sum(count) OVER (PARTITION BY category)"))
        .selectExpr(
            "category || '_' || value AS feature",
            "sqrt(share * (1 - share)) AS deviation",
        )
    )
    stack_expr = "stack(2, 'raw', abs_coef, 'standardised', abs_coef * deviation)"
    rank_window = Window.partitionBy("measure").orderBy(desc("strength"), "feature")
    return (
        build_coefficient_table(spark, model)
        .join(numeric_stddevs.unionByName(indicator_stddevs), "feature")
        .selectExpr("feature", "coef", f"{stack_expr} AS (measure, strength)")
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select("measure", "position", "feature", "coef", "strength")
    )


def attribute_risk(cohort: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Compute each cause's contribution to a merchant's log-odds, relative to the cohort mean.

    ``is_main`` flags the cause with the largest contribution.
    """
    if model is None:
        schema = (
            "merchant_id bigint, driver string, contribution double, is_main boolean"
        )
        return create_small_df(cohort.sparkSession, [], schema)
    causes = sorted(CHURN_CAUSES)
    sum_exprs = [
        " + ".join(f"terms.{name}" for name in CHURN_CAUSES[cause]) for cause in causes
    ]
    terms = model.with_terms(cohort)
    means = terms.selectExpr(*(f"avg({expr})" for expr in sum_exprs)).first()
    centred = array(
        *(F.expr(expr) - mean for expr, mean in zip(sum_exprs, means, strict=True))
    )
    return (
        terms.select("merchant_id", centred.alias("parts"))
        .select("*", posexplode("parts").alias("index", "contribution"))
        .select(
            "merchant_id",
            get(lit(causes), "index").alias("driver"),
            "contribution",
            F.expr("array_position(parts, array_max(parts)) = index + 1 AS is_main"),
        )
    )


def compute_permutation_importance(
    cohort: DataFrame,
    model: LogisticModel | None,
    seed: int = SEED,
    n_repeats: int = 20,
) -> DataFrame:
    """Compute the AUC drop from permuting each feature in turn, over ``n_repeats`` permutations.

    Merchants are ordered randomly, and each permutation is a cyclic shift of that order. The model
    is additive, so a single self-join gives the permuted score for every feature without rescoring.
    """
    if model is None:
        schema = "feature string, base_auc double, auc_drop double, position int"
        return create_small_df(cohort.sparkSession, [], schema)
    scored = model.with_terms(cohort).select("merchant_id", LABEL, "terms", "log_odds")
    indexed = checkpoint(with_row_number(scored, random_sort_keys(seed)))
    shifted = indexed.withColumn(
        "step", F.expr(f"explode(sequence(1, {n_repeats:d}))")
    ).selectExpr(
        "(position - 1 + step) % group_size + 1 AS position", "terms AS borrowed"
    )
    # The unpermuted score goes last as the baseline, so a constant feature's drop is exactly zero.
    score_exprs = [
        f"log_odds + (borrowed.{name} - terms.{name})" for name in model.inputs
    ]
    permuted = indexed.join(shifted, "position").selectExpr(
        LABEL,
        f"posexplode(array({', '.join(score_exprs)}, log_odds)) AS (input, score)",
    )
    # The unpartitioned windows below run on aggregated data, with one row per input.
    return (
        roc_auc(permuted, "score", by=["input"])
        .select(
            get(lit(model.inputs), "input").alias("feature"),
            F.expr("max_by(auc, input) OVER () AS base_auc"),
            F.expr("max_by(auc, input) OVER () - auc AS auc_drop"),
        )
        .where("feature IS NOT NULL")
        .withColumn(
            "position", row_number().over(Window.orderBy(desc("auc_drop"), "feature"))
        )
    )

"""Descriptive statistics for the feature table and its Pro cohort."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    desc,
    expr,
    grouping,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from holdfast.config import AS_OF, TRAIN_CUTOFF_DATE, FeatureConfig
from holdfast.functions.health import SCORECARD_TERMS
from holdfast.functions.timestamps import month_start
from holdfast.operators.features import unpivot_features, label_status
from holdfast.operators.ordered import compute_exact_quantiles, with_running_sums
from holdfast.operators.scorecard import friction_rates
from holdfast.runtime import checkpoint, create_small_df
from holdfast.sources.schemas import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    union_all,
)

_MEAN_CHECK_FEATURES = ("sms_fail_rate_30d", "roi_ratio_30d", "integration_errors_30d")
_QUANTILE_CHECK_FEATURES = ("sms_fail_rate_30d", "roi_ratio_30d")


def _churn_aggregates() -> list[Column]:
    return [
        count("*").alias("n"),
        F.sum(LABEL).alias("n_churn"),
        avg(LABEL).alias("churn_rate"),
    ]


def compute_label_balance(features: DataFrame) -> DataFrame:
    """Count merchants by Pro flag and label, with the overall row count and churn rate."""
    # Unpartitioned windows are safe here: there are at most 4 rows.
    return (
        features.groupBy("is_pro_by_pred", LABEL)
        .agg(count("*").alias("n"))
        .selectExpr(
            "*", "sum(n) OVER () AS n_rows", f"sum(n * {LABEL}) OVER () AS n_churn"
        )
        .withColumn("churn_rate", expr("n_churn / n_rows"))
        .orderBy("is_pro_by_pred", LABEL)
    )


def compute_means_by_label(
    cohort: DataFrame, features: Sequence[str] = _MEAN_CHECK_FEATURES
) -> DataFrame:
    """Compute the mean ``value`` of each feature for retained and churned merchants."""
    unpivoted = unpivot_features(cohort, LABEL, features=features)
    return unpivoted.groupBy(LABEL, "feature").agg(avg("value").alias("value"))


def compute_feature_quantiles(
    cohort: DataFrame,
    features: Sequence[str] = _QUANTILE_CHECK_FEATURES,
    percents: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute exact quantiles of each feature as columns ``p10``, ``p50`` and so on."""
    probabilities = {f"p{percent}": percent / 100 for percent in percents}
    return compute_exact_quantiles(
        unpivot_features(cohort, features=features), ["feature"], probabilities
    )


def compute_sanity_stats(cohort: DataFrame) -> DataFrame:
    """Return the cohort's row count, means by label and quantiles in long format."""
    size = cohort.selectExpr(
        "'count' statistic", "'merchant_id' feature", "double(count(*)) value"
    )
    means = compute_means_by_label(cohort).selectExpr(
        f"concat('mean_label_', {LABEL}) AS statistic", "feature", "value"
    )
    quantiles = compute_feature_quantiles(cohort).unpivot(
        "feature", None, "statistic", "value"
    )
    return union_all([size, means, quantiles])


def approx_quantiles_by_label(
    cohort: DataFrame,
    percents: Sequence[int] = (1, 10, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each numeric feature's quantiles per label, with rank error ``1 / accuracy``."""
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        unpivot_features(cohort, LABEL)
        .groupBy(LABEL, "feature")
        .agg(count("value").alias("n"), quantiles.alias("quantiles"))
        .select("*", posexplode(lit(list(percents))).alias("index", "percentile"))
        .selectExpr(LABEL, "feature", "percentile", "n", "quantiles[index] AS value")
    )


def build_churn_cube(
    cohort: DataFrame, dimensions: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute churn rate and lift for every combination of dimensions, including subtotals."""
    # Pre-aggregate, because cube replicates each input row once per grouping set.
    aggregated = checkpoint(cohort.groupBy(*dimensions).agg(*_churn_aggregates()))
    overall_rate = aggregated.selectExpr("sum(n_churn) / sum(n)").scalar()
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    return (
        aggregated.cube(*dimensions)
        .agg(
            grouping_set.alias("subset"),
            F.sum("n").alias("n"),
            F.sum("n_churn").alias("n_churn"),
        )
        .where("n > 0")
        .selectExpr(
            "if(subset = '', 'all', subset) AS grouped_by",
            *dimensions,
            "n",
            "n_churn",
            "n_churn / n AS churn_rate",
        )
        .withColumn("lift", try_divide("churn_rate", overall_rate))
    )


def summarize_failure_modes(
    cohort: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Summarise churn and lost MRR by technical friction and low realised value.

    A merchant has friction if any friction rate exceeds the centre of its scorecard term, and low
    value if its recovered sales are below the Pro price.
    """
    has_friction = lit(False)
    for name, rate in friction_rates(config.window_days).items():
        has_friction |= rate > SCORECARD_TERMS[name].centre
    is_low_value = F.round("recovered_sales_30d", 2) < config.pro_price
    # An unpartitioned window is safe here: there are at most 4 rows.
    return (
        cohort.groupBy(has_friction.alias("friction"), is_low_value.alias("low_value"))
        .agg(*_churn_aggregates())
        .withColumn("lost_mrr", col("n_churn") * float(config.pro_price))
        .withColumn("share_of_churn", expr("try_divide(n_churn, sum(n_churn) OVER ())"))
    )


def compute_churn_by_band(cohort: DataFrame, bands: int = 5) -> DataFrame:
    """Compute the churn rate in each quantile band of each feature.

    Equal values share a band, and nulls go in band 0.
    """
    value_counts = (
        unpivot_features(cohort, LABEL)
        .groupBy("feature", F.round("value", 6).alias("value"))
        .agg(count("*").alias("n"), F.sum(LABEL).alias("n_churn"))
    )
    band = f"if(value IS NULL, 0, int(1 + {bands:d} * known_before DIV known_total)) AS band"
    return (
        with_running_sums(
            value_counts, ["value"], ["feature"], known=expr("if(value IS NULL, 0, n)")
        )
        .groupBy("feature", expr(band))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("n").alias("n"),
            F.sum("n_churn").alias("n_churn"),
        )
        .withColumn("churn_rate", expr("n_churn / n"))
    )


def compute_correlations(
    cohort: DataFrame, columns: Sequence[str] = (*NUMERIC_FEATURES, LABEL)
) -> DataFrame:
    """Compute Pearson correlations for all column pairs in one pass, dropping nulls pairwise."""
    column_pairs = list(combinations(sorted(columns), 2))
    stack_args = ", ".join(
        f"{index}, double({a}), double({b})"
        for index, (a, b) in enumerate(column_pairs)
    )
    # Floating-point error can give a constant column a tiny variance, so check min < max instead.
    coefficient = """if(min(a) < max(a) AND min(b) < max(b),
                        try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL)"""
    correlations = (
        cohort.selectExpr(f"stack({len(column_pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair")
        .agg(count("*").alias("n"), F.round(expr(coefficient), 8).alias("correlation"))
    )
    pair_lookup = create_small_df(
        cohort.sparkSession,
        [(index, *pair) for index, pair in enumerate(column_pairs)],
        "pair int, feature_a string, feature_b string",
    )
    return pair_lookup.join(correlations, "pair", "left").drop("pair").fillna(0, "n")


def compute_population_stability(
    cohort: DataFrame, baseline_before: date = TRAIN_CUTOFF_DATE, bins: int = 5
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month after the baseline.

    Bins are the baseline's quantiles plus one bin for nulls. Each count is smoothed by adding 0.5,
    so the index stays finite when a bin is empty.
    """
    # Baseline rows get a null month, so they sort after non-baseline rows with the same value.
    month = when(col("install_date") >= baseline_before, month_start("install_date"))
    value_counts = (
        unpivot_features(cohort.withColumn("install_month", month), "install_month")
        .groupBy("feature", F.round("value", 6).alias("value"), "install_month")
        .count()
    )
    ranked = with_running_sums(
        value_counts,
        order=["value", desc("install_month")],
        by=["feature"],
        base=expr("if(install_month IS NULL AND value IS NOT NULL, count, 0)"),
    )
    bin_index = f"least({bins:d} * base_before DIV greatest(base_total, 1), {bins - 1})"
    bin_counts = ", ".join(
        f"sum(if(bin = {index}, count, 0))" for index in range(bins + 1)
    )
    shares = (
        ranked.withColumn("bin", expr(f"if(value IS NULL, {bins}, {bin_index})"))
        .groupBy("feature", "install_month")
        .agg(F.sum("count").alias("n"), expr(f"array({bin_counts}) AS counts"))
        .withColumn(
            "shares", expr(f"transform(counts, k -> (k + 0.5D) / (n + {bins + 1} / 2))")
        )
    )
    # Each window partition is small: one row per calendar month.
    baseline = "max(if(install_month IS NULL, struct(n, shares), NULL)) OVER (PARTITION BY feature)"
    psi_terms = "zip_with(shares, baseline.shares, (now, past) -> (now - past) * ln(now / past))"
    return (
        shares.withColumn("baseline", expr(baseline))
        .where("install_month IS NOT NULL AND baseline IS NOT NULL")
        .selectExpr(
            "install_month",
            "feature",
            "n",
            "baseline.n AS n_baseline",
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS psi",
        )
    )


def audit_leakage(
    labelled: DataFrame,
    revenue: DataFrame,
    as_of: date = AS_OF,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Report whether each label is usable for training, with point-in-time and leaked sales."""
    return (
        labelled.join(revenue, ["merchant_id", "prediction_ts"], "left")
        .fillna(0, ["safe_sales_30d", "leaked_sales"])
        .select(
            "merchant_id",
            label_status(as_of).alias("status"),
            "safe_sales_30d",
            "leaked_sales",
            (col("safe_sales_30d") / config.pro_price).alias("safe_roi_30d"),
            LABEL,
        )
    )

"""Exact evaluation metrics for churn scores.

``scored`` contains ``merchant_id``, the label and the score column named by ``score``. Ranking
scans its input twice, so pass a stored or checkpointed DataFrame.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
)

from holdfast.operators.features import unpivot_categories
from holdfast.operators.ordered import with_running_sums, with_row_number
from holdfast.sources.schemas import LABEL


def count_labels_by_score(
    scored: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count churned and retained merchants at each distinct score.

    The ``_before`` columns hold the counts at higher scores and the ``_total`` columns hold the
    group totals. Tied scores are aggregated into one row before sorting.
    """
    score_counts = (
        scored.where(isnotnull(score))
        .groupBy(*by, col(score).alias("score"))
        .agg(
            expr(f"count_if({LABEL} = 1) AS churn"),
            expr(f"count_if({LABEL} = 0) AS stay"),
        )
    )
    return with_running_sums(
        score_counts,
        [desc("score")],
        by,
        churn=col("churn"),
        stay=col("stay"),
        levels=lit(1),
    )


def _auc_columns() -> list[Column]:
    concordant_pairs = "sum(stay * (churn_before + churn / 2))"
    return [
        expr("coalesce(sum(churn), 0) AS n_churn"),
        expr("coalesce(sum(stay), 0) AS n_stay"),
        expr(f"try_divide({concordant_pairs}, double(sum(churn)) * sum(stay)) AS auc"),
    ]


def roc_auc(scored: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the share of concordant churned/retained pairs, counting ties as half."""
    return count_labels_by_score(scored, score, by).groupBy(*by).agg(*_auc_columns())


def compute_score_quality(
    scored: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute discrimination (``auc``) and calibration (``mean_score``, ``brier``) per group."""
    squared_error = "sum(churn * pow(1 - score, 2) + stay * pow(score, 2))"
    return (
        count_labels_by_score(scored, score, by)
        .groupBy(*by)
        .agg(
            *_auc_columns(),
            expr("sum(score * (churn + stay)) / sum(churn + stay) AS mean_score"),
            expr(f"{squared_error} / sum(churn + stay) AS brier"),
        )
    )


def compute_segment_quality(scored: DataFrame, score: str) -> DataFrame:
    """Apply :func:`compute_score_quality` to each country, channel and industry segment."""
    segments = unpivot_categories(scored, score, LABEL).toDF(
        score, LABEL, "dimension", "segment"
    )
    return compute_score_quality(segments, score, by=["dimension", "segment"])


def compute_auc_interval(
    scored: DataFrame, score: str, confidence: float = 0.95
) -> DataFrame:
    """Compute the AUC and its confidence interval (DeLong, DeLong and Clarke-Pearson, 1988).

    A stratified bootstrap converges to this interval, but would rank the scores hundreds of times.
    """

    def variance_of_mean(label: str) -> str:
        mean_square = f"sum({label} * pow({label}_placement, 2)) / sum({label})"
        mean = f"sum({label} * {label}_placement) / sum({label})"
        variance = f"greatest({mean_square} - pow({mean}, 2), 0)"
        return f"if(sum({label}) > 1, {variance} / (sum({label}) - 1), NULL)"

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    margin = expr(f"sqrt({variance_of_mean('churn')} + {variance_of_mean('stay')})") * z
    return (
        count_labels_by_score(scored, score)
        .withColumn(
            "churn_placement",
            expr("1 - try_divide(stay_before + stay / 2, stay_total)"),
        )
        .withColumn(
            "stay_placement", expr("try_divide(churn_before + churn / 2, churn_total)")
        )
        .agg(*_auc_columns(), margin.alias("margin"))
        .withColumn("auc_low", expr("if(auc - margin < 0, 0, auc - margin)"))
        .withColumn("auc_high", expr("if(auc + margin > 1, 1, auc + margin)"))
        .drop("margin")
    )


def compute_roc_pr_curve(scored: DataFrame, score: str) -> DataFrame:
    """Compute ROC and precision-recall points at each distinct score, numbered highest first."""
    return (
        count_labels_by_score(scored, score)
        .withColumns(
            {"tp": expr("churn_before + churn"), "fp": expr("stay_before + stay")}
        )
        .selectExpr(
            "levels_before + 1 AS position",
            "score AS threshold",
            "tp",
            "fp",
            "try_divide(tp, churn_total) AS true_positive_rate",
            "try_divide(fp, stay_total) AS false_positive_rate",
            "tp / (tp + fp) AS precision",
        )
    )


def rank_by_risk(scored: DataFrame, score: str) -> DataFrame:
    """Add ``position`` (score descending, then ``merchant_id`` ascending) and ``group_size``."""
    return with_row_number(scored.where(isnotnull(score)), [desc(score), "merchant_id"])


def select_top_fraction(
    scored: DataFrame, score: str, fraction: float = 0.10
) -> DataFrame:
    """Return the highest-risk ``fraction`` of rows, rounded down to a minimum of one row.

    The result can still be large, so this uses a distributed ranking instead of ``limit``.
    """
    top_n = greatest(lit(1), floor(col("group_size") * fraction))
    return rank_by_risk(scored, score).where(col("position") <= top_n)


def compute_precision_lift_at_k(
    scored: DataFrame, score: str, percents: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Compute precision, recall and lift for the top k percent of merchants by risk."""
    return (
        rank_by_risk(scored.select("merchant_id", score, LABEL), score)
        .withColumn("top_percent", explode(lit(sorted(set(percents)))))
        .withColumn("n_top", expr("greatest(1, group_size * top_percent DIV 100)"))
        .groupBy("top_percent", "n_top")
        .agg(
            expr(f"count_if({LABEL} = 1 AND position <= n_top) AS n_hit"),
            F.sum(LABEL).alias("n_churn"),
            avg(LABEL).alias("churn_rate"),
        )
        .selectExpr(
            "top_percent",
            "n_top",
            "n_hit",
            "n_hit / n_top AS precision",
            "try_divide(n_hit, n_churn) AS recall",
            "try_divide(n_hit / n_top, churn_rate) AS lift",
        )
    )


def build_decile_table(scored: DataFrame, score: str) -> DataFrame:
    """Compare the mean score with the observed churn rate in each risk decile."""
    deciles = (
        rank_by_risk(scored.select("merchant_id", score, LABEL), score)
        .groupBy(expr("int(1 + 10 * (position - 1) DIV group_size) AS decile"))
        .agg(
            count("*").alias("n"),
            F.sum(LABEL).alias("n_churn"),
            avg(score).alias(f"mean_{score}"),
            avg(LABEL).alias("churn_rate"),
        )
    )
    # Unpartitioned windows are safe here: there are at most 10 rows.
    return deciles.selectExpr(
        "*",
        "try_divide(churn_rate, sum(n_churn) OVER () / sum(n) OVER ()) AS lift",
        "try_divide(sum(n_churn) OVER (ORDER BY decile), sum(n_churn) OVER ()) AS captured_share",
    )


def compute_outreach_curve(
    scored: DataFrame, score: str, contact_cost: float, gain_per_churner: float
) -> DataFrame:
    """Compute the cumulative net gain of outreach by risk percentile and flag the best cutoff."""
    percentiles = (
        rank_by_risk(scored.select("merchant_id", score, LABEL), score)
        .groupBy(expr("int(1 + (100 * position - 1) DIV group_size) AS top_percent"))
        .agg(
            count("*").alias("n"),
            F.sum(LABEL).alias("n_churn"),
            F.min(score).alias("threshold"),
        )
    )
    # Unpartitioned windows are safe here: there are at most 100 rows.
    cumulative = percentiles.selectExpr(
        "top_percent",
        "threshold",
        "sum(n) OVER (ORDER BY top_percent) AS n_contacted",
        "sum(n_churn) OVER (ORDER BY top_percent) AS n_churners_reached",
    )
    gain = (
        col("n_churners_reached") * gain_per_churner - col("n_contacted") * contact_cost
    )
    is_best = (
        "net_gain > 0 AND row_number() OVER (ORDER BY net_gain DESC, top_percent) = 1"
    )
    return cumulative.withColumn(
        "net_gain", F.round(gain.cast("double"), 2)
    ).withColumn("is_best", expr(is_best))


def compute_confusion_counts(
    scored: DataFrame, score: str, thresholds: Sequence[float] = (0.5,)
) -> DataFrame:
    """Compute the confusion matrix for each threshold in a single pass.

    A score at or above the threshold is a positive prediction.
    """

    def build_counts_sql(threshold: float) -> str:
        is_flagged = f"{score} >= {float(threshold)!r}D"
        return f"""struct({float(threshold)!r}D AS threshold,
                          count_if({is_flagged} AND {LABEL} = 0) AS fp,
                          count_if({is_flagged} AND {LABEL} = 1) AS tp)"""

    return (
        scored.where(isnotnull(score))
        .selectExpr(
            f"array({', '.join(map(build_counts_sql, thresholds))}) AS cuts",
            f"count_if({LABEL} = 0) AS n_stay",
            f"count_if({LABEL} = 1) AS n_churn",
        )
        .selectExpr("inline(cuts)", "n_stay", "n_churn")
        .selectExpr("threshold", "n_stay - fp AS tn", "fp", "n_churn - tp AS fn", "tp")
    )


def build_classification_report(confusion: DataFrame) -> DataFrame:
    """Build a classification report from one row of confusion counts.

    Reports precision, recall and F1 per label, accuracy, and the macro and weighted averages.
    A metric with a zero denominator is reported as 0.
    """

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    def build_metrics(tp: str, fp: str, fn: str) -> list[str]:
        return [
            safe_divide(tp, f"{tp} + {fp}"),
            safe_divide(tp, f"{tp} + {fn}"),
            safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    stay = build_metrics("tn", "fn", "fp")
    churn = build_metrics("tp", "fp", "fn")
    n = "tn + fp + fn + tp"
    pairs = list(zip(stay, churn, strict=True))
    rows = {
        "0": [*stay, "tn + fp"],
        "1": [*churn, "fn + tp"],
        "accuracy": ["NULL", "NULL", safe_divide("tn + tp", n), n],
        "macro avg": [*(f"({s} + {c}) / 2" for s, c in pairs), n],
        "weighted avg": [
            *(safe_divide(f"{s} * (tn + fp) + {c} * (fn + tp)", n) for s, c in pairs),
            n,
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in rows.items()
    )
    return confusion.selectExpr(
        f"stack({len(rows)}, {stack_args}) AS (row_name, precision, recall, f1, support)"
    )

"""Model evaluation on the holdout set, and report writers."""

import csv
import io
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from holdfast.config import TrainingConfig
from holdfast.models.logistic import LogisticModel
from holdfast.operators.metrics import (
    build_classification_report,
    compute_confusion_counts,
    compute_precision_lift_at_k,
    roc_auc,
)
from holdfast.runtime import run_concurrently, create_small_df
from holdfast.sources.files import write_text

METRICS_REPORT = "reports/baseline_metrics.txt"
COEFFICIENTS_REPORT = "reports/top_coefficients.csv"
COMPARISON_REPORT = "reports/model_comparison.txt"

BASELINE_TITLE = "Logistic regression"


@dataclass(frozen=True)
class EvaluationResult:
    """Test-set metrics for one score column. Undefined metrics are ``None``."""

    auc: float | None = None
    precision_top: float | None = None
    lift_top: float | None = None
    tn: int | None = None
    fp: int | None = None
    fn: int | None = None
    tp: int | None = None
    per_class: tuple[Row, ...] = ()


def evaluate(
    test: DataFrame, score: str, config: TrainingConfig = TrainingConfig()
) -> EvaluationResult:
    """Compute metrics on a stored or checkpointed test set. With no scores, all are undefined."""
    spark = test.sparkSession
    confusion_df = compute_confusion_counts(test, score, [config.threshold]).drop(
        "threshold"
    )
    auc_row, top_k_row, counts = run_concurrently(
        spark,
        lambda: roc_auc(test, score).first(),
        lambda: compute_precision_lift_at_k(test, score, [config.top_percent]).first(),
        confusion_df.first,
    )
    if top_k_row is None:
        return EvaluationResult()
    per_class = build_classification_report(
        create_small_df(spark, [counts], confusion_df.schema)
    ).collect()
    return EvaluationResult(
        auc_row.auc, top_k_row.precision, top_k_row.lift, *counts, tuple(per_class)
    )


def write_metrics_report(
    path: str, test: DataFrame, score_cols: Mapping[str, str], config: TrainingConfig
) -> list[EvaluationResult]:
    """Evaluate each score column and write a plain-text report with one titled section each."""
    spark = test.sparkSession
    results = run_concurrently(
        spark, *(partial(evaluate, test, s, config) for s in score_cols.values())
    )
    lines = [
        "Churn model metrics on held-out Pro merchants",
        f"Split: test_size={config.test_fraction}, stratified by label, seed={config.seed}",
        f"Threshold: {config.threshold:.2f}",
    ]
    for title, result in zip(score_cols, results, strict=True):
        # Keep the labels and decimal places stable: readers compare this report across runs.
        lines += [
            "",
            f"== {title} ==",
            f"ROC-AUC: {_format_metric(result.auc, '{:.3f}')}",
            f"Precision@{config.top_percent}%: {_format_metric(result.precision_top, '{:.3f}')}",
            f"Lift@{config.top_percent}%: {_format_metric(result.lift_top, '{:.2f}x')}",
            "",
            "Confusion Matrix:",
            f"TN={_format_metric(result.tn)} FP={_format_metric(result.fp)}",
            f"FN={_format_metric(result.fn)} TP={_format_metric(result.tp)}",
            "",
            _format_table_row("", "precision", "recall", "f1", "support"),
            *(
                _format_table_row(
                    name,
                    *(_format_metric(value, "{:.3f}") for value in metrics),
                    str(support),
                )
                for name, *metrics, support in result.per_class
            ),
        ]
    write_text(spark, path, "\n".join(lines) + "\n")
    return results


def rank_coefficients(model: LogisticModel | None) -> list[tuple[str, float, float]]:
    """Return ``(feature, coef, abs_coef)`` tuples sorted by descending magnitude."""
    coefficients = model.named_coefficients if model else {}
    rows = [(feature, coef, abs(coef)) for feature, coef in coefficients.items()]
    return sorted(rows, key=lambda row: (-row[2], row[0]))


def write_coefficients_report(
    spark: SparkSession, path: str, model: LogisticModel | None
) -> None:
    """Write the output of :func:`rank_coefficients` to a single CSV file with a header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerows([("feature", "coef", "abs_coef"), *rank_coefficients(model)])
    write_text(spark, path, buffer.getvalue())


def _format_metric(value: float | None, template: str = "{}") -> str:
    return "n/a" if value is None else template.format(value)


def _format_table_row(*cells: str) -> str:
    return "".join(f"{cell:>12}" for cell in cells)

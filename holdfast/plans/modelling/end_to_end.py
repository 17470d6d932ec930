"""Resumable end-to-end pipeline, from staged rows to model reports."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from holdfast.config import FeatureConfig, TrainingConfig
from holdfast.models.churn import PROBABILITY_COLUMN, train_with_holdout
from holdfast.models.reports import (
    BASELINE_TITLE,
    COEFFICIENTS_REPORT,
    METRICS_REPORT,
    write_coefficients_report,
    write_metrics_report,
)
from holdfast.operators import cleaning
from holdfast.operators.features import (
    build_labelled_features,
    build_prediction_frame,
    training_cohort,
    compute_usage_from_clean_events,
)
from holdfast.operators.sampling import TEST
from holdfast.operators.validation import read_staged_records
from holdfast.operators.warehouse import Warehouse
from holdfast.runtime import run_concurrently
from holdfast.sources.data_folder import DataFolder
from holdfast.sources.files import is_committed
from holdfast.sources.schemas import FEATURE_COLUMNS, FEATURE_TABLE, LABEL
from holdfast.sources.settings import save_or_check_settings
from holdfast.sources.tables import Tables, register_temp_view, write_table

_METRIC_TYPES = dict.fromkeys(
    ("auc", "precision_top", "lift_top"), "double"
) | dict.fromkeys(("tn", "fp", "fn", "tp"), "bigint")


@dataclass(frozen=True)
class EndToEndRun:
    """A pipeline run with exclusive use of ``folder`` for its stage outputs.

    A stage is complete once its output table is committed. Use a new folder to start from scratch,
    or the same folder to resume. Resuming with different settings raises an error.
    """

    source: DataFolder
    folder: str
    config: FeatureConfig = FeatureConfig()
    training: TrainingConfig = TrainingConfig()

    def run(self) -> DataFrame:
        """Run any incomplete stages and return the summary row."""
        save_or_check_settings(
            self.source.spark, self.folder, self.config.numbers | asdict(self.training)
        )
        tables = self._append_staged_rows()
        billing = cleaning.clean_subscription_events(tables.subscription_events)
        events = cleaning.clean_app_events(tables.app_events)
        register_temp_view(billing, cleaning.SUBSCRIPTION_VIEW)
        register_temp_view(events, cleaning.APP_VIEW)
        # Parse and deduplicate the app events once, then reuse them for the row count and features.
        events = self._stage(
            "real_app_events", lambda: events.select(*cleaning.EVENT_KEY)
        )
        event_counts, (merchant_count, scores) = run_concurrently(
            self.source.spark,
            partial(
                self._stage,
                "clean_log_sizes",
                partial(_count_log_rows, billing, events),
            ),
            partial(self._features_and_scores, tables, events),
        )
        return self._stage(
            "run_summary", partial(self._report, scores, event_counts, merchant_count)
        )

    def _stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not is_committed(self.source.spark, path):
            write_table(build_fn(), path)
        return self.source.spark.read.parquet(path)

    def _append_staged_rows(self) -> Tables:
        warehouse = Warehouse(
            self.source.spark, f"{self.folder}/warehouse", self.source
        )
        warehouse.settle()
        if not warehouse.has_appended():
            warehouse.append(read_staged_records(self.source))
        return warehouse

    def _features_and_scores(
        self, tables: Tables, clean_events: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        features = self._stage(
            FEATURE_TABLE, partial(self._features, tables, clean_events)
        )
        merchant_count = self._stage(
            "feature_check", partial(check_grain, features, tables.merchants)
        )
        return merchant_count, self._stage(
            "holdout_scores", partial(self._train, features)
        )

    def _features(self, tables: Tables, clean_events: DataFrame) -> DataFrame:
        prediction_frame = build_prediction_frame(tables.merchants, self.config)
        usage = compute_usage_from_clean_events(
            prediction_frame, clean_events, self.config.window_days
        )
        return build_labelled_features(
            tables, self.config, prediction_frame, usage
        ).select(*FEATURE_COLUMNS)

    def _train(self, features: DataFrame) -> DataFrame:
        model, scores = train_with_holdout(training_cohort(features), self.training)
        write_coefficients_report(
            self.source.spark, f"{self.folder}/{COEFFICIENTS_REPORT}", model
        )
        if model:
            model.save(self.source.spark, f"{self.folder}/holdout_model.json")
        return scores

    def _report(self, scores: DataFrame, *count_dfs: DataFrame) -> DataFrame:
        is_test = col("split") == TEST
        (metrics,) = write_metrics_report(
            f"{self.folder}/{METRICS_REPORT}",
            scores.where(is_test),
            {BASELINE_TITLE: PROBABILITY_COLUMN},
            self.training,
        )
        row_counts = {
            name: n for df in count_dfs for name, n in df.first().asDict().items()
        }
        is_churned = col(LABEL) == 1
        return scores.agg(
            *(lit(n).cast("bigint").alias(name) for name, n in row_counts.items()),
            count("*").alias("n_cohort"),
            count_if(is_churned).alias("n_cohort_churn"),
            count_if(is_test).alias("n_test"),
            count_if(is_test & is_churned).alias("n_test_churn"),
            *(
                lit(getattr(metrics, name)).cast(dtype).alias(name)
                for name, dtype in _METRIC_TYPES.items()
            ),
        )


def _count_log_rows(billing: DataFrame, events: DataFrame) -> DataFrame:
    combined_df = billing.selectExpr("true AS is_billing").union(
        events.selectExpr("false")
    )
    return combined_df.selectExpr(
        "count_if(is_billing) AS n_subscription_events",
        "count_if(NOT is_billing) AS n_app_events",
    )


def check_grain(features: DataFrame, merchants: DataFrame) -> DataFrame:
    """Validate the feature table's grain and return a single row with ``n_merchants``.

    The check is lazy: evaluating the result fails unless feature rows and merchants match
    one-to-one.
    """
    combined_df = features.selectExpr("merchant_id", "true AS is_feature").union(
        merchants.selectExpr("merchant_id", "false")
    )
    one_to_one_expr = (
        "count_if(is_feature) = 1 AND count_if(NOT is_feature) = 1 AS paired"
    )
    error_expr = (
        "raise_error('the feature table does not have exactly one row per merchant')"
    )
    return (
        combined_df.groupBy("merchant_id")
        .agg(expr(one_to_one_expr))
        .selectExpr(
            f"if(count_if(NOT paired) > 0, {error_expr}, count(*)) AS n_merchants"
        )
    )

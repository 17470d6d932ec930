"""The baseline churn model: class-balanced logistic regression on the Pro cohort.

Fitting scans the cohort several times, so pass a materialised or checkpointed DataFrame.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    expr,
    lit,
    median,
    struct,
    when,
)

from holdfast.config import TrainingConfig
from holdfast.functions.health import flag_at_threshold
from holdfast.models.logistic import (
    LogisticModel,
    Objective,
    fit_logistic,
    with_probability,
)
from holdfast.models.preprocessing import Vocabulary, fit_medians_per_subset
from holdfast.operators.metrics import select_top_fraction
from holdfast.operators.sampling import (
    TRAIN,
    compute_balanced_weights,
    lookup_by_label,
    stratified_split,
)
from holdfast.runtime import run_concurrently, checkpoint
from holdfast.sources.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

PROBABILITY_COLUMN = "churn_probability"

# The only numeric feature that can be null for a Pro merchant in the built-in feature table.
RECENCY_COLUMN = "days_since_last_dashboard"
_RARELY_NULL_FEATURES = [name for name in NUMERIC_FEATURES if name != RECENCY_COLUMN]


def fit_churn_models(
    cohort: DataFrame,
    training_sets: Sequence[Column],
    c_values: Sequence[float] = (1.0,),
    config: TrainingConfig = TrainingConfig(),
) -> list[LogisticModel | None]:
    """Fit one model per training set and ``c`` value, sharing the same passes over the data.

    Results are ordered by training set, then by ``c``. Each training set is a filter condition on
    the cohort; one that does not contain both classes yields ``None``. Each model imputes numeric
    nulls with the medians of its own training set.

    Sharing a vocabulary causes no data leakage: regularisation keeps the coefficient at zero for a
    category absent from a training set, which is how unseen categories are scored anyway. Mode
    imputation would leak, so it requires a single training set.
    """
    if config.fill_with_modes and len(training_sets) > 1:
        raise ValueError(
            "fill_with_modes cannot be used to fit several training sets together"
        )
    if not training_sets:
        return []
    spark = cohort.sparkSession
    train_df = cohort.where(array_contains(array(*training_sets), True))
    vocabulary, (*set_stats, cols_with_nulls) = run_concurrently(
        spark,
        lambda: Vocabulary.learn(
            train_df,
            CATEGORICAL_FEATURES,
            config.fill_with_modes,
            config.max_indicators,
        ),
        lambda: train_df.agg(
            *map(_training_set_stats, training_sets), _null_feature_names()
        ).first(),
    )
    medians = fit_medians_per_subset(cohort, training_sets, cols_with_nulls)

    objectives: list[Objective | None] = []
    for member, stats, fill_values in zip(
        training_sets, set_stats, medians, strict=True
    ):
        if stats.stayers and stats.churners:
            class_weight = lookup_by_label(
                compute_balanced_weights({0: stats.stayers, 1: stats.churners})
            )
            weight = when(member, class_weight).otherwise(0.0)
            fill_values[RECENCY_COLUMN] = stats.recency or 0.0
            objectives += [Objective(weight * c, fill_values) for c in c_values]
        else:
            objectives += [None] * len(c_values)

    # The remaining medians are only needed for scoring, so compute them concurrently with the fit.
    cols_without_nulls = [
        name for name in _RARELY_NULL_FEATURES if name not in cols_with_nulls
    ]
    valid_objectives = [objective for objective in objectives if objective]
    fitted, medians = run_concurrently(
        spark,
        lambda: iter(
            fit_logistic(cohort, LABEL, NUMERIC_FEATURES, vocabulary, valid_objectives)
        ),
        lambda: fit_medians_per_subset(cohort, training_sets, cols_without_nulls),
    )
    models = [objective and next(fitted) for objective in objectives]
    return [
        model
        and replace(model, fills={**model.fills, **medians[index // len(c_values)]})
        for index, model in enumerate(models)
    ]


def fit_churn_model(
    cohort: DataFrame,
    train_filter: Column | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> LogisticModel | None:
    """Fit a model on the rows matching ``train_filter``, or on the whole cohort by default."""
    train_filter = lit(True) if train_filter is None else train_filter
    (model,) = fit_churn_models(cohort, [train_filter], [config.c], config)
    return model


def _training_set_stats(member: Column) -> Column:
    # Recency is an integer number of days with low cardinality, so an exact median is cheap.
    return struct(
        count_if(member & (col(LABEL) == 0)).alias("stayers"),
        count_if(member & (col(LABEL) == 1)).alias("churners"),
        median(when(member, col(RECENCY_COLUMN))).alias("recency"),
    )


def _null_feature_names() -> Column:
    name_exprs = (
        f"if(any({name} IS NULL), '{name}', NULL)" for name in _RARELY_NULL_FEATURES
    )
    return expr(f"array_compact(array({', '.join(name_exprs)}))")


def score(
    cohort: DataFrame, model: LogisticModel | None, threshold: float = 0.5
) -> DataFrame:
    """Add each merchant's ``churn_probability`` and whether it is ``predicted`` to churn."""
    scored = with_probability(cohort, model, PROBABILITY_COLUMN)
    return scored.withColumn(
        "predicted", flag_at_threshold(col(PROBABILITY_COLUMN), threshold)
    )


def train_with_holdout(
    cohort: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[LogisticModel | None, DataFrame]:
    """Split the cohort into train and test sets, fit on the training set, and score all rows."""
    split_df = checkpoint(stratified_split(cohort, config.test_fraction, config.seed))
    model = fit_churn_model(split_df, col("split") == TRAIN, config)
    scores = score(split_df, model, config.threshold)
    return model, scores.select(
        "merchant_id", LABEL, "split", PROBABILITY_COLUMN, "predicted"
    )


def build_early_warning_list(
    cohort: DataFrame, model: LogisticModel | None, fraction: float = 0.10
) -> DataFrame:
    """Return the highest-risk ``fraction`` of merchants not yet cancelled at prediction time."""
    candidates = score(cohort.where("NOT cancelled_by_pred"), model).select(
        "merchant_id",
        "prediction_ts",
        PROBABILITY_COLUMN,
        "sms_fail_rate_30d",
        RECENCY_COLUMN,
        "roi_ratio_30d",
    )
    return select_top_fraction(candidates, PROBABILITY_COLUMN, fraction).selectExpr(
        "position", "group_size AS n_candidates", *candidates.columns
    )

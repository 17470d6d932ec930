"""Model selection and out-of-sample validation for the churn model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    to_date,
    trunc,
    when,
)

from holdfast.config import AS_OF, PRO_PRICE, SEED, TrainingConfig
from holdfast.models.churn import PROBABILITY_COLUMN, fit_churn_models
from holdfast.models.logistic import with_selected_model_probability
from holdfast.operators.features import USABLE, label_status
from holdfast.operators.metrics import roc_auc, compute_score_quality
from holdfast.operators.sampling import TRAIN, assign_stratified_folds, stratified_split
from holdfast.runtime import nested_literal, checkpoint, create_small_df
from holdfast.sources.schemas import LABEL

_VARIANTS = ["standard", "leak_free"]


def cross_validate_penalty(
    cohort_df: DataFrame,
    log10_c: Sequence[int] = (-3, -2, -1, 0, 1),
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold probabilities and the mean AUC for each penalty, flagging the best one."""
    exponents = sorted(set(log10_c))
    # Repartition because ranking leaves a few skewed partitions and every pass below is expensive.
    folds_df = checkpoint(
        assign_stratified_folds(cohort_df, folds, seed).repartition("merchant_id")
    )
    models = fit_churn_models(
        folds_df,
        training_sets=[col("fold") != fold for fold in range(1, folds + 1)],
        c_values=[10.0**exponent for exponent in exponents],
    )
    trials_df = folds_df.select(
        "*", posexplode(lit(exponents)).alias("trial", "log10_c")
    )
    model_index = (col("fold") - 1) * len(exponents) + col("trial")
    scored_df = with_selected_model_probability(
        trials_df, models, model_index, PROBABILITY_COLUMN
    )

    fold_auc_df = roc_auc(scored_df, PROBABILITY_COLUMN, by=["trial", "fold"]).dropna()
    # Round so that floating-point summation order cannot break a tie between penalties.
    cv_auc = dict(fold_auc_df.groupBy("trial").agg(F.round(avg("auc"), 14)).collect())
    best_trial = max(sorted(cv_auc), key=cv_auc.get, default=-1)
    aucs = nested_literal(
        [cv_auc.get(trial) for trial in range(len(exponents))], "array<double>"
    )
    return scored_df.select(
        "merchant_id",
        "log10_c",
        LABEL,
        "fold",
        PROBABILITY_COLUMN,
        get(aucs, "trial").alias("cv_auc"),
        (col("trial") == best_trial).alias("chosen"),
    )


def backtest_by_quarter(cohort_df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Evaluate each install quarter with a model trained only on labels finalised before it."""
    label_date = to_date("label_ts")
    labelled_df = cohort_df.where(label_date < as_of).withColumn(
        "quarter_start", trunc("install_date", "quarter")
    )
    # Labels follow installs by a fixed interval, so this collects only about two rows per quarter.
    counts = (
        labelled_df.groupBy(
            "quarter_start", trunc(label_date, "quarter").alias("label_quarter")
        )
        .agg(count("*").alias("n"), F.sum(LABEL).alias("n_churn"))
        .collect()
    )
    quarters = sorted({row.quarter_start for row in counts})
    sizes_df = create_small_df(
        cohort_df.sparkSession,
        [
            (
                quarter,
                sum(row.n for row in counts if row.label_quarter < quarter),
                sum(row.n for row in counts if row.quarter_start == quarter),
                sum(row.n_churn for row in counts if row.quarter_start == quarter),
            )
            for quarter in quarters
        ],
        "quarter_start date, n_train bigint, n_test bigint, n_test_churn bigint",
    )

    models = fit_churn_models(
        labelled_df, [label_date < quarter for quarter in quarters]
    )
    quarter_starts = nested_literal(
        [quarter.isoformat() for quarter in quarters], "array<date>"
    )
    model_index = array_position(quarter_starts, col("quarter_start")).cast("int") - 1
    scored_df = with_selected_model_probability(
        labelled_df, models, model_index, PROBABILITY_COLUMN
    )
    metrics_df = compute_score_quality(
        scored_df, PROBABILITY_COLUMN, by=["quarter_start"]
    )
    return sizes_df.join(metrics_df, "quarter_start", "left").selectExpr(
        *sizes_df.columns, "mean_score AS mean_probability", "brier", "auc"
    )


def compare_with_leak_free(
    cohort_df: DataFrame,
    as_of: date = AS_OF,
    pro_price: float = PRO_PRICE,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Compare the holdout AUC of the standard and leak-free models on the same train/test split.

    The leak-free variant excludes rows with a leaked or immature label, and sales made after the
    assessment. ``usable_auc`` evaluates both on the test rows where a churn warning would still be
    actionable.
    """
    split_df = stratified_split(cohort_df, config.test_fraction, config.seed)
    split_df = split_df.withColumn("usable", label_status(as_of) == USABLE)
    is_leak_free = col("variant") == _VARIANTS[1]
    leak_free_sales = when(is_leak_free, coalesce("safe_sales_30d", lit(0.0)))
    variants_df = checkpoint(
        split_df.select("*", posexplode(lit(_VARIANTS)).alias("choice", "variant"))
        .where(col("usable") | ~is_leak_free)
        .withColumn(
            "recovered_sales_30d", coalesce(leak_free_sales, "recovered_sales_30d")
        )
        .withColumn("roi_ratio_30d", col("recovered_sales_30d") / pro_price)
    )
    is_training = col("split") == TRAIN
    training_sets = [is_training & (col("variant") == variant) for variant in _VARIANTS]
    models = fit_churn_models(variants_df, training_sets, [config.c], config)

    scored_df = with_selected_model_probability(
        variants_df.where(~is_training), models, col("choice"), PROBABILITY_COLUMN
    )
    metric_name = expr("explode(if(usable, array('auc', 'usable_auc'), array('auc')))")
    auc_df = (
        roc_auc(
            scored_df.withColumn("measure", metric_name),
            PROBABILITY_COLUMN,
            by=["variant", "measure"],
        )
        .groupBy("variant")
        .pivot("measure", ["auc", "usable_auc"])
        .max("auc")
    )
    sizes_df = variants_df.groupBy("variant").agg(
        count_if(is_training).alias("n_train"), count_if(~is_training).alias("n_test")
    )
    return sizes_df.join(auc_df, "variant", "left")

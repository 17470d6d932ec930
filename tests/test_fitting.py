"""Tests for the solvers, train/test split and categorical encoding on edge-case data."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit, min_by, struct

from holdfast.config import TrainingConfig
from holdfast.models import logistic, numeric_rows
from holdfast.models.boosting import with_boosted_probability
from holdfast.models.churn import fit_churn_model, score
from holdfast.models.explain import compute_permutation_importance
from holdfast.models.preprocessing import Vocabulary, fit_modes
from holdfast.models.segments import segment_merchants
from holdfast.operators import sampling
from holdfast.runtime import checkpoint, create_small_df
from holdfast.sources.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from tests.support.optimum import fit_reference_churn_model
from tests.support.results import to_sorted_tuples


@pytest.fixture(scope="module")
def cohort() -> pd.DataFrame:
    """Build a cohort with collinear and constant features, null recency, unusual categories and an outlier."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.poisson(4, (300, 8)), columns=list(NUMERIC_FEATURES), dtype=float
    )
    pdf["recovered_sales_30d"] = rng.lognormal(3, 1, 300)
    pdf.loc[0, ["sms_sent_30d", "recovered_sales_30d"]] = 2e6
    pdf["roi_ratio_30d"] = pdf.recovered_sales_30d / 29
    pdf["sms_fail_rate_30d"] = 0.25
    pdf.loc[::7, "days_since_last_dashboard"] = None
    pdf["country"] = rng.choice(np.array(["NZ", "nz", "None", None]), 300)
    pdf["acquisition_channel"] = rng.choice(["", "it's", 'a "b", \\c'], 300)
    pdf["industry"] = ["Toys"] * 280 + ["雑貨"] * 20
    churned = rng.logistic(size=300) + pdf.sms_failed_30d / 4 > pdf.roi_ratio_30d
    pdf[LABEL] = churned.astype("int32")
    return pdf.assign(merchant_id=pdf.index)


def to_spark_df(spark, cohort: pd.DataFrame):
    return checkpoint(spark.createDataFrame(cohort).replace(float("nan"), None))


def test_distributed_fit_matches_reference_model(spark, cohort, monkeypatch):
    monkeypatch.setattr(numeric_rows, "MAX_COLLECTED_BYTES", 1)
    df = to_spark_df(spark, cohort)
    model = fit_churn_model(df, col("merchant_id") < 250)
    scores = [
        p
        for _, p in to_sorted_tuples(
            score(df, model), "merchant_id", "churn_probability"
        )
    ]
    assert_allclose(
        scores,
        fit_reference_churn_model(cohort, cohort.index < 250).probabilities,
        atol=1e-6,
    )


def test_fit_with_high_cardinality_and_outlier_matches_reference_model(spark, cohort):
    rng = np.random.default_rng(4)
    wide_pdf = pd.concat([cohort] + [cohort[1:]] * 4, ignore_index=True)
    wide_pdf.loc[0, ["recovered_sales_30d", "roi_ratio_30d"]] = [1e8, 1e8 / 29]
    wide_pdf["industry"] = rng.integers(600, size=len(wide_pdf)).astype(str)
    wide_pdf["country"] = wide_pdf.industry.str[:2]
    model = fit_churn_model(to_spark_df(spark, wide_pdf))
    reference = fit_reference_churn_model(wide_pdf)
    assert len(model.coefficients) > 600
    assert_allclose(
        [*model.coefficients, model.intercept],
        [*reference.coefficients, reference.intercept],
        atol=1e-6,
    )


def test_fit_raises_on_too_many_indicators_or_non_convergence(
    spark, cohort, monkeypatch
):
    df = to_spark_df(spark, cohort)
    with pytest.raises(ValueError, match="max_indicators=3"):
        fit_churn_model(df, config=TrainingConfig(max_indicators=3))
    monkeypatch.setattr(logistic, "_MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_churn_model(df)


def test_extreme_outlier_does_not_cause_premature_convergence(spark, cohort):
    outlier_pdf = cohort.copy()
    outlier_pdf.loc[0, ["recovered_sales_30d", "roi_ratio_30d"]] = [29e13, 1e13]
    # The outlier's churn probability is effectively zero at either magnitude, so the optimum is the same.
    model = fit_churn_model(to_spark_df(spark, outlier_pdf))
    assert_allclose(
        model.coefficients, fit_reference_churn_model(cohort).coefficients, atol=1e-6
    )


def test_holdout_rows_do_not_affect_fitted_model(spark, cohort):
    modified_pdf = cohort.copy()
    modified_pdf.loc[250:, ["days_since_last_dashboard", "country", LABEL]] = [
        9999.0,
        "XX",
        1,
    ]
    is_train = col("merchant_id") < 250
    baseline, refitted = (
        fit_churn_model(to_spark_df(spark, pdf), is_train)
        for pdf in (cohort, modified_pdf)
    )
    assert (baseline.fills, baseline.vocabulary) == (
        refitted.fills,
        refitted.vocabulary,
    )
    assert_allclose(baseline.coefficients, refitted.coefficients, atol=1e-9)


def test_model_save_load_round_trip(spark, cohort, out_dir):
    model = fit_churn_model(to_spark_df(spark, cohort))
    model.save(spark, f"{out_dir}/model.json")
    assert logistic.LogisticModel.load(spark, f"{out_dir}/model.json") == model


def test_fit_raises_on_null_without_fill_value(spark, cohort):
    df = to_spark_df(spark, cohort)
    objectives = [logistic.Objective(lit(1.0))]
    with pytest.raises(ValueError, match="fill value"):
        logistic.fit_logistic(df, LABEL, NUMERIC_FEATURES, Vocabulary({}), objectives)


def test_saved_model_imputes_all_features_from_training_data(spark, cohort, out_dir):
    train_pdf = cohort.assign(
        sms_sent_30d=cohort.sms_sent_30d.mask(cohort.index % 9 == 1)
    )
    fitted_model = fit_churn_model(
        to_spark_df(spark, train_pdf), config=TrainingConfig(fill_with_modes=True)
    )
    fitted_model.save(spark, f"{out_dir}/model.json")
    model = logistic.LogisticModel.load(spark, f"{out_dir}/model.json")
    medians = train_pdf[list(NUMERIC_FEATURES)].median()
    modes = train_pdf[list(CATEGORICAL_FEATURES)].mode().iloc[0]
    fill_values = {**medians, **modes}
    assert model.fills | model.vocabulary.modes == pytest.approx(fill_values)

    scoring_pdf = train_pdf.assign(
        recovered_sales_30d=train_pdf.recovered_sales_30d.mask(train_pdf.index > 0)
    )
    scored_df = score(to_spark_df(spark, scoring_pdf), model)
    imputed_pdf = pd.concat([train_pdf, scoring_pdf], ignore_index=True).fillna(
        fill_values
    )
    expected = fit_reference_churn_model(
        imputed_pdf, imputed_pdf.index < len(train_pdf)
    ).probabilities[len(train_pdf) :]
    assert_allclose(
        [p for _, p in to_sorted_tuples(scored_df, "merchant_id", "churn_probability")],
        expected,
        atol=1e-6,
    )


def test_constant_feature_has_zero_permutation_importance(spark, cohort):
    df = to_spark_df(spark, cohort)
    auc_drops = dict(
        to_sorted_tuples(
            compute_permutation_importance(df, fit_churn_model(df)),
            "feature",
            "auc_drop",
        )
    )
    assert auc_drops["sms_fail_rate_30d"] == 0 < auc_drops["recovered_sales_30d"]


@pytest.mark.parametrize("sizes", [[40, 2], [200, 1, 1, 1]])
def test_few_distinct_points_each_get_a_segment(spark, cohort, sizes):
    pdf = cohort.loc[np.repeat(np.arange(len(sizes)), sizes)].assign(
        merchant_id=range(sum(sizes))
    )
    result = (
        segment_merchants(to_spark_df(spark, pdf)).toPandas().sort_values("merchant_id")
    )
    assert list(result.segment) == list(pdf.index + 1)
    assert_allclose(result.distance, 0, atol=1e-9)


def test_segments_are_independent_of_row_order_and_labels(spark, cohort):
    shuffled_pdf = cohort.sample(frac=1, random_state=1).assign(**{LABEL: 0})
    baseline_df, shuffled_df = (
        segment_merchants(to_spark_df(spark, pdf)) for pdf in (cohort, shuffled_pdf)
    )
    assert to_sorted_tuples(baseline_df, "merchant_id", "segment") == to_sorted_tuples(
        shuffled_df, "merchant_id", "segment"
    )


def test_boosted_trees_score_holdout_rows_without_training_on_them(spark, cohort):
    def fit_and_score(pdf):
        is_train = col("merchant_id") < 250
        scored_df = with_boosted_probability(
            to_spark_df(spark, pdf), is_train, "p", trees=3
        )
        return [p for _, p in to_sorted_tuples(scored_df, "merchant_id", "p")]

    modified_pdf = cohort.copy()
    modified_pdf.loc[250:, ["days_since_last_dashboard", "country", LABEL]] = [
        np.nan,
        "XX",
        1,
    ]
    baseline_scores = fit_and_score(cohort)
    modified_scores = fit_and_score(modified_pdf[::-1])
    assert baseline_scores[:250] == modified_scores[:250]
    assert all(0 < p < 1 for p in modified_scores)


def test_unseen_categories_have_no_indicator(spark):
    df = create_small_df(spark, [("b",), ("a",), (None,), ("z",)], "kind string")
    vocabulary = Vocabulary.learn(df.where("kind IS DISTINCT FROM 'z'"), ["kind"])
    assert vocabulary.indicator_names == ["kind_None", "kind_a", "kind_b"]
    assert to_sorted_tuples(vocabulary.with_indicators(df)) == [
        (None, [1, 0, 0]),
        ("a", [0, 1, 0]),
        ("b", [0, 0, 1]),
        ("z", [0, 0, 0]),
    ]


def test_mode_ties_are_broken_by_smallest_value(spark):
    rows = [(kind, None) for kind in ("b", "a", "b", "a", None, None, None)]
    df = create_small_df(spark, rows, "kind string, blank string")
    assert fit_modes(df, ["kind", "blank"]) == {"kind": "a"}


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 6, 1: 4}, {0: 2, 1: 1}),
        ({0: 4, 1: 6}, {0: 1, 1: 2}),
        ({1: 2, 0: 2}, {0: 1, 1: 0}),
        ({1: 5}, {1: 2}),
        ({0: 3 * 10**10, 1: 10**10}, {0: 75 * 10**8, 1: 25 * 10**8}),
        ({}, {}),
    ],
)
def test_holdout_quotas_are_allocated_by_largest_remainder(sizes, quotas):
    assert sampling.allocate_holdout_quotas(sizes, 0.25) == quotas


def test_stratified_split_is_exact_and_depends_only_on_seed(
    spark, spread_spark, cohort
):
    def get_holdout_rows(session, pdf, seed):
        split_df = sampling.stratified_split(to_spark_df(session, pdf), seed=seed)
        return to_sorted_tuples(
            split_df.where("split = 'test'"), LABEL, "label_test_rows", "merchant_id"
        )

    holdout = get_holdout_rows(spark, cohort, seed=1)
    assert len(holdout) == 75
    assert all(
        sum(other_label == label for other_label, _, _ in holdout) == quota
        for label, quota, _ in holdout
    )
    assert (
        get_holdout_rows(spread_spark, cohort[::-1], seed=1)
        == holdout
        != get_holdout_rows(spark, cohort, seed=2)
    )


def test_random_sort_keys_pick_first_merchant_uniformly(spark):
    merchants_df = spark.range(5).toDF("merchant_id")
    first_merchant_exprs = [
        min_by("merchant_id", struct(sampling.random_sort_keys(seed)))
        for seed in range(200)
    ]
    assert np.bincount(
        merchants_df.agg(*first_merchant_exprs).first()
    ) == pytest.approx([40] * 5, abs=16)

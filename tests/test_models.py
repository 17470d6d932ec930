"""Test the modelling jobs against reference models fitted in memory on the SQL feature table."""

import math
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from holdfast.catalog import get_package_jobs
from holdfast.models.explain import CHURN_CAUSES
from holdfast.models.segments import BEHAVIOUR_FEATURES
from holdfast.plans.modelling import jobs
from holdfast.plans.preparation.jobs import stratified_split
from holdfast.runtime import run_concurrently
from holdfast.sources.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from tests.support.folders import create_data_folder
from tests.support.optimum import fit_reference_churn_model, pairwise_auc, solve
from tests.support.results import get_expected_result, run_duckdb_query


def index_by_merchant(data: DataFrame | pa.Table) -> pd.DataFrame:
    pdf = data.toPandas() if isinstance(data, DataFrame) else data.to_pandas()
    return pdf.set_index("merchant_id").sort_index()


def get_encoded_columns(model, *features: str) -> list[str]:
    """Return the numeric and one-hot encoded column names for the given features."""
    return [name for name in model.inputs if name.startswith(features)]


@pytest.fixture(scope="module")
def cohort(sample_dir) -> pd.DataFrame:
    features = get_expected_result(sample_dir, "merchant_health_features").to_pandas()
    return features[features.is_pro_by_pred == 1].set_index("merchant_id").sort_index()


@pytest.fixture(scope="module")
def optimum(cohort):
    return fit_reference_churn_model(cohort)


def test_baseline_scores_and_reports_match_reference(
    spark, sample_dir, cohort, out_dir
):
    scores = index_by_merchant(jobs.train_churn_baseline(spark, sample_dir, out_dir))
    reference = fit_reference_churn_model(cohort, scores.split == "train")
    assert_allclose(scores.churn_probability, reference.probabilities, atol=1e-6)
    assert (scores.predicted == (scores.churn_probability >= 0.5)).all()

    test = scores[scores.split == "test"]
    assert len(test) == math.ceil(len(cohort) / 4)
    precision = test.nlargest(len(test) // 10, "churn_probability")[LABEL].mean()
    (tn, fp), (fn, tp) = pd.crosstab(test[LABEL], test.predicted).to_numpy()
    assert {
        "Threshold: 0.50",
        f"ROC-AUC: {pairwise_auc(test.churn_probability, test[LABEL]):.3f}",
        f"Precision@10%: {precision:.3f}",
        f"Lift@10%: {precision / test[LABEL].mean():.2f}x",
        f"TN={tn} FP={fp}",
        f"FN={fn} TP={tp}",
    } <= set(Path(out_dir, "reports/baseline_metrics.txt").read_text().splitlines())

    report = pd.read_csv(f"{out_dir}/reports/top_coefficients.csv", index_col="feature")
    assert report.abs_coef.is_monotonic_decreasing
    assert_allclose(
        report.coef[reference.coefficients.index], reference.coefficients, atol=1e-6
    )


def test_coefficients_match_reference(spark, sample_dir, optimum):
    result = jobs.churn_coefficients(spark, sample_dir).toPandas().set_index("feature")
    assert sorted(result.index) == sorted(optimum.coefficients.index)
    assert_allclose(result.coef, optimum.coefficients[result.index], atol=1e-6)
    assert_allclose(result.intercept, optimum.intercept, atol=1e-6)
    assert result.coef.recovered_sales_30d / result.coef.roi_ratio_30d == pytest.approx(
        29
    )


def test_drivers_are_ranked_by_raw_and_standardised_coefficients(
    spark, sample_dir, optimum
):
    ranked = (
        jobs.top_churn_drivers(spark, sample_dir).toPandas().sort_values("position")
    )
    raw = optimum.coefficients.abs()
    for measure, strengths in [
        ("raw", raw),
        ("standardised", raw * optimum.inputs.std(ddof=0)),
    ]:
        actual = ranked[ranked.measure == measure]
        assert list(actual.position) == list(range(1, 16))
        assert list(actual.feature) == list(strengths.nlargest(15).index)
        assert_allclose(actual.strength, strengths.nlargest(15), atol=1e-5)


def test_reloaded_model_scores_merchants_after_training_cutoff(
    spark, sample_dir, cohort, out_dir
):
    scores = index_by_merchant(jobs.score_merchants(spark, sample_dir, out_dir))
    is_training = cohort.install_date < date(2024, 9, 1)
    assert (scores.is_training == is_training).all()
    assert set(cohort.acquisition_channel) > set(
        cohort.acquisition_channel[is_training]
    )
    assert_allclose(
        scores.churn_probability,
        fit_reference_churn_model(cohort, is_training).probabilities,
        atol=1e-6,
    )

    model_path = f"{out_dir}/churn_model.json"
    early_cutoff = date(2000, 1, 1)
    rescored_df = jobs.score_merchants(
        spark, sample_dir, train_before=early_cutoff, model_path=model_path
    )
    assert_allclose(
        index_by_merchant(rescored_df).churn_probability, scores.churn_probability
    )


def test_at_risk_list_excludes_cancelled_merchants(spark, sample_dir, optimum):
    audit = get_expected_result(sample_dir, "leak_free_cohort").to_pandas()
    candidates = audit.merchant_id[audit.status != "cancelled_before_prediction"]
    riskiest = optimum.probabilities[candidates].nlargest(len(candidates) // 10)
    result = (
        jobs.at_risk_merchants(spark, sample_dir).toPandas().sort_values("position")
    )
    assert list(result.merchant_id) == list(riskiest.index)
    assert list(result.position) == list(range(1, len(riskiest) + 1))
    assert set(result.n_candidates) == {len(candidates)}


def test_attribution_decomposes_log_odds_by_cause(spark, sample_dir, optimum):
    result = index_by_merchant(jobs.risk_attribution(spark, sample_dir))
    contributions = result.pivot(columns="driver", values="contribution")
    effects = (optimum.inputs - optimum.inputs.mean()) * optimum.coefficients
    for cause, features in CHURN_CAUSES.items():
        assert_allclose(
            contributions[cause],
            effects[get_encoded_columns(optimum, *features)].sum(axis=1),
            atol=1e-5,
        )
    assert_allclose(
        contributions.sum(axis=1), optimum.log_odds - optimum.log_odds.mean(), atol=1e-5
    )
    assert list(result.driver[result.is_main]) == list(contributions.idxmax(axis=1))


def test_permutation_importance_matches_in_memory_estimate(
    spark, sample_dir, cohort, optimum
):
    result = (
        jobs.permutation_importance(spark, sample_dir)
        .toPandas()
        .sort_values("position")
    )
    assert sorted(result.feature) == sorted((*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))
    assert result.auc_drop.is_monotonic_decreasing
    base_auc = pairwise_auc(optimum.log_odds, cohort[LABEL])
    assert_allclose(result.base_auc, base_auc, atol=1e-6)
    rng = np.random.default_rng(0)
    for feature, auc_drop in zip(result.feature, result.auc_drop, strict=True):
        contribution = (optimum.inputs * optimum.coefficients)[
            get_encoded_columns(optimum, feature)
        ].sum(axis=1)
        permuted_scores = (
            optimum.log_odds - contribution + rng.permutation(contribution)
            for _ in range(100)
        )
        mean_auc = np.mean(
            [pairwise_auc(scores, cohort[LABEL]) for scores in permuted_scores]
        )
        assert auc_drop == pytest.approx(base_auc - mean_auc, abs=0.015)


def test_cross_validation_matches_reference_per_fold_and_penalty(
    spark, sample_dir, cohort
):
    result = index_by_merchant(jobs.tune_churn_penalty(spark, sample_dir))
    mean_aucs = {}
    for exponent, scores in result.groupby("log10_c"):
        class_counts = pd.crosstab(scores.fold, scores[LABEL])
        assert (
            list(class_counts.index) == [1, 2, 3, 4, 5]
            and (class_counts.max() - class_counts.min()).max() <= 1
        )
        aucs = []
        for fold, held_out in scores.groupby("fold"):
            expected = fit_reference_churn_model(
                cohort, scores.fold != fold, c=10.0**exponent
            ).probabilities
            assert_allclose(
                held_out.churn_probability, expected[held_out.index], atol=1e-6
            )
            aucs.append(pairwise_auc(held_out.churn_probability, held_out[LABEL]))
        mean_aucs[exponent] = np.mean(aucs)
        assert_allclose(scores.cv_auc, mean_aucs[exponent])
    assert list(mean_aucs) == [-3, -2, -1, 0, 1]
    assert (
        result.chosen == (result.log10_c == max(mean_aucs, key=mean_aucs.get))
    ).all()


def test_backtest_trains_only_on_labels_known_before_each_quarter(
    spark, sample_dir, cohort
):
    result = (
        jobs.backtest_churn_model(spark, sample_dir)
        .toPandas()
        .set_index("quarter_start")
    )
    labelled = cohort[cohort.label_ts < "2025-02-01"]
    quarters = labelled.groupby(pd.to_datetime(labelled.install_date).dt.to_period("Q"))
    assert len(result) == len(quarters)
    for quarter, test in quarters:
        is_training = cohort.label_ts < quarter.start_time
        metrics = [np.nan] * 3
        if cohort[LABEL][is_training].nunique() == 2:
            p = fit_reference_churn_model(cohort, is_training).probabilities[test.index]
            metrics = [
                p.mean(),
                ((p - test[LABEL]) ** 2).mean(),
                pairwise_auc(p, test[LABEL]),
            ]
        expected = [is_training.sum(), len(test), test[LABEL].sum(), *metrics]
        assert_allclose(result.loc[quarter.start_time.date()], expected, atol=1e-6)


def test_leakage_impact_compares_models_on_same_split(spark, sample_dir, cohort):
    is_training = (
        index_by_merchant(stratified_split(spark, sample_dir)).split == "train"
    )
    audit = index_by_merchant(get_expected_result(sample_dir, "leak_free_cohort"))
    is_usable = audit.status == "usable"
    leak_free = cohort.assign(
        recovered_sales_30d=audit.safe_sales_30d, roi_ratio_30d=audit.safe_roi_30d
    )
    result = jobs.leakage_impact(spark, sample_dir).toPandas().set_index("variant")
    for variant, features, is_included in [
        ("standard", cohort, True),
        ("leak_free", leak_free, is_usable),
    ]:
        train_mask, test_mask = is_training & is_included, ~is_training & is_included
        scores = fit_reference_churn_model(features, train_mask).log_odds
        aucs = [
            pairwise_auc(scores[mask], features[LABEL][mask])
            for mask in (test_mask, test_mask & is_usable)
        ]
        assert_allclose(result.loc[variant], [train_mask.sum(), test_mask.sum(), *aucs])


def test_boosted_model_auc_is_comparable_to_baseline_on_test_set(
    spark, data_root, out_dir
):
    scores = index_by_merchant(
        jobs.boosted_churn_model(spark, str(data_root / "sf0.1"), out_dir)
    )
    test = scores[scores.split == "test"]
    baseline_auc = pairwise_auc(test.baseline_probability, test[LABEL])
    challenger_auc = pairwise_auc(test.challenger_probability, test[LABEL])
    assert scores.challenger_probability.between(0, 1).all()
    assert baseline_auc > 0.7 and challenger_auc > baseline_auc - 0.02
    report = Path(out_dir, "reports/model_comparison.txt").read_text().splitlines()
    auc_lines = [line for line in report if line.startswith("ROC-AUC")]
    assert auc_lines == [
        f"ROC-AUC: {baseline_auc:.3f}",
        f"ROC-AUC: {challenger_auc:.3f}",
    ]


def test_segment_clustering_converges(spark, sample_dir, cohort):
    result = index_by_merchant(jobs.merchant_segments(spark, sample_dir))
    log_features = np.log1p(cohort[list(BEHAVIOUR_FEATURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert_allclose(
        result.distance, distances[np.arange(len(points)), result.segment - 1]
    )
    assert (result.distance - distances.min(axis=1)).max() < 0.02
    assert list(result.segment.value_counts().index) == [1, 2, 3, 4]
    assert_allclose(
        result.segment_churn_rate, result.groupby("segment")[LABEL].transform("mean")
    )


@pytest.fixture(scope="module")
def hazards(sample_dir) -> pd.Series:
    """Return the reference cancellation probability for each merchant in the latest snapshot."""
    snapshots = get_expected_result(sample_dir, "weekly_health_snapshots").to_pandas()
    snapshots = snapshots.sort_values("merchant_id")
    log_features = np.log1p(snapshots[list(NUMERIC_FEATURES)].fillna(365).clip(lower=0))
    features = log_features.join(
        pd.get_dummies((snapshots.tenure_days // 30).clip(upper=3), dtype=float)
    )
    reference = solve(
        features, snapshots.cancels_in_30d.fillna(0), snapshots.cancels_in_30d.notna()
    )
    is_latest = snapshots.snapshot_date == date(2025, 1, 27)
    return reference.probabilities[is_latest].set_axis(snapshots.merchant_id[is_latest])


def test_hazard_model_matches_reference(spark, sample_dir, hazards):
    result = index_by_merchant(jobs.cancel_hazard_model(spark, sample_dir))
    assert list(result.index) == list(hazards.index)
    assert_allclose(result.cancel_probability, hazards, atol=1e-6)


def test_mrr_at_risk_weights_prices_by_cancel_probability(spark, sample_dir, hazards):
    periods = (
        get_expected_result(sample_dir, "pro_periods")
        .to_pandas()
        .sort_values("period_no")
    )
    prices = (
        periods[periods.start_ts <= "2025-01-27"]
        .groupby("merchant_id")
        .monthly_price.last()
    )
    merchants = run_duckdb_query(
        sample_dir, "SELECT merchant_id, acquisition_channel FROM dim_merchants"
    )
    channels = merchants.to_pandas().set_index("merchant_id")
    subscribers = (
        channels.assign(p=hazards, price=prices).loc[hazards.index].fillna("unknown")
    )
    result = jobs.mrr_at_risk(spark, sample_dir).toPandas().fillna("unknown")
    assert result.n_paying.sum() == len(hazards)
    assert set(result.snapshot_date) == {date(2025, 1, 27)}
    for channel, _, *metrics in result.itertuples(index=False):
        channel_subscribers = subscribers[subscribers.acquisition_channel == channel]
        p = channel_subscribers.p
        price = channel_subscribers.price
        stddev = math.sqrt(price**2 @ (p * (1 - p)))
        assert_allclose(
            metrics, [len(p), price.sum(), p.sum(), price @ p, stddev], atol=1e-4
        )


@pytest.mark.parametrize("n_merchants", [0, 3])
def test_skips_model_fitting_without_both_classes(spark, tmp_path, n_merchants):
    merchant_ids = range(n_merchants)
    data_dir = create_data_folder(
        tmp_path,
        dim_merchants=[(n, "2024-03-01", "NZ", None, "", 1) for n in merchant_ids],
        fact_subscription_events=[
            (n, n, "2024-03-02", "upgrade", 29.0, "") for n in merchant_ids
        ],
    )
    modelling_jobs = get_package_jobs("holdfast.plans.modelling")
    runs = (
        partial(lambda job: job(spark, data_dir).toPandas(), job)
        for job in modelling_jobs.values()
    )
    results = dict(zip(modelling_jobs, run_concurrently(spark, *runs), strict=True))

    explainability_jobs = (
        "churn_coefficients",
        "top_churn_drivers",
        "risk_attribution",
    )
    for name in (*explainability_jobs, "permutation_importance", "at_risk_merchants"):
        assert results[name].empty, name
    for name, expected_count, model_columns in [
        ("train_churn_baseline", n_merchants, ["churn_probability", "predicted"]),
        ("score_merchants", n_merchants, ["churn_probability", "predicted"]),
        (
            "boosted_churn_model",
            n_merchants,
            ["baseline_probability", "challenger_probability"],
        ),
        ("cancel_hazard_model", n_merchants, ["cancel_probability"]),
        ("tune_churn_penalty", 5 * n_merchants, ["churn_probability", "cv_auc"]),
        (
            "backtest_churn_model",
            min(n_merchants, 1),
            ["mean_probability", "brier", "auc"],
        ),
        ("leakage_impact", min(n_merchants, 2), ["auc", "usable_auc"]),
        ("mrr_at_risk", min(n_merchants, 1), ["expected_cancels", "expected_lost_mrr"]),
        ("churn_end_to_end", 1, ["auc", "precision_top", "lift_top", "tn", "tp"]),
    ]:
        assert len(results[name]) == expected_count and results[name][
            model_columns
        ].isna().all(axis=None), name
    assert not results["tune_churn_penalty"].chosen.any()
    assert list(results["merchant_segments"].segment) == [1] * n_merchants

"""Validate sketches, intervals, seasonal factors and forecasts against exact or held-out values."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from holdfast.functions.health import SEASONAL_FACTORS
from holdfast.models.forecast import forecast_next_cycle
from holdfast.operators.activity import estimate_active_merchants
from holdfast.operators.metrics import compute_auc_interval
from holdfast.operators.skew import find_heavy_hitters
from holdfast.plans.activity.jobs import approx_active_merchants, approx_heavy_merchants
from holdfast.plans.profiling.jobs import approx_feature_quantiles
from holdfast.plans.revenue import jobs as revenue
from holdfast.plans.scoring.jobs import auc_confidence_interval
from holdfast.runtime import create_small_df
from holdfast.sources.schemas import LABEL, SALES
from tests.support.folders import create_data_folder
from tests.support.optimum import pairwise_auc
from tests.support.results import (
    get_expected_result,
    run_duckdb_query,
    to_sorted_tuples,
)


def assert_within_rank_error(
    values: pd.Series, estimate: float, percentile: int, error: float
) -> None:
    is_equal = np.isclose(values, estimate, rtol=1e-9, atol=0)
    n_smaller = ((values < estimate) & ~is_equal).sum()
    assert is_equal.any()
    assert n_smaller <= (percentile / 100 + error) * len(values) + 1
    assert n_smaller + is_equal.sum() >= (percentile / 100 - error) * len(values) - 1


def test_feature_quantiles_are_within_rank_error(spark, sample_dir):
    cohort = get_expected_result(sample_dir, "training_cohort").to_pandas()
    rows = to_sorted_tuples(approx_feature_quantiles(spark, sample_dir))
    assert len(rows) == 2 * 8 * 5
    for label, feature, percentile, n, estimate in rows:
        values = cohort[feature][cohort[LABEL] == label].dropna()
        assert n == len(values)
        assert_within_rank_error(values, estimate, percentile, error=0.001)


def test_sales_quantiles_are_within_rank_error(spark, sample_dir):
    amounts_by_group = run_duckdb_query(
        sample_dir,
        """SELECT industry, date_trunc('month', event_date)::DATE, list(amount)
           FROM (SELECT merchant_id, event_date, round(sum(recovered_sales_nzd), 2) AS amount
                 FROM fact_recovered_sales_daily GROUP BY ALL)
           JOIN dim_merchants USING (merchant_id) GROUP BY ALL""",
    )
    rows = to_sorted_tuples(revenue.approx_sales_quantiles(spark, sample_dir))
    for (*key, amounts), row in zip(
        to_sorted_tuples(amounts_by_group), rows, strict=True
    ):
        assert row[:3] == (*key, len(amounts))
        for percentile, estimate in zip((10, 50, 90, 99), row[3:], strict=True):
            assert_within_rank_error(
                pd.Series(amounts), estimate, percentile, error=0.001
            )


def test_active_merchant_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    timed_events = get_expected_result(awkward_dir, "timed_app_events")
    events = to_sorted_tuples(timed_events, "event_type", "event_date", "merchant_id")
    canonical_types = {"dashboard_view", "sms_sent", "sms_failed", "integration_error"}

    def count_active(event_type, day, window_days):
        return len(
            {
                m
                for t, d, m in events
                if t == event_type and 0 <= (day - d).days < window_days
            }
        )

    group_keys = sorted(
        {
            (event_type, day)
            for event_type, day, _ in events
            if event_type in canonical_types
        }
    )
    expected = [
        (*key, *(count_active(*key, window_days) for window_days in (1, 7, 30)))
        for key in group_keys
    ]
    assert to_sorted_tuples(approx_active_merchants(spark, awkward_dir)) == expected


def test_active_merchant_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    events_df = spark.range(300_000).selectExpr(
        "id AS merchant_id",
        "'sms_sent' AS event_type",
        "CAST(DATE '2024-01-01' + int(id % 3) AS timestamp_ntz) AS event_timestamp",
    )
    estimates = to_sorted_tuples(estimate_active_merchants(events_df, spans=(1, 7)))
    assert_allclose(
        [row[2:] for row in estimates], [[1e5, 1e5], [1e5, 2e5], [1e5, 3e5]], rtol=0.03
    )
    duplicated_df = events_df.union(events_df.where("merchant_id > 99999")).repartition(
        5
    )
    assert (
        to_sorted_tuples(estimate_active_merchants(duplicated_df, spans=(1, 7)))
        == estimates
    )


def test_heavy_merchants_match_exact_counts_on_sample_data(spark, sample_dir):
    exact_sql = """SELECT merchant_id, count(*) AS n, sum(n) OVER ()::BIGINT AS total
               FROM fact_app_events GROUP BY 1 QUALIFY n > total / 1000"""
    assert to_sorted_tuples(
        approx_heavy_merchants(spark, sample_dir)
    ) == to_sorted_tuples(run_duckdb_query(sample_dir, exact_sql))


def test_heavy_hitters_are_found_when_keys_exceed_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr("holdfast.operators.skew._SKETCHES_PER_MERGE", 2)
    key_expr = "if(id % 3 = 0, -1, if(id % 990 = 1, -2, if(id % 2010 = 2, -3, id)))"
    heavy_hitters = to_sorted_tuples(
        find_heavy_hitters(spark.range(990_000).selectExpr(f"{key_expr} AS key"), "key")
    )
    assert [(key, total) for key, _, total in heavy_hitters] == [
        (-2, 990_000),
        (-1, 990_000),
    ]
    assert_allclose(
        [estimate for _, estimate, _ in heavy_hitters], [1000, 330_000], atol=495
    )


def test_auc_interval_matches_bootstrap(spark, sample_dir):
    scores = (
        get_expected_result(sample_dir, "early_risk_scores")
        .to_pandas()
        .sort_values("merchant_id")
    )
    scores_by_label = scores.groupby(LABEL)
    resamples = (
        scores_by_label.sample(frac=1, replace=True, random_state=seed)
        for seed in range(1000)
    )
    aucs = [pairwise_auc(resample.risk, resample[LABEL]) for resample in resamples]
    result = auc_confidence_interval(spark, sample_dir).first()
    assert result.auc == pytest.approx(pairwise_auc(scores.risk, scores[LABEL]))
    bootstrap_bounds = np.quantile(aucs, [0.025, 0.975])
    assert_allclose(
        [result.auc_low, result.auc_high], bootstrap_bounds, atol=0.3 * np.std(aucs)
    )


def test_auc_interval_requires_two_rows_per_class_and_is_clipped_to_unit_range(spark):
    rows = [(0.9, 1), (0.3, 1), (0.5, 0), (0.1, 0)]
    scores_df = create_small_df(spark, rows, f"risk double, {LABEL} int")
    assert_allclose(
        compute_auc_interval(scores_df, "risk").first(),
        (2, 2, 0.75, 0.057048, 1),
        atol=1e-6,
    )
    assert compute_auc_interval(scores_df.where("risk < 0.9"), "risk").first() == (
        1,
        2,
        0.5,
        None,
        None,
    )


def fit_alternating_factors(data_dir: str, updates: int = 2000) -> list[tuple]:
    """Fit reference seasonal factors by alternately updating merchant levels and month factors."""
    sales = run_duckdb_query(
        data_dir, f"FROM {SALES.name} WHERE recovered_sales_nzd > 0"
    ).to_pandas()
    _, merchant_idx = np.unique(sales.merchant_id, return_inverse=True)
    months, month_idx = np.unique(
        [day.month for day in sales.event_date], return_inverse=True
    )
    amounts = sales.recovered_sales_nzd.to_numpy()
    factors = np.ones(len(months))
    for _ in range(updates):
        levels = np.bincount(merchant_idx, amounts) / np.bincount(
            merchant_idx, factors[month_idx]
        )
        factors = np.bincount(month_idx, amounts) / np.bincount(
            month_idx, levels[merchant_idx]
        )
    return list(
        zip(
            months,
            np.bincount(month_idx),
            factors / factors[month_idx].mean(),
            strict=True,
        )
    )


def test_seasonal_factors_match_converged_alternating_updates(spark, sample_dir):
    factors = to_sorted_tuples(revenue.fit_seasonal_factors(spark, sample_dir))
    assert_allclose(factors, fit_alternating_factors(sample_dir), rtol=1e-9)


@pytest.mark.parametrize(
    "sales",
    [
        [(1, 1, 2.0), (1, 2, 6.0), (2, 2, 1.0), (3, 7, 5.0), (3, 8, 0.0), (4, 9, -1.0)],
        [
            (1, 1, 0.01),
            (1, 2, 900.0),
            (2, 2, 700.0),
            (2, 3, 0.02),
            (3, 3, 0.01),
            (3, 4, 0.05),
        ],
    ],
    ids=["unlinked months", "extreme factors"],
)
def test_seasonal_factors_match_reference_on_sparse_sales(spark, tmp_path, sales):
    rows = [
        (i, merchant_id, date(2024, month, 1), amount)
        for i, (merchant_id, month, amount) in enumerate(sales)
    ]
    data_dir = create_data_folder(tmp_path, fact_recovered_sales_daily=rows)
    factors = to_sorted_tuples(revenue.fit_seasonal_factors(spark, data_dir))
    assert_allclose(factors, fit_alternating_factors(data_dir), rtol=1e-9)


def test_seasonal_factors_converge_with_weakly_linked_and_unlinked_months(
    spark, tmp_path
):
    sales = [(1, 1, 1e5), (2, 2, 1e5), (3, 1, 10.0), (3, 2, 20.0), (4, 7, 5.0)]
    rows = [
        (i, merchant_id, date(2024, month, 1), amount)
        for i, (merchant_id, month, amount) in enumerate(sales)
    ]
    data_dir = create_data_folder(tmp_path, fact_recovered_sales_daily=rows)
    factors = to_sorted_tuples(revenue.fit_seasonal_factors(spark, data_dir))
    assert_allclose(
        factors, fit_alternating_factors(data_dir, updates=200_000), rtol=1e-9
    )


def test_forecast_uses_full_paid_period_history(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        fact_subscription_events=[(1, 1, "2024-01-01", "upgrade", 29.0, "pro")],
        fact_recovered_sales_daily=[(1, 1, "2024-01-02", 5000.0)],
    )
    forecast = revenue.recovered_sales_forecast(
        spark, data_dir, date(2024, 10, 1)
    ).first()
    assert forecast.history_days == 274 and not forecast.below_price


def test_forecast_error_is_closer_to_hindsight_than_to_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    as_of = date(2024, 10, 15)
    forecast = revenue.recovered_sales_forecast(spark, data_dir, as_of).toPandas()
    assert forecast.merchant_id.is_unique

    # The hindsight baseline is leave-one-out: it estimates a merchant's sales level from all its
    # other cycles, including future ones.
    cycles = get_expected_result(data_dir, "billing_cycle_roi").to_pandas()
    seasonal_weights = {
        start: sum(
            SEASONAL_FACTORS.get(m, 1) for m in pd.date_range(start, periods=30).month
        )
        for start in set(cycles.cycle_start)
    }
    per_cycle = pd.DataFrame(
        {
            "sales": cycles.recovered_sales,
            "season": cycles.cycle_start.map(seasonal_weights),
        }
    )
    leave_one_out = per_cycle.groupby(cycles.merchant_id).transform("sum") - per_cycle
    cycles["hindsight"] = leave_one_out.sales / leave_one_out.season * per_cycle.season
    last_cycle = run_duckdb_query(
        data_dir,
        f"""SELECT merchant_id, sum(recovered_sales_nzd) AS naive FROM {SALES.name}
            WHERE DATE '{as_of}' - event_date BETWEEN 1 AND 30 GROUP BY 1""",
    ).to_pandas()

    backtest = (
        forecast.merge(cycles.dropna())
        .merge(last_cycle, how="left")
        .fillna({"naive": 0})
    )
    actual = backtest.recovered_sales
    mae = (
        backtest[["forecast_sales", "hindsight", "naive"]]
        .sub(actual, axis=0)
        .abs()
        .mean()
    )
    assert len(backtest) > 1000
    assert mae.forecast_sales < (mae.hindsight + mae.naive) / 2 < mae.naive
    assert backtest.forecast_sales.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert (
        0.7 < actual.between(backtest.forecast_low, backtest.forecast_high).mean() < 0.9
    )
    assert (backtest.below_price == (actual < backtest.monthly_price)).mean() > 0.8


def test_forecast_includes_subscribers_without_sales_and_ignores_future_data(spark):
    start = datetime(2024, 3, 1)
    as_of = date(2024, 5, 10)
    periods_df = create_small_df(
        spark,
        [
            (1, start, None, 29.0),
            (2, start, datetime(2024, 6, 1), 29.0),
            (3, start, start, 29.0),
        ],
        "merchant_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, monthly_price double",
    )
    merchants_df = create_small_df(
        spark, [(1, "Toys")], "merchant_id bigint, industry string"
    )
    days = pd.date_range(start, periods=120).date
    rows = [(i, 1, day, 2.0 if day < as_of else 1e6) for i, day in enumerate(days)]
    sales_df = create_small_df(spark, rows, SALES.schema)
    forecast_df = forecast_next_cycle(merchants_df, periods_df, sales_df, as_of)
    assert to_sorted_tuples(
        forecast_df, "merchant_id", "cycle_start", "forecast_sales", "below_price"
    ) == [
        (1, date(2024, 5, 30), pytest.approx(60), False),
        (2, date(2024, 5, 30), 0, True),
    ]


@pytest.mark.parametrize(
    "job",
    [
        approx_active_merchants,
        approx_feature_quantiles,
        approx_heavy_merchants,
        revenue.approx_sales_quantiles,
        revenue.fit_seasonal_factors,
        revenue.recovered_sales_forecast,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

"""Boundary tests for rows at, and on either side of, report thresholds and window edges."""

from datetime import date, datetime, timedelta

import pytest

from holdfast.operators import metrics
from holdfast.plans.activity.jobs import (
    sms_failures_after_errors,
    sms_provider_incidents,
)
from holdfast.plans.cleaning.jobs import late_arrival_profile
from holdfast.plans.features.jobs import merchant_health_features
from holdfast.plans.retention.jobs import mrr_movements, pro_periods
from holdfast.runtime import create_small_df
from holdfast.sources.schemas import LABEL
from holdfast.streaming.jobs import stream_errors_before_cancel
from tests.support.folders import create_data_folder
from tests.support.results import to_sorted_tuples

SECOND = timedelta(seconds=1)


def app_events(*events: tuple) -> list[tuple]:
    """Build app event rows for one merchant from (timestamp, type[, metadata]) tuples."""
    return [(i, 1, str(ts), *(*rest, None)[:2]) for i, (ts, *rest) in enumerate(events)]


def billing(*events: tuple) -> list[tuple]:
    """Build one merchant's billing rows, with ascending ids, from (timestamp, type, price) tuples."""
    return [
        (i, 1, str(ts), event_type, price, None)
        for i, (ts, event_type, price) in enumerate(events)
    ]


def test_feature_window_applies_timezone_offsets(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        dim_merchants=[(1, "2025-03-01", None, None, None, None)],
        fact_app_events=app_events(
            ("2025-04-15T14:59+14:59", "sms_sent"),
            ("2025-03-15T09:01-14:59", "sms_sent"),
            ("2025-04-14T23:00:01-01:00", "sms_failed"),
        ),
    )
    features_df = merchant_health_features(spark, data_dir)
    assert to_sorted_tuples(features_df, "sms_sent_30d", "sms_failed_30d") == [(2, 0)]


def test_periods_break_timestamp_ties_by_event_id(spread_spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    event_types = ["cancel", "upgrade", "upgrade", "cancel", "cancel", "upgrade"]
    prices = [1.0, None, 2.0, 3.0, 4.0, 19.0]
    events = billing(
        *(
            (noon, event_type, price)
            for event_type, price in zip(event_types, prices, strict=True)
        )
    )
    data_dir = create_data_folder(tmp_path, fact_subscription_events=events[::-1])
    periods = to_sorted_tuples(pro_periods(spread_spark, data_dir))
    assert periods == [(1, 1, noon, noon, 29), (1, 2, noon, None, 19)]


def test_mrr_movements_include_months_without_subscriptions(spark, tmp_path):
    events = billing(
        ("2024-01-31 23:59:59", "upgrade", 24.65),
        ("2024-02-01 00:00:00", "cancel", None),
        ("2024-04-01 00:00:00", "upgrade", 19.0),
    )
    assert to_sorted_tuples(
        mrr_movements(
            spark, create_data_folder(tmp_path, fact_subscription_events=events)
        )
    ) == [
        (date(2024, 1, 1), 0, 24.65, 0, 0, 24.65, 1),
        (date(2024, 2, 1), 24.65, 0, 0, 24.65, 0, 0),
        (date(2024, 3, 1), 0, 0, 0, 0, 0, 0),
        (date(2024, 4, 1), 0, 0, 19, 0, 19, 1),
    ]


def test_late_arrival_bands_have_inclusive_lower_bounds(spark, tmp_path):
    cutoff = datetime(2025, 4, 15)
    lower_bounds = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(days=1),
        timedelta(days=7),
    ]
    lags = [
        bound - timedelta(microseconds=offset)
        for bound in lower_bounds
        for offset in (0, 1)
    ]
    data_dir = create_data_folder(
        tmp_path,
        dim_merchants=[(1, "2025-03-01", None, None, None, None)],
        staged_app_events=[
            (i, cutoff + lag, i, 1, str(cutoff), "login", None)
            for i, lag in enumerate(lags)
        ],
    )
    assert to_sorted_tuples(
        late_arrival_profile(spark, data_dir), "band", "n", "n_missed_cutoff"
    ) == [
        ("early", 1, 0),
        ("later", 1, 1),
        ("under_1d", 2, 2),
        ("under_1h", 2, 1),
        ("under_7d", 2, 2),
    ]


def test_incident_requires_min_attempts_and_failure_rate_above_twice_baseline(
    spark, tmp_path
):
    spikes_by_provider = {
        "few": (29, 19, 19),
        "stale": (30, 20, 20),
        "twice": (29, 6, 30),
        "worse": (29, 5, 20),
    }

    def build_attempts(
        provider: str, day: int, n_failed: int, n_total: int
    ) -> list[tuple]:
        """Build SMS attempts, using a separate hour per provider so they are not deduplicated."""
        start = datetime(2024, 1, day, list(spikes_by_provider).index(provider))
        event_types = ["sms_failed"] * n_failed + ["sms_sent"] * (n_total - n_failed)
        metadata = f'{{"provider":"{provider}"}}'
        return [
            (start + i * SECOND, event_type, metadata)
            for i, event_type in enumerate(event_types)
        ]

    events = [
        event
        for provider, spike in spikes_by_provider.items()
        for event in (
            *build_attempts(provider, 1, 1, 10),
            *build_attempts(provider, *spike),
        )
    ]
    data_dir = create_data_folder(tmp_path, fact_app_events=app_events(*events))
    result_df = sms_provider_incidents(spark, data_dir)
    assert to_sorted_tuples(
        result_df.where("incident"), "provider", "baseline_rate"
    ) == [("worse", 0.1)]


def test_error_exposure_window_spans_exactly_one_hour_across_midnight(spark, tmp_path):
    error_ts = datetime(2024, 1, 1, 23, 30)
    attempts = [
        (error_ts + seconds * SECOND, "sms_failed") for seconds in (-1, 0, 3600, 3601)
    ]
    data_dir = create_data_folder(
        tmp_path, fact_app_events=app_events((error_ts, "integration"), *attempts)
    )
    assert to_sorted_tuples(sms_failures_after_errors(spark, data_dir)) == [
        (1, 2, 2, 2, 2, 1, 1)
    ]


def test_two_week_error_lookback_includes_start_and_excludes_cancel_time(
    spark, tmp_path
):
    cancel_ts = datetime(2024, 3, 4)
    window_start = cancel_ts - timedelta(days=14)
    timestamps = (window_start - SECOND, window_start, cancel_ts - SECOND, cancel_ts)
    data_dir = create_data_folder(
        tmp_path,
        fact_subscription_events=billing(
            (cancel_ts, "cancel", None), (cancel_ts, "cancel", None)
        ),
        fact_app_events=app_events(*((ts, "sms_failed") for ts in timestamps)),
    )
    expected = (1, cancel_ts, 0, 2, cancel_ts - SECOND)
    assert to_sorted_tuples(stream_errors_before_cancel(spark, data_dir)) == [
        (0, *expected),
        (1, *expected),
    ]


def test_metrics_handle_tied_scores(spread_spark):
    scores = [0.9, 0.8, 0.8, 0.5, 0.5, 0.4, 0.3, 0.2, 0.1, 0.1]
    labels = [1, 0, 1, 1, 0, 0, 0, 1, 0, 0]
    rows = zip(range(10), scores, labels, strict=True)
    scored_df = create_small_df(
        spread_spark, rows, f"merchant_id bigint, p double, {LABEL} int"
    )
    assert to_sorted_tuples(metrics.roc_auc(scored_df, "p")) == [(4, 6, 0.75)]
    top_k_df = metrics.compute_precision_lift_at_k(scored_df, "p", [5, 20])
    assert to_sorted_tuples(top_k_df, "n_top", "precision", "lift") == [
        (1, 1, 2.5),
        (2, 0.5, 1.25),
    ]
    assert to_sorted_tuples(metrics.compute_confusion_counts(scored_df, "p")) == [
        (0.5, 4, 2, 1, 3)
    ]


def test_classification_report_from_known_confusion_counts(spark):
    counts_df = create_small_df(
        spark, [(6, 2, 1, 1)], "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    report = {
        name: values
        for name, *values in metrics.build_classification_report(counts_df).collect()
    }
    assert report == {
        "0": pytest.approx([6 / 7, 0.75, 0.8, 8]),
        "1": pytest.approx([1 / 3, 0.5, 0.4, 2]),
        "accuracy": [None, None, 0.7, 10],
        "macro avg": pytest.approx([25 / 42, 0.625, 0.6, 10]),
        "weighted avg": pytest.approx([79 / 105, 0.7, 0.72, 10]),
    }

"""Test that task count, not task size, grows with the event log. All events are synthetic."""

import pytest

from holdfast.operators.cleaning import dedupe_app_events
from holdfast.operators.friction import compute_daily_counts, detect_window_alerts
from holdfast.plans.activity.jobs import monthly_usage
from holdfast.plans.cleaning.jobs import clean_app_events
from holdfast.plans.features.jobs import weekly_health_snapshots
from holdfast.plans.ingestion.jobs import merge_clean_app_events
from holdfast.plans.inputs import JobInputs
from holdfast.plans.modelling.jobs import cancel_hazard_model, mrr_at_risk
from holdfast.sources import sizing
from holdfast.streaming.jobs import stream_friction_alerts
from tests.support.costs import rows_read
from tests.support.folders import create_data_folder
from tests.support.results import (
    assert_same_rows,
    get_expected_result,
    to_sorted_tuples,
)

N_EVENTS, N_MERCHANTS = 24_000, 400


def event(n: int) -> tuple:
    day = n // N_MERCHANTS
    timestamp = f"2024-{1 + day // 20:02d}-{1 + day % 20:02d} 10:{n % 60:02d}:00"
    return n, n % N_MERCHANTS, timestamp, "sms_failed", f"attempt {n}"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 16 << 10)


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory) -> str:
    merchant_ids = range(N_MERCHANTS)
    events = [event(n) for n in range(N_EVENTS)]
    return create_data_folder(
        tmp_path_factory.mktemp("log"),
        dim_merchants=[(n, "2024-01-01", None, None, None, 1) for n in merchant_ids],
        fact_subscription_events=[
            *((n, n, "2024-01-01", "upgrade", 29.0, "pro") for n in range(40)),
            *((100 + n, n, "2024-03-15", "cancel", None, None) for n in range(20)),
        ],
        fact_app_events=events
        + [(N_EVENTS + row[0], *row[1:4], None) for row in events[::50]],
        staged_app_events=[(1, "2024-04-01", -1, *events[7][1:])],
    )


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory) -> str:
    duplicates = [(-n, 1, "unreadable", "sms_sent", str(n)) for n in range(1, N_EVENTS)]
    events = [*map(event, range(1000)), *duplicates]
    return create_data_folder(
        tmp_path_factory.mktemp("flooded"), fact_app_events=events
    )


def run_with_small_tasks(spark, job, data_dir: str):
    with rows_read(spark) as metrics:
        result = job(spark, data_dir).toArrow()
    assert metrics.per_task < N_EVENTS / 4
    return result


def test_alert_backfill_shuffles_events_once(spark, log_dir):
    with rows_read(spark) as metrics:
        alerts_df = stream_friction_alerts(spark, log_dir)
    assert_same_rows(alerts_df, get_expected_result(log_dir, "stream_friction_alerts"))
    # Each event also yields one merchant-day row, which is shuffled to be counted, stored and summed.
    assert metrics.shuffled < 4.5 * N_EVENTS + alerts_df.count()


def test_duplicate_events_are_removed_before_shuffle(spark, flooded_dir):
    with rows_read(spark) as metrics:
        assert dedupe_app_events(JobInputs(spark, flooded_dir).events()).count() == 1001
    assert metrics.shuffled < 1100


def test_alert_window_aggregation_runs_in_small_tasks(spark, log_dir):
    def compute_alerts(spark, data_dir):
        return detect_window_alerts(
            compute_daily_counts(dedupe_app_events(JobInputs(spark, data_dir).events()))
        )

    result = run_with_small_tasks(spark, compute_alerts, log_dir)
    assert_same_rows(result, get_expected_result(log_dir, "stream_friction_alerts"))


def test_merge_shuffles_existing_events_once(spread_spark, log_dir):
    with rows_read(spread_spark) as metrics:
        merged = merge_clean_app_events(spread_spark, log_dir).toArrow()
    unchanged_rows = [(n, "kept") for n in range(N_EVENTS) if n != 7]
    assert sorted(to_sorted_tuples(merged, "event_id", "change")) == [
        (-1, "replaced"),
        *unchanged_rows,
    ]
    assert metrics.shuffled < 1.2 * N_EVENTS


def test_merge_edge_cases_are_independent_of_task_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1 << 30)
    single_task_rows = to_sorted_tuples(merge_clean_app_events(spark, awkward_dir))
    monkeypatch.setattr(sizing, "TASK_BYTES", 2 << 10)
    assert (
        to_sorted_tuples(merge_clean_app_events(spark, awkward_dir)) == single_task_rows
    )


def test_monthly_usage_runs_in_small_tasks(spark, log_dir):
    result = run_with_small_tasks(spark, monthly_usage, log_dir)
    assert_same_rows(result, get_expected_result(log_dir, "monthly_usage"))


def test_event_cleaning_runs_in_small_tasks(spark, log_dir):
    result = run_with_small_tasks(spark, clean_app_events, log_dir)
    assert_same_rows(result, get_expected_result(log_dir, "clean_app_events"))


def test_cleaning_keeps_first_event_without_shuffling_duplicates(spark, flooded_dir):
    with rows_read(spark) as metrics:
        cleaned = clean_app_events(spark, flooded_dir).toArrow()
    assert_same_rows(cleaned, get_expected_result(flooded_dir, "clean_app_events"))
    assert metrics.shuffled < 1100


def test_hazard_model_trains_in_small_tasks(spark, log_dir, monkeypatch):
    columns = "merchant_id", "cancel_probability"
    probabilities = dict(
        to_sorted_tuples(
            run_with_small_tasks(spark, cancel_hazard_model, log_dir), *columns
        )
    )
    monkeypatch.undo()
    expected = dict(to_sorted_tuples(cancel_hazard_model(spark, log_dir), *columns))
    assert sorted(probabilities) == list(
        range(20, 40)
    ) and probabilities == pytest.approx(expected)


def test_mrr_at_risk_runs_in_small_tasks(spark, log_dir, monkeypatch):
    (actual,) = to_sorted_tuples(
        run_with_small_tasks(spark, mrr_at_risk, log_dir), "expected_lost_mrr"
    )
    monkeypatch.undo()
    (expected,) = to_sorted_tuples(mrr_at_risk(spark, log_dir), "expected_lost_mrr")
    assert actual[0] > 0 and actual == pytest.approx(expected)


def test_snapshots_are_built_in_small_tasks(spark, log_dir):
    result = run_with_small_tasks(spark, weekly_health_snapshots, log_dir)
    assert_same_rows(result, get_expected_result(log_dir, "weekly_health_snapshots"))

"""Tests that billing scales by task count rather than task size. All merchants are synthetic."""

from datetime import datetime

import pytest

from holdfast.plans.inputs import JobInputs
from holdfast.sources import sizing
from tests.support.costs import rows_read
from tests.support.folders import create_data_folder
from tests.support.results import to_sorted_tuples

N_MERCHANTS = 6_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 8 << 10)


def test_paid_periods_are_computed_with_bounded_rows_per_task(spark, tmp_path):
    lifecycle = [
        ("2024-01-01", "upgrade"),
        ("2024-02-01", "cancel"),
        ("2024-03-01", "upgrade"),
    ]
    billing_events = [
        (i, i // 3, *lifecycle[i % 3], 29.0, "pro") for i in range(3 * N_MERCHANTS)
    ]
    data_dir = create_data_folder(tmp_path, fact_subscription_events=billing_events)
    with rows_read(spark) as read_metrics:
        periods = JobInputs(spark, data_dir).periods().collect()
    first_start, cancel_ts, second_start = (
        datetime.fromisoformat(day) for day, _ in lifecycle
    )
    expected_periods = [
        (1, first_start, cancel_ts, 29.0),
        (2, second_start, None, 29.0),
    ]
    assert sorted(periods) == [
        (i, *period) for i in range(N_MERCHANTS) for period in expected_periods
    ]
    assert read_metrics.per_task < len(billing_events) / 4


def test_edge_case_paid_periods_are_independent_of_task_size(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1 << 30)
    single_task_periods = to_sorted_tuples(JobInputs(spark, awkward_dir).periods())
    monkeypatch.setattr(sizing, "TASK_BYTES", 2 << 10)
    assert (
        to_sorted_tuples(JobInputs(spark, awkward_dir).periods()) == single_task_periods
    )

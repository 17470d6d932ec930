"""Test that usage_by_plan_state shuffles each event once. All events are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import isnull, spark_partition_id

from holdfast.operators.ordered import SLICE_COLUMN, deal_slices
from holdfast.plans.activity.jobs import usage_by_plan_state
from holdfast.sources import sizing
from tests.support.costs import rows_read
from tests.support.folders import create_data_folder
from tests.support.results import (
    assert_same_rows,
    get_expected_result,
    to_sorted_tuples,
)

N_EVENTS = 20_000

BILLING_EVENTS = [
    (
        3 * merchant_id + n,
        merchant_id,
        f"2024-0{n + 1}-17 12:00:00",
        event_type,
        None,
        None,
    )
    for merchant_id in range(150)
    for n, event_type in enumerate(["trial", "upgrade", "cancel"])
]


def event(event_id: int, merchant_id: int) -> tuple:
    return (
        event_id,
        merchant_id,
        str(datetime(2024, 1, 1) + timedelta(minutes=10 * event_id)),
        "sms_sent",
        None,
    )


EVENT_LOGS = {
    "even": [event(n, n % 200) for n in range(N_EVENTS)],
    "hot merchant": [event(n, n % 200 if n % 3 else 7) for n in range(N_EVENTS)],
    "flood": [
        event(n, n % 200) if n % 3 else (n, *event(0, 7)[1:]) for n in range(N_EVENTS)
    ],
}


@pytest.mark.parametrize("log", EVENT_LOGS)
def test_events_are_shuffled_once(spread_spark, tmp_path, monkeypatch, log):
    monkeypatch.setattr(sizing, "TASK_BYTES", 64 << 10)
    data_dir = create_data_folder(
        tmp_path,
        fact_subscription_events=BILLING_EVENTS,
        fact_app_events=EVENT_LOGS[log],
    )
    with rows_read(spread_spark) as metrics:
        usage = usage_by_plan_state(spread_spark, data_dir).toArrow()
    assert_same_rows(usage, get_expected_result(data_dir, "usage_by_plan_state"))
    # The shuffle output is read twice: once to aggregate each slice and once to scan its rows.
    assert metrics.shuffled < 2.2 * N_EVENTS


def test_only_hot_keys_are_split_into_slices(spark):
    df = spark.range(N_EVENTS).selectExpr(
        "if(id % 5 = 0, NULL, id % 500) AS key", f"id DIV 200 AS {SLICE_COLUMN}"
    )
    partitioned_df = deal_slices(df, df, ["key"], 4)
    key_partitions_df = partitioned_df.select(
        "key", isnull(SLICE_COLUMN).alias("whole"), spark_partition_id()
    ).distinct()
    hot_row, *other_rows = to_sorted_tuples(
        key_partitions_df.groupBy("key", "whole").count()
    )
    assert hot_row == (None, False, 4) and {row[1:] for row in other_rows} == {
        (True, 1)
    }


@pytest.mark.parametrize("task_bytes", [1 << 30, 1 << 10])
def test_handles_nulls_duplicates_and_ties(spark, tmp_path, monkeypatch, task_bytes):
    monkeypatch.setattr(sizing, "TASK_BYTES", task_bytes)
    billing_events = [
        (1, 1, "2024-01-02", "cancel", None, None),
        (2, 1, "2024-01-02", "upgrade", None, None),
        (3, None, "2024-01-02", "trial", None, None),
        (4, 1, None, "cancel", None, None),
        (5, 1, "2024-01-03", None, None, None),
    ]
    app_events = [
        (1, 1, "2024-01-01", "trial", None),
        (1, 1, "2024-01-01 10:00:00", "", None),
        (2, 1, "2024-01-02", "pro", None),
        (3, 1, "2024-01-30", None, None),
        (4, None, "2024-01-30", "login", None),
        (None, 2, "2024-01-30", "login", None),
        (5, 1, None, "login", None),
    ]
    data_dir = create_data_folder(
        tmp_path,
        fact_subscription_events=billing_events * 2,
        fact_app_events=app_events * 2,
    )
    january = date(2024, 1, 1)
    assert to_sorted_tuples(usage_by_plan_state(spark, data_dir)) == [
        (january, "none", "", 1, 1),
        (january, "none", "login", 1, 1),
        (january, "none", "trial", 1, 1),
        (january, "pro", None, 1, 1),
        (january, "pro", "pro", 1, 1),
        (january, "trial", "login", 1, 0),
    ]

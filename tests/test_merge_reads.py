"""Test that building and merging the clean event log avoids redundant reads. All events are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.operators.cleaning import dedupe_events, normalize_app_events
from holdfast.operators.incremental import CleanEventLog
from holdfast.runtime import create_small_df
from holdfast.sources import sizing
from holdfast.sources.batch_tables import KeyedTable
from holdfast.sources.data_folder import DataFolder
from holdfast.sources.schemas import to_ddl
from tests.support.costs import rows_read
from tests.support.folders import create_data_folder
from tests.support.results import assert_same_rows, to_sorted_tuples

N_EVENTS = 20_000


def event(n: int) -> tuple:
    return (
        n,
        n // 280,
        f"2024-{1 + n % 10:02d}-{1 + n // 10 % 28:02d} 10:00:00",
        "sms_sent",
        None,
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 32 << 10)


@pytest.fixture
def raw(spark, tmp_path):
    return lambda rows: DataFolder(
        spark, create_data_folder(tmp_path, fact_app_events=rows)
    ).app_events


@pytest.fixture
def log(spark, out_dir):
    return CleanEventLog(spark, out_dir)


def read_days_by_file(out_dir: str) -> list[list]:
    """Return the `day_number` of every stored row, grouped by Parquet file."""
    files = Path(out_dir).glob("*/*/*.parquet")
    return [pq.ParquetFile(file).read()["day_number"].to_pylist() for file in files]


def test_build_probes_raw_log_once_and_reads_it_once(spark, raw, log, out_dir):
    events_df = raw(map(event, range(N_EVENTS)))
    with rows_read(spark) as metrics:
        log.build(events_df)
    assert metrics.total < 2.1 * N_EVENTS
    assert log.rows.read().count() == N_EVENTS
    # A day spans two files only if it falls on the boundary between two tasks.
    num_tasks = sizing.estimate_task_count(events_df, fan_out=2)
    assert sum(len(set(days)) for days in read_days_by_file(out_dir)) < 280 + num_tasks


@pytest.mark.parametrize("moment", ["2024-03-01", "unreadable"])
def test_log_skewed_to_one_merchant_and_timestamp_writes_balanced_files(
    raw, log, out_dir, moment
):
    log.build(raw((n, 1, moment, f"type {n}", None) for n in range(N_EVENTS)))
    row_counts = [len(days) for days in read_days_by_file(out_dir)]
    assert sum(row_counts) == N_EVENTS and max(row_counts) < N_EVENTS / 4


def test_hot_key_is_deduplicated_to_first_event_before_shuffle(spark, raw, log):
    duplicates = [
        (-n, 1, "unreadable", "sms_sent", str(n)) for n in range(1, N_EVENTS + 1)
    ]
    events_df = raw([*map(event, range(1000)), *duplicates])
    with rows_read(spark) as metrics:
        log.build(events_df)
    assert metrics.shuffled < 1200
    expected = [(-N_EVENTS, str(N_EVENTS)), *((n, None) for n in range(1000))]
    assert to_sorted_tuples(log.rows.read(), "event_id", "metadata") == expected


EDGE_CASE_EVENTS = [
    (1, None, "2024-01-01", "login", "first"),
    (2, None, "2024-01-01T00:00Z", "LOGIN", "second"),
    (3, 1, None, None, None),
    (4, 1, "", None, "after a null"),
    (5, 1, "1970-01-01", None, ""),
    (5, 2, "0001-01-01", "", "a repeated id"),
    (None, 2, "9999-12-31 23:59:59", "login", "no id"),
]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_EVENTS * 2])
def test_build_handles_nulls_duplicates_and_days_missed_by_probe(
    raw, log, monkeypatch, rows
):
    events_df = raw(rows)
    expected = dedupe_events(normalize_app_events(events_df)).toArrow()
    monkeypatch.setattr(sizing, "TASK_BYTES", 512)
    log.build(events_df)
    assert_same_rows(log.rows.read().drop("change"), expected)


@pytest.mark.parametrize(("key", "day"), [(7, "2024-01-07"), (0, None)])
def test_merged_table_reads_each_stored_day_once(spark, out_dir, key, day):
    column_types = {"id": "bigint", "day": "date", "value": "string"}
    table = KeyedTable(spark, out_dir, column_types, ["id", "day"], time_column="day")
    initial_exprs = (
        "id",
        "DATE '2023-12-31' + int(nullif(id % 10, 0)) AS day",
        "'old' AS value",
    )
    table.commit(spark.range(200_000).selectExpr(*initial_exprs), 0)
    updates = [(key, day, "new"), (2, "2024-01-02", "new"), (3, "2024-01-03", "new")]
    table.commit(
        create_small_df(spark, updates, to_ddl({**column_types, "day": "string"})), 1
    )
    with rows_read(spark) as metrics:
        assert to_sorted_tuples(table.read().groupBy("value").count()) == [
            ("new", 3),
            ("old", 199_997),
        ]
    assert metrics.total < 220_000


def test_merge_evaluates_input_once(spark, raw, log):
    incoming_df = raw(map(event, range(N_EVENTS))).distinct()
    with rows_read(spark) as metrics:
        log.merge(incoming_df, 0)
    # Expect one shuffle for the upstream distinct() and one to deduplicate the events.
    assert metrics.shuffled < 2.2 * N_EVENTS
    assert to_sorted_tuples(log.rows.read().groupBy("change").count()) == [
        ("inserted", N_EVENTS)
    ]

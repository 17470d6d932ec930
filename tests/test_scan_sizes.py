"""Test that the number of input splits scales with table size. All events are synthetic."""

import pytest

from holdfast.operators.cleaning import APP_VIEW
from holdfast.plans.cleaning.jobs import clean_app_events
from holdfast.plans.inputs import JobInputs
from holdfast.sources import sizing
from tests.support.folders import append_table_file
from tests.support.results import to_sorted_tuples

ROWS_PER_FILE = 20


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


@pytest.fixture
def n_events(spark, tmp_path) -> int:
    """Write four files per core, with each event twice, and return the distinct event count."""
    n_rows = 4 * spark.sparkContext.defaultParallelism * ROWS_PER_FILE
    events = [
        (n, n % (n_rows // 2), "2024-01-01", "sms_sent", str(n)) for n in range(n_rows)
    ]
    for start in range(0, n_rows, ROWS_PER_FILE):
        append_table_file(
            tmp_path, "fact_app_events", events[start : start + ROWS_PER_FILE]
        )
    return n_rows // 2


def test_large_event_log_is_read_in_small_splits(session, tmp_path, n_events):
    events_df = JobInputs(session, str(tmp_path)).app_events
    split_counts_df = (
        events_df.selectExpr("spark_partition_id() AS split").groupBy("split").count()
    )
    split_sizes = [size for _, size in split_counts_df.collect()]
    assert sum(split_sizes) == 2 * n_events and max(split_sizes) <= 2 * ROWS_PER_FILE


def test_registers_view_in_caller_session_without_changing_config(
    session, tmp_path, n_events
):
    original_conf = session.conf.getAll
    clean_app_events(session, str(tmp_path))
    deduped_rows = to_sorted_tuples(session.table(APP_VIEW), "merchant_id", "metadata")
    assert sorted(deduped_rows) == [(n, str(n)) for n in range(n_events)]
    assert (
        session.conf.getAll == session.getActiveSession().conf.getAll == original_conf
    )

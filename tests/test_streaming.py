"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.catalog import get_package_jobs
from holdfast.runtime import get_shared_dir
from holdfast.sources import batch_tables
from holdfast.sources.schemas import FACT_TABLES
from holdfast.streaming import jobs
from holdfast.streaming.friction import HourlyHealthStream
from holdfast.streaming.ingestion import DeliveryStream
from tests.support.awkward import generate_edge_case_tables
from tests.support.costs import rows_read
from tests.support.folders import (
    append_table_file,
    build_arrow_table,
    create_data_folder,
)
from tests.support.results import (
    assert_same_rows,
    get_expected_result,
    to_sorted_tuples,
)
from tests.support.stops import run_with_restarts, track_parquet_writes

STREAMING_JOBS = get_package_jobs("holdfast.streaming")

# Vary the file counts so that the sources advance at different rates.
FILE_COUNTS_BY_TABLE = {
    "fact_app_events": 3,
    "fact_subscription_events": 2,
    "fact_recovered_sales_daily": 3,
    "staged_app_events": 3,
}


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run each stream on out-of-order data, one file per micro-batch, restarting after each table write."""
    data_dir = tmp_path_factory.mktemp("feed")
    out_dir = str(tmp_path_factory.mktemp("streams"))
    for name, rows in generate_edge_case_tables().items():
        random.Random(name).shuffle(rows)
        if name == "staged_app_events":
            rows += rows[:20]
        rows_per_file = -(-len(rows) // FILE_COUNTS_BY_TABLE.get(name, 1))
        for start in range(0, len(rows), rows_per_file):
            append_table_file(data_dir, name, rows[start : start + rows_per_file])

    def run_job(job):
        return run_with_restarts(
            lambda: job(spark, str(data_dir), out_dir, max_files=1)
        ).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool:
        patch.setattr(batch_tables, "COMPACTION_FACTOR", 2)
        track_parquet_writes(patch, stop_after=lambda path: path.startswith(out_dir))
        return {name: pool.submit(run_job, job) for name, job in STREAMING_JOBS.items()}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_interrupted_stream_matches_batch_result(interrupted_runs, awkward_dir, name):
    assert_same_rows(
        interrupted_runs[name].result(), get_expected_result(awkward_dir, name)
    )


@pytest.fixture
def after(spread_spark, tmp_path, out_dir):
    """Return a function that appends a file of one merchant's events and returns a stream's output."""

    def append_and_run(job, *events: tuple[str, str]) -> list[tuple]:
        append_table_file(
            tmp_path,
            "fact_app_events",
            [(0, 1, ts, event_type, None) for ts, event_type in events],
        )
        return to_sorted_tuples(
            job(spread_spark, str(tmp_path), out_dir).drop("merchant_id")
        )

    return append_and_run


def test_late_event_merges_bursts_across_month_boundary(after):
    job = jobs.stream_error_bursts
    burst_start = datetime(2024, 1, 31, 23, 40)
    assert (
        len(
            after(
                job,
                (str(burst_start), "sms_failed"),
                ("2024-02-01 00:40", "sms_failed"),
            )
        )
        == 2
    )
    merged = after(job, ("2024-02-01 00:10", "integration_error"))
    assert merged == [(burst_start, datetime(2024, 2, 1, 0, 40), 1, 2)]
    extended = after(job, ("2024-02-01 01:10", "sms_failed"))
    assert extended == [(burst_start, datetime(2024, 2, 1, 1, 10), 1, 3)]


def test_late_success_event_retracts_alerts(after):
    job = jobs.stream_friction_alerts
    event_types = ["sms_failed"] * 3 + ["sms_sent"] * 3
    assert (
        len(
            after(
                job,
                *(
                    (f"2024-01-31 10:0{n}", event_type)
                    for n, event_type in enumerate(event_types)
                ),
            )
        )
        == 7
    )
    assert after(job, ("2024-02-01", "sms_sent")) == [
        (date(2024, 1, 25), 6, 3, 0, True, False)
    ]


def test_inactivity_periods_grow_with_event_time_and_split_on_late_views(after):
    job = jobs.stream_dashboard_silence
    first_view = datetime(2024, 1, 1)
    second_view = datetime(2024, 1, 15)
    assert (
        after(job, (str(first_view), "dashboard"), ("2024-01-14 23:59:59", "login"))
        == []
    )
    assert after(job, ("2024-02-10", "login")) == [(first_view, None, 40)]
    assert after(job, (str(second_view), "dashboard")) == [
        (first_view, second_view, 14),
        (second_view, None, 26),
    ]
    assert after(job, ("2024-01-02", "dashboard")) == [(second_view, None, 26)]


def test_incremental_cost_is_independent_of_history_length_and_day_of_month(
    spark, tmp_path
):
    def append_daily_events(data_dir: str, end_date: date, n_days: int) -> None:
        spark.range(n_days * 3000, numPartitions=1).selectExpr(
            "id AS event_id",
            "id % 3000 AS merchant_id",
            f"string(DATE '{end_date}' - int(id div 3000)) AS event_timestamp",
            "'sms_sent' AS event_type",
        ).write.parquet(f"{data_dir}/fact_app_events.parquet", "append")

    def measure_rows_read(day: date, history_days: int) -> int:
        data_dir = str(tmp_path / str(history_days))
        append_daily_events(data_dir, day - timedelta(1), history_days)
        jobs.stream_friction_alerts(spark, data_dir, f"{data_dir}/out")
        append_daily_events(data_dir, day, 1)
        temp_dirs = set(
            Path(get_shared_dir(spark).removeprefix("file:")).glob("holdfast-*")
        )
        with rows_read(spark) as metrics:
            jobs.stream_friction_alerts(spark, data_dir, f"{data_dir}/out")
        assert (
            set(Path(get_shared_dir(spark).removeprefix("file:")).glob("holdfast-*"))
            == temp_dirs
        )
        return metrics.total

    assert measure_rows_read(date(2024, 12, 30), 365) < 1.25 * measure_rows_read(
        date(2024, 12, 8), 30
    )


def test_merchant_dimension_update_preserves_counts(spark, tmp_path, out_dir):
    data_dir = create_data_folder(
        tmp_path,
        dim_merchants=[(1, "2024-01-01", "NZ", None, None, 1)],
        fact_app_events=[(1, 1, "2024-02-01", "sms_sent", None)],
    )
    jobs.stream_early_risk(spark, data_dir, out_dir)
    updated_merchants = build_arrow_table(
        "dim_merchants", [(1, "2024-01-01", "AU", None, None, 1)]
    )
    pq.write_table(
        updated_merchants, tmp_path / "dim_merchants.parquet" / "part-000.parquet"
    )
    append_table_file(
        data_dir, "fact_app_events", [(2, 1, "2024-02-02", "sms_sent", None)]
    )
    result_df = jobs.stream_early_risk(spark, data_dir, out_dir)
    assert to_sorted_tuples(result_df, "country", "sms_sent_30d") == [("AU", 2)]


def test_emits_merchant_rows_before_any_fact_file_arrives(spark, tmp_path, out_dir):
    append_table_file(
        tmp_path,
        "dim_merchants",
        [(n, "2024-01-01", "NZ", None, None, 1) for n in (1, 2)],
    )
    for spec in FACT_TABLES:
        (tmp_path / f"{spec.name}.parquet").mkdir()
    result_df = jobs.stream_early_risk(spark, str(tmp_path), out_dir)
    assert to_sorted_tuples(result_df, "merchant_id", "sms_sent_30d") == [
        (1, 0),
        (2, 0),
    ]
    append_table_file(
        tmp_path, "fact_app_events", [(1, 1, "2024-02-01", "sms_sent", None)]
    )
    result_df = jobs.stream_early_risk(spark, str(tmp_path), out_dir)
    assert to_sorted_tuples(result_df, "merchant_id", "sms_sent_30d") == [
        (1, 1),
        (2, 0),
    ]


def test_deliveries_are_routed_to_event_table_or_quarantine(spark, awkward_dir):
    stream = DeliveryStream(spark, awkward_dir)
    status_df = stream.catch_up()
    appended_df = status_df.where("status = 'appended'").drop("delivery_id", "status")
    assert_same_rows(stream.warehouse.app_events, appended_df)
    quarantined_df = stream.warehouse.quarantine.read().select("delivery_id", "status")
    assert_same_rows(
        quarantined_df,
        status_df.where("status != 'appended'").select(quarantined_df.columns),
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path, fact_app_events=[(1, 1, "2024-01-01 10:15", "sms_sent", None)]
    )
    stream = HourlyHealthStream(spark, data_dir)
    query = stream.start(processingTime="1 second")
    try:
        query.processAllAvailable()
        append_table_file(
            data_dir,
            "fact_app_events",
            [(2, 1, "2024-01-01 10:45", "sms_failed", None)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(stream.result()) == [
        (datetime(2024, 1, 1, 10), None, 1, 1, 0, 0.5)
    ]

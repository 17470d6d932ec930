"""Test that appends, upserts, merges and refreshes match a full rebuild, even after restarts."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from holdfast.config import FeatureConfig
from holdfast.expected_sql import build_expected_sql
from holdfast.operators.incremental import MerchantTable, classify_merchant_changes
from holdfast.operators.warehouse import Warehouse
from holdfast.plans.features.jobs import refresh_health_features
from holdfast.plans.ingestion.jobs import append_staged_rows, merge_clean_app_events
from holdfast.plans.modelling.end_to_end import check_grain
from holdfast.plans.modelling.jobs import churn_end_to_end
from holdfast.runtime import create_small_df
from holdfast.sources.data_folder import DataFolder
from holdfast.sources.schemas import APP_EVENTS, MERCHANTS, STORED_TABLES, to_records
from tests.support.awkward import generate_edge_case_tables
from tests.support.folders import append_table_file, create_data_folder
from tests.support.optimum import pairwise_auc
from tests.support.results import (
    assert_same_rows,
    get_expected_result,
    run_duckdb_query,
    to_sorted_tuples,
)
from tests.support.stops import run_with_restarts, track_parquet_writes


@pytest.fixture(scope="module")
def appended(awkward_dir) -> dict[str, list[tuple]]:
    """Return the staged rows expected to be appended, keyed by target table name."""
    sql = """SELECT DISTINCT {columns} FROM {spec.staged_name} JOIN ({fates}) USING (delivery_id)
             WHERE table_name = '{spec.name}' AND status = 'appended'"""
    status_sql = build_expected_sql("append_staged_rows")
    return {
        spec.name: to_sorted_tuples(
            run_duckdb_query(
                awkward_dir,
                sql.format(
                    columns=", ".join(spec.columns), spec=spec, fates=status_sql
                ),
            )
        )
        for spec in STORED_TABLES
    }


@pytest.fixture(scope="module")
def grown_dir(tmp_path_factory, appended) -> str:
    """Create a data folder containing the edge-case tables plus the appended rows."""
    base_tables = generate_edge_case_tables()
    combined_tables = {
        name: base_tables[name] + rows for name, rows in appended.items()
    }
    return create_data_folder(tmp_path_factory.mktemp("grown"), **combined_tables)


def test_append_recovers_from_failure_after_each_write_and_is_idempotent(
    spark, awkward_dir, grown_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as patch:
        track_parquet_writes(patch, stop_after=lambda path: True)
        run_with_restarts(lambda: append_staged_rows(spark, awkward_dir, out_dir))
    status_df = append_staged_rows(spark, awkward_dir, out_dir)

    assert_same_rows(status_df, get_expected_result(awkward_dir, "append_staged_rows"))
    warehouse = Warehouse(spark, f"{out_dir}/warehouse", DataFolder(spark, awkward_dir))
    for spec, df in warehouse.items():
        assert_same_rows(df, run_duckdb_query(grown_dir, f"FROM {spec.name}"))
    quarantined_df = warehouse.quarantine.read().select(status_df.columns)
    assert_same_rows(quarantined_df, status_df.where("status != 'appended'"))


def test_missing_columns_use_defaults_and_warehouse_is_readable_as_data_folder(
    spark, empty_dir, out_dir
):
    schema = "delivery_id bigint, received_at timestamp_ntz, merchant_id bigint, install_date date"
    staged_df = create_small_df(
        spark, [(1, datetime(2024, 1, 2), 7, date(2024, 1, 1))], schema
    )
    Warehouse(spark, out_dir, DataFolder(spark, empty_dir)).append(
        to_records(MERCHANTS, staged_df)
    )
    merchants_df = DataFolder(spark, out_dir).merchants
    assert to_sorted_tuples(merchants_df) == [
        (7, date(2024, 1, 1), None, None, None, 1)
    ]


def test_merchant_upsert_handles_out_of_order_and_duplicate_versions(
    spark, awkward_dir, out_dir
):
    source = DataFolder(spark, awkward_dir)
    staged_df = source.staged(MERCHANTS)
    table = MerchantTable(spark, out_dir)
    table.build(source.merchants)
    for batch_filter in (
        "received_at >= '2024-10-01'",
        "true",
        "received_at < '2024-10-01'",
    ):
        table.upsert(staged_df.where(batch_filter))

    changes_df = classify_merchant_changes(source.merchants, table.rows.read())
    assert_same_rows(changes_df, get_expected_result(awkward_dir, "upsert_merchants"))
    rejected_df = staged_df.where(
        "merchant_id IS NULL OR install_date IS NULL"
    ).distinct()
    assert rejected_df.count() > 0
    assert_same_rows(table.quarantine.read().select(rejected_df.columns), rejected_df)


def test_incremental_merge_matches_cleaning_full_log(
    spread_spark, awkward_dir, grown_dir, out_dir
):
    existing_rows = to_sorted_tuples(
        get_expected_result(awkward_dir, "stream_clean_app_events")
    )
    existing_id_by_key = {row[:3]: row[3] for row in existing_rows}

    def classify_change(row):
        if row[:3] not in existing_id_by_key:
            return "inserted"
        return "kept" if existing_id_by_key[row[:3]] == row[3] else "replaced"

    expected = [
        (*row, classify_change(row))
        for row in to_sorted_tuples(
            get_expected_result(grown_dir, "stream_clean_app_events")
        )
    ]
    assert {row[-1] for row in expected} == {"inserted", "kept", "replaced"}
    for _ in range(2):
        assert (
            to_sorted_tuples(merge_clean_app_events(spread_spark, awkward_dir, out_dir))
            == expected
        )


def test_incremental_feature_refresh_matches_full_rebuild(
    spread_spark, awkward_dir, grown_dir, appended, out_dir
):
    affected_ids = {
        row[name != MERCHANTS.name] for name, rows in appended.items() for row in rows
    }
    rebuilt = get_expected_result(grown_dir, "merchant_health_features")
    refreshed_flags = [
        merchant_id in affected_ids
        for merchant_id in rebuilt["merchant_id"].to_pylist()
    ]
    assert set(refreshed_flags) == {True, False}
    for _ in range(2):
        refreshed_df = refresh_health_features(spread_spark, awkward_dir, out_dir)
        assert_same_rows(
            refreshed_df, rebuilt.append_column("refreshed", pa.array(refreshed_flags))
        )


def test_out_of_order_batches_match_single_full_run(spark, tmp_path, out_dir):
    def make_sms_row(delivery_id: int, event_id: int, merchant_id: int) -> tuple:
        received_at = f"2024-03-0{delivery_id}"
        sent_at = f"2024-02-0{delivery_id}"
        return (
            delivery_id,
            received_at,
            event_id,
            merchant_id,
            sent_at,
            "sms_sent",
            None,
        )

    data_dir = create_data_folder(
        tmp_path, dim_merchants=[(n, "2024-01-01", None, None, None, 1) for n in (1, 2)]
    )
    batches = [
        {
            "staged_app_events": [
                make_sms_row(2, 10, merchant_id=1),
                make_sms_row(3, 11, merchant_id=2),
                make_sms_row(4, 12, merchant_id=3),
            ]
        },
        {
            "staged_app_events": [
                make_sms_row(5, 13, merchant_id=1),
                make_sms_row(1, 11, merchant_id=1),
            ]
        },
        {"staged_merchants": [(6, "2024-03-06", 3, "2024-01-01", None, None, None, 1)]},
    ]
    for batch_index, batch in enumerate(batches):
        ((table_name, rows),) = batch.items()
        append_table_file(data_dir, table_name, rows)
        batch_dir = create_data_folder(
            tmp_path / str(batch_index),
            dim_merchants=to_sorted_tuples(
                run_duckdb_query(data_dir, "FROM dim_merchants")
            ),
            **batch,
        )
        features_df = refresh_health_features(spark, batch_dir, out_dir)

    assert to_sorted_tuples(
        features_df, "merchant_id", "sms_sent_30d", "refreshed"
    ) == [(1, 3, True), (2, 0, False), (3, 1, True)]
    warehouse = Warehouse(
        spark, f"{out_dir}/refreshed_features/appended", DataFolder(spark, data_dir)
    )
    expected_statuses = get_expected_result(data_dir, "append_staged_rows")
    assert_same_rows(
        warehouse.verdicts.read().select(expected_statuses.column_names),
        expected_statuses,
    )
    assert_same_rows(
        warehouse.deliveries(APP_EVENTS),
        get_expected_result(data_dir, "stream_append_app_events"),
    )


def test_end_to_end_pipeline_resumes_without_repeating_stages(
    spark, awkward_dir, grown_dir, out_dir, monkeypatch
):
    uninterrupted_df = churn_end_to_end(spark, awkward_dir)
    written_paths = track_parquet_writes(monkeypatch, stop_after=lambda path: True)
    resumed_df = run_with_restarts(
        lambda: churn_end_to_end(spark, awkward_dir, out_dir)
    )
    assert_same_rows(resumed_df, uninterrupted_df)
    assert len(written_paths) == len(set(written_paths))

    summary = resumed_df.first()
    job_by_count_column = {
        "n_subscription_events": "clean_subscription_events",
        "n_app_events": "clean_app_events",
        "n_merchants": "merchant_health_features",
        "n_cohort": "training_cohort",
    }
    for column, job_name in job_by_count_column.items():
        assert summary[column] == get_expected_result(grown_dir, job_name).num_rows
    assert spark.table("v_app_events_clean").count() == summary.n_app_events
    assert summary.tn + summary.fp + summary.fn + summary.tp == summary.n_test
    assert summary.fn + summary.tp == summary.n_test_churn
    scores_df = spark.read.parquet(f"{out_dir}/end_to_end/holdout_scores")
    test_pdf = scores_df.where("split = 'test'").toPandas()
    assert summary.auc == pytest.approx(
        pairwise_auc(test_pdf.churn_probability, test_pdf.churn_by_90)
    )
    report = Path(out_dir, "end_to_end/reports/baseline_metrics.txt").read_text()
    assert f"ROC-AUC: {summary.auc:.3f}" in report
    features_df = spark.read.parquet(f"{out_dir}/end_to_end/merchant_health_features")
    assert_same_rows(
        features_df, get_expected_result(grown_dir, "merchant_health_features")
    )
    with pytest.raises(ValueError, match="prediction_day=45"):
        churn_end_to_end(spark, awkward_dir, out_dir, FeatureConfig(prediction_day=15))


@pytest.mark.parametrize("feature_ids", [[1], [1, 2, 2], [1, 3]])
def test_grain_check_rejects_missing_duplicate_and_unmatched_rows(spark, feature_ids):
    merchants_df = create_small_df(spark, [(1,), (2,)], "merchant_id bigint")
    features_df = create_small_df(
        spark, [(n,) for n in feature_ids], "merchant_id bigint"
    )
    with pytest.raises(PySparkException, match="one row per merchant"):
        check_grain(features_df, merchants_df).collect()

"""Tests for the feature tables, using five merchants with hand-computed expected features."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pytest

from holdfast.catalog import get_all_jobs
from holdfast.config import FeatureConfig
from holdfast.plans.cleaning.jobs import clean_app_events, clean_subscription_events
from holdfast.plans.features.jobs import (
    merchant_health_features,
    weekly_health_snapshots,
)
from holdfast.plans.profiling.jobs import sample_feature_rows
from holdfast.plans.views import register_views
from holdfast.runtime import run_concurrently
from holdfast.sources.schemas import LABEL, NUMERIC_FEATURES
from tests.support.awkward import generate_edge_case_tables
from tests.support.folders import create_data_folder
from tests.support.results import (
    assert_same_rows,
    get_expected_result,
    to_sorted_tuples,
)

FEATURE_COLUMNS = ("merchant_id", "is_pro_by_pred", *NUMERIC_FEATURES, LABEL)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Create a data folder with five merchants that all install on 1 March.

    The feature window therefore runs from 16 March to 15 April, and the label date is 30 May.
    """
    subscription_events = [
        (1, "2025-04-15 00:00:00", "Upgrade_Pro"),
        (1, "2025-05-30 00:00:00", "CANCELLED"),
        (2, "2025-03-10 10:00:00", "subscription-start"),
        (2, "2025-05-30 12:00:00", "cancel"),
        (3, "2025-03-10 10:00:00", "trial_upgrade"),
        (3, "2025-04-15 00:00:01", "upgrade_pro"),
        (5, "2025-03-08 10:00:00", "upgrade_pro"),
        (5, "2025-03-21 12:00:00", "trial_cancel"),
    ]
    app_events = [
        (1, "2025-03-15 23:59:59", "dashboard_view", None),
        (1, "2025-03-16 00:00:00", "Dashboard_View", None),
        (1, "2025-04-15 00:00:00.900", "DASHBOARD_VIEW", None),
        (1, "2025-04-15 00:00:01", "dashboard_view", None),
        (1, "2025-04-01 10:00:00", "smsSent", None),
        (1, "2025-04-01T23:00:00+13:00", "SMS_SENT", "a repeat"),
        (1, "2025-04-02 10:00:00", "smsFail", None),
        (1, "2025-04-03 10:00:00", "sms-failed", None),
        (1, "2025-04-04 10:00:00", "sms_fail", None),
        (1, "2025-04-05 10:00:00", "integrationError", None),
        (2, "2025-03-05 23:00:00", "dashboard_view", None),
        (2, "2025-03-20 10:00:00", "SMS_FAILED", None),
        (3, "2025-04-14 23:00:00", "dashboard_view", None),
        (3, "junk", "sms_sent", None),
        (3, "other junk", "sms_sent", "a repeat"),
    ]
    sales = [
        (1, "2025-03-15", 100.0),
        (1, "2025-03-16", 29.0),
        (1, "2025-04-15", 29.0),
        (1, "2025-04-16", 100.0),
        (2, "2025-04-01", 14.5),
        (3, "2025-04-01", 10.0),
    ]
    return create_data_folder(
        tmp_path_factory.mktemp("five"),
        dim_merchants=[
            (n, "2025-03-01", "NZ", "partner", None, 1) for n in range(1, 6)
        ],
        fact_subscription_events=[
            (n, *row, 29.0, "pro") for n, row in enumerate(subscription_events)
        ],
        fact_app_events=[(n, *row) for n, row in enumerate(app_events)],
        fact_recovered_sales_daily=[(n, *row) for n, row in enumerate(sales)],
    )


def test_features_at_window_boundaries(spark, folder):
    assert to_sorted_tuples(
        merchant_health_features(spark, folder), *FEATURE_COLUMNS
    ) == [
        (1, 1, 2, 1, 2, 1, 2.0, 0, 58.0, 2.0, 1),
        (2, 1, 0, 0, 1, 0, 0.0, 40, 14.5, 0.5, 0),
        (3, 0, 1, 0, 0, 0, 0.0, 0, 10.0, None, 0),
        (4, 0, 0, 0, 0, 0, 0.0, None, 0.0, None, 0),
        (5, 1, 0, 0, 0, 0, 0.0, None, 0.0, 0.0, 1),
    ]


def test_rerun_with_different_config_overwrites_stored_table(
    spark, folder, awkward_dir, out_dir
):
    merchant_health_features(spark, awkward_dir, out_dir)
    config = FeatureConfig(
        prediction_day=31, label_horizon_days=91, window_days=7, pro_price=14.5
    )
    rows = to_sorted_tuples(
        merchant_health_features(spark, folder, out_dir, config), *FEATURE_COLUMNS
    )
    assert len(rows) == 5
    assert rows[1] == (2, 1, 0, 0, 0, 0, 0.0, 26, 14.5, 1.0, 1)


def test_jobs_can_use_stored_features_instead_of_fact_tables(
    spark, awkward_dir, tmp_path
):
    merchant_health_features(spark, awkward_dir, str(tmp_path))
    config = FeatureConfig(stored_table=f"{tmp_path}/merchant_health_features")
    subscription_events = generate_edge_case_tables()["fact_subscription_events"]
    subscriptions_only_dir = create_data_folder(
        tmp_path / "data", fact_subscription_events=subscription_events
    )

    def assert_same_output(job):
        assert_same_rows(
            job(spark, subscriptions_only_dir, config=config), job(spark, awkward_dir)
        )

    job_names = (
        "verify_features",
        "early_risk_scores",
        "at_risk_merchants",
        "train_churn_baseline",
    )
    run_concurrently(
        spark,
        *(partial(assert_same_output, get_all_jobs()[name]) for name in job_names),
    )


def test_stored_feature_table_is_rejected_on_config_mismatch(spark, folder, out_dir):
    merchant_health_features(spark, folder, out_dir, FeatureConfig(window_days=7))
    config = FeatureConfig(stored_table=f"{out_dir}/merchant_health_features")
    for job_name in ("early_risk_scores", "leakage_impact"):
        with pytest.raises(ValueError, match="window_days=7"):
            get_all_jobs()[job_name](spark, folder, config=config)


def test_register_views_exposes_tables_in_new_session(
    spark, folder, empty_dir, out_dir
):
    merchant_health_features(spark, folder, out_dir)
    session = spark.newSession()
    view_names = register_views(session, folder)
    assert [session.table(name).count() for name in view_names] == [
        5,
        8,
        15,
        6,
        8,
        13,
        5,
    ]
    register_views(session, empty_dir, out_dir)
    assert session.sql(
        "SELECT sum(churn_by_90) FROM merchant_health_features"
    ).first() == (2,)


def test_cleaning_jobs_replace_existing_views(spark, folder, awkward_dir):
    for data_dir in (awkward_dir, folder):
        clean_app_events(spark, data_dir)
        clean_subscription_events(spark, data_dir)
    assert spark.sql(
        "SELECT count(*), count(metadata) FROM v_app_events_clean"
    ).first() == (13, 0)
    assert spark.table("v_sub_events_clean").count() == 8


def test_rerunning_a_week_overwrites_only_its_partition(
    spark, folder, empty_dir, out_dir
):
    as_of, week = date(2025, 4, 1), date(2025, 3, 17)
    backfill = to_sorted_tuples(weekly_health_snapshots(spark, folder, out_dir, as_of))
    other_week_files = {
        file for file in Path(out_dir).rglob("*.parquet") if str(week) not in str(file)
    }

    remaining_rows = to_sorted_tuples(
        weekly_health_snapshots(spark, empty_dir, out_dir, as_of, week)
    )
    assert backfill != remaining_rows == [row for row in backfill if row[1] != week]
    assert (
        to_sorted_tuples(weekly_health_snapshots(spark, folder, out_dir, as_of, week))
        == backfill
    )
    assert other_week_files and all(file.exists() for file in other_week_files)
    with pytest.raises(ValueError, match="Mondays"):
        weekly_health_snapshots(spark, folder, out_dir, as_of, week=date(2025, 3, 18))


def test_single_week_snapshot_matches_backfill(spark, sample_dir):
    week = date(2024, 9, 9)
    backfill = get_expected_result(sample_dir, "weekly_health_snapshots")
    snapshot_df = weekly_health_snapshots(spark, sample_dir, week=week)
    assert_same_rows(snapshot_df, backfill.filter(pc.field("snapshot_date") == week))


def test_sample_is_subset_of_features_and_depends_only_on_seed(
    spark, spread_spark, awkward_dir
):
    sample = sample_feature_rows(spark, awkward_dir).toArrow()
    assert sample["draw"].to_pylist() == list(range(1, 11))
    is_sampled = pc.field("merchant_id").isin(sample["merchant_id"])
    features = get_expected_result(awkward_dir, "merchant_health_features").select(
        sample.column_names[1:]
    )
    assert_same_rows(sample.drop("draw"), features.filter(is_sampled))
    assert_same_rows(sample_feature_rows(spread_spark, awkward_dir), sample)
    reseeded_sample = sample_feature_rows(spark, awkward_dir, seed=1)
    assert to_sorted_tuples(reseeded_sample, "merchant_id") != to_sorted_tuples(
        sample, "merchant_id"
    )


def test_sampling_small_table_returns_all_rows(spark, folder):
    assert to_sorted_tuples(sample_feature_rows(spark, folder), "merchant_id") == [
        (n,) for n in range(1, 6)
    ]

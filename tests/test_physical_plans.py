"""Test the physical plans of the queries that are most performance-critical at scale."""

import re

import pytest

from holdfast.config import FeatureConfig
from holdfast.operators.features import (
    features_by_prediction_day,
    build_health_features,
)
from holdfast.plans.activity.jobs import approx_active_merchants, sms_provider_incidents
from holdfast.plans.cleaning.jobs import clean_app_events
from holdfast.plans.features.jobs import training_cohort
from holdfast.plans.profiling.jobs import sample_feature_rows, verify_features
from holdfast.plans.scoring.jobs import early_risk_scores
from holdfast.sources.data_folder import DataFolder


@pytest.fixture
def steps(capsys):
    """Return a function that extracts the details of physical plan nodes of a given type."""

    def find_plan_nodes(df, node_pattern: str) -> list[str]:
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) {node_pattern}.*?\n\n", capsys.readouterr().out, re.M | re.S
        )

    return find_plan_nodes


def test_features_scan_each_fact_table_once_and_prune_metadata(
    spark, sample_dir, steps
):
    scans = "".join(
        steps(build_health_features(DataFolder(spark, sample_dir)), "Scan parquet")
    )
    assert sorted(re.findall(r"/(fact_\w+)\.parquet", scans)) == [
        "fact_app_events",
        "fact_recovered_sales_daily",
        "fact_subscription_events",
    ]
    assert "metadata" not in scans and "plan_code_raw" not in scans


def test_features_parse_timestamps_once_and_avoid_python_udfs(spark, sample_dir, steps):
    features_df = build_health_features(DataFolder(spark, sample_dir))
    assert steps(features_df, "Filter") and not any(
        "RLIKE" in node for node in steps(features_df, "Filter")
    )
    assert not steps(features_df, r"\w*(Python|Pandas|Arrow)")


def test_large_merchant_table_is_salted_instead_of_broadcast(
    spread_spark, awkward_dir, steps
):
    features_df = build_health_features(DataFolder(spread_spark, awkward_dir))
    assert not steps(features_df, "BroadcastExchange")
    assert sum("_salt" in join for join in steps(features_df, "SortMergeJoin")) == 2


def test_events_are_shuffled_once_with_only_parsed_key_columns(
    spread_spark, awkward_dir, steps
):
    tables = DataFolder(spread_spark, awkward_dir)
    for features_df in (
        build_health_features(tables),
        features_by_prediction_day(tables, [15, 45]),
    ):
        (shuffle,) = [
            node for node in steps(features_df, "Exchange") if "event_timestamp" in node
        ]
        assert (
            "Input [4]" in shuffle and "_salt" in shuffle and "event_id" not in shuffle
        )


def test_sample_id_filter_is_pushed_down_to_every_scan(
    spread_spark, awkward_dir, steps
):
    scans = steps(sample_feature_rows(spread_spark, awkward_dir), "Scan parquet")
    assert len(scans) >= 4 and all("In(merchant_id" in scan for scan in scans)


def test_label_checks_skip_large_fact_tables(spark, sample_dir, steps):
    scans = "".join(steps(verify_features(spark, sample_dir), "Scan parquet"))
    assert re.findall(r"/(fact_\w+)\.parquet", scans) == ["fact_subscription_events"]


def test_cohort_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, steps
):
    (scan,) = steps(training_cohort(spark, awkward_dir), "Scan parquet")
    assert "EqualTo(is_pro_by_pred,1)" in scan and "install_date" not in scan


def test_scoring_scans_only_stored_feature_table(spark, awkward_dir, out_dir, steps):
    training_cohort(spark, awkward_dir, out_dir)
    config = FeatureConfig(stored_table=f"{out_dir}/merchant_health_features")
    assert (
        len(steps(early_risk_scores(spark, awkward_dir, config), "Scan parquet")) == 1
    )


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, sample_dir, steps
):
    events_df = clean_app_events(spark, sample_dir)
    (shuffle,) = steps(events_df, "Exchange")
    assert re.search(
        r"hashpartitioning\(merchant_id\S+ event_timestamp\S+ event_type", shuffle
    )
    assert any("partial_min_by" in node for node in steps(events_df, r"\w+Aggregate"))


def test_metadata_field_is_extracted_before_shuffle(spark, sample_dir, steps):
    shuffles = steps(sms_provider_incidents(spark, sample_dir), "Exchange")
    assert shuffles and not any("metadata" in shuffle for shuffle in shuffles)


def test_approx_active_merchants_shuffles_sketches_instead_of_ids(
    spark, sample_dir, steps
):
    shuffles = steps(approx_active_merchants(spark, sample_dir), "Exchange")
    assert shuffles and not any("merchant_id" in shuffle for shuffle in shuffles)

"""Test that distributed window operators and skew joins match their built-in equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from holdfast.operators import ordered, skew
from holdfast.runtime import create_small_df
from tests.support.results import assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def rows(spread_spark):
    """Return skewed data with about 50% of rows on one key, 10% null keys and many tied values."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, "a", "b", "c", "d"]
    data = [
        (n, rng.choice(keys), rng.choice([0, 0, rng.randrange(99)]))
        for n in range(2000)
    ]
    return create_small_df(spread_spark, data, "id bigint, key string, value double")


def test_range_slices_split_hot_key(rows):
    sliced_df = ordered.slice_by_range(rows, ["key"], ["value", "id"])
    slice_sizes = [
        row["count"]
        for row in sliced_df.groupBy(ordered.SLICE_COLUMN).count().collect()
    ]
    assert len(slice_sizes) == 4 and max(slice_sizes) < 700


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_match_window_function(rows, by):
    partition_clause = f"PARTITION BY {by[0]}" if by else ""
    expected_df = rows.selectExpr(
        "*",
        f"bigint(row_number() OVER ({partition_clause} ORDER BY value DESC, id)) AS position",
        f"count(*) OVER ({partition_clause}) AS group_size",
    )
    assert_same_rows(
        ordered.with_row_number(rows, [desc("value"), "id"], by), expected_df
    )


def test_cumulative_sum_and_max_span_slices(rows):
    sparse_expr = "if(id % 701 = 0, id, NULL)"
    sliced_df = ordered.slice_by_range(rows, ["key"], ["id"])
    actual_df = ordered.with_cumulative_aggregates(
        sliced_df, ["key"], ["id"], {"s": col("value")}, {"m": expr(sparse_expr)}
    )
    preceding_window = (
        "PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected_df = rows.selectExpr(
        "id",
        f"coalesce(sum(value) OVER ({preceding_window}), 0) AS s_before",
        "sum(value) OVER (PARTITION BY key) AS s_total",
        f"max({sparse_expr}) OVER ({preceding_window}) AS m_before",
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_quantiles_match_numpy(rows):
    probabilities = {"min": 0.0, "low": 0.7, "high": 0.913, "max": 1.0}
    pairs = to_sorted_tuples(rows, "key", "value")
    for key, *quantiles in ordered.compute_exact_quantiles(
        rows, ["key"], probabilities
    ).collect():
        group_values = [value for row_key, value in pairs if row_key == key]
        assert quantiles == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )


def test_quantiles_interpolate_and_skip_nulls(spark):
    df = create_small_df(
        spark, [(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "value double"
    )
    quantiles = ordered.compute_exact_quantiles(
        df, [], {"a": 0.1, "b": 0.5, "c": 0.9}
    ).first()
    assert tuple(quantiles) == pytest.approx((1.3, 2.5, 7.9))


@pytest.fixture(scope="module")
def lookup(spread_spark):
    data = [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)]
    return create_small_df(spread_spark, data, "key string, found int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, lookup, how):
    salted_df = skew.lookup_join(rows, lookup, "key", "id", how)
    assert_same_rows(salted_df, rows.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_all_partitions(rows, lookup):
    joined_df = skew.lookup_join(rows, lookup, "key", "id", "left_semi")
    key_partitions = to_sorted_tuples(joined_df.select("key", spark_partition_id()))
    assert len({partition for key, partition in key_partitions if key == "hot"}) == 4


def test_lookup_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew.lookup_join(rows, lookup, "key", "id", "full")


@pytest.mark.parametrize(
    ("n_keys", "fan_out", "is_broadcast"),
    [(1000, 1, True), (400_000, 1, True), (400_000, 50, False), (10**9, 1, False)],
)
def test_broadcasts_only_small_lookup_tables(
    spark, capsys, n_keys, fan_out, is_broadcast
):
    lookup_df = spark.range(n_keys).selectExpr("id", f"explode(sequence(1, {fan_out}))")
    skew.lookup_join(spark.range(100), lookup_df, "id", "id", "left").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(("partitions", "is_salted"), [(100, False), (2000, True)])
def test_salting_threshold_decreases_with_more_partitions(spark, partitions, is_salted):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = session.range(100_000).selectExpr("id", "if(id % 2000 = 0, -1, id) AS key")
    joined_df = skew.salted_join(df, df.select("key"), ["key"], "id")
    assert (skew.SALT_COLUMN in joined_df.columns) == is_salted

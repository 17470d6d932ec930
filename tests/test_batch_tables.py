"""Tests for batch table reads after commits, retries and failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from holdfast.runtime import create_small_df
from holdfast.sources import batch_tables
from holdfast.sources.batch_tables import AppendTable, KeyedTable
from holdfast.sources.pruning import build_range_filter
from holdfast.sources.schemas import to_ddl
from tests.support.costs import rows_read
from tests.support.results import to_sorted_tuples

COLUMNS = {"id": "int", "day": "date", "value": "string"}
JANUARY = date(2024, 1, 31)
MARCH = date(2024, 3, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, to_ddl(COLUMNS))


@pytest.fixture
def log(spark, out_dir):
    return AppendTable(spark, out_dir, COLUMNS, ["id", "day"], time_column="day")


@pytest.fixture
def table(spark, out_dir):
    return KeyedTable(spark, out_dir, COLUMNS, ["id", "day"], time_column="day")


def test_new_table_is_empty(table):
    assert table.read().dtypes == list(COLUMNS.items())
    assert (table.read().count(), table.next_batch()) == (0, 0)


def test_append_new_is_idempotent_on_batch_replay(log, rows):
    log.append_new(rows((1, None, "a"), (2, JANUARY, "a")), 0)
    incoming_df = rows((1, None, "b"), (2, JANUARY, "b"), (2, MARCH, "b"))
    for _ in range(2):
        assert to_sorted_tuples(log.append_new(incoming_df, 1)) == [(2, MARCH, "b")]
    assert log.read().count() == 3


def test_empty_batch_is_committed(log, rows):
    log.append_new(rows((1, MARCH, "a")), 0)
    assert to_sorted_tuples(log.append_new(rows(), 1)) == []
    assert (log.read().count(), log.next_batch()) == (1, 2)


def test_commit_upserts_rows_and_keeps_earlier_snapshots_readable(table, rows):
    table.commit(rows((1, None, "a"), (2, JANUARY, "a")), 0)
    table.commit(rows((1, None, "b"), (3, MARCH, "b")), 1)
    table.commit(rows((1, None, None)), 2)
    assert to_sorted_tuples(table.read()) == [
        (1, None, None),
        (2, JANUARY, "a"),
        (3, MARCH, "b"),
    ]
    assert to_sorted_tuples(table.read(before=1)) == [(1, None, "a"), (2, JANUARY, "a")]


def test_replace_writes_only_changed_rows(table, rows):
    table.commit(rows((1, MARCH, "same"), (2, MARCH, "old"), (3, MARCH, "gone")), 0)
    table.replace(table.read(), rows((1, MARCH, "same"), (2, MARCH, "new")), 1)
    assert to_sorted_tuples(table.read()) == [(1, MARCH, "same"), (2, MARCH, "new")]
    assert to_sorted_tuples(table.read_batch(1)) == [(2, MARCH, "new")]


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(spark, table, rows):
    table.commit(rows((1, MARCH, "old")), 0)
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "id",
        "DATE '2024-03-01' AS day",
        "if(id = 3, raise_error('lost'), 'new') AS value",
    )
    with pytest.raises(PySparkException, match="lost"):
        table.commit(failing_df, 1)
    assert to_sorted_tuples(table.read()) == [(1, MARCH, "old")]
    table.commit(rows((1, MARCH, "retried")), 1)
    assert to_sorted_tuples(table.read()) == [(1, MARCH, "retried")]


def test_read_prunes_other_month_partitions(log, rows, out_dir):
    log.commit(rows((1, JANUARY, "a"), (2, MARCH, "b"), (3, None, "c")), 0)
    (january_file,) = Path(out_dir).glob("*/month=2024-01-01/*.parquet")
    january_file.write_text("deliberately corrupted for this test")
    days_df = rows((0, MARCH, ""), (0, None, "")).select("day")
    assert to_sorted_tuples(log.read(days_of=days_df), "id") == [(2,), (3,)]


def test_single_day_read_skips_rest_of_month_partition(spark, log, rows):
    january_exprs = "id", "DATE '2024-01-01' + int(id % 31) AS day", "'' AS value"
    log.commit(spark.range(310_000).selectExpr(*january_exprs), 0)
    day_df = log.read(days_of=rows((0, JANUARY, "")).select("day"))
    with rows_read(spark) as read_metrics:
        assert day_df.count() == 10_000
    assert read_metrics.total < 15_000


@pytest.mark.parametrize(
    "wanted", [[], [None], [5], [None, -(2**63), 7, 8, 2**63 - 1], range(0, 9000, 7)]
)
def test_range_filter_keeps_requested_values_and_drops_distant_ones(spark, wanted):
    values_df = create_small_df(spark, [(value,) for value in wanted], "id bigint")
    out_of_range_df = create_small_df(spark, [(-(10**18),), (10**18,)], "id bigint")
    assert to_sorted_tuples(
        values_df.union(out_of_range_df).where(build_range_filter("id", values_df))
    ) == to_sorted_tuples(values_df)


def test_compaction_preserves_rows_and_auto_compaction_skips_backfill(
    table, rows, out_dir, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACTION_FACTOR", 2)
    table.commit(rows((0, MARCH, "doomed"), (1, None, "0")), 0)
    for batch_id in (1, 2, 3, 4):
        table.commit(rows((1, None, str(batch_id))), batch_id)
    table.replace(rows((0, MARCH, "doomed")), rows(), 5)
    table.commit(rows((2, JANUARY, "6")), 6)
    assert to_sorted_tuples(table.read()) == [(1, None, "4"), (2, JANUARY, "6")]

    def get_active_batch_ranges() -> list[tuple[int, ...]]:
        active_dirs = set(map(str, Path(out_dir).iterdir())) - set(
            table.superseded_folders()
        )
        return sorted(
            tuple(map(int, path.rpartition("=")[2].split("-"))) for path in active_dirs
        )

    assert get_active_batch_ranges() == [(0, 0), (1, 3), (4, 5), (6, 6)]
    table.compact()
    assert get_active_batch_ranges() == [(0, 5), (6, 6)]
    assert to_sorted_tuples(table.read()) == [(1, None, "4"), (2, JANUARY, "6")]

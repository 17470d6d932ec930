"""Parquet tables that are updated incrementally in numbered batches.

Each batch is an immutable directory that becomes visible only once Spark has committed it. This
gives incremental jobs three guarantees without a table format:

* atomicity: an interrupted job never leaves a partial batch visible;
* idempotency: committing the same batch again is a no-op;
* repeatable reads: ``read(before=n)`` returns the same snapshot on every attempt at batch ``n``.

A batch writes only its own rows. To limit the number of directories, every 16 batches are compacted
into one, then every 16 of those, and so on. Batch 0 is usually a backfill and is excluded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    unix_date,
)

from holdfast.functions.timestamps import month_start
from holdfast.runtime import checkpoint, create_small_df
from holdfast.sources.files import list_committed_subdirs, glob_relative_paths
from holdfast.sources.pruning import in_ranges
from holdfast.sources.schemas import to_ddl
from holdfast.sources.sizing import estimate_task_count
from holdfast.sources.tables import rebalance_for_write, write_table

COMPACTION_FACTOR = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark does not push down timestamp_ntz filters, so store an integer day for Parquet page skipping.
_DAY_COLUMN = "day_number"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class _Span(NamedTuple):
    """The inclusive range of batches stored in one directory."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"batches={self.first:010d}-{self.last:010d}"

    @classmethod
    def of_folder(cls, name: str) -> "_Span":
        return cls(*map(int, name.removeprefix("batches=").split("-")))


class _PartitionFilter(NamedTuple):
    """The month partitions to scan (all by default) and an optional row predicate."""

    months: Sequence[str] | None = None
    where: Column | None = None


@dataclass
class AppendTable:
    """An append-only table that is written in batches.

    Key comparisons are null-safe. ``time_column``, which must be functionally dependent on the key,
    partitions the table by month and sorts each file by day, so reads can be pruned to single days.
    Without it, ``order_column`` sorts the files to support range scans. ``ranged_backfill`` means
    that a large batch 0 is already range-partitioned by time and can be written without a shuffle.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]
    time_column: str | None = None
    order_column: str | None = None
    ranged_backfill: bool = False

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 if there is none."""
        return max((span.last + 1 for span in self._spans()), default=0)

    def read(
        self,
        before: int | None = None,
        days_of: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ``before``.

        ``days_of`` is a single-column DataFrame of dates or timestamps that limits the read to
        those days. Alternatively, ``where`` is a predicate that is pushed down to every scan. It
        may only reference columns that are functionally dependent on the key.
        """
        spans = self._live_spans(before)
        scan_filter = (
            _build_day_filter(days_of)
            if spans and days_of is not None
            else _PartitionFilter(where=where)
        )
        return self._visible(self._combine(spans, scan_filter)).select(*self.columns)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by ``batch``, which must be the latest batch."""
        return self._visible(
            self._scan([_Span(batch, batch)], _PartitionFilter())
        ).select(*self.columns)

    def commit(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as one batch, unless that batch is already committed."""
        if batch >= self.next_batch():
            self._compact_recent(before=batch)
            df = df.selectExpr(
                *(f"CAST({c} AS {t})" for c, t in self._stored_columns.items())
            )
            is_backfill = batch == 0 and bool(self.time_column)
            is_range_partitioned = (
                is_backfill
                and self.ranged_backfill
                and estimate_task_count(df) is not None
            )
            self._write(
                df,
                _Span(batch, batch),
                regroup=is_backfill and not is_range_partitioned,
            )

    def merge(
        self,
        df: DataFrame,
        batch: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge ``df`` with the existing rows of the same keys using ``merge_fn``, then commit."""
        if 0 < self.next_batch() <= batch:
            df = checkpoint(df)
            days_df = df.select(self.time_column) if self.time_column else None
            df = merge_fn(
                df, _match(self.read(batch, days_df), df, self.key, "left_semi")
            )
        self.commit(df, batch)

    def append_new(self, df: DataFrame, batch: int) -> DataFrame:
        """Commit and return the rows of ``df`` whose keys are not yet in the table."""
        self.merge(
            df,
            batch,
            lambda new_df, existing_df: _match(
                new_df, existing_df, self.key, "left_anti"
            ),
        )
        return self.read_batch(batch)

    def compact(self) -> None:
        """Compact all but the latest batch into one directory. Unsafe with concurrent writers."""
        self._rewrite(self._live_spans(before=self.next_batch() - 1))

    def superseded_folders(self) -> list[str]:
        """List the directories replaced by compaction, which a retention job may delete."""
        superseded = set(self._spans()) - set(self._live_spans())
        return [f"{self.path}/{span.folder}" for span in sorted(superseded)]

    @property
    def _stored_columns(self) -> Mapping[str, str]:
        return self.columns

    def _spans(self) -> list[_Span]:
        return [
            _Span.of_folder(name)
            for name in list_committed_subdirs(self.spark, self.path)
        ]

    def _live_spans(self, before: int | None = None) -> list[_Span]:
        live: list[_Span] = []
        for span in sorted(self._spans(), key=lambda span: (span.first, -span.last)):
            if (before is None or span.last < before) and (
                not live or span.first > live[-1].last
            ):
                live.append(span)
        return live

    def _compact_recent(self, before: int) -> None:
        span_size = 1
        while before > 0 and before % (span_size * COMPACTION_FACTOR) == 0:
            span_size *= COMPACTION_FACTOR
        first_batch = max(before - span_size, 1)
        self._rewrite(
            [span for span in self._live_spans(before) if span.first >= first_batch]
        )

    def _rewrite(self, spans: Sequence[_Span]) -> None:
        if len(spans) > 1:
            df = self._combine(spans, _PartitionFilter()).select(*self._stored_columns)
            self._write(df, _Span(spans[0].first, spans[-1].last), regroup=True)

    def _write(self, df: DataFrame, span: _Span, regroup: bool) -> None:
        """Write a span. Large writes set ``regroup`` to rebalance each day into few files."""
        path = f"{self.path}/{span.folder}"
        if self.time_column:
            day = to_date(self.time_column)
            df = df.withColumns(
                {"month": month_start(day), _DAY_COLUMN: unix_date(day)}
            )
            df = rebalance_for_write(df, _DAY_COLUMN) if regroup else df
            write_table(
                df.sortWithinPartitions("month", _DAY_COLUMN, *self.key),
                path,
                "month",
                **_SMALL_PAGE_OPTIONS,
            )
            return
        df = rebalance_for_write(df) if regroup else df
        if self.order_column:
            write_table(
                df.sortWithinPartitions(self.order_column), path, **_SMALL_PAGE_OPTIONS
            )
        else:
            write_table(df, path)

    def _scan(self, spans: Sequence[_Span], scan_filter: _PartitionFilter) -> DataFrame:
        folders = [span.folder for span in spans]
        if scan_filter.months is not None:
            pattern = (
                f"{{{','.join(folders)}}}/month={{{','.join(scan_filter.months)}}}"
            )
            folders = glob_relative_paths(self.spark, self.path, pattern)
        schema = to_ddl(
            {
                **self._stored_columns,
                _DAY_COLUMN: "int",
                "batches": "string",
                "month": "date",
            }
        )
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df if scan_filter.where is None else df.where(scan_filter.where)

    def _combine(
        self, spans: Sequence[_Span], scan_filter: _PartitionFilter
    ) -> DataFrame:
        return self._scan(spans, scan_filter)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(AppendTable):
    """A merge-on-read table whose batches upsert or delete rows by key."""

    def commit(self, df: DataFrame, batch: int) -> None:
        """Upsert one row per key. Rows with ``deleted`` set to true are tombstones."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        super().commit(df, batch)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch: int) -> None:
        """Replace the existing rows in ``old_df`` with ``new_df``, writing only the changes."""
        changes_df = new_df.select(*self.columns, lit(False).alias("deleted"))
        if 0 < self.next_batch() <= batch:
            before_df = checkpoint(old_df.withColumn("deleted", lit(True)))
            after_df = checkpoint(changes_df)
            upserts_df = _match(after_df, before_df, list(self.columns), "left_anti")
            changes_df = upserts_df.unionByName(
                _match(before_df, after_df, self.key, "left_anti")
            )
        self.commit(changes_df, batch)

    def add(self, counts: DataFrame, batch: int) -> None:
        """Add ``counts`` (one row per key) to the stored totals. All non-key columns are summed."""

        def sum_counts(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
            totals = (
                F.sum(name).alias(name) for name in self.columns if name not in self.key
            )
            return new_df.unionByName(existing_df).groupBy(*self.key).agg(*totals)

        self.merge(counts, batch, sum_counts)

    @property
    def _stored_columns(self) -> Mapping[str, str]:
        return {**self.columns, "deleted": "boolean"}

    def _combine(
        self, spans: Sequence[_Span], scan_filter: _PartitionFilter
    ) -> DataFrame:
        # The oldest span holds most rows, so anti-join it on newer keys instead of aggregating it.
        base_df = self._scan(spans[:1], scan_filter)
        if len(spans) < 2:
            return base_df
        updates_df = self._scan(spans[1:], scan_filter)
        latest_df = updates_df.groupBy(*self.key).agg(
            max_by(struct("*"), "batches").alias("row")
        )
        resolved_df = latest_df.select("row.*")
        if (
            self.time_column
            and scan_filter.months is None
            and estimate_task_count(base_df)
        ):
            # Exclude days with no updates from the join to avoid shuffling them.
            months, is_updated_day = _build_day_filter(
                updates_df.select(self.time_column)
            )
            # Parquet page skipping works with plain comparisons, but not a null-safe test of them.
            is_unchanged_day = (
                ~is_updated_day
                if _NULL_PARTITION in months
                else ~is_updated_day | isnull(_DAY_COLUMN)
            )
            resolved_df = resolved_df.unionByName(base_df.where(is_unchanged_day))
            base_df = base_df.where(is_updated_day)
        return _match(base_df, updates_df, self.key, "left_anti").unionByName(
            resolved_df
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.where("NOT deleted")


def _match(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    join_condition = " AND ".join(f"mine.{name} <=> other.{name}" for name in columns)
    return left_df.alias("mine").join(
        right_df.alias("other"), expr(join_condition), how
    )


def _build_day_filter(timestamps_df: DataFrame) -> _PartitionFilter:
    """Build a filter for the days in a date or timestamp column. Collects only one row per day."""
    day = to_date(timestamps_df[0])
    month = coalesce(month_start(day).cast("string"), lit(_NULL_PARTITION))
    days = timestamps_df.select(month, unix_date(day)).distinct().collect()
    return _PartitionFilter(
        sorted({month for month, _ in days}),
        in_ranges(_DAY_COLUMN, ((n, n) for _, n in days)),
    )

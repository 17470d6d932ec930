"""Incremental updates to stored tables, avoiding full rebuilds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    date_sub,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from holdfast.config import FeatureConfig
from holdfast.functions.timestamps import iso_string_upper_bound
from holdfast.operators.cleaning import EVENT_KEY, dedupe_events, normalize_app_events
from holdfast.operators.features import (
    build_labelled_features,
    build_health_features,
    build_prediction_frame,
)
from holdfast.operators.skew import deal_by_day
from holdfast.operators.validation import APPENDED, MISSING_VALUE, dedupe_deliveries
from holdfast.operators.warehouse import Warehouse
from holdfast.runtime import run_concurrently, checkpoint
from holdfast.sources.batch_tables import AppendTable, KeyedTable
from holdfast.sources.pruning import build_range_filter
from holdfast.sources.schemas import (
    APP_EVENTS,
    CLEAN_EVENT_COLUMNS,
    DELIVERY_COLUMNS,
    FEATURE_COLUMNS,
    MERCHANTS,
    SALES,
    union_all,
)
from holdfast.sources.settings import save_or_check_settings
from holdfast.sources.sizing import estimate_task_count
from holdfast.sources.tables import Tables, TableSet


class MerchantTable:
    """The merchant table, maintained by upserts from a change feed of full rows.

    Each row records its source delivery, so batches may be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = {**MERCHANTS.columns, **DELIVERY_COLUMNS}
        self.spark = spark
        self.rows = KeyedTable(spark, f"{path}/rows", columns, [MERCHANTS.key])
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            {**columns, "status": "string"},
            ["delivery_id"],
        )

    def build(self, merchants: DataFrame) -> None:
        """Initialise the table from ``merchants``, unless it already exists."""
        self.rows.commit(
            merchants.withColumns(dict.fromkeys(DELIVERY_COLUMNS, lit(None))), 0
        )

    def upsert(self, deliveries: DataFrame) -> None:
        """Upsert each merchant's latest complete version and quarantine incomplete rows."""
        is_complete = expr(
            " AND ".join(f"{c} IS NOT NULL" for c in MERCHANTS.never_null)
        )
        rejected = dedupe_deliveries(deliveries.where(~is_complete))
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append_new(
                rejected.withColumn("status", lit(MISSING_VALUE)),
                self.quarantine.next_batch(),
            ),
            lambda: self.rows.merge(
                self._latest(deliveries.where(is_complete)),
                self.rows.next_batch(),
                lambda incoming, stored: self._latest(incoming.unionByName(stored)),
            ),
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*self.rows.columns), struct("received_at", "delivery_id")
        )
        return (
            versions.groupBy("merchant_id").agg(latest_row.alias("row")).select("row.*")
        )


def classify_merchant_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mark each merchant in ``after`` as inserted, updated or unchanged relative to ``before``."""
    row = struct(*MERCHANTS.columns)
    change_type = (
        when(isnull("previous"), "inserted")
        .when(col("previous") == row, "unchanged")
        .otherwise("updated")
    )
    previous = before.select("merchant_id", row.alias("previous"))
    return after.join(previous, "merchant_id", "left").select(
        *MERCHANTS.columns, change_type.alias("change")
    )


class CleanEventLog:
    """The stored, cleaned activity log. ``change`` is each row's status since the initial load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = {**CLEAN_EVENT_COLUMNS, "change": "string"}
        self.rows = KeyedTable(
            spark,
            path,
            columns,
            EVENT_KEY,
            time_column="event_timestamp",
            ranged_backfill=True,
        )

    def build(self, raw_events: DataFrame) -> None:
        """Initialise the table from a full raw log, unless it already exists."""
        if self.rows.next_batch() == 0:
            self.rows.commit(self._survivors(raw_events, "kept"), 0)

    def merge(self, raw_events: DataFrame, batch: int) -> None:
        """Insert new events, and replace stored ones with duplicates that have a lower ``event_id``.

        Only the days that the events fall in are read, and only the changed rows are written.
        """
        self.rows.merge(self._survivors(raw_events, "inserted"), batch, self._winners)

    @staticmethod
    def _survivors(raw_events: DataFrame, change_type: str) -> DataFrame:
        # Each task buffers its events in two sorts: one to deduplicate and one to order the files.
        num_tasks = estimate_task_count(raw_events, fan_out=2)
        day_partitioner = partial(
            deal_by_day, key=EVENT_KEY, time_column="event_timestamp", tasks=num_tasks
        )
        events = dedupe_events(normalize_app_events(raw_events), dealer=day_partitioner)
        return events.withColumn("change", lit(change_type))

    @staticmethod
    def _winners(incoming: DataFrame, stored: DataFrame) -> DataFrame:
        join_condition = " AND ".join(
            f"arrived.{name} <=> stored.{name}" for name in EVENT_KEY
        )
        return (
            incoming.alias("arrived")
            .join(stored.alias("stored"), expr(join_condition), "left")
            .where("stored.event_id IS NULL OR arrived.event_id < stored.event_id")
            .selectExpr(
                *(f"arrived.{name}" for name in CLEAN_EVENT_COLUMNS),
                "if(stored.change != 'inserted', 'replaced', 'inserted') AS change",
            )
        )


def find_affected_assessments(assessments: DataFrame, records: DataFrame) -> DataFrame:
    """Return assessments that may change because a new record is dated no later than the label.

    ISO strings sort chronologically, to within a day for the time zone offset, so no timestamps
    need to be parsed.
    """
    earliest = records.groupBy("merchant_id").agg(
        expr("min(coalesce(event_timestamp, string(event_date), '')) AS earliest")
    )
    is_affected = col("earliest") <= iso_string_upper_bound(
        greatest("prediction_ts", "label_ts")
    )
    return assessments.join(earliest, "merchant_id").where(is_affected).drop("earliest")


class IncrementalFeatureTable:
    """An incrementally maintained feature table over ``base`` and all deliveries appended since.

    Appended rows are stored alongside the table, and each batch has a matching batch of feature
    rows with the same number. ``base`` must therefore not change after the initial build.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: Tables,
        config: FeatureConfig = FeatureConfig(),
    ) -> None:
        save_or_check_settings(spark, path, config.numbers)
        self.rows = KeyedTable(spark, f"{path}/rows", FEATURE_COLUMNS, ["merchant_id"])
        self.appended = Warehouse(spark, f"{path}/appended", base, copy_base=False)
        self._base, self._config = base, config

    def refresh(self, deliveries: DataFrame) -> None:
        """Append the valid deliveries and recompute features for the merchants they may affect."""
        self.appended.settle()
        if self.appended.has_appended():
            self._build()
            self._catch_up()
        run_concurrently(
            self.rows.spark, self._build, lambda: self.appended.append(deliveries)
        )
        self._catch_up()

    def read(self) -> DataFrame:
        """Read the table, with a ``refreshed`` flag set for merchants that have appended rows."""
        merchant_ids = union_all(
            df.select("merchant_id") for _, df in self.appended.items()
        )
        refreshed = merchant_ids.distinct().withColumn("refreshed", lit(True))
        return (
            self.rows.read()
            .join(refreshed, "merchant_id", "left")
            .fillna(False, "refreshed")
        )

    def _build(self) -> None:
        if self.rows.next_batch() == 0:
            self.rows.commit(build_health_features(self._base, self._config), batch=0)

    def _catch_up(self) -> None:
        batch = self.appended.verdicts.next_batch() - 1
        if batch < self.rows.next_batch():
            return
        is_added_or_retracted = array_contains(
            array("status", "previous_status"), APPENDED
        )
        changes = self.appended.verdicts.read_batch(batch).where(is_added_or_retracted)
        tables = self._base.plus(self.appended)
        affected = checkpoint(
            find_affected_assessments(
                build_prediction_frame(tables.merchants, self._config), changes
            )
        )
        recomputed = build_labelled_features(
            self._bearing_on(affected, tables), self._config, affected
        )
        self.rows.commit(recomputed, batch)

    def _bearing_on(self, assessments: DataFrame, tables: Tables) -> Tables:
        """Prune the tables for ``assessments`` with id and date filters pushed down to the scans."""
        min_date, max_date, timestamp_upper_bound = assessments.agg(
            date_sub(F.min(to_date("prediction_ts")), self._config.window_days),
            F.max(to_date("prediction_ts")),
            iso_string_upper_bound(F.max("prediction_ts")),
        ).first()
        pruned = dict(
            tables.where(
                build_range_filter("merchant_id", assessments.select("merchant_id"))
            ).items()
        )
        pruned[SALES] = pruned[SALES].where(
            col("event_date").between(min_date, max_date)
        )
        pruned[APP_EVENTS] = pruned[APP_EVENTS].where(
            col("event_timestamp") <= timestamp_upper_bound
        )
        return TableSet(pruned)

"""Streaming jobs that maintain the raw and cleaned activity logs."""

from pyspark.sql import DataFrame

from holdfast.operators.incremental import CleanEventLog
from holdfast.operators.validation import dedupe_deliveries
from holdfast.operators.warehouse import Warehouse
from holdfast.sources.batch_tables import AppendTable
from holdfast.sources.schemas import APP_EVENTS, MERCHANTS, from_records, to_records
from holdfast.sources.tables import TableSet
from holdfast.streaming.base import StreamJob


class DeliveryStream(StreamJob):
    """Ingests the at-least-once activity feed, storing valid events once and quarantining the rest.

    Deduplication keeps the earliest received delivery of each key, regardless of file order. The
    existing log's IDs are written once to a sorted table, so each micro-batch reads only the ID
    ranges near its own.
    """

    name = "app_event_intake"

    @property
    def warehouse(self) -> Warehouse:
        """The target warehouse. Known merchants are stored, or staged with all required fields."""
        staged_merchants_df = self.inputs.staged(MERCHANTS).dropna(
            subset=MERCHANTS.never_null
        )
        merchants_df = self.inputs.merchants.unionByName(
            staged_merchants_df.select(*MERCHANTS.columns)
        )
        stored_events_df = from_records(
            APP_EVENTS, to_records(APP_EVENTS, self._stored_ids.read())
        )
        base_tables = TableSet({MERCHANTS: merchants_df, APP_EVENTS: stored_events_df})
        return Warehouse(
            self.spark, self.folder, base_tables, specs=[APP_EVENTS], copy_base=False
        )

    @property
    def _stored_ids(self) -> AppendTable:
        path = f"{self.folder}/stored_ids"
        key = {"event_id": "bigint"}
        return AppendTable(self.spark, path, key, [*key], order_column="event_id")

    def source(self) -> DataFrame:
        return self._staged_stream(APP_EVENTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stored_ids.commit(
            self.inputs.app_events.repartitionByRange("event_id"), batch=0
        )
        self.warehouse.append(to_records(APP_EVENTS, dedupe_deliveries(batch_df)))

    def result(self) -> DataFrame:
        return self.warehouse.deliveries(APP_EVENTS)


class CleanEventStream(StreamJob):
    """Maintains the cleaned activity log.

    A late-arriving duplicate with a lower ID replaces the stored row.
    """

    name = "app_events_clean_live"

    @property
    def log(self) -> CleanEventLog:
        return CleanEventLog(self.spark, f"{self.folder}/events")

    def source(self) -> DataFrame:
        return self._stream(APP_EVENTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.log.rows.read().drop("change")

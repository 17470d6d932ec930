"""Base class for streaming jobs: sources, checkpointing and lifecycle."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.cleaning import (
    EVENT_KEY,
    dedupe_app_events,
    normalize_app_events,
    filter_timestamped_events,
)
from holdfast.runtime import resolve_output_dir
from holdfast.sources.batch_tables import AppendTable
from holdfast.sources.data_folder import DataFolder
from holdfast.sources.schemas import APP_EVENTS, CLEAN_EVENT_COLUMNS, TableSpec


class StreamJob(ABC):
    """Streams micro-batches from an input directory into tables under ``<out_dir>/<name>``.

    Spark replays an unfinished micro-batch with the same batch ID and rows, and table commits are
    idempotent per batch ID. A job restarted with the same ``out_dir`` therefore resumes with
    exactly-once semantics. To start from scratch, use a new ``out_dir``: the tables and the
    checkpoint must stay in sync.
    """

    name: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        max_files: int | None = None,
    ) -> None:
        self.spark = spark
        self.inputs = DataFolder(spark, data_dir)
        self.folder = f"{resolve_output_dir(spark, out_dir)}/{self.name}"
        self._max_files = max_files

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background with a trigger, e.g. ``processingTime="5 minutes"``."""
        writer = self.source().writeStream.foreachBatch(self.apply).outputMode("update")
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available files, then stop and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _stream(self, spec: TableSpec) -> DataFrame:
        return self.inputs.stream(spec.name, spec.schema, self._max_files)

    def _staged_stream(self, spec: TableSpec) -> DataFrame:
        return self.inputs.stream(spec.staged_name, spec.staged_schema, self._max_files)

    def _event_stream(self, *event_types: str) -> DataFrame:
        """Stream the key columns of normalized, timestamped app events of the given types."""
        events_df = normalize_app_events(self._stream(APP_EVENTS))
        return filter_timestamped_events(events_df, *event_types).select(*EVENT_KEY)

    def _event_ledger(self, **extra_columns: str) -> AppendTable:
        """Return the table of seen events, used to detect duplicates however late they arrive."""
        columns = {
            name: CLEAN_EVENT_COLUMNS[name] for name in EVENT_KEY
        } | extra_columns
        path = f"{self.folder}/seen_events"
        return AppendTable(
            self.spark,
            path,
            columns,
            EVENT_KEY,
            "event_timestamp",
            ranged_backfill=not extra_columns,
        )

    def _fresh_events(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a micro-batch, then record and return the events not seen before."""
        deduped_df = dedupe_app_events(events_df, range_by="event_timestamp")
        return self._event_ledger().append_new(deduped_df, batch_id)

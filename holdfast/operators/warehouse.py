"""Stored tables that ingest an at-least-once feed while enforcing their constraints."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from holdfast.operators.validation import (
    APPENDED,
    DELIVERY_KEY,
    ROW_KEY,
    UNKNOWN_MERCHANT,
    validate_deliveries,
)
from holdfast.runtime import run_concurrently, checkpoint
from holdfast.sources.batch_tables import KeyedTable
from holdfast.sources.delivered_tables import DeliveryTrackedTable
from holdfast.sources.pruning import build_range_filter
from holdfast.sources.schemas import (
    DELIVERY_COLUMNS,
    MERCHANTS,
    RECORD_COLUMNS,
    STORED_TABLES,
    TableSpec,
    from_records,
)
from holdfast.sources.tables import Tables

_VALIDATED_COLUMNS = {**DELIVERY_COLUMNS, "status": "string", **RECORD_COLUMNS}
_VALIDATION_LOG_COLUMNS = {**_VALIDATED_COLUMNS, "previous_status": "string"}
_BASE_BATCH_ID = 0


class Warehouse(Tables):
    """Tables loaded incrementally on top of ``base``, with a quarantine for rejected deliveries.

    Each batch is validated and committed to the validation log (``verdicts``) before it is applied
    to the tables. This acts as a write-ahead log, so the next run completes an interrupted one.
    Batch jobs can use ``path`` as their data folder.

    Regardless of batch boundaries and order, the final tables match loading the whole feed as one
    batch. A fact is released from quarantine when its merchant arrives, and an appended row is
    superseded by a delivery with the same key that was received earlier. The rows of ``base`` are
    immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: Tables,
        specs: Sequence[TableSpec] = STORED_TABLES,
        copy_base: bool = True,
    ) -> None:
        """Manage the tables in ``specs``. If ``copy_base`` is false, they hold only appended rows."""
        self.spark = spark
        self.specs = specs
        self.verdicts = KeyedTable(
            spark,
            f"{path}/verdicts",
            _VALIDATION_LOG_COLUMNS,
            DELIVERY_KEY,
            order_column="row_id",
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", _VALIDATED_COLUMNS, DELIVERY_KEY
        )
        self._base = base
        self._copy_base = copy_base
        self._tables = {spec: DeliveryTrackedTable(spark, path, spec) for spec in specs}

    def table(self, spec: TableSpec) -> DataFrame:
        return self._tables[spec].read().select(*spec.columns)

    def deliveries(self, spec: TableSpec) -> DataFrame:
        """Return one table's appended and quarantined deliveries, each with its ``status``."""
        return (
            from_records(spec, self.quarantine.read(), "delivery_id", "status")
            .unionByName(self._appended(spec).withColumn("status", lit(APPENDED)))
            .select("delivery_id", "status", *spec.columns)
        )

    def has_appended(self) -> bool:
        """Return whether any batch of deliveries has been ingested."""
        return self.verdicts.next_batch() > 0

    def append(self, deliveries: DataFrame) -> None:
        """Ingest deduplicated deliveries in the record schema, skipping any already processed."""
        self.settle()
        copy_tasks = [
            partial(self._copy, spec) for spec in self.specs if self._copy_base
        ]
        *_, validated = run_concurrently(
            self.spark, *copy_tasks, partial(self._new_verdicts, deliveries)
        )
        if validated is not None:
            self.verdicts.commit(
                validated, max(self.verdicts.next_batch(), _BASE_BATCH_ID + 1)
            )
            self.settle()

    def settle(self) -> None:
        """Apply the latest validation log batch to any table that has not committed it yet."""
        batch_id = self.verdicts.next_batch() - 1
        if all(
            table.next_batch() > batch_id
            for table in (self.quarantine, *self._tables.values())
        ):
            return
        validated = self.verdicts.read_batch(batch_id)
        is_accepted = col("status") == APPENDED
        superseded = validated.where(col("previous_status") == APPENDED)
        quarantine_changes = validated.where(
            ~is_accepted | isnotnull("previous_status")
        )

        def update_table(spec: TableSpec) -> None:
            inserts = from_records(spec, validated.where(is_accepted), "delivery_id")
            deletes = from_records(spec, superseded, "delivery_id")
            self._tables[spec].commit(
                inserts, batch_id, deletes if batch_id > _BASE_BATCH_ID + 1 else None
            )

        run_concurrently(
            self.spark,
            partial(
                self.quarantine.commit,
                quarantine_changes.withColumn("deleted", is_accepted),
                batch_id,
            ),
            *(partial(update_table, spec) for spec in self.specs),
        )

    def _appended(self, spec: TableSpec) -> DataFrame:
        return self._tables[spec].read().where("delivery_id IS NOT NULL")

    def _copy(self, spec: TableSpec) -> None:
        base_rows = self._base.table(spec).withColumn("delivery_id", lit(None))
        self._tables[spec].commit(base_rows, _BASE_BATCH_ID)

    def _new_verdicts(self, deliveries: DataFrame) -> DataFrame | None:
        """Return validation results for new deliveries and earlier ones whose status changes, if any."""
        deliveries = deliveries.withColumn("previous_status", lit(None).cast("string"))
        if not self.has_appended():
            return validate_deliveries(deliveries, self._base)

        # A redelivery has the same key, so one range scan finds both redeliveries and key conflicts.
        deliveries = checkpoint(deliveries)
        history = self.verdicts.read(
            where=build_range_filter("row_id", deliveries.select("row_id"))
        )
        new_deliveries = checkpoint(deliveries.join(history, DELIVERY_KEY, "left_anti"))
        first_arrivals = history.where(col("status").isin(APPENDED, UNKNOWN_MERCHANT))
        affected = first_arrivals.join(
            new_deliveries.select(ROW_KEY).distinct(), ROW_KEY
        )
        new_merchants = None
        if MERCHANTS in self.specs:
            orphans = self.quarantine.read().where(col("status") == UNKNOWN_MERCHANT)
            affected = affected.select(orphans.columns).union(orphans).distinct()
            new_merchants = self._appended(MERCHANTS)

        to_revalidate = affected.withColumn("previous_status", col("status")).select(
            new_deliveries.columns
        )
        validated = validate_deliveries(
            new_deliveries.union(to_revalidate), self._base, new_merchants
        )
        changed = checkpoint(validated.where("status IS DISTINCT FROM previous_status"))
        return None if changed.isEmpty() else changed

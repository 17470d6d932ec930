"""Append-only tables with per-delivery lineage."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.batch_tables import AppendTable
from holdfast.sources.schemas import TableSpec

_LINEAGE_COLUMNS = {"delivery_id": "bigint"}


class DeliveryTrackedTable:
    """A table that records each row's source ``delivery_id``, or null if it has none.

    Deliveries are rarely withdrawn, so withdrawn IDs are kept in a small, separate table. Reads
    therefore need no shuffle, regardless of the number of batches.
    """

    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec) -> None:
        self._rows = AppendTable(
            spark,
            f"{base_dir}/{spec.name}",
            _LINEAGE_COLUMNS | spec.columns,
            [spec.key],
        )
        self._withdrawn = AppendTable(
            spark,
            f"{base_dir}/withdrawn/{spec.name}",
            _LINEAGE_COLUMNS,
            [*_LINEAGE_COLUMNS],
        )

    def next_batch(self) -> int:
        return self._rows.next_batch()

    def read(self) -> DataFrame:
        df = self._rows.read()
        if self._withdrawn.next_batch() == 0:
            return df
        # A batch's withdrawals take effect only once its rows are also committed.
        return df.join(
            self._withdrawn.read(before=self.next_batch()), "delivery_id", "left_anti"
        )

    def commit(
        self, df: DataFrame, batch: int, withdrawn_df: DataFrame | None = None
    ) -> None:
        """Append ``df`` and soft-delete the deliveries in ``withdrawn_df`` as one atomic batch."""
        if withdrawn_df is not None and not withdrawn_df.isEmpty():
            self._withdrawn.commit(withdrawn_df, batch)
        self._rows.commit(df, batch)

"""Read and write Parquet tables with explicit schemas."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from holdfast.runtime import resolve_output_dir
from holdfast.sources.schemas import (
    APP_EVENTS,
    MERCHANTS,
    SALES,
    STORED_TABLES,
    SUBSCRIPTION_EVENTS,
    TableSpec,
)


class Tables(ABC):
    """Storage-agnostic access to the four stored tables, or a subset of them."""

    specs: Sequence[TableSpec] = STORED_TABLES

    @abstractmethod
    def table(self, spec: TableSpec) -> DataFrame:
        """Return the current rows of a table."""

    def items(self) -> list[tuple[TableSpec, DataFrame]]:
        return [(spec, self.table(spec)) for spec in self.specs]

    def only(self, *specs: TableSpec) -> "Tables":
        """Return only the given tables."""
        return TableSet({spec: self.table(spec) for spec in specs})

    def where(self, condition: Column) -> "Tables":
        """Filter every table by ``condition``, such as a predicate on ``merchant_id``."""
        return TableSet({spec: rows.where(condition) for spec, rows in self.items()})

    def plus(self, other: "Tables") -> "Tables":
        """Union each table with its counterpart in ``other``, without copying data."""
        dfs = dict(self.items())
        return TableSet(
            dfs | {s: dfs[s].unionByName(rows) for s, rows in other.items()}
        )

    @property
    def merchants(self) -> DataFrame:
        return self.table(MERCHANTS)

    @property
    def subscription_events(self) -> DataFrame:
        return self.table(SUBSCRIPTION_EVENTS)

    @property
    def app_events(self) -> DataFrame:
        return self.table(APP_EVENTS)

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES)


class TableSet(Tables):
    """Tables backed by existing DataFrames."""

    def __init__(self, dfs: Mapping[TableSpec, DataFrame]) -> None:
        self.specs = tuple(dfs)
        self._frames = dfs

    def table(self, spec: TableSpec) -> DataFrame:
        return self._frames[spec].select(*spec.columns)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table without schema inference. Later filters and projections are pushed down."""
    return spark.read.schema(schema).parquet(path)


def write_table(rows: DataFrame, path: str, *partition_by: str, **options: str) -> None:
    """Overwrite an entire table and add a ``_SUCCESS`` marker once all files are written."""
    options |= {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.options(**options).parquet(path, "overwrite", list(partition_by))


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance so small partitions produce few files and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by)


def publish_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire table and read it back."""
    write_table(
        rebalance_for_write(rows, *partition_by) if partition_by else rows,
        path,
        *partition_by,
    )
    return _read_with_same_schema(rows, path)


def checkpoint_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet: slower than ``checkpoint``, but with accurate size stats.

    Spark never cleans up these files, so do not use this for streaming micro-batches.
    """
    return publish_table(rows, resolve_output_dir(rows.sparkSession, None))


def overwrite_partition(
    rows: DataFrame, path: str, column: str, partition_date: date
) -> DataFrame:
    """Overwrite one date partition with that date's ``rows``, even if there are none.

    Returns the entire table, read back from storage.
    """
    write_table(
        rows.where(rows[column] == partition_date).drop(column),
        f"{path}/{column}={partition_date}",
    )
    return _read_with_same_schema(rows, path)


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace the temp view ``name`` and return ``rows``."""
    rows.createOrReplaceTempView(name)
    return rows


def _read_with_same_schema(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )

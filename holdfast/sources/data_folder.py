"""Batch and streaming readers for a job's input directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import create_small_df
from holdfast.sources.csv_files import csv_path, read_csv
from holdfast.sources.delivered_tables import DeliveryTrackedTable
from holdfast.sources.files import exists
from holdfast.sources.schemas import CSV_LINE_COLUMNS, TableSpec, to_ddl
from holdfast.sources.sizing import scan_with_small_splits
from holdfast.sources.tables import Tables, read_table


class DataFolder(Tables):
    """A read-only input directory with one ``<table>.parquet`` file or directory per table.

    Batch jobs can also read a stored table from ``<table>.csv``, or from a ``<table>`` directory
    written by a warehouse.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def table(self, spec: TableSpec) -> DataFrame:
        if exists(self.spark, f"{self.path}/{spec.name}.parquet"):
            return self._read(spec.name, spec.schema).selectExpr(*spec.columns)
        if exists(self.spark, csv_path(spec, self.path)):
            return read_csv(self.spark, spec, self.path)
        tracked_table = DeliveryTrackedTable(self.spark, self.path, spec)
        if tracked_table.next_batch() == 0:
            raise FileNotFoundError(f"{self.path} holds no table {spec.name}")
        return tracked_table.read().select(*spec.columns)

    def staged(self, spec: TableSpec) -> DataFrame:
        """Read a table's unvalidated staged deliveries. The result is empty if none were staged."""
        if not exists(self.spark, f"{self.path}/{spec.staged_name}.parquet"):
            return create_small_df(self.spark, [], spec.staged_schema)
        return self._read(spec.staged_name, spec.staged_schema)

    def csv_lines(self) -> DataFrame:
        """Read raw CSV records along with their source file and target table."""
        return self._read("raw_csv_lines", to_ddl(CSV_LINE_COLUMNS))

    def stream(self, name: str, schema: str, max_files: int | None = None) -> DataFrame:
        """Read a table's files as a stream, oldest first."""
        if not exists(self.spark, f"{self.path}/{name}.parquet"):
            raise FileNotFoundError(
                f"{self.path} holds no {name}.parquet to stream from"
            )
        reader = self.spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # By default Spark skips files more than a week older than the newest one it has seen. It
        # also treats a plain path as a directory, whereas a glob can match a single file too.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.path}/{{{name}.parquet}}"
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}.parquet"
        return scan_with_small_splits(
            self.spark, lambda spark: read_table(spark, path, schema)
        )

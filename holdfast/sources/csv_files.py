"""Lossless CSV export and import of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.schemas import TableSpec

# Follow RFC 4180: double quotes instead of backslash-escaping them, and keep surrounding spaces.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, so a NUL next to a quote would be consumed as an escape character.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

# Multiline CSV files are not splittable, so cap the file size to bound each read task.
ROWS_PER_FILE = 1_000_000


def csv_path(spec: TableSpec, folder: str) -> str:
    return f"{folder}/{spec.name}.csv"


def write_csv(rows: DataFrame, spec: TableSpec, folder: str) -> None:
    """Overwrite a table's CSV files in ``folder``. Nulls and empty strings become empty fields."""
    writer = rows.select(*spec.columns).write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(csv_path(spec, folder), mode="overwrite", emptyValue="", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read a table's CSV files with its declared schema, failing on malformed records."""
    path = csv_path(spec, folder)
    return spark.read.csv(
        path, spec.schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )

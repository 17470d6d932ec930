"""Helpers for building data folders from inline test rows."""

import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources.schemas import CSV_LINE_COLUMNS, DELIVERY_COLUMNS, STORED_TABLES

Rows = Iterable[Sequence[Any]]

TABLE_COLUMNS = {
    **{spec.name: spec.columns for spec in STORED_TABLES},
    **{
        spec.staged_name: {**DELIVERY_COLUMNS, **spec.columns} for spec in STORED_TABLES
    },
    "raw_csv_lines": CSV_LINE_COLUMNS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Dates and timestamps may be passed as ISO strings.
    """
    columns = TABLE_COLUMNS[table_name]

    def parse_value(value: Any, data_type: str) -> Any:
        return (
            _TEXT_PARSERS.get(data_type, str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {
            column: parse_value(value, columns[column])
            for column, value in zip(columns, row, strict=True)
        }
        for row in rows
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    return pa.Table.from_pylist(records, schema)


def append_table_file(data_dir: Path | str, table_name: str, rows: Rows) -> None:
    """Append a Parquet file to a table, with the latest mtime so that a stream reads it last."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(build_arrow_table(table_name, rows), file_path)
    os.utime(file_path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))


def create_data_folder(data_dir: Path, **tables: Rows) -> str:
    """Write the given tables to a data folder and return its path. Other tables are created empty."""
    assert set(tables) <= set(TABLE_COLUMNS)
    for table_name in TABLE_COLUMNS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)

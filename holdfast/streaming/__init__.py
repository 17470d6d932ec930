"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can arrive weeks late and duplicates after any delay, and both must be handled correctly. A
watermark would drop them, and without one the state store would grow as large as the event log.
Most jobs therefore keep their state in month-partitioned tables: each micro-batch reads only the
affected months and writes only the changed rows.

The ``.sql`` files in this package define the expected final tables as DuckDB queries; see
:mod:`holdfast.expected_sql`.
"""

"""Jobs that load, append, merge and export the source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.operators import incremental, validation
from holdfast.operators.warehouse import Warehouse
from holdfast.runtime import run_concurrently, resolve_output_dir
from holdfast.sources.csv_files import read_csv, write_csv
from holdfast.sources.data_folder import DataFolder
from holdfast.sources.schemas import (
    APP_EVENTS,
    MERCHANTS,
    RECORD_COLUMNS,
    STORED_TABLES,
    TableSpec,
    from_records,
    to_records,
    union_all,
)
from holdfast.sources.tables import TableSet, publish_table


def load_raw_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw CSV records into the four typed tables and quarantine those that fail validation.

    Overwrites any previous load. Each loaded row retains its source ``line_id``. Returns the
    status of every line, plus the stored values for loaded lines.
    """
    load_dir = f"{resolve_output_dir(spark, out_dir)}/loaded"
    validated_lines = validation.validate_csv_lines(
        DataFolder(spark, data_dir).csv_lines()
    )
    # Materialise the validation results as Parquet so each write below benefits from column pruning.
    validation_results = publish_table(validated_lines, f"{load_dir}/line_verdicts")
    status = col("status")

    def load_table(spec: TableSpec) -> DataFrame:
        valid_df = from_records(
            spec, validation_results.where(status == validation.LOADED), "line_id"
        )
        stored_df = publish_table(valid_df, f"{load_dir}/{spec.name}.parquet")
        return to_records(spec, stored_df).withColumn("status", lit(validation.LOADED))

    rejected_df = validation_results.where(
        ~status.isin(validation.LOADED, validation.HEADER)
    ).select("line_id", "file_name", "table_name", "line", "status")
    quarantined_df, *loaded_dfs = run_concurrently(
        spark,
        partial(publish_table, rejected_df, f"{load_dir}/quarantined_lines"),
        *(partial(load_table, spec) for spec in STORED_TABLES),
    )
    headers_df = validation_results.where(status == validation.HEADER).select(
        rejected_df.columns
    )
    _, *value_cols = RECORD_COLUMNS
    return (
        union_all(loaded_dfs)
        .unionByName(quarantined_df.unionByName(headers_df), allowMissingColumns=True)
        .select("line_id", "table_name", "status", *value_cols)
    )


def export_raw_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each source table to a directory of CSV files and return the records read back.

    Overwrites any previous export. The round trip is lossless, except that empty strings and nulls
    become indistinguishable.
    """
    export_dir = f"{resolve_output_dir(spark, out_dir)}/csv"
    tables = DataFolder(spark, data_dir).items()
    run_concurrently(
        spark, *(partial(write_csv, df, spec, export_dir) for spec, df in tables)
    )
    return union_all(
        to_records(spec, read_csv(spark, spec, export_dir)) for spec in STORED_TABLES
    )


def append_staged_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid staged records to copies of the source tables and quarantine the rest.

    The job is idempotent: a rerun never drops or duplicates rows, even after an interruption.
    Returns the validation status of each delivery.
    """
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(
        spark, f"{resolve_output_dir(spark, out_dir)}/warehouse", source
    )
    warehouse.append(validation.read_staged_records(source))
    return warehouse.verdicts.read().select(
        "table_name", "delivery_id", "row_id", "status"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint if the staged rows were loaded without validation."""
    source = DataFolder(spark, data_dir)
    staged = {
        spec: validation.dedupe_deliveries(source.staged(spec))
        for spec in STORED_TABLES
    }
    return validation.count_violations(source.plus(TableSet(staged)))


def upsert_merchants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged merchant records into a copy of the merchant table, keeping the latest version.

    Records without an ID or install date are quarantined. Returns the table with each row's
    change type.
    """
    source = DataFolder(spark, data_dir)
    table = incremental.MerchantTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/merchants"
    )
    table.build(source.merchants)
    table.upsert(source.staged(MERCHANTS))
    return incremental.classify_merchant_changes(source.merchants, table.rows.read())


def merge_clean_app_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned app event log, then merge in valid staged events, including late arrivals.

    Returns the merged log with each row marked as kept, replaced or inserted.
    """
    source = DataFolder(spark, data_dir)
    base_tables = source.only(MERCHANTS, APP_EVENTS)
    event_log = incremental.CleanEventLog(
        spark, f"{resolve_output_dir(spark, out_dir)}/app_events_clean"
    )
    staged_records = validation.read_staged_records(source, base_tables.specs)
    _, validation_results = run_concurrently(
        spark,
        lambda: event_log.build(base_tables.app_events),
        lambda: validation.validate_deliveries(staged_records, base_tables),
    )
    event_log.merge(
        validation.get_accepted_rows(validation_results).app_events,
        event_log.rows.next_batch(),
    )
    return event_log.rows.read()

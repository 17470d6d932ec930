"""Validation of incoming rows against primary key, foreign key and not-null constraints.

Everything here uses the shared record schema, so one set of stages validates all four tables.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from holdfast.functions.csv_text import field_text, split_record, parse_typed_value
from holdfast.operators.skew import lookup_join
from holdfast.runtime import run_concurrently, checkpoint, create_small_df
from holdfast.sources.data_folder import DataFolder
from holdfast.sources.pruning import build_range_filter
from holdfast.sources.schemas import (
    FACT_TABLES,
    MERCHANTS,
    RECORD_COLUMNS,
    STORED_TABLES,
    TableSpec,
    from_records,
    to_records,
    union_all,
)
from holdfast.sources.tables import Tables, TableSet

HEADER = "header"
MALFORMED = "malformed"
MISSING_VALUE = "missing_value"
ALREADY_STORED = "already_stored"
DUPLICATE_KEY = "duplicate_key"
UNKNOWN_MERCHANT = "unknown_merchant"
APPENDED = "appended"
LOADED = "loaded"

DELIVERY_KEY = ["table_name", "delivery_id"]
ROW_KEY = ["table_name", "row_id"]


def dedupe_deliveries(staged: DataFrame) -> DataFrame:
    """Deduplicate the at-least-once feed. Redeliveries are identical in every column."""
    return staged.distinct()


def read_staged_records(
    folder: DataFolder, specs: Sequence[TableSpec] = STORED_TABLES
) -> DataFrame:
    """Read the deduplicated deliveries for the given tables, in the record schema."""
    return dedupe_deliveries(
        union_all(to_records(spec, folder.staged(spec)) for spec in specs)
    )


def validate_deliveries(
    deliveries: DataFrame,
    stored_tables: Tables,
    extra_merchants: DataFrame | None = None,
) -> DataFrame:
    """Add a ``status`` to each delivered record: ``appended``, or the rejection reason.

    Facts may reference a merchant in ``stored_tables``, ``deliveries`` or ``extra_merchants``.
    """
    pending = deliveries.withColumn("status", lit(None).cast("string"))
    arrival_order = struct("received_at", "delivery_id")
    known_merchants = (
        [stored_tables.merchants]
        if extra_merchants is None
        else [stored_tables.merchants, extra_merchants]
    )
    return _assign_status(
        pending,
        "delivery_id",
        arrival_order,
        APPENDED,
        stored_tables.items(),
        known_merchants,
    )


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV line into the record schema and add its validation ``status``."""
    return _assign_status(_parse_lines(lines), "line_id", col("line_id"), LOADED)


def get_accepted_rows(validated: DataFrame) -> Tables:
    """Return the deliveries that passed validation, converted to their own tables' schemas."""
    accepted = validated.where(col("status") == APPENDED)
    return TableSet({spec: from_records(spec, accepted) for spec in STORED_TABLES})


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into records, setting ``status`` only for headers and malformed lines.

    The field-to-column mapping is looked up by each line's table, so one scan parses all four.
    """
    field_indexes: dict[str, dict[TableSpec, int]] = {
        "row_id": dict.fromkeys(STORED_TABLES, 0)
    }
    optional_columns = {}
    for spec in STORED_TABLES:
        for index, name in enumerate(spec.columns):
            if name in RECORD_COLUMNS:
                field_indexes.setdefault(name, {})[spec] = index
        *_, last_column = spec.columns
        if last_column in spec.defaults:
            optional_columns[spec] = last_column

    raw_fields = lines.withColumn("_fields", split_record(col("line"))).withColumns(
        {
            name: field_text(get("_fields", _lookup_by_table(indexes)))
            for name, indexes in field_indexes.items()
        }
    )
    typed_columns = {
        name: parse_typed_value(col(name), data_type)
        for name, data_type in RECORD_COLUMNS.items()
        if data_type != "string"
    }
    n_omitted = _lookup_by_table(
        {spec: len(spec.columns) for spec in STORED_TABLES}
    ) - size("_fields")
    is_well_formed = n_omitted.between(
        0, zeroifnull(_lookup_by_table(dict.fromkeys(optional_columns, 1)))
    )
    for name, value in typed_columns.items():
        is_well_formed &= isnull(name) | value.isNotNull()
    for spec, last_column in optional_columns.items():
        default = when(
            n_omitted == 1, _lookup_by_table({spec: spec.defaults[last_column]})
        )
        typed_columns[last_column] = coalesce(default, typed_columns[last_column])

    header = _lookup_by_table({spec: ",".join(spec.columns) for spec in STORED_TABLES})
    status = (
        when(col("line") == header, HEADER)
        .when(is_well_formed, None)
        .otherwise(MALFORMED)
    )
    return raw_fields.withColumns({"status": status, **typed_columns}).drop("_fields")


def _lookup_by_table(values: Mapping[TableSpec, str | float]) -> Column:
    """Map each record's table to its entry in ``values``, or null if it has none."""
    cases = " ".join(
        f"WHEN '{spec.name}' THEN {value!r}" for spec, value in values.items()
    )
    return expr(f"CASE table_name {cases} END")


def _is_missing_required_value() -> Column:
    table_conditions = (
        f"table_name = '{spec.name}' AND ({' OR '.join(f'{c} IS NULL' for c in spec.required)})"
        for spec in STORED_TABLES
    )
    return expr(" OR ".join(["row_id IS NULL", *table_conditions]))


def _assign_status(
    records: DataFrame,
    record_id: str,
    arrival_order: Column,
    accepted_status: str,
    stored_tables: Sequence[tuple[TableSpec, DataFrame]] = (),
    known_merchants: Sequence[DataFrame] = (),
) -> DataFrame:
    """Fill in each null ``status``. Among duplicate keys, the lowest ``arrival_order`` wins."""
    missing_value_status = when(_is_missing_required_value(), MISSING_VALUE)
    records = checkpoint(
        records.withColumn("status", coalesce("status", missing_value_status))
    )
    candidates = records.where("status IS NULL")

    def build_key_lookup() -> DataFrame:
        """Return each key's first arrival and whether it is already stored, which takes precedence."""
        keys = candidates.select(
            *ROW_KEY, arrival_order.alias("_arrival"), lit(False).alias("_stored")
        )
        if stored_tables:
            keys = keys.unionByName(
                _find_existing_keys(candidates, stored_tables), allowMissingColumns=True
            )
        first_arrival = F.min("_arrival").alias("_first")
        return checkpoint(
            keys.groupBy(ROW_KEY).agg(first_arrival, F.max("_stored").alias("_stored"))
        )

    def build_merchant_lookup() -> DataFrame:
        delivered_merchants = candidates.where(col("table_name") == MERCHANTS.name)
        merchant_ids = union_all(
            df.select("merchant_id") for df in (delivered_merchants, *known_merchants)
        )
        return checkpoint(merchant_ids.distinct().withColumn("_known", lit(True)))

    key_lookup, merchant_lookup = run_concurrently(
        records.sparkSession, build_key_lookup, build_merchant_lookup
    )
    joined = lookup_join(records, key_lookup, ROW_KEY, record_id, "left")
    joined = lookup_join(
        joined, merchant_lookup, "merchant_id", record_id, "left", sized_like=records
    )
    constraint_status = (
        when(col("_stored"), ALREADY_STORED)
        .when(col("_first") != arrival_order, DUPLICATE_KEY)
        .when(isnull("_known"), UNKNOWN_MERCHANT)
        .otherwise(accepted_status)
    )
    return joined.withColumn("status", coalesce("status", constraint_status)).select(
        records.columns
    )


def _find_existing_keys(
    records: DataFrame, stored_tables: Sequence[tuple[TableSpec, DataFrame]]
) -> DataFrame:
    """Return the incoming keys that are already stored. Only nearby key ranges are read and shuffled."""

    def read_keys_in_range(spec: TableSpec, stored_df: DataFrame) -> DataFrame:
        incoming_ids = records.where(col("table_name") == spec.name).select("row_id")
        return to_records(
            spec, stored_df.where(build_range_filter(spec.key, incoming_ids))
        ).select(ROW_KEY)

    keys_in_range = run_concurrently(
        records.sparkSession,
        *(partial(read_keys_in_range, *table) for table in stored_tables),
    )
    existing_keys = union_all(keys_in_range).join(
        records.select(ROW_KEY).distinct(), ROW_KEY, "left_semi"
    )
    return existing_keys.withColumn("_stored", lit(True))


def count_violations(tables: Tables) -> DataFrame:
    """Count the rows violating each primary key, foreign key and not-null rule, including zeros."""
    records = union_all(to_records(spec, df) for spec, df in tables.items())
    required_columns = sorted(
        {name for spec in STORED_TABLES for name in spec.required}
    )
    null_counts = ", ".join(f"'{name}', sum({name})" for name in required_columns)
    # Count distinct keys with one bitmap per 64 ids, so consecutive ids compress before the shuffle.
    table_stats = (
        records.groupBy("table_name", shiftright("row_id", 6))
        .agg(
            count("*").alias("n"),
            expr("bit_or(shiftleft(1L, int(row_id & 63))) AS key_bits"),
            *(count_if(isnull(name)).alias(name) for name in required_columns),
        )
        .groupBy("table_name")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("coalesce(sum(bit_count(key_bits)), 0) AS n_keys"),
            expr(f"map({null_counts}) AS n_null"),
        )
    )
    orphan_counts = (
        records.where(f"table_name != '{MERCHANTS.name}' AND merchant_id IS NOT NULL")
        .groupBy("table_name", "merchant_id")
        .count()
        .join(
            tables.merchants.select("merchant_id").distinct(),
            "merchant_id",
            "left_anti",
        )
        .groupBy("table_name")
        .agg(F.sum("count").alias("n_orphans"))
    )
    rules = create_small_df(
        records.sparkSession,
        [(spec.name, "primary_key", spec.key) for spec in STORED_TABLES]
        + [(spec.name, "foreign_key", "merchant_id") for spec in FACT_TABLES]
        + [
            (spec.name, "not_null", name)
            for spec in STORED_TABLES
            for name in spec.required
        ],
        "table_name string, rule string, column_name string",
    )
    return (
        rules.join(table_stats, "table_name", "left")
        .join(orphan_counts, "table_name", "left")
        .selectExpr(
            *rules.columns,
            "coalesce(n_rows, 0) AS n_rows",
            """coalesce(CASE rule WHEN 'primary_key' THEN n_rows - n_keys
                                  WHEN 'foreign_key' THEN n_orphans
                                  ELSE n_null[column_name] END, 0) AS n_violations""",
        )
    )

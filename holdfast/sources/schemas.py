"""Table schemas: columns, primary keys, NOT NULL constraints and defaults."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The definition of a stored table.

    The first column is the primary key. ``required`` lists the other non-nullable columns.
    """

    name: str
    staged_name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    defaults: Mapping[str, float] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def never_null(self) -> tuple[str, ...]:
        return (self.key, *self.required)

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def staged_schema(self) -> str:
        return to_ddl({**DELIVERY_COLUMNS, **self.columns})


DELIVERY_COLUMNS = {"delivery_id": "bigint", "received_at": "timestamp_ntz"}

MERCHANTS = TableSpec(
    "dim_merchants",
    "staged_merchants",
    {
        "merchant_id": "bigint",
        "install_date": "date",
        "country": "string",
        "acquisition_channel": "string",
        "industry": "string",
        "is_active": "int",
    },
    required=("install_date",),
    defaults={"is_active": 1},
)
SUBSCRIPTION_EVENTS = TableSpec(
    "fact_subscription_events",
    "staged_subscription_events",
    {
        "event_id": "bigint",
        "merchant_id": "bigint",
        "event_timestamp": "string",
        "event_type": "string",
        "monthly_price": "double",
        "plan_code_raw": "string",
    },
    required=("merchant_id", "event_timestamp", "event_type"),
)
APP_EVENTS = TableSpec(
    "fact_app_events",
    "staged_app_events",
    {
        "event_id": "bigint",
        "merchant_id": "bigint",
        "event_timestamp": "string",
        "event_type": "string",
        "metadata": "string",
    },
    required=("merchant_id", "event_timestamp", "event_type"),
)
SALES = TableSpec(
    "fact_recovered_sales_daily",
    "staged_recovered_sales",
    {
        "id": "bigint",
        "merchant_id": "bigint",
        "event_date": "date",
        "recovered_sales_nzd": "double",
    },
    required=("merchant_id", "event_date", "recovered_sales_nzd"),
    defaults={"recovered_sales_nzd": 0.0},
)

FACT_TABLES = (SUBSCRIPTION_EVENTS, APP_EVENTS, SALES)
STORED_TABLES = (MERCHANTS, *FACT_TABLES)

# A unified schema that fits rows from any stored table, so one job can validate all four.
RECORD_COLUMNS = {"table_name": "string", "row_id": "bigint"} | {
    name: data_type
    for spec in STORED_TABLES
    for name, data_type in spec.columns.items()
    if name != spec.key or spec is MERCHANTS
}

CSV_LINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "table_name": "string",
    "line": "string",
}

CLEAN_EVENT_COLUMNS = {
    "merchant_id": "bigint",
    "event_timestamp": "timestamp_ntz",
    "event_type": "string",
    "event_id": "bigint",
    "metadata": "string",
}

FEATURE_TABLE = "merchant_health_features"
FEATURE_COLUMNS = {
    "merchant_id": "bigint",
    "install_date": "date",
    "prediction_ts": "timestamp_ntz",
    "label_ts": "timestamp_ntz",
    "country": "string",
    "acquisition_channel": "string",
    "industry": "string",
    "is_pro_by_pred": "int",
    "dashboard_views_30d": "bigint",
    "sms_sent_30d": "bigint",
    "sms_failed_30d": "bigint",
    "integration_errors_30d": "bigint",
    "sms_fail_rate_30d": "double",
    "days_since_last_dashboard": "bigint",
    "recovered_sales_30d": "double",
    "roi_ratio_30d": "double",
    "churn_by_90": "int",
}

# The churn model's features, in model input order, and its label.
NUMERIC_FEATURES = (
    "dashboard_views_30d",
    "sms_sent_30d",
    "sms_failed_30d",
    "integration_errors_30d",
    "sms_fail_rate_30d",
    "days_since_last_dashboard",
    "recovered_sales_30d",
    "roi_ratio_30d",
)
CATEGORICAL_FEATURES = ("country", "acquisition_channel", "industry")
LABEL = "churn_by_90"


def to_records(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Convert a table's rows to the unified record schema, keeping undeclared columns first.

    Columns missing from ``df`` get their default value. Explicit nulls are preserved.
    """
    column_exprs = {
        c: c if c in df.columns else spec.defaults.get(c, "NULL") for c in spec.columns
    }
    column_exprs |= {"table_name": f"'{spec.name}'", "row_id": column_exprs[spec.key]}
    return df.selectExpr(
        *(name for name in df.columns if name not in column_exprs),
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in RECORD_COLUMNS.items()
        ),
    )


def from_records(
    spec: TableSpec, records_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select one table's records in that table's schema, followed by ``extra_columns``."""
    _, *value_columns = spec.columns
    return records_df.where(f"table_name = '{spec.name}'").selectExpr(
        f"row_id AS {spec.key}", *value_columns, *extra_columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)

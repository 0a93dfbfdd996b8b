"""Table names and source schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIM_CUSTOMERS = "dim_customers"
FCT_ORDERS = "fct_orders"
FACT_RATES = "fct_orders_rates"
ORDER_FILE_MANIFEST = "order_file_manifest"
TABLE_KEYS = {DIM_CUSTOMERS: "customer_id", FCT_ORDERS: "order_id"}
APPLIED_CHANGES = {table: f"{table}_changes" for table in TABLE_KEYS}

# Raw dates stay strings, because the audits distinguish empty dates from unparseable ones.
CUSTOMER_SCHEMA = {
    "customer_id": "bigint",
    "full_name": "string",
    "email": "string",
    "phone": "string",
    "signup_date": "string",
}
ORDER_SCHEMA = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "string",
    "total_amount": "double",
    "currency": "string",
    "status": "string",
}
RATE_SCHEMA = {"currency": "string", "rate_to_usd": "double", "date": "string"}
CHANGE_SCHEMA = {
    "update_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
EXPORT_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

SOURCE_TABLES = {
    "raw_customers": CUSTOMER_SCHEMA,
    "raw_orders": ORDER_SCHEMA,
    "exchange_rates": RATE_SCHEMA,
    "rate_corrections": {
        "correction_id": "bigint",
        "published_at": "timestamp_ntz",
        **RATE_SCHEMA,
    },
    "customer_updates": CHANGE_SCHEMA | CUSTOMER_SCHEMA,
    "order_updates": CHANGE_SCHEMA | ORDER_SCHEMA,
    "customer_export_lines": EXPORT_LINE_SCHEMA,
    "order_export_lines": EXPORT_LINE_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when a source table is missing required columns."""


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a source table to its declared types. Extra columns pass through; missing ones raise an error."""
    expected_types = SOURCE_TABLES[table]
    actual_types = dict(df.dtypes)
    missing = [name for name in expected_types if name not in actual_types]
    if missing:
        raise MissingColumnsError(f"{table} lacks the column(s) {', '.join(missing)}")
    casts = {
        name: F.col(name).cast(data_type)
        for name, data_type in expected_types.items()
        if actual_types[name] != data_type
    }
    return df.withColumns(casts) if casts else df

"""Schemas and readers for the platform's input tables."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes an operational table name ("customers" or "orders") and returns its current rows.
Extract = Callable[[str], DataFrame]

_CUSTOMER_SCHEMA = "customer_id bigint, name string, email string, phone string, city string, created_at timestamp"
_ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, product_name string, quantity int, "
    "amount decimal(12,2), order_date date, created_at timestamp"
)
_REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, username string, method string, "
    "resource string, customer_id bigint, body string, password_ok boolean"
)
_LINEAGE_SCHEMA = "_ingested_at timestamp, _source_system string"

SCHEMAS = {
    "shop_customers": _CUSTOMER_SCHEMA,
    "shop_orders": _ORDER_SCHEMA,
    "customers_raw": f"{_CUSTOMER_SCHEMA}, {_LINEAGE_SCHEMA}",
    "orders_raw": f"{_ORDER_SCHEMA}, {_LINEAGE_SCHEMA}",
    "app_users": "id bigint, username string, role string, created_at timestamp",
    "api_requests": _REQUEST_SCHEMA,
    "api_backlog": f"{_REQUEST_SCHEMA}, customer_ref bigint",
    "action_log": (
        "id bigint, username string, role string, action string, resource string, "
        "detail string, status_code int, created_at timestamp"
    ),
    "table_accesses": (
        "access_id bigint, accessed_at timestamp, username string, member_of array<string>, "
        "table_name string, privilege string"
    ),
    "count_history": (
        "catalog_name string, audit_ts timestamp, run_user string, table_name string, "
        "row_count bigint"
    ),
    "check_history": (
        "catalog_name string, check_name string, entity string, failed_records bigint, "
        "status string, severity string, run_ts timestamp"
    ),
    "incident_log": (
        "incident_id bigint, catalog_name string, detected_at timestamp, severity string, "
        "source string, title string, detail string, status string, risk_score int, "
        "dq_fail_count int"
    ),
    "metric_samples": (
        "catalog_name string, metric string, ts timestamp, value decimal(12,2), "
        "received_at timestamp"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing. Other errors propagate."""
    try:
        return read_input(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_literal_df(spark, [], SCHEMAS[name])


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, data_dir, name) for name in names]


def read_landed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw landed customer and order records."""
    return read_inputs(spark, data_dir, "customers_raw", "orders_raw")


def make_file_extract(
    spark: SparkSession, data_dir: str, name_template: str = "shop_{}"
) -> Extract:
    """Create an extract that reads the operational tables from files, by default their exports."""
    return lambda entity: read_input(spark, data_dir, name_template.format(entity))


def filter_created_before(extract: Extract, cutoff: datetime | None) -> Extract:
    """Restrict ``extract`` to rows created before ``cutoff``, if one is given."""
    if cutoff is None:
        return extract
    return lambda entity: extract(entity).where(F.col("created_at") < cutoff)


def read_input_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema of the input table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(source_dir)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. model parameters) without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Helpers for building test tables and comparing results with each other or with reference SQL."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.sources.inputs import SCHEMAS


def at(day: int = 1, hour: int = 0, minute: float = 0) -> datetime:
    """Return a UTC timestamp where day 1 is 1 June 2025 and day 0 is 31 May."""
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(
        days=day - 1, hours=hour, minutes=minute
    )


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input schema. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values: scalars if exactly one column is given, otherwise tuples."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns or "*"))]
    return sorted(
        [row[0] for row in rows] if len(columns) == 1 else rows, key=_sort_key
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to a column value, or a tuple for multiple columns. Keys must be unique."""
    pairs = [
        (row[0], row[1] if len(row) == 2 else row[1:])
        for row in values(df, key, *columns)
    ]
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def count_file_scans(path_pattern: str, plans: Iterable[str]) -> int:
    """Count the file scans in ``plans`` whose location matches the regex ``path_pattern``."""
    return len(re.findall(f"FileScan.*Location.*{path_pattern}", "\n".join(plans)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    fields_floats_last = sorted(
        tables[0].schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields_floats_last]
    left, right = (
        sorted(data.select(columns).to_pylist(), key=_sort_key) for data in tables
    )
    for actual_row, expected_row in zip(left, right, strict=True):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, Sequence) and not isinstance(value, str):
        return (1, *map(_sort_key, value))
    return (1, value)


def money(amount: str | int) -> Decimal:
    """Return a monetary amount as an exact Decimal."""
    return Decimal(amount)

"""Helpers for building small exports and comparing results. All test data is synthetic."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stockyard.sources.tables import FILE_SCHEMAS

# Use a time zone with daylight saving to expose any dependence on the session time zone.
TIME_ZONE = "America/Sao_Paulo"

# Make Spark plan tiny inputs like large ones: disable automatic broadcast joins and keep
# multiple shuffle partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Lower the AQE thresholds so that a few thousand rows with one key trigger skew join handling.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def arrow_schema(name: str) -> pa.Schema:
    """Convert an export file's declared schema to Arrow without a Spark session."""
    ddl = FILE_SCHEMAS[name].replace("timestamp_ntz", "timestamp").replace(":", "")
    ddl = re.sub(r"array<struct<(.*)>>", r"struct(\1)[]", ddl).replace(
        "array<string>", "text[]"
    )
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE declared ({ddl})")
        return connection.sql("FROM declared").to_arrow_table().schema


SCHEMAS = {name: arrow_schema(name) for name in FILE_SCHEMAS}


def _coerce_value(value, dtype: pa.DataType):
    if value is None:
        return None
    if pa.types.is_list(dtype):
        return [_coerce_value(item, dtype.value_type) for item in value]
    if pa.types.is_struct(dtype):
        return {
            f.name: _coerce_value(item, f.type)
            for f, item in zip(dtype, value, strict=True)
        }
    if pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(dtype):
        return (date if dtype == pa.date32() else datetime).fromisoformat(value)
    return value


def add_file(folder: Path | str, name: str, table_rows: Iterable[Sequence]) -> Path:
    """Append one Parquet file to a table. Dates may be strings, and decimals strings or numbers."""
    schema = SCHEMAS[name]
    records = [_coerce_value(row, pa.struct(schema)) for row in table_rows]
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    file_path = table_folder / f"{uuid.uuid4()}.parquet"
    temp_path = file_path.with_name(f".{file_path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    return temp_path.rename(file_path)


def write_export(folder: Path, **tables: Iterable[Sequence]) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def make_warehouse(key, name="W", region=1, at=(None, None)):
    return (key, name, "Street", *at, region)


def make_zone(key, warehouse_id=1, name=None, capacity=1000):
    return (key, warehouse_id, name or f"Z{key}", capacity)


def make_employee(
    key,
    name=None,
    warehouse_id=1,
    boss=None,
    salary=None,
    category="Vendedor",
    region=1,
):
    personal_fields = (f"card {key}", name or f"E{key}", None, "tax")
    return (
        key,
        *personal_fields,
        salary,
        category,
        "1980-01-01",
        warehouse_id,
        boss,
        region,
    )


def make_product(key, name=None, cost=None, price=None, history=None):
    return (key, name or f"P{key}", None, cost, price, None, history)


def order(key, seller=1, day="2019-01-01", status="Processada", customer=1):
    return (key, day, customer, seller, status)


def make_dispatch_note(key, order_id, day, time=None, by=1, transports=None):
    return (key, day, time, by, order_id, transports)


def make_insert(row_id, table, batch=None, minute=0, **literals):
    """Build a raw ``incoming_rows`` record. A literal of None is an explicit null."""
    received_at = datetime(2020, 4, 1) + timedelta(minutes=minute)
    values = [None if value is None else str(value) for value in literals.values()]
    return (
        row_id,
        row_id if batch is None else batch,
        received_at,
        table,
        list(literals),
        values,
    )


def make_employee_insert(row_id, key, batch=None, **literals):
    required_fields = {
        "employee_id": key,
        "citizen_card": f"card {key}",
        "name": "N",
        "tax_id": "T",
        "category": "C",
        "birth_date": "1990-01-01",
        "warehouse_id": 1,
        "id_geo_zone": 1,
    }
    return make_insert(row_id, "employees", batch, **required_fields | literals)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    connection.sql(f"SET TimeZone = '{TIME_ZONE}'")
    for name in FILE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


@contextmanager
def changed_settings(spark, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_jobs_concurrently(
    spark, jobs: Mapping[str, Callable], folder: str
) -> dict[str, Future]:
    """Run jobs concurrently. Each completed future holds the job's Arrow table or its exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for name, job in jobs.items()
        }


def get_physical_plan(df) -> str:
    """Return the formatted physical plan, which is the final plan once ``df`` has been collected."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def collect_in_order(result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving their order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows(result) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        collect_in_order(result),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(rows(actual), rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b

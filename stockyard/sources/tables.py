"""Access the company's tables as DataFrames, typically from a Parquet export.

An export is a folder with one ``<table>.parquet`` file or folder per stored table. It nests price
history in products and transports in dispatch notes, may omit customers and carriers, and includes
``incoming_rows``, which holds raw, unvalidated inserts.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from stockyard.schema import LOAD_ORDER, TABLES, Table
from stockyard.sources import files

_PRICE_HISTORY_DDL = (
    "price_history array<struct<"
    "history_id: bigint, sell_price: decimal(10,2), start_date: date, end_date: date>>"
)
_TRANSPORTS_DDL = (
    "transports array<struct<transport_id: bigint, carrier_id: bigint, "
    "transport_datetime: timestamp_ntz, hours_used: decimal(5,2), cost_per_hour: decimal(10,2)>>"
)
_INCOMING_ROWS_DDL = (
    "row_id bigint, batch_id bigint, received_at timestamp_ntz, table_name string, "
    "column_names array<string>, column_values array<string>"
)

# Tables that are optional in an export, mapped to the child table their keys are derived from.
KEY_ONLY_TABLES = {"carriers": "transports", "customers": "sales_orders"}
# Tables exported as an array column, mapped to the parent table and the parent columns to select.
NESTED_TABLES = {
    "price_history": ("products", ["product_ref"]),
    "transports": ("dispatch_notes", ["dispatch_id", "order_id"]),
}
FILE_SCHEMAS = {
    **{
        name: table.ddl
        for name, table in TABLES.items()
        if name not in KEY_ONLY_TABLES | NESTED_TABLES
    },
    "products": f"{TABLES['products'].ddl}, {_PRICE_HISTORY_DDL}",
    "dispatch_notes": f"{TABLES['dispatch_notes'].ddl}, {_TRANSPORTS_DDL}",
    "incoming_rows": _INCOMING_ROWS_DDL,
}


class Tables:
    """Lazily loaded DataFrames, accessed by table name as ``tables["stock"]`` or ``tables.stock``.

    ``is_listed`` reports whether the source provides a complete customers or carriers table.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], is_listed: Callable[[str], bool]
    ):
        self._read = functools.cache(read_table)
        self._is_listed = functools.cache(is_listed)

    @classmethod
    def of(cls, **dfs: DataFrame) -> Tables:
        return cls(dfs.__getitem__, dfs.__contains__)

    def replacing(self, **dfs: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: dfs[name] if name in dfs else self[name], self._is_listed
        )

    def unlisted(self) -> set[str]:
        """Return the names of tables that are known only through foreign key references."""
        return {name for name in KEY_ONLY_TABLES if not self._is_listed(name)}

    def listed(self) -> list[Table]:
        """Return the definitions of tables not in :meth:`unlisted`, parent tables first."""
        return [table for table in LOAD_ORDER if table.name not in self.unlisted()]

    def with_implied_rows(self) -> Tables:
        """Return a copy whose unlisted tables have a key-only row per missing referenced key."""

        def read_table(name: str) -> DataFrame:
            if name not in self.unlisted():
                return self[name]
            referenced_df = _derive_key_only_table(self[KEY_ONLY_TABLES[name]], name)
            missing_df = referenced_df.join(
                self[name], list(TABLES[name].key), "left_anti"
            )
            return self[name].unionByName(missing_df)

        return Tables(read_table, self._is_listed)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES and name not in FILE_SCHEMAS:
            raise AttributeError(name)
        return self[name]


Source = str | os.PathLike | Tables


def export_path(export_dir: str | os.PathLike, name: str) -> str:
    return f"{os.fspath(export_dir).rstrip('/')}/{name}.parquet"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open an export's tables with their declared schemas, or return a ``Tables`` source as is."""
    if isinstance(source, Tables):
        return source

    def read_table(name: str) -> DataFrame:
        if name in NESTED_TABLES:
            parent_name, parent_columns = NESTED_TABLES[name]
            return tables[parent_name].select(*parent_columns, inline(name))
        if name in KEY_ONLY_TABLES and name in tables.unlisted():
            return _derive_key_only_table(tables[KEY_ONLY_TABLES[name]], name)
        schema = FILE_SCHEMAS.get(name) or TABLES[name].ddl
        return spark.read.schema(schema).parquet(export_path(source, name))

    tables = Tables(
        read_table, lambda name: files.exists(spark, export_path(source, name))
    )
    return tables


def _derive_key_only_table(child_df: DataFrame, name: str) -> DataFrame:
    """Derive table ``name`` from the foreign keys in ``child_df``, with null non-key columns."""
    table = TABLES[name]
    keys_df = child_df.select(*table.key).dropna().distinct()
    null_columns = {
        f.name: lit(None).cast(f.type.sql)
        for f in table.fields
        if f.name not in table.key
    }
    return keys_df.withColumns(null_columns).select(*table.columns)

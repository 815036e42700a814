"""Self-contained, per-warehouse extracts of the database."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from stockyard.operators.relational import union_all
from stockyard.operators.tasks import (
    with_hash_join_hint,
    repartition_by_workload,
    task_count,
)
from stockyard.schema import TABLES, Table, get_dependency_layers
from stockyard.session import run_concurrently
from stockyard.sources import files
from stockyard.sources.editions import Editions
from stockyard.sources.frames import create_small_df
from stockyard.sources.scratch import (
    IterationCheckpointer,
    freeing_scratch,
    materialize,
)
from stockyard.sources.tables import Source, Tables, open_tables

# Maps each table to the parent table from which its rows inherit their owning warehouse.
_OWNER_TABLES = {
    "physical_zones": "warehouses",
    "employees": "warehouses",
    "stock_definitions": "warehouses",
    "stock": "physical_zones",
    "sales_orders": "employees",
    "sales_order_lines": "sales_orders",
    "dispatch_notes": "sales_orders",
    "dispatch_note_lines": "dispatch_notes",
    "transports": "dispatch_notes",
}
# The only table whose rows are copied with their parent even though no foreign key references them.
_PRICE_HISTORY = TABLES["price_history"]
_EXTRACT_TABLES = [name for name in TABLES if name not in ("customers", "carriers")]


def publish_warehouse_extracts(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish an extract per warehouse with the rows it owns and all rows they reference.

    A warehouse owns its zones, stock, stock definitions and employees, plus those employees' sales
    orders and their dependent rows. The extract also includes all transitively referenced rows and
    each product's price history, reported as ``borrowed_rows``. Returns owned and referenced row
    counts per warehouse and table; read an extract with :func:`read_extract`. All extracts are
    published together as one version under ``output``.
    """
    t = open_tables(spark, source)
    with Editions(spark, output).publishing() as version_dir, freeing_scratch():
        root = f"{version_dir}/extracts"
        _write_referenced_rows(spark, t, root, _write_owned_rows(spark, t, root))

    written = union_all(
        _read_written_rows(spark, root, TABLES[name]).select(
            "extract", "is_own", lit(name).alias("table_name")
        )
        for name in _EXTRACT_TABLES
    )
    counts = written.groupBy(col("extract").alias("warehouse_id"), "table_name").agg(
        count_if("is_own").alias("own_rows"),
        count_if(~col("is_own")).alias("borrowed_rows"),
    )
    warehouse_tables = t.warehouses.select(
        "warehouse_id", explode(lit(_EXTRACT_TABLES)).alias("table_name")
    )
    return warehouse_tables.join(counts, ["warehouse_id", "table_name"], "left").fillna(
        0
    )


def read_extract(store: Editions, warehouse_id: int) -> Tables:
    """Read one warehouse's extract as tables usable by any report, without scanning the others."""
    spark = store.spark
    root = next(store.folders("extracts"))

    def read_table(name: str) -> DataFrame:
        path = f"{root}/{name}/extract={warehouse_id}"
        schema = TABLES[name].ddl
        if files.exists(spark, path):
            return spark.read.schema(schema).parquet(path)
        return create_small_df(spark, [], schema)

    return Tables(read_table, is_listed=lambda name: False)


def _append_to_extracts(root: str, table: Table, df: DataFrame, size: int) -> DataFrame:
    """Append rows to their extracts without a shuffle and return all rows written so far."""
    # Each task writes one file per extract, so use no more tasks than ``size`` rows require.
    n_tasks = task_count(df.sparkSession, size)
    df = df.select(*table.columns, "is_own", "extract").coalesce(n_tasks)
    writer = df.sortWithinPartitions("extract", *table.key).write.partitionBy("extract")
    # Sorted keys compress better without dictionary encoding.
    writer = writer.options(**{f"parquet.enable.dictionary#{table.key[0]}": "false"})
    writer.parquet(f"{root}/{table.name}", mode="append", compression="zstd")
    return _read_written_rows(df.sparkSession, root, table)


def _read_written_rows(spark: SparkSession, root: str, table: Table) -> DataFrame:
    schema = f"{table.ddl}, is_own boolean, extract bigint"
    return spark.read.schema(schema).parquet(f"{root}/{table.name}")


def _write_owned_rows(
    spark: SparkSession, t: Tables, root: str
) -> dict[str, DataFrame]:
    """Write warehouse-owned rows and return them by table, with the warehouse id as ``extract``."""
    warehouses = t.warehouses.withColumns(
        {"extract": col("warehouse_id"), "is_own": lit(True)}
    )
    own = {
        "warehouses": _append_to_extracts(
            root, TABLES["warehouses"], warehouses, warehouses.count()
        )
    }

    def write_child_rows(table: Table) -> DataFrame:
        parent = TABLES[_OWNER_TABLES[table.name]]
        [join_keys] = [
            fk.columns for fk in table.foreign_keys if fk.parent == parent.name
        ]
        owners = (
            own[parent.name].select(*parent.key, "extract").toDF(*join_keys, "extract")
        )
        df = (
            t[table.name]
            .select(*table.columns)
            .join(with_hash_join_hint(owners), list(join_keys))
        )
        return _append_to_extracts(
            root, table, df.withColumn("is_own", lit(True)), t[table.name].count()
        )

    for layer in get_dependency_layers():
        tables = [table for table in layer if table.name in _OWNER_TABLES]
        own |= zip(
            [table.name for table in tables],
            run_concurrently(spark, write_child_rows, tables),
        )
    return own


def _write_referenced_rows(
    spark: SparkSession, t: Tables, root: str, own: dict[str, DataFrame]
) -> None:
    """Write the rows that each extract references but does not own.

    Child tables are processed first, so all references to a table are known before it is written.
    """
    required_keys: dict[str, list[DataFrame]] = defaultdict(list)

    def copy_rows(table: Table, keys: DataFrame) -> DataFrame:
        # The join fans out to one row per referencing extract, so the keys determine task size.
        df = t[table.name].select(*table.columns)
        key = keys.drop("extract").columns
        size = max(keys.count(), df.count())
        copies = repartition_by_workload(df, key, size).join(
            repartition_by_workload(keys, key, size), key
        )
        return _append_to_extracts(
            root, table, copies.withColumn("is_own", lit(False)), size
        )

    def add_missing_rows(table: Table) -> DataFrame:
        if not required_keys[table.name]:
            return own[table.name]
        keys = union_all(required_keys[table.name]).dropna().distinct()
        if table.points_at_itself:
            keys = _with_ancestors(
                keys.unionByName(own[table.name].select(*keys.columns)),
                t[table.name],
                table,
            )
        if table.name in own:
            keys = keys.join(own[table.name], keys.columns, "left_anti")
        return copy_rows(table, materialize(keys))

    extracts = {}
    for layer in reversed(get_dependency_layers()):
        tables = [
            table
            for table in layer
            if table.name in _EXTRACT_TABLES and table != _PRICE_HISTORY
        ]
        for table, df in zip(tables, run_concurrently(spark, add_missing_rows, tables)):
            extracts[table.name] = df
            for fk in table.foreign_keys:
                # The parent that a row inherits ownership from is already in the extract.
                is_owner_fk = fk.parent == _OWNER_TABLES.get(table.name)
                if is_owner_fk and not required_keys[table.name]:
                    continue
                child_rows = df.where("NOT is_own") if is_owner_fk else df
                references = child_rows.select(*fk.columns, "extract")
                required_keys[fk.parent].append(
                    references.toDF(*TABLES[fk.parent].key, "extract")
                )
    copy_rows(_PRICE_HISTORY, extracts["products"].select("product_ref", "extract"))


def _with_ancestors(keys: DataFrame, df: DataFrame, table: Table) -> DataFrame:
    """Add all ancestors of each extract's keys in a self-referencing table by pointer doubling."""
    [fk] = [fk for fk in table.foreign_keys if fk.parent == table.name]
    node_checkpointer = IterationCheckpointer(df.sparkSession)
    edge_checkpointer = IterationCheckpointer(df.sparkSession)
    edges = df.select(*table.key, *fk.columns).toDF("node", "to").dropna()
    nodes = node_checkpointer.save(keys.toDF("node", "extract").distinct())
    count = nodes.count()
    while True:
        ancestors = nodes.join(edges, "node").select("to", "extract")
        nodes = node_checkpointer.save(nodes.union(ancestors).distinct())
        if count == (count := nodes.count()):
            return nodes.toDF(*keys.columns)
        two_hop_edges = edges.toDF("node", "via").join(edges.toDF("via", "to"), "via")
        edges = edge_checkpointer.save(two_hop_edges.select("node", "to"))

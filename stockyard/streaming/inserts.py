"""Streaming jobs that stage raw inserts and monitor incoming stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, to_date, when

from stockyard.functions.numbers import coalesce_zero
from stockyard.operators.relational import latest_per_key
from stockyard.plans import relations
from stockyard.quality.incoming import (
    ARRIVAL_ORDER_COLUMNS,
    RAW_COLUMNS,
    get_valid_rows,
    parse_raw_rows,
)
from stockyard.schema import TABLES
from stockyard.sources.editions import Editions, PartitionedTable
from stockyard.sources.scratch import materialize, scratch_path
from stockyard.sources.tables import FILE_SCHEMAS, open_tables
from stockyard.streaming.runtime import Pace, publish_micro_batches, run, stream_table

_STOCK_KEY = ["shard", "warehouse_id", "product_ref"]
_STOCK_KEY_DDL = "shard int, warehouse_id bigint, product_ref bigint"
# Columns of each table maintained by the low-stock stream, in addition to the stock key.
_LOW_STOCK_SCHEMAS = {
    "stored": "physical_zone_id bigint, stored int, min_stock int",
    "counts": "physical_zone_id bigint, quantity int, received_at timestamp_ntz, row_id bigint",
    "low_stock": (
        "min_stock int, on_hand bigint, stored_on_hand bigint, last_count_at timestamp_ntz"
    ),
}


def stream_ingest_rows(
    spark: SparkSession, source: str, *, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate raw inserts, stage valid rows with their declared types and quarantine the rest.

    Returns cumulative row counts by received date and table; read the rows themselves with
    :func:`staged_rows` and :func:`quarantined_rows`. Key constraints are not validated. Staging and
    quarantine are partitions of a single file sink, so each batch commits to both atomically.
    """
    output = output or scratch_path(spark, "output")
    parsed_df = parse_raw_rows(
        stream_table(spark, source, "incoming_rows", pace).dropDuplicates(["row_id"])
    )
    is_valid = col("fault").isNull()
    routed_df = parsed_df.drop("well_formed").withColumns(
        {
            "area": when(is_valid, "staging").otherwise("quarantine"),
            "bin": coalesce("fault", "table_name"),
            "column_names": when(~is_valid, col("column_names")),
            "column_values": when(~is_valid, col("column_values")),
        }
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("area", "bin")
    run(spark, writer.option("path", f"{output}/rows"), output, pace)

    ingested_df = _read_ingested_rows(spark, output).withColumn(
        "received_date", to_date("received_at")
    )
    return ingested_df.groupBy("received_date", "table_name").agg(
        count_if(col("area") == "staging").alias("staged_rows"),
        count_if(col("area") == "quarantine").alias("quarantined_rows"),
    )


def _read_ingested_rows(
    spark: SparkSession, output: str, *more_columns: str
) -> DataFrame:
    schema = ", ".join(
        [FILE_SCHEMAS["incoming_rows"], *more_columns, "area string, bin string"]
    )
    return spark.read.schema(schema).parquet(f"{output}/rows")


def staged_rows(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read the rows staged for a table by :func:`stream_ingest_rows`, with its declared types."""
    table = TABLES[table_name]
    staged_df = _read_ingested_rows(spark, output, table.ddl).where(
        (col("area") == "staging") & (col("bin") == table.name)
    )
    return staged_df.select(*ARRIVAL_ORDER_COLUMNS, *table.columns)


def quarantined_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw rows rejected by :func:`stream_ingest_rows`, each with its ``reason``."""
    return (
        _read_ingested_rows(spark, output)
        .where("area = 'quarantine'")
        .selectExpr(*RAW_COLUMNS, "bin AS reason")
    )


def stream_low_stock(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    shards: int = 32,
    pace: Pace = Pace(),
) -> DataFrame:
    """Process incoming stock counts and track recounted products that are below minimum stock.

    Zones without a count fall back to their stored quantity, and an out-of-order count never
    overwrites a newer one.

    The first run snapshots stock and minimum levels into the ``stored`` table. That table, the
    latest ``counts`` and the ``low_stock`` result are hash-partitioned by warehouse and product, so
    a micro-batch reads and rewrites only the shards it has counts for. ``shards`` must stay the
    same for the lifetime of the output folder.
    """
    store = Editions(spark, output)
    tables = open_tables(spark, source)
    baseline_table, counts_table, low_stock_table = (
        PartitionedTable(store, name, f"{_STOCK_KEY_DDL}, {columns_ddl}", "shard")
        for name, columns_ddl in _LOW_STOCK_SCHEMAS.items()
    )
    shard = pmod(F.hash("warehouse_id", "product_ref"), lit(shards))

    def join_zones(stock_df: DataFrame) -> DataFrame:
        return relations.stock_with_zones(tables.replacing(stock=stock_df)).drop(
            "designation"
        )

    if store.latest() is None:
        initial_stock_df = join_zones(tables.stock).withColumnRenamed(
            "quantity", "stored"
        )
        with store.publishing() as version_path:
            baseline_df = initial_stock_df.unionByName(
                tables.stock_definitions, allowMissingColumns=True
            )
            baseline_table.write(version_path, baseline_df.withColumn("shard", shard))

    def write_batch(batch_df: DataFrame, version_path: str) -> None:
        batch_df = materialize(join_zones(batch_df).withColumn("shard", shard))
        affected_shards = [
            row.shard for row in batch_df.select("shard").distinct().collect()
        ]
        all_counts_df = counts_table.read(affected_shards).unionByName(batch_df)
        latest_df = materialize(
            latest_per_key(all_counts_df, TABLES["stock"].key, ARRIVAL_ORDER_COLUMNS)
        )
        counts_table.write(version_path, latest_df)
        low_stock_table.write(
            version_path,
            _compute_low_stock(baseline_table.read(affected_shards), latest_df),
            affected_shards,
        )

    counts_stream = get_valid_rows(
        stream_table(spark, source, "incoming_rows", pace), "stock"
    )
    publish_micro_batches(counts_stream, store, write_batch, pace)
    return low_stock_table.read().drop("shard")


def _compute_low_stock(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the recounted products that are below minimum stock in each warehouse.

    ``stored`` has one row per stock record, plus one row with a null zone per minimum stock level.
    """
    return (
        stored.join(counts, _STOCK_KEY, "left_semi")
        .join(counts, [*_STOCK_KEY, "physical_zone_id"], "full")
        .groupBy(*_STOCK_KEY)
        .agg(
            F.max("min_stock").alias("min_stock"),
            F.sum(coalesce("quantity", "stored")).alias("on_hand"),
            coalesce_zero(F.sum("stored")).alias("stored_on_hand"),
            F.max("received_at").alias("last_count_at"),
        )
        .where("on_hand < min_stock")
    )

"""Duplicate detection for shared names and repeated customer registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode

from stockyard.functions.text import match_key
from stockyard.operators.components import with_component_id_and_size
from stockyard.operators.joins import attach
from stockyard.operators.relational import union_all
from stockyard.quality.incoming import drop_redeliveries, get_valid_rows
from stockyard.schema import TABLES
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, open_tables


def namesake_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find warehouse, employee and product names shared by multiple records.

    ``backlog_above_region``, ``dispatch_lead_time`` and ``overstock_monthly_sales`` group by these
    names, so they merge such records in their results.
    """
    t = open_tables(spark, source)
    names = union_all(
        t[name].selectExpr(
            f"'{name}' AS table_name", "name", f"{TABLES[name].key[0]} AS id"
        )
        for name in ("warehouses", "employees", "products")
    )
    return (
        names.groupBy("table_name", "name")
        .agg(count("*").alias("records"), F.min("id").alias("id"))
        .groupBy("table_name", match_key("name").alias("name_key"))
        .agg(
            F.min("name").alias("shared_name"),
            F.sum("records").alias("record_count"),
            count("*").alias("spelling_count"),
            F.min("id").alias("first_id"),
        )
        .where("record_count > 1")
        .drop("name_key")
    )


def customer_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group incoming customers into connected components by shared tax ID or mobile number.

    Only valid rows are used, and blank identifiers are ignored. Each row is linked to the lowest
    ``row_id`` with the same identifier, so the edge count stays linear even if millions share it.
    """
    valid_rows = get_valid_rows(open_tables(spark, source).incoming_rows, "customers")
    customers = materialize(
        drop_redeliveries(
            valid_rows.select("row_id", "customer_id", "tax_id", "mobile")
        )
    )
    identifiers = customers.select(
        "row_id",
        posexplode(array(match_key("tax_id"), match_key("mobile"))).alias(
            "kind", "number"
        ),
    ).where("number != ''")
    first_rows = identifiers.groupBy("kind", "number").agg(
        F.min("row_id").alias("first_row_id")
    )
    edges = attach(identifiers, first_rows, ["kind", "number"]).select(
        "row_id", "first_row_id"
    )
    return with_component_id_and_size(
        customers.select("row_id", "customer_id"), "row_id", edges
    )

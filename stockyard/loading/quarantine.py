"""Load raw inserts with row-level validation, quarantining rejected rows with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from stockyard.operators.chains import propagate_to_descendants
from stockyard.operators.joins import attach, with_exists_flag
from stockyard.quality.incoming import RAW_COLUMNS, parse_raw_rows
from stockyard.quality.keys import CLAIM, mentions, stored_claims
from stockyard.schema import Table, get_dependency_layers
from stockyard.session import run_concurrently
from stockyard.sources.editions import Editions, WorkingCopy
from stockyard.sources.scratch import freeing_scratch, materialize
from stockyard.sources.tables import Source, Tables, open_tables


def load_with_quarantine(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load valid raw rows, quarantine the rest, and return each row's outcome.

    The outcome is the row's validation error if it has one. Otherwise it is 'duplicate' if its key
    or a unique value is already stored or appears on an earlier valid row, 'orphan' if a parent is
    neither stored nor loaded, and 'loaded' in all other cases. A parent may arrive after its child.

    Loaded rows go to a :class:`WorkingCopy` under ``output``, and rejected rows go unchanged to the
    ``quarantine`` table of the same version. A late-arriving row can resolve an orphan or take
    precedence over a duplicate, so every run revalidates all rows received so far, and its version
    supersedes the earlier ones.
    """
    store = Editions(spark, output)
    tables = open_tables(spark, source)
    working_copy = WorkingCopy(store, tables)
    with store.publishing() as version_dir, freeing_scratch():
        validated = with_outcomes(
            materialize(
                parse_raw_rows(working_copy.receive(version_dir, tables.incoming_rows))
            ),
            tables,
        )
        quarantined = validated.where("outcome != 'loaded'").select(
            *RAW_COLUMNS, "outcome"
        )
        outcomes = validated.select("row_id", "table_name", "outcome")
        writes = [
            lambda: working_copy.append(
                version_dir, validated.where("outcome = 'loaded'")
            ),
            lambda: quarantined.write.parquet(f"{version_dir}/quarantine"),
            lambda: outcomes.write.parquet(f"{version_dir}/outcomes"),
        ]
        run_concurrently(spark, lambda write: write(), writes)
    return store.read("outcomes", outcomes.schema)


def with_outcomes(rows: DataFrame, stored: Tables) -> DataFrame:
    """Add the load ``outcome`` to distinct parsed rows."""
    keys = materialize(mentions(rows.where("fault IS NULL"), ["row_id", "table_name"]))
    first_row_ids = keys.groupBy(*CLAIM).agg(
        expr("min(if(is_claim, row_id, NULL)) AS holder")
    )
    key_owners = with_exists_flag(
        materialize(first_row_ids), stored_claims(stored), CLAIM, "stored"
    )
    # Keep only uniqueness violations and foreign keys that no stored row satisfies.
    unresolved = materialize(
        attach(keys, key_owners, CLAIM).where(
            "if(is_claim, stored OR row_id > holder, NOT stored)"
        )
    )
    duplicates = unresolved.where("is_claim").selectExpr(
        "row_id", "'duplicate' AS refusal"
    )
    rejected_ids = _propagate_rejections(
        duplicates.select("row_id"), links=unresolved.where("NOT is_claim")
    )
    rejections = materialize(
        rejected_ids.join(duplicates.distinct(), "row_id", "left").fillna("orphan")
    )
    outcome = coalesce("fault", "refusal", lit("loaded"))
    return rows.join(rejections, "row_id", "left").withColumn("outcome", outcome)


def _propagate_rejections(rejected_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Extend the rejected row ids with rows whose parent (``holder``) is missing or rejected.

    One pass per dependency layer resolves the foreign keys between tables.
    """
    rejected_ids = rejected_ids.unionByName(
        links.where("holder IS NULL").select("row_id")
    )
    for layer in get_dependency_layers():
        if child_tables := [table.name for table in layer if table.parents]:
            layer_references = links.where(col("table_name").isin(child_tables))
            orphans = layer_references.join(
                rejected_ids.toDF("holder"), "holder", "left_semi"
            )
            rejected_ids = materialize(
                rejected_ids.unionByName(orphans.select("row_id")).distinct()
            )
        for table in layer:
            if table.points_at_itself:
                rejected_ids = rejected_ids.unionByName(
                    _find_rejected_descendants(table, links, rejected_ids)
                ).distinct()
    return rejected_ids


def _find_rejected_descendants(
    table: Table, links: DataFrame, rejected_ids: DataFrame
) -> DataFrame:
    """Return the ids of all descendants of rejected rows in a self-referencing table."""
    self_references = links.where(
        (col("table_name") == table.name) & (col("domain") == table.name)
    )
    rejected_parents = rejected_ids.selectExpr("row_id AS holder", "true AS lost")
    nodes = self_references.join(rejected_parents, "holder", "left").selectExpr(
        "row_id AS node", "holder AS parent", "lost IS NOT NULL AS marked"
    )
    return propagate_to_descendants(nodes).toDF("row_id")

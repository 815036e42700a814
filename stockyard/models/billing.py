"""Detect transports billed for far more hours than their peer group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockyard.operators.joins import attach
from stockyard.operators.running import cumulative_histogram, histogram_percentile
from stockyard.plans import relations
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, open_tables

# Minimum peer group size for using the group's own median.
_MIN_PEERS = 30


def transport_billing_audit(
    spark: SparkSession, source: Source, *, factor: float = 3.0
) -> DataFrame:
    """Return transports billed over ``factor`` times their estimated hours, with the excess cost.

    Peers share a carrier and a ``note_units`` band: 0, 1, 2-3, 4-7 and so on. The estimate is the
    peer median, which is robust to inflated bills. Small peer groups fall back to the band's median
    across all carriers, scaled by the carrier's relative duration across its bands. Transports
    without positive hours are excluded.
    """
    tables = open_tables(spark, source)
    note_units = tables.dispatch_note_lines.groupBy("dispatch_id").agg(
        F.sum("quantity").alias("note_units")
    )
    transports = materialize(
        attach(
            relations.get_transport_costs(tables).where("hours_used > 0"),
            note_units,
            "dispatch_id",
            "left",
        )
        .fillna(0, ["note_units"])
        .select(
            "dispatch_id",
            "transport_id",
            "carrier_id",
            "note_units",
            "hours_used",
            "cost_per_hour",
        )
    )
    banded = transports.withColumn(
        "band", expr("if(note_units > 0, length(bin(note_units)), 0)")
    )
    peer_groups = materialize(
        _peer_medians(banded, ["carrier_id", "band"]).join(
            _peer_medians(banded, ["band"]).selectExpr("band", "median AS band_median"),
            "band",
        )
    )
    # Shrink the factor toward 1 for carriers with few transports.
    carrier_factor_sql = (
        f"exp(sum(peers * ln(median / band_median)) / (sum(peers) + {_MIN_PEERS}))"
    )
    carrier_factors = peer_groups.groupBy("carrier_id").agg(
        expr(carrier_factor_sql).alias("slowness")
    )
    estimates = peer_groups.join(carrier_factors, "carrier_id").selectExpr(
        "carrier_id",
        "band",
        f"if(peers >= {_MIN_PEERS}, median, band_median * slowness) AS estimated_hours",
    )
    billed_hours = col("hours_used").cast("double")
    estimated_hours = col("estimated_hours")
    excess_cost = (billed_hours - estimated_hours) * col("cost_per_hour")
    return (
        attach(banded, estimates, ["carrier_id", "band"])
        .where(billed_hours > estimated_hours * factor)
        .select(
            *transports.columns, estimated_hours, excess_cost.alias("amount_at_stake")
        )
    )


def _peer_medians(transports: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return the number of ``peers`` and the lower ``median`` of hours for each group."""
    return (
        cumulative_histogram(transports, per, "hours_used")
        .groupBy(*per)
        .agg(
            F.sum("frequency").alias("peers"),
            histogram_percentile("hours_used", 50).cast("double").alias("median"),
        )
    )

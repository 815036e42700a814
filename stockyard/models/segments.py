"""Customer segmentation by recency, frequency and volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, datediff, lit, log1p, stddev_pop

from stockyard.plans import relations
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, open_tables

_RFM_COLUMNS = ["recency_days", "order_count", "units"]


def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers by order recency, frequency and volume.

    The three features are log-transformed and standardised before k-means, so that a few very large
    customers do not dominate the clustering. Segment 0 is the least active.
    """
    tables = open_tables(spark, source)
    customers = materialize(
        relations.with_order_size(tables.sales_orders, tables)
        .groupBy("customer_id")
        .agg(
            F.max("registration_date").alias("last_order_date"),
            count("*").alias("order_count"),
            F.sum("units").alias("units"),
        )
        .withColumn(
            "recency_days",
            datediff(relations.latest_order_date(tables), "last_order_date"),
        )
        .select("customer_id", *_RFM_COLUMNS)
    )
    log_cols = [log1p(name) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *[array(avg(col), stddev_pop(col)) for col in log_cols]
    ).first()
    features = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]

    # Collapse customers with identical features into one weighted training point.
    points = (
        customers.groupBy(*_RFM_COLUMNS)
        .count()
        .select(array(*features).alias("point"), "count")
    )
    centroids = sorted(
        _fit_centroids(points, segments, seed), key=lambda c: c[1] + c[2] - c[0]
    )
    distances = array(
        *[
            sum(F.pow(col - float(coord), 2) for col, coord in zip(features, c))
            for c in centroids
        ]
    )
    return customers.withColumn("distances", distances).selectExpr(
        *customers.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )


def _fit_centroids(points: DataFrame, segments: int, seed: int) -> list:
    """Return the k-means centroids, or the points themselves if there are at most ``segments``."""
    points = materialize(points)
    first_rows = points.take(segments + 1)
    if len(first_rows) <= segments:
        return [row.point for row in first_rows] or [[0.0] * len(_RFM_COLUMNS)]
    kmeans = KMeans(k=segments, seed=seed, weightCol="count", maxIter=100, tol=1e-2)
    return kmeans.fit(
        points.withColumn("features", array_to_vector("point"))
    ).clusterCenters()

"""Spark jobs to load, validate and analyse a distributor's warehouse, sales and dispatch data.

Every job is a function ``job(spark, source, *, parameters...)`` that returns a DataFrame.
``source`` is a Parquet export directory, or a :class:`Tables` wrapping arbitrary DataFrames.
"""

from stockyard.sources.tables import Tables, open_tables

__all__ = ["Tables", "open_tables"]

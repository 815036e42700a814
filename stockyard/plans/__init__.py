"""Reports grouped by subject area. Each defines a query plan over the shared relations.

Broadcast hints are avoided because any table may grow: Spark broadcasts a join side when its
measured size is small, and otherwise shuffles it and splits skewed partitions. Company-wide
aggregates, such as a maximum or the latest date, are computed as scalar subqueries.
"""

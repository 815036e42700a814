"""Job registry: the listed modules' public functions that take ``(spark, source)``, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockyard.loading import (
    archive,
    batches,
    extracts,
    merges,
    monthly,
    picking,
    quarantine,
    rebuild,
    tables,
    updates,
)
from stockyard.models import (
    anomalies,
    billing,
    demand,
    outcomes,
    recommendations,
    segments,
    slotting,
)
from stockyard.plans import (
    baskets,
    drilldowns,
    inventory,
    logistics,
    products,
    replenishment,
    sales,
    sketches,
    staff,
)
from stockyard.quality import constraints, identities, keys, values
from stockyard.streaming import inserts, orders

_MODULES = [
    *(rebuild, tables, batches, quarantine, merges, monthly),
    *(updates, picking, archive, extracts),
    *(values, keys, constraints, identities),
    *(
        inventory,
        replenishment,
        sales,
        products,
        staff,
        logistics,
        baskets,
        sketches,
        drilldowns,
    ),
    *(inserts, orders),
    *(demand, outcomes, segments, recommendations, anomalies, billing, slotting),
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

"""Minimum-cost transportation solver, applied to one small problem per row.

Spark groups the data into independent problems and distributes them across the cluster; solving
them is the only step that cannot be expressed with built-in functions.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Serialize this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def min_cost_moves(supply: Column, demand: Column, unit_costs: Column) -> Column:
    """Return the moves that transfer as many units as possible at minimum total cost.

    ``supply`` and ``demand`` are arrays of positive quantities, and ``unit_costs`` is the cost
    matrix in row-major order, with one row per source. Each move holds the zero-based indices of
    its source (``giver``) and destination (``taker``), and the ``units`` transferred.
    """

    @pandas_udf("array<struct<giver: int, taker: int, units: bigint>>")
    def solve_batch(
        supplies: pd.Series, demands: pd.Series, costs: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                solve_transport_problem(*problem)
                for problem in zip(supplies, demands, costs)
            ],
            dtype=object,
        )

    return solve_batch(supply, demand, unit_costs)


def solve_transport_problem(supply, demand, unit_costs) -> list[dict]:
    """Solve a single :func:`min_cost_moves` problem, given as NumPy arrays."""
    cost = unit_costs.reshape(len(supply), len(demand))
    if supply.sum() <= demand.sum():
        moves = _allocate_min_cost(supply.tolist(), demand.tolist(), cost.tolist())
    else:
        transposed_moves = _allocate_min_cost(
            demand.tolist(), supply.tolist(), cost.T.tolist()
        )
        moves = [(src, dst, units) for dst, src, units in transposed_moves]
    return [{"giver": src, "taker": dst, "units": units} for src, dst, units in moves]


def _allocate_min_cost(
    amounts: list[int], capacity: list[int], cost: list[list[float]]
) -> list[tuple]:
    """Allocate each row's amount to columns, within capacity, using successive shortest paths."""
    allocations: list[dict[int, int]] = [{} for _ in capacity]
    potentials = [0.0] * len(capacity)
    for row, remaining in enumerate(amounts):
        while remaining:
            path = _shortest_augmenting_path(
                row, allocations, capacity, cost, potentials
            )
            end_col = path[0][2]
            units = min(
                remaining,
                capacity[end_col],
                *(
                    allocations[from_col][moved_row]
                    for moved_row, from_col, _ in path[:-1]
                ),
            )
            for moved_row, from_col, to_col in path:
                allocations[to_col][moved_row] = (
                    allocations[to_col].get(moved_row, 0) + units
                )
                if from_col is not None:
                    allocations[from_col][moved_row] -= units
                    if not allocations[from_col][moved_row]:
                        del allocations[from_col][moved_row]
            capacity[end_col] -= units
            remaining -= units
    return [
        (row, col, units)
        for col, units_by_row in enumerate(allocations)
        for row, units in units_by_row.items()
    ]


def _shortest_augmenting_path(
    row, allocations, capacity, cost, potentials
) -> list[tuple]:
    """Return the cheapest augmenting path as (row, from column, to column) steps, in reverse order.

    Runs Dijkstra's algorithm over the columns until one has spare capacity. The potential of each
    saturated column visited is increased in place, which keeps reduced costs non-negative in
    later searches.
    """
    distance = [
        unit_cost + potential for unit_cost, potential in zip(cost[row], potentials)
    ]
    predecessors = [(row, None)] * len(capacity)
    unvisited = list(range(len(capacity)))
    visited = []
    while not capacity[col := min(unvisited, key=distance.__getitem__)]:
        unvisited.remove(col)
        visited.append(col)
        for moved_row in allocations[col]:
            base_distance = distance[col] - cost[moved_row][col] - potentials[col]
            for next_col in unvisited:
                new_distance = (
                    base_distance + cost[moved_row][next_col] + potentials[next_col]
                )
                if new_distance < distance[next_col]:
                    distance[next_col], predecessors[next_col] = new_distance, (
                        moved_row,
                        col,
                    )
    for visited_col in visited:
        potentials[visited_col] += distance[col] - distance[visited_col]

    path = []
    while col is not None:
        moved_row, from_col = predecessors[col]
        path.append((moved_row, from_col, col))
        col = from_col
    return path

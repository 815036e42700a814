"""Small random datasets with many ties, nulls, duplicate names, orphans, cycles and invalid inserts.

All data here is synthetic, including the deliberately malformed literals.
"""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta

from stockyard.schema import LOAD_ORDER, Field, Table
from tests.support import (
    make_employee,
    make_insert,
    make_dispatch_note,
    order,
    make_product,
    make_warehouse,
    make_zone,
)

STATUSES = ["Pendente", "pendente  ", "Processada", "CANCELADA ", None]
ORDER_DATES = [
    date.fromisoformat(day)
    for day in (
        "2014-12-31 2015-01-01 2015-12-31 2018-02-28 2018-03-01 2018-05-21 2018-06-10 2018-08-20 "
        "2018-10-15 2018-10-16 2018-11-04 2019-01-01 2019-02-17 2019-12-21 2019-12-31"
    ).split()
]
INVALID_LITERALS = {
    "integer": ["", "2.5", " 7", "7\n", "+7", "1e3", "٧", "9" * 19, "-"],
    "decimal": ["", "12,50", ".5", "5.", "1e2", "99999999.995", "NaN", "1 "],
    "date": [
        "2019-02-29",
        "0000-01-01",
        "2019-1-1",
        "2019-01-01 ",
        "2019-01",
        "20190101",
    ],
    "time": ["25:00", "24:00", "8:15", "08:60", "08:15:60", "08:15:00.5"],
    "timestamp": [
        "2019-01-01",
        "2019-01-01T08:15",
        "2019-02-30 08:15",
        "2019-01-01  08:15",
    ],
}
VALID_LITERALS = {
    "decimal": ["40", "0.125", "007.5", "12.345", "3", "0.004", "-0.001", "-1"],
    "date": ["2018-03-01", "2019-01-01", "2020-02-29", "2015-01-01", "1582-10-10"],
    "time": ["08:15", "23:59:59", "00:00"],
    "timestamp": ["2018-11-04 00:30", "2019-01-01 08:15:01"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return (
        _generate_site_tables(rng)
        | _generate_stock_tables(rng)
        | _generate_sales_tables(rng)
        | {"incoming_rows": generate_raw_inserts(rng, 500)}
    )


def _sample_pairs(
    rng: random.Random, left_ids: range, right_ids: range, fraction: float
) -> list[tuple]:
    return [
        pair
        for pair in itertools.product(left_ids, right_ids)
        if rng.random() < fraction
    ]


def _generate_site_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    names = ["XPTO", "xpto ", " XPTO", "Sul", "SUL", "Súl", "Norte"]
    locations = [
        (40, -8),
        (40, -7),
        (40, -9),
        (40, -9),
        (None, -8),
        (38.5, -9.25),
        (41, None),
    ]
    categories = [
        "Vendedor",
        "VENDEDOR ",
        "Fiel de Armazem",
        "Fiel de Armazém",
        "motorista",
    ]
    return {
        "geographic_zones": [(1, "Porto"), (2, "PORTO "), (3, "Pôrto"), (4, "Faro")],
        "warehouses": [
            make_warehouse(key, name, rng.randint(1, 5), location)
            for key, (name, location) in enumerate(zip(names, locations), start=1)
        ],
        "physical_zones": [
            make_zone(
                key,
                rng.randint(1, 8),
                choice(["A", "a ", "B", "Ç"]),
                choice([10, 15, 20, 20.5, 30]),
            )
            for key in range(1, 25)
        ],
        "employees": [
            make_employee(
                key,
                choice(["Ana", "ANA ", "Aná", " Ana", "Rui", f"E{key}"]),
                warehouse_id=choice([1, 1, 2, 3, 4, 5, 6, 8]),
                boss=choice(
                    [None, key, key - 1, rng.randint(1, 12), rng.randint(1, 12), 99]
                ),
                salary=choice([None, 999.99, 1000, 3000, 3000.01]),
                category=choice(categories),
                region=rng.randint(1, 5),
            )
            for key in range(1, 41)
        ],
    }


def _generate_stock_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice, price_ids = rng.choice, itertools.count(1)

    def generate_price_interval() -> tuple:
        start, end = sorted(rng.choices(ORDER_DATES, k=2))
        return (
            next(price_ids),
            choice([10, 250, 99.99]),
            start,
            choice([None, end, end]),
        )

    def generate_price_history() -> list[tuple] | None:
        return (
            None
            if rng.random() < 0.15
            else [generate_price_interval() for _ in range(rng.randint(0, 5))]
        )

    names = {
        3: "Produto espetacular.",
        4: "PRODUTO ESPETACULAR. ",
        5: "Cabo",
        6: "cabo ",
    }
    return {
        "products": [
            make_product(
                key,
                names.get(key),
                choice([None, 5, 150]),
                choice([None, 10, 250, 250]),
                generate_price_history(),
            )
            for key in range(-2, 15)
        ],
        "stock_definitions": [
            (*pair, choice([0, 5, 10]))
            for pair in _sample_pairs(rng, range(1, 9), range(-2, 17), 0.5)
        ],
        "stock": [
            (*pair, choice([0, 0, 5, 10, 15]))
            for pair in _sample_pairs(rng, range(3, 27), range(-2, 17), 0.2)
        ],
    }


def _generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    transport_ids = itertools.count(1)
    orders = [
        order(
            key,
            rng.randint(1, 42),
            choice(ORDER_DATES),
            choice(STATUSES),
            rng.randint(1, 25),
        )
        for key in range(1, 201)
    ]
    order_lines = [
        (*pair, choice([1, 2, 4, 5, 9]))
        for pair in _sample_pairs(rng, range(1, 204), range(0, 17), 0.15)
    ]
    for key, (original_id, *header) in enumerate(
        rng.choices(orders[:6], k=12), start=300
    ):
        orders.append((key, *header))
        order_lines += [
            (key, *line[1:])
            for line in order_lines
            if line[0] == original_id and rng.random() < 0.9
        ]

    def generate_transports() -> list[tuple] | None:
        base_time = datetime(2018, 11, 3, 22) + timedelta(days=choice([0, 0, 27]))
        legs = [
            (
                next(transport_ids),
                rng.randint(1, 3),
                base_time + timedelta(minutes=30 * rng.randint(0, 8)),
            )
            + (choice([None, 0, 0.5, 1, 2.01, 999.99]), choice([None, 0, 12.35]))
            for _ in range(rng.randint(0, 3))
        ]
        return choice([None, legs, legs])

    dispatch_notes = []
    for key in range(1, 201):
        order_id, order_date, *_ = choice([*orders, (999, ORDER_DATES[0])])
        dispatch_date = choice(
            [
                None,
                *[
                    order_date + timedelta(delay)
                    for delay in (-4, -3, 0, 10, 11, 11, 90)
                ],
            ]
        )
        dispatch_time = choice([None, "09:59:59", "10:00:00", "00:00:00"])
        dispatch_notes.append(
            make_dispatch_note(
                key,
                order_id,
                dispatch_date,
                dispatch_time,
                rng.randint(1, 42),
                generate_transports(),
            )
        )
    dispatch_lines = [
        (*pair, zone_id, choice([1, 2, 4]))
        for pair in _sample_pairs(rng, range(1, 204), range(0, 17), 0.12)
        for zone_id in rng.sample(range(1, 27), choice([1, 1, 2]))
    ]
    return {
        "sales_orders": orders,
        "sales_order_lines": order_lines,
        "dispatch_notes": dispatch_notes,
        "dispatch_note_lines": dispatch_lines,
    }


def generate_raw_inserts(rng: random.Random, num_batches: int) -> list[tuple]:
    """Generate insert batches for all tables.

    The small key space makes key collisions and dependencies between batches common.
    """
    inserts, row_ids = [], itertools.count(1)
    oversampled_tables = [
        table
        for table in LOAD_ORDER
        if table.name in ("employees", "stock", "customers")
    ]
    for batch_id in range(1, num_batches + 1):
        for table in rng.choices(
            [*LOAD_ORDER, *oversampled_tables], k=rng.choice([1, 1, 1, 2])
        ):
            for _ in range(rng.choice([1, 1, 2, 3])):
                received_at = datetime(2020, 4, 1) + timedelta(
                    hours=13 * rng.randint(0, 4)
                )
                inserts.append(
                    (
                        next(row_ids),
                        batch_id,
                        received_at,
                        *_generate_statement(rng, table),
                    )
                )
    inserts += rng.sample(inserts, len(inserts) // 10)
    rng.shuffle(inserts)
    return inserts


def _generate_statement(rng: random.Random, table: Table) -> tuple:
    fields = [
        f
        for f in table.fields
        if rng.random() > (0.01 if f.name in table.required else 0.25)
    ]
    rng.shuffle(fields)
    names = [field.name for field in fields]
    values = [_generate_literal(rng, table, f) for f in fields]
    if rng.random() > 0.05:
        return table.name, names, values
    return rng.choice(
        [
            (table.name.upper(), names, values),
            ("no/such=table", names, values),
            (table.name, None, values),
            (table.name, names, None),
            (table.name, names, [*values, "1"]),
            (table.name, [*names, "colour"], [*values, "1"]),
            (table.name, [*names, None], [*values, "1"]),
            (table.name, names + names[:1], values + values[:1]),
            (table.name, [], []),
        ]
    )


def _generate_literal(rng: random.Random, table: Table, field: Field) -> str | None:
    kind, length = field.type.kind, field.type.length
    if rng.random() < 0.035:
        return rng.choice(
            [None, "é" * (length + 1) if length else rng.choice(INVALID_LITERALS[kind])]
        )
    if field.name == "status":
        return rng.choice([*STATUSES, "Pendente" + " " * 30, "", " Pendente"])
    if kind == "text":
        word = f"t{rng.randint(1, 150)}"
        return rng.choice(
            [word, word, word.upper(), word + " " * length, "", "  ", "😀" * length]
        )
    if field.type.sql == "int":
        return rng.choice(["0", "1", "3", "5", "5", "010", "-1"])
    if kind == "integer":
        max_id = {"id_geo_zone": 5, "warehouse_id": 8, "supervisor_id": 90}.get(
            field.name, 20
        )
        is_primary_key = (field.name,) == table.key
        key = rng.randint(1, rng.choice([30, 90, 400]) if is_primary_key else max_id)
        return str(key).zfill(rng.choice([1, 4]))
    return rng.choice(VALID_LITERALS[kind])


def generate_boundary_value_tables() -> dict[str, list[tuple]]:
    """Generate tables with IDs, quantities, prices and price dates at the limits of their types."""
    ids = [-(2**63), -1, 2**63 - 1]
    max_quantity = 2**31 - 1
    max_decimal = "99999999.99"
    quantity_rows = [(a, b, max_quantity) for a in ids for b in ids]
    locations = [(90, 180), (-90, -180), (0, 0)]
    days = ["2015-06-01", "2018-06-01", "2019-06-01"]

    def make_price_history(key: int) -> list[tuple]:
        return [
            (key, max_decimal, date.min, date.max),
            (key // 7 + 5, 1, date.max, None),
        ]

    return {
        "geographic_zones": [(key, "Porto") for key in ids],
        "warehouses": [
            make_warehouse(key, "XPTO", key, location)
            for key, location in zip(ids, locations)
        ],
        "physical_zones": [make_zone(key, ids[0], "Z", max_decimal) for key in ids],
        "employees": [
            (
                key,
                str(n),
                *make_employee(key, None, key, ids[n - 1], max_decimal, region=key)[2:],
            )
            for n, key in enumerate(ids)
        ],
        "products": [
            make_product(
                key, None, f"-{max_decimal}", max_decimal, make_price_history(key)
            )
            for key in ids
        ],
        "stock_definitions": quantity_rows,
        "stock": quantity_rows,
        "sales_orders": [
            order(key, key, day, "Pendente", key) for key, day in zip(ids, days)
        ],
        "sales_order_lines": quantity_rows,
        "dispatch_notes": [
            make_dispatch_note(
                key,
                key,
                "2019-06-02",
                "00:00:00",
                key,
                [(key, key, day, "999.99", max_decimal)],
            )
            for key, day in zip(ids, days)
        ],
        "dispatch_note_lines": [(key, *row) for key in ids for row in quantity_rows],
        "incoming_rows": [
            make_insert(
                key,
                "sales_order_lines",
                order_id=ids[0],
                product_ref=0,
                quantity=max_quantity - n,
            )
            for n, key in enumerate(ids)
        ],
    }

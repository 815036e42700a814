"""Schemas and constraints for the fifteen tables of the distribution model.

Spark does not enforce these constraints on Parquet tables. The readers, quality checks and loaders
are all driven by this module, so new columns and rules only need to be declared here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Order status values as they appear in the source data.
PENDING = "Pendente"
PROCESSED = "Processada"
CANCELLED = "Cancelada"

# Default expression for date columns populated with the row's insert date.
INSERT_DATE_DEFAULT = "current_date()"


@dataclass(frozen=True)
class ColumnType:
    """A column type. ``kind`` controls literal parsing; ``sql`` is the Spark SQL storage type."""

    kind: str
    sql: str
    length: int | None = None


ID = ColumnType("integer", "bigint")
INT = ColumnType("integer", "int")
DATE = ColumnType("date", "date")
TIME = ColumnType("time", "string")
TIMESTAMP = ColumnType("timestamp", "timestamp_ntz")


def text(length: int) -> ColumnType:
    return ColumnType("text", "string", length)


def decimal(precision: int, scale: int) -> ColumnType:
    return ColumnType("decimal", f"decimal({precision},{scale})")


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``rule`` and ``default`` are Spark SQL expressions. Like a CHECK constraint, a rule is violated
    only when it evaluates to false.
    """

    name: str
    type: ColumnType
    not_null: bool = False
    unique: bool = False
    rule: str | None = None
    default: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the primary key of ``parent``. Not enforced if any of its columns is null."""

    columns: tuple[str, ...]
    parent: str

    @property
    def name(self) -> str:
        return "|".join(self.columns)


@dataclass(frozen=True)
class Table:
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.not_null or field.name in self.key
        ]

    @property
    def unique(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def parents(self) -> set[str]:
        """The tables referenced by this table's foreign keys, excluding self-references."""
        return {fk.parent for fk in self.foreign_keys} - {self.name}

    @property
    def points_at_itself(self) -> bool:
        return any(fk.parent == self.name for fk in self.foreign_keys)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type.sql}" for field in self.fields)


def _one_of_sql(column: str, *choices: str) -> str:
    allowed_values = ", ".join(f"'{choice.lower()}'" for choice in choices)
    return f"lower(rtrim({column})) IN ({allowed_values})"


LOAD_ORDER: tuple[Table, ...] = (
    Table(
        "geographic_zones",
        key=("id_geo_zone",),
        fields=(
            Field("id_geo_zone", ID),
            Field("designation", text(100), not_null=True),
        ),
    ),
    Table(
        "carriers",
        key=("carrier_id",),
        fields=(
            Field("carrier_id", ID),
            Field("name", text(100), not_null=True, unique=True),
            Field("nif", text(20), not_null=True, unique=True),
            Field("phone", text(20)),
            Field(
                "cost_per_hour",
                decimal(10, 2),
                not_null=True,
                rule="cost_per_hour >= 0",
            ),
        ),
    ),
    Table(
        "warehouses",
        key=("warehouse_id",),
        fields=(
            Field("warehouse_id", ID),
            Field("name", text(100), not_null=True),
            Field("address", text(255), not_null=True),
            Field("latitude", decimal(9, 6)),
            Field("longitude", decimal(9, 6)),
            Field("id_geo_zone", ID, not_null=True),
        ),
        foreign_keys=(ForeignKey(("id_geo_zone",), "geographic_zones"),),
    ),
    Table(
        "physical_zones",
        key=("physical_zone_id",),
        fields=(
            Field("physical_zone_id", ID),
            Field("warehouse_id", ID, not_null=True),
            Field("designation", text(50), not_null=True),
            Field(
                "capacity_volume",
                decimal(10, 2),
                not_null=True,
                rule="capacity_volume > 0",
            ),
        ),
        foreign_keys=(ForeignKey(("warehouse_id",), "warehouses"),),
    ),
    Table(
        "employees",
        key=("employee_id",),
        fields=(
            Field("employee_id", ID),
            Field("citizen_card", text(20), not_null=True, unique=True),
            Field("name", text(100), not_null=True),
            Field("address", text(255)),
            Field("tax_id", text(20), not_null=True),
            Field("monthly_salary", decimal(10, 2), rule="monthly_salary > 0"),
            Field("category", text(50), not_null=True),
            Field("birth_date", DATE, not_null=True),
            Field("warehouse_id", ID, not_null=True),
            Field("supervisor_id", ID),
            Field("id_geo_zone", ID, not_null=True),
        ),
        foreign_keys=(
            ForeignKey(("warehouse_id",), "warehouses"),
            ForeignKey(("supervisor_id",), "employees"),
            ForeignKey(("id_geo_zone",), "geographic_zones"),
        ),
    ),
    Table(
        "customers",
        key=("customer_id",),
        fields=(
            Field("customer_id", ID),
            Field("name", text(100), not_null=True),
            Field("address", text(255)),
            Field("zip_code", text(20)),
            Field("mobile", text(20)),
            Field("tax_id", text(20)),
            Field("type_class", text(50)),
            Field("id_geo_zone", ID, not_null=True),
        ),
        foreign_keys=(ForeignKey(("id_geo_zone",), "geographic_zones"),),
    ),
    Table(
        "products",
        key=("product_ref",),
        fields=(
            Field("product_ref", ID),
            Field("name", text(100), not_null=True),
            Field("description", text(255)),
            Field("purchase_price", decimal(10, 2)),
            Field("current_sell_price", decimal(10, 2)),
            Field("unit_type", text(20)),
        ),
    ),
    Table(
        "price_history",
        key=("history_id",),
        fields=(
            Field("history_id", ID),
            Field("product_ref", ID, not_null=True),
            Field("sell_price", decimal(10, 2), not_null=True),
            Field("start_date", DATE, not_null=True),
            Field("end_date", DATE, rule="end_date >= start_date"),
        ),
        foreign_keys=(ForeignKey(("product_ref",), "products"),),
    ),
    Table(
        "stock_definitions",
        key=("warehouse_id", "product_ref"),
        fields=(
            Field("warehouse_id", ID),
            Field("product_ref", ID),
            Field("min_stock", INT, not_null=True, rule="min_stock >= 0"),
        ),
        foreign_keys=(
            ForeignKey(("warehouse_id",), "warehouses"),
            ForeignKey(("product_ref",), "products"),
        ),
    ),
    Table(
        "stock",
        key=("physical_zone_id", "product_ref"),
        fields=(
            Field("physical_zone_id", ID),
            Field("product_ref", ID),
            Field("quantity", INT, not_null=True, rule="quantity >= 0"),
        ),
        foreign_keys=(
            ForeignKey(("physical_zone_id",), "physical_zones"),
            ForeignKey(("product_ref",), "products"),
        ),
    ),
    Table(
        "sales_orders",
        key=("order_id",),
        fields=(
            Field("order_id", ID),
            Field("registration_date", DATE, not_null=True),
            Field("customer_id", ID, not_null=True),
            Field("salesperson_id", ID, not_null=True),
            Field(
                "status",
                text(20),
                rule=_one_of_sql("status", PENDING, PROCESSED, CANCELLED),
                default=f"'{PENDING}'",
            ),
        ),
        foreign_keys=(
            ForeignKey(("customer_id",), "customers"),
            ForeignKey(("salesperson_id",), "employees"),
        ),
    ),
    Table(
        "sales_order_lines",
        key=("order_id", "product_ref"),
        fields=(
            Field("order_id", ID),
            Field("product_ref", ID),
            Field("quantity", INT, not_null=True, rule="quantity > 0"),
        ),
        foreign_keys=(
            ForeignKey(("order_id",), "sales_orders"),
            ForeignKey(("product_ref",), "products"),
        ),
    ),
    Table(
        "dispatch_notes",
        key=("dispatch_id",),
        fields=(
            Field("dispatch_id", ID),
            Field("creation_date", DATE, default=INSERT_DATE_DEFAULT),
            Field("creation_time", TIME),
            Field("resp_employee_id", ID, not_null=True),
            Field("order_id", ID, not_null=True),
        ),
        foreign_keys=(
            ForeignKey(("resp_employee_id",), "employees"),
            ForeignKey(("order_id",), "sales_orders"),
        ),
    ),
    Table(
        "dispatch_note_lines",
        key=("dispatch_id", "product_ref", "physical_zone_id"),
        fields=(
            Field("dispatch_id", ID),
            Field("product_ref", ID),
            Field("physical_zone_id", ID),
            Field("quantity", INT, not_null=True, rule="quantity > 0"),
        ),
        foreign_keys=(
            ForeignKey(("dispatch_id",), "dispatch_notes"),
            ForeignKey(("physical_zone_id", "product_ref"), "stock"),
        ),
    ),
    Table(
        "transports",
        key=("transport_id",),
        fields=(
            Field("transport_id", ID),
            Field("carrier_id", ID, not_null=True),
            Field("dispatch_id", ID, not_null=True),
            Field("transport_datetime", TIMESTAMP, not_null=True),
            Field("hours_used", decimal(5, 2)),
        ),
        foreign_keys=(
            ForeignKey(("carrier_id",), "carriers"),
            ForeignKey(("dispatch_id",), "dispatch_notes"),
        ),
    ),
)

TABLES: dict[str, Table] = {table.name: table for table in LOAD_ORDER}


def get_dependency_layers() -> list[list[Table]]:
    """Group tables into topological layers, with each table's parents in earlier layers."""
    depth: dict[str, int] = {}
    for table in LOAD_ORDER:
        depth[table.name] = max(
            (depth[parent] + 1 for parent in table.parents), default=0
        )
    return [
        [table for table in LOAD_ORDER if depth[table.name] == layer]
        for layer in range(max(depth.values()) + 1)
    ]

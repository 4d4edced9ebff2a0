"""Declared schemas of the five supply tables.

Each table has required columns, which the weekly analyses read and whose
absence is an error, and optional columns, which some analyses use and which
are filled with typed nulls when a source lacks them. Timestamps are wall-clock
times without a zone, so they are declared ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()

# (column, type, required) per table, in output column order.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "products": [
        ("product_id", LONG, True),
        ("product_name", STRING, True),
        ("category", STRING, True),
        ("safety_stock", LONG, True),
        ("reorder_point", LONG, True),
    ],
    "vendor_profiles": [
        ("vendor_id", LONG, True),
        ("vendor_name", STRING, True),
        ("country", STRING, True),
        ("lead_time_days", LONG, False),
        ("reliability_score", DOUBLE, False),
    ],
    "inventory": [
        ("product_id", LONG, True),
        ("current_stock", LONG, True),
        ("weekly_demand_avg", LONG, True),
        ("days_of_supply", DOUBLE, True),
        ("counted_at", TS, False),
    ],
    "purchase_orders": [
        ("po_id", STRING, True),
        ("product_id", LONG, True),
        ("vendor_id", LONG, True),
        ("order_date", DATE, True),
        ("expected_delivery", DATE, True),
        ("actual_delivery", DATE, True),
        ("days_late", LONG, True),
        ("quantity_ordered", LONG, True),
        ("unit_cost", MONEY, True),
        ("status", STRING, True),
        ("updated_at", TS, False),
    ],
    "customer_orders": [
        ("order_id", STRING, True),
        ("product_id", LONG, True),
        ("quantity_requested", LONG, True),
        ("quantity_fulfilled", LONG, True),
        ("fulfillment_status", STRING, True),
        ("order_ts", TS, False),
    ],
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_COLUMNS)


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a table."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype, _ in TABLE_COLUMNS[table]])


def ddl_of(table: str) -> str:
    """The declared schema as a DDL string, for streaming readers and SQL users."""
    return ", ".join(f"{name} {dtype.simpleString()}" for name, dtype, _ in TABLE_COLUMNS[table])

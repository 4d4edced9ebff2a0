"""Column expressions shared by the analyses."""

from supplylens.functions.expressions import (
    contains_backorder,
    days_of_supply,
    is_delivered,
    is_in_transit,
    money,
    num_text,
    one_decimal_text,
    order_value,
    pct,
    risk_level,
    week_start,
)

__all__ = [
    "contains_backorder",
    "days_of_supply",
    "is_delivered",
    "is_in_transit",
    "money",
    "num_text",
    "one_decimal_text",
    "order_value",
    "pct",
    "risk_level",
    "week_start",
]

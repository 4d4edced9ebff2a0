"""Column expressions shared by the analyses.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplylens.settings import DEFAULT_SETTINGS, Settings

# Stockout-risk tiers, most severe first.
CRITICAL = "CRITICAL"
STOCKOUT_RISK = "STOCKOUT RISK"
LOW_STOCK = "LOW STOCK"
REORDER_NOW = "REORDER NOW"
OK = "OK"
TIERS = (CRITICAL, STOCKOUT_RISK, LOW_STOCK, REORDER_NOW, OK)

# Purchase-order statuses the rules recognise, matched exactly.
DELIVERED = "Delivered"
IN_TRANSIT = "In Transit"
CANCELLED = "Cancelled"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def days_of_supply(stock: Column | str, weekly_demand: Column | str) -> Column:
    """Days of cover, round(7 * stock / weekly demand, 1); null when demand is 0 or null."""
    return F.round(F.try_divide(_c(stock).cast("double") * 7, _c(weekly_demand).cast("double")), 1)


def risk_level(
    stock: Column | str,
    safety: Column | str,
    days: Column | str,
    reorder: Column | str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Column:
    """Stockout-risk tier; the first rule that holds wins and a null comparison never holds."""
    stock, safety, days, reorder = _c(stock), _c(safety), _c(days), _c(reorder)
    return (
        F.when(stock <= safety, F.lit(CRITICAL))
        .when(days <= F.lit(float(settings.stockout_days)), F.lit(STOCKOUT_RISK))
        .when(days <= F.lit(float(settings.low_stock_days)), F.lit(LOW_STOCK))
        .when(stock <= reorder, F.lit(REORDER_NOW))
        .otherwise(F.lit(OK))
    )


# Spark rounds doubles through decimals, so a value that rounds to zero is 0.0,
# never -0.0; the DuckDB SQL beside each analysis adds 0.0 after round() to match.


def pct(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """round(100 * numerator / denominator, scale), halves away from zero; null on 0 or null."""
    return F.round(
        F.try_divide(_c(numerator).cast("double") * 100, _c(denominator).cast("double")), scale
    )


def order_value(quantity: Column | str, unit_cost: Column | str) -> Column:
    """Quantity times unit cost, rounded to cents in exact decimal arithmetic, as a double."""
    return F.round(_c(quantity).cast("decimal(20,0)") * _c(unit_cost).cast("decimal(18,4)"), 2).cast("double")


def order_value_exact(quantity: Column | str, unit_cost: Column | str) -> Column:
    """Quantity times unit cost rounded to cents, kept as a decimal for exact sums."""
    return F.round(_c(quantity).cast("decimal(20,0)") * _c(unit_cost).cast("decimal(18,4)"), 2)


def is_delivered(status: Column | str = "status") -> Column:
    return _c(status) == F.lit(DELIVERED)


def is_in_transit(status: Column | str = "status") -> Column:
    return _c(status) == F.lit(IN_TRANSIT)


def contains_backorder(status: Column | str = "fulfillment_status") -> Column:
    """True when the status mentions a backorder, ignoring case; null status is false."""
    return F.coalesce(F.lower(_c(status)).contains("backorder"), F.lit(False))


def week_start(value: Column | str) -> Column:
    """The Monday on or before a date or timestamp."""
    return F.to_date(F.date_trunc("week", _c(value)))


def num_text(col: Column | str) -> Column:
    """A whole number as text, or 'n/a' when it is null."""
    return F.coalesce(_c(col).cast("string"), F.lit("n/a"))


def one_decimal_text(col: Column | str) -> Column:
    """A number with one decimal, such as '4.1', or 'n/a' when it is null."""
    c = F.round(_c(col), 1)
    return F.coalesce(F.when(c.isNotNull(), F.format_string("%.1f", c)), F.lit("n/a"))


def money(col: Column | str) -> Column:
    """Dollars with thousands separators and cents, such as '$1,234.56', or 'n/a'."""
    c = _c(col)
    return F.coalesce(
        F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c.cast("decimal(38,2)"), 2))),
        F.lit("n/a"),
    )

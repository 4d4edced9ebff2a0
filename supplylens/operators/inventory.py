"""Stock position, stockout-risk tiers and stock-table checks.

Functions take conformed tables (see ``supplylens.sources``) and return lazy
DataFrames. Functions with an ``ordered`` flag sort their output only when
asked, so internal consumers do not pay for a global sort they discard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.functions.expressions import (
    CRITICAL,
    LOW_STOCK,
    OK,
    REORDER_NOW,
    STOCKOUT_RISK,
    days_of_supply,
    is_in_transit,
    pct,
    risk_level,
)
from supplylens.settings import DEFAULT_SETTINGS, Settings

RISK_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "safety_stock",
    "reorder_point",
    "current_stock",
    "weekly_demand_avg",
    "days_of_supply",
    "risk_level",
]


def risk_order() -> list[Column]:
    """Least cover first; a missing cover sorts first; ties by product id."""
    return [F.asc_nulls_first("days_of_supply"), F.asc_nulls_first("product_id")]


def inventory_risk(
    products: DataFrame,
    inventory: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ordered: bool = True,
) -> DataFrame:
    """Stock position and risk tier per inventory row whose product exists.

    An inner equi-join on product_id: a product counted twice gives two rows,
    an uncounted product none. The stored days_of_supply is used as is.
    """
    joined = inventory.select(
        "product_id", "current_stock", "weekly_demand_avg", "days_of_supply"
    ).join(
        products.select("product_id", "product_name", "category", "safety_stock", "reorder_point"),
        "product_id",
        "inner",
    )
    out = joined.select(
        *RISK_COLUMNS[:-1],
        risk_level("current_stock", "safety_stock", "days_of_supply", "reorder_point", settings).alias("risk_level"),
    )
    return out.orderBy(*risk_order()) if ordered else out


INVENTORY_RISK_SQL = """
WITH inv AS (
  SELECT product_id, current_stock, weekly_demand_avg,
         CASE WHEN isnan(days_of_supply) THEN NULL ELSE days_of_supply END AS days_of_supply
  FROM inventory
)
SELECT p.product_id, p.product_name, p.category, p.safety_stock, p.reorder_point,
       i.current_stock, i.weekly_demand_avg, i.days_of_supply,
       CASE WHEN i.current_stock <= p.safety_stock THEN 'CRITICAL'
            WHEN i.days_of_supply <= 14 THEN 'STOCKOUT RISK'
            WHEN i.days_of_supply <= 21 THEN 'LOW STOCK'
            WHEN i.current_stock <= p.reorder_point THEN 'REORDER NOW'
            ELSE 'OK' END AS risk_level
FROM inv i JOIN products p ON i.product_id = p.product_id
ORDER BY i.days_of_supply ASC NULLS FIRST, p.product_id
"""


def flagged_inventory(risk: DataFrame, ordered: bool = True) -> DataFrame:
    """Inventory-risk rows whose tier is not OK, least cover first."""
    out = risk.where(F.col("risk_level") != F.lit(OK))
    return out.orderBy(*risk_order()) if ordered else out


FLAGGED_INVENTORY_SQL = f"SELECT * FROM ({INVENTORY_RISK_SQL}) r WHERE risk_level <> 'OK' " \
    "ORDER BY days_of_supply ASC NULLS FIRST, product_id"


def days_of_supply_recomputed(inventory: DataFrame) -> DataFrame:
    """Days of cover recomputed from stock and demand for every inventory row."""
    return inventory.select(
        "product_id",
        "current_stock",
        "weekly_demand_avg",
        days_of_supply("current_stock", "weekly_demand_avg").alias("days_of_supply_calc"),
    )


DAYS_OF_SUPPLY_SQL = """
SELECT product_id, current_stock, weekly_demand_avg,
       round(CAST(7 * current_stock AS DOUBLE) / NULLIF(weekly_demand_avg, 0), 1) + 0.0 AS days_of_supply_calc
FROM inventory
"""


def category_risk_summary(risk: DataFrame) -> DataFrame:
    """Tier counts per product category; category compared trimmed and lower-cased."""
    tier = F.col("risk_level")
    out = risk.groupBy(F.lower(F.trim(F.col("category"))).alias("category")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(tier == CRITICAL).alias("critical"),
        F.count_if(tier == STOCKOUT_RISK).alias("stockout_risk"),
        F.count_if(tier == LOW_STOCK).alias("low_stock"),
        F.count_if(tier == REORDER_NOW).alias("reorder_now"),
        F.count_if(tier == OK).alias("ok"),
    )
    return out.withColumn("at_risk_pct", pct(F.col("critical") + F.col("stockout_risk"), "row_count"))


CATEGORY_RISK_SUMMARY_SQL = f"""
SELECT lower(trim(category)) AS category, count(*) AS row_count,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE risk_level = 'STOCKOUT RISK') AS stockout_risk,
       count(*) FILTER (WHERE risk_level = 'LOW STOCK') AS low_stock,
       count(*) FILTER (WHERE risk_level = 'REORDER NOW') AS reorder_now,
       count(*) FILTER (WHERE risk_level = 'OK') AS ok,
       round(100 * CAST(count(*) FILTER (WHERE risk_level IN ('CRITICAL', 'STOCKOUT RISK')) AS DOUBLE)
             / count(*), 1) AS at_risk_pct
FROM ({INVENTORY_RISK_SQL}) r
GROUP BY lower(trim(category))
"""


def latest_inventory_snapshot(inventory: DataFrame) -> DataFrame:
    """One row per product: the row with the latest counted_at.

    Rows sharing product and counted_at are copies, so the pick is exact. A
    product has at most a few counts, so the per-product window stays small.
    """
    from supplylens.operators.purchasing import latest_per_key

    return latest_per_key(inventory, "product_id", "counted_at")


LATEST_INVENTORY_SNAPSHOT_SQL = """
SELECT product_id, current_stock, weekly_demand_avg, days_of_supply, counted_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY counted_at DESC) AS rn FROM inventory)
WHERE rn = 1
"""


def duplicate_inventory_rows(inventory: DataFrame) -> DataFrame:
    """Products with more than one stock row, with how the rows differ."""
    whole = F.struct(*[F.col(c) for c in inventory.columns])
    return (
        inventory.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(whole).alias("distinct_rows"),
            F.count_distinct(F.col("current_stock")).alias("stock_values"),
            F.min("counted_at").alias("first_counted_at"),
            F.max("counted_at").alias("last_counted_at"),
        )
        .where(F.col("row_count") > 1)
    )


DUPLICATE_INVENTORY_ROWS_SQL = """
WITH inv AS (
  SELECT product_id, current_stock, weekly_demand_avg,
         CASE WHEN isnan(days_of_supply) THEN NULL ELSE days_of_supply END AS days_of_supply, counted_at
  FROM inventory
)
SELECT product_id, count(*) AS row_count,
       count(DISTINCT struct_pack(product_id, current_stock, weekly_demand_avg, days_of_supply, counted_at))
         AS distinct_rows,
       count(DISTINCT current_stock) AS stock_values,
       min(counted_at) AS first_counted_at, max(counted_at) AS last_counted_at
FROM inv GROUP BY product_id HAVING count(*) > 1
"""


def days_of_supply_mismatch(raw_inventory: DataFrame) -> DataFrame:
    """Stock rows whose stored cover is NaN, missing, unexpected or stale.

    Takes the inventory table with NaN kept (``nan_to_null=False``).
    """
    stored = F.col("days_of_supply")
    calc = days_of_supply("current_stock", "weekly_demand_avg")
    nan = F.coalesce(F.isnan(stored), F.lit(False))
    issue = (
        F.when(nan, F.lit("nan"))
        .when(stored.isNull() & calc.isNotNull(), F.lit("missing"))
        .when(stored.isNotNull() & calc.isNull(), F.lit("unexpected"))
        .when(F.abs(stored - calc) > 0.05, F.lit("stale"))
    )
    return (
        raw_inventory.select(
            "product_id",
            "current_stock",
            "weekly_demand_avg",
            F.when(~nan, stored).alias("stored_days"),
            calc.alias("calc_days"),
            issue.alias("issue"),
        ).where(F.col("issue").isNotNull())
    )


DAYS_OF_SUPPLY_MISMATCH_SQL = """
WITH c AS (
  SELECT product_id, current_stock, weekly_demand_avg, days_of_supply AS stored,
         round(CAST(7 * current_stock AS DOUBLE) / NULLIF(weekly_demand_avg, 0), 1) + 0.0 AS calc
  FROM inventory
), t AS (
  SELECT product_id, current_stock, weekly_demand_avg,
         CASE WHEN isnan(stored) THEN NULL ELSE stored END AS stored_days, calc AS calc_days,
         CASE WHEN isnan(stored) THEN 'nan'
              WHEN stored IS NULL AND calc IS NOT NULL THEN 'missing'
              WHEN stored IS NOT NULL AND calc IS NULL THEN 'unexpected'
              WHEN abs(stored - calc) > 0.05 THEN 'stale' END AS issue
  FROM c
)
SELECT * FROM t WHERE issue IS NOT NULL
"""


def _open_po_by_product(purchase_orders: DataFrame) -> DataFrame:
    return (
        purchase_orders.where(is_in_transit())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("open_po_count"), F.sum("quantity_ordered").alias("open_units"))
    )


def _at_risk(risk: DataFrame) -> DataFrame:
    return risk.where(F.col("risk_level").isin(CRITICAL, STOCKOUT_RISK))


def inbound_cover(risk: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Units in transit for critical and stockout-risk products, and the cover after receipt.

    In-transit POs are aggregated per product before the join, so the join
    sees one row per product however many POs it has.
    """
    joined = _at_risk(risk).join(_open_po_by_product(purchase_orders), "product_id", "left")
    units = F.coalesce(F.col("open_units"), F.lit(0)).cast("long")
    return joined.select(
        "product_id",
        "product_name",
        "risk_level",
        "current_stock",
        "weekly_demand_avg",
        "days_of_supply",
        F.coalesce(F.col("open_po_count"), F.lit(0)).cast("long").alias("open_po_count"),
        units.alias("open_units"),
        days_of_supply(F.col("current_stock") + units, "weekly_demand_avg").alias("cover_after_inbound"),
    )


INBOUND_COVER_SQL = f"""
WITH r AS ({INVENTORY_RISK_SQL}),
o AS (SELECT product_id, count(*) AS n, CAST(sum(quantity_ordered) AS BIGINT) AS u
      FROM purchase_orders WHERE status = 'In Transit' GROUP BY product_id)
SELECT r.product_id, r.product_name, r.risk_level, r.current_stock, r.weekly_demand_avg, r.days_of_supply,
       coalesce(o.n, 0) AS open_po_count, coalesce(o.u, 0) AS open_units,
       round(CAST(7 * (r.current_stock + coalesce(o.u, 0)) AS DOUBLE) / NULLIF(r.weekly_demand_avg, 0), 1) + 0.0
         AS cover_after_inbound
FROM r LEFT JOIN o ON r.product_id = o.product_id
WHERE r.risk_level IN ('CRITICAL', 'STOCKOUT RISK')
"""


def uncovered_stockout_risk(risk: DataFrame, purchase_orders: DataFrame, ordered: bool = True) -> DataFrame:
    """Critical or stockout-risk rows whose product has no PO exactly 'In Transit'."""
    open_products = purchase_orders.where(is_in_transit()).select("product_id")
    out = _at_risk(risk).join(open_products, "product_id", "left_anti").select(
        "product_id",
        "product_name",
        "risk_level",
        "current_stock",
        "safety_stock",
        "weekly_demand_avg",
        "days_of_supply",
    )
    return out.orderBy(*risk_order()) if ordered else out


UNCOVERED_STOCKOUT_RISK_SQL = f"""
SELECT product_id, product_name, risk_level, current_stock, safety_stock, weekly_demand_avg, days_of_supply
FROM ({INVENTORY_RISK_SQL}) r
WHERE risk_level IN ('CRITICAL', 'STOCKOUT RISK')
  AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.status = 'In Transit' AND o.product_id = r.product_id)
ORDER BY days_of_supply ASC NULLS FIRST, product_id
"""


def reorder_suggestions(risk: DataFrame, purchase_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Units to order for each flagged stock row, net of units already in transit.

    Expects one row per product in ``risk`` and the current version of each PO, so that recounts and superseded
    rows don't count twice.

    The target stock covers ``low_stock_days`` of weekly demand on top of the
    safety stock, and never less than the reorder point. The suggestion is the
    gap between that target and stock plus open units, at least 0; it is null
    when stock or demand is unknown.
    """
    flagged = risk.where(F.col("risk_level") != F.lit(OK))
    joined = flagged.join(_open_po_by_product(purchase_orders), "product_id", "left")
    open_units = F.coalesce(F.col("open_units"), F.lit(0)).cast("long")
    cover_units = F.ceil(F.col("weekly_demand_avg") * F.lit(float(settings.low_stock_days)) / 7)
    target = F.greatest(F.coalesce(F.col("safety_stock"), F.lit(0)) + cover_units, F.col("reorder_point"))
    target = F.when(F.col("weekly_demand_avg").isNotNull(), target).cast("long")
    gap = target - F.col("current_stock") - open_units
    return joined.select(
        "product_id",
        "product_name",
        "risk_level",
        "current_stock",
        open_units.alias("open_units"),
        "weekly_demand_avg",
        "safety_stock",
        "reorder_point",
        target.alias("target_stock"),
        F.when(gap.isNotNull(), F.greatest(gap, F.lit(0))).cast("long").alias("suggested_units"),
    )


REORDER_SUGGESTIONS_SQL = f"""
WITH latest AS ({LATEST_INVENTORY_SNAPSHOT_SQL}),
r AS ({INVENTORY_RISK_SQL.replace("inventory", "latest")}),
o AS (SELECT product_id, CAST(sum(quantity_ordered) AS BIGINT) AS u
      FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY updated_at DESC) AS rn FROM purchase_orders)
      WHERE rn = 1 AND status = 'In Transit' GROUP BY product_id),
t AS (
  SELECT r.*, coalesce(o.u, 0) AS open_units,
         CASE WHEN r.weekly_demand_avg IS NOT NULL THEN
           CAST(greatest(coalesce(r.safety_stock, 0) + CAST(ceil(r.weekly_demand_avg * 21.0 / 7) AS BIGINT),
                         r.reorder_point) AS BIGINT) END AS target_stock
  FROM r LEFT JOIN o ON r.product_id = o.product_id
  WHERE r.risk_level <> 'OK'
)
SELECT product_id, product_name, risk_level, current_stock, open_units, weekly_demand_avg, safety_stock,
       reorder_point, target_stock,
       CASE WHEN target_stock - current_stock - open_units IS NOT NULL
            THEN CAST(greatest(target_stock - current_stock - open_units, 0) AS BIGINT) END AS suggested_units
FROM t
"""

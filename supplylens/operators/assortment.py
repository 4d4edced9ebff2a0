"""What is bought and sold by group: value classes, subtotals of purchasing, and products in demand over moving periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.expressions import CANCELLED, is_delivered, order_value_exact, pct, week_start
from supplylens.operators.ordering import number_rows
from supplylens.operators.purchasing import PO_CURRENT_STATE_SQL
from supplylens.settings import DEFAULT_SETTINGS, Settings

_PIECE = 14  # ranks are added up in pieces of 2^14


def abc_products(products: DataFrame, customer_orders: DataFrame, po_state: DataFrame) -> DataFrame:
    """Products by the value shipped to customers: A for the first 80%, B up to 95%, C for the rest.

    A product's units are valued at the cost of its latest order. Running totals of the ranked products are taken in
    pieces, with one row for each piece to add them up, so no task sees all products.
    """
    shipped = customer_orders.distinct().where("quantity_fulfilled > 0").groupBy("product_id").agg(F.sum("quantity_fulfilled").alias("units"))
    priced = po_state.where(~F.col("status").eqNullSafe(F.lit(CANCELLED))).where("order_date is not null and unit_cost is not null")
    costs = priced.groupBy("product_id").agg(F.max_by("unit_cost", F.struct("order_date", "po_id")).alias("unit_cost"))
    units = F.coalesce("units", F.lit(0).cast("long"))
    value = F.coalesce(units.cast("decimal(18,0)") * F.col("unit_cost"), F.lit(0)).cast("decimal(38,4)")
    valued = products.select("product_id", "product_name").join(shipped, "product_id", "left").join(costs, "product_id", "left")
    valued = valued.select("product_id", "product_name", units.alias("shipped_units"), "unit_cost", value.alias("value"))
    ranked = number_rows(valued, [F.desc("value"), F.col("product_id")], "value_rank").withColumn("_piece", F.shiftright("value_rank", _PIECE))
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranked.groupBy("_piece").agg(F.sum("value").alias("_value"))
    pieces = pieces.select("_piece", F.sum("_value").over(earlier).alias("_before"), F.sum("_value").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("_piece").orderBy("value_rank").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("_before", F.lit(0)) + F.coalesce(F.sum("value").over(within), F.lit(0))
    below = lambda share: F.col("_upto") < F.col("_total") * F.lit(share).cast("decimal(3,2)")
    return ranked.join(pieces, "_piece").withColumn("_upto", before).select(
        *("product_id", "product_name", "shipped_units", "unit_cost"),
        F.col("value").cast("double").alias("shipped_value"),
        F.col("value_rank").cast("long").alias("value_rank"),
        F.when(below("0.80"), "A").when(below("0.95"), "B").otherwise("C").alias("abc_class"),
    )


ABC_PRODUCTS_SQL = f"""
WITH shipped AS (
  SELECT product_id, sum(quantity_fulfilled) AS units FROM (SELECT DISTINCT * FROM customer_orders)
  WHERE quantity_fulfilled > 0 GROUP BY product_id),
cost AS (
  SELECT product_id, unit_cost FROM ({PO_CURRENT_STATE_SQL})
  WHERE order_date IS NOT NULL AND unit_cost IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, po_id DESC) = 1),
valued AS (
  SELECT p.product_id, product_name, CAST(coalesce(units, 0) AS BIGINT) AS shipped_units, unit_cost,
         CAST(coalesce(CAST(coalesce(units, 0) AS DECIMAL(18, 0)) * unit_cost, 0) AS DECIMAL(38, 4)) AS value
  FROM products p LEFT JOIN shipped USING (product_id) LEFT JOIN cost USING (product_id)),
ranked AS (
  SELECT *, row_number() OVER by_value AS value_rank, sum(value) OVER by_value - value AS before, sum(value) OVER () AS total
  FROM valued WINDOW by_value AS (ORDER BY value DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, product_name, shipped_units, unit_cost, CAST(value AS DOUBLE) AS shipped_value, value_rank,
       CASE WHEN 100 * before < 80 * total THEN 'A' WHEN 100 * before < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def purchasing_cube(
    po_state: DataFrame, products: DataFrame, vendor_profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Orders, spend and punctuality by product category, vendor country and order month, with every subtotal.

    Orders are first added up by all three and by vendor. Only these sums are repeated for the eight groupings.
    """
    dimensions = ("category", "country", "order_month")
    categories = products.select("product_id", F.lower(F.trim("category")).alias("category"))
    countries = vendor_profiles.select("vendor_id", F.upper(F.trim("country")).alias("country"))
    bought = po_state.where(~F.col("status").eqNullSafe(F.lit(CANCELLED))).join(categories, "product_id", "left").join(countries, "vendor_id", "left")
    late = is_delivered() & (F.col("days_late") > settings.grace_days)
    by_vendor = bought.groupBy("category", "country", F.trunc("order_date", "month").alias("order_month"), "vendor_id").agg(
        F.count("*").alias("orders"),
        F.sum(F.col("quantity_ordered").cast("decimal(18,0)") * F.col("unit_cost")).alias("spend"),
        F.count_if(is_delivered()).alias("delivered"),
        F.count_if(late).alias("late"),
    )
    grouped = by_vendor.cube(*dimensions).agg(
        *((F.grouping(name) == 0).alias(f"by_{name.removeprefix('order_')}") for name in dimensions),
        F.sum("orders").alias("order_count"),
        F.count_distinct("vendor_id").alias("vendor_count"),
        F.coalesce(F.round(F.sum("spend"), 2).cast("double"), F.lit(0.0)).alias("spend"),
        F.sum("delivered").alias("delivered_orders"),
        F.sum("late").alias("late_deliveries"),
    )
    rate = pct(F.col("delivered_orders") - F.col("late_deliveries"), "delivered_orders").alias("on_time_rate_pct")
    measures = ("order_count", "vendor_count", "spend", "delivered_orders", "late_deliveries")
    return grouped.select("by_category", "by_country", "by_month", *dimensions, *measures, rate)


PURCHASING_CUBE_SQL = f"""
SELECT grouping(category) = 0 AS by_category, grouping(country) = 0 AS by_country, grouping(order_month) = 0 AS by_month,
       category, country, order_month, count(*) AS order_count, count(DISTINCT vendor_id) AS vendor_count,
       coalesce(CAST(round(sum(CAST(quantity_ordered AS DECIMAL(18, 0)) * unit_cost), 2) AS DOUBLE), 0) AS spend,
       count(*) FILTER (WHERE status = 'Delivered') AS delivered_orders,
       count(*) FILTER (WHERE status = 'Delivered' AND days_late > 0) AS late_deliveries,
       round(100 * CAST(count(*) FILTER (WHERE status = 'Delivered' AND coalesce(days_late, 0) <= 0) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE status = 'Delivered'), 0), 1) AS on_time_rate_pct
FROM (SELECT po.*, lower(trim(p.category)) AS category, upper(trim(v.country)) AS country,
             CAST(date_trunc('month', order_date) AS DATE) AS order_month
      FROM ({PO_CURRENT_STATE_SQL}) po LEFT JOIN products p USING (product_id) LEFT JOIN vendor_profiles v USING (vendor_id)
      WHERE status IS DISTINCT FROM 'Cancelled')
GROUP BY CUBE (category, country, order_month)
"""


def weekly_product_sketches(customer_orders: DataFrame, products: DataFrame) -> DataFrame:
    """One small summary of the products ordered for each category and week, to be stored and merged later.

    With 2^14 registers a merged count is off by 0.8% on average, however many summaries it comes from.
    """
    categories = products.select("product_id", F.lower(F.trim("category")).alias("category"))
    dated = customer_orders.join(categories, "product_id").withColumn("week_start", week_start("order_ts"))
    return dated.groupBy("category", "week_start").agg(F.hll_sketch_agg("product_id", F.lit(14)).alias("products"))


def active_assortment(sketches: DataFrame) -> DataFrame:
    """About how many products were ordered in the last 1, 4 and 13 weeks, from ``weekly_product_sketches`` alone.

    Each summary counts towards its own week and the twelve after it, as far as they have orders themselves.
    """
    weeks_on = F.explode(F.sequence(F.lit(0), F.lit(12))).alias("age")
    reaching = sketches.select("*", weeks_on).withColumn("week_start", F.expr("date_add(week_start, 7 * age)"))
    merged = lambda weeks: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < weeks, F.col("products"))))
    counted = reaching.groupBy("category", "week_start").agg(
        F.min("age").alias("_latest"), *(merged(weeks).alias(f"products_{weeks}w") for weeks in (1, 4, 13))
    )
    return counted.where("_latest = 0").drop("_latest")


ACTIVE_ASSORTMENT_SQL = """
WITH ordered AS (
  SELECT DISTINCT lower(trim(category)) AS category, CAST(date_trunc('week', order_ts) AS DATE) AS week, product_id
  FROM customer_orders JOIN products USING (product_id))
SELECT a.category, a.week AS week_start,
       count(DISTINCT b.product_id) FILTER (WHERE b.week = a.week) AS products_1w,
       count(DISTINCT b.product_id) FILTER (WHERE b.week > a.week - 28) AS products_4w, count(DISTINCT b.product_id) AS products_13w
FROM (SELECT DISTINCT category, week FROM ordered) a
JOIN ordered b ON b.category IS NOT DISTINCT FROM a.category AND b.week <= a.week AND b.week > a.week - 91
GROUP BY a.category, a.week
"""

"""Customer fill rates, backorders and customer-order checks.

Orders are aggregated per product before the product join; the partial
aggregation absorbs a product that holds a large share of the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.functions.expressions import contains_backorder, pct, week_start
from supplylens.settings import DEFAULT_SETTINGS, Settings

FILL_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "total_orders",
    "total_requested",
    "total_fulfilled",
    "fill_rate_pct",
    "backorder_count",
]

ORDER_COLUMNS = ["order_id", "product_id", "quantity_requested", "quantity_fulfilled", "fulfillment_status", "order_ts"]


def fill_order() -> list[Column]:
    return [F.asc_nulls_first("fill_rate_pct"), F.asc_nulls_first("product_id")]


def fill_aggs() -> list[Column]:
    """Order count, units requested and filled, and backorders, as aggregate columns."""
    return [
        F.count("order_id").alias("total_orders"),
        F.sum("quantity_requested").alias("total_requested"),
        F.sum("quantity_fulfilled").alias("total_fulfilled"),
        F.count_if(contains_backorder()).alias("backorder_count"),
    ]


def fill_rate() -> Column:
    return pct("total_fulfilled", "total_requested").alias("fill_rate_pct")


def fulfillment_rate(customer_orders: DataFrame, products: DataFrame, ordered: bool = True) -> DataFrame:
    """Demand, units filled, fill rate and backorders per known product, worst first."""
    per_product = customer_orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*fill_aggs())
    out = per_product.join(products.select("product_id", "product_name", "category"), "product_id").select(
        "product_id",
        "product_name",
        "category",
        "total_orders",
        "total_requested",
        "total_fulfilled",
        fill_rate(),
        "backorder_count",
    )
    return out.orderBy(*fill_order()) if ordered else out


FULFILLMENT_RATE_SQL = """
WITH a AS (
  SELECT product_id, count(order_id) AS total_orders,
         CAST(sum(quantity_requested) AS BIGINT) AS total_requested,
         CAST(sum(quantity_fulfilled) AS BIGINT) AS total_fulfilled,
         count(*) FILTER (WHERE fulfillment_status ILIKE '%backorder%') AS backorder_count
  FROM customer_orders WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT a.product_id, p.product_name, p.category, a.total_orders, a.total_requested, a.total_fulfilled,
       round(100 * CAST(a.total_fulfilled AS DOUBLE) / NULLIF(a.total_requested, 0), 1) AS fill_rate_pct,
       a.backorder_count
FROM a JOIN products p ON a.product_id = p.product_id
ORDER BY fill_rate_pct ASC NULLS FIRST, a.product_id
"""


def low_fill_products(fill: DataFrame, settings: Settings = DEFAULT_SETTINGS, ordered: bool = True) -> DataFrame:
    """Fulfillment rows whose rounded fill rate is below the target."""
    out = fill.where(F.col("fill_rate_pct") < F.lit(float(settings.fill_target)))
    return out.orderBy(*fill_order()) if ordered else out


LOW_FILL_PRODUCTS_SQL = f"""
SELECT * FROM ({FULFILLMENT_RATE_SQL}) f WHERE fill_rate_pct < 90
ORDER BY fill_rate_pct ASC NULLS FIRST, product_id
"""


def fill_rate_by_category(customer_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fill rate and backorders per category (trimmed, lower-cased).

    Orders are summed per product first; the category aggregate then counts
    products without a distinct.
    """
    per_product = customer_orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*fill_aggs())
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return (
        joined.groupBy(F.lower(F.trim(F.col("category"))).alias("category"))
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sum("total_requested").alias("total_requested"),
            F.sum("total_fulfilled").alias("total_fulfilled"),
            F.sum("backorder_count").alias("backorder_count"),
        )
        .select("category", "product_count", "total_requested", "total_fulfilled", fill_rate(), "backorder_count")
    )


FILL_RATE_BY_CATEGORY_SQL = """
SELECT lower(trim(p.category)) AS category, count(DISTINCT c.product_id) AS product_count,
       CAST(sum(c.quantity_requested) AS BIGINT) AS total_requested,
       CAST(sum(c.quantity_fulfilled) AS BIGINT) AS total_fulfilled,
       round(100 * CAST(sum(c.quantity_fulfilled) AS DOUBLE) / NULLIF(sum(c.quantity_requested), 0), 1)
         AS fill_rate_pct,
       count(*) FILTER (WHERE c.fulfillment_status ILIKE '%backorder%') AS backorder_count
FROM customer_orders c JOIN products p ON c.product_id = p.product_id
GROUP BY lower(trim(p.category))
"""


def monthly_fill_rate(customer_orders: DataFrame) -> DataFrame:
    """Fill rate per product per calendar month of ordering."""
    return (
        customer_orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.to_date(F.date_trunc("month", F.col("order_ts"))).alias("month"))
        .agg(*fill_aggs()[1:])
        .select("product_id", "month", "total_requested", "total_fulfilled", fill_rate(), "backorder_count")
    )


MONTHLY_FILL_RATE_SQL = """
SELECT product_id, CAST(date_trunc('month', order_ts) AS DATE) AS month,
       CAST(sum(quantity_requested) AS BIGINT) AS total_requested,
       CAST(sum(quantity_fulfilled) AS BIGINT) AS total_fulfilled,
       round(100 * CAST(sum(quantity_fulfilled) AS DOUBLE) / NULLIF(sum(quantity_requested), 0), 1)
         AS fill_rate_pct,
       count(*) FILTER (WHERE fulfillment_status ILIKE '%backorder%') AS backorder_count
FROM customer_orders WHERE product_id IS NOT NULL GROUP BY 1, 2
"""


def weekly_backorder_rate(customer_orders: DataFrame) -> DataFrame:
    """Share of customer orders ending in a backorder, per calendar week of ordering."""
    return (
        customer_orders.groupBy(week_start("order_ts").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("order_rows"), F.count_if(contains_backorder()).alias("backorder_rows"))
        .withColumn("backorder_rate_pct", pct("backorder_rows", "order_rows", 2))
    )


WEEKLY_BACKORDER_RATE_SQL = """
SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week_start, count(*) AS order_rows,
       count(*) FILTER (WHERE fulfillment_status ILIKE '%backorder%') AS backorder_rows,
       round(100 * CAST(count(*) FILTER (WHERE fulfillment_status ILIKE '%backorder%') AS DOUBLE) / count(*), 2)
         AS backorder_rate_pct
FROM customer_orders GROUP BY 1
"""


def overfilled_customer_orders(customer_orders: DataFrame) -> DataFrame:
    """Order rows that shipped more units than requested."""
    return customer_orders.where(F.col("quantity_fulfilled") > F.col("quantity_requested")).select(
        "order_id",
        "product_id",
        "quantity_requested",
        "quantity_fulfilled",
        (F.col("quantity_fulfilled") - F.col("quantity_requested")).alias("excess_units"),
    )


OVERFILLED_CUSTOMER_ORDERS_SQL = """
SELECT order_id, product_id, quantity_requested, quantity_fulfilled,
       quantity_fulfilled - quantity_requested AS excess_units
FROM customer_orders WHERE quantity_fulfilled > quantity_requested
"""


def classify_customer_orders(customer_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct customer-order rows with a quarantine reason, null for usable rows.

    Exact repeats are dropped with a distinct keyed by the whole row. The
    first reason that applies wins: no order id, unknown product, no quantity.
    """
    distinct_rows = customer_orders.select(*ORDER_COLUMNS).distinct()
    known = products.select("product_id", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("no order id"))
        .when(F.col("_known").isNull(), F.lit("unknown product"))
        .when(
            F.col("quantity_requested").isNull() | F.col("quantity_fulfilled").isNull(), F.lit("no quantity")
        )
    )
    return distinct_rows.join(known, "product_id", "left").select(*ORDER_COLUMNS, reason.alias("reason"))


def clean_customer_orders(classified: DataFrame) -> DataFrame:
    """The usable rows of ``classify_customer_orders``."""
    return classified.where(F.col("reason").isNull()).select(*ORDER_COLUMNS)


def quarantined_customer_orders(classified: DataFrame) -> DataFrame:
    """The rejected rows of ``classify_customer_orders`` with their reason."""
    return classified.where(F.col("reason").isNotNull())


CLEAN_CUSTOMER_ORDERS_SQL = """
SELECT DISTINCT c.order_id, c.product_id, c.quantity_requested, c.quantity_fulfilled, c.fulfillment_status,
       c.order_ts
FROM customer_orders c JOIN products p ON c.product_id = p.product_id
WHERE c.order_id IS NOT NULL AND c.quantity_requested IS NOT NULL AND c.quantity_fulfilled IS NOT NULL
"""

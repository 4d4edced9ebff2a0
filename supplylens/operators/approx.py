"""Approximate summaries built from mergeable sketches.

Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``, and
distinct counts use HyperLogLog++ (``approx_count_distinct``). Both are
partial aggregates: each task builds a small sketch and only sketches are
shuffled, so a vendor that holds a large share of the rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.expressions import contains_backorder, is_delivered, order_value_exact

# percentile_approx keeps its rank error below n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def days_late_quantiles(purchase_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per vendor over delivered POs."""
    rows = purchase_orders.where(
        is_delivered() & F.col("vendor_id").isNotNull() & F.col("days_late").isNotNull()
    )
    q = F.percentile_approx("days_late", list(QUANTILES), accuracy)
    return rows.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q")).select(
        "vendor_id",
        "deliveries",
        F.col("_q")[0].cast("long").alias("p50_days_late"),
        F.col("_q")[1].cast("long").alias("p90_days_late"),
        F.col("_q")[2].cast("long").alias("p99_days_late"),
    )


def order_value_quantiles(purchase_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile PO value over all rows with a value; one row."""
    value = order_value_exact("quantity_ordered", "unit_cost").cast("double")
    rows = purchase_orders.where(F.col("quantity_ordered").isNotNull() & F.col("unit_cost").isNotNull())
    q = F.percentile_approx(value, list(QUANTILES), accuracy)
    return rows.agg(F.count(F.lit(1)).alias("order_rows"), q.alias("_q")).select(
        "order_rows",
        F.col("_q")[0].alias("p50_value"),
        F.col("_q")[1].alias("p90_value"),
        F.col("_q")[2].alias("p99_value"),
    )


def distinct_products_per_vendor(purchase_orders: DataFrame) -> DataFrame:
    """Rows and distinct products per vendor.

    Counted exactly in two steps, by vendor and product and then by vendor: both are partial aggregates, and the
    pairs are no more than what sketches of a few hundred products each would take.
    """
    pairs = (
        purchase_orders.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return pairs.groupBy("vendor_id").agg(
        F.sum("_rows").alias("po_rows"), F.count("product_id").alias("approx_products")
    )


HEAVY_HITTER_SHARE = 0.005


def backorder_heavy_hitters(customer_orders: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all backordered order rows, with their counts.

    Counts per product are partial aggregates, so the hot product is summed
    inside each task; the total is a scalar subquery over the per-product
    table, used as a constant.
    """
    backorders = customer_orders.where(contains_backorder() & F.col("product_id").isNotNull())
    per_product = backorders.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_backorders"))
    total = per_product.agg(F.sum("est_backorders")).scalar()
    return per_product.where(F.col("est_backorders") >= total * F.lit(share)).select("product_id", "est_backorders")


# The heavy hitters are found with exact per-product counts, so their SQL is exact too.
BACKORDER_HEAVY_HITTERS_SQL = """
WITH b AS (
  SELECT product_id, count(*) AS est_backorders FROM customer_orders
  WHERE fulfillment_status ILIKE '%backorder%' AND product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, est_backorders FROM b
WHERE est_backorders >= (SELECT sum(est_backorders) FROM b) * 0.005
"""

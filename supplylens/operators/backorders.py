"""Why customers had to wait: each backordered order beside the purchase orders open on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.functions.expressions import contains_backorder
from supplylens.operators.purchasing import PO_CURRENT_STATE_SQL
from supplylens.operators.skew import join_spread


def backorder_causes(customer_orders: DataFrame, po_state: DataFrame) -> DataFrame:
    """Every backordered customer order with the cause: a late vendor, stock on its way, or no order at all.

    A purchase order was open on a day from its order date until the day before it arrived, and overdue once its
    promised date had passed. Each one counts towards the days, of those with a waiting customer for its product, on
    which it was open. The counts are summed by product and day before they meet the customers' orders, so a product
    with many orders on both sides never pairs them.
    """
    waiting = (
        customer_orders.where(contains_backorder() & F.col("product_id").isNotNull())
        .distinct()
        .withColumn("_day", F.to_date("order_ts"))
    )
    # Spark's size estimates know nothing of the days in a list, so both joins name their kind.
    days = waiting.groupBy("product_id").agg(F.collect_set("_day").alias("_days")).hint("merge")
    known = (F.col("status") == "In Transit") | ((F.col("status") == "Delivered") & F.col("actual_delivery").isNotNull())
    until = F.when(F.col("status") == "Delivered", F.col("actual_delivery"))
    spans = po_state.where(F.col("order_date").isNotNull() & known).withColumn("_until", until)
    was_open = lambda day: (day >= F.col("order_date")) & (F.col("_until").isNull() | (day < F.col("_until")))
    overdue = F.col("expected_delivery") < F.col("_day")
    by_day = (
        join_spread(spans, days, ["product_id"], "po_id")
        .select("product_id", "expected_delivery", F.explode(F.filter("_days", was_open)).alias("_day"))
        .groupBy("product_id", "_day")
        .agg(
            F.count(F.lit(1)).alias("_open"),
            F.count_if(overdue).alias("_overdue"),
            F.min(F.when(overdue, F.col("expected_delivery"))).alias("_promised"),
        )
    )
    return waiting.join(by_day.hint("merge"), ["product_id", "_day"], "left").select(
        "order_id",
        "product_id",
        "order_ts",
        "quantity_requested",
        "quantity_fulfilled",
        F.coalesce("_open", F.lit(0).cast("long")).alias("open_po_count"),
        F.coalesce("_overdue", F.lit(0).cast("long")).alias("overdue_po_count"),
        F.datediff("_day", "_promised").alias("max_days_overdue"),
        F.when(F.col("_overdue") > 0, "vendor delay")
        .when(F.col("_open") > 0, "on the way")
        .otherwise("not reordered")
        .alias("cause"),
    )


BACKORDER_CAUSES_SQL = f"""
WITH waiting AS (
  SELECT *, CAST(order_ts AS DATE) AS day, row_number() OVER () AS n
  FROM (SELECT DISTINCT * FROM customer_orders
        WHERE product_id IS NOT NULL AND fulfillment_status ILIKE '%backorder%')),
po AS ({PO_CURRENT_STATE_SQL}),
matched AS (
  SELECT w.n, count(*) AS open, count(*) FILTER (WHERE po.expected_delivery < w.day) AS overdue,
         max(w.day - po.expected_delivery) FILTER (WHERE po.expected_delivery < w.day) AS days
  FROM waiting w JOIN po ON po.product_id = w.product_id AND po.order_date <= w.day
   AND (po.status = 'In Transit' OR (po.status = 'Delivered' AND po.actual_delivery > w.day))
  GROUP BY w.n)
SELECT order_id, product_id, order_ts, quantity_requested, quantity_fulfilled,
       coalesce(open, 0) AS open_po_count, coalesce(overdue, 0) AS overdue_po_count, days AS max_days_overdue,
       CASE WHEN overdue > 0 THEN 'vendor delay' WHEN open > 0 THEN 'on the way' ELSE 'not reordered' END AS cause
FROM waiting LEFT JOIN matched USING (n)
"""

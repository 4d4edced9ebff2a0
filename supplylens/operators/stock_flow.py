"""Which goods filled which orders: units matched first in, first out, and the next arrival after a day.

A product's units are numbered in the order they were received, and again in the order they were shipped. Each receipt and
each customer order holds a span of these numbers, and spans that overlap share units. No product's history is ever
sorted in one task: running totals are taken over days first and within a day after that, and spans meet in pieces of
65,536 units, into which the last span of earlier pieces is carried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.expressions import contains_backorder
from supplylens.operators.inventory import LATEST_INVENTORY_SNAPSHOT_SQL
from supplylens.operators.purchasing import PO_CURRENT_STATE_SQL
from supplylens.operators.skew import join_spread
from supplylens.session import ensure_checkpoint_dir

_NEVER = dt.date(9999, 12, 31)


def number_units(rows: DataFrame, day: Column, order: list[Column | str]) -> DataFrame:
    """Adds the span (start, end] of each row's ``units`` among all of its ``product_id``, by day and then ``order``.

    The rows are read once for the days and once for themselves, so callers checkpoint what is costly to compute.
    """
    dated = rows.withColumn("_day", day)
    earlier_rows = Window.partitionBy("product_id", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda units, window: F.coalesce(F.sum(units).over(window), F.lit(0))
    daily = dated.groupBy("product_id", "_day").agg(F.sum("units").alias("_units"))
    daily = daily.select("product_id", "_day", before("_units", earlier_days).alias("_before"))
    placed = dated.withColumn("_start", before("units", earlier_rows)).join(daily, ["product_id", "_day"])
    start = F.col("_before") + F.col("_start")
    return placed.withColumns({"start": start, "end": start + F.col("units")}).drop("_day", "_before", "_start")


def received_goods(goods_receipts: DataFrame, po_state: DataFrame) -> DataFrame:
    """Receipts with units, each once, with the product, vendor and cost of their purchase order."""
    goods = goods_receipts.dropDuplicates(["receipt_id"]).where("quantity_received > 0")
    origin = po_state.select("po_id", "product_id", "vendor_id", "unit_cost")
    return goods.select("receipt_id", "po_id", "received_on", F.col("quantity_received").alias("units")).join(origin, "po_id")


def shipment_origin_trace(customer_orders: DataFrame, goods_receipts: DataFrame, po_state: DataFrame) -> DataFrame:
    """The units that each customer order took from each receipt, first in, first out, whatever the dates.

    Exact repeats of an order or receipt count once, and quantities below 1 add no units. Units shipped beyond all that
    was received come in a row without a receipt.
    """
    ensure_checkpoint_dir(po_state.sparkSession)
    goods = received_goods(goods_receipts, po_state).checkpoint()
    received = number_units(goods, F.coalesce("received_on", F.lit(_NEVER)), ["receipt_id"])
    orders = customer_orders.distinct().where("product_id is not null and quantity_fulfilled > 0")
    orders = orders.select("order_id", "order_ts", "product_id", F.col("quantity_fulfilled").alias("units")).checkpoint()
    shipped = number_units(orders, F.to_date("order_ts"), ["order_ts", F.asc_nulls_first("order_id"), "units"])

    receipt = F.struct("start", "end", "receipt_id", "po_id", "vendor_id", "unit_cost").alias("receipt")
    # Behind a product's last receipt lies one without end that nothing is known of.
    known = goods.groupBy("product_id").agg(F.sum("units").alias("start"))
    beyond = orders.select("product_id").distinct().join(known, "product_id", "left").withColumn("start", F.coalesce("start", F.lit(0)))
    nothing = {"receipt_id": "long", "po_id": "string", "vendor_id": "long", "unit_cost": "decimal(18,4)"}
    beyond = beyond.withColumns({"end": F.lit(1 << 62), **{name: F.lit(None).cast(kind) for name, kind in nothing.items()}})
    sources = received.select("product_id", "start", receipt).unionByName(beyond.select("product_id", "start", receipt))
    customer = F.struct("start", "end", "order_id", "order_ts").alias("order")
    spans = sources.unionByName(shipped.select("product_id", "start", customer), allowMissingColumns=True).checkpoint()

    # Two spans that overlap share the start of the later one, so every pair is found once, at that start.
    met = _with_last_spans(spans).where(F.col("order").isNotNull() & F.col("receipt").isNotNull())
    units = F.least("receipt.end", "order.end") - F.col("start")
    return met.withColumn("units", units).where("units > 0").select(
        "order.order_id", "order.order_ts", "product_id", "receipt.receipt_id", "receipt.po_id", "receipt.vendor_id", "receipt.unit_cost", "units"
    )


def _with_last_spans(spans: DataFrame) -> DataFrame:
    """Fills ``receipt`` and ``order`` with the last of their kind that starts before a row, or with it for receipts."""
    sides = ("receipt", "order")
    pieces = spans.withColumn("_piece", F.shiftright("start", 16))
    within = Window.partitionBy("product_id", "_piece").orderBy("start", F.col("order").isNotNull())
    filled = pieces.withColumns({side: F.last(side, ignorenulls=True).over(within) for side in sides})
    earlier = Window.partitionBy("product_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    last = pieces.groupBy("product_id", "_piece").agg(*(F.max(side).alias(side) for side in sides))  # by their start
    carried = last.select("product_id", "_piece", *(F.last(side, ignorenulls=True).over(earlier).alias(f"_{side}") for side in sides))
    joined = filled.join(carried, ["product_id", "_piece"])
    return joined.select("product_id", "start", *(F.coalesce(side, f"_{side}").alias(side) for side in sides))


SHIPMENT_ORIGIN_TRACE_SQL = f"""
WITH po AS ({PO_CURRENT_STATE_SQL}),
receipt AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY received_on NULLS LAST, receipt_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM (SELECT DISTINCT receipt_id, po_id, received_on, quantity_received AS units FROM goods_receipts WHERE quantity_received > 0)
  JOIN (SELECT po_id, product_id, vendor_id, unit_cost FROM po) USING (po_id)),
shipped AS (
  SELECT order_id, order_ts, product_id, quantity_fulfilled AS units,
         sum(quantity_fulfilled) OVER (PARTITION BY product_id ORDER BY order_ts, order_id NULLS FIRST, quantity_fulfilled
                                       ROWS UNBOUNDED PRECEDING) AS upto
  FROM (SELECT DISTINCT * FROM customer_orders WHERE product_id IS NOT NULL AND quantity_fulfilled > 0)),
total AS (SELECT product_id, max(upto) AS upto FROM receipt GROUP BY product_id)
SELECT s.order_id, s.order_ts, s.product_id, r.receipt_id, r.po_id, r.vendor_id, r.unit_cost,
       CAST(least(s.upto, r.upto) - greatest(s.upto - s.units, r.upto - r.units) AS BIGINT) AS units
FROM shipped s JOIN receipt r ON r.product_id = s.product_id AND r.upto - r.units < s.upto AND s.upto - s.units < r.upto
UNION ALL
SELECT order_id, order_ts, s.product_id, NULL, NULL, NULL, NULL,
       CAST(s.upto - greatest(s.upto - s.units, coalesce(t.upto, 0)) AS BIGINT)
FROM shipped s LEFT JOIN total t ON t.product_id = s.product_id WHERE s.upto > coalesce(t.upto, 0)
"""


def stock_valuation(products: DataFrame, stock: DataFrame, goods_receipts: DataFrame, po_state: DataFrame) -> DataFrame:
    """What the stock on hand cost, taking it to be the goods received last, and since when the oldest of it lies there.

    ``stock`` has one count for each product. Receipts without a day don't count. The value is null if a unit taken has no
    known cost, and all figures are null if the count is.
    """
    on_hand = stock.join(products.select("product_id", "product_name"), "product_id").select("product_id", "product_name", "current_stock")
    ensure_checkpoint_dir(po_state.sparkSession)
    dated = received_goods(goods_receipts, po_state).where("received_on is not null").checkpoint()
    received = number_units(dated, F.col("received_on"), ["receipt_id"])
    wanted = received.groupBy("product_id").agg(F.max("end").alias("total")).join(on_hand, "product_id").where("current_stock > 0")
    left = F.col("current_stock") - F.col("total") + F.col("end")  # what later receipts leave to this one
    taken = join_spread(received, wanted.select("product_id", "total", "current_stock"), ["product_id"], "receipt_id")
    taken = taken.withColumn("taken", F.least("units", left)).where("taken > 0")
    cost = F.sum(F.col("taken").cast("decimal(18,0)") * F.col("unit_cost"))
    figures = taken.groupBy("product_id").agg(
        F.sum("taken").alias("covered"),
        F.when(F.count_if(F.col("unit_cost").isNull()) == 0, F.round(cost, 2).cast("double")).alias("value"),
        F.min("received_on").alias("oldest_received_on"),
    )
    counted = F.col("current_stock").isNotNull()
    return on_hand.join(figures, "product_id", "left").select(
        "product_id",
        "product_name",
        "current_stock",
        F.when(counted, F.coalesce("covered", F.lit(0).cast("long"))).alias("covered_units"),
        F.when(counted & F.col("covered").isNull(), F.lit(0.0)).otherwise(F.col("value")).alias("stock_value"),
        "oldest_received_on",
    )


STOCK_VALUATION_SQL = f"""
WITH po AS ({PO_CURRENT_STATE_SQL}), stock AS ({LATEST_INVENTORY_SNAPSHOT_SQL}),
receipt AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY received_on DESC, receipt_id DESC ROWS UNBOUNDED PRECEDING) - units AS later
  FROM (SELECT DISTINCT receipt_id, po_id, received_on, quantity_received AS units FROM goods_receipts
        WHERE quantity_received > 0 AND received_on IS NOT NULL)
  JOIN (SELECT po_id, product_id, unit_cost FROM po) USING (po_id)),
taken AS (
  SELECT r.product_id, received_on, unit_cost, least(units, current_stock - later) AS n
  FROM receipt r JOIN stock USING (product_id) WHERE current_stock > later),
figures AS (
  SELECT product_id, sum(n) AS n, min(received_on) AS oldest, count(*) - count(unit_cost) AS unknown,
         CAST(round(sum(CAST(n AS DECIMAL(18, 0)) * unit_cost), 2) AS DOUBLE) AS value
  FROM taken GROUP BY product_id)
SELECT product_id, product_name, current_stock,
       CASE WHEN current_stock IS NOT NULL THEN CAST(coalesce(n, 0) AS BIGINT) END AS covered_units,
       CASE WHEN current_stock IS NULL OR unknown > 0 THEN NULL ELSE coalesce(value, 0) END AS stock_value,
       oldest AS oldest_received_on
FROM stock JOIN products USING (product_id) LEFT JOIN figures USING (product_id)
"""


def backorder_wait_times(customer_orders: DataFrame, goods_receipts: DataFrame, po_state: DataFrame) -> DataFrame:
    """Every backordered customer order with the next arrival of its product after the day of the order.

    Arrivals and orders are reduced to one row for each product and day before they are put in order, so a product's
    history is never longer than the calendar.
    """
    waiting = customer_orders.distinct().where(contains_backorder() & F.col("product_id").isNotNull()).withColumn("_day", F.to_date("order_ts"))
    arrived = received_goods(goods_receipts, po_state).where("received_on is not null")
    first = F.min(F.struct("receipt_id", "po_id", "vendor_id", "received_on")).alias("arrival")
    arrivals = arrived.groupBy("product_id", F.col("received_on").alias("_day")).agg(first)
    days = waiting.select("product_id", "_day").distinct().withColumn("_asks", F.lit(True))
    both = arrivals.withColumn("_asks", F.lit(False)).unionByName(days, allowMissingColumns=True)
    later = Window.partitionBy("product_id").orderBy(F.desc("_day"), F.desc("_asks"))
    answers = both.withColumn("arrival", F.last("arrival", ignorenulls=True).over(later)).where("_asks")
    return waiting.join(answers, ["product_id", "_day"]).select(
        *("order_id", "product_id", "order_ts", "quantity_requested", "quantity_fulfilled", "arrival.*"),
        F.datediff("arrival.received_on", "_day").alias("wait_days"),
    )


BACKORDER_WAIT_TIMES_SQL = f"""
WITH po AS ({PO_CURRENT_STATE_SQL}),
arrival AS (
  SELECT DISTINCT g.receipt_id, g.po_id, po.vendor_id, g.received_on, po.product_id FROM goods_receipts g JOIN po USING (po_id)
  WHERE g.received_on IS NOT NULL AND g.quantity_received > 0),
waiting AS (
  SELECT *, row_number() OVER () AS n FROM (
    SELECT DISTINCT * FROM customer_orders WHERE product_id IS NOT NULL AND fulfillment_status ILIKE '%backorder%')),
next AS (
  SELECT w.n, a.*, row_number() OVER (PARTITION BY w.n ORDER BY a.received_on, a.receipt_id) AS place
  FROM waiting w JOIN arrival a ON a.product_id = w.product_id AND a.received_on > CAST(w.order_ts AS DATE))
SELECT w.order_id, w.product_id, w.order_ts, w.quantity_requested, w.quantity_fulfilled,
       a.receipt_id, a.po_id, a.vendor_id, a.received_on, CAST(a.received_on - CAST(w.order_ts AS DATE) AS INTEGER) AS wait_days
FROM waiting w LEFT JOIN next a ON a.n = w.n AND a.place = 1
"""

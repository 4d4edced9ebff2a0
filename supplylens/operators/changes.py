"""What changed from week to week, and who could take over from an unpunctual vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.expressions import is_delivered, pct, week_start
from supplylens.operators.actions import RULE_HITS_SQL
from supplylens.operators.fulfillment import CLEAN_CUSTOMER_ORDERS_SQL
from supplylens.operators.inventory import LATEST_INVENTORY_SNAPSHOT_SQL
from supplylens.operators.purchasing import PO_CURRENT_STATE_SQL, is_at_risk
from supplylens.operators.skew import join_spread
from supplylens.operators.vendors import VENDOR_SCORECARD_SQL
from supplylens.settings import DEFAULT_SETTINGS, Settings


def late_order_changes(
    purchase_orders: DataFrame, products: DataFrame, vendor_profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Late and open orders that are new, continuing or resolved since the report of a week earlier.

    Rows are marked as listed before they are grouped, so one shuffle by PO number finds both versions of an order.
    """
    midnight = lambda days: F.date_add(F.lit(settings.report_date), days).cast("timestamp_ntz")
    marked = (
        purchase_orders.join(products.select("product_id", F.lit(True).alias("_product")), "product_id", "left")
        .join(vendor_profiles.select("vendor_id", F.lit(True).alias("_vendor")), "vendor_id", "left")
        .withColumn("listed", F.coalesce(is_at_risk(settings) & F.col("_product") & F.col("_vendor"), F.lit(False)))
    )
    row = F.struct("updated_at", "listed", "product_id", "vendor_id", "status", "days_late")
    version = lambda end: F.max(F.when(F.col("updated_at") < end, row))
    was, now = (F.coalesce(F.col(v)["listed"], F.lit(False)) for v in ("_was", "_now"))
    return (
        marked.groupBy("po_id")
        .agg(version(midnight(1)).alias("_now"), version(midnight(-6)).alias("_was"))
        .where(was | now)
        .select(
            "po_id",
            F.when(was & now, "continuing").when(now, "new").otherwise("resolved").alias("change"),
            "_now.product_id",
            "_now.vendor_id",
            F.col("_was.status").alias("previous_status"),
            F.col("_was.days_late").alias("previous_days_late"),
            "_now.status",
            "_now.days_late",
        )
    )


_VERSION_SQL = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY updated_at DESC) AS rn
                 FROM purchase_orders WHERE updated_at < TIMESTAMP '{end} 00:00:00') x WHERE rn = 1"""
_LISTED_SQL = """
  SELECT po_id FROM {version} x WHERE ((status = 'Delivered' AND days_late > 3) OR status = 'In Transit')
   AND product_id IN (SELECT product_id FROM products) AND vendor_id IN (SELECT vendor_id FROM vendor_profiles)"""
LATE_ORDER_CHANGES_SQL = f"""
WITH n AS ({_VERSION_SQL.format(end="2026-04-17")}), w AS ({_VERSION_SQL.format(end="2026-04-10")}),
ln AS ({_LISTED_SQL.format(version="n")}), lw AS ({_LISTED_SQL.format(version="w")})
SELECT n.po_id, CASE WHEN lw.po_id IS NULL THEN 'new' WHEN ln.po_id IS NULL THEN 'resolved' ELSE 'continuing' END AS change,
       n.product_id, n.vendor_id, w.status AS previous_status, w.days_late AS previous_days_late, n.status, n.days_late
FROM n LEFT JOIN w ON n.po_id = w.po_id LEFT JOIN ln ON n.po_id = ln.po_id LEFT JOIN lw ON n.po_id = lw.po_id
WHERE ln.po_id IS NOT NULL OR lw.po_id IS NOT NULL
"""


def vendor_scorecard_trend(
    vendor_profiles: DataFrame, purchase_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each vendor's on-time rate as it stood after every week with a delivery, and whether it slipped below target.

    Deliveries are counted by vendor and week first; the windows only see one row for each week.
    """
    weekly = (
        purchase_orders.where(is_delivered() & F.col("actual_delivery").isNotNull())
        .groupBy("vendor_id", week_start("actual_delivery").alias("week_start"))
        .agg(F.count("*").alias("_delivered"), F.count_if(F.col("days_late") > settings.grace_days).alias("_late"))
    )
    weeks = Window.partitionBy("vendor_id").orderBy("week_start")
    target = settings.on_time_target
    slipped = (F.col("previous_rate_pct") >= target) & (F.col("on_time_rate_pct") < target)
    return (
        weekly.join(vendor_profiles.select("vendor_id", "vendor_name"), "vendor_id")
        .withColumns({"delivered_orders": F.sum("_delivered").over(weeks), "late_deliveries": F.sum("_late").over(weeks)})
        .withColumn("on_time_rate_pct", pct(F.col("delivered_orders") - F.col("late_deliveries"), "delivered_orders"))
        .withColumn("previous_rate_pct", F.lag("on_time_rate_pct").over(weeks))
        .select(
            "vendor_id", "vendor_name", "week_start", "delivered_orders", "late_deliveries", "on_time_rate_pct",
            "previous_rate_pct",
            F.round(F.col("on_time_rate_pct") - F.col("previous_rate_pct"), 1).alias("change_pct"),
            F.coalesce(slipped, F.lit(False)).alias("slipped"),
        )
    )


VENDOR_SCORECARD_TREND_SQL = """
WITH d AS (
  SELECT vendor_id, CAST(date_trunc('week', actual_delivery) AS DATE) AS week_start, count(*) AS n,
         count(*) FILTER (WHERE days_late > 0) AS l
  FROM purchase_orders WHERE status = 'Delivered' AND actual_delivery IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT d.vendor_id, v.vendor_name, week_start,
         CAST(sum(n) OVER w AS BIGINT) AS delivered_orders, CAST(sum(l) OVER w AS BIGINT) AS late_deliveries
  FROM d JOIN vendor_profiles v ON d.vendor_id = v.vendor_id
  WINDOW w AS (PARTITION BY d.vendor_id ORDER BY week_start)
), r AS (
  SELECT *, round(100 * CAST(delivered_orders - late_deliveries AS DOUBLE) / delivered_orders, 1) AS on_time_rate_pct FROM c
), p AS (
  SELECT *, lag(on_time_rate_pct) OVER (PARTITION BY vendor_id ORDER BY week_start) AS previous_rate_pct FROM r
)
SELECT *, round(on_time_rate_pct - previous_rate_pct, 1) + 0.0 AS change_pct,
       coalesce(previous_rate_pct >= 85 AND on_time_rate_pct < 85, false) AS slipped
FROM p
"""


def backup_vendors(scorecard: DataFrame, purchase_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """For each product of a vendor below the on-time target, the most punctual vendor that supplies it too.

    Punctual vendors are reduced to one row for each product before the join, so no pairs of vendors arise.
    """
    lanes = purchase_orders.where(is_delivered()).select("vendor_id", "product_id").distinct()
    rated = join_spread(lanes, scorecard.select("vendor_id", "vendor_name", "on_time_rate_pct"), ["vendor_id"], "product_id")
    best = F.struct("on_time_rate_pct", (-F.col("vendor_id")).alias("order"), "vendor_id", "vendor_name")
    backups = (
        rated.where(F.col("on_time_rate_pct") >= settings.on_time_target)
        .groupBy("product_id")
        .agg(F.count("*").alias("_count"), F.max(best).alias("_best"))
    )
    return (
        rated.where(F.col("on_time_rate_pct") < settings.on_time_target)
        .join(backups, "product_id", "left")
        .select(
            "vendor_id",
            "product_id",
            "on_time_rate_pct",
            F.coalesce("_count", F.lit(0)).cast("long").alias("backup_count"),
            F.col("_best.vendor_id").alias("backup_vendor_id"),
            F.col("_best.vendor_name").alias("backup_vendor_name"),
            F.col("_best.on_time_rate_pct").alias("backup_rate_pct"),
        )
    )


BACKUP_VENDORS_SQL = f"""
WITH s AS ({VENDOR_SCORECARD_SQL}),
l AS (
  SELECT DISTINCT o.vendor_id, o.product_id, s.vendor_name, s.on_time_rate_pct AS rate
  FROM purchase_orders o JOIN s ON o.vendor_id = s.vendor_id WHERE o.status = 'Delivered'
), b AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS n,
         row_number() OVER (PARTITION BY product_id ORDER BY rate DESC, vendor_id) AS rn
  FROM l WHERE rate >= 85
)
SELECT l.vendor_id, l.product_id, l.rate AS on_time_rate_pct, coalesce(b.n, 0) AS backup_count,
       b.vendor_id AS backup_vendor_id, b.vendor_name AS backup_vendor_name, b.rate AS backup_rate_pct
FROM l LEFT JOIN b ON l.product_id = b.product_id AND b.rn = 1 WHERE l.rate < 85
"""


def action_list_audit(reported: DataFrame, clean: DataFrame) -> DataFrame:
    """Actions that two lists hold a different number of times, by rule and product or vendor.

    ``clean`` comes from tables without repeated and outdated rows. An action that only ``reported`` has is a false
    alarm, one that only ``clean`` has was missed, and any other was repeated. Wording and figures don't matter.
    """
    both = reported.withColumn("_clean", F.lit(False)).unionByName(clean.withColumn("_clean", F.lit(True)))
    counted = both.groupBy("rule_rank", "entity_id").agg(
        F.max("label").alias("label"),
        F.max("entity_name").alias("entity_name"),
        F.count_if(~F.col("_clean")).alias("reported_count"),
        F.count_if("_clean").alias("clean_count"),
    )
    finding = F.when(F.col("clean_count") == 0, "false alarm").when(F.col("reported_count") == 0, "missed").otherwise("repeated")
    return counted.where("reported_count <> clean_count").withColumn("finding", finding)


ACTION_LIST_AUDIT_SQL = f"""
WITH reported AS ({RULE_HITS_SQL}),
clean AS (
  WITH inventory AS ({LATEST_INVENTORY_SNAPSHOT_SQL.replace("FROM inventory", "FROM main.inventory")}),
       purchase_orders AS ({PO_CURRENT_STATE_SQL.replace("FROM purchase_orders", "FROM main.purchase_orders")}),
       customer_orders AS ({CLEAN_CUSTOMER_ORDERS_SQL.replace("FROM customer_orders", "FROM main.customer_orders")})
  SELECT * FROM ({RULE_HITS_SQL})),
counted AS (
  SELECT rule_rank, entity_id, any_value(label) AS label, any_value(entity_name) AS entity_name,
         count(*) FILTER (WHERE given) AS reported_count, count(*) FILTER (WHERE NOT given) AS clean_count
  FROM (SELECT *, true AS given FROM reported UNION ALL BY NAME SELECT *, false AS given FROM clean) GROUP BY rule_rank, entity_id)
SELECT *, CASE WHEN clean_count = 0 THEN 'false alarm' WHEN reported_count = 0 THEN 'missed' ELSE 'repeated' END AS finding
FROM counted WHERE reported_count <> clean_count
"""

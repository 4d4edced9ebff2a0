"""Vendor punctuality: the scorecard and the analyses built around it.

Purchase orders are always aggregated per vendor before they meet the vendor
profiles, so a vendor holding a large share of the orders is absorbed by the
partial (map-side) aggregation instead of skewing a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.expressions import CANCELLED, is_delivered, pct, week_start
from supplylens.operators.skew import join_spread
from supplylens.settings import DEFAULT_SETTINGS, Settings

SCORECARD_COLUMNS = [
    "vendor_id",
    "vendor_name",
    "country",
    "delivered_orders",
    "late_deliveries",
    "on_time_rate_pct",
    "avg_days_late",
]


def punctuality_aggs(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    """Delivered count, late count and mean delay over PO rows, as aggregate columns.

    A delivery is late when days_late exceeds ``settings.grace_days``; a null
    days_late is delivered but not late, and is skipped by the mean.
    """
    delivered = is_delivered()
    return [
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(delivered & (F.col("days_late") > F.lit(settings.grace_days))).alias("late_deliveries"),
        F.round(F.avg(F.when(delivered, F.col("days_late"))), 1).alias("avg_days_late"),
    ]


def on_time_rate() -> Column:
    return pct(F.col("delivered_orders") - F.col("late_deliveries"), "delivered_orders").alias("on_time_rate_pct")


def scorecard_order() -> list[Column]:
    return [F.asc_nulls_first("on_time_rate_pct"), F.asc_nulls_first("vendor_id")]


def vendor_scorecard(
    vendor_profiles: DataFrame,
    purchase_orders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ordered: bool = True,
) -> DataFrame:
    """On-time record per vendor that has PO rows and a profile, worst rate first."""
    per_vendor = (
        purchase_orders.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(*punctuality_aggs(settings))
    )
    out = per_vendor.join(vendor_profiles.select("vendor_id", "vendor_name", "country"), "vendor_id").select(
        "vendor_id",
        "vendor_name",
        "country",
        "delivered_orders",
        "late_deliveries",
        on_time_rate(),
        "avg_days_late",
    )
    return out.orderBy(*scorecard_order()) if ordered else out


VENDOR_SCORECARD_SQL = """
WITH a AS (
  SELECT vendor_id,
         count(*) FILTER (WHERE status = 'Delivered') AS delivered_orders,
         count(*) FILTER (WHERE status = 'Delivered' AND days_late > 0) AS late_deliveries,
         round(avg(CASE WHEN status = 'Delivered' THEN days_late END), 1) + 0.0 AS avg_days_late
  FROM purchase_orders WHERE vendor_id IS NOT NULL GROUP BY vendor_id
)
SELECT a.vendor_id, v.vendor_name, v.country, a.delivered_orders, a.late_deliveries,
       round(100 * CAST(a.delivered_orders - a.late_deliveries AS DOUBLE) / NULLIF(a.delivered_orders, 0), 1)
         AS on_time_rate_pct,
       a.avg_days_late
FROM a JOIN vendor_profiles v ON a.vendor_id = v.vendor_id
ORDER BY on_time_rate_pct ASC NULLS FIRST, a.vendor_id
"""


def underperforming_vendors(
    scorecard: DataFrame, settings: Settings = DEFAULT_SETTINGS, ordered: bool = True
) -> DataFrame:
    """Scorecard rows below the on-time target, with the gap in points."""
    target = F.lit(float(settings.on_time_target))
    out = scorecard.where(F.col("on_time_rate_pct") < target).withColumn(
        "gap_pct", F.round(target - F.col("on_time_rate_pct"), 1)
    )
    return out.orderBy(*scorecard_order()) if ordered else out


UNDERPERFORMING_VENDORS_SQL = f"""
SELECT *, round(85.0 - on_time_rate_pct, 1) AS gap_pct FROM ({VENDOR_SCORECARD_SQL}) s
WHERE on_time_rate_pct < 85 ORDER BY on_time_rate_pct ASC NULLS FIRST, vendor_id
"""


def country_on_time_rate(vendor_profiles: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """On-time rate per vendor country, weighted by delivered POs.

    Two-level aggregation: POs per vendor first, then vendors per country, so
    counting vendors needs no distinct and the join sees one row per vendor.
    """
    per_vendor = (
        purchase_orders.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(*punctuality_aggs()[:2])
    )
    joined = per_vendor.join(vendor_profiles.select("vendor_id", "country"), "vendor_id")
    return (
        joined.groupBy(F.upper(F.trim(F.col("country"))).alias("country"))
        .agg(
            F.count(F.lit(1)).alias("vendor_count"),
            F.sum("delivered_orders").alias("delivered_orders"),
            F.sum("late_deliveries").alias("late_deliveries"),
        )
        .select("country", "vendor_count", "delivered_orders", "late_deliveries", on_time_rate())
    )


COUNTRY_ON_TIME_RATE_SQL = """
SELECT upper(trim(v.country)) AS country, count(DISTINCT o.vendor_id) AS vendor_count,
       count(*) FILTER (WHERE o.status = 'Delivered') AS delivered_orders,
       count(*) FILTER (WHERE o.status = 'Delivered' AND o.days_late > 0) AS late_deliveries,
       round(100 * CAST(count(*) FILTER (WHERE o.status = 'Delivered' AND NOT coalesce(o.days_late > 0, false))
             AS DOUBLE) / NULLIF(count(*) FILTER (WHERE o.status = 'Delivered'), 0), 1) AS on_time_rate_pct
FROM purchase_orders o JOIN vendor_profiles v ON o.vendor_id = v.vendor_id
GROUP BY upper(trim(v.country))
"""


def vendor_product_on_time(purchase_orders: DataFrame) -> DataFrame:
    """On-time record per (vendor, product) supply lane."""
    return (
        purchase_orders.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", "product_id")
        .agg(*punctuality_aggs())
        .select("vendor_id", "product_id", "delivered_orders", "late_deliveries", on_time_rate(), "avg_days_late")
    )


VENDOR_PRODUCT_ON_TIME_SQL = """
WITH a AS (
  SELECT vendor_id, product_id,
         count(*) FILTER (WHERE status = 'Delivered') AS delivered_orders,
         count(*) FILTER (WHERE status = 'Delivered' AND days_late > 0) AS late_deliveries,
         round(avg(CASE WHEN status = 'Delivered' THEN days_late END), 1) + 0.0 AS avg_days_late
  FROM purchase_orders WHERE vendor_id IS NOT NULL GROUP BY vendor_id, product_id
)
SELECT vendor_id, product_id, delivered_orders, late_deliveries,
       round(100 * CAST(delivered_orders - late_deliveries AS DOUBLE) / NULLIF(delivered_orders, 0), 1)
         AS on_time_rate_pct, avg_days_late
FROM a
"""


def vendor_reliability_gap(scorecard: DataFrame, vendor_profiles: DataFrame, ordered: bool = True) -> DataFrame:
    """Stated reliability score against the measured on-time rate; positive gap overstates."""
    out = scorecard.select("vendor_id", "vendor_name", "delivered_orders", "on_time_rate_pct").join(
        vendor_profiles.select("vendor_id", "reliability_score"), "vendor_id", "left"
    )
    out = out.withColumn("score_gap", F.round(F.col("reliability_score") - F.col("on_time_rate_pct"), 1))
    return out.orderBy(F.desc_nulls_last("score_gap"), F.asc("vendor_id")) if ordered else out


VENDOR_RELIABILITY_GAP_SQL = f"""
SELECT s.vendor_id, s.vendor_name, s.delivered_orders, s.on_time_rate_pct,
       CASE WHEN isnan(v.reliability_score) THEN NULL ELSE v.reliability_score END AS reliability_score,
       round(CASE WHEN isnan(v.reliability_score) THEN NULL ELSE v.reliability_score END - s.on_time_rate_pct, 1) + 0.0
         AS score_gap
FROM ({VENDOR_SCORECARD_SQL}) s JOIN vendor_profiles v ON s.vendor_id = v.vendor_id
ORDER BY score_gap DESC NULLS LAST, s.vendor_id
"""


def vendor_lead_time_actuals(purchase_orders: DataFrame, vendor_profiles: DataFrame) -> DataFrame:
    """Actual order-to-delivery lead time per vendor against its stated lead time."""
    lead = F.datediff(F.col("actual_delivery"), F.col("order_date"))
    per_vendor = (
        purchase_orders.where(
            is_delivered() & F.col("order_date").isNotNull() & F.col("actual_delivery").isNotNull()
        )
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.round(F.avg(lead), 1).alias("avg_actual_lead_days"),
            F.max(lead).alias("max_actual_lead_days"),
        )
    )
    return per_vendor.join(
        vendor_profiles.select("vendor_id", "vendor_name", "lead_time_days"), "vendor_id"
    ).select(
        "vendor_id",
        "vendor_name",
        "deliveries",
        "avg_actual_lead_days",
        "max_actual_lead_days",
        "lead_time_days",
        F.round(F.col("avg_actual_lead_days") - F.col("lead_time_days"), 1).alias("lead_gap_days"),
    )


VENDOR_LEAD_TIME_ACTUALS_SQL = """
WITH a AS (
  SELECT vendor_id, count(*) AS deliveries,
         round(avg(actual_delivery - order_date), 1) + 0.0 AS avg_actual_lead_days,
         CAST(max(actual_delivery - order_date) AS INTEGER) AS max_actual_lead_days
  FROM purchase_orders
  WHERE status = 'Delivered' AND order_date IS NOT NULL AND actual_delivery IS NOT NULL
  GROUP BY vendor_id
)
SELECT a.vendor_id, v.vendor_name, a.deliveries, a.avg_actual_lead_days, a.max_actual_lead_days,
       v.lead_time_days, round(a.avg_actual_lead_days - v.lead_time_days, 1) + 0.0 AS lead_gap_days
FROM a JOIN vendor_profiles v ON a.vendor_id = v.vendor_id
"""


def weekly_vendor_on_time(purchase_orders: DataFrame) -> DataFrame:
    """On-time rate per vendor per calendar week (Monday start) of delivery."""
    return (
        purchase_orders.where(
            is_delivered() & F.col("vendor_id").isNotNull() & F.col("actual_delivery").isNotNull()
        )
        .groupBy("vendor_id", week_start("actual_delivery").alias("week_start"))
        .agg(*punctuality_aggs()[:2])
        .select("vendor_id", "week_start", "delivered_orders", "late_deliveries", on_time_rate())
    )


WEEKLY_VENDOR_ON_TIME_SQL = """
WITH a AS (
  SELECT vendor_id, CAST(date_trunc('week', actual_delivery) AS DATE) AS week_start, count(*) AS delivered_orders,
         count(*) FILTER (WHERE days_late > 0) AS late_deliveries
  FROM purchase_orders
  WHERE status = 'Delivered' AND vendor_id IS NOT NULL AND actual_delivery IS NOT NULL
  GROUP BY 1, 2
)
SELECT vendor_id, week_start, delivered_orders, late_deliveries,
       round(100 * CAST(delivered_orders - late_deliveries AS DOUBLE) / delivered_orders, 1) AS on_time_rate_pct
FROM a
"""


def delay_bucket(days_late: Column) -> Column:
    """Fixed delay buckets: early, on time, 1-3, 4-7, 8-14 and 15+ days."""
    return (
        F.when(days_late < 0, F.lit("early"))
        .when(days_late == 0, F.lit("on time"))
        .when(days_late <= 3, F.lit("1-3"))
        .when(days_late <= 7, F.lit("4-7"))
        .when(days_late <= 14, F.lit("8-14"))
        .otherwise(F.lit("15+"))
    )


def days_late_histogram(purchase_orders: DataFrame) -> DataFrame:
    """Count and share of delivered POs per vendor and delay bucket.

    The vendor total is a window over the aggregated table, where each vendor
    has at most six rows.
    """
    counts = (
        purchase_orders.where(
            is_delivered() & F.col("vendor_id").isNotNull() & F.col("days_late").isNotNull()
        )
        .groupBy("vendor_id", delay_bucket(F.col("days_late")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    vendor_total = F.sum("order_count").over(Window.partitionBy("vendor_id"))
    return counts.withColumn("share_pct", pct("order_count", vendor_total))


DAYS_LATE_HISTOGRAM_SQL = """
WITH a AS (
  SELECT vendor_id,
         CASE WHEN days_late < 0 THEN 'early' WHEN days_late = 0 THEN 'on time'
              WHEN days_late <= 3 THEN '1-3' WHEN days_late <= 7 THEN '4-7'
              WHEN days_late <= 14 THEN '8-14' ELSE '15+' END AS bucket,
         count(*) AS order_count
  FROM purchase_orders
  WHERE status = 'Delivered' AND vendor_id IS NOT NULL AND days_late IS NOT NULL
  GROUP BY 1, 2
)
SELECT vendor_id, bucket, order_count,
       round(100 * CAST(order_count AS DOUBLE) / sum(order_count) OVER (PARTITION BY vendor_id), 1) AS share_pct
FROM a
"""


def delay_outliers(purchase_orders: DataFrame) -> DataFrame:
    """Delivered POs more than three standard deviations later than their vendor's mean.

    Per-vendor statistics are one aggregate row per vendor, joined back to the
    delivered rows. Delays are whole days, so the mean and the population
    variance come from exact integer sums (n, sum, sum of squares): the result
    does not depend on how rows are split across tasks.
    """
    delivered = purchase_orders.where(
        is_delivered() & F.col("vendor_id").isNotNull() & F.col("days_late").isNotNull()
    ).select("po_id", "vendor_id", "days_late")
    days = F.col("days_late").cast("decimal(38,0)")
    sums = delivered.groupBy("vendor_id").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("_n"), F.sum(days).alias("_s"), F.sum(days * days).alias("_q")
    )
    stats = sums.select(
        "vendor_id",
        (F.col("_s").cast("double") / F.col("_n").cast("double")).alias("vendor_mean"),
        F.sqrt(
            (F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")).cast("double")
            / (F.col("_n") * F.col("_n")).cast("double")
        ).alias("vendor_std"),
    )
    return (
        join_spread(delivered, stats, ["vendor_id"], "po_id")
        .where(
            (F.col("vendor_std") > 0)
            & (F.col("days_late") > F.col("vendor_mean") + 3 * F.col("vendor_std"))
        )
        .select(
            "po_id",
            "vendor_id",
            "days_late",
            "vendor_mean",
            "vendor_std",
            ((F.col("days_late") - F.col("vendor_mean")) / F.col("vendor_std")).alias("z_score"),
        )
    )


DELAY_OUTLIERS_SQL = """
WITH d AS (
  SELECT po_id, vendor_id, days_late FROM purchase_orders
  WHERE status = 'Delivered' AND vendor_id IS NOT NULL AND days_late IS NOT NULL
), a AS (
  SELECT vendor_id, CAST(count(*) AS DECIMAL(38,0)) AS n, CAST(sum(days_late) AS DECIMAL(38,0)) AS s,
         CAST(sum(CAST(days_late AS DECIMAL(38,0)) * days_late) AS DECIMAL(38,0)) AS q
  FROM d GROUP BY vendor_id
), s AS (
  SELECT vendor_id, CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS vendor_mean,
         sqrt(CAST(n * q - s * s AS DOUBLE) / CAST(n * n AS DOUBLE)) AS vendor_std
  FROM a
)
SELECT d.po_id, d.vendor_id, d.days_late, s.vendor_mean, s.vendor_std,
       (d.days_late - s.vendor_mean) / s.vendor_std AS z_score
FROM d JOIN s ON d.vendor_id = s.vendor_id
WHERE s.vendor_std > 0 AND d.days_late > s.vendor_mean + 3 * s.vendor_std
"""


def vendor_spend(purchase_orders: DataFrame, vendor_profiles: DataFrame, ordered: bool = True) -> DataFrame:
    """Spend per vendor on POs that are not cancelled, and its share of all spend.

    The total spend is a scalar subquery over the per-vendor table: computed
    once and used as a constant, with no join.
    """
    live = purchase_orders.where(~F.col("status").eqNullSafe(F.lit(CANCELLED)))
    line = F.col("quantity_ordered").cast("decimal(20,0)") * F.col("unit_cost")
    per_vendor = live.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.sum("quantity_ordered").alias("units"),
        F.round(F.sum(line), 2).alias("_spend"),
    )
    total = per_vendor.agg(F.sum("_spend")).scalar()
    out = (
        per_vendor.withColumn("_total", total)
        .join(vendor_profiles.select("vendor_id", "vendor_name"), "vendor_id", "left")
        .select(
            "vendor_id",
            "vendor_name",
            "po_count",
            "units",
            F.col("_spend").cast("double").alias("spend"),
            pct(F.col("_spend"), F.col("_total"), 2).alias("spend_share_pct"),
        )
    )
    return out.orderBy(F.desc_nulls_last("spend"), F.asc_nulls_first("vendor_id")) if ordered else out


VENDOR_SPEND_SQL = """
WITH a AS (
  SELECT vendor_id, count(*) AS po_count, CAST(sum(quantity_ordered) AS BIGINT) AS units,
         round(sum(quantity_ordered * unit_cost), 2) AS spend
  FROM purchase_orders WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY vendor_id
)
SELECT a.vendor_id, v.vendor_name, a.po_count, a.units, CAST(a.spend AS DOUBLE) AS spend,
       round(100 * CAST(a.spend AS DOUBLE) / NULLIF(CAST(sum(a.spend) OVER () AS DOUBLE), 0), 2) AS spend_share_pct
FROM a LEFT JOIN vendor_profiles v ON a.vendor_id = v.vendor_id
ORDER BY spend DESC NULLS LAST, a.vendor_id
"""

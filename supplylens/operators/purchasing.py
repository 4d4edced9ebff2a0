"""Purchase orders: late and open orders, top lists, versions and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.functions.expressions import (
    CANCELLED,
    is_delivered,
    is_in_transit,
    order_value,
    order_value_exact,
    week_start,
)
from supplylens.settings import DEFAULT_SETTINGS, Settings

LATE_ORDER_COLUMNS = [
    "po_id",
    "product_name",
    "vendor_name",
    "order_date",
    "expected_delivery",
    "actual_delivery",
    "days_late",
    "quantity_ordered",
    "status",
    "order_value",
]

PO_COLUMNS = [
    "po_id",
    "product_id",
    "vendor_id",
    "order_date",
    "expected_delivery",
    "actual_delivery",
    "days_late",
    "quantity_ordered",
    "unit_cost",
    "status",
    "updated_at",
]


def is_at_risk(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Delivered more than ``late_days`` late, or still in transit (exact status match)."""
    return (is_delivered() & (F.col("days_late") > F.lit(settings.late_days))) | is_in_transit()


def late_order_order() -> list[Column]:
    return [F.desc_nulls_last("days_late"), F.asc_nulls_first("po_id")]


def late_orders(
    purchase_orders: DataFrame,
    products: DataFrame,
    vendor_profiles: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ordered: bool = True,
) -> DataFrame:
    """Very late or in-transit POs with product and vendor names and order value.

    The status filter is pushed into the Parquet scan; the two inner joins
    drop POs with an unknown product or vendor.
    """
    out = (
        purchase_orders.where(is_at_risk(settings))
        .join(products.select("product_id", "product_name"), "product_id")
        .join(vendor_profiles.select("vendor_id", "vendor_name"), "vendor_id")
        .select(
            *LATE_ORDER_COLUMNS[:-1],
            order_value("quantity_ordered", "unit_cost").alias("order_value"),
        )
    )
    return out.orderBy(*late_order_order()) if ordered else out


LATE_ORDERS_SQL = """
SELECT o.po_id, p.product_name, v.vendor_name, o.order_date, o.expected_delivery, o.actual_delivery,
       o.days_late, o.quantity_ordered, o.status,
       CAST(round(o.quantity_ordered * o.unit_cost, 2) AS DOUBLE) AS order_value
FROM purchase_orders o
JOIN products p ON o.product_id = p.product_id
JOIN vendor_profiles v ON o.vendor_id = v.vendor_id
WHERE (o.status = 'Delivered' AND o.days_late > 3) OR o.status = 'In Transit'
ORDER BY o.days_late DESC NULLS LAST, o.po_id
"""


def _full_tiebreak(columns: list[str], leading: list[str]) -> list[Column]:
    return [F.asc_nulls_first(c) for c in columns if c not in leading]


def days_late_label(days_late: Column | str = "days_late") -> Column:
    """The days late as a whole number, or 'In Transit' when it is 0 or null."""
    c = F.col(days_late) if isinstance(days_late, str) else days_late
    return F.when(c.isNull() | (c == 0), F.lit("In Transit")).otherwise(c.cast("string"))


def top_late_orders(late: DataFrame, k: int = DEFAULT_SETTINGS.top_late) -> DataFrame:
    """The first k late orders, with a days-late label.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps its best k rows and only those meet in one task.
    """
    order = late_order_order() + _full_tiebreak(late.columns, ["days_late", "po_id"])
    return late.orderBy(*order).limit(k).withColumn("days_late_label", days_late_label())


TOP_LATE_ORDERS_SQL = f"""
SELECT *, CASE WHEN days_late IS NULL OR days_late = 0 THEN 'In Transit' ELSE CAST(days_late AS VARCHAR) END
          AS days_late_label
FROM ({LATE_ORDERS_SQL}) l
ORDER BY days_late DESC NULLS LAST, po_id, product_name NULLS FIRST, vendor_name NULLS FIRST,
         order_date NULLS FIRST, expected_delivery NULLS FIRST, actual_delivery NULLS FIRST,
         quantity_ordered NULLS FIRST, status NULLS FIRST, order_value NULLS FIRST
LIMIT 8
"""


def high_value_late_orders(late: DataFrame, k: int = DEFAULT_SETTINGS.top_late) -> DataFrame:
    """The k late or in-transit orders of highest value, as a top-k."""
    order = [F.desc_nulls_last("order_value"), F.asc_nulls_first("po_id")] + _full_tiebreak(
        late.columns, ["order_value", "po_id"]
    )
    return late.orderBy(*order).limit(k)


HIGH_VALUE_LATE_ORDERS_SQL = f"""
SELECT * FROM ({LATE_ORDERS_SQL}) l
ORDER BY order_value DESC NULLS LAST, po_id, product_name NULLS FIRST, vendor_name NULLS FIRST,
         order_date NULLS FIRST, expected_delivery NULLS FIRST, actual_delivery NULLS FIRST,
         days_late NULLS FIRST, quantity_ordered NULLS FIRST, status NULLS FIRST
LIMIT 8
"""


def vendor_late_exposure(
    purchase_orders: DataFrame,
    products: DataFrame,
    vendor_profiles: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ordered: bool = True,
) -> DataFrame:
    """Money per vendor in very late deliveries and in open shipments.

    Same rows as ``late_orders``: the product join only filters, so it is a
    semi join, and values are summed per vendor before the vendor join.
    """
    value = order_value_exact("quantity_ordered", "unit_cost")
    transit = is_in_transit()
    very_late = is_delivered() & (F.col("days_late") > F.lit(settings.late_days))
    zero = F.lit(0).cast("decimal(38,2)")
    per_vendor = (
        purchase_orders.where(is_at_risk(settings))
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("vendor_id")
        .agg(
            F.count_if(transit).alias("in_transit_count"),
            F.coalesce(F.sum(F.when(transit, value)), zero).alias("_transit_value"),
            F.count_if(very_late).alias("late_count"),
            F.coalesce(F.sum(F.when(very_late, value)), zero).alias("_late_value"),
        )
    )
    out = per_vendor.join(vendor_profiles.select("vendor_id", "vendor_name"), "vendor_id").select(
        "vendor_id",
        "vendor_name",
        "in_transit_count",
        F.col("_transit_value").cast("double").alias("in_transit_value"),
        "late_count",
        F.col("_late_value").cast("double").alias("late_value"),
        (F.col("_transit_value") + F.col("_late_value")).cast("double").alias("total_value"),
    )
    return out.orderBy(F.desc("total_value"), F.asc("vendor_id")) if ordered else out


VENDOR_LATE_EXPOSURE_SQL = """
WITH l AS (
  SELECT o.vendor_id, o.status, o.days_late, round(o.quantity_ordered * o.unit_cost, 2) AS v
  FROM purchase_orders o JOIN products p ON o.product_id = p.product_id
  WHERE (o.status = 'Delivered' AND o.days_late > 3) OR o.status = 'In Transit'
), a AS (
  SELECT vendor_id,
         count(*) FILTER (WHERE status = 'In Transit') AS in_transit_count,
         coalesce(sum(v) FILTER (WHERE status = 'In Transit'), 0) AS tv,
         count(*) FILTER (WHERE status = 'Delivered' AND days_late > 3) AS late_count,
         coalesce(sum(v) FILTER (WHERE status = 'Delivered' AND days_late > 3), 0) AS lv
  FROM l GROUP BY vendor_id
)
SELECT a.vendor_id, vp.vendor_name, a.in_transit_count, CAST(a.tv AS DOUBLE) AS in_transit_value,
       a.late_count, CAST(a.lv AS DOUBLE) AS late_value, CAST(a.tv + a.lv AS DOUBLE) AS total_value
FROM a JOIN vendor_profiles vp ON a.vendor_id = vp.vendor_id
ORDER BY total_value DESC, a.vendor_id
"""


def overdue_open_orders(
    purchase_orders: DataFrame,
    products: DataFrame,
    vendor_profiles: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ordered: bool = True,
) -> DataFrame:
    """In-transit POs already past their promised date on the report date."""
    report_date = F.lit(settings.report_date)
    out = (
        purchase_orders.where(is_in_transit() & (F.col("expected_delivery") < report_date))
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .join(vendor_profiles.select("vendor_id", "vendor_name"), "vendor_id", "left")
        .select(
            "po_id",
            "product_id",
            "product_name",
            "vendor_id",
            "vendor_name",
            "expected_delivery",
            F.datediff(report_date, F.col("expected_delivery")).alias("days_overdue"),
            order_value("quantity_ordered", "unit_cost").alias("order_value"),
        )
    )
    return out.orderBy(F.desc("days_overdue"), F.asc("po_id")) if ordered else out


OVERDUE_OPEN_ORDERS_SQL = """
SELECT o.po_id, o.product_id, p.product_name, o.vendor_id, v.vendor_name, o.expected_delivery,
       CAST(DATE '2026-04-16' - o.expected_delivery AS INTEGER) AS days_overdue,
       CAST(round(o.quantity_ordered * o.unit_cost, 2) AS DOUBLE) AS order_value
FROM purchase_orders o
LEFT JOIN products p ON o.product_id = p.product_id
LEFT JOIN vendor_profiles v ON o.vendor_id = v.vendor_id
WHERE o.status = 'In Transit' AND o.expected_delivery < DATE '2026-04-16'
ORDER BY days_overdue DESC, o.po_id
"""


def orphan_purchase_orders(
    purchase_orders: DataFrame, products: DataFrame, vendor_profiles: DataFrame
) -> DataFrame:
    """PO rows whose product or vendor is missing or unknown.

    Product and vendor ids are unique in their tables, so the left joins add a
    flag without multiplying rows.
    """
    known_products = products.select("product_id", F.lit(True).alias("_has_product"))
    known_vendors = vendor_profiles.select("vendor_id", F.lit(True).alias("_has_vendor"))
    flagged = (
        purchase_orders.select("po_id", "product_id", "vendor_id", "status")
        .join(known_products, "product_id", "left")
        .join(known_vendors, "vendor_id", "left")
        .select(
            "po_id",
            "product_id",
            "vendor_id",
            "status",
            F.col("_has_product").isNull().alias("missing_product"),
            F.col("_has_vendor").isNull().alias("missing_vendor"),
        )
    )
    return flagged.where(F.col("missing_product") | F.col("missing_vendor"))


ORPHAN_PURCHASE_ORDERS_SQL = """
SELECT o.po_id, o.product_id, o.vendor_id, o.status,
       p.product_id IS NULL AS missing_product, v.vendor_id IS NULL AS missing_vendor
FROM purchase_orders o
LEFT JOIN products p ON o.product_id = p.product_id
LEFT JOIN vendor_profiles v ON o.vendor_id = v.vendor_id
WHERE p.product_id IS NULL OR v.vendor_id IS NULL
"""


def days_late_mismatch(purchase_orders: DataFrame) -> DataFrame:
    """Delivered POs whose days_late disagrees with actual minus expected delivery."""
    diff = F.datediff(F.col("actual_delivery"), F.col("expected_delivery"))
    return purchase_orders.where(
        is_delivered()
        & F.col("days_late").isNotNull()
        & F.col("expected_delivery").isNotNull()
        & F.col("actual_delivery").isNotNull()
        & (F.col("days_late") != diff)
    ).select("po_id", "expected_delivery", "actual_delivery", "days_late", diff.alias("date_diff_days"))


DAYS_LATE_MISMATCH_SQL = """
SELECT po_id, expected_delivery, actual_delivery, days_late,
       CAST(actual_delivery - expected_delivery AS INTEGER) AS date_diff_days
FROM purchase_orders
WHERE status = 'Delivered' AND days_late IS NOT NULL AND expected_delivery IS NOT NULL
  AND actual_delivery IS NOT NULL AND days_late <> actual_delivery - expected_delivery
"""


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the greatest ``version`` for each ``key``, all columns unchanged.

    A window partitioned by the key and filtered to its first row: one shuffle
    by key and one sort, and Spark applies the rank limit inside each task
    before the shuffle. Keys have few versions, so no partition grows large.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def po_current_state(purchase_orders: DataFrame) -> DataFrame:
    """The latest version of every PO: the row with the greatest updated_at per po_id.

    Rows sharing po_id and updated_at are copies, so the pick is exact; rows
    are never merged field by field.
    """
    return latest_per_key(purchase_orders.select(*PO_COLUMNS), "po_id", "updated_at")


PO_CURRENT_STATE_SQL = """
SELECT po_id, product_id, vendor_id, order_date, expected_delivery, actual_delivery, days_late,
       quantity_ordered, unit_cost, status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY updated_at DESC) AS rn FROM purchase_orders)
WHERE rn = 1
"""


def single_source_products(
    purchase_orders: DataFrame, products: DataFrame, vendor_profiles: DataFrame
) -> DataFrame:
    """Products whose live POs name exactly one vendor.

    min and max vendor per product replace a distinct count: they are equal
    exactly when one vendor supplies the product.
    """
    live = purchase_orders.where(
        F.col("vendor_id").isNotNull() & ~F.col("status").eqNullSafe(F.lit(CANCELLED))
    )
    per_product = (
        live.groupBy("product_id")
        .agg(
            F.min("vendor_id").alias("vendor_id"),
            F.max("vendor_id").alias("_max_vendor"),
            F.count(F.lit(1)).alias("po_count"),
        )
        .where(F.col("vendor_id") == F.col("_max_vendor"))
    )
    return (
        per_product.join(products.select("product_id", "product_name"), "product_id", "left")
        .join(vendor_profiles.select("vendor_id", "vendor_name"), "vendor_id", "left")
        .select("product_id", "product_name", "vendor_id", "vendor_name", "po_count")
    )


SINGLE_SOURCE_PRODUCTS_SQL = """
WITH a AS (
  SELECT product_id, min(vendor_id) AS vendor_id, count(*) AS po_count
  FROM purchase_orders
  WHERE vendor_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
  GROUP BY product_id HAVING count(DISTINCT vendor_id) = 1
)
SELECT a.product_id, p.product_name, a.vendor_id, v.vendor_name, a.po_count
FROM a LEFT JOIN products p ON a.product_id = p.product_id
LEFT JOIN vendor_profiles v ON a.vendor_id = v.vendor_id
"""


def weekly_late_deliveries(purchase_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Deliveries, late and very late deliveries and mean delay per calendar week."""
    days = F.col("days_late")
    return (
        purchase_orders.where(is_delivered() & F.col("actual_delivery").isNotNull())
        .groupBy(week_start("actual_delivery").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(days > F.lit(settings.grace_days)).alias("late_deliveries"),
            F.count_if(days > F.lit(settings.late_days)).alias("very_late"),
            F.round(F.avg(days), 1).alias("avg_days_late"),
        )
    )


WEEKLY_LATE_DELIVERIES_SQL = """
SELECT CAST(date_trunc('week', actual_delivery) AS DATE) AS week_start, count(*) AS delivered_orders,
       count(*) FILTER (WHERE days_late > 0) AS late_deliveries,
       count(*) FILTER (WHERE days_late > 3) AS very_late,
       round(avg(days_late), 1) + 0.0 AS avg_days_late
FROM purchase_orders WHERE status = 'Delivered' AND actual_delivery IS NOT NULL
GROUP BY 1
"""

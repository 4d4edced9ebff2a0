"""Current versions in reorder suggestions, the split of a large vendor, and weeks outside UTC."""

from __future__ import annotations

import datetime as dt

from supplylens.operators.inventory import inventory_risk, latest_inventory_snapshot, reorder_suggestions
from supplylens.operators.purchasing import po_current_state
from supplylens.operators.vendors import delay_outliers
from supplylens.plans import jobs
from tests.helpers import tables


def test_reorder_counts_each_order_and_product_once(spark):
    at = lambda day: dt.datetime(2026, 4, day)
    order = {"po_id": "PO-1", "product_id": 1, "quantity_ordered": 40, "status": "In Transit", "updated_at": at(3)}
    arrived = {"po_id": "PO-2", "product_id": 1, "quantity_ordered": 500, "updated_at": at(9), "status": "Delivered"}
    t = tables(
        spark,
        products=[{"product_id": 1, "safety_stock": 10, "reorder_point": 20}],
        inventory=[
            {"product_id": 1, "current_stock": 90, "weekly_demand_avg": 30, "days_of_supply": 21.0, "counted_at": at(14)},
            {"product_id": 1, "current_stock": 15, "weekly_demand_avg": 30, "days_of_supply": 3.5, "counted_at": at(15)},
        ],
        purchase_orders=[order, order, arrived, arrived | {"status": "In Transit", "updated_at": at(2)}],
    )
    risk = inventory_risk(t.products, latest_inventory_snapshot(t.inventory))
    rows = reorder_suggestions(risk, po_current_state(t.purchase_orders)).collect()
    # Three weeks of 30 units and 10 for safety, less 15 in stock and 40 on the way.
    assert [(r.open_units, r.suggested_units) for r in rows] == [(40, 45)]


def test_large_vendor_is_split_and_results_stay(spark, sf001):
    orders = jobs.load_table(spark, sf001, "purchase_orders")
    before = sorted(map(tuple, delay_outliers(orders).collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = delay_outliers(orders)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin [vendor_id" in plan and "_salt" in plan.split("SortMergeJoin")[1].split("\n")[0]
        assert sorted(map(tuple, found.collect())) == before
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

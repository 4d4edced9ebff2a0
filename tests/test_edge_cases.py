"""Threshold and null cases of the rules, on small tables built for each test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from supplylens.operators.fulfillment import fulfillment_rate, low_fill_products
from supplylens.operators.inventory import inventory_risk
from supplylens.operators.purchasing import late_orders, top_late_orders
from supplylens.operators.vendors import vendor_scorecard
from supplylens.plans.weekly import Analyses
from tests.helpers import frame, tables


def test_tier_boundaries(spark):
    cases = [
        (100, 99.0, "CRITICAL"), (101, 14.0, "STOCKOUT RISK"), (101, 14.1, "LOW STOCK"), (500, 21.0, "LOW STOCK"),
        (200, 21.1, "REORDER NOW"), (201, 21.1, "OK"), (150, None, "REORDER NOW"), (None, 5.0, "STOCKOUT RISK"),
        (None, None, "OK"),
    ]
    products = frame(spark, "products", [
        {"product_id": i, "product_name": f"p{i}", "safety_stock": 100, "reorder_point": 200}
        for i in range(len(cases))
    ])
    inventory = frame(spark, "inventory", [
        {"product_id": i, "current_stock": s, "weekly_demand_avg": 10, "days_of_supply": d}
        for i, (s, d, _) in enumerate(cases)
    ])
    got = {r.product_id: r.risk_level for r in inventory_risk(products, inventory).collect()}
    assert got == {i: tier for i, (_, _, tier) in enumerate(cases)}


def test_nan_cover_is_null_and_sorts_first(spark):
    products = frame(spark, "products", [{"product_id": 1, "safety_stock": 0, "reorder_point": 0},
                                         {"product_id": 2, "safety_stock": 0, "reorder_point": 0}])
    inventory = frame(spark, "inventory", [{"product_id": 1, "current_stock": 5, "days_of_supply": 3.0},
                                           {"product_id": 2, "current_stock": 5, "days_of_supply": float("nan")}])
    rows = inventory_risk(products, inventory).collect()
    assert [(r.product_id, r.days_of_supply) for r in rows] == [(2, None), (1, 3.0)]


def _po(po_id, status, days, product=1, vendor=1, qty=10, cost="1.005"):
    return {"po_id": po_id, "product_id": product, "vendor_id": vendor, "status": status, "days_late": days,
            "quantity_ordered": qty, "unit_cost": Decimal(cost), "updated_at": dt.datetime(2026, 4, 1)}


def test_late_order_selection_and_labels(spark):
    t = tables(
        spark,
        products=[{"product_id": 1, "product_name": "Kettle"}],
        vendor_profiles=[{"vendor_id": 1, "vendor_name": "Acme"}],
        purchase_orders=[
            _po("A", "Delivered", 3), _po("B", "Delivered", 4), _po("C", "Delivered", None),
            _po("D", "In Transit", 0), _po("E", "In Transit", None), _po("F", "Cancelled", 10),
            _po("G", "delivered", 10), _po("H", "Delivered", 30, vendor=99), _po("I", "Delivered", 20, vendor=None),
        ],
    )
    late = late_orders(t.purchase_orders, t.products, t.vendor_profiles)
    assert [r.po_id for r in late.collect()] == ["B", "D", "E"]
    labels = {r.po_id: r.days_late_label for r in top_late_orders(late).collect()}
    assert labels == {"B": "4", "D": "In Transit", "E": "In Transit"}
    # 10 x 1.005 is exactly 10.05: money is computed in decimal, not binary floating point.
    assert {r.order_value for r in late.collect()} == {10.05}


def test_top_k_ties_take_lowest_ids(spark):
    t = tables(
        spark,
        products=[{"product_id": 1, "product_name": "Kettle"}],
        vendor_profiles=[{"vendor_id": 1, "vendor_name": "Acme"}],
        purchase_orders=[_po(f"P{i}", "Delivered", 9) for i in range(9, 0, -1)],
    )
    late = late_orders(t.purchase_orders, t.products, t.vendor_profiles, ordered=False)
    assert [r.po_id for r in top_late_orders(late).collect()] == [f"P{i}" for i in range(1, 9)]


def _orders(product, pairs, status="Fulfilled"):
    return [{"order_id": f"{product}-{i}", "product_id": product, "quantity_requested": r, "quantity_fulfilled": f,
             "fulfillment_status": status, "order_ts": dt.datetime(2026, 4, 1)} for i, (r, f) in enumerate(pairs)]


def test_fill_rate_rounding_and_nulls(spark):
    rows = (
        _orders(1, [(0, 0)]) + _orders(2, [(10000, 8996)]) + _orders(3, [(10000, 8994)]) + _orders(4, [(16, 1)])
        + _orders(5, [(2, 1)]) + _orders(6, [(1000, 1000)])
    )
    products = [{"product_id": i, "product_name": "same name"} for i in range(1, 7)]
    t = tables(spark, products=products, customer_orders=rows)
    fill = fulfillment_rate(t.customer_orders, t.products)
    rates = {r.product_id: r.fill_rate_pct for r in fill.collect()}
    assert rates == {1: None, 2: 90.0, 3: 89.9, 4: 6.3, 5: 50.0, 6: 100.0}
    assert {r.product_id for r in low_fill_products(fill).collect()} == {3, 4, 5}


def test_backorder_spellings_and_null_order_ids(spark):
    statuses = ["Backorder", "partial BACKORDER", "Back order", None]
    rows = [{"order_id": None if i == 0 else f"o{i}", "product_id": 1, "quantity_requested": 10,
             "quantity_fulfilled": 5, "fulfillment_status": s, "order_ts": dt.datetime(2026, 4, 1)}
            for i, s in enumerate(statuses)]
    t = tables(spark, products=[{"product_id": 1, "product_name": "x"}], customer_orders=rows)
    row = fulfillment_rate(t.customer_orders, t.products).collect()[0]
    assert (row.total_orders, row.total_requested, row.backorder_count) == (3, 40, 2)


def test_vendor_rate_boundaries(spark):
    on_time = [_po(f"a{i}", "Delivered", 0, vendor=1) for i in range(17)]
    late = [_po(f"b{i}", "Delivered", 2, vendor=1) for i in range(3)]
    transit = [_po("c", "In Transit", None, vendor=2)]
    t = tables(spark, vendor_profiles=[{"vendor_id": 1, "vendor_name": "A"}, {"vendor_id": 2, "vendor_name": "B"}],
               purchase_orders=on_time + late + transit)
    card = {r.vendor_id: r for r in vendor_scorecard(t.vendor_profiles, t.purchase_orders).collect()}
    assert card[1].on_time_rate_pct == 85.0 and card[1].late_deliveries == 3
    assert card[2].on_time_rate_pct is None and card[2].delivered_orders == 0


def test_action_identity_and_null_metric(spark):
    t = tables(
        spark,
        products=[{"product_id": 1, "product_name": "Crit", "safety_stock": 100, "reorder_point": 200},
                  {"product_id": 2, "product_name": "Crit null", "safety_stock": 100, "reorder_point": 200}],
        inventory=[{"product_id": 1, "current_stock": 50, "days_of_supply": 3.0},
                   {"product_id": 2, "current_stock": 50, "days_of_supply": None}],
        customer_orders=_orders(1, [(10, 1)]),
    )
    a = Analyses(t, persist=False)
    acts = a.actions.orderBy("action_no").collect()
    assert [(r.rule_rank, r.entity_id) for r in acts] == [(1, 2), (1, 1), (6, 1)]
    assert "(n/a days of supply)" in acts[0].action
    summary = a.summary.collect()[0]
    assert summary.action_count == len(acts) == 3


@pytest.mark.parametrize("filled,mean", [([5000, 10000], 75.0), ([9325, 9325], 93.3), ([9325, 9326], 93.3)])
def test_mean_fill_rate_is_unweighted(spark, filled, mean):
    # Each product asks for 10,000 units; 9,325 filled is 93.25%, which rounds half away from zero to 93.3.
    rows = []
    for i, units in enumerate(filled):
        rows += _orders(i, [(10000, units)])
    t = tables(spark, products=[{"product_id": i} for i in range(len(filled))], customer_orders=rows)
    a = Analyses(t, persist=False)
    assert a.summary.collect()[0].avg_fill_rate_pct == pytest.approx(mean)


def test_mean_delay_rounding_to_zero_is_positive_zero(spark):
    import math

    # 24 on-time deliveries and one a day early: the mean delay is -0.04 days.
    rows = [_po(f"d{i}", "Delivered", 0) for i in range(24)] + [_po("early", "Delivered", -1)]
    t = tables(spark, vendor_profiles=[{"vendor_id": 1, "vendor_name": "A", "country": "US"}], purchase_orders=rows)
    a = Analyses(t, persist=False)
    value = a.scorecard.first().avg_days_late
    assert value == 0.0 and math.copysign(1.0, value) == 1.0
    assert any("mean of 0.0 days" in r.text for r in a.report().collect())

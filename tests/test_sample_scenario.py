"""A rebuilt weekly scenario whose published figures the analyses must reproduce.

The inputs are made up for the test: twelve products, six vendors and the
purchase and customer orders that give the headline figures 3 / 4 / 6 /
93.3% / 15, the vendor gaps and the top eight late orders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from supplylens.operators.purchasing import top_late_orders
from supplylens.operators.vendors import underperforming_vendors
from supplylens.plans.weekly import Analyses
from tests.helpers import tables

STOCK = [  # product_id, stock, weekly demand, safety stock, days of supply
    (1, 94, 161, 400, 4.1), (2, 87, 112, 400, 5.4), (3, 205, 206, 350, 7.0), (4, 564, 231, 175, 17.1),
    (5, 440, 178, 300, 17.3), (6, 729, 282, 150, 18.1), (7, 772, 287, 500, 18.8), (8, 648, 140, 100, 32.4),
    (9, 702, 140, 100, 35.1), (10, 824, 140, 100, 41.2), (11, 890, 140, 100, 44.5), (12, 1036, 140, 100, 51.8),
]
VENDORS = [  # vendor_id, country, delivered, late, extra late days as (count, days) pairs
    (1, "China", 19, [(11, 2), (1, 1)]),
    (2, "Mexico", 27, [(7, 1), (7, 2)]),
    (3, "USA", 29, [(6, 2), (5, 1)]),
    (4, "South Korea", 41, [(7, 3), (9, 2)]),
    (5, "Taiwan", 15, [(5, 1)]),
    (6, "Vietnam", 25, [(6, 2), (3, 1)]),
]
TOP = [  # po_id, product, vendor, days late, value
    ("PO-1162", 6, 4, 18, "12768.00"), ("PO-1177", 2, 4, 17, "12369.00"), ("PO-1147", 11, 3, 12, "21824.00"),
    ("PO-1074", 5, 3, 11, "6426.00"), ("PO-1142", 11, 3, 11, "18848.00"), ("PO-1179", 11, 3, 10, "21920.00"),
    ("PO-1031", 3, 2, 9, "6704.00"), ("PO-1118", 4, 5, 9, "6195.00"),
]
FILL = {11: (864, 5), 12: (870, 2)}  # product -> (units filled of 1000, backorders)


def _po(po_id, product, vendor, days, status="Delivered", cost="10.00"):
    return {
        "po_id": po_id, "product_id": product, "vendor_id": vendor, "order_date": dt.date(2026, 3, 1),
        "expected_delivery": dt.date(2026, 4, 1), "actual_delivery": None if days is None else dt.date(2026, 4, 1)
        + dt.timedelta(days=days), "days_late": days, "quantity_ordered": 100, "unit_cost": Decimal(cost),
        "status": status, "updated_at": dt.datetime(2026, 4, 10),
    }


def _scenario(spark):
    products = [
        {"product_id": p, "product_name": f"Product {p:02d}", "category": "Home", "safety_stock": s,
         "reorder_point": 2 * s}
        for p, _, _, s, _ in STOCK
    ]
    inventory = [
        {"product_id": p, "current_stock": st, "weekly_demand_avg": d, "days_of_supply": dos,
         "counted_at": dt.datetime(2026, 4, 15)}
        for p, st, d, _, dos in STOCK
    ]
    vendors = [{"vendor_id": v, "vendor_name": f"Vendor {v}", "country": c} for v, c, _, _ in VENDORS]
    pos, n = [], 2000
    for po_id, product, vendor, days, value in TOP:
        pos.append(_po(po_id, product, vendor, days, cost=str(Decimal(value) / 100)))
    for vendor, _, delivered, extra in VENDORS:
        top_count = sum(1 for t in TOP if t[2] == vendor)
        late_days = [d for count, d in extra for _ in range(count)]
        on_time = delivered - top_count - len(late_days)
        for d in late_days + [0] * on_time:
            n += 1
            pos.append(_po(f"PO-{n}", 8, vendor, d))
    pos.append(_po("PO-1055", 2, 1, None, status="In Transit", cost="94.05"))
    orders, m = [], 0
    for p, *_ in STOCK:
        filled, backorders = FILL.get(p, (946, 1))
        short = 1000 - filled
        shares = [short // backorders + (1 if i < short % backorders else 0) for i in range(backorders)]
        for i in range(10):
            m += 1
            status, got = ("Backorder", 100 - shares[i]) if i < backorders else ("Fulfilled", 100)
            orders.append({"order_id": f"CO-{m}", "product_id": p, "quantity_requested": 100,
                           "quantity_fulfilled": got, "fulfillment_status": status,
                           "order_ts": dt.datetime(2026, 4, 1)})
    return tables(spark, products=products, vendor_profiles=vendors, inventory=inventory, purchase_orders=pos,
                  customer_orders=orders)


@pytest.fixture(scope="module")
def scenario(spark):
    return Analyses(_scenario(spark), persist=False)


def test_headline_figures(scenario):
    row = scenario.summary.collect()[0]
    assert (row.critical_count, row.low_count, row.vendor_flags, row.action_count) == (3, 4, 6, 15)
    assert round(row.avg_fill_rate_pct, 1) == 93.3


def test_action_order(scenario):
    rows = scenario.actions.orderBy("action_no").collect()
    assert [r.action_no for r in rows] == list(range(1, 16))
    assert [(r.rule_rank, r.entity_id) for r in rows] == (
        [(1, 1), (1, 2), (1, 3), (3, 4), (3, 5), (3, 6), (3, 7)]
        + [(5, v) for v in range(1, 7)]
        + [(6, 11), (6, 12)]
    )
    assert rows[0].priority == "🔴 URGENT" and rows[7].priority == "🟠 VENDOR"


def test_vendor_scorecard_and_gaps(scenario):
    card = scenario.scorecard.orderBy("on_time_rate_pct").collect()
    assert [r.on_time_rate_pct for r in card] == [36.8, 44.4, 48.3, 56.1, 60.0, 64.0]
    assert [r.avg_days_late for r in card] == [1.2, 1.1, 2.1, 1.8, 0.9, 0.6]
    gaps = underperforming_vendors(scenario.scorecard).collect()
    assert [r.gap_pct for r in gaps] == [48.2, 40.6, 36.7, 28.9, 25.0, 21.0]


def test_top_eight_late_orders(scenario):
    top = top_late_orders(scenario.late).collect()
    assert [r.po_id for r in top] == [t[0] for t in TOP]
    assert [r.order_value for r in top] == [float(t[4]) for t in TOP]
    assert scenario.late.count() == 9


def test_fill_rates(scenario):
    rates = {r.product_id: (r.fill_rate_pct, r.backorder_count) for r in scenario.fill.collect()}
    assert rates[11] == (86.4, 5) and rates[12] == (87.0, 2) and rates[1] == (94.6, 1)

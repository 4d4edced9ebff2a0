"""Units traced through receipts and orders, waits, peaks and periods, against values worked out by hand or unit by unit."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from supplylens.operators.assortment import ACTIVE_ASSORTMENT_SQL
from supplylens.operators.stock_flow import backorder_wait_times, shipment_origin_trace, stock_valuation
from supplylens.plans import jobs
from tests.helpers import tables
from tests.oracle import duck

RECEIPTS = "receipt_id long, po_id string, quantity_received long, received_on date"


def day(n: int) -> dt.date:
    return dt.date(2026, 3, 1) + dt.timedelta(n)


def at(n: int, hour: int = 9) -> dt.datetime:
    return dt.datetime.combine(day(n), dt.time(hour))


def test_units_go_first_in_first_out(spark):
    """Made-up histories with large, tiny and repeated quantities; every unit is followed on its own."""
    rng = random.Random(6)
    pos = [{"po_id": f"P{i}", "product_id": i % 3, "vendor_id": i, "updated_at": at(0)} for i in range(30)]
    size = lambda: rng.choice([None, 0, 1, 7, 300, 40_000])
    receipts = [(i, f"P{rng.randrange(32)}", size(), day(rng.randrange(9)) if i % 9 else None) for i in range(60)]
    orders = [
        {"order_id": f"C{i}", "product_id": i % 4, "quantity_fulfilled": size(), "order_ts": at(rng.randrange(9), rng.randrange(24))}
        for i in range(90)
    ]
    t = tables(spark, purchase_orders=pos, customer_orders=[*orders, orders[2]])
    found = shipment_origin_trace(t.customer_orders, spark.createDataFrame([*receipts, receipts[5]], RECEIPTS), t.purchase_orders)
    expected = Counter()
    for product in range(4):
        mine = [r for r in receipts if r[2] and int(r[1][1:]) < 30 and int(r[1][1:]) % 3 == product]
        mine.sort(key=lambda r: (r[3] is None, r[3], r[0]) if r[3] else (True, dt.date.max, r[0]))
        stock = [r[0] for r in mine for _ in range(r[2])]
        sold = sorted((o for o in orders if o["product_id"] == product and o["quantity_fulfilled"]), key=lambda o: (o["order_ts"], o["order_id"]))
        taken = 0
        for order in sold:
            for n in range(taken, taken + order["quantity_fulfilled"]):
                expected[order["order_id"], stock[n] if n < len(stock) else None] += 1
            taken += order["quantity_fulfilled"]
    rows = found.collect()
    assert {(r.order_id, r.receipt_id): r.units for r in rows} == expected and len(rows) == len(expected)


def test_stock_is_valued_from_the_latest_receipts(spark):
    pos = [{"po_id": p, "product_id": 1, "vendor_id": 7, "unit_cost": Decimal(c), "updated_at": at(0)} for p, c in (("A", 2), ("B", 3))]
    t = tables(spark, products=[{"product_id": 1, "product_name": "Lamp"}], inventory=[{"product_id": 1, "current_stock": 12}], purchase_orders=pos)
    receipts = spark.createDataFrame([(1, "A", 10, day(1)), (2, "A", 5, day(4)), (3, "B", 5, day(6)), (4, "B", 99, None)], RECEIPTS)
    row = stock_valuation(t.products, t.inventory, receipts, t.purchase_orders).first()
    # Five units of B at 3, five of A at 2 and two more of A from the oldest receipt.
    assert (row.covered_units, row.stock_value, row.oldest_received_on) == (12, 29.0, day(1))


def test_waits_end_with_the_next_arrival(spark):
    orders = [{"order_id": f"C{n}", "product_id": 1, "fulfillment_status": "BACKORDER", "order_ts": at(n)} for n in (1, 4, 8)]
    t = tables(spark, purchase_orders=[{"po_id": "A", "product_id": 1, "vendor_id": 7, "updated_at": at(0)}], customer_orders=orders)
    receipts = spark.createDataFrame([(9, "A", 1, day(4)), (8, "A", 1, day(4)), (3, "A", 1, day(6)), (1, "A", 0, day(5))], RECEIPTS)
    rows = backorder_wait_times(t.customer_orders, receipts, t.purchase_orders).collect()
    assert {r.order_id: (r.receipt_id, r.wait_days) for r in rows} == {"C1": (8, 3), "C4": (3, 2), "C8": (None, None)}


def test_stored_summaries_count_within_five_percent(spark, sf01):
    _, exact = duck(sf01, ACTIVE_ASSORTMENT_SQL)
    found = {(r.category, r.week_start): r[2:] for r in jobs.active_assortment(spark, sf01).collect()}
    assert len(found) == len(exact)
    for category, week, *counts in exact:
        assert all(abs(a - b) <= 0.05 * b + 1 for a, b in zip(found[category, week], counts, strict=True))

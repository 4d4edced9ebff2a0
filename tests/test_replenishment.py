"""Order quantities and late-order changes against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from supplylens.operators.changes import late_order_changes
from supplylens.operators.inventory import inventory_risk
from supplylens.operators.purchasing import po_current_state
from tests.helpers import tables


def _order(po_id, day, **columns):
    return {"po_id": po_id, "product_id": 1, "vendor_id": 7, "updated_at": dt.datetime(2026, 4, day)} | columns


def test_orders_are_new_continuing_or_resolved(spark):
    t = tables(
        spark,
        products=[{"product_id": 1}],
        vendor_profiles=[{"vendor_id": 7}],
        purchase_orders=[
            _order("new", 12, status="In Transit"),
            _order("stays", 2, status="In Transit"),
            _order("stays", 12, status="Delivered", days_late=4),
            _order("done", 2, status="In Transit"),
            _order("done", 12, status="Delivered", days_late=3),
            _order("later", 17, status="In Transit"),
        ],
    )
    rows = late_order_changes(t.purchase_orders, t.products, t.vendor_profiles).collect()
    assert {r.po_id: r.change for r in rows} == {"new": "new", "stays": "continuing", "done": "resolved"}

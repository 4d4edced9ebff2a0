"""Jobs that write: their outputs agree with the queries they are built from."""

from __future__ import annotations

import datetime as dt
from supplylens.operators.fulfillment import classify_customer_orders, clean_customer_orders, quarantined_customer_orders
from supplylens.operators.vendors import weekly_vendor_on_time
from supplylens.plans import weekly
from supplylens.sources.tables import load_table, load_tables
from tests.oracle import normalise, sort_key


def _rows(df):
    return sorted(normalise(tuple(r) for r in df.collect()), key=sort_key)


def test_weekly_run_returns_the_summary(spark, odd, scratch_dir):
    out = weekly.run_weekly_report(spark, odd, f"{scratch_dir}/weekly")
    a = weekly.Analyses(load_tables(spark, odd), persist=False)
    assert _rows(out) == _rows(a.summary)
    assert _rows(spark.read.parquet(f"{scratch_dir}/weekly/action_items")) == _rows(a.actions)


def test_empty_panels_are_written(spark, scratch_dir):
    from tests.helpers import tables

    a = weekly.Analyses(tables(spark))
    counts = {r.panel: r.row_count for r in weekly.write_panels(a, f"{scratch_dir}/empty").collect()}
    a.release()
    assert counts == {"inventory_panel": 0, "vendor_panel": 0, "fill_panel": 0, "risk_distribution": 0}


def test_clean_and_quarantine_split_the_distinct_rows(spark, odd):
    t = load_tables(spark, odd)
    classified = classify_customer_orders(t.customer_orders, t.products)
    clean, rejected = clean_customer_orders(classified), quarantined_customer_orders(classified)
    distinct = t.customer_orders.distinct().count()
    assert clean.count() + rejected.count() == distinct
    assert clean.count() == clean.distinct().count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"no order id", "unknown product", "no quantity"}
    assert rejected.where("reason = 'no quantity' AND order_id IS NULL").count() == 0

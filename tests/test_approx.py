"""Sketch-based summaries stay within their stated error of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from supplylens.operators.approx import (
    backorder_heavy_hitters,
    days_late_quantiles,
    distinct_products_per_vendor,
    order_value_quantiles,
)
from supplylens.sources.tables import load_table


def _rank_ok(values, reported, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= max(1, slack * n) for r in ranks)


def test_days_late_quantiles_within_rank_error(spark, sf001):
    po = load_table(spark, sf001, "purchase_orders")
    got = {r.vendor_id: r for r in days_late_quantiles(po).collect()}
    rows = po.where("status = 'Delivered' AND vendor_id IS NOT NULL AND days_late IS NOT NULL").select(
        "vendor_id", "days_late").collect()
    by_vendor = {}
    for r in rows:
        by_vendor.setdefault(r.vendor_id, []).append(r.days_late)
    assert set(got) == set(by_vendor)
    for v, values in by_vendor.items():
        assert got[v].deliveries == len(values)
        for q, col in ((0.5, "p50_days_late"), (0.9, "p90_days_late"), (0.99, "p99_days_late")):
            assert _rank_ok(values, getattr(got[v], col), q, 0.01)


def test_order_value_quantiles_within_rank_error(spark, sf001):
    po = load_table(spark, sf001, "purchase_orders")
    row = order_value_quantiles(po).collect()[0]
    values = [r.v for r in po.where("quantity_ordered IS NOT NULL AND unit_cost IS NOT NULL").select(
        F.round(F.col("quantity_ordered") * F.col("unit_cost"), 2).cast("double").alias("v")).collect()]
    assert row.order_rows == len(values)
    for q, col in ((0.5, "p50_value"), (0.9, "p90_value"), (0.99, "p99_value")):
        assert _rank_ok(values, getattr(row, col), q, 0.001)


def test_order_value_quantiles_on_empty_input(spark, sf001):
    po = load_table(spark, sf001, "purchase_orders").where("false")
    assert tuple(order_value_quantiles(po).collect()[0]) == (0, None, None, None)


def test_distinct_products_exact_when_small_and_close_when_large(spark, sf001):
    po = load_table(spark, sf001, "purchase_orders")
    exact = {r.vendor_id: (r.n, r.d) for r in po.where("vendor_id IS NOT NULL").groupBy("vendor_id").agg(
        F.count("*").alias("n"), F.count_distinct("product_id").alias("d")).collect()}
    got = {r.vendor_id: (r.po_rows, r.approx_products) for r in distinct_products_per_vendor(po).collect()}
    assert set(got) == set(exact)
    for v, (n, d) in exact.items():
        assert got[v][0] == n
        if d < 100:
            assert got[v][1] == d
        else:
            assert math.floor(d * 0.95) <= got[v][1] <= math.ceil(d * 1.05)


def test_heavy_hitters_cover_the_band(spark, sf01):
    co = load_table(spark, sf01, "customer_orders")
    rows = co.where("lower(fulfillment_status) LIKE '%backorder%' AND product_id IS NOT NULL")
    counts = {r.product_id: r.c for r in rows.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    total = sum(counts.values())
    got = {r.product_id: r.est_backorders for r in backorder_heavy_hitters(co).collect()}
    for p, c in counts.items():
        if c >= 0.005 * total:
            assert p in got
        if c < 0.004 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total

"""The tier rule and the cover formula agree with a plain statement of the rules on random rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from supplylens.functions.expressions import days_of_supply, risk_level

maybe_int = st.one_of(st.none(), st.integers(min_value=-50, max_value=3000))
maybe_days = st.one_of(st.none(), st.floats(min_value=-5, max_value=60, allow_nan=False).map(lambda x: round(x, 1)))
rows = st.lists(st.tuples(maybe_int, maybe_int, maybe_days, maybe_int, maybe_int), min_size=1, max_size=60)


def expected_tier(stock, safety, days, reorder):
    if stock is not None and safety is not None and stock <= safety:
        return "CRITICAL"
    if days is not None and days <= 14:
        return "STOCKOUT RISK"
    if days is not None and days <= 21:
        return "LOW STOCK"
    if stock is not None and reorder is not None and stock <= reorder:
        return "REORDER NOW"
    return "OK"


def expected_cover(stock, demand):
    if stock is None or demand is None or demand == 0:
        return None
    return float((Decimal(7 * stock) / Decimal(demand)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@settings(max_examples=8, deadline=None)
@given(rows)
def test_tiers_and_cover_match_the_rules(spark, data):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(data)],
        "i int, stock long, safety long, days double, reorder long, demand long",
    )
    got = df.select(
        "i",
        risk_level("stock", "safety", "days", "reorder").alias("tier"),
        days_of_supply("stock", "demand").alias("cover"),
    ).collect()
    for row in got:
        stock, safety, days, reorder, demand = data[row.i]
        assert row.tier == expected_tier(stock, safety, days, reorder)
        assert row.cover == expected_cover(stock, demand)

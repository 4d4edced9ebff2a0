"""Learned estimates beat simple rules on a time split of the delivered orders."""

from __future__ import annotations

from pyspark.sql import functions as F
from supplylens.operators.purchasing import po_current_state
from supplylens.plans import jobs
from supplylens.sources.tables import load_table


def test_forecast_beats_the_stored_average_on_unseen_weeks(spark, sf01):
    rows = jobs.forecast_backtest(spark, sf01)
    assert rows.count() == 4 * load_table(spark, sf01, "products").count()
    square = lambda c: F.sqrt(F.avg(F.pow(c, F.lit(2))))
    forecast, stored = rows.where("stored_units is not null").agg(square("forecast_error"), square("stored_error")).first()
    assert forecast <= stored

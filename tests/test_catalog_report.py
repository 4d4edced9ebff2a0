"""The weekly run over catalog tables, with the caller's date and thresholds."""

from __future__ import annotations

import datetime as dt

from supplylens.plans.weekly import read_report, run_catalog_report, run_weekly_report
from supplylens.settings import DEFAULT_SETTINGS, Settings
from supplylens.sources.tables import TABLE_NAMES


def test_date_and_thresholds_of_the_caller(spark, odd, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS weekly_test")
    for name in TABLE_NAMES:
        spark.read.parquet(f"{odd}/{name}.parquet").write.mode("overwrite").saveAsTable(f"weekly_test.{name}")
    usual = run_catalog_report(spark, "weekly_test", f"{scratch_dir}/a", DEFAULT_SETTINGS).first().asDict()
    assert run_weekly_report(spark, odd, f"{scratch_dir}/b").first().asDict().items() <= usual.items()

    strict = Settings(10, 28, 5, 80, 95, report_date=dt.date(2026, 3, 31))
    row = run_catalog_report(spark, "weekly_test", f"{scratch_dir}/a", strict).first()
    assert row.report_date == dt.date(2026, 3, 31)
    assert row.action_count == row.critical_count + row.low_count + row.vendor_flags + row.low_fill_count
    assert row.low_fill_count >= usual["low_fill_count"] and row.late_order_count <= usual["late_order_count"]
    text = " ".join(r.text for r in read_report(spark, f"{scratch_dir}/a/report").collect())
    assert "March 31, 2026" in text and "April 16, 2026" not in text

"""The report: line numbering, round trip through text files and the weekly run."""

from __future__ import annotations

import datetime as dt

from supplylens.plans import weekly
from supplylens.settings import Settings
from supplylens.sources.tables import load_tables, tables_from_catalog
from tests.helpers import tables


def test_line_numbers_are_contiguous_and_items_numbered(spark, odd):
    lines = weekly.Analyses(load_tables(spark, odd), persist=False).report().collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert [r.section_no for r in lines] == sorted(r.section_no for r in lines)
    for section in (2, 3, 5, 6):
        items = [r.item_no for r in lines if r.section_no == section and r.item_no > 0]
        if items:
            assert sorted(set(items)) == list(range(1, max(items) + 1))
    assert "April 16, 2026" in lines[1].text and lines[-1].section_no == 7


def test_roundtrip_reads_back_the_same_lines(spark, odd, scratch_dir):
    lines = weekly.Analyses(load_tables(spark, odd), persist=False).report(ordered=False)
    expected = [(r.line_no, r.text) for r in lines.orderBy("line_no").collect()]
    folder = f"{scratch_dir}/report"
    first = [tuple(r) for r in weekly.report_roundtrip(spark, lines, folder).collect()]
    assert first == expected
    smaller = lines.where("section_no <> 6")
    again = [tuple(r) for r in weekly.report_roundtrip(spark, smaller, folder).collect()]
    assert len(again) == smaller.count() < len(first)


def test_weekly_run_writes_outputs_and_is_repeatable(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/weekly"
    first = [tuple(r) for r in weekly.run_weekly_report(spark, sf001, out).collect()]
    report = sorted(r.value for r in spark.read.text(f"{out}/report").collect())
    second = [tuple(r) for r in weekly.run_weekly_report(spark, sf001, out).collect()]
    assert first == second and len(first) == 1
    assert sorted(r.value for r in spark.read.text(f"{out}/report").collect()) == report
    for panel in ("inventory_panel", "vendor_panel", "fill_panel", "risk_distribution"):
        assert spark.read.parquet(f"{out}/panels/{panel}").count() > 0
    assert spark.read.parquet(f"{out}/action_items").count() == first[0][4]


def test_names_with_line_breaks_and_emoji_stay_on_one_line(spark, scratch_dir):
    """Made-up product names with every kind of line break."""
    names = ["Lamp\nblue", "Desk\r\nlarge", "Cup\r🫖"]
    t = tables(
        spark,
        products=[{"product_id": i, "product_name": n, "safety_stock": 9} for i, n in enumerate(names)],
        inventory=[{"product_id": i, "current_stock": 1, "counted_at": dt.datetime(2026, 4, 15)} for i in range(3)],
    )
    lines = weekly.Analyses(t, persist=False).report(ordered=False)
    expected = [(r.line_no, r.text) for r in lines.orderBy("line_no").collect()]
    got = [tuple(r) for r in weekly.report_roundtrip(spark, lines, f"{scratch_dir}/report").collect()]
    assert got == expected
    for name in ("Lamp blue", "Desk large", "Cup 🫖"):
        assert any(name in text for _, text in got)


def test_weekly_run_over_catalog_tables_with_another_date(spark, sf001, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS weekly_run")
    for name, df in load_tables(spark, sf001).as_dict().items():
        df.write.mode("overwrite").saveAsTable(f"weekly_run.{name}")
    settings = Settings(report_date=dt.date(2026, 3, 31), on_time_target=0.0)
    row = weekly.run_weekly_report(spark, tables_from_catalog(spark, "weekly_run"), scratch_dir, settings).first()
    assert row.vendor_flags == 0
    assert any("March 31, 2026" in r.value for r in spark.read.text(f"{scratch_dir}/report").collect())

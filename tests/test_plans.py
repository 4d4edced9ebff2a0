"""Physical plans: no Python UDFs, filters reach the scan, top-k avoids a full sort."""

from __future__ import annotations

from supplylens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_late_orders_pushes_status_filter_into_scan(spark, sf001):
    plan = _plan(jobs.late_orders(spark, sf001))
    assert "PushedFilters" in plan and "status" in plan.split("PushedFilters")[1][:400]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_top_late_orders_is_a_top_k(spark, sf001):
    plan = jobs.top_late_orders(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scorecard_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.vendor_scorecard(spark, sf001))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    po_schema = next(s for s in schemas if "days_late" in s)
    assert "unit_cost" not in po_schema and "po_id" not in po_schema


def test_no_python_in_weekly_analyses(spark, sf001):
    for job in (jobs.inventory_risk, jobs.vendor_scorecard, jobs.fulfillment_rate, jobs.executive_summary,
                jobs.vendor_late_streaks, jobs.product_health):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan

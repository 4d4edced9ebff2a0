"""One job per analysis: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the five tables from ``tables_dir`` (``{name}.parquet`` per
table), runs one analysis with the default settings and returns a lazy
DataFrame. Jobs that write (the weekly run, the report round trip, the
dashboard refresh, the PO merge, the cleaning quarantine) write under a fresh
folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.operators import actions as act
from supplylens.operators import assortment, backorders, changes, stock_flow, timelines
from supplylens.operators import dashboard as dash
from supplylens.operators import fulfillment as ful
from supplylens.operators import inventory as inv
from supplylens.operators import purchasing as pur
from supplylens.operators import replenishment as rpl
from supplylens.operators import vendors as ven
from supplylens.plans import weekly
from supplylens.session import work_dir
from supplylens.sources.tables import TABLE_PROFILE_SQL, load_table, load_tables, read_source, register_views, table_profile


def _t(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir)


def _risk(spark, tables_dir, ordered=False):
    t = _t(spark, tables_dir)
    return inv.inventory_risk(t.products, t.inventory, ordered=ordered)


def _scorecard(spark, tables_dir, ordered=False):
    t = _t(spark, tables_dir)
    return ven.vendor_scorecard(t.vendor_profiles, t.purchase_orders, ordered=ordered)


def _fill(spark, tables_dir, ordered=False):
    t = _t(spark, tables_dir)
    return ful.fulfillment_rate(t.customer_orders, t.products, ordered=ordered)


def _late(spark, tables_dir, ordered=False):
    t = _t(spark, tables_dir)
    return pur.late_orders(t.purchase_orders, t.products, t.vendor_profiles, ordered=ordered)


# Tables and SQL access


def load_supply_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the five tables, register them as SQL views and profile their keys."""
    t = _t(spark, tables_dir)
    register_views(t)
    return table_profile(t)


def vendor_performance_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the scorecard as the SQL view ``vendor_performance`` and select it."""
    _scorecard(spark, tables_dir).createOrReplaceTempView("vendor_performance")
    return spark.sql("SELECT * FROM vendor_performance")


# The four base analyses


def inventory_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _risk(spark, tables_dir, ordered=True)


def vendor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scorecard(spark, tables_dir, ordered=True)


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _late(spark, tables_dir, ordered=True)


def fulfillment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fill(spark, tables_dir, ordered=True)


# Filters, top lists and recomputation


def flagged_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.flagged_inventory(_risk(spark, tables_dir))


def days_of_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.days_of_supply_recomputed(load_table(spark, tables_dir, "inventory"))


def underperforming_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ven.underperforming_vendors(_scorecard(spark, tables_dir))


def low_fill_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ful.low_fill_products(_fill(spark, tables_dir))


def top_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pur.top_late_orders(_late(spark, tables_dir))


def high_value_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pur.high_value_late_orders(_late(spark, tables_dir))


# Rules and the action list


def action_emergency_reorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.emergency_reorder_actions(_risk(spark, tables_dir))


def action_stockout_reorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.stockout_reorder_actions(_risk(spark, tables_dir))


def action_plan_reorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.plan_reorder_actions(_risk(spark, tables_dir))


def action_reorder_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.reorder_point_actions(_risk(spark, tables_dir))


def action_evaluate_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.evaluate_vendor_actions(_scorecard(spark, tables_dir))


def action_improve_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.improve_fill_actions(_fill(spark, tables_dir))


def action_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = weekly.Analyses(_t(spark, tables_dir), persist=False)
    return a.actions.orderBy("action_no")


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = weekly.Analyses(_t(spark, tables_dir), persist=False)
    return a.summary


# Dashboard datasets


def inventory_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.inventory_panel(_risk(spark, tables_dir))


def vendor_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.vendor_panel(_scorecard(spark, tables_dir, ordered=True))


def fill_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.fill_panel(_fill(spark, tables_dir, ordered=True))


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.risk_distribution(_risk(spark, tables_dir))


def action_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = weekly.Analyses(_t(spark, tables_dir), persist=False)
    return dash.action_digest(act.rule_hits(a.risk, a.scorecard, a.fill))


# Report and writers


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.Analyses(_t(spark, tables_dir), checkpoint=True).report()


def report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = weekly.Analyses(_t(spark, tables_dir), checkpoint=True).report(ordered=False)
    return weekly.report_roundtrip(spark, lines, f"{work_dir(spark, 'report_roundtrip')}/report")


def weekly_exception_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.run_weekly_report(spark, tables_dir, work_dir(spark, "weekly_exception_report"))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    analyses = weekly.Analyses(_t(spark, tables_dir))
    try:
        counts = weekly.write_panels(analyses, work_dir(spark, "dashboard_refresh"))
        return counts.checkpoint(eager=True)
    finally:
        analyses.release()


# Stock-table checks and cross-table analyses


def category_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.category_risk_summary(_risk(spark, tables_dir))


def latest_inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.latest_inventory_snapshot(load_table(spark, tables_dir, "inventory", nan_to_null=False))


def duplicate_inventory_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.duplicate_inventory_rows(load_table(spark, tables_dir, "inventory"))


def days_of_supply_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.days_of_supply_mismatch(load_table(spark, tables_dir, "inventory", nan_to_null=False))


def inbound_cover_for_risky_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inv.inbound_cover(inv.inventory_risk(t.products, t.inventory, ordered=False), t.purchase_orders)


def uncovered_stockout_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return inv.uncovered_stockout_risk(inv.inventory_risk(t.products, t.inventory, ordered=False), t.purchase_orders)


def risky_products_late_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.crossref import risky_products_late_vendors as run

    t = _t(spark, tables_dir)
    risk = inv.inventory_risk(t.products, t.inventory, ordered=False)
    scorecard = ven.vendor_scorecard(t.vendor_profiles, t.purchase_orders, ordered=False)
    return run(risk, scorecard, t.purchase_orders)


def product_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.crossref import product_health as run

    a = weekly.Analyses(_t(spark, tables_dir), persist=False)
    return run(a.tables.products, a.risk, a.fill, act.rule_hits(a.risk, a.scorecard, a.fill))


# Vendor analyses


def country_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ven.country_on_time_rate(t.vendor_profiles, t.purchase_orders)


def vendor_product_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ven.vendor_product_on_time(load_table(spark, tables_dir, "purchase_orders"))


def vendor_reliability_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    scorecard = ven.vendor_scorecard(t.vendor_profiles, t.purchase_orders, ordered=False)
    return ven.vendor_reliability_gap(scorecard, t.vendor_profiles)


def vendor_lead_time_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ven.vendor_lead_time_actuals(t.purchase_orders, t.vendor_profiles)


def weekly_vendor_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ven.weekly_vendor_on_time(load_table(spark, tables_dir, "purchase_orders"))


def days_late_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ven.days_late_histogram(load_table(spark, tables_dir, "purchase_orders"))


def delay_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ven.delay_outliers(load_table(spark, tables_dir, "purchase_orders"))


def vendor_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ven.vendor_spend(t.purchase_orders, t.vendor_profiles)


def vendor_late_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.streaks import vendor_late_streaks as run

    return run(load_table(spark, tables_dir, "purchase_orders"))


# Purchase-order analyses and versions


def vendor_late_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pur.vendor_late_exposure(t.purchase_orders, t.products, t.vendor_profiles)


def overdue_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pur.overdue_open_orders(t.purchase_orders, t.products, t.vendor_profiles)


def orphan_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pur.orphan_purchase_orders(t.purchase_orders, t.products, t.vendor_profiles)


def days_late_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pur.days_late_mismatch(load_table(spark, tables_dir, "purchase_orders"))


def po_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pur.po_current_state(load_table(spark, tables_dir, "purchase_orders"))


# Rows updated before this instant form the stored table of the merge job; the
# rest are the batch merged into it.
UPSERT_SPLIT = _dt.datetime(2026, 3, 1)


def upsert_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the PO state as of the split, merge the later rows into it, return the stored table.

    The merge writes the batch's latest row per PO beside the stored ones, and reading
    keeps the row with the greatest updated_at, so an older row never replaces a
    newer one and merging the same batch again changes nothing.
    """
    from supplylens.plans.batches import read_newest, write_batch
    from supplylens.sources.schemas import schema_of

    po = load_table(spark, tables_dir, "purchase_orders")
    split = F.lit(UPSERT_SPLIT).cast("timestamp_ntz")
    path = f"{work_dir(spark, 'upsert_purchase_orders')}/purchase_orders"
    write_batch(pur.po_current_state(po.where(F.col("updated_at") < split)), path, 0)
    write_batch(pur.po_current_state(po.where(F.col("updated_at") >= split)), path, 1)
    return read_newest(spark, path, "po_id", "updated_at", schema_of("purchase_orders"))


def single_source_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return pur.single_source_products(t.purchase_orders, t.products, t.vendor_profiles)


def weekly_late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pur.weekly_late_deliveries(load_table(spark, tables_dir, "purchase_orders"))


# Customer orders


def fill_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ful.fill_rate_by_category(t.customer_orders, t.products)


def monthly_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ful.monthly_fill_rate(load_table(spark, tables_dir, "customer_orders"))


def weekly_backorder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ful.weekly_backorder_rate(load_table(spark, tables_dir, "customer_orders"))


def overfilled_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ful.overfilled_customer_orders(load_table(spark, tables_dir, "customer_orders"))


def clean_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop exact repeats, write rejected rows with a reason to a quarantine table, return the rest."""
    t = _t(spark, tables_dir)
    classified = ful.classify_customer_orders(t.customer_orders, t.products).checkpoint(eager=True)
    folder = work_dir(spark, "clean_customer_orders")
    ful.quarantined_customer_orders(classified).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return ful.clean_customer_orders(classified)


def status_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.quality import status_value_profile as run

    t = _t(spark, tables_dir)
    return run(t.purchase_orders, t.customer_orders)


# The view selects exactly the scorecard rows.
VENDOR_PERFORMANCE_VIEW_SQL = ven.VENDOR_SCORECARD_SQL
LOAD_SUPPLY_TABLES_SQL = TABLE_PROFILE_SQL


# Streaming: each job runs its stream over the table files until all are
# processed, then returns the result table or alert sink as it stands.


def _stream_spec(spark: SparkSession, tables_dir: str, name: str):
    from supplylens.streaming.jobs import StreamSpec

    root = work_dir(spark, name)
    return StreamSpec(source_dir=tables_dir, output_path=f"{root}/out", checkpoint=f"{root}/checkpoint")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_vendor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.streaming import jobs as st

    spec = _stream_spec(spark, tables_dir, "streaming_vendor_scorecard")
    _finish(st.vendor_scorecard_stream(spark, spec))
    return st.read_vendor_scorecard(spark, spec.output_path, load_table(spark, tables_dir, "vendor_profiles"))


def streaming_late_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.streaming import jobs as st

    t = _t(spark, tables_dir)
    spec = _stream_spec(spark, tables_dir, "streaming_late_order_alerts")
    _finish(st.late_order_alerts(spark, spec, t.products, t.vendor_profiles))
    return spark.read.parquet(spec.output_path)


def streaming_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.streaming import jobs as st

    spec = _stream_spec(spark, tables_dir, "streaming_fill_rate")
    _finish(st.fill_rate_stream(spark, spec))
    return st.read_fill_rate(spark, spec.output_path, load_table(spark, tables_dir, "products"))


def streaming_backorder_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.streaming import jobs as st

    spec = _stream_spec(spark, tables_dir, "streaming_backorder_alerts")
    _finish(st.backorder_alerts(spark, spec, load_table(spark, tables_dir, "products")))
    return spark.read.parquet(spec.output_path)


def streaming_po_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.streaming import jobs as st

    spec = _stream_spec(spark, tables_dir, "streaming_po_current_state")
    _finish(st.po_current_state_stream(spark, spec))
    return st.read_po_state(spark, spec.output_path)


def streaming_missed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for orders that had not arrived three days after the promised date."""
    from supplylens.streaming import jobs as st

    spec = _stream_spec(spark, tables_dir, "streaming_missed_deliveries")
    _finish(st.delivery_state_stream(spark, spec))
    return st.read_missed_deliveries(spark, spec.output_path)


def daily_order_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.streaming import jobs as st

    spec = _stream_spec(spark, tables_dir, "daily_order_volume_stream")
    _finish(st.daily_order_volume_stream(spark, spec))
    return st.read_daily_order_volume(spark, spec.output_path)


def streaming_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.streaming import jobs as st

    spec = _stream_spec(spark, tables_dir, "streaming_stock_alerts")
    _finish(st.stock_alerts(spark, spec, load_table(spark, tables_dir, "products")))
    return spark.read.parquet(spec.output_path)


def windowed_vendor_on_time_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.streaming import jobs as st

    spec = _stream_spec(spark, tables_dir, "windowed_vendor_on_time_stream")
    _finish(st.weekly_vendor_on_time_stream(spark, spec))
    return spark.read.parquet(spec.output_path)


# Approximate summaries


def approx_days_late_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.approx import days_late_quantiles

    return days_late_quantiles(load_table(spark, tables_dir, "purchase_orders"))


def approx_distinct_products_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.approx import distinct_products_per_vendor

    return distinct_products_per_vendor(load_table(spark, tables_dir, "purchase_orders"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.approx import order_value_quantiles

    return order_value_quantiles(load_table(spark, tables_dir, "purchase_orders"))


def approx_backorder_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.approx import backorder_heavy_hitters

    return backorder_heavy_hitters(load_table(spark, tables_dir, "customer_orders"))


# Learned estimates


def late_delivery_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.models import late_delivery_classifier as run

    t = _t(spark, tables_dir)
    return run(pur.po_current_state(t.purchase_orders), t.products, t.vendor_profiles)


def arrival_date_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.models import arrival_date_estimate as run

    return run(pur.po_current_state(load_table(spark, tables_dir, "purchase_orders")))


def weekly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.models import weekly_demand_forecast as run

    t = _t(spark, tables_dir)
    stock = inv.latest_inventory_snapshot(t.inventory)
    return run(t.customer_orders, t.products, stock)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand forecast and the stored average against four weeks that neither has seen."""
    from supplylens.operators.models import forecast_backtest as run

    t = _t(spark, tables_dir)
    return run(t.customer_orders, t.products, inv.latest_inventory_snapshot(t.inventory))


def vendor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplylens.operators.models import vendor_segments as run

    t = _t(spark, tables_dir)
    return run(t.purchase_orders, t.vendor_profiles)


def reorder_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order quantities for flagged products, net of units in transit."""
    t = _t(spark, tables_dir)
    stock = inv.latest_inventory_snapshot(t.inventory)
    risk = inv.inventory_risk(t.products, stock, ordered=False)
    return inv.reorder_suggestions(risk, pur.po_current_state(t.purchase_orders))


# Warehouses, replenishment and changes over time


def receipt_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase order beside the goods received for it."""
    orders = pur.po_current_state(load_table(spark, tables_dir, "purchase_orders"))
    return rpl.receipt_reconciliation(orders, read_source(spark, tables_dir, "goods_receipts"))


def warehouse_stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book stock beside the warehouses' own counts."""
    t = _t(spark, tables_dir)
    stock = inv.latest_inventory_snapshot(t.inventory)
    return rpl.warehouse_stock_reconciliation(t.products, stock, read_source(spark, tables_dir, "warehouse_stock"))


def stock_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock of every product over the next twelve weeks."""
    t = _t(spark, tables_dir)
    return rpl.stock_projection(t.products, inv.latest_inventory_snapshot(t.inventory), pur.po_current_state(t.purchase_orders))


def reorder_quantity_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole packs to order for every product at risk."""
    t = _t(spark, tables_dir)
    risk = inv.inventory_risk(t.products, inv.latest_inventory_snapshot(t.inventory), ordered=False)
    return rpl.reorder_quantities(risk, pur.po_current_state(t.purchase_orders), read_source(spark, tables_dir, "vendor_pack_sizes"))


def late_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and open orders against those of a week earlier."""
    t = _t(spark, tables_dir)
    return changes.late_order_changes(t.purchase_orders, t.products, t.vendor_profiles)


def vendor_scorecard_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor scorecard as it stood after each week."""
    t = _t(spark, tables_dir)
    return changes.vendor_scorecard_trend(t.vendor_profiles, t.purchase_orders)


def backup_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctual vendors that could replace those below target."""
    return changes.backup_vendors(_scorecard(spark, tables_dir), load_table(spark, tables_dir, "purchase_orders"))


def backorder_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a vendor, the road or the buyers kept each backordered customer waiting."""
    t = _t(spark, tables_dir)
    return backorders.backorder_causes(t.customer_orders, pur.po_current_state(t.purchase_orders))


def shipment_origin_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase orders whose goods filled each customer order."""
    t = _t(spark, tables_dir)
    receipts = read_source(spark, tables_dir, "goods_receipts")
    return stock_flow.shipment_origin_trace(t.customer_orders, receipts, pur.po_current_state(t.purchase_orders))


def stock_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and age of the stock on hand."""
    t = _t(spark, tables_dir)
    stock, receipts = inv.latest_inventory_snapshot(t.inventory), read_source(spark, tables_dir, "goods_receipts")
    return stock_flow.stock_valuation(t.products, stock, receipts, pur.po_current_state(t.purchase_orders))


def backorder_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long backordered customers waited for the next goods."""
    t = _t(spark, tables_dir)
    receipts = read_source(spark, tables_dir, "goods_receipts")
    return stock_flow.backorder_wait_times(t.customer_orders, receipts, pur.po_current_state(t.purchase_orders))


def vendor_peak_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most orders and money open with each vendor at one time."""
    t = _t(spark, tables_dir)
    return timelines.vendor_peak_exposure(pur.po_current_state(t.purchase_orders), t.vendor_profiles)


def backorder_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and for how long each product was short."""
    t = _t(spark, tables_dir)
    return timelines.backorder_episodes(t.customer_orders, t.products)


def reorder_point_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder points beside the highest demand during the longest delivery time."""
    t = _t(spark, tables_dir)
    return timelines.reorder_point_review(t.products, pur.po_current_state(t.purchase_orders), t.customer_orders)


def abc_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products classed by their share of the value shipped."""
    t = _t(spark, tables_dir)
    return assortment.abc_products(t.products, t.customer_orders, pur.po_current_state(t.purchase_orders))


def purchasing_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and punctuality with every subtotal."""
    t = _t(spark, tables_dir)
    return assortment.purchasing_cube(pur.po_current_state(t.purchase_orders), t.products, t.vendor_profiles)


def active_assortment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary for each category and week, then count products over longer periods from these alone."""
    t = _t(spark, tables_dir)
    folder = work_dir(spark, "active_assortment")
    assortment.weekly_product_sketches(t.customer_orders, t.products).write.parquet(folder)
    return assortment.active_assortment(spark.read.parquet(folder))


def action_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions that only repeated or outdated rows cause, and those that such rows hide."""
    t = _t(spark, tables_dir)
    orders = ful.clean_customer_orders(ful.classify_customer_orders(t.customer_orders, t.products))
    given = (t.inventory, t.purchase_orders, t.customer_orders)
    clean = (inv.latest_inventory_snapshot(t.inventory), pur.po_current_state(t.purchase_orders), orders)
    hits = [
        act.rule_hits(
            inv.inventory_risk(t.products, stock, ordered=False),
            ven.vendor_scorecard(t.vendor_profiles, bought, ordered=False),
            ful.fulfillment_rate(sold, t.products, ordered=False),
        )
        for stock, bought, sold in (given, clean)
    ]
    return changes.action_list_audit(*hits)

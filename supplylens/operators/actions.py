"""Exception rules and the numbered weekly action list.

Each rule turns a matching analysis row into one action with a priority, a
label and a sentence. Rules are applied in one pass per source (the four
stock rules share one scan of the inventory-risk rows), the hits are
unioned, and ``number_rows`` numbers them by rule, then by the source's
metric, then by entity id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.functions.expressions import (
    CRITICAL,
    LOW_STOCK,
    REORDER_NOW,
    STOCKOUT_RISK,
    num_text,
    one_decimal_text,
)
from supplylens.operators.inventory import risk_order
from supplylens.operators.ordering import number_rows
from supplylens.settings import DEFAULT_SETTINGS, Settings


@dataclass(frozen=True)
class Rule:
    rank: int
    priority: str
    label: str


# Priority and label of each exception rule, in rank order.
EMERGENCY_REORDER = Rule(1, "🔴 URGENT", "EMERGENCY REORDER")
STOCKOUT_REORDER = Rule(2, "🔴 HIGH", "REORDER NOW")
PLAN_REORDER = Rule(3, "🟡 MEDIUM", "PLAN REORDER")
REORDER_POINT = Rule(4, "🟡 MEDIUM", "REORDER POINT REACHED")
EVALUATE_VENDOR = Rule(5, "🟠 VENDOR", "EVALUATE VENDOR")
IMPROVE_FILL = Rule(6, "🟡 MEDIUM", "IMPROVE FILL RATE")
RULES = (EMERGENCY_REORDER, STOCKOUT_REORDER, PLAN_REORDER, REORDER_POINT, EVALUATE_VENDOR, IMPROVE_FILL)

# Stock tier handled by each of the four stock rules.
TIER_RULES = {
    CRITICAL: EMERGENCY_REORDER,
    STOCKOUT_RISK: STOCKOUT_REORDER,
    LOW_STOCK: PLAN_REORDER,
    REORDER_NOW: REORDER_POINT,
}

ACTION_COLUMNS = [
    "action_no",
    "rule_rank",
    "label",
    "entity_id",
    "entity_name",
    "metric",
    "late_deliveries",
    "priority",
    "action",
]


def _name(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit("n/a"))


def emergency_sentence() -> Column:
    return F.format_string(
        "Buy %s today: %s units are left (%s days of supply), and %s is the least to keep in stock.",
        _name("product_name"),
        num_text("current_stock"),
        one_decimal_text("days_of_supply"),
        num_text("safety_stock"),
    )


def stockout_sentence() -> Column:
    return F.format_string(
        "With %s units sold a week, the stock of %s lasts %s days. Order now, or shelves are empty in two weeks at most.",
        num_text("weekly_demand_avg"),
        _name("product_name"),
        one_decimal_text("days_of_supply"),
    )


def plan_sentence() -> Column:
    return F.format_string(
        "There are %s days of stock to plan with for %s: compare the lead times of its vendors and order in the next 5 days.",
        one_decimal_text("days_of_supply"),
        _name("product_name"),
    )


def reorder_point_sentence() -> Column:
    return F.format_string(
        "Orders for %s are due from %s units down, and %s are in stock.",
        _name("product_name"),
        num_text("reorder_point"),
        num_text("current_stock"),
    )


def vendor_sentence(settings: Settings = DEFAULT_SETTINGS) -> Column:
    return F.format_string(
        "%s deliveries from %s in %s came late. To get from %s%% on time to the target of %s%%, it has %s points to make up: "
        "agree on steps with the vendor, or start buying elsewhere.",
        num_text("late_deliveries"),
        _name("vendor_name"),
        _name("country"),
        one_decimal_text("on_time_rate_pct"),
        one_decimal_text(F.lit(float(settings.on_time_target))),
        one_decimal_text(F.lit(float(settings.on_time_target)) - F.col("on_time_rate_pct")),
    )


def fill_sentence() -> Column:
    return F.format_string(
        "Customers waited for %s in %s orders and received %s%% of the units they wanted. "
        "Find out whether goods came late or the minimum stock is too low.",
        _name("product_name"),
        num_text("backorder_count"),
        one_decimal_text("fill_rate_pct"),
    )


def _tag(rule: Rule) -> list[Column]:
    return [F.lit(rule.priority).alias("priority"), F.lit(rule.label).alias("label")]


def _tier_rule(risk: DataFrame, tier: str, columns: list[str], sentence: Column) -> DataFrame:
    rule = TIER_RULES[tier]
    return risk.where(F.col("risk_level") == tier).select(*columns, *_tag(rule), sentence.alias("action"))


def emergency_reorder_actions(risk: DataFrame, ordered: bool = True) -> DataFrame:
    """Rule 1: stock at or below safety stock."""
    out = _tier_rule(
        risk,
        CRITICAL,
        ["product_id", "product_name", "current_stock", "days_of_supply", "safety_stock"],
        emergency_sentence(),
    )
    return out.orderBy(*risk_order()) if ordered else out


def stockout_reorder_actions(risk: DataFrame, ordered: bool = True) -> DataFrame:
    """Rule 2: two weeks of cover or less."""
    out = _tier_rule(
        risk, STOCKOUT_RISK, ["product_id", "product_name", "days_of_supply", "weekly_demand_avg"], stockout_sentence()
    )
    return out.orderBy(*risk_order()) if ordered else out


def plan_reorder_actions(risk: DataFrame, ordered: bool = True) -> DataFrame:
    """Rule 3: cover between the stockout and low-stock thresholds."""
    out = _tier_rule(risk, LOW_STOCK, ["product_id", "product_name", "days_of_supply"], plan_sentence())
    return out.orderBy(*risk_order()) if ordered else out


def reorder_point_actions(risk: DataFrame, ordered: bool = True) -> DataFrame:
    """Rule 4: stock at or below the reorder point."""
    out = _tier_rule(
        risk,
        REORDER_NOW,
        ["product_id", "product_name", "current_stock", "reorder_point", "days_of_supply"],
        reorder_point_sentence(),
    )
    return out.orderBy(*risk_order()) if ordered else out


def evaluate_vendor_actions(
    scorecard: DataFrame, settings: Settings = DEFAULT_SETTINGS, ordered: bool = True
) -> DataFrame:
    """Rule 5: vendors below the on-time target."""
    target = F.lit(float(settings.on_time_target))
    out = scorecard.where(F.col("on_time_rate_pct") < target).select(
        "vendor_id",
        "vendor_name",
        "country",
        "on_time_rate_pct",
        F.round(target - F.col("on_time_rate_pct"), 1).alias("gap_pct"),
        "late_deliveries",
        *_tag(EVALUATE_VENDOR),
        vendor_sentence(settings).alias("action"),
    )
    return out.orderBy(F.asc_nulls_first("on_time_rate_pct"), F.asc("vendor_id")) if ordered else out


def improve_fill_actions(fill: DataFrame, settings: Settings = DEFAULT_SETTINGS, ordered: bool = True) -> DataFrame:
    """Rule 6: products whose rounded fill rate is below the target."""
    out = fill.where(F.col("fill_rate_pct") < F.lit(float(settings.fill_target))).select(
        "product_id",
        "product_name",
        "fill_rate_pct",
        "backorder_count",
        *_tag(IMPROVE_FILL),
        fill_sentence().alias("action"),
    )
    return out.orderBy(F.asc_nulls_first("fill_rate_pct"), F.asc("product_id")) if ordered else out


def _rule_of_tier(column: str, attr: str) -> Column:
    expr = None
    for tier, rule in TIER_RULES.items():
        value = F.lit(getattr(rule, attr))
        expr = F.when(F.col(column) == tier, value) if expr is None else expr.when(F.col(column) == tier, value)
    return expr


def rule_hits(
    risk: DataFrame, scorecard: DataFrame, fill: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """All rule hits, unnumbered: one scan per source, unioned by name."""
    tier = F.col("risk_level")
    stock_sentence = (
        F.when(tier == CRITICAL, emergency_sentence())
        .when(tier == STOCKOUT_RISK, stockout_sentence())
        .when(tier == LOW_STOCK, plan_sentence())
        .otherwise(reorder_point_sentence())
    )
    stock = risk.where(tier.isin(*TIER_RULES)).select(
        _rule_of_tier("risk_level", "rank").cast("int").alias("rule_rank"),
        _rule_of_tier("risk_level", "label").alias("label"),
        F.col("product_id").alias("entity_id"),
        F.col("product_name").alias("entity_name"),
        F.col("days_of_supply").alias("metric"),
        F.lit(None).cast("long").alias("late_deliveries"),
        _rule_of_tier("risk_level", "priority").alias("priority"),
        stock_sentence.alias("action"),
    )
    vendors = scorecard.where(F.col("on_time_rate_pct") < F.lit(float(settings.on_time_target))).select(
        F.lit(EVALUATE_VENDOR.rank).alias("rule_rank"),
        F.lit(EVALUATE_VENDOR.label).alias("label"),
        F.col("vendor_id").alias("entity_id"),
        F.col("vendor_name").alias("entity_name"),
        F.col("on_time_rate_pct").alias("metric"),
        F.col("late_deliveries").cast("long").alias("late_deliveries"),
        F.lit(EVALUATE_VENDOR.priority).alias("priority"),
        vendor_sentence(settings).alias("action"),
    )
    fills = fill.where(F.col("fill_rate_pct") < F.lit(float(settings.fill_target))).select(
        F.lit(IMPROVE_FILL.rank).alias("rule_rank"),
        F.lit(IMPROVE_FILL.label).alias("label"),
        F.col("product_id").alias("entity_id"),
        F.col("product_name").alias("entity_name"),
        F.col("fill_rate_pct").alias("metric"),
        F.lit(None).cast("long").alias("late_deliveries"),
        F.lit(IMPROVE_FILL.priority).alias("priority"),
        fill_sentence().alias("action"),
    )
    return stock.unionByName(vendors).unionByName(fills)


def action_order() -> list[Column]:
    """By rule, then metric (nulls first), then entity id; the sentence settles repeated entities."""
    return [F.asc("rule_rank"), F.asc_nulls_first("metric"), F.asc_nulls_first("entity_id"), F.asc("action")]


def action_items(
    risk: DataFrame, scorecard: DataFrame, fill: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The numbered action list: by rule, then metric (nulls first), then entity id."""
    numbered = number_rows(rule_hits(risk, scorecard, fill, settings), action_order(), "action_no")
    return numbered.select(*ACTION_COLUMNS)


def _sql_num(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'n/a')"


def _sql_dec(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL THEN 'n/a' ELSE printf('%.1f', round({expr}, 1) + 0.0) END"


def _sql_name(col: str) -> str:
    return f"coalesce({col}, 'n/a')"


EMERGENCY_SENTENCE_SQL = (
    f"'Buy ' || {_sql_name('product_name')} || ' today: ' || {_sql_num('current_stock')} || ' units are left (' "
    f"|| {_sql_dec('days_of_supply')} || ' days of supply), and ' || {_sql_num('safety_stock')} || ' is the least to keep in stock.'"
)
STOCKOUT_SENTENCE_SQL = (
    f"'With ' || {_sql_num('weekly_demand_avg')} || ' units sold a week, the stock of ' || {_sql_name('product_name')} "
    f"|| ' lasts ' || {_sql_dec('days_of_supply')} || ' days. Order now, or shelves are empty in two weeks at most.'"
)
PLAN_SENTENCE_SQL = (
    f"'There are ' || {_sql_dec('days_of_supply')} || ' days of stock to plan with for ' || {_sql_name('product_name')} "
    f"|| ': compare the lead times of its vendors and order in the next 5 days.'"
)
REORDER_POINT_SENTENCE_SQL = (
    f"'Orders for ' || {_sql_name('product_name')} || ' are due from ' || {_sql_num('reorder_point')} "
    f"|| ' units down, and ' || {_sql_num('current_stock')} || ' are in stock.'"
)
VENDOR_SENTENCE_SQL = (
    f"{_sql_num('late_deliveries')} || ' deliveries from ' || {_sql_name('vendor_name')} || ' in ' || {_sql_name('country')} "
    f"|| ' came late. To get from ' || {_sql_dec('on_time_rate_pct')} || '% on time to the target of 85.0%, it has ' "
    f"|| {_sql_dec('85.0 - on_time_rate_pct')} || ' points to make up: agree on steps with the vendor, or start buying elsewhere.'"
)
FILL_SENTENCE_SQL = (
    f"'Customers waited for ' || {_sql_name('product_name')} || ' in ' || {_sql_num('backorder_count')} "
    f"|| ' orders and received ' || {_sql_dec('fill_rate_pct')} || '% of the units they wanted. "
    f"Find out whether goods came late or the minimum stock is too low.'"
)


def _rule_sql(source_sql: str, where: str, columns: str, rule: Rule, sentence: str, order: str) -> str:
    return (
        f"SELECT {columns}, '{rule.priority}' AS priority, '{rule.label}' AS label, {sentence} AS action "
        f"FROM ({source_sql}) src WHERE {where} ORDER BY {order}"
    )


def _risk_sql() -> str:
    from supplylens.operators.inventory import INVENTORY_RISK_SQL

    return INVENTORY_RISK_SQL


def _scorecard_sql() -> str:
    from supplylens.operators.vendors import VENDOR_SCORECARD_SQL

    return VENDOR_SCORECARD_SQL


def _fill_sql() -> str:
    from supplylens.operators.fulfillment import FULFILLMENT_RATE_SQL

    return FULFILLMENT_RATE_SQL


_RISK_ORDER_SQL = "days_of_supply ASC NULLS FIRST, product_id"

EMERGENCY_REORDER_SQL = _rule_sql(
    _risk_sql(), "risk_level = 'CRITICAL'",
    "product_id, product_name, current_stock, days_of_supply, safety_stock",
    EMERGENCY_REORDER, EMERGENCY_SENTENCE_SQL, _RISK_ORDER_SQL,
)
STOCKOUT_REORDER_SQL = _rule_sql(
    _risk_sql(), "risk_level = 'STOCKOUT RISK'", "product_id, product_name, days_of_supply, weekly_demand_avg",
    STOCKOUT_REORDER, STOCKOUT_SENTENCE_SQL, _RISK_ORDER_SQL,
)
PLAN_REORDER_SQL = _rule_sql(
    _risk_sql(), "risk_level = 'LOW STOCK'", "product_id, product_name, days_of_supply",
    PLAN_REORDER, PLAN_SENTENCE_SQL, _RISK_ORDER_SQL,
)
REORDER_POINT_SQL = _rule_sql(
    _risk_sql(), "risk_level = 'REORDER NOW'",
    "product_id, product_name, current_stock, reorder_point, days_of_supply",
    REORDER_POINT, REORDER_POINT_SENTENCE_SQL, _RISK_ORDER_SQL,
)
EVALUATE_VENDOR_SQL = _rule_sql(
    _scorecard_sql(), "on_time_rate_pct < 85",
    "vendor_id, vendor_name, country, on_time_rate_pct, round(85.0 - on_time_rate_pct, 1) AS gap_pct, late_deliveries",
    EVALUATE_VENDOR, VENDOR_SENTENCE_SQL, "on_time_rate_pct, vendor_id",
)
IMPROVE_FILL_SQL = _rule_sql(
    _fill_sql(), "fill_rate_pct < 90", "product_id, product_name, fill_rate_pct, backorder_count",
    IMPROVE_FILL, FILL_SENTENCE_SQL, "fill_rate_pct, product_id",
)


def _case_sql(attr: str) -> str:
    whens = " ".join(f"WHEN '{tier}' THEN '{getattr(rule, attr)}'" for tier, rule in TIER_RULES.items())
    return f"CASE risk_level {whens} END"


RULE_HITS_SQL = f"""
SELECT CASE risk_level WHEN 'CRITICAL' THEN 1 WHEN 'STOCKOUT RISK' THEN 2 WHEN 'LOW STOCK' THEN 3 ELSE 4 END
         AS rule_rank,
       {_case_sql('label')} AS label, product_id AS entity_id, product_name AS entity_name,
       days_of_supply AS metric, CAST(NULL AS BIGINT) AS late_deliveries, {_case_sql('priority')} AS priority,
       CASE risk_level WHEN 'CRITICAL' THEN {EMERGENCY_SENTENCE_SQL}
                       WHEN 'STOCKOUT RISK' THEN {STOCKOUT_SENTENCE_SQL}
                       WHEN 'LOW STOCK' THEN {PLAN_SENTENCE_SQL}
                       ELSE {REORDER_POINT_SENTENCE_SQL} END AS action
FROM ({_risk_sql()}) r WHERE risk_level IN ('CRITICAL', 'STOCKOUT RISK', 'LOW STOCK', 'REORDER NOW')
UNION ALL
SELECT 5, '{EVALUATE_VENDOR.label}', vendor_id, vendor_name, on_time_rate_pct, late_deliveries,
       '{EVALUATE_VENDOR.priority}', {VENDOR_SENTENCE_SQL}
FROM ({_scorecard_sql()}) s WHERE on_time_rate_pct < 85
UNION ALL
SELECT 6, '{IMPROVE_FILL.label}', product_id, product_name, fill_rate_pct, CAST(NULL AS BIGINT),
       '{IMPROVE_FILL.priority}', {FILL_SENTENCE_SQL}
FROM ({_fill_sql()}) f WHERE fill_rate_pct < 90
"""

ACTION_ITEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY rule_rank, metric ASC NULLS FIRST, entity_id, action) AS action_no,
       rule_rank, label, entity_id, entity_name, metric, late_deliveries, priority, action
FROM ({RULE_HITS_SQL}) h
ORDER BY action_no
"""

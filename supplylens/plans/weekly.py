"""The weekly run: four analyses computed once, then the report and dashboard data.

``Analyses`` holds the four base analyses, persisted so that the action list,
summary, panels and report all read them without recomputing the joins and
aggregates. Writers replace the previous version of each output with Spark's
overwrite mode.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.operators.actions import action_items
from supplylens.operators.dashboard import (
    executive_summary,
    fill_panel,
    inventory_panel,
    risk_distribution,
    vendor_panel,
)
from supplylens.operators.fulfillment import fulfillment_rate
from supplylens.operators.inventory import inventory_risk
from supplylens.operators.ordering import number_in_file_order
from supplylens.operators.purchasing import late_orders, top_late_orders
from supplylens.operators.report import report_lines
from supplylens.operators.vendors import vendor_scorecard
from supplylens.session import ensure_checkpoint_dir
from supplylens.settings import DEFAULT_SETTINGS, Settings
from supplylens.sources.tables import SupplyTables, load_tables, tables_from_catalog


@dataclass
class Analyses:
    """The four base analyses and everything derived from them, built lazily once.

    ``persist`` keeps each base analysis in executor memory and disk until
    ``release``; ``checkpoint`` writes it once to the shared checkpoint folder,
    which suits a caller that returns lazy DataFrames and cannot release them.
    """

    tables: SupplyTables
    settings: Settings = DEFAULT_SETTINGS
    persist: bool = True
    checkpoint: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self.checkpoint:
            ensure_checkpoint_dir(df.sparkSession)
            df = df.checkpoint(eager=True)
        elif self.persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cache[name] = df
        return df

    @property
    def risk(self) -> DataFrame:
        if "risk" not in self._cache:
            t = self.tables
            self._keep("risk", inventory_risk(t.products, t.inventory, self.settings, ordered=False))
        return self._cache["risk"]

    @property
    def scorecard(self) -> DataFrame:
        if "scorecard" not in self._cache:
            t = self.tables
            self._keep("scorecard", vendor_scorecard(t.vendor_profiles, t.purchase_orders, self.settings, ordered=False))
        return self._cache["scorecard"]

    @property
    def late(self) -> DataFrame:
        if "late" not in self._cache:
            t = self.tables
            self._keep(
                "late", late_orders(t.purchase_orders, t.products, t.vendor_profiles, self.settings, ordered=False)
            )
        return self._cache["late"]

    @property
    def top_late(self) -> DataFrame:
        """The few late orders that the report prints; only they are kept."""
        if "top_late" not in self._cache:
            t = self.tables
            late = late_orders(t.purchase_orders, t.products, t.vendor_profiles, self.settings, ordered=False)
            self._keep("top_late", top_late_orders(late, self.settings.top_late))
        return self._cache["top_late"]

    @property
    def fill(self) -> DataFrame:
        if "fill" not in self._cache:
            t = self.tables
            self._keep("fill", fulfillment_rate(t.customer_orders, t.products, ordered=False))
        return self._cache["fill"]

    @property
    def actions(self) -> DataFrame:
        if "actions" not in self._cache:
            self._cache["actions"] = action_items(self.risk, self.scorecard, self.fill, self.settings)
        return self._cache["actions"]

    @property
    def summary(self) -> DataFrame:
        if "summary" not in self._cache:
            self._cache["summary"] = executive_summary(self.risk, self.scorecard, self.fill, self.settings)
        return self._cache["summary"]

    def report(self, ordered: bool = True) -> DataFrame:
        return report_lines(
            self.risk, self.scorecard, self.top_late, self.fill, self.actions, self.summary, self.settings, ordered
        )

    def panels(self) -> dict[str, DataFrame]:
        return {
            "inventory_panel": inventory_panel(self.risk, self.settings),
            "vendor_panel": vendor_panel(self.scorecard, self.settings),
            "fill_panel": fill_panel(self.fill, self.settings),
            "risk_distribution": risk_distribution(self.risk),
        }

    def release(self) -> None:
        if self.persist and not self.checkpoint:
            for df in self._cache.values():
                df.unpersist()
        self._cache.clear()


def write_report(lines: DataFrame, folder: str) -> None:
    """Write the report text, one line per row in line order, replacing the last report.

    The global sort range-partitions the lines, so part files in name order
    hold the report in order.
    """
    lines.orderBy("line_no").select("text").write.mode("overwrite").text(folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report folder back as (line_no, text) in file-name, then line order.

    Line numbers come from per-block counts (``number_in_file_order``), so
    reading back needs no sort of the lines.
    """
    raw = spark.read.text(folder).select(F.col("value").alias("text"))
    return number_in_file_order(raw, "line_no").select("line_no", "text")


def report_roundtrip(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write the report to ``folder`` (replacing it) and read it back in order."""
    write_report(lines, folder)
    return read_report(spark, folder).orderBy("line_no")


def write_all(outputs: dict[str, DataFrame], write: Callable[[DataFrame, str], None], parallel: int = 4) -> None:
    """Run independent writes as concurrent Spark jobs.

    Each write is its own job; submitting them from a few driver threads lets
    the scheduler overlap them instead of leaving executors idle between
    small jobs. Errors are raised after all writes have finished.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(write, df, target) for target, df in outputs.items()]
    for future in futures:
        future.result()


def _overwrite_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_panels(analyses: Analyses, folder: str) -> DataFrame:
    """Write the four dashboard panels as Parquet datasets and report their row counts.

    Each panel replaces its previous version; an empty panel is still written
    with its schema. Row counts are read back from what was written.
    """
    spark = analyses.tables.products.sparkSession
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in analyses.panels()}
    write_all({paths[name]: df for name, df in analyses.panels().items()}, _overwrite_parquet)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("panel"), "row_count")
        for name, path in paths.items()
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def run_weekly_report(
    spark: SparkSession,
    tables: str | SupplyTables,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    fmt: str = "parquet",
) -> DataFrame:
    """The whole weekly run; returns the headline figures as written.

    ``tables`` is a folder of tables or, for catalog tables, what ``tables_from_catalog``
    returns. Validates the five tables, computes the four analyses once,
    writes the report text, the four panels, the action list and the summary
    under ``output_dir`` (each replacing its previous version), and returns the
    summary read back from its dataset.
    """
    loaded = load_tables(spark, tables, fmt) if isinstance(tables, str) else tables
    analyses = Analyses(loaded, settings)
    out = output_dir.rstrip("/")
    try:
        outputs = {f"{out}/panels/{name}": df for name, df in analyses.panels().items()}
        outputs[f"{out}/action_items"] = analyses.actions
        outputs[f"{out}/executive_summary"] = analyses.summary
        report = analyses.report(ordered=False)
        write_all(outputs, _overwrite_parquet)
        write_report(report, f"{out}/report")
    finally:
        analyses.release()
    return spark.read.parquet(f"{out}/executive_summary")


def run_catalog_report(
    spark: SparkSession, database: str | None, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The weekly run over the catalog tables of `database`, with the caller's report date and thresholds.

    Writes what `run_weekly_report` writes and returns its headline figures in one row, together with the report date
    and the numbers of products below the fill target and of late or open orders.
    """
    tables = tables_from_catalog(spark, database)
    summary = run_weekly_report(spark, tables, output_dir, settings)
    fill = spark.read.parquet(f"{output_dir.rstrip('/')}/panels/fill_panel")
    late = late_orders(tables.purchase_orders, tables.products, tables.vendor_profiles, settings, ordered=False)
    return summary.select(
        F.lit(settings.report_date).alias("report_date"),
        "critical_count",
        "low_count",
        "vendor_flags",
        "avg_fill_rate_pct",
        fill.agg(F.count_if(F.col("fill_rate_pct") < F.col("target"))).scalar().alias("low_fill_count"),
        late.agg(F.count(F.lit(1))).scalar().alias("late_order_count"),
        "action_count",
    )


def _duckdb_sql() -> tuple[str, str]:
    from supplylens.operators import dashboard as dash

    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS panel, count(*) AS row_count FROM ({sql}) p"
        for name, sql in (
            ("inventory_panel", dash.INVENTORY_PANEL_SQL),
            ("vendor_panel", dash.VENDOR_PANEL_SQL),
            ("fill_panel", dash.FILL_PANEL_SQL),
            ("risk_distribution", dash.RISK_DISTRIBUTION_SQL),
        )
    )
    return dash.EXECUTIVE_SUMMARY_SQL, counts


# The weekly run returns the headline figures; the panel refresh returns one count per panel.
WEEKLY_RUN_SQL, PANEL_COUNTS_SQL = _duckdb_sql()

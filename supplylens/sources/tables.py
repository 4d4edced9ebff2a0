"""Loading the five supply tables with declared schemas.

``load_tables`` reads each table lazily: only the file footers are read to
check the columns, and every later select is pruned down to the Parquet scan.
Rows are never dropped, repaired or deduplicated here; cleaning is a separate,
explicit step (see ``supplylens.operators.quality``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens.sources.schemas import TABLE_COLUMNS, TABLE_NAMES


class MissingColumnError(ValueError):
    """A required column is absent from a source table."""


class SupplyTables:
    """The five input tables of the weekly run.

    Each table is given either as a DataFrame or as a function that loads
    it; a loader runs on first use only, so an analysis reads the footers of
    just the tables it uses.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        missing = set(TABLE_NAMES) - set(tables)
        if missing:
            raise TypeError(f"missing tables: {sorted(missing)}")
        self._sources = dict(tables)
        self._loaded: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._loaded:
            source = self._sources[name]
            self._loaded[name] = source if isinstance(source, DataFrame) else source()
        return self._loaded[name]

    products = property(lambda self: self._get("products"))
    vendor_profiles = property(lambda self: self._get("vendor_profiles"))
    inventory = property(lambda self: self._get("inventory"))
    purchase_orders = property(lambda self: self._get("purchase_orders"))
    customer_orders = property(lambda self: self._get("customer_orders"))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in TABLE_NAMES}


def _nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def conform(df: DataFrame, table: str, nan_to_null: bool = True) -> DataFrame:
    """Check a table's columns and cast them to the declared types.

    Raises ``MissingColumnError`` naming the table and column when a required
    column is missing. Optional columns that are missing become typed nulls,
    extra columns are dropped, and NaN in double columns becomes null unless
    ``nan_to_null`` is false.
    """
    present = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for name, dtype, required in TABLE_COLUMNS[table]:
        source = present.get(name.lower())
        if source is None:
            if required:
                raise MissingColumnError(f"table {table} has no column {name}")
            col = F.lit(None).cast(dtype)
        else:
            col = F.col(f"`{source}`").cast(dtype)
            if nan_to_null and isinstance(dtype, T.DoubleType):
                col = _nan_to_null(col)
        cols.append(col.alias(name))
    return df.select(*cols)


def read_source(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``{location}/{table}.{fmt}`` or a folder of that name."""
    path = f"{location.rstrip('/')}/{table}.{fmt}"
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return reader.load(path)


def load_table(
    spark: SparkSession, location: str, table: str, fmt: str = "parquet", nan_to_null: bool = True
) -> DataFrame:
    """Read and conform one table."""
    return conform(read_source(spark, location, table, fmt), table, nan_to_null)


def load_tables(
    spark: SparkSession, location: str, fmt: str = "parquet", nan_to_null: bool = True
) -> SupplyTables:
    """Conform all five tables found under ``location``; each is read when first used."""

    def loader(table: str) -> Callable[[], DataFrame]:
        return lambda: load_table(spark, location, table, fmt, nan_to_null)

    return SupplyTables(**{t: loader(t) for t in TABLE_NAMES})


def tables_from_catalog(spark: SparkSession, database: str | None = None) -> SupplyTables:
    """Conform five tables that already live in the session catalog."""
    prefix = f"{database}." if database else ""
    return SupplyTables(**{t: conform(spark.table(prefix + t), t) for t in TABLE_NAMES})


def register_views(tables: SupplyTables) -> None:
    """Expose the five tables as temporary SQL views under their own names."""
    for name, df in tables.as_dict().items():
        df.createOrReplaceTempView(name)


def table_profile(tables: SupplyTables) -> DataFrame:
    """Row count, null keys and repeated keys per table.

    repeated_key_count = rows - distinct non-null keys - null keys, so it is 0
    exactly when the non-null keys are unique. Each table is one aggregate
    (distinct counting is a two-phase aggregation keyed by the id), and the
    five one-row results are unioned.
    """
    parts = []
    for name, df in tables.as_dict().items():
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_key_count"),
                F.count_distinct(F.col(key)).alias("_distinct"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "null_key_count",
                (F.col("row_count") - F.col("_distinct") - F.col("null_key_count")).alias("repeated_key_count"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_PROFILE_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE product_id IS NULL) AS null_key_count,
       count(*) - count(DISTINCT product_id) - count(*) FILTER (WHERE product_id IS NULL) AS repeated_key_count
FROM products
UNION ALL
SELECT 'vendor_profiles', count(*), count(*) FILTER (WHERE vendor_id IS NULL),
       count(*) - count(DISTINCT vendor_id) - count(*) FILTER (WHERE vendor_id IS NULL)
FROM vendor_profiles
UNION ALL
SELECT 'inventory', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) - count(DISTINCT product_id) - count(*) FILTER (WHERE product_id IS NULL)
FROM inventory
UNION ALL
SELECT 'purchase_orders', count(*), count(*) FILTER (WHERE po_id IS NULL),
       count(*) - count(DISTINCT po_id) - count(*) FILTER (WHERE po_id IS NULL)
FROM purchase_orders
UNION ALL
SELECT 'customer_orders', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) - count(DISTINCT order_id) - count(*) FILTER (WHERE order_id IS NULL)
FROM customer_orders
"""

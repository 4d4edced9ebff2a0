"""Build small supply tables in memory for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from supplylens.sources.schemas import TABLE_COLUMNS, schema_of
from supplylens.sources.tables import SupplyTables, conform


def frame(spark: SparkSession, table: str, rows: list[dict]):
    names = [c for c, _, _ in TABLE_COLUMNS[table]]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return conform(spark.createDataFrame(data, schema_of(table)), table)


def tables(spark: SparkSession, **rows: list[dict]) -> SupplyTables:
    return SupplyTables(**{t: frame(spark, t, rows.get(t, [])) for t in TABLE_COLUMNS})


def write_tables(t: SupplyTables, folder: str) -> str:
    for name, df in t.as_dict().items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder

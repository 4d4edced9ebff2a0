"""Joins of many rows with one row per key, where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def join_spread(rows: DataFrame, per_key: DataFrame, keys: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``per_key``, which has one row for each combination of ``keys``, to ``rows``.

    Rows of one key are dealt to ``SALTS`` groups by the hash of ``spread_by``, and the key's row is repeated for
    each, so the largest vendor's orders are joined in many tasks. Spark splits a large key by itself only where no
    aggregation feeds the join.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated, [*keys, "_salt"], how).drop("_salt")

"""Shards of near equal bytes by a k-d tree over document metadata, in Spark's own expressions.

All documents start in one node. Each level splits every node at its weighted median along its widest dimension, among
language, source and length, so a shard holds documents that are alike. The width is what a node has left of the whole
table's range: of the number of languages or sources, or of the logarithm of the length. A dimension has at most 1,024
codes, and documents with the median's own code are divided by a hash, so a source with a third of all bytes is split as
evenly as any other. Only histograms are moved to find a median: at most 1,024 rows for each node and dimension. The
cuts, one row for each node, go to every executor; rows meet them there and are never gathered by node.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.exchange import shard_count
from supplylens.session import ensure_checkpoint_dir

CODES = 1024
_TIES = 4096
_LENGTH = 2  # the place of the length among the codes


def _codes(size: Column) -> Column:
    """Language, source and length, each as a code from 0 to 1,023."""
    names = [F.pmod(F.xxhash64(F.lower(F.trim(c))), F.lit(CODES)) for c in ("lang", "source")]
    return F.array(*(c.cast("int") for c in names), F.least(F.lit(CODES - 1), F.floor(32 * F.log2(size))).cast("int"))


def levels_for(docs: DataFrame, target_bytes: int) -> int:
    """How often all nodes must be split until they hold about `target_bytes` or less."""
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    return max(0, math.ceil(math.log2(max(1, total / target_bytes))))


def shard_documents(docs: DataFrame, levels: int) -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard` and `slot` of every row, in 2 ** `levels` shards.

    `size` is the UTF-8 length of the text plus one (one for a null text) and `text_crc32` its unsigned checksum.
    `slot` numbers the rows of a shard from 0 without gaps. Null ids, languages and sources are values like others;
    repeated rows are placed one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = (
        docs.withColumn("size", size)
        .select(
            "doc_id",
            "size",
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            _codes(F.col("size")).alias("codes"),
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("tie", F.pmod(F.xxhash64("row"), F.lit(_TIES)).cast("int"))
        .withColumn("shard", F.lit(0))
        .checkpoint()
    )
    ranges = [r["range"] for r in _by_code(rows).groupBy("dim").agg(_range().alias("range")).orderBy("dim").collect()]
    for _ in range(levels if ranges else 0):
        cuts = _cuts(rows, ranges).checkpoint()
        right = F.struct(F.col("codes")[F.col("dim")], F.col("tie")) > F.struct("code", "last_tie")
        rows = rows.join(F.broadcast(cuts), "shard").withColumn("shard", 2 * F.col("shard") + right.cast("int")).drop(*cuts.columns[1:])
    return _with_slots(rows).select("doc_id", "size", "text_crc32", "shard", "slot")


def _by_code(rows: DataFrame) -> DataFrame:
    codes = rows.select("shard", "size", F.posexplode("codes").alias("dim", "code"))
    return codes.groupBy("shard", "dim", "code").agg(F.sum("size").alias("bytes"))


def _range(over: Callable[[Column], Column] = lambda figure: figure) -> Column:
    """How far codes of a length are apart, or how many further codes of a name there are."""
    lengths = over(F.max("code")) - over(F.min("code"))
    return F.when(over(F.max("dim")) == _LENGTH, lengths).otherwise(over(F.count("code")) - 1)


def _cuts(rows: DataFrame, ranges: list[int]) -> DataFrame:
    """For each shard the dimension to split, the code at its weighted median, and the last tie left of the cut."""
    whole = Window.partitionBy("shard", "dim")
    medians = (
        _by_code(rows)
        .withColumn("sum", F.sum("bytes").over(whole.orderBy("code")))
        .withColumn("half", F.sum("bytes").over(whole) / 2)
        .withColumn("width", _range(lambda figure: figure.over(whole)) / F.array(*(F.lit(max(1, r)) for r in ranges))[F.col("dim")])
        .where("sum >= half and sum - bytes < half")
        .withColumn("before", F.col("sum") - F.col("bytes"))
        .groupBy("shard")
        .agg(F.max_by(F.struct("dim", "code", "before", "half"), F.struct("width", -F.col("dim"))).alias("cut"))
        .select("shard", "cut.*")
    )
    at_median = rows.join(F.broadcast(medians), "shard").where(F.col("codes")[F.col("dim")] == F.col("code"))
    by_tie = at_median.groupBy("shard", "dim", "code", "before", "half", "tie").agg(F.sum("size").alias("bytes"))
    up_to = F.col("before") + F.sum("bytes").over(Window.partitionBy("shard").orderBy("tie"))
    nearest = F.min_by("tie", F.struct(F.abs(F.col("up_to") - F.col("half")), "tie"))
    return by_tie.withColumn("up_to", up_to).groupBy("shard", "dim", "code").agg(nearest.alias("last_tie"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Numbers the rows of each shard: sections of it are numbered on their own and follow one another."""
    rows = rows.withColumn("section", F.pmod(F.xxhash64("tie", "row"), F.lit(4 * shard_count(rows.sparkSession))))
    sizes = rows.groupBy("shard", "section").agg(F.count("*").alias("n"))
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("section")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "section").orderBy("doc_id", "row")) - 1
    starts = sizes.select("shard", "section", first.alias("first"))
    return rows.withColumn("place", place).join(starts, ["shard", "section"]).withColumn("slot", F.col("first") + F.col("place"))

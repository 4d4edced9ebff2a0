"""Allow and block lists for web captures as they stood at fetch time, in Spark's own expressions.

List entries carry the day on which they were added or withdrawn. The entries of one host turn into validity
intervals: each holds until the host's next entry. An as-of join gives every capture the entry that was valid on its
day for its host or, failing that, for the nearest parent domain with a valid one.

Captures are first reduced to hosts and days. A host that a third of all captures come from has no more rows in the
join than the days it was fetched on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without a final dot; null where there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def _domains(host: Column) -> Column:
    """The host and its parent domains, nearest first, down to two labels."""
    labels = F.split(host, r"\.")
    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1))
    return F.transform(steps, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """`domain`, `verdict`, `valid_from` and `valid_to` (exclusive, null while it lasts) of each dated entry.

    `entries` has `domain`, `listed_on` and `verdict`: 'block', 'allow', or 'withdrawn', which ends what was valid
    before. Entries without a domain, day or verdict are ignored. Of several on one day 'block' wins over 'allow',
    and 'allow' over 'withdrawn'.
    """
    rank = F.array_position(F.array(*map(F.lit, ("withdrawn", "allow", "block"))), F.col("verdict"))
    daily = (
        entries.select(F.lower(F.trim("domain")).alias("domain"), F.col("listed_on").cast("date").alias("valid_from"), "verdict")
        .where("domain is not null and valid_from is not null and verdict in ('block', 'allow', 'withdrawn')")
        .groupBy("domain", "valid_from")
        .agg(F.max_by("verdict", rank).alias("verdict"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return daily.withColumn("valid_to", following).where("verdict <> 'withdrawn'")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """All columns of `captures`, with `host`, `listed_domain`, `verdict`, `listed_on` and `kept`.

    A capture is dropped (`kept` is false) only where the valid entry says 'block'. Captures without a host or a
    `fetched_on` day match no entry and are kept. Needs `url` and `fetched_on`; columns of the input with the name of a
    new one are replaced.
    """
    added = ["host", "listed_domain", "verdict", "listed_on", "kept"]
    own = [c for c in captures.columns if c not in added]
    hosted = captures.select(*own, host_of(F.col("url")).alias("host"), F.col("fetched_on").cast("date").alias("_day"))
    days = hosted.select("host", "_day").where("host is not null and _day is not null").distinct()
    asked = days.select("host", "_day", F.posexplode(_domains(F.col("host"))).alias("parents", "domain"))
    valid = (F.col("valid_from") <= F.col("_day")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    found = (
        asked.join(validity_intervals(entries), "domain")
        .where(valid)
        .groupBy("host", "_day")
        .agg(F.min_by(F.struct("domain", "verdict", "valid_from"), "parents").alias("entry"))
    )
    joined = hosted.join(found, ["host", "_day"], "left")
    return joined.select(
        *own,
        "host",
        F.col("entry.domain").alias("listed_domain"),
        F.col("entry.verdict").alias("verdict"),
        F.col("entry.valid_from").alias("listed_on"),
        F.coalesce(F.col("entry.verdict") != "block", F.lit(True)).alias("kept"),
    )

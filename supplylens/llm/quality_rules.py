"""Rule-based quality figures and a hashed n-gram likelihood ratio, in Spark's own expressions.

Whole words, the pairs that neighbouring words make, and the last three characters of each word are hashed into buckets.
Endings are few even in an open vocabulary, so they tell something of words that no trusted document has. Two multinomials
over the buckets, one of trusted documents and one of the whole corpus, give each bucket a log ratio. A document's score is
the mean ratio over all its buckets: about 0 for text that is made like the trusted documents, and below 0 for text whose
words the trusted documents lack. The lowest score to keep comes from trusted documents held out from the multinomials.
The same document always gets the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"


def rule_figures(text: Column, hashes: Column) -> dict[str, Column]:
    """Counts that the fixed rules use; a null text has none of anything."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    counts = {
        "n_words": F.size(hashes),
        "word_chars": F.length(F.translate(text, _SPACE, "")),
        "n_symbols": F.size(F.split(text, _SYMBOL)) - 1,
        "n_dup_lines": F.when(F.contains(text, F.lit("\n")), F.size(lines) - F.size(F.array_distinct(lines))),
    }
    return {name: F.coalesce(count, F.lit(0)).cast("long") for name, count in counts.items()}


def _triples(hashes: Column, pairs: Column) -> Column:
    """The hash of every three-word window."""
    n = F.greatest(F.size(pairs) - 1, F.lit(0))
    return F.zip_with(F.slice(pairs, 1, n), F.slice(hashes, 3, n), lambda ab, c: F.xxhash64(ab, c))


def _repeat_starts(triples: Column) -> Column:
    """Hash and start of every window in order of the hash, or null where no hash comes twice."""
    windows = F.zip_with(triples, F.sequence(F.lit(1), F.size(triples)), lambda h, at: F.struct(h.alias("h"), at.alias("at")))
    return F.when(F.size(F.array_distinct(triples)) < F.size(triples), F.sort_array(windows))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash another window of the text has too."""
    n = F.size(windows)
    none = F.array(F.lit(None).cast("struct<h:bigint,at:int>"))
    before = F.concat(none, F.slice(windows, 1, n - 1))
    after = F.concat(F.slice(windows, 2, n - 1), none)
    like_before = F.zip_with(windows, before, lambda w, o: F.when(w["h"].eqNullSafe(o["h"]), w["at"]))
    like_after = F.zip_with(windows, after, lambda w, o: F.when(w["h"].eqNullSafe(o["h"]), w["at"]))
    at = F.sort_array(F.filter(F.zip_with(like_before, like_after, lambda a, b: F.coalesce(a, b)), lambda x: x.isNotNull()))
    new = F.aggregate(
        at,
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda s, x: F.struct((s["words"] + F.least(F.lit(3), x - s["last"])).alias("words"), x.alias("last")),
        lambda s: s["words"],
    )
    return F.coalesce(new, F.lit(0)).cast("long")


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACES), "")


def _pairs(hashes: str) -> Column:
    n = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))


def _with_hashes(docs: DataFrame) -> DataFrame:
    """Adds the hash of each word, of each pair of neighbours and of each word's ending."""
    both = F.transform(_words("text"), lambda w: F.struct(F.xxhash64(w).alias("word"), _ending(w).alias("ending")))
    read = docs.withColumn("_both", both)
    read = read.withColumns({"_hashes": F.col("_both.word"), "_endings": F.col("_both.ending")}).drop("_both")
    return read.withColumn("_pairs", _pairs("_hashes"))


def _ending(word: Column) -> Column:
    return F.xxhash64(F.substring(word, -3, 3), F.lit("ending"))


def _bucket(hash_: Column, buckets: int) -> Column:
    return F.pmod(hash_, F.lit(buckets)).cast("int")


def _all_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """One row with the `bucket` of every word, pair and ending of `docs`, next to their other columns.

    These are the hashes of `_with_hashes`, taken word by word, where Spark compiles them.
    """
    words = docs.withColumn("_words", _words("text"))
    following = F.slice("_words", 2, F.greatest(F.size("_words") - 1, F.lit(0)))
    words = words.withColumn("_both", F.explode(F.arrays_zip(F.col("_words").alias("word"), following.alias("next")))).drop("text", "_words")
    words = words.withColumns({"_word": F.xxhash64("_both.word"), "_next": F.xxhash64("_both.next")})
    pair = F.when(F.col("_both.next").isNotNull(), F.xxhash64("_word", "_next"))
    hashes = words.withColumn("_hash", F.explode(F.array("_word", pair, _ending(F.col("_both.word"))))).where("_hash is not null")
    return hashes.withColumn("bucket", _bucket(F.col("_hash"), buckets)).drop("_both", "_word", "_next", "_hash")


def _with_score(read: DataFrame, ratios: Column, buckets: int) -> DataFrame:
    """Adds `score`, and `_row`, which the result has to use.

    `_row` depends on the order of rows, so Spark keeps the hashes as a step of their own and puts `ratios` straight into
    the sum, as it is used only once. Otherwise each row would get a copy of all ratios.
    """
    read = read.withColumns({"_all": F.concat("_hashes", "_pairs", "_endings"), "_row": F.monotonically_increasing_id()})
    total = F.aggregate("_all", F.lit(0.0), lambda sum_, h: sum_ + F.col("_ratios")[_bucket(h, buckets)])
    score = F.when(F.size("_all") > 0, total / F.size("_all"))
    return read.withColumn("_ratios", ratios).withColumn("score", score).drop("_ratios", "_all")


def _held_out() -> Column:
    """A quarter of all documents, which never teach."""
    return F.pmod(F.hash("doc_id"), F.lit(4)) == 0


def bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int, most_trusted: int, doubt: float = 5.0) -> DataFrame:
    """One row with `ratios`: for each bucket the log of its share in trusted text over its share in all `docs`.

    `trusted` holds ids of documents. At most `most_trusted` of those not held out, with the smallest hash of the id, teach
    the trusted side, so their list is small enough for every executor. All documents count for the other side.
    """
    ids = trusted.select("doc_id").where(F.col("doc_id").isNotNull() & ~_held_out()).distinct()
    sample = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted).withColumn("trusted", F.lit(1))
    counts = (
        _all_buckets(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").drop("doc_id"), buckets)
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.count("trusted").alias("good"))
    )
    every = (
        docs.sparkSession.range(buckets)
        .select(F.col("id").cast("int").alias("bucket"))
        .join(counts, "bucket", "left")
        .select("bucket", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("all", "good")))
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "all", "good"))).alias("counts"),
            F.sum("all").alias("n_all"),
            F.sum("good").alias("n_good"),
        )
    )
    # The trusted count is held against the count that the whole corpus would give it. Added to both, `doubt` keeps
    # buckets with few expected counts near a ratio of 0, as their silence says little.
    expected = lambda x: x["all"] * F.col("n_good") / F.greatest("n_all", F.lit(1))
    return every.select(
        F.transform("counts", lambda x: F.log((x["good"] + doubt) / (expected(x) + doubt)).cast("float")).alias("ratios")
    )


def least_score(
    docs: DataFrame, trusted: DataFrame, ratios: Column, buckets: int, least_words: int, quantile: float
) -> DataFrame:
    """One row with `least`, from the scores of all held-out trusted documents of `least_words` or more.

    It lies as far below their `quantile` as that lies below their median, so good text on other subjects stays.
    """
    read = _with_hashes(docs.select("doc_id", "text").where(_held_out()))
    read = _with_score(read.where(F.size("_hashes") >= least_words), ratios, buckets).where("_row >= 0")
    ids = trusted.select("doc_id").where(F.col("doc_id").isNotNull() & _held_out()).distinct()
    # An inner join stays above the scores, so no texts are shuffled.
    scores = read.select("doc_id", "score").join(ids, "doc_id")
    low, middle = (F.percentile_approx("score", q, 10_000) for q in (quantile, 0.5))
    return scores.agg((2 * low - middle).alias("least"))


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.01,
    buckets: int = 1 << 20,
    most_trusted: int = 50_000,
    least_words: int = 50,
    most_repeated: int = 50,
) -> DataFrame:
    """All columns of `docs`, the rule figures, `base_failed`, `score` and `kept`.

    A document is kept when it has at least `least_words` words, at most `most_repeated` percent of them in repeated
    three-word windows, and a mean log ratio of at least `least_score`, which rests on held-out trusted documents. A null or
    empty text has no words and is not kept; its score is null. Without held-out trusted documents the score decides
    nothing. `trusted` needs the column `doc_id`. Columns of the input with the name of a new one are replaced.
    """
    ratios = bucket_ratios(docs, trusted, buckets, most_trusted).checkpoint().scalar()
    least = least_score(docs, trusted, ratios, buckets, least_words, quantile).scalar()
    read = _with_hashes(docs)
    read = read.withColumn("_triples", _triples(F.col("_hashes"), F.col("_pairs")))
    read = read.withColumn("_windows", _repeat_starts(F.col("_triples")))
    figures = rule_figures(F.col("text"), F.col("_hashes")) | {"n_repeat_words": _repeated_words(F.col("_windows"))}
    # A filter on `kept` would be pushed below the figures, which would then be computed again within it, many times
    # over. It can't pass `_row`, which depends on the order of rows.
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    alike = F.col("score").isNotNull() & F.coalesce(F.col("score") >= least, F.lit(True))
    return (
        _with_score(read.withColumns(figures), ratios, buckets)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & alike & (F.col("_row") >= 0))
        .drop("_hashes", "_pairs", "_endings", "_triples", "_windows", "_row")
    )

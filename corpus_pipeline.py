"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet and read again for the next one, so
a failed run can go on from the last finished stage, and no stage computes what an earlier one has done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import queries
from supplylens.llm.benchmark_leaks import find_leaks
from supplylens.llm.near_copies import drop_near_copies
from supplylens.llm.packing import pack_documents
from supplylens.llm.quality_rules import score_quality
from supplylens.llm.substrings import remove_repeated_passages
from supplylens.session import work_dir


def carried(docs: DataFrame) -> DataFrame:
    """Id and text of each document, and all its columns as `document`, where no operator's column can hide them."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and are made like trusted text; null and empty texts go."""
    return score_quality(carried(docs), queries.trusted_documents(spark, sf_dir)).where("kept").select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id. Texts without words are one group."""
    return drop_near_copies(docs, shingle=4, max_distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that the corpus repeats.

    A text that has none keeps its white space, and a null text stays null. Repeated rows lose all words but those of
    texts shorter than a passage.
    """
    cut = remove_repeated_passages(carried(docs), window=35)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = F.col("document").withField("text", text)
    return cut.select(changed.withField("n_chars", F.length(text).cast("long")).alias("document")).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with a benchmark item; those without words stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_leaks(carried(docs), items, window=10).where(F.size("hits") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents in sequences of 1,024 tokens; a null text is an empty one."""
    return pack_documents(docs, queries.tokenizer_file(), capacity=1024)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table `documents`; each stage's result stays in the session's work folder."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = queries.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

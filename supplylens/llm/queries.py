"""Ready-made jobs over the tables `documents`, `benchmark`, `labels` and `embeddings` in one folder.

Each returns one row per document, piece of one or vector, with the figures that a corpus report or a check needs; the
operators they call return the texts, spans and tokens themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplylens.llm import centroids, vector_codes
from supplylens.llm.benchmark_leaks import find_leaks
from supplylens.llm.close_vectors import close_vector_groups
from supplylens.llm.entropy_model import score_texts
from supplylens.llm.languages import identify_languages, learn_languages
from supplylens.llm.near_copies import near_copy_groups
from supplylens.llm.packing import pack_documents
from supplylens.llm.quality_rules import score_quality
from supplylens.llm.shards import shard_documents
from supplylens.llm.substrings import remove_repeated_passages


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of documents that reviewers marked as good and not toxic."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text; a null id counts as an empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and which items those are."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_leaks(documents(spark, sf_dir).select("doc_id", "text"), items, window=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "longest_match",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in 35-word passages that the corpus repeats, and what is left."""
    kept = remove_repeated_passages(documents(spark, sf_dir).select("doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    groups = near_copy_groups(documents(spark, sf_dir), shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def text_log_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of each text under a model of nine tenths of the corpus."""
    held_out = fold(10) == 0
    scored = score_texts(documents(spark, sf_dir).select("doc_id", "text").withColumn("held_out", held_out), ~held_out)
    return scored.drop("text")


def predicted_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each text, learned from three quarters of the labelled documents."""
    docs = documents(spark, sf_dir)
    held_out = fold(4) == 2
    machines = learn_languages(docs.where(~held_out))
    return identify_languages(docs, machines).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, each of documents that are alike in language, source and length."""
    return shard_documents(documents(spark, sf_dir), levels=3).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 1,024 tokens."""
    pieces = pack_documents(documents(spark, sf_dir), tokenizer_file(), capacity=1024)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule figures, likeness to trusted text and the verdict for each document."""
    return score_quality(documents(spark, sf_dir), trusted_documents(spark, sf_dir)).drop("text", "lang", "source", "n_chars")


def embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's code of 16 bytes, how far it is from the vector, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(embeddings(spark, sf_dir), parts=16, entries=64, rounds=2)
    return coded.select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256")
    )


def close_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's number of near duplicates and the smallest id among all that they connect."""
    return close_vector_groups(embeddings(spark, sf_dir), threshold=0.9)


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's cluster and distance from its centroid, with the sums for its cluster and for all."""
    clustered, centres = centroids.cluster_vectors(embeddings(spark, sf_dir), clusters=16, rounds=3)
    inertia = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row per cluster
    names = F.array(*map(F.lit, centroids.digests(centres))).cast("array<string>")
    return clustered.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.get(names, F.col("cluster")).alias("centroid_sha256")
    )

"""Questions from chunks of documents to shards of a hash space, and the answers back.

Several operators need a figure about the whole corpus for every short piece of every document: how often a
window of words or a token occurs. A join of all pieces would shuffle many times the size of the text. Here the
documents are dealt into chunks, a chunk asks each shard once about its distinct pieces in one compact message,
and the shard's answer has one entry for each piece, in the order of the question. A piece that fills a third of
the corpus is asked about once by each chunk, so no shard is much larger than another.

All steps are lazy parts of one plan. Spark reuses the one shuffle of the documents for every step, and a lost
executor costs the recomputation of its part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplylens.llm.workers import release_memory

Answers = dict[tuple[int, int], bytes]  # by round and shard

_MESSAGE = pa.schema([("chunk", pa.int32()), ("round", pa.int32()), ("shard", pa.int32()), ("body", pa.binary())])
_MESSAGE_DDL = "chunk int, round int, shard int, body binary"


def shard_count(spark: SparkSession) -> int:
    """Half the session's shuffle partitions, which a deployment sets to suit its data.

    There are four chunks for each shard: a chunk's texts take much more memory in a task than a shard's numbers.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 2)


def chunked(docs: DataFrame) -> DataFrame:
    """Each document as one struct `doc`, with the `chunk` it is dealt to by the hash of its id and text."""
    chunks = 4 * shard_count(docs.sparkSession)
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")
    return docs.select(chunk.alias("chunk"), F.struct("*").alias("doc"))


def _messages(rows: Iterable[tuple[int, int, int, bytes]]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(_MESSAGE.names, r, strict=True)) for r in rows], _MESSAGE)


def _read(answers: pa.Table) -> Answers:
    return {(r["round"], r["shard"]): r["body"] for r in answers.to_pylist()}


def documents_of(chunk: pa.Table) -> pa.StructArray:
    column = chunk["doc"].combine_chunks()
    return column if isinstance(column, pa.StructArray) else pa.concat_arrays(column.chunks)


def ask(
    chunks: DataFrame,
    step: int,
    question: Callable[[pa.StructArray, Answers], Iterator[tuple[int, bytes]]],
    answer: Callable[[list[bytes]], list[bytes]],
    earlier: DataFrame | None = None,
) -> DataFrame:
    """One round: `question` gives (shard, body) for a chunk, `answer` turns a shard's bodies into replies.

    `earlier` holds the answers of previous rounds, which `question` gets too. The order in which a shard sees
    its bodies is open; replies must not depend on it.
    """

    def put(documents: pa.Table, answers: Answers) -> pa.Table:
        if not len(documents):
            return _messages([])
        release_memory()
        chunk = documents["chunk"][0].as_py()
        return _messages((chunk, step, shard, body) for shard, body in question(documents_of(documents), answers))

    def reply(asked: pa.Table) -> pa.Table:
        bodies = answer(asked["body"].to_pylist())
        return asked.set_column(3, "body", pa.array(bodies, pa.binary())).cast(_MESSAGE)

    if earlier is None:
        asked = chunks.groupBy("chunk").applyInArrow(lambda t: put(t, {}), _MESSAGE_DDL)
    else:
        both = chunks.groupBy("chunk").cogroup(earlier.groupBy("chunk"))
        asked = both.applyInArrow(lambda t, a: put(t, _read(a)), _MESSAGE_DDL)
    return asked.groupBy("shard").applyInArrow(reply, _MESSAGE_DDL)


def conclude(
    chunks: DataFrame, answers: DataFrame, result: Callable[[pa.StructArray, Answers], list], columns: StructType
) -> DataFrame:
    """Every document's own columns and the new `columns`, which `result` gives for a chunk and the answers to it.

    A column of the input that has the name of a new one is replaced.
    """

    def finish(documents: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(documents):
            return arrow.empty_table()
        release_memory()
        docs = documents_of(documents)
        made = result(docs, _read(replies))
        return pa.Table.from_arrays([docs, *(pa.array(v, f.type) for v, f in zip(made, list(arrow)[1:], strict=True))], arrow.names)

    schema = StructType([chunks.schema["doc"], *columns])
    arrow = to_arrow_schema(schema)
    done = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish, schema)
    own = [c for c in chunks.schema["doc"].dataType.names if c not in columns.names]
    return done.select(*(F.col("doc").getField(c).alias(c) for c in own), *columns.names)

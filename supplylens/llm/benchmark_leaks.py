"""Passages of test items in training documents, found with suffix arrays.

Each task reads its documents in shards and sorts the suffixes of a shard's word sequence. Every suffix of every test
item is then searched in the sorted suffixes, word by word, which narrows a range of them: the depth that it reaches
is the length of its longest verbatim match, and the range holds the places. Suffixes that start with fewer known
words than the shortest window can't match and are left out of the sort.

Test items are split into blocks of limited size. A document passes through one search for each block, within the
same task, so no step needs more memory for more items, and documents are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from supplylens.llm.workers import release_memory

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
BLOCK_BYTES = 16 << 20  # text of test items in one block
SHARD_CHARS = 8 << 20  # text of documents in one suffix array, beyond that of its last document

_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hits", ArrayType(_SPAN)),
        StructField("items", ArrayType(StringType())),
        StructField("longest_match", LongType()),
    ]
)


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return WORD.findall((text or "").translate(_CAPITALS))


@dataclass
class _Items:
    """A block of test items: its words as numbers from 1, with 0 after each item."""

    vocabulary: dict[str, int]
    words: np.ndarray
    ids: list[str | None]
    owner: np.ndarray  # for each word the index of its item's id
    least: np.ndarray  # words that a match from here must have; 0 where no window starts


def _index(rows: list, window: int) -> _Items:
    vocabulary: dict[str, int] = {}
    words, owner, least = [], [], []
    for index, (_, text) in enumerate(rows):
        own = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        size = min(window, len(own))
        words += [*own, 0]
        owner += [index] * (len(own) + 1)
        least += [size if i + size <= len(own) else 0 for i in range(len(own) + 1)]
    return _Items(vocabulary, np.array(words, np.int64), [r[0] for r in rows], np.array(owner, np.int64), np.array(least, np.int64))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """All columns of `docs`, with what each document shares with the test items.

    `window` consecutive words of an item, or all words of a shorter one, are a match. New columns: `n_words`;
    `hits`, the spans of word positions [start, end) in matches, in order and apart; `items`, the ids of matched
    items as text, each once; `longest_match`, the words of the longest verbatim match (0 without one). A null or
    wordless text or item matches nothing. An item without an id counts in `hits` alone. Columns of the input with
    the name of a new one are replaced. `items` needs `item_id` and `text`.
    """
    texts = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = docs.drop(*(n for n in _FOUND.names if n in docs.columns))
    own = found.columns
    found = found.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in _FOUND))
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    for block in range(blocks):
        known = docs.sparkSession.sparkContext.broadcast(_index(texts.where(part == block).collect(), window))
        found = found.mapInArrow(_searcher(known, to_arrow_schema(found.schema)), found.schema)
    return found.select(*own, *_FOUND.names)


def _searcher(known, schema: pa.Schema):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            rows = shard.select(_FOUND.names).to_pylist()
            results = _search(shard["text"].to_pylist(), known.value)
            merged = [_merge(old, new) for old, new in zip(rows, results, strict=True)]
            for field in _FOUND.names:
                at = schema.get_field_index(field)
                shard = shard.set_column(at, schema.field(at), pa.array([m[field] for m in merged], schema.field(at).type))
            yield shard
            release_memory()

    return search


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that each hold about SHARD_CHARS of text, or one longer document."""
    for batch in batches:
        sizes = np.cumsum([len(t or "") for t in batch["text"].to_pylist()]) // SHARD_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def _merge(old: dict, new: dict) -> dict:
    """Results of one document from two blocks of items."""
    if old["hits"] is None:
        return new
    hits: list[dict] = []
    for span in sorted(old["hits"] + new["hits"], key=lambda s: s["start"]):
        if hits and span["start"] <= hits[-1]["end"]:
            hits[-1]["end"] = max(hits[-1]["end"], span["end"])
        else:
            hits.append(dict(span))
    items = sorted({*old["items"], *new["items"]})
    return new | {"hits": hits, "items": items, "longest_match": max(old["longest_match"], new["longest_match"])}


def _search(texts: list[str | None], items: _Items) -> list[dict]:
    split = [words_of(t) for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    starts = np.cumsum(counts + 1) - counts - 1
    number = items.vocabulary.get
    words = np.fromiter((number(w, 0) for own in split for w in (*own, "")), np.int64, int(counts.sum()) + len(split))
    test, place, length = _matches(words, items)

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + length, -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    spans: list[list[dict]] = [[] for _ in texts]
    for start, end in np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2).tolist():
        doc = int(np.searchsorted(starts, start, "right")) - 1
        spans[doc].append({"start": start - int(starts[doc]), "end": end - int(starts[doc])})

    doc = np.searchsorted(starts, place, "right") - 1
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, doc, length)
    found: list[set[str]] = [set() for _ in texts]
    for pair in np.unique(doc * len(items.ids) + items.owner[test]).tolist():
        item = items.ids[pair % len(items.ids)]
        if item is not None:
            found[pair // len(items.ids)].add(item)
    return [
        {"n_words": int(n), "hits": s, "items": sorted(i), "longest_match": int(m)}
        for n, s, i, m in zip(counts, spans, found, longest, strict=True)
    ]


def _suffix_array(words: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words in runs of at least `shortest` known ones, their places, and the order of their suffixes.

    Sorting by ranks of 1, 2, 4, ... words ends once they are as long as the longest item.
    """
    unknown = np.flatnonzero(np.concatenate([[True], words == 0, [True]])) - 1
    first, after = unknown[:-1] + 1, unknown[1:]
    keep = np.zeros(len(words) + 1, np.int64)
    long = after - first >= shortest
    np.add.at(keep, first[long], 1)
    np.add.at(keep, np.minimum(after[long] + 1, len(words)), -1)
    places = np.flatnonzero(np.cumsum(keep[:-1]) > 0)
    text = words[places]
    rank, size = text, 1
    while size < longest and len(text):
        following = np.append(rank[size:], np.zeros(min(size, len(rank)), np.int64))
        rank = np.unique(rank * (rank.max() + 1) + following, return_inverse=True)[1]
        size *= 2
    return text, places, np.argsort(rank, kind="stable")


def _matches(words: np.ndarray, items: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where in `items` a match starts, where in `words`, and how many words it has."""
    none = np.zeros(0, np.int64)
    tests = np.flatnonzero(items.least)
    if not len(tests):
        return none, none, none
    longest = int(np.bincount(items.owner).max())
    text, places, order = _suffix_array(words, int(items.least[tests].min()), longest)
    text = np.append(text, np.zeros(longest + 1, np.int64))
    low, high = np.zeros(len(tests), np.int64), np.full(len(tests), len(order))
    group, own_group = np.zeros(len(order), np.int64), np.zeros(len(tests), np.int64)
    size, found = len(items.vocabulary) + 1, []
    for depth in range(longest + 1):
        if not len(tests) or not len(order):
            break
        # Suffixes that agree so far form a group; by their next word they are in order within it.
        keys = group * size + text[order + depth]
        word = items.words[tests + depth]
        wanted = own_group * size + word
        left, right = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
        left, right = np.where(word > 0, left, high), np.where(word > 0, right, high)
        ended = depth >= items.least[tests]
        ends_here = [(low, np.minimum(left, high)), (np.maximum(right, low), high)]
        for begin, end in ends_here:
            count = np.where(ended, np.maximum(end - begin, 0), 0)
            at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append((np.repeat(tests, count), places[order[at]], np.full(len(at), depth)))
        group = np.cumsum(np.append(0, keys[1:] != keys[:-1]))
        on = right > left
        tests, low, high = tests[on], left[on], right[on]
        own_group = group[low]
    return tuple(np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)) if found else (none, none, none)

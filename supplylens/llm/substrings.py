"""Removal of passages that occur more than once in a corpus.

A window is a run of consecutive words of one document. Every word that lies in a window whose words also start
somewhere else, in another document or in the same one, is removed from all places.

1. Each chunk of documents sketches its windows: a count-min row over the hash space, cut into shards. A shard adds
   the sketches of all chunks and tells each chunk which of its windows may occur more than once. Counts in a
   sketch are never too low, so no repeated window is lost.
2. Only those windows are grouped by a 96-bit hash of their words, in the same shards.
3. Each chunk removes the words that repeated windows cover.

A window that is common in a chunk is sent twice at most, so a passage in every document burdens no shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from supplylens.llm.exchange import Answers, ask, chunked, conclude, shard_count

SKETCH_BITS = 28  # a shard's sketch row has at least 2^28 counters
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_ADDED = StructType(
    [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Documents with `n_words`, `n_removed` and `kept_text`, the words that stay joined by single blanks.

    Words are runs of characters other than ASCII white space. A null text has no words and gives an empty
    `kept_text`; a document shorter than a window loses nothing. Repeated rows count as two documents and lose all
    that a window covers. Needs the columns `doc_id` and `text`; all others are passed on.
    """
    shards = shard_count(docs.sparkSession)
    chunks = chunked(docs)

    def sketch(documents: pa.StructArray, _: Answers) -> Iterator[tuple[int, bytes]]:
        keys = _at_most_twice(np.sort(_Windows(documents, window).hashes(0)))
        for shard, (low, high) in enumerate(_slices(keys, shards)):
            if high > low:
                yield shard, _pack(_cells(keys[low:high], shard, shards))

    def repeated(documents: pa.StructArray, answers: Answers) -> Iterator[tuple[int, bytes]]:
        first, second, _ = _suspects(_Windows(documents, window), answers, shards)
        for shard, (low, high) in enumerate(_slices(first, shards)):
            if high > low:
                yield shard, first[low:high].tobytes() + second[low:high].tobytes()

    def remove(documents: pa.StructArray, answers: Answers) -> list:
        windows = _Windows(documents, window)
        first, _, member_of = _suspects(windows, answers, shards)
        found = np.zeros(len(first), bool)
        for shard, (low, high) in enumerate(_slices(first, shards)):
            if high > low:
                found[low:high] = _bits(answers[2, shard], high - low)
        starts, key = member_of
        return windows.without(starts[found[key]])

    estimates = ask(chunks, 1, sketch, _add_sketches)
    exact = ask(chunks, 2, repeated, _group_exactly, estimates)
    return conclude(chunks, estimates.union(exact), remove, _ADDED)


class _Windows:
    """The words of a chunk's documents, and hashes of all their windows."""

    def __init__(self, documents: pa.StructArray, size: int):
        self.size = size
        self.words = [(text or "").encode().split() for text in documents.field("text").to_pylist()]
        self.counts = np.fromiter(map(len, self.words), np.int64, len(self.words))
        total = int(self.counts.sum())
        self.word_hashes = np.fromiter((xxh3_64_intdigest(w) for words in self.words for w in words), np.uint64, total)
        ends = np.repeat(np.cumsum(self.counts), self.counts)
        self.starts = np.flatnonzero(np.arange(total) + size <= ends)

    def hashes(self, which: int) -> np.ndarray:
        """A polynomial hash of each window, from differences of running sums modulo 2^64."""
        factor, n = _FACTORS[which], len(self.word_hashes)
        powers = np.full(n + 1, factor, np.uint64)
        inverse = np.full(n + 1, pow(factor, -1, 2**64), np.uint64)
        powers[0] = inverse[0] = 1
        sums = np.zeros(n + 1, np.uint64)
        words = _mix(self.word_hashes + np.uint64(which))
        np.cumsum(words * np.multiply.accumulate(powers)[:n], out=sums[1:])
        covered = sums[self.starts + self.size] - sums[self.starts]
        return _mix(covered * np.multiply.accumulate(inverse)[self.starts])

    def without(self, starts: np.ndarray) -> list:
        """For each document: its words, those that windows at `starts` cover, and the text of the rest."""
        change = np.zeros(len(self.word_hashes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.size, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, kept, at = [], [], 0
        for words in self.words:
            covered = gone[at : at + len(words)]
            at += len(words)
            removed.append(int(covered.sum()))
            if removed[-1]:
                words = [words[i] for i in np.flatnonzero(~covered)]
            kept.append(b" ".join(words).decode())
        return [self.counts, removed, kept]


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _at_most_twice(ordered: np.ndarray) -> np.ndarray:
    stays = np.ones(len(ordered), bool)
    stays[2:] = ordered[2:] != ordered[:-2]
    return ordered[stays]


def _slices(ordered: np.ndarray, shards: int) -> list[tuple[int, int]]:
    """Where each shard's share of the hash space begins and ends in `ordered`."""
    first = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    at = [*np.searchsorted(ordered, first), len(ordered)]
    return list(zip(at[:-1], at[1:], strict=True))


def _cells(keys: np.ndarray, shard: int, shards: int) -> np.ndarray:
    width = (2**64 // shards).bit_length()
    return (keys - np.uint64((shard << 64) // shards)) >> np.uint64(max(0, width - SKETCH_BITS - 1))


def _pack(cells: np.ndarray) -> bytes:
    """Ascending cells as steps from one to the next, in 16 bits where all fit."""
    steps = np.diff(cells, prepend=np.uint64(0))
    kind = np.uint16 if steps.max() < 2**16 else np.uint32
    return bytes([np.dtype(kind).itemsize]) + steps.astype(kind).tobytes()


def _unpack(body: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(body, f"u{body[0]}", offset=1), dtype=np.uint64)


def _bits(body: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(body, np.uint8), count=count).astype(bool)


def _holds(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values occur in `ordered`."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _add_sketches(bodies: list[bytes]) -> list[bytes]:
    """For each partial sketch, a bit for each of its cells: whether the sum of all sketches is two or more there."""
    sketches = [_unpack(b) for b in bodies]
    cells = np.sort(np.concatenate(sketches))
    twice = cells[1:][cells[1:] == cells[:-1]]
    return [np.packbits(_holds(twice, s)).tobytes() for s in sketches]


def _group_exactly(bodies: list[bytes]) -> list[bytes]:
    """For each body, a bit for each of its windows: whether the same window came again."""
    sizes = [len(b) // 12 for b in bodies]
    first = np.concatenate([np.frombuffer(b, np.uint64, n) for b, n in zip(bodies, sizes, strict=True)])
    second = np.concatenate([np.frombuffer(b, np.uint32, n, 8 * n) for b, n in zip(bodies, sizes, strict=True)])
    order = np.lexsort((second, first))
    same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return [np.packbits(x).tobytes() for x in np.split(again, np.cumsum(sizes)[:-1])]


def _suspects(
    windows: _Windows, answers: Answers, shards: int
) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Both hashes of the windows that may be repeated, each pair twice at most, in order; and for every such
    window where it starts and which of the pairs is its own."""
    every = windows.hashes(0)
    keys = _at_most_twice(np.sort(every))
    maybe = np.zeros(len(keys), bool)
    for shard, (low, high) in enumerate(_slices(keys, shards)):
        if high > low:
            maybe[low:high] = _bits(answers[1, shard], high - low)
    at = np.flatnonzero(_holds(keys[maybe], every))
    first, second = every[at], windows.hashes(1)[at].astype(np.uint32)
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    stays = np.ones(len(order), bool)
    stays[2:] = (first[2:] != first[:-2]) | (second[2:] != second[:-2])
    return first[stays], second[stays], (windows.starts[at[order]], np.cumsum(stays) - 1)

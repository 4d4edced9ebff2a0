"""Packing of tokenised documents into training sequences by harmonic classes.

Class k holds the documents that fit k times into a sequence but not k + 1 times, and a sequence of the class takes
exactly k of them, whole. What stays free in such sequences is filled with pieces of other documents: those longer than a
sequence, which have to be cut anyway, and now and then one that comes while much room is free. So most documents stay
whole, and no sequence is padded. Each task fills the sequences of its documents on its own, with one open sequence for
each class. What is left at the end is joined, cut into full sequences and finally into sequences that are powers of
two, which need no padding.
"""

from __future__ import annotations

from bisect import insort
from collections import deque
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from supplylens.llm.workers import release_memory

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_TOGETHER = 2_048  # most texts that are tokenised together
_TOGETHER_BYTES = 8 << 20  # length of texts that are tokenised together, beyond that of the last
_LEARNED = 16_384  # new segments that are tokenised at a time: an encoding takes many times the memory of its text
_REMEMBERED = 250_000  # segments that a worker keeps tokenised
_LONGEST_REMEMBERED = 64  # characters
_MOST_ROOM = 8  # sequences' worth of free room that a task leaves in sequences of whole documents
_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def segments_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The segments of all texts, each of which starts with its white space, and where each text's segments start.

    Byte-level tokenizers never merge across the start of white space. A blank is such a start unless it follows another.
    White space outside ASCII begins with the bytes C2 or E1 to E3; a blank after any character with these starts nothing.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    starts = _SPACE[data]
    starts[1:] &= ~_SPACE[data[:-1]]
    starts[2:] &= data[:-2] != 0xC2
    starts[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    places = np.append(np.flatnonzero(starts), len(data))
    segments = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return segments, np.searchsorted(places, offsets)


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where each group of texts that are tokenised together begins and ends."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    full = np.flatnonzero(np.diff(sizes // _TOGETHER_BYTES)) + 1
    return pairwise(sorted({*range(0, len(texts), _TOGETHER), *full.tolist(), len(texts)}))


class SegmentTokenizer:
    """Token ids of whole texts, with each distinct segment between white space tokenised once for a group of texts.

    A worker outlives its tasks, so only short segments that came more than once in a group are remembered for the next.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.sizes = np.zeros(self.tokenizer.get_vocab_size() + 1, np.int64)  # each token's bytes, one for each of its characters
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.sizes[number] = len(token)
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            self.sizes[number] = len(token.content.encode())

    def _learn(self, segments: list[str]) -> dict[str, bytes]:
        """The ids of new segments, tokenised many in one text where a blank parts them: that is faster than one by one."""
        parted = [s for s in segments if s[0] == " " and not s[-1].isspace()]
        others = [s for s in segments if s[0] != " " or s[-1].isspace()]
        texts = ["".join(parted[i : i + 500]) for i in range(0, len(parted), 500)] + others
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encodings), "<u4")
        ends = np.cumsum([len(s.encode()) for s in parted + others])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()]
        data = ids.tobytes()
        return {s: data[a:b] for s, (a, b) in zip(parted + others, pairwise(cuts), strict=True)}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a null text has none."""
        segments, first = segments_of(texts)
        coded = segments.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        ids = list(map(self.known.get, distinct))
        new = [i for i, known in enumerate(ids) if known is None]
        again = np.bincount(coded.indices.to_numpy(), minlength=len(distinct)) > 1
        for at in range(0, len(new), _LEARNED):
            part = new[at : at + _LEARNED]
            learned = self._learn([distinct[i] for i in part])
            for i in part:
                ids[i] = learned[distinct[i]]
                if again[i] and len(distinct[i]) <= _LONGEST_REMEMBERED:
                    self.known[distinct[i]] = ids[i]
        ids = pa.array(ids, pa.large_binary()).take(coded.indices)
        data = (ids.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        ends = np.frombuffer(ids.buffers()[1], np.int64)[first].tolist()
        return [data[start:end] for start, end in pairwise(ends)]


_TOKENIZERS: dict[int, SegmentTokenizer] = {}


def _tokenizer(definition: str) -> SegmentTokenizer:
    """The worker's tokenizer; it serves all tasks with this definition."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = SegmentTokenizer(definition)
    return _TOKENIZERS[key]


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of all documents, with their place in a sequence of at most `capacity` tokens.

    A document's tokens are those of its text and `end_id`; a null or empty text has `end_id` alone. Each token lies
    in exactly one piece: `start` counts the document's tokens before the piece, `ids` holds its tokens as
    little-endian 32-bit numbers and `offset` is its place in sequence `sequence_id`. Repeated rows are packed as
    often as they come, and a null `doc_id` stays null. The tokenizer's file is read once and sent to all tasks. The name
    of a special token in a text becomes that token, as in a plain call of the tokenizer.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _Bins(capacity)
        tokenizer = _tokenizer(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for start, stop in _groups(batch["text"]):
                texts = batch["text"].slice(start, stop - start)
                for name, ids in zip(names[start:stop], tokenizer.encode(texts), strict=True):
                    bins.add(name, ids + end)
                yield bins.done()
            release_memory()
        bins.close()
        yield bins.done()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, from_arrow_schema(_PIECES))


class _Bins:
    """The open sequences of one task. A piece is (document, start, ids, tokens of the document)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = {}
        self.partial: list[tuple[int, list[tuple]]] = []  # sequences of whole documents, with the room left in each
        self.room = 0
        self.rows: list[tuple] = []
        self.sequence = TaskContext.get().partitionId() << 33

    def add(self, name: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        start = 0
        if total > self.capacity or (self.room > _MOST_ROOM * self.capacity and total <= self.room):
            while self.partial and start < total:
                start += self._fill(name, start, ids, total)
            while total - start > self.capacity:
                self._write([(name, start, ids[4 * start : 4 * (start + self.capacity)], total)])
                start += self.capacity
        if start < total:
            self._file((name, start, ids[4 * start :], total))

    def _fill(self, name: int | None, start: int, ids: bytes, total: int) -> int:
        """Put the next tokens of a document into the sequence that waits for most of them."""
        free, pieces = self.partial.pop()
        used = min(free, total - start)
        self.room -= used
        pieces.append((name, start, ids[4 * start : 4 * (start + used)], total))
        if used < free:
            self.partial.append((free - used, pieces))
        else:
            self._write(pieces)
        return used

    def _file(self, piece: tuple) -> None:
        """Add a piece to the open sequence of its class."""
        size = self.capacity // (len(piece[2]) // 4)
        pieces = self.open.setdefault(size, [])
        pieces.append(piece)
        if len(pieces) == size:
            free = self.capacity - sum(len(p[2]) for p in pieces) // 4
            if free:
                insort(self.partial, (free, pieces), key=lambda waiting: waiting[0])
                self.room += free
            else:
                self._write(pieces)
            del self.open[size]

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for name, start, ids, total in pieces:
            self.rows.append((name, start, len(ids) // 4, ids, total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def close(self) -> None:
        """Fill sequences with all pieces that are left, cutting them where a sequence is full."""
        groups = [*(pieces for _, pieces in self.partial), *(pieces for _, pieces in sorted(self.open.items()))]
        left = deque(chain.from_iterable(groups))
        total = sum(len(p[2]) // 4 for p in left)
        rest = total % self.capacity
        powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        for room in [self.capacity] * (total // self.capacity) + powers:
            pieces = []
            while room:
                name, start, ids, tokens = left.popleft()
                pieces.append((name, start, ids[: 4 * room], tokens))
                if len(ids) > 4 * room:
                    left.appendleft((name, start + room, ids[4 * room :], tokens))
                room -= len(pieces[-1][2]) // 4
            self._write(pieces)
        self.open, self.partial, self.room = {}, [], 0

    def done(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[] for _ in _PIECES]
        self.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES)

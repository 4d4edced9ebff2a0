"""Short codes for vectors: each part of a vector is replaced by the index of the nearest entry of a codebook.

All arithmetic is on integers, so every run and every cluster gives the same codes. The nearest entry is found on
Walsh-Hadamard transforms of the zero-padded parts. The transform multiplies every squared distance by the padded
width and gathers most of it in the first coefficients, those with few sign changes. Squared differences are added up in
that order, and an entry whose sum exceeds the distance of a good first guess drops out.

A codebook is refined by the means of the parts that chose each entry. Tasks add up their own vectors; only sums for each
part and entry are shuffled, and only codebooks reach the Python driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.vectors import is_usable, lists, matrix, scaled
from supplylens.operators.skew import join_spread
from supplylens.session import ensure_checkpoint_dir


def walsh(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for a power of two, with its rows by their number of sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed part the index of the nearest transformed entry, the lower at ties, and their distance.

    The distance is squared and still multiplied by the width of the transform.
    """
    sums = np.square(parts[:, :1] - entries[:, 0])
    guess = sums.argmin(1)
    bound = np.square(parts - entries[guess]).sum(1)
    part, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[part, entry]
    for place in range(1, parts.shape[1]):
        sums += np.square(parts[part, place] - entries[entry, place])
        alive = sums <= bound[part]
        part, entry, sums = part[alive], entry[alive], sums[alive]
    first = np.searchsorted(part, np.arange(len(parts)))
    least = np.minimum.reduceat(sums, first) if len(parts) else sums
    chosen = np.flatnonzero(sums == least[part])
    return entry[chosen[np.searchsorted(part[chosen], np.arange(len(parts)))]], least


class _Codebooks:
    """The entries (part, entry, place in the part) as integers, ready to look up nearest ones."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = entries, scale
        self.parts, _, self.width = entries.shape
        self.padded = 1 << (self.width - 1).bit_length()
        self.walsh = walsh(self.padded)
        self.transformed = entries @ self.walsh[:, : self.width].T

    def whole(self, vectors: pa.ListArray) -> np.ndarray:
        """The parts (row, part, place) of a batch of vectors."""
        numbers = matrix(vectors, self.parts * self.width)
        return scaled(numbers, self.scale, _reach(self.padded)).reshape(len(vectors), self.parts, self.width)

    def look_up(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and exact squared distance for every row and part."""
        parts = whole @ self.walsh[:, : self.width].T
        found = [nearest_entries(parts[:, p], self.transformed[p]) for p in range(self.parts)]
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1) // self.padded


def _reach(padded: int) -> int:
    """The largest integer component for which no sum of squares leaves 64 bits."""
    return 1 << (29 - (3 * (padded - 1).bit_length() + 1) // 2)


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, and the codebooks as integers (part, entry, place in the part).

    Reads `vec_id`, `embedding` and `label`, and returns `vec_id`, `label`, `code` (two hex digits for each part), `error`
    (squared distance of the vector from what its code stands for) and `label_error` (the errors of all vectors
    with the same label added up; null labels count as one label; null if the sum exceeds a long). Other columns are
    ignored.

    Vectors that are null or hold null or non-finite components get no row. A component x counts as floor(scale * x),
    held within +-2^26 for parts of four. Vectors shorter than the longest count as if zeros followed, and so does the
    last part if the length is no multiple of `parts`. Repeated rows are coded as often as they come. The codebooks
    start from the vectors with the smallest ids; with fewer vectors than `entries` they are shorter.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits for each part, so codebooks hold 1 to 256 entries")
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = vectors.where(is_usable("embedding")).select(F.col("vec_id").cast("long"), "label", "embedding")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).toArrow()
    start = np.zeros((parts, len(first), width), np.int64)
    books = _Codebooks(start, scale)
    if len(first):
        books = _Codebooks(books.whole(first["embedding"].combine_chunks()).transpose(1, 0, 2), scale)
        for _ in range(rounds):
            books = _Codebooks(_refined(usable, books), scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, error = books.look_up(books.whole(batch["embedding"]))
            digits = chosen.astype(np.uint8).tobytes().hex()
            codes = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            columns = [batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(error.sum(1))]
            yield pa.record_batch(columns, ["vec_id", "label", "code", "error"])

    kind = usable.schema["label"].dataType.simpleString()
    coded = usable.mapInArrow(encode, f"vec_id long, label {kind}, code string, error long").checkpoint()
    keyed = coded.withColumns({"_known": F.col("label").isNotNull(), "_label": F.coalesce(F.col("label").cast("string"), F.lit(""))})
    totals = keyed.groupBy("_known", "_label").agg(F.try_sum("error").alias("label_error"))
    return join_spread(keyed, totals, ["_known", "_label"], "vec_id").drop("_known", "_label"), books.entries


def _refined(usable: DataFrame, books: _Codebooks) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts that chose them; entries without parts stay."""
    parts, size, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * size, np.int64), np.zeros((parts * size, width), np.int64)
        for batch in batches:
            whole = books.whole(batch["embedding"])
            slot = (books.look_up(whole)[0] + np.arange(parts) * size).ravel()
            count += np.bincount(slot, minlength=len(count))
            for place in range(width):
                # Doubles hold the sum of one batch exactly.
                total[:, place] += np.bincount(slot, whole[:, :, place].ravel(), len(count)).astype(np.int64)
        used = np.flatnonzero(count)
        yield pa.record_batch([pa.array(used), pa.array(count[used]), lists(total[used])], ["slot", "n", "total"])

    sums = [F.sum(F.col("total")[place]).alias(f"s{place}") for place in range(width)]
    found = usable.select("embedding").mapInArrow(add_up, "slot long, n long, total array<long>")
    entries = books.entries.reshape(parts * size, width).copy()
    for row in found.groupBy("slot").agg(F.sum("n"), *sums).collect():
        entries[row[0]] = [total // row[1] for total in row[2:]]
    return entries.reshape(parts, size, width)


def digest(entries: np.ndarray) -> str:
    """SHA-256 of all integers in order of part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()

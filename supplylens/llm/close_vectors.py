"""Near-duplicate vectors: balanced binary codes find candidates, the original vectors decide.

1. Equal vectors count once from here on, whatever the number of copies.
2. Iterative quantisation learns, from a bounded sample, a rotation after which the signs of the components keep as much
   of the vectors as possible. Each bit is cut at its median, so codes spread evenly.
3. The bits are cut into parts with a hash table for each. A table's key is the start of its part, as long as the number
   of vectors asks for. Every code is stored under its own key and looked up there and under all keys one bit away,
   and only codes close enough as a whole make their vectors candidates.
4. Vectors with candidates travel to the tables where they met, and cosines decide there. Each pair counts in the first
   table where it can meet. Tasks report counts for each vector and links that span their groups, never all pairs.

Codes can miss a pair, mostly one just above the threshold; every reported link is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.components import connected_components
from supplylens.llm.vectors import is_usable, matrix, stored
from supplylens.operators.skew import join_spread
from supplylens.session import work_dir

KEY_SIZE = 1024  # codes that a table's keys aim to hold
CELL_SIZE = 8 * KEY_SIZE  # codes that one task compares at most with as many others
_TABLES = 4
_BLOCK = 256


def _unit(rows: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps squares of very large and very small ones in range.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass(frozen=True)
class Codes:
    """A learned binary code: the signs of `(unit vector) @ rotation - cuts`."""

    rotation: np.ndarray
    cuts: np.ndarray
    most_bits: int  # by which the codes of vectors at the threshold differ, but for one pair in fifty

    def of(self, unit: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(unit), 64), bool)
        signs[:, : len(self.cuts)] = unit @ self.rotation > self.cuts
        return np.packbits(signs, axis=1, bitorder="little").view("<u8").ravel()


def learn_codes(sample: np.ndarray, threshold: float, turns: int = 30) -> Codes:
    """Iterative quantisation of unit vectors: rotate their main axes until signs and components agree best."""
    width = sample.shape[1]
    middle = sample.mean(0)
    axes = np.linalg.eigh(np.cov(sample - middle, rowvar=False).reshape(width, width))[1][:, ::-1][:, :64]
    flat = (sample - middle) @ axes
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    rotation = axes @ turn
    codes = Codes(rotation, np.median(sample @ rotation, axis=0), 64)
    # A partner at the threshold for each vector, in the direction of another one.
    other = sample[rng.permutation(len(sample))]
    aside = other - (other * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = threshold * sample + math.sqrt(1 - threshold**2) * aside
    apart = np.bitwise_count(codes.of(sample) ^ codes.of(partner))
    return Codes(codes.rotation, codes.cuts, int(np.quantile(apart, 0.98)))


def close_vector_groups(vectors: DataFrame, threshold: float = 0.9, training: int = 20_000) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row of `vectors`.

    Two vectors are linked when their cosine is `threshold` or more. `n_links` counts the other rows linked directly,
    `component_id` is the smallest `vec_id` that links reach, and the row with that id is `kept`.

    Reads `vec_id` and `embedding`; other columns are ignored. Null, empty and all-zero vectors, and those with null or
    non-finite components, link with nothing and are kept. Of vectors of different lengths, the shorter one counts as
    if zeros followed. Repeated rows are links of each other. A row without id is a link like any other; its component
    has the smallest id there is, or null, and such a row is kept only where the component has no id. About
    `training` vectors teach the codes, whatever the size of the table; all are compared.
    """
    folder = work_dir(vectors.sparkSession, "close-vectors")
    linkable = is_usable("embedding") & F.exists("embedding", lambda x: x != 0)
    key = {"a": F.xxhash64("embedding"), "b": F.xxhash64(F.lit("again"), "embedding")}  # 128 bits stand for a vector
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    classes = (
        rows.where(linkable)
        .withColumns(key)
        .groupBy("a", "b")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = stored(classes, f"{folder}/classes")
    links = stored(_links(classes, threshold, training, folder), f"{folder}/links")
    roots = connected_components(links.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = roots.join(classes.select("node", "first"), "node")
    heads = roots.groupBy("root").agg(F.min("first").alias("head"))
    linked = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(join_spread(roots, heads, ["root"], "node").select("node", "head"), "node")
    )
    # Most vectors have neither copies nor links; their rows need no figures from elsewhere.
    figures = (
        classes.select("a", "b", "node", "first", "copies")
        .join(linked, "node", "left")
        .where("copies > 1 or links is not null")
        .select("a", "b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("head", "first").alias("head"))
        .withColumn("found", F.lit(True))
    )
    own = {name: F.when(linkable, value) for name, value in key.items()}
    keyed = rows.withColumns(own).select("vec_id", "a", "b", F.monotonically_increasing_id().alias("row"))
    component = F.when(F.col("found"), F.col("head")).otherwise(F.col("vec_id"))
    return join_spread(keyed, figures, ["a", "b"], "row", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(classes: DataFrame, threshold: float, training: int, folder: str) -> DataFrame:
    """(node, links, root): how many rows each node met in one task, and the smallest node of its group there."""
    total, longest = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    schema = "node long, links long, root long"
    if total < 2:
        return classes.sparkSession.createDataFrame([], schema)
    sample = classes.where(F.pmod("a", F.lit(total)) < training).select("embedding").toArrow()["embedding"].combine_chunks()
    if len(sample) < 2:
        sample = classes.select("embedding").limit(2).toArrow()["embedding"].combine_chunks()
    codes = learn_codes(_unit(matrix(sample, longest)), threshold)
    part = max(1, len(codes.cuts) // _TABLES)
    bits = min(part, max(0, math.ceil(math.log2(total / KEY_SIZE))))
    tables = min(_TABLES, len(codes.cuts)) if bits else 1
    keys = [np.uint64(((1 << bits) - 1) << (table * part)) for table in range(tables)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = codes.of(_unit(matrix(batch["embedding"], longest)))
            for table, mask in enumerate(keys):
                for flip in [0, *(1 << (table * part + bit) for bit in range(bits))]:
                    columns = [batch["node"], (code ^ np.uint64(flip)) & mask, code, np.full(len(code), table), np.full(len(code), not flip)]
                    yield pa.record_batch(
                        [columns[0], *(pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns[1:])],
                        ["node", "key", "code", "at", "stored"],
                    )

    placed = classes.select("node", "embedding").mapInArrow(place, "node long, key long, code long, at long, stored boolean")

    def meet(cell: pa.Table) -> pa.Table:
        asking, among, code = _sides(cell)
        asked, met = np.zeros(len(code), bool), np.zeros(len(code), bool)
        for row, column in _close(code, asking, among, keys[: cell["at"][0].as_py()], codes.most_bits):
            asked[row] = met[column] = True
        found = asked | met
        columns = [*(cell[n].filter(found) for n in ("node", "key", "code", "at")), pa.array(met[found]), pa.array(asked[found])]
        return pa.table(columns, ["node", "key", "code", "at", "stored", "asks"])

    def compare(cell: pa.Table) -> pa.Table:
        asking, among, code = _sides(cell)
        unit = _unit(matrix(cell["embedding"].combine_chunks(), longest))
        copies, node = cell["copies"].to_numpy(), cell["node"].to_numpy()
        links, group = np.zeros(len(node), np.int64), np.unique(node, return_inverse=True)[1]
        for row, column in _close(code, asking, among, keys[: cell["at"][0].as_py()], codes.most_bits):
            near = np.concatenate(
                [
                    np.einsum("ij,ij->i", unit[row[at : at + 65536]], unit[column[at : at + 65536]]) >= threshold
                    for at in range(0, len(row), 65536)
                ]
                or [np.zeros(0, bool)]
            )
            row, column = row[near], column[near]
            np.add.at(links, row, copies[column])
            _unite(group, row, column)
        names = np.unique(node)
        seen = (links > 0) | (names[group] != node)
        return pa.table({"node": node[seen], "links": links[seen], "root": names[group[seen]]})

    candidates = _in_cells(placed.withColumn("asks", F.lit(True))).applyInArrow(
        meet, "node long, key long, code long, at long, stored boolean, asks boolean"
    )
    # A crowded key was compared in several cells, which may each have found a vector.
    candidates = candidates.groupBy("node", "key", "code", "at").agg(F.max("stored").alias("stored"), F.max("asks").alias("asks"))
    candidates = stored(candidates, f"{folder}/candidates")
    travelling = candidates.join(classes.select("node", "copies", "embedding"), "node")
    return _in_cells(travelling).applyInArrow(compare, schema)


def _in_cells(rows: DataFrame):
    """Groups of rows that share a table and key.

    Where a key holds more than `CELL_SIZE` codes, both the stored codes and those looked up are dealt into as many
    parts, with a group for each combination, so no task holds more than a part of each.
    """
    crowd = rows.groupBy("at", "key").agg(F.greatest(F.count_if("stored"), F.count_if("asks")).alias("rows"))
    crowd = crowd.where(F.col("rows") > CELL_SIZE).select("at", "key", F.ceil(F.col("rows") / CELL_SIZE).cast("int").alias("cut"))
    cut = F.coalesce("cut", F.lit(1))
    own = F.pmod(F.xxhash64("node"), cut).cast("int")
    every = F.sequence(F.lit(0), cut - 1)
    cell = lambda kept, asked: F.struct(kept.alias("kept"), asked.alias("asked"))
    as_stored = F.when(F.col("stored"), F.transform(every, lambda other: cell(own, other)))
    as_asking = F.when(F.col("asks"), F.transform(every, lambda other: cell(other, own)))
    cells = F.array_union(F.coalesce(as_stored, F.array()), F.coalesce(as_asking, F.array()))
    dealt = rows.join(crowd, ["at", "key"], "left").withColumn("cell", F.explode(cells))
    return dealt.withColumns(
        {"stored": F.col("stored") & (F.col("cell.kept") == own), "asks": F.col("asks") & (F.col("cell.asked") == own)}
    ).drop("cut").groupBy("at", "key", "cell")


def _sides(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    asks, kept = (np.flatnonzero(cell[side].to_numpy()) for side in ("asks", "stored"))
    return asks, kept, cell["code"].to_numpy().view(np.uint64)


def _close(code: np.ndarray, asking: np.ndarray, among: np.ndarray, earlier: list[np.uint64], most_bits: int):
    """Blocks of index pairs (asking, stored) whose codes are close and that no earlier table brings together."""
    for start in range(0, len(asking), _BLOCK):
        block = asking[start : start + _BLOCK]
        row, column = np.nonzero(np.bitwise_count(code[block][:, None] ^ code[among]) <= most_bits)
        row, column = block[row], among[column]
        new = row != column
        for mask in earlier:
            new &= np.bitwise_count((code[row] ^ code[column]) & mask) > 1
        yield row[new], column[new]


def _unite(group: np.ndarray, row: np.ndarray, column: np.ndarray) -> None:
    """Give all members of linked groups the smallest number among them."""
    while True:
        apart = group[row] != group[column]
        if not apart.any():
            return
        a, b = group[row[apart]], group[column[apart]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        least = np.arange(len(group))
        np.minimum.at(least, high, low)
        group[:] = least[group]

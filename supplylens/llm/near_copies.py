"""Near copies of documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits. Its shingles' hashes vote on each bit, so texts that share most shingles have
fingerprints that differ in few bits. Pairs within the largest distance are found exactly:

1. Equal fingerprints count once from here on, whatever the number of copies.
2. The bits are cut into as many parts as the distance, with a vantage-point tree for each. Two fingerprints within the
   distance are equal in one of the parts, or differ in one bit of the first part. Each node of a tree has a vantage
   point of its own and splits its fingerprints at their median distance from it; a leaf is a shard.
3. A fingerprint is stored in its own shard. In the first tree it is also looked up in each shard across a boundary
   that one changed bit can cross; the triangle inequality excludes the others. The whole fingerprints are compared
   there, and each shard reports its groups as links to one member, so a large group never turns into all of its pairs.
4. The links of all shards give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from supplylens.llm.components import connected_components
from supplylens.llm.workers import release_memory
from supplylens.session import ensure_checkpoint_dir

HASH_SEED = 42
SHARD_SIZE = 2048  # fingerprints that a tree aims to leave in a shard
SAMPLE = 1 << 20  # most fingerprints that the trees are learned from
_PER_LEAF = 16  # of the sample
_BLOCK = 1 << 20


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """`doc_id`, `fingerprint` (64 bits as a signed long) and `text_hash` for every row.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of fewer words than a
    shingle is one shingle; a text without words, or null, has fingerprint 0.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [_fingerprint(text, shingle) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(np.array(signed, np.uint64).view(np.int64)), batch["text_hash"]],
                ["doc_id", "fingerprint", "text_hash"],
            )
            release_memory()

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(sign, "doc_id long, fingerprint long, text_hash long")


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        block = range(start, min(start + _BLOCK, count))
        hashes = np.array([xxh64_intdigest(b" ".join(words[i : i + shingle]), HASH_SEED) for i in block], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count, bitorder="little").tobytes(), "little")


def near_copy_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Every row's `doc_id`, `fingerprint`, `text_hash`, `component_id` and whether it is the one that `stays`.

    Documents are linked when their fingerprints differ in `max_distance` bits or fewer; `component_id` is the
    smallest doc_id of all that are linked, directly or through others. The document with that id stays. Among rows
    without an id, or with the same one, the smallest `text_hash` decides; exact repeats of the row that stays are
    all marked. `component_id` is null where no document of a component has an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = fingerprints(docs, shingle).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = signed.groupBy("fingerprint").agg(first).checkpoint()
    roots = connected_components(_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    of = rooted.join(heads, "root").select("fingerprint", "head")
    own = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_hash") == F.col("head.text_hash"))
    return signed.join(of, "fingerprint").select(
        "doc_id", "fingerprint", "text_hash", F.col("head.doc_id").alias("component_id"), own.alias("stays")
    )


def _links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all within the distance of each other."""
    forest = distinct.sparkSession.sparkContext.broadcast(_grow(distinct, max(1, max_distance)))
    routed = distinct.mapInArrow(
        lambda batches: _route(batches, forest.value), "tree int, shard int, stored boolean, fingerprint long"
    )
    # A crowded shard is worked on in cells: each compares one part of what is stored with one part of what is looked up.
    rows = F.count("*").alias("rows")
    crowded = routed.groupBy("tree", "shard").agg(rows).where(F.col("rows") > 8 * SHARD_SIZE)
    parts = crowded.select("tree", "shard", F.ceil(F.col("rows") / (8 * SHARD_SIZE)).cast("int").alias("parts"))
    dealt = (
        routed.join(F.broadcast(parts), ["tree", "shard"], "left")  # at most a row for each leaf
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    same = F.col("own") == F.col("other")
    looked_up = _cell("other", "own", F.col("stored") & same, F.lit(True))
    kept = _cell("own", "other", F.lit(True), F.lit(False))
    cells = F.when(F.col("stored") & ~same, F.array(looked_up, kept)).otherwise(F.array(looked_up))
    return (
        dealt.select("tree", "shard", "fingerprint", F.inline(cells))
        .groupBy("tree", "shard", "among", "part")
        .applyInArrow(lambda cell: _compare(cell, max_distance), "a long, b long")
    )


def _cell(among: str, part: str, stored: Column, asked: Column) -> Column:
    return F.struct(F.col(among).alias("among"), F.col(part).alias("part"), stored.alias("stored"), asked.alias("asked"))


@dataclass
class _Tree:
    """A vantage-point tree over the bits of `mask`, as arrays by node; a leaf is its own child."""

    mask: np.uint64
    reach: bool  # whether close fingerprints may differ in one of these bits
    points: np.ndarray
    cuts: np.ndarray  # the largest distance from the point on the near side
    near: np.ndarray
    far: np.ndarray


def _grow(distinct: DataFrame, trees: int) -> list[_Tree]:
    """Trees over equal parts of the bits, learned from an even sample of at most about SAMPLE fingerprints."""
    every = max(SHARD_SIZE // _PER_LEAF, distinct.count() // SAMPLE)
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).toPandas()["fingerprint"]
    prints = np.sort(sample.to_numpy(np.int64)).view(np.uint64)
    bounds = [64 * t // trees for t in range(trees + 1)]
    masks = [np.uint64((1 << high) - (1 << low)) for low, high in zip(bounds, bounds[1:], strict=False)]
    return [_plant(prints & mask, mask, reach=not tree) for tree, mask in enumerate(masks)]


def _plant(prints: np.ndarray, mask: np.uint64, reach: bool) -> _Tree:
    nodes, open_nodes = [(0, 64, 0, 0)], [(0, prints)]
    while open_nodes:
        node, own = open_nodes.pop()
        split = _split(own) if len(own) > _PER_LEAF else None
        if split:
            point, cut = split
            near = np.bitwise_count(own ^ point) <= cut
            child = len(nodes)
            nodes[node] = (int(point), cut, child, child + 1)
            nodes += [(0, 64, child, child), (0, 64, child + 1, child + 1)]
            open_nodes += [(child, own[near]), (child + 1, own[~near])]
    points, *others = zip(*nodes, strict=True)
    return _Tree(mask, reach, np.array(points, np.uint64), *(np.array(o, np.int32) for o in others))


def _split(own: np.ndarray) -> tuple[np.uint64, int] | None:
    """Of a few vantage points the one whose median distance halves the fingerprints best; None if all are equal."""
    best, halves = len(own) / 2, None
    for point in own[:: -(-len(own) // 8)]:
        within = np.cumsum(np.bincount(np.bitwise_count(own ^ point)))
        cut = int(np.abs(within - len(own) / 2).argmin())
        if abs(within[cut] - len(own) / 2) < best:
            best, halves = abs(within[cut] - len(own) / 2), (point, cut)
    return halves


def _route(batches: Iterator[pa.RecordBatch], forest: list[_Tree]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint's own shard in every tree, and the lower-numbered ones that may hold a close one.

    A pair in different shards is found once, as the one in the higher shard looks into the lower one.
    """
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        for number, tree in enumerate(forest):
            row, shard, stored = _descend(prints, tree)
            home = np.zeros(len(prints), np.int32)
            home[row[stored]] = shard[stored]
            lower = shard <= home[row]
            columns = [np.full(lower.sum(), number, np.int32), shard[lower], stored[lower], prints[row[lower]].view(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], ["tree", "shard", "stored", "fingerprint"])


def _descend(prints: np.ndarray, tree: _Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, leaf, whether it is the fingerprint's own) for all leaves within reach.

    One changed bit moves a fingerprint by one towards a vantage point or away from it. `flips` are the bits whose
    change leads to a node; a branch that neither they nor the unchanged fingerprint lead to is pruned.
    """
    row, node = np.arange(len(prints)), np.zeros(len(prints), np.int32)
    flips, own = np.full(len(prints), tree.mask if tree.reach else 0, np.uint64), np.ones(len(prints), bool)
    done = []
    while len(row):
        leaf = tree.near[node] == node
        done.append((row[leaf], node[leaf], own[leaf]))
        row, node, flips, own = (x[~leaf] for x in (row, node, flips, own))
        differ = (prints[row] ^ tree.points[node]) & tree.mask
        away, cut = np.bitwise_count(differ).astype(np.int32), tree.cuts[node]
        to_near = np.where(away - 1 <= cut, differ, 0) | np.where(away + 1 <= cut, ~differ, 0)
        flips = np.concatenate([flips & to_near, flips & ~to_near])
        own = np.concatenate([own & (away <= cut), own & (away > cut)])
        row, node = np.tile(row, 2), np.concatenate([tree.near[node], tree.far[node]])
        led = own | (flips != 0)
        row, node, flips, own = (x[led] for x in (row, node, flips, own))
    return tuple(np.concatenate(x) for x in zip(*done, strict=True)) if done else (row, node, own)


def _compare(cell: pa.Table, max_distance: int) -> pa.Table:
    """Links from each fingerprint of a group in this cell to the group's smallest."""
    column = {n: cell[n].to_numpy() for n in ("fingerprint", "stored", "asked")}
    nodes, at = np.unique(column["fingerprint"], return_inverse=True)
    stored = np.unique(at[column["stored"]])
    asked = np.unique(at[column["asked"]])
    bits, label = nodes.view(np.uint64), np.arange(len(nodes))
    among = bits[stored]
    for start in range(0, len(asked), 256):
        block = asked[start : start + 256]
        close = np.bitwise_count(bits[block][:, None] ^ among) <= max_distance
        for i in np.flatnonzero(close.sum(1) > np.isin(block, stored)):
            met = np.unique(label[np.append(stored[close[i]], block[i])])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    linked = label != np.arange(len(nodes))
    return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """`docs` with one row of each group of near copies, the one with the smallest `doc_id`.

    All columns stay as they are, whatever their names. Of exact repeats of the row that stays, one is left.
    """
    first = near_copy_groups(docs, shingle, max_distance).where("stays").select("doc_id", "text_hash")
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return whole.join(first, same, "left_semi").dropDuplicates(["id", "hash"]).select("document.*")

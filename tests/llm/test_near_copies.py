"""Fingerprints and their groups against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from supplylens.llm import near_copies
from supplylens.llm.components import connected_components
from supplylens.llm.near_copies import drop_near_copies, fingerprints, near_copy_groups
from tests.llm.rows import SCHEMA, documents


def brute_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64(b" ".join(words[i : i + 4]), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_groups_match_brute_force(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = [brute_print(r[1]) for r in rows]
    assert sorted(r.fingerprint % 2**64 for r in fingerprints(docs).collect()) == sorted(prints)
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    root = roots(set(prints), links)
    least = {}
    for row, value in zip(rows, prints, strict=True):
        if row[0] is not None:
            least[root[value]] = min(row[0], least.get(root[value], row[0]))
    got = near_copy_groups(docs).collect()
    assert all(r.component_id == least.get(root[r.fingerprint % 2**64]) for r in got)
    assert len(got) == len(rows)
    assert drop_near_copies(docs).count() == len(set(root.values()))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_trees_lose_no_link(spark, monkeypatch, distance):
    """Many shards, some of them crowded by a dense group, give the same groups as comparing all pairs."""
    monkeypatch.setattr(near_copies, "SHARD_SIZE", 8)
    monkeypatch.setattr(near_copies, "_PER_LEAF", 4)
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {rng.getrandbits(64) for _ in range(300)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)[:80]}
    values |= {centre ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(12)}
    ordered = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in ordered], "fingerprint long")
    close = [(a, b) for a in ordered for b in ordered if a < b and ((a ^ b) % 2**64).bit_count() <= distance]
    got = {(r.a, r.b) for r in near_copies._links(frame, distance).collect()}
    assert roots(ordered, got) == roots(ordered, close)


def test_deeper_trees_send_few_more_rows():
    """With 128 times the leaves, all are used, none is far above its share and each fingerprint still goes to few."""
    prints = np.random.default_rng(5).integers(0, 2**64, 1 << 17, np.uint64)
    mask, sent = np.uint64(2**16 - 1), []
    for sample in (prints[: 1 << 11], prints):
        tree = near_copies._plant(np.sort(sample & mask), mask, reach=True)
        row, shard, stored = near_copies._descend(prints, tree)
        assert np.array_equal(np.sort(row[stored]), np.arange(len(prints)))
        leaves = np.flatnonzero(tree.near == np.arange(len(tree.near)))
        held = np.bincount(shard[stored], minlength=len(tree.near))[leaves]
        assert held.min() > 0 and held.max() < 5 * held.mean()
        sent.append(len(row) / len(prints))
    assert sent[1] < 2 * sent[0] and sent[1] <= 17


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100)}


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0

"""Operators on embeddings against brute-force versions, over made-up vectors with odd ones among them."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from supplylens.llm import close_vectors
from supplylens.llm.centroids import cluster_vectors, loosening
from supplylens.llm.close_vectors import close_vector_groups
from supplylens.llm.vector_codes import compress_vectors, nearest_entries, walsh

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster string, links int, node string"
OWN = ("own", "own", 5, "own")


def vectors(count: int = 400, width: int = 64, seed: int = 5) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    points = (centres[rng.integers(12, size=count)] + rng.normal(size=(count, width)) * 0.8).astype(np.float32) / 8
    points[20:60] = points[20]
    rows = [(i, p.tolist(), int(i % 3) if i % 7 else None, *OWN) for i, p in enumerate(points)]
    odd = [None, [0.0] * width, [None] + [1.0] * (width - 1), [math.nan] * width, [math.inf] * width, []]
    return [*rows, *((1000 + i, v, 1, *OWN) for i, v in enumerate(odd)), rows[7]]


def finite(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def test_walsh_rows_come_by_sign_changes():
    rows = walsh(8)
    assert ((np.diff(rows) != 0).sum(1) == np.arange(8)).all()
    assert (rows @ rows.T == 8 * np.eye(8)).all()


def test_nearest_entry_takes_the_lower_index_at_ties():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-3, 4, (500, 4)), rng.integers(-3, 4, (40, 4))
    every = ((points[:, None] - entries) ** 2).sum(2)
    index, distance = nearest_entries(points @ walsh(4).T, entries @ walsh(4).T)
    assert (index == every.argmin(1)).all() and (distance == 4 * every.min(1)).all()


@pytest.mark.parametrize(("width", "parts"), [(64, 16), (10, 4)])
def test_codes_match_brute_force(spark, width, parts):
    rows = vectors(width=width)
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=parts, entries=16, rounds=2)
    size = -(-width // parts)
    kept = sorted(finite(rows), key=lambda r: (r[0], r[1]))
    whole = np.zeros((len(kept), parts * size), np.int64)
    for i, row in enumerate(kept):
        whole[i, : len(row[1])] = np.floor(256 * np.array(row[1], np.float64))
    whole = whole.reshape(-1, parts, size)
    expected = whole[:16].transpose(1, 0, 2).copy()
    for turn in range(3):
        far = ((whole[:, :, None] - expected[None]) ** 2).sum(3)
        chosen = far.argmin(2)
        for p, e in np.ndindex(parts, 16) if turn < 2 else []:
            mine = whole[chosen[:, p] == e, p]
            if len(mine):
                expected[p, e] = mine.sum(0) // len(mine)
    assert (books == expected).all()
    error = far.min(2).sum(1)
    by_label = {}
    for row, e in zip(kept, error, strict=True):
        by_label[row[2]] = by_label.get(row[2], 0) + int(e)
    got = sorted((r.vec_id, r.code, r.error, r.label_error) for r in coded.collect())
    assert got == sorted(
        (row[0], bytes(c.tolist()).hex(), int(e), by_label[row[2]]) for row, c, e in zip(kept, chosen, error, strict=True)
    )


def test_clusters_match_plain_iterations(spark):
    rows = vectors()
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=16, rounds=3)
    kept = [r for r in finite(rows) if len(r[1]) == 64]
    points = np.floor(64 * np.array([r[1] for r in kept], np.float64)).astype(np.int64)
    draw = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest(), kept[i][1]))
    expected = points[draw[:16]]
    for turn in range(4):
        far = ((points[:, None] - expected) ** 2).sum(2)
        cluster = far.argmin(1)
        for c in range(16) if turn < 3 else []:
            if (cluster == c).any():
                expected[c] = points[cluster == c].sum(0) // (cluster == c).sum()
    assert (centroids == expected).all()
    got = sorted((r.vec_id, r.cluster, r.distance) for r in found.collect())
    assert got == sorted((r[0], int(c), int(d)) for r, c, d in zip(kept, cluster, far.min(1), strict=True))


def test_loosened_bounds_hold_and_are_tighter_than_the_move():
    rng = np.random.default_rng(2)
    tighter = 0
    for _ in range(200):
        old = rng.normal(size=(5, 3)) * 4
        new, radius = old + rng.normal(size=(5, 3)), rng.random(5) * 2
        loose = loosening(old, new, radius)
        for c in range(5):
            ray = rng.normal(size=(300, 3))
            points = old[c] + ray / np.linalg.norm(ray, axis=1, keepdims=True) * radius[c] * rng.random((300, 1)) ** 0.2
            others = [j for j in range(5) if j != c]
            gain = max((np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)).max() for j in others)
            longest = max(np.linalg.norm(new[j] - old[j]) for j in others)
            assert gain <= loose[c] <= longest * 1.001
            tighter += loose[c] < 0.9 * longest
    assert tighter > 100


def linked_vectors(seed: int) -> list[tuple]:
    """Vectors with partners at cosines from 0.9 to 1, a chain, a dense group and odd rows."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(900, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.9, 1, (900, 1))
    partner = cosine * base + np.sqrt(1 - cosine**2) * aside
    dense = base[0] + rng.normal(size=(150, 64)) * 0.02
    points = np.concatenate([base, partner[:500] * 3, dense]).astype(np.float32)
    return [(i, p.tolist(), None, *OWN) for i, p in enumerate(points)] + vectors()[400:406] + [(9000, points[3].tolist(), 1, *OWN)]


@pytest.mark.parametrize("crowded", [False, True])
def test_links_against_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(close_vectors, "KEY_SIZE", 64)
    monkeypatch.setattr(close_vectors, "CELL_SIZE", 20 if crowded else 512)
    rows = linked_vectors(8)
    got = {(r.vec_id, i): r for i, r in enumerate(close_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect())}
    assert len(got) == len(rows)
    usable = [r for r in finite(rows) if any(r[1])]
    unit = np.array([r[1] for r in usable], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    true = {}
    for row, n in zip(usable, links.sum(1), strict=True):
        true[row[0]] = int(n)
    found = {}
    for (name, _), row in got.items():
        assert row.n_links <= true.get(name, 0)
        assert row.kept == (row.component_id == name)
        found[name] = row.n_links
    assert sum(found.values()) >= 0.95 * sum(true.values())
    partners = [i for i in range(900, 1400)]
    assert sum(found[i] > 0 for i in partners) >= 0.9 * len(partners)
    component = {name: row.component_id for (name, _), row in got.items()}
    assert component[9000] == 3 and component[1001] == 1001
    assert len({component[i] for i in range(1400, 1550)}) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert compress_vectors(none)[0].count() == 0
    assert cluster_vectors(none)[0].count() == 0
    assert close_vector_groups(none).count() == 0
    nulls = spark.createDataFrame([(None, None, None, *OWN), (None, [1.0, 2.0], None, *OWN), (None, [1.0, 2.0], 1, *OWN)], SCHEMA)
    assert compress_vectors(nulls)[0].count() == 2
    assert sorted(r.n_links for r in close_vector_groups(nulls).collect()) == [0, 1, 1]

"""Repeated passages and benchmark leaks against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from supplylens.llm import benchmark_leaks
from supplylens.llm.benchmark_leaks import find_leaks
from supplylens.llm.substrings import remove_repeated_passages
from tests.llm.rows import SCHEMA, documents

by_id = lambda row: (row[0] is None, row[0] or 0, *map(str, row[1:]))


@pytest.mark.parametrize("window", [1, 5, 35])
def test_repeated_passages_match_brute_force(spark, window):
    rows = documents()
    split = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[i : i + window]) for _, w in split for i in range(len(w) - window + 1))
    expected = []
    for doc_id, words in split:
        gone = {
            at
            for i in range(len(words) - window + 1)
            if seen[tuple(words[i : i + window])] > 1
            for at in range(i, i + window)
        }
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected.append((doc_id, len(words), len(gone), kept))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window)
    assert found.columns[:7] == ["doc_id", "text", "lang", "source", "n_chars", "chunk", "score"]
    got = found.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got), key=by_id) == sorted(expected, key=by_id)


def test_repeated_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_leaks(rows, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item_id)
    for row in rows:
        words, hit, found = split(row[1]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i : i + size])):
                    found |= items_here
                    hit |= set(range(i, i + size))
        yield row[0], len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_leaks_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_BYTES", block_bytes)
    rows = documents()
    taken = [" ".join(rows[i][1].split()[5:40]).upper() for i in (2, 7, 15)]
    items = [(i, t) for i, t in enumerate([*taken, "the of", "One", None, "", "never seen before at all"])]
    items += [items[0], (None, taken[1]), (20, " ".join(rows[14][1].split()[100:140]))]
    found = find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in found.collect()]
    assert sorted(got, key=by_id) == sorted(brute_leaks(rows, items, 10), key=by_id)
    assert any(r.longest_match >= 35 for r in found.collect())


def test_leaks_without_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame(documents(), SCHEMA)
    assert {len(r.hits) for r in find_leaks(docs, none).collect()} == {0}
    assert find_leaks(docs.where("false"), none).count() == 0

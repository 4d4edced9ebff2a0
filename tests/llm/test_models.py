"""Quality rules, perplexity, languages and log probabilities: exact figures and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from supplylens.llm import entropy_model, queries
from supplylens.llm.entropy_model import DISCOUNT, fit_pairs, score_texts
from supplylens.llm.languages import identify_languages, learn_languages
from supplylens.llm.quality_rules import score_quality
from tests.llm.rows import SCHEMA, documents


def figures(text):
    text = text or ""
    words = text.encode().split()
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_rule_figures_match_brute_force(spark):
    extra = [(500, "a b c a b c\na b c a b c\n \nx | y ## é", None, None, None, 1, ""), (501, "no no no no", *[None] * 5)]
    rows = documents() + extra
    scored = score_quality(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (None,)], "doc_id long"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = sorted((str(r.doc_id), *(r[n] for n in names)) for r in scored.collect())
    assert got == sorted((str(r[0]), *figures(r[1])) for r in rows)
    assert all(not r.kept for r in scored.where("base_failed").collect())
    assert score_quality(spark.createDataFrame([], SCHEMA), scored.select("doc_id")).count() == 0


def test_junk_with_normal_word_endings_is_not_kept(spark):
    # Made up for the test: prose of 200 words, and deliberately spoiled copies with a sign before each word.
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(4, 9))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(400)]
    spoiled = [" ".join("*" + w for w in t.split()) for t in texts[:60]]
    docs = spark.createDataFrame(list(enumerate(texts + spoiled)), "doc_id long, text string")
    kept = [r.doc_id for r in score_quality(docs, docs.where("doc_id < 300")).where("kept").collect()]
    assert max(kept) < 400 and len(kept) > 0.94 * 400


def test_languages_of_held_out_documents(spark, sf01):
    truth = queries.documents(spark, sf01).select("doc_id", "lang")
    found = queries.predicted_language(spark, sf01).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    found = identify_languages(docs, learn_languages(docs)).collect()
    assert {r.lang_pred for r in found} == {"en", "und"} and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_languages(docs, []).collect()} == {"und"}


def test_signs_are_no_letters_and_repeats_teach_once(spark):
    texts = [(None, f"the cat number {i % 3} sat", "en") for i in range(50)] + [(1, "der hund liegt dort", "de")] * 50
    docs = spark.createDataFrame([*texts, (2, "\u00b2 \u00bd 12", None)], "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs, most_per_language=3)).distinct().collect()
    assert {(r.doc_id, r.lang_pred) for r in found} == {(None, "en"), (1, "de"), (2, "und")}


def test_log_probabilities(spark, sf01):
    docs = queries.documents(spark, sf01).select("doc_id", "text")
    found = score_texts(docs, queries.fold(10) != 0).withColumn("held_out", queries.fold(10) == 0).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in docs.collect()]
    held_out = {r.doc_id for r in found if r.held_out}
    counts = Counter(w for i, words in texts if i not in held_out for w in words)
    total = sum(counts.values())
    base = {i: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words) for i, words in texts}
    assert all(r.train_tokens == total and abs(r.base_score - base[r.doc_id]) < 1e-6 * -base[r.doc_id] for r in found)
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_repeated_words_are_hashed_once(monkeypatch):
    """Each distinct word is hashed once, and the tokens are those of a plain split."""
    hashed = []
    monkeypatch.setattr(entropy_model, "xxh3_64_intdigest", lambda word: hashed.append(word) or xxh3_64_intdigest(word))
    # Made up for the test: odd white space, a null character and letters outside ASCII.
    texts = ["The cat the\tCAT", None, "", " \n ", "\x0b the  É\u00a0x\x00 a ", "the"] * 50
    tokens = entropy_model._Tokens(pa.array(texts))
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    assert sorted(hashed) == sorted({w for own in words for w in own})
    assert tokens.sizes.tolist() == [len(own) for own in words]
    key = lambda word: xxh3_64_intdigest(word) if word else int(entropy_model._END)
    assert tokens.keys.tolist() == [key(w) for own in words for w in own]


def test_pair_weights_are_optimal():
    """Within every context, probabilities add up to one and meet the conditions of the discounted maximum."""
    rng = np.random.default_rng(4)
    contexts = np.sort(rng.integers(0, 400, 3000))
    counts = rng.geometric(0.4, 3000) - 1.0
    shares = rng.dirichlet(np.full(60, 0.3), 3000)[:, 0] / 20 + 1e-9
    chance = shares * np.exp2(fit_pairs(contexts, counts, shares))
    for context in set(contexts.tolist()):
        own = contexts == context
        n, p, share = counts[own], chance[own], shares[own]
        norms = share / p  # the sum over the class, where a pair has no weight
        rest = (1 - share.sum()) / norms.max()
        assert abs(p.sum() + rest - 1) < 1e-6 or (n > 0).all()
        assert (p * n.sum() >= n - DISCOUNT - 1e-6).all()
        raised = p > share / norms.max() * (1 + 1e-9)
        assert np.allclose(p[raised] * n.sum(), n[raised] - DISCOUNT)


def test_neighbours_raise_the_score(spark):
    """The same known words score higher in an order that was learned, also when thousands of pairs are."""
    rng = np.random.default_rng(8)
    ring = rng.permutation(3000)
    walk = lambda at, n: np.take(ring, range(at, at + n), mode="wrap")
    learned = [(i, " ".join(f"w{w}" for w in walk(int(rng.integers(3000)), 60))) for i in range(1500)]
    words = [walk(int(rng.integers(3000)), 60) for _ in range(20)]
    asked = [(-1 - i, " ".join(f"w{w}" for w in own)) for i, own in enumerate(words)]
    mixed = [(-101 - i, " ".join(f"w{w}" for w in rng.permutation(own))) for i, own in enumerate(words)]
    docs = spark.createDataFrame([*learned, *asked, *mixed], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 0).collect()}
    assert all(score[-1 - i] > score[-101 - i] + 60 for i in range(20))

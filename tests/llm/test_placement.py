"""Packing, sharding and URL lists: exact round trips and laws."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from supplylens.llm.packing import SegmentTokenizer, pack_documents
from supplylens.llm.shards import levels_for, shard_documents
from supplylens.llm.url_lists import filter_captures
from tests.llm.rows import SCHEMA, documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_round_trip(spark):
    rows = [r for r in documents() if r[0] is not None][:-1] + [(900, "a\x1cb　 <|endoftext|>  🙂", *[None] * 5)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text, *_ in rows:
        own = sorted(docs[doc_id], key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) <= 1024
    full = sum(1024 if (n := sum(p.length for p in s)) & (n - 1) else n for s in sequences.values())
    assert sum(p.length for p in pieces) > 0.98 * full


def test_segments_give_the_ids_of_whole_texts():
    # Made up for the test: words, signs and white space of one to three bytes in any order.
    rng = random.Random(1)
    parts = [*"   \n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000", "a", "\u00e0", "\u4e2d", "\u3042", "'s", ".", "<|endoftext|>", "\U0001f642"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    tokenizer = SegmentTokenizer(Tokenizer.from_file(FILE).to_str())
    found = tokenizer.encode(pa.array([None, "cut off", *texts]).slice(2))
    plain = tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in plain]
    assert tokenizer.encode(pa.array([None, ""], pa.string())) == [b"", b""]


def test_tokenizer_remembers_only_short_segments_that_come_again():
    tokenizer = SegmentTokenizer(Tokenizer.from_file(FILE).to_str())
    long = "ab" * 500
    texts = [" ".join(["the", *(f"x{i}y{j}" for j in range(100)), long, "the", "end"]) for i in range(300)]
    for _ in range(2):
        found = tokenizer.encode(pa.array(texts))
        assert set(tokenizer.known) == {"the", " the", " end"}
    plain = tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in plain]


def test_most_documents_stay_whole(spark):
    rng = np.random.default_rng(1)
    texts = [(i, " a" * int(n)) for i, n in enumerate(np.minimum(rng.lognormal(5.5, 1, 3000), 5000))]
    pieces = pack_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), FILE).collect()
    fits = [p for p in pieces if p.doc_tokens <= 1024]
    whole = [p for p in fits if p.length == p.doc_tokens]
    assert len(whole) > 0.75 * len({p.doc_id for p in fits})
    used = defaultdict(int)
    for p in pieces:
        used[p.sequence_id] += p.length
    assert all(n & (n - 1) == 0 for n in used.values())


def test_packing_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, None)], "doc_id long, text string")
    assert [(p.doc_id, p.length) for p in pack_documents(docs, FILE).collect()] == [(None, 1)] * 2
    assert pack_documents(docs.where("false"), FILE).count() == 0


def test_shards_are_even_and_numbered(spark):
    rows = [(i, "é" * (i % 50), "en", "hot" if i % 3 else str(i), None, 1, "") for i in range(4000)]
    rows += [(None, None, None, None, None, None, None)] * 3 + [rows[5]] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = shard_documents(docs, 3).collect()
    text = {r[0]: r[1] for r in rows}
    assert all(p.text_crc32 == zlib.crc32((text[p.doc_id] or "").encode()) for p in placed)
    by = defaultdict(list)
    for p in placed:
        by[p.shard].append(p)
    assert sorted(by) == list(range(8)) and len(placed) == len(rows)
    assert all(sorted(p.slot for p in own) == list(range(len(own))) for own in by.values())
    sizes = [sum(p.size for p in own) for own in by.values()]
    assert max(sizes) < 1.02 * min(sizes)
    assert levels_for(docs, sum(sizes) // 8 + 1) == 3
    assert shard_documents(docs.where("false"), 3).count() == 0


def test_nodes_are_split_where_they_are_widest(spark):
    """Languages are divided first; what is left of them is then less than the whole range of lengths."""
    langs = ["de", "en", "es", "fr"]
    rows = [(i, "a" * (1 << i % 9), langs[i // 9 % 4], "one", None, 1, "") for i in range(3600)]
    by = defaultdict(list)
    for p in shard_documents(spark.createDataFrame(rows, SCHEMA), 2).collect():
        by[p.shard].append(p)
    spoken = {shard: {rows[p.doc_id][2] for p in own} for shard, own in by.items()}
    assert spoken[0] == spoken[1] and spoken[2] == spoken[3] and len(spoken[0] | spoken[2]) == 4
    for short, long in ((0, 1), (2, 3)):
        assert max(p.size for p in by[short]) <= min(p.size for p in by[long])


def test_url_lists_as_of_fetch_day(spark):
    """Made-up hosts: a block that is withdrawn, a parent domain, a clash on one day, and rows without a host or day."""
    day = lambda d: date(2025, 1, d)
    entries = [
        ("Bad.example", day(5), "block"),
        ("bad.example", day(9), "withdrawn"),
        ("good.bad.example", day(6), "allow"),
        ("twice.example", day(3), "allow"),
        ("twice.example", day(3), "block"),
        (None, day(1), "block"),
        ("late.example", None, "block"),
    ]
    captures = [
        (1, "http://x.bad.example/a", day(4), True),
        (2, "https://u@X.BAD.example:80?q", day(5), False),
        (3, "http://good.bad.example", day(7), True),
        (4, "http://bad.example/", day(9), True),
        (5, "http://twice.example./", day(20), False),
        (6, "not a url", day(20), True),
        (7, None, day(20), True),
        (8, "http://twice.example/", None, True),
        (9, "http://late.example/", day(20), True),
    ]
    found = filter_captures(
        spark.createDataFrame([c[:3] for c in captures] * 2, "page_id long, url string, fetched_on date"),
        spark.createDataFrame(entries, "domain string, listed_on date, verdict string"),
    ).collect()
    assert sorted((r.page_id, r.kept) for r in found) == sorted((c[0], c[3]) for c in captures * 2)

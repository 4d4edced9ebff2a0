"""The stages of the corpus pipeline over small made-up tables with odd rows and columns named like the stages' own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, text_hash string, _hash int, score string, "
    "n_words string, items int, document string, kept string, hits int, kept_text int"
)
OWN = ("h", 1, "s", "w", 2, "d", "k", 3, 4)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(11)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(3, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(120) for _ in range(200)]
    shared, item = prose(50), prose(30)
    texts[1] = texts[0]
    texts[2] = f"{prose(80)} {shared}"
    texts[3] = f"{shared}\n{prose(80)}"
    texts[4] = f"{prose(70)} {item} {prose(20)}"
    texts[5] = "buy now " * 60
    texts[6:9] = [None, "", "short"]
    rows = [(i, t, "en" if i % 9 else None, "web", len(t or ""), *OWN) for i, t in enumerate(texts)]
    rows += [rows[10], (None, prose(90), None, None, None, *OWN)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(20, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def result(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(tuple(r)[5:] == OWN for r in rows)
    return rows


def test_poor_documents_go(spark, tables):
    ids = {r.doc_id for r in result(spark, tables, pipeline.drop_poor_documents)}
    assert not ids & {5, 6, 7, 8} and len(ids) > 185


def test_one_of_near_copies_stays(spark, tables):
    rows = result(spark, tables, pipeline.keep_one_of_near_copies)
    ids = [r.doc_id for r in rows]
    assert 0 in ids and 1 not in ids and ids.count(10) == 1 and None in ids
    assert 6 in ids and 7 not in ids  # null and empty texts are alike


def test_repeated_passages_are_cut(spark, tables):
    rows = result(spark, tables, pipeline.cut_repeated_passages)
    text = {r.doc_id: r.text for r in rows}
    assert len(rows) == 202 and text[6] is None and text[7] == ""
    assert len(text[2].split()) == len(text[3].split()) == 80
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_benchmark_leaks_go(spark, tables):
    rows = result(spark, tables, pipeline.drop_benchmark_leaks)
    assert len(rows) == 201 and 4 not in {r.doc_id for r in rows}


def test_whole_run_and_empty_table(spark, tables):
    assert {r.doc_id for r in pipeline.run(spark, tables).collect()} & {4, 5, 6, 100, 150} == {100, 150}
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0

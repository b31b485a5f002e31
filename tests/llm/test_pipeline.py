"""Each stage of the corpus pipeline, and all of them together, on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.test_operators import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, band long"


def documents(spark, texts, ids=None):
    rows = [(ids[i] if ids else i, t, "one", "x", len(t or ""), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def texts_by_id(found) -> dict:
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "band"]
    return {r.doc_id: r.text for r in found.collect()}


@pytest.fixture()
def labels(spark, scratch):
    """A folder with quality labels: every fourth document is bad."""
    spark.range(200).selectExpr("id as doc_id", "if(id % 4 = 0, 0, 1) as quality").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_texts_without_a_language_go(spark):
    texts = [" ".join(words(i, 40)) for i in range(6)]
    texts[3:] = [t.translate(str.maketrans("abcdefgh", "stuvwxyz")) for t in texts[3:]]  # a second language
    docs = documents(spark, texts + [None, "", "12 34 !", "живут они там " * 20])
    docs = docs.withColumn("lang", F.expr("case when doc_id < 3 then 'one' when doc_id < 6 then 'two' end"))
    assert texts_by_id(pipeline.keep_known_languages(spark, docs, "")).keys() == set(range(6))


def test_texts_of_bad_quality_go(spark, labels):
    texts = [" ".join(words(i, 80)) for i in range(160)]
    texts = [t.replace(" ", "## ") if i % 4 == 0 else t for i, t in enumerate(texts)] + ["too short", None]
    kept = texts_by_id(pipeline.keep_good_quality(spark, documents(spark, texts), labels))
    assert kept == {i: t for i, t in enumerate(texts[:160]) if i % 4}


def test_one_document_of_each_class_stays(spark):
    text, other = " ".join(words(1, 100)), " ".join(words(2, 100))
    near = text.rsplit(" ", 1)[0] + " changed"
    docs = documents(spark, [other, text, text, near, None, None, other + " b", other + " a", "alone", "alone"], [9, 3, 1, 2, 5, 5, 7, 7, None, None])
    found = pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted(((r.doc_id or 0, r.text) for r in found.collect()), key=str) == sorted(
        [(1, text), (5, None), (7, other + " a"), (0, "alone"), (0, "alone")], key=str)


def test_repeated_passages_are_cut(spark):
    passage, own = " ".join(words(1, 60)), " ".join(words(2, 60))
    docs = documents(spark, [passage, f"{own} {passage} end", passage, None, own[:40]])
    kept = texts_by_id(pipeline.cut_repeated_passages(spark, docs, ""))
    assert {i: t and t.split() for i, t in kept.items()} == {0: passage.split(), 1: [*own.split(), "end"], 3: None, 4: own[:40].split()}


def test_every_token_is_packed_once(spark):
    docs = documents(spark, [" ".join(words(i, 900)) for i in range(5)] + [None])
    pieces = pipeline.pack_sequences(spark, docs, "").collect()
    for doc_id in range(6):
        own = sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.start)
        assert sum(r.length for r in own) == own[0].doc_tokens and [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
    assert {r.offset + r.length for r in pieces} >= {2048} and all(r.offset + r.length <= 2048 for r in pieces)


def test_all_stages_together(spark, labels):
    pick = random.Random(3)
    texts = [" ".join(words(i, pick.randint(60, 200))) for i in range(60)]
    texts = [t.replace(" ", "## ") if i % 4 == 0 else t for i, t in enumerate(texts)] + [texts[1], None, ""]
    documents(spark, texts).write.parquet(f"{labels}/documents.parquet")
    assert {r.doc_id for r in pipeline.run(spark, labels).collect()} == {i for i in range(60) if i % 4}
    documents(spark, texts).limit(0).write.mode("overwrite").parquet(f"{labels}/documents.parquet")
    assert pipeline.run(spark, labels).count() == 0

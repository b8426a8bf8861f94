"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from streamtally.session import new_work_dir

# Further columns have names that the operators also use.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_removed string, kept_text string, n_hit string, key string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(7)
    body = lambda n: " ".join(rng.choice("river stone light water green field house road winter bread".split()) + str(rng.randrange(90)) for _ in range(n))
    passage, item = body(60), body(30)
    texts = [body(120) for _ in range(40)]
    texts += [texts[0], f"{body(80)} {passage}", f"{passage} {body(90)}", f"{body(50)} {item} {body(50)}", None, "", texts[1] + " end"]
    base = new_work_dir(spark, "pipeline-tables")
    rows = [(i, t, "en", "s", len(t or ""), "no", "9", "x", "9", "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2]], DOCS)
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 3)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base, docs, passage


def test_stages_change_what_they_should(spark, tables):
    base, docs, passage = tables
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near-duplicates"](spark, docs, base)
    assert single.columns == docs.columns
    left = [r.doc_id for r in single.collect()]
    assert left.count(2) == 1 and 40 not in left and 46 not in left and {44, 45} <= set(left)

    cut = {r.doc_id: r for r in stages["repeated passages"](spark, single, base).collect()}
    assert all(passage not in (r.text or "") for r in cut.values())
    assert len(cut[41].text.split()) == 80 and cut[41].n_chars == len(cut[41].text) and cut[41].kept_text == "x"

    clean = stages["benchmark passages"](spark, docs, base)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(47)) - {43}
    assert stages["quality classifier"](spark, docs, base).columns == docs.columns


def test_empty_tables(spark, tables):
    base, docs, _ = tables
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).isEmpty(), name


def test_whole_pipeline(spark, tables):
    base, docs, _ = tables
    pieces = corpus_pipeline.run(spark, base).collect()
    assert pieces and {r.doc_id for r in pieces} <= set(range(47)) - {43}

"""The corpus pipeline over small made-up tables with odd rows."""

import contextlib
import io
import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm import exact_dedup
from shelfcast.llm.mixing import repeat_to_weights
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.warc import scratch_path
from shelfcast.session import staged

DOCS, LABELS = "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int"


def tables(spark, docs, labels):
    folder = scratch_path(spark, "pipeline-input")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def good(rng, n=80):
    return " ".join(rng.choice(["The", "river", "house", "a", "of", "green", "old", "walks.", "Then", "says", "and", "market", "town,"]) for _ in range(n))


def test_whole_pipeline(spark):
    rng = random.Random(8)
    docs = [(k, good(rng) if k % 4 else "$$ ## !! 0000 " * 40, "en", "web" if k % 3 else None, 1) for k in range(240)]
    docs += [(1000, docs[1][1], "en", "web", 1), (1001, docs[1][1] + " ", None, "books", None)]
    docs += [docs[2], docs[2], (None, good(rng), "en", "web", 1), (1002, None, None, None, None), (1003, "", "en", "", 0)]
    folder = tables(spark, docs, [(k, int(k % 4 > 0), 0) for k in range(240)])
    got = corpus_pipeline.run(spark, folder).collect()
    ids = Counter((r.doc_id, r.piece) for r in got)
    kept = {r.doc_id for r in got}
    assert not kept & {1000, 1001} and all(k % 4 for k in kept if k is not None and k < 240) and len(kept) > 120
    assert max(ids.values()) <= 2 and len({(r.sequence_id, r.doc_id) for r in got}) == len(got)


def test_stages_take_empty_tables(spark):
    folder = tables(spark, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_identical_rows_leave_one(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "a  b", "x"), (3, "c", "x"), (3, "c", "x"), (3, "d", "x")]
    got = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, "a b"), (3, "c"), (3, "d")]


@pytest.mark.parametrize("step", [drop_near_duplicates, repeat_to_weights])
def test_texts_stay_where_they_lie(spark, step):
    words = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(words[(k * 37 + i * (k % 7 + 1)) % 400] for i in range(20 + k % 50)), "en", f"s{k % 3}", 0) for k in range(300)]
    docs = staged(spark.createDataFrame(rows, DOCS), "texts")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before, plan = spark.conf.get(threshold), io.StringIO()
    spark.conf.set(threshold, "4000")  # smaller than the texts
    try:
        kept = step(docs)
        with contextlib.redirect_stdout(plan):
            kept.explain()
    finally:
        spark.conf.set(threshold, before)
    assert kept.count() > 0 and kept.columns == docs.columns
    assert "BroadcastHashJoin" in plan.getvalue() and "SortMergeJoin" not in plan.getvalue()

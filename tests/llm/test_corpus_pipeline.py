"""The document pipeline on rows without an id and repeated rows. All texts are made up for the tests."""

from __future__ import annotations

import collections

import pytest

import corpus_pipeline
from keelson.llm import quality
from tests.llm.test_text_jobs import texts


def test_one_row_of_each_text_stays(spark, scratch, monkeypatch):
    monkeypatch.setattr(quality, "ACCEPTED", 0)  # this is about copies only
    own = texts(11, 24, 60)
    near = "changed " + own[0].partition(" ")[2]
    rows = [*enumerate(own[:20]), *enumerate(own[:5]), (None, own[20]), (None, own[21]), (None, own[21]), (7, own[22]), (None, near)]
    spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, n_chars int").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    kept = collections.Counter(row.text for row in docs.collect())
    first = kept.pop(near, 0) + kept.pop(own[0], 0)
    assert first == 1 and kept == collections.Counter(own[1:23])


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_with_clashing_names(spark, scratch, monkeypatch, empty):
    """Extra columns with the names that stages use inside, rows without an id or text, and a corpus without documents."""
    monkeypatch.setattr(quality, "ACCEPTED", 0)
    own = texts(13, 12, 40)
    own[3] += " someone@example.com 1.2.3.4"  # made up
    rows = [(i or None, text, 1, 5, "s", "m", "w", 0.5) for i, text in enumerate([*own, None, None, own[0]])]
    names = "doc_id long, text string, n_chars int, row_key int, spans string, masked string, whole string, score double"
    spark.createDataFrame([] if empty else rows, names).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = seen[name] = spark.read.parquet(f"{scratch}/{name}")
    masked = seen["personal_data"]
    assert masked.columns[:-1] == ["doc_id", "text", "n_chars", "row_key", "spans", "masked", "whole", "score"]
    assert masked.count() == (0 if empty else 13) and seen["packing"].where("start = 0").count() == masked.count()
    assert masked.where("row_key <> 5 OR spans <> 's' OR masked <> 'm'").count() == 0
    changed = masked.where("text LIKE '%<EMAIL> <IP>%'").collect()
    assert [row.n_chars == len(row.text) for row in changed] == [True] * (not empty)

"""The corpus pipeline on the smallest stored tables."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline


def test_each_stage_does_its_work(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.cache()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    assert sizes[1] > 0.6 * sizes[0] and max(Counter(r.doc_id for r in docs.collect()).values()) <= 2


def test_run_gives_full_shards(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    counts = Counter(r.shard for r in out.select("shard").collect())
    assert len(counts) == 40 and max(counts.values()) - min(counts.values()) <= 1


def test_odd_rows_and_clashing_names(spark, tmp_path):
    """Stages keep extra columns whatever their names, and take null and repeated rows."""
    extra = ["draw", "copies", "copy", "target", "perplexity", "limit", "kept", "loss", "size", "row", "whole", "part"]
    texts = [f"text number {k} " + " ".join(f"w{k}x{i}" for i in range(30)) for k in range(12)]
    rows = [(k, t, "en", "ab"[k % 2]) for k, t in enumerate(texts)] + [(3, texts[3], "en", "b")] * 3 + [
        (None, texts[5], None, None), (50, None, "en", "a"), (51, "", None, None), (52, "x", "de", "a")]
    rows = [(*r, *[f"{name} {k}" for name in extra]) for k, r in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in extra)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(k, 1, 0) for k in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[7]), (None, texts[8]), (2, "x")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    known = {tuple(r) for r in docs.collect()}
    for empty in (True, False):
        current = docs.limit(0) if empty else docs
        for name, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, str(tmp_path)).cache()
            assert current.columns == docs.columns
            assert {tuple(r) for r in current.collect()} <= known
            if name == "benchmark passages" and not empty:
                assert {r.doc_id for r in current.collect()} == {*range(12), None, 50, 51, 52} - {7, 8}
        last = corpus_pipeline.STAGES[-1][1](spark, current, str(tmp_path))
        assert last.columns == [*docs.columns, "shard", "slot"] and last.count() == current.count()

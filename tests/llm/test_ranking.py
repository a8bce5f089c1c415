"""Ranked search against scoring every made-up document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from barwright.llm import jobs, ranking


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranks(docs, items, k):
    found = [(doc, Counter(terms(text))) for doc, text in docs]
    found = [f for f in found if f[1]]
    count, total = len(found), sum(sum(c.values()) for _, c in found)
    out = []
    for item, text in items:
        scores = []
        for doc, c in found:
            m = 25 + 75 * sum(c.values()) * count // total
            score = 0
            for t in terms(text):
                held = sum(t in other for _, other in found)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, r, None if none else doc, -score) for r, (score, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    docs = [(k, " ".join(f"w{x}" for x in rng.zipf(1.3, rng.integers(1, 300)) % 400)) for k in range(150)]
    docs += [(1000 + k, docs[k % 7][1]) for k in range(40)]  # many equal scores
    docs += [(2000, None), (2001, ""), (2002, "- ! \t"), (None, docs[3][1]), (2003, "Straße É-é W1,w1;W2 " * 2000), docs[5]]
    items = [(k, docs[k][1][:200].upper()) for k in range(12)] + [
        (50, "w1 w1 w2"), (51, None), (52, "nowhere"), (None, "straße é É"), (50, "w3")]
    return docs, items


@pytest.mark.parametrize("most_terms", [200_000, 300])
def test_ranks_equal_plain_scoring(spark, texts, most_terms):
    docs, items = texts
    out = ranking.search(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, query int")
                         .repartition(3), spark.createDataFrame(items, "item_id long, text string"), 10, most_terms)
    assert sorted((tuple(r) for r in out.collect()), key=str) == plain_ranks(docs, items, 10)


def test_documents_in_small_slices(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(ranking, "_SLICE", 7)
    out = ranking.search(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"), 3)
    assert sorted((tuple(r) for r in out.collect()), key=str) == plain_ranks(docs, items, 3)


def test_empty_tables(spark, texts, tmp_path):
    docs, items = (spark.createDataFrame(t, f"{n} long, text string") for t, n in zip(texts, ("doc_id", "item_id")))
    assert ranking.search(docs.limit(0), items).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert jobs.ranked_documents(spark, str(tmp_path)).count() == 0

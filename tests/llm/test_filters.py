"""Quality limits and benchmark passages on small made-up texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from barwright.llm import decontaminate, jobs, quality


def test_scores_are_a_distribution_and_follow_the_formula(spark):
    texts = ["abracadabra abraca", "abra cadabra", "dab"]
    rows = [(t, "x", k < 2) for k, t in enumerate(texts)]
    scores = {r.gram: r.score for r in
              quality.gram_scores(spark.createDataFrame(rows, "text string, lang string, trusted boolean")).collect()}
    levels = [Counter(g for t in texts[:2] for g in quality.grams(t).tolist())]
    for k in range(4, 0, -1):
        levels.append(Counter(g & ((1 << 12 * k) - 1) for g in levels[-1]))

    def discount(counts, n):
        by = Counter(counts.values())
        n = min(n, 3)
        if not by[1] or not by[n]:
            return 0.75 * n
        return max(0.1, min(n - 0.05, n - (n + 1) * by[1] / (by[1] + 2 * by[2]) * by[n + 1] / by[n]))

    def p(gram, k):
        if k == 0:
            return 1 / 4096
        counts = levels[5 - k]
        inside = {g: n for g, n in counts.items() if g >> 12 == gram >> 12}
        below = p(gram & ((1 << 12 * (k - 1)) - 1), k - 1)
        if not inside:
            return below
        total, n = sum(inside.values()), counts.get(gram, 0)
        return ((n - discount(counts, n)) if n else 0) / total + sum(
            discount(counts, m) for m in inside.values()) / total * below

    assert set(scores) == {g for t in texts for g in quality.grams(t).tolist()}
    for gram, score in scores.items():
        assert score == pytest.approx(math.log(p(gram, 5)))


def test_junk_is_rejected_and_clean_text_kept(spark, tmp_path):
    rng = np.random.default_rng(2)
    syllables = {"en": ["th", "er", "an", "ing", "on", "re"], "fr": ["eau", "oi", "ment", "le", "ou"]}

    def prose(lang, n):
        return " ".join("".join(rng.choice(syllables[lang], rng.integers(1, 4))) for _ in range(n)) + "."

    rows = [(i, prose(lang, int(rng.integers(3, 120))), lang) for i, lang in enumerate(["en", "fr"] * 200)]
    rows += [(1000 + i, prose("en", 60).replace(" ", "%%% $").upper(), "en") for i in range(20)]
    rows += [(2000, None, "en"), (2001, "", None), (2002, "Ж" * 50, "ru"), (None, "the er", None), (0, rows[0][1], "en")]
    spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, lang string, kept string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(300)] + [(1000, 0, 0), (None, 1, 0), (3, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    out = jobs.text_quality(spark, str(tmp_path)).collect()
    assert len(out) == len(rows)
    kept = {r.doc_id: r.kept for r in out}
    assert not any(kept[1000 + i] for i in range(20))
    assert np.mean([kept[i] for i in range(400)]) > 0.97
    assert kept[2000] and kept[2001] and kept[2002] and kept[None]


def test_a_rare_language_rejects_junk_too(spark):
    rng = np.random.default_rng(4)

    def prose(syllables, n):
        return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n)) + "."

    common, rare = ["th", "er", "an", "ing", "on", "re"], ["eau", "oi", "ment", "le", "ou"]
    rows = [(i, prose(common, 80), "en") for i in range(100)] + [(100 + i, prose(rare, 80), "fr") for i in range(8)]
    rows += [(200, prose(rare, 60).replace(" ", "%%% $").upper(), "fr"), (300, "only one", "it"), (301, "%%% $", "it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.filter("doc_id < 104 OR doc_id = 300").select("doc_id")
    out = {r.doc_id: r for r in quality.judge(docs, trusted).collect()}
    assert not out[200].kept
    assert all(out[k].kept for k in (*range(100, 108), 300, 301))
    assert all(r.limit for r in out.values())


def test_shards_add_up(spark):
    df = spark.createDataFrame([("abcabc", "x"), (None, "x"), ("abc", None)], "text string, lang string")
    scores = quality.gram_scores(spark.createDataFrame(
        [("abcabcab", "x", True)], "text string, lang string, trusted boolean")).cache()
    one, many = ([r.loss for r in quality.with_loss(df, scores, "text", "lang", "loss", n).collect()] for n in (100, 2))
    assert one == pytest.approx(many) and one[0] > 0 and one[1:] == [0, 0]


def test_passages_survive_replaced_words(spark, tmp_path):
    rng = np.random.default_rng(5)

    def words(n):
        return [f"v{k}" for k in rng.integers(0, 5000, n)]

    items = [words(n) for n in (15, 40, 57, 300, 7)] + [["too", "short"]]
    docs, expected = [(0, None), (1, ""), (2, " ".join(words(5000)))], set()
    for k, item in enumerate(items[:5]):
        for change in (0, 1, 2):
            if change and len(item) < 12:
                continue
            copy = list(item)
            for place in rng.choice(len(copy), change * len(copy) // 16, replace=False):
                copy[place] = "replaced"
            doc = 10 * (k + 1) + change
            docs.append((doc, "\n".join(words(rng.integers(0, 80)) + copy + words(30)).upper()))
            expected.add((doc, k))
    docs += [(90, " ".join(items[2][:11] + words(40))), (91, "too short"), (92, " ".join(items[3][100:114])),
             (None, " ".join(items[0])), (10, docs[3][1])]
    expected |= {(92, 3), (None, 0), (91, 5)}
    bench = [(k, " ".join(i)) for k, i in enumerate(items)] + [(None, None), (77, "")]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = [(r.doc_id, r.item_id) for r in jobs.benchmark_passages(spark, str(tmp_path)).collect()]
    assert set(out) == expected
    assert out.count((10, 0)) == 2


def test_regularly_replaced_words_hide_no_passage(spark):
    item = [f"w{k}" for k in range(60)]
    docs = [(10 * every + first, " ".join("other" if k % every == first else w for k, w in enumerate(item)))
            for every in range(5, 13) for first in (0, 3)]
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {d for d, _ in docs}


def test_short_items_are_found_with_a_replaced_word(spark):
    items = [[f"i{n}x{k}" for k in range(n)] for n in range(1, 18)]
    docs = []
    for item in items:
        n = len(item)
        for replaced in [None, *range(n)]:
            copy = ["other" if k == replaced else w for k, w in enumerate(item)]
            docs.append((100 * n + (99 if replaced is None else replaced), " ".join(["x", *copy, "y"])))
    bench = spark.createDataFrame([(None if len(i) == 9 else len(i), " ".join(i)) for i in items], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert {f for f in found if f[0] < 1400} == {(d, None if d // 100 == 9 else d // 100) for d, _ in docs
                                                if d < 1400 and (d >= 500 or d % 100 == 99)}
    assert {(1499, 14), (1599, 15), (1699, 16), (1799, 17)} <= found


def test_passages_of_an_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(docs, none).count() == 0
    assert decontaminate.find_passages(docs.limit(0), none).count() == 0

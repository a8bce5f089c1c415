"""Spelling variants against comparing all pairs of made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from barwright.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def plain_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdé", k=rng.randint(5, 12))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "abababab", "babababa"]
    words = []
    for word in base:
        for _ in range(12):  # words some edits away
            letters = list(word)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(letters))
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "ü", "z"])
            words += ["".join(letters)] * rng.choice([1, 5, 6, 25, 150])
    words += ["longer" * 300] * 5 + ["longer" * 299 + "longr"] * 30 + ["Longer" * 299 + "LONG"] * 5  # very long runs
    words += ["chains"] * 5 + ["chainss"] * 25 + ["chainsss"] * 125 + ["chaainsss"] * 625
    rng.shuffle(words)
    return [" ".join(words[k:k + 50]) for k in range(0, len(words), 50)] + [None, "", "12 - ×", "few few"]


def test_variants_equal_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "_HELD", 100)
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    assert {tuple(r) for r in spelling.variants(docs).collect()} == plain_variants(texts)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0

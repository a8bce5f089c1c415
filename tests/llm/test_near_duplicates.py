"""Near-duplicate groups against all pairs of small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from barwright.llm import jobs, near_duplicates
from barwright.llm.components import components


def plain_groups(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                group[root(a)] = root(b)
    first = {}
    for k, (doc, _) in enumerate(rows):
        if doc is not None:
            first[root(k)] = min(first.get(root(k), doc), doc)
    return {(doc, len(sets[k]), first.get(root(k)) if sets[k] else doc) for k, (doc, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one"), (1004, "ONE"), (1005, "a b c"), (1006, "A b\nc"),
            (None, "a b c"), (1007, "a b"), (1008, "same " * 300), (1009, "same " * 50)]
    doc = 0
    for size in (6, 9, 14, 25, 60, 150, 400, 2500):
        base = [f"w{k}" for k in rng.integers(0, 10_000, size)]
        for copy in range(22 if size < 1000 else 6):  # from exact copies to rewritten ones
            changed = list(base)
            for place in rng.choice(size, int(size * (copy % 11) * 0.012), replace=False):
                changed[place] = f"x{rng.integers(0, 10_000)}"
            rows.append((doc, " ".join(changed[:size - copy % 3])))
            doc += 1
    return rows + [rows[20], (20_000_000_000_000_001, rows[20][1])]


@pytest.mark.parametrize("group", [1000, 3])
def test_groups_equal_all_pairs(spark, texts, tmp_path, monkeypatch, group):
    monkeypatch.setattr(near_duplicates, "_GROUP", group)
    spark.createDataFrame([(*t, 1, 2) for t in texts], "doc_id long, text string, component int, set_id int") \
        .repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    out = jobs.near_duplicate_groups(spark, str(tmp_path)).collect()
    assert len(out) == len(texts)
    assert {tuple(r) for r in out} == plain_groups(texts, 4, 85)


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(3)
    for percent in (80, 85):
        starts = near_duplicates.size_bands(percent)
        for _ in range(3000):
            size = int(rng.integers(2, 300))
            a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            more = int(rng.integers(0, size * (100 - percent) // percent + 1))
            less = rng.integers(0, more + 1)
            b = np.unique(np.concatenate([a[rng.permutation(size)[less:]], rng.integers(0, 2**63, more - less).astype(np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= percent * len(np.union1d(a, b)):
                if len(a) == len(b) == shared:
                    continue  # equal sets need no key
                (keys_a, spare_a), (keys_b, spare_b) = (near_duplicates.block_keys(x, percent, starts) for x in (a, b))
                _, at_a, at_b = np.intersect1d(keys_a, keys_b, return_indices=True)
                # In one band, more blocks are equal than either set may leave out.
                assert any((spare_a[at_a] % 2 == band).sum() > max(spare_a[spare_a % 2 == band].max(initial=0),
                                                                   spare_b[spare_b % 2 == band].max(initial=0)) // 2
                           for band in (0, 1))


def test_one_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = [r.doc_id for r in near_duplicates.keep_one(docs).collect()]
    groups = plain_groups(texts, 5, 80)
    assert sorted(d for d in kept if d is not None) == sorted({c for d, n, c in groups if c is not None})
    assert near_duplicates.keep_one(docs.limit(0)).count() == 0


def test_repeated_ids_lose_no_text(spark):
    text = {k: " ".join(f"{k}{i}" for i in range(40)) for k in "abcd"}
    rows = [(1, text["a"]), (2, text["a"] + " more"), (2, text["b"]), (3, text["c"]), (3, text["d"]), (3, text["d"]),
            (3, text["d"] + " more"), (4, text["b"])]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text[0]) for r in kept) == [(1, "a"), (2, "b"), (3, "c"), (3, "d")]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 200), (150, 200)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 150: 100, 200: 100}

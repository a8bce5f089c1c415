"""Shards, mixes and fingerprints against plain versions on small made-up texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from math import comb
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import fingerprints, jobs, mixing, shards

SCHEMA = "doc_id long, text string, source string, shard string, draw string"


def write(spark, path, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{k}" for k in rng.integers(0, 400, rng.integers(1, 90))),
             ["hot", "b", "c", None, "é"][0 if i % 3 else i // 3 % 5], "x", "y") for i in range(700)]
    rows += [(None, None, None, None, None), (701, "", "empty", "x", "y"), (702, "lone", "b", "x", "y"),
             (5, rows[5][1], rows[5][2], "x", "y"), (703, rows[5][1], "b", "x", "y"),
             (704, "long text " * 40_000, "hot", "x", "y")]
    return write(spark, tmp_path_factory.mktemp("allocation"), rows), rows


def test_shards_are_exact_and_gapless(spark, folder):
    path, rows = folder
    out = jobs.random_shards(spark, path).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert len(out) == len(rows) and sorted(slots) == list(range(40))
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == \
        Counter((i, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t, *_ in rows)


def test_blocks_fill_shards_and_repeat_alike(spark):
    df = spark.range(1000).repartition(7).withColumn("slot", F.lit("old"))
    out = shards.shuffle_into_shards(df.coalesce(3), 3, seed=1, rows_per_block=50).orderBy("shard", "slot")
    got = [(r.shard, r.slot) for r in out.collect()]
    assert got == [(s, k) for s, n in ((0, 334), (1, 333), (2, 333)) for k in range(n)]
    assert shards.shuffle_into_shards(df.limit(0), 4).count() == 0


def test_counts_follow_the_hypergeometric_law():
    starts, sizes = np.array([0, 30, 30, 90, 120]), np.array([40, 40, 40])
    seen = []
    for seed in range(2000):
        matrix = np.array([shards.partition_counts(p, starts, sizes, seed) for p in range(4)])
        assert (matrix.sum(0) == sizes).all() and (matrix.sum(1) == np.diff(starts)).all()
        seen.append(matrix[0, 0])
    assert abs(np.mean(seen) - 10) < 0.2
    assert abs(np.var(seen) - 30 * (1 / 3) * (2 / 3) * 90 / 119) < 0.6


def test_single_counts_follow_the_exact_law():
    rng = np.random.default_rng(8)
    for size, others, drawn in ((7, 5, 6), (1, 9, 3), (40, 3, 41), (300, 700, 100), (5, 0, 3), (0, 4, 2), (0, 0, 0)):
        total = comb(size + others, drawn)
        law = {k: comb(size, k) * comb(others, drawn - k) / total for k in range(min(size, drawn) + 1) if drawn - k <= others}
        seen = Counter(shards._draw_count(rng, size, others, drawn) for _ in range(4000))
        assert set(seen) <= set(law)
        assert all(abs(seen[k] / 4000 - p) < 4.5 * (p * (1 - p) / 4000) ** 0.5 + 1e-9 for k, p in law.items())


def test_draw_counts_beyond_a_billion():
    sizes = np.array([2_000_000_000, 1_000_000_000, 5])
    drawn = shards.draw_counts(np.random.default_rng(0), sizes, 600_000_000)
    assert drawn.sum() == 600_000_000 and (drawn <= sizes).all()
    assert abs(drawn[0] - 400_000_000) < 200_000


def plain_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, target, open_ = share * sum(sizes.values()), {}, set(order)
    while open_:
        left = total - sum(target.values())
        over = [s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > most * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            open_.remove(s)
    return target


def test_mix_meets_the_water_filling_targets(spark, folder):
    path, rows = folder
    out = jobs.source_mix(spark, path).collect()
    assert len(out) == len(rows)
    sizes, taken, largest = Counter(), Counter(), Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    for r in out:
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
    expected = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for r in out:
        assert r.target == pytest.approx(expected[r.source])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= largest[source] / 2 + 1
    again = jobs.source_mix(spark, path).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_equal_rows_are_taken_in_part(spark, tmp_path):
    rows = [(1, "ten words " * 5, "a", None, None)] * 400 + [(2, "a few words more", "b", None, None)] * 300
    out = jobs.source_mix(spark, write(spark, tmp_path, rows)).collect()
    for source in "ab":
        own = [r for r in out if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.1)


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "source string, size long, draw long")
    assert mixing.repetitions(empty, mixing.targets(empty, (1,), 1.5, 2)).count() == 0


def test_fingerprints_and_edits(spark, folder):
    path, rows = folder
    out = jobs.text_fingerprints(spark, path).collect()
    assert len(out) == len(rows)
    ordered = sorted(((i, t or "") for i, t, *_ in rows if i != 5 and i is not None))
    following = {i: ordered[(k + 1) % len(ordered)][1] for k, (i, _) in enumerate(ordered)}
    texts, prints = dict(ordered), defaultdict(set)
    for r in out:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 and len(r.fingerprint) == 16
        assert (r.n_near is not None) == (r.doc_id is not None and r.doc_id % 50 == 0)
        if r.doc_id in following and r.doc_id not in (4, 704):
            text, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
            edited = text[:len(text) - half] + following[r.doc_id][:half]
            assert r.edited_sha256 == sha256(edited.encode()).hexdigest()
            prints[text].add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    last = next(r for r in out if r.doc_id is None)  # null ids come last; then follows the first
    assert last.edited_sha256 == sha256(b"").hexdigest()
    long = [r for r in out if r.n_chars > 200]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.1


def test_fingerprint_equals_plain_votes(spark):
    text = " ".join(f"t{k % 37}" for k in range(90_001))
    df = spark.createDataFrame([(text,), ("one",), (None,)], "text string")
    got = [r.f for r in fingerprints.add_fingerprints(df, {"f": "text"}).collect()]
    pairs = spark.sql(
        "SELECT xxhash64(xxhash64(concat('t', k)), xxhash64(concat('t', (k + 1) % 37))) h, k FROM "
        "(SELECT explode(sequence(0, 36)) k)").collect()
    hashes = {r.k: r.h & (2**64 - 1) for r in pairs}
    votes = Counter(k % 37 for k in range(90_000))
    near = 0
    for bit in range(64):
        ones = sum(n for k, n in votes.items() if hashes[k] >> bit & 1)
        near |= (ones * 2 > 90_001) << bit
    assert near == got[0] & (2**64 - 1)
    assert got[2] == 0 and got[1] != 0


def test_near_fingerprints_find_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(-2**62, 2**62, 60)]
    values = base + [b ^ int(sum(1 << int(k) for k in rng.choice(62, d, replace=False)))
                     for b in base for d in (1, 3, 4)]
    df = spark.createDataFrame([(v,) for v in values + base[:3] + [None]], "fingerprint long")
    got = {(r.query, r.near) for r in fingerprints.near_fingerprints(df, df).collect()}
    expected = {(a, b) for a in values for b in values if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    assert got == expected

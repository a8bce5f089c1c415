"""Line rules against plain counting on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from barwright.llm import jobs, line_rules

COLUMNS = "doc_id long, text string, source string, rules string, host string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)


def prose(seed, words=60):
    return "\n".join(" ".join(f"w{seed}x{line}x{k}" for k in range(10)) for line in range(words // 10))


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", " \n\t\n", "a b a b a b a b", "One line\none line\nOne line\r\nOne line\r", "x y é ü\n\n#*$%&|<>", "a",
           "Same Same same " * 20_000, "\n".join(["Menu  Home", *[prose("long", 60)] * 2])]
    texts = [(k, t, "odd") for k, t in enumerate(odd)]
    texts += [(100 + k, "Menu Home About Us\n" + prose(k), "site") for k in range(30)]  # boilerplate over own text
    texts += [(200 + k, "\n".join(["menu home  about us"] * 18 + [f"only this {k}"]), "site") for k in range(4)]
    texts += [(300 + k, prose("copied"), "site") for k in range(60)] + [(None, prose("copied"), None), (300, prose("copied"), "site")]
    return [(*t, "old", "clash") for t in texts]


def test_measures_equal_plain_counting(spark, rows, tmp_path):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    out = jobs.line_quality(spark, str(tmp_path)).collect()
    assert sorted(map(str, (tuple(r)[:7] for r in out))) == sorted(str((d, *plain(t))) for d, t, *_ in rows)
    assert not any(r.kept for r in out if r.base_failed)


def test_common_lines_go_and_depleted_texts_are_rejected(spark, rows):
    out = line_rules.clean_lines(spark.createDataFrame(rows, COLUMNS), least_words=10, most_repeated=1.0).collect()
    assert len(out) == len(rows)
    by_id = {r.doc_id: r for r in out}
    assert by_id[105].text == prose(5) and by_id[105].rules.kept and by_id[105].host == "clash"
    assert by_id[200].text == "only this 0" and by_id[200].rules.words_left == 3 and not by_id[200].rules.kept
    assert by_id[310].text == prose("copied") and by_id[310].rules.kept  # copies are one document
    assert by_id[0].text is None and by_id[8].text.startswith("Menu  Home")


def test_no_documents(spark, rows):
    empty = spark.createDataFrame(rows[:1], COLUMNS).limit(0)
    assert line_rules.clean_lines(empty).count() == 0

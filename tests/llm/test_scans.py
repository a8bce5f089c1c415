"""Secret and licence scans.  All credentials below are made up for the tests."""

from __future__ import annotations

import os
import re
from hashlib import sha256

import pytest

from barwright.llm import jobs, licences, secrets

AKIA = "AKIA" + "Q7ZL4XW2M8RT5VBN"  # made up
KEY = "x9Kq2LmZr7TbW4vYc1NdHs8Ge3Uj"  # made up
TEXTS = [
    None, "", "plain words only",
    f'a "token" : "abcdef12" and PASSWORD=short1 and api_key=abc',
    f"é {AKIA} x deadbeefdeadbeefdeadbeef0 {KEY}",
    "SECRET: token: abcdefgh", "toKen=abcdef123",
    "uuid 123e4567-e89b-12d3-a456-426614174000 some_plain_identifier_name",
    "word " * 30_000 + "passwd = hunter22",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scan"))
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "clash")]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string").write.parquet(
        f"{path}/documents.parquet")
    return path


def brute_spans(text):
    kinds = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": 6, "access": 20, "hex": 24}
    out = []
    for rank, (kind, pattern) in enumerate(kinds.items()):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= least[kind]:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(out)]


def test_base_spans_equal_the_plain_patterns(spark, folder):
    rows = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        expected = brute_spans(text)
        assert rows[i].base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(rows[i].spans.split(","))
    assert rows[4].n_access == 1 and rows[4].n_hex == 1 and rows[4].n_random == 1
    assert f"random:{TEXTS[4].index(KEY)}:{TEXTS[4].index(KEY) + len(KEY)}" in rows[4].spans
    assert rows[7].spans == "" and rows[2].spans == ""


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return secrets._encoding(file.read())


def test_digests_and_names_are_no_secrets(encoding):
    assert secrets.is_known("a" * 8 + "0123456789abcdef01234567")
    for name in ("some-plain-identifier-name-42", "SOME_PLAIN_IDENTIFIER_NAME", "internationalization"):
        assert secrets.spans_of(name, encoding, 2.0) == []
    assert not secrets.is_known(KEY)


@pytest.mark.parametrize("key", [  # made up
    "qzjxwvkpfyhgbtmrdlcnsqxzvkwjhpfy", "QZJXWVKPFYHGBTMRDLCNSQXZVKWJHPFY", "XKQZV-WJPFH-GQBXT-MZRVD-LKCNQ"])
def test_random_letters_of_one_case_are_found(encoding, key):
    assert secrets.spans_of(f"see {key} there", encoding, 2.0) == [{"kind": "random", "start": 4, "end": 4 + len(key)}]


def test_licence_places(spark, tmp_path):
    texts = [None, "", "Released under the MIT License.",
             "GNU General\nPublic-LICENSE, apache license; Lesser General Public License",
             "the mitlicense éMIT license", "Licensed under CC BY-NC 4.0.",
             "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND MPL-2.0\ncode"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.licence_statements(spark, str(tmp_path)).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = word.findall(lowered)
        starts = [(k, label) for phrase, label in licences.BASE_PHRASES.items()
                  for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(starts))
        assert r.first_word == min((k for k, _ in starts), default=None)
        assert r.last_word == max((k for k, _ in starts), default=None)
        assert r.base_labels == ",".join(sorted({label for _, label in starts}))
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert rows[3].labels == "apache,gpl,lgpl"
    assert rows[5].labels == "cc-by,cc-by-nc" and rows[5].score == 0.9
    assert rows[6].labels == "gpl,mit,mpl" and rows[6].score == 0.5


def test_expressions():
    assert licences.postfix("MIT OR Apache-2.0 AND BSD-3-Clause") == \
        ["MIT", "Apache-2.0", "BSD-3-Clause", "and", "or"]
    assert licences.evaluate("GPL-2.0-only WITH Classpath-exception-2.0")["strictness"] == \
        pytest.approx(0.525)
    assert licences.evaluate("(MIT") is None and licences.evaluate("") is None
    assert licences.evaluate("MIT */ int main")["labels"] == ["mit"]

"""Secrets in texts: assigned passwords and keys, access key ids, long hex
strings, and random strings given away by their token count.

A subword vocabulary packs natural language into few tokens, so ordinary words
have many characters per token; a random string has few.  Runs of key
characters with a low ratio are therefore reported, unless they are known
digests (hex of a digest's length, UUIDs) or numbers.  Names made of plain words
need no rule of their own: their ratio is high.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/=_-]{20,}")

# Hex lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
_ALL_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_NUMBER = re.compile(r"[0-9+/=_-]+")

# How the vocabulary's byte pairs are applied: the split of a text into pieces.
_PIECES = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("vocabulary", pat_str=_PIECES, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def is_known(run: str) -> bool:
    """Whether a run of key characters is a digest or a number."""
    return bool(len(run) in _DIGEST_LENGTHS and _ALL_HEX.fullmatch(run)
                or _UUID.fullmatch(run) or _NUMBER.fullmatch(run))


def spans_of(text: str, encoding: tiktoken.Encoding, max_ratio: float) -> list[dict]:
    """All spans of one text by start, then kind in the order of ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base = sorted(found, reverse=True)
    covered = 0  # the furthest end of the base spans that start before a run's end
    for m in _RUN.finditer(text):
        start, end = m.span()
        while base and base[-1][0] < end:
            covered = max(covered, base.pop()[2])
        if covered > start or is_known(m[0]):
            continue
        if end - start <= max_ratio * len(encoding.encode_ordinary(m[0])):
            found.append((start, 3, end))
    return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)]


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets",
                 vocabulary: str | None = None, max_ratio: float = 2.0) -> DataFrame:
    """Add the column ``into``: the spans of all secrets in ``text``.

    Spans count code points from 0, the end is exclusive.  A null or empty text
    has an empty list; an earlier column named ``into`` is replaced; rows and
    other columns stay as they are.

    ``vocabulary`` is the file of a byte-pair vocabulary (lines of a
    base64-coded token and its rank), by default ``byte_bpe_50k.tiktoken`` in
    the folder TOKENIZER_DIR.  It is read once and sent to the executors; a
    vocabulary of 50,000 tokens has less than 1 MB.  ``max_ratio`` is the
    largest number of characters per token of a random string: base64 and
    mixed keys have 1.1 to 1.8, words 2 and more.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([spans_of(t.as_py() or "", encoding, max_ratio) for t in texts], _SPANS)

    return docs.withColumn(into, spans(F.col(text)))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

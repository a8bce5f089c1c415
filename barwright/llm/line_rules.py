"""Quality rules for texts, the lines that a host repeats across documents among them.

Menus, notices and other boilerplate stand as equal lines in many documents of
one host.  Every normalised line is hashed, and the different documents that
hold it are counted for each host.  Lines above the limit are removed, and a
document that has little left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barwright.llm.words import WordHashes, small, windows
from barwright.session import saved

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"

MEASURES = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
            "words_left:long,text:string>")
_MEASURES = pa.struct([(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                       "n_repeat_words", "words_left")] + [("text", pa.string())])


def line_hash(line: bytes) -> int | None:
    """Hash of a line in lower case (A-Z) with single spaces; None without words."""
    words = line.lower().split()
    return xxh3_64_intdigest(b" ".join(words)) - (1 << 63) if words else None


def _repeated(words: np.ndarray) -> int:
    """Words that stand in a window of three words found twice or more."""
    found = windows(words, (0, 1, 2))
    order = np.argsort(found, kind="stable")
    equal = found[order][1:] == found[order][:-1]
    twice = np.zeros(len(found), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3 if len(found) else 0):
        covered[k:k + len(found)] |= twice
    return int(covered.sum())


def measure(text: str, common: frozenset[int], hashes: WordHashes) -> dict:
    """All measures of one text, and the text without its ``common`` lines."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = data.split(b"\n")
    filled = [line for line in lines if line.strip()]
    left = [line for line in lines if line_hash(line) not in common] if common else lines
    removed = len(left) < len(lines)
    return {
        "n_words": len(words), "word_chars": len(text) - sum(map(text.count, _SPACES)),
        "n_symbols": sum(map(text.count, _SYMBOLS)), "n_dup_lines": len(filled) - len(set(filled)),
        "n_repeat_words": _repeated(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))),
        "words_left": sum(len(line.split()) for line in left) if removed else len(words),
        "text": b"\n".join(left).decode("utf-8", "replace") if removed else text,
    }


def common_lines(docs: DataFrame, host: str, share: float, least: int) -> DataFrame:
    """``host, line`` for every line that stands in more than ``share`` of the
    host's different documents, and in more than ``least`` of them.

    Documents with the same smallest line hash count as one, so copies and most
    near copies don't make the lines of one document common.  A host has at most
    ``1 / share`` times as many common lines as its average document has lines.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({line_hash(x) for x in t.as_py().encode("utf-8", "replace").split(b"\n")} - {None})
                     for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "host": batch["host"].take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))),
                "doc": pa.array([f[0] for f in found for _ in f], pa.int64()),
                "line": pa.array([x for f in found for x in f], pa.int64())})

    texts = docs.select(F.col(host).cast("string").alias("host"), "text").filter("text IS NOT NULL")
    seen = saved(texts.mapInArrow(lines, "host string, doc long, line long").distinct(), "lines")
    sizes = seen.select("host", "doc").distinct().groupBy(F.col("host").alias("of")).agg(F.count("*").alias("docs"))
    return (seen.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") > least)
            .join(small(saved(sizes, "hosts"), 48), F.col("host").eqNullSafe(F.col("of")))
            .filter(F.col("n") > share * F.col("docs")).select("host", "line"))


def clean_lines(docs: DataFrame, host: str = "source", share: float = 0.05, least: int = 20,
                least_words: int = 50, most_repeated: float = 0.5, least_left: float = 0.3) -> DataFrame:
    """Replace ``text`` by the text without common lines and add the column
    ``rules``, replacing one of that name; rows and other columns stay.

    ``rules`` has ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in repeated windows of
    three), ``words_left``, ``failed`` and ``kept``.  A text fails with fewer than
    ``least_words`` words, or when more than ``most_repeated`` of its words are
    repeated.  It is kept if it doesn't fail and common lines leave it at least
    ``least_left`` of its words.

    A line is common when more than ``share`` of the host's different documents,
    and more than ``least``, hold it; letter case of A-Z and spacing don't count.
    Null hosts are one host.  A null text stays null and measures like an empty
    one, which fails.  Repeated rows count once and are all judged.
    """
    found = saved(common_lines(docs, host, share, least), "common_lines")
    # Hosts have few common lines each, so every host's go with its documents.
    hosts = found.groupBy(F.col("host").alias("__host")).agg(F.collect_list("line").alias("__common"))

    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array, common: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array([measure(t.as_py() or "", frozenset(c.as_py() or ()), hashes)
                         for t, c in zip(texts, common)], _MEASURES)

    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"),
                      F.col(host).cast("string").alias("__own"), F.col("text").alias("__text"))
    judged = (own.join(small(saved(hosts, "common_lines"), 4096), F.col("__own").eqNullSafe(F.col("__host")), "left")
              .withColumn("__rules", measures("__text", "__common")))
    r = F.col("__rules")
    failed = (r.n_words < least_words) | (r.n_repeat_words > most_repeated * r.n_words)
    kept = ~failed & (r.words_left >= least_left * r.n_words)
    rules = F.struct(*[r[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                               "words_left")], failed.alias("failed"), kept.alias("kept"))
    return judged.select(*[F.when(F.col("__text").isNotNull(), r.text).alias("text") if c == "text"
                           else F.col("__row")[c].alias(c) for c in docs.columns if c != "rules"], rules.alias("rules"))

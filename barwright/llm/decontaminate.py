"""Benchmark passages in documents, found by spaced seeds.

A seed is a mask over neighbouring words that ignores some of them, so a passage
is still found when single words were replaced.  Hashes of all masked windows of
the benchmark are joined with those of the documents, and the words around each
hit are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.words import WordHashes, windows
from barwright.session import saved

# Places of the words that count, for four masks over 12 words.  The last one
# ignores words that are 6 apart, as when every sixth word was replaced.
MASKS = ((0, 1, 2, 4, 7, 9, 10, 11), (0, 1, 3, 5, 6, 8, 10, 11), (0, 2, 3, 4, 6, 7, 9, 11), (0, 1, 3, 4, 6, 7, 9, 11))
SPAN = 12
_REPLACEABLE = 5  # words of the shortest item in which one may be replaced
_FILTER_WORDS = 1 << 20  # of 64 bits: 8 MB, whatever the size of the benchmark


def _masks(lengths: list[int]) -> list[tuple[int, ...]]:
    """The spaced masks, and own ones for every length of a short item: three that
    each ignore every third word, so that one of them ignores a replaced word."""
    own = [tuple(k for k in range(n) if n < _REPLACEABLE or k % 3 != ignored)
           for n in lengths for ignored in (range(3) if n >= _REPLACEABLE else (0,))]
    return [*MASKS, *own]


def _item_windows(longest: int):
    """Seeds of the items; up to ``longest`` words, an item must match as a whole."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = hashes.of(text)
                short = len(words) <= longest
                for mask in _masks([len(words)])[len(MASKS):] if short else MASKS:
                    found = windows(words, mask).view(np.int64)[:1 if short else None]
                    yield pd.DataFrame({"item_id": item, "seed": found, "at": np.arange(len(found))})
    return rows


def _probes(seeds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Two places (word, bit) of each seed in the filter."""
    seeds = seeds.view(np.uint64)
    return [((seeds >> np.uint64(s)) & np.uint64(_FILTER_WORDS - 1), (seeds >> np.uint64(s + 20)) & np.uint64(63))
            for s in (0, 30)]


def _bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for word, bit in _probes(batch["seed"].to_numpy()):
            yield pd.DataFrame({"word": word.astype(np.int64), "bits": (np.uint64(1) << bit).view(np.int64)})


def _best_stretch(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch with the most equal words, where each
    different word costs as much as three equal ones earn."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -3))])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    return int(total[:end + 1].argmin()), end


def find_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = 13,
                  shortest_item: int = 1) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) in ``docs`` (``doc_id,
    text``): one row for each document and item, ``doc_id, item_id, first_word,
    n_words, n_same``, its longest overlap.

    An overlap has ``least_words`` equal words, and at most one replaced word for
    every three equal ones.  Items with no more words than that must be there as a
    whole, with one replaced word at most, and with none in items of fewer than
    five words.  Items of fewer than ``shortest_item`` words match nothing; null and
    empty texts hold no passage.  Repeated documents give repeated results, repeated
    items don't; items without an id are one item.

    A filter of 8 MB with the benchmark's seeds keeps other windows from being
    shuffled; hits are then joined exactly, so the benchmark may be of any size.
    """
    spark = docs.sparkSession
    size = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    # Ids pass through Python as text, where integers next to nulls would lose digits.
    listed = saved(benchmark.select(F.col("item_id").alias("id"), "text").filter(size >= shortest_item)
                   .withColumn("item_id", F.monotonically_increasing_id().cast("string")), "items")
    items = listed.select("item_id", "text")
    lengths = sorted(r[0] for r in items.select(size.alias("n")).filter((F.col("n") > 0) & (F.col("n") <= least_words))
                     .distinct().collect())
    masks = _masks(lengths)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    seeds = saved(items.mapInPandas(_item_windows(least_words), "item_id string, seed long, at long"), "seeds")
    bits = (seeds.select("seed").mapInPandas(_bits, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(_FILTER_WORDS, np.uint64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    sent = spark.sparkContext.broadcast(table)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, known = WordHashes(), sent.value
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = hashes.of(text)
                seed, at = [], []
                for mask in masks:
                    found = windows(words, mask)
                    ok = np.ones(len(found), bool)
                    for word, bit in _probes(found):
                        ok &= (known[word] >> bit & np.uint64(1)).astype(bool)
                    place = np.flatnonzero(ok)
                    seed.append(found[place].view(np.int64))
                    at.append(place)
                seed, at = np.concatenate(seed), np.concatenate(at)
                if len(seed):
                    out.append((doc, words.view(np.int64), seed, at))
            yield pd.DataFrame(out, columns=["doc_id", "words", "seed", "at"])

    held = saved(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        hits, "doc_id string, words array<long>, seed array<long>, at array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "hits")
    found = held.select("row", F.explode(F.arrays_zip("seed", "at")).alias("hit"))
    aligned = (found.select("row", F.col("hit.seed").alias("seed"), F.col("hit.at").alias("place"))
               .join(seeds, "seed").select("row", "item_id", (F.col("place") - F.col("at")).alias("shift")).distinct())

    def item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"item_id": batch["item_id"],
                                "item": [hashes.of(t).view(np.int64) for t in batch["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, doc, item_id, shift, words, item in batch.itertuples(index=False, name=None):
                first = max(0, shift)
                skipped = first - shift
                length = min(len(item) - skipped, len(words))
                same = np.asarray(words[:length]) == np.asarray(item[skipped:skipped + length])
                whole = len(item) <= least_words
                start, end = (0, len(same)) if whole else _best_stretch(same)
                n_same = int(same[start:end].sum())
                if n_same >= (len(item) - (len(item) >= _REPLACEABLE) if whole else least_words):
                    out.append((row, doc, item_id, first + start, end - start, n_same))
            yield pd.DataFrame(out, columns=["row", "doc_id", "item_id", "first_word", "n_words", "n_same"])

    item_table = items.mapInPandas(item_words, "item_id string, item array<long>")
    near = F.slice("words", F.greatest(F.lit(0), F.col("shift")).cast("int") + 1, F.size("item"))
    pairs = (aligned.join(held.select("row", "doc_id", "words"), "row").join(item_table, "item_id")
             .select("row", "doc_id", "item_id", "shift", near.alias("words"), "item"))
    passages = pairs.mapInPandas(compare, "row long, doc_id string, item_id string, "
                                          "first_word long, n_words long, n_same long")
    best = F.max(F.struct("n_same", "n_words", (-F.col("first_word")).alias("back"))).alias("best")
    return (passages.join(listed.select("item_id", "id"), "item_id").groupBy("row", "doc_id", "id").agg(best)
            .select(F.col("doc_id").cast(doc_type), F.col("id").alias("item_id"),
                    (-F.col("best.back")).alias("first_word"),
                    F.col("best.n_words").alias("n_words"), F.col("best.n_same").alias("n_same")))

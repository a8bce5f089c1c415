"""Text quality by an interpolated modified Kneser-Ney model of characters.

The model of each language is counted over all trusted texts, and gives every
document a perplexity per character; what no trusted text of the language looks
like is rejected.  Five-character grams keep the model small enough to count
exactly while it still knows spelling, punctuation and spacing.

A gram is a long of five 12-bit characters, so contexts and shorter grams are
bit shifts, and all counts, discounts and interpolations are shuffled joins and
aggregates over grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.words import small
from barwright.session import saved

ORDER = 5
_WIDTH = 12
_SLICE = 1 << 20  # characters handled at once
_ROUNDING = 1e-6  # of a loss per character, as scores are added in 32 bits


def grams(text: str) -> np.ndarray:
    """The gram that ends at each character; before a text stand line feeds.
    Characters from U+0C00 on share 1023 codes."""
    points = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.where(points < 3072, points, 3072 + points % 1023)
    count = len(points) - ORDER + 1
    out = points[:count].copy()
    for k in range(1, ORDER):
        out = (out << _WIDTH) | points[k:k + count]
    return out


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each language's distinct grams in this task, with their trusted counts."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list] = {}
    held = 0

    def merge() -> None:
        for lang, parts in waiting.items():
            codes, counts = (np.concatenate(x) for x in zip(totals.get(lang, (np.zeros(0, np.int64),) * 2), *parts))
            unique, place = np.unique(codes, return_inverse=True)
            totals[lang] = unique, np.bincount(place, counts, len(unique)).astype(np.int64)
        waiting.clear()

    for batch in batches:
        for text, lang, trusted in zip(batch["text"], batch["lang"], batch["trusted"]):
            codes = grams(text)
            waiting.setdefault(lang, []).append((codes, np.full(len(codes), int(trusted))))
            held += len(codes)
            if held > _SLICE:
                merge()
                held = 0
    merge()
    for lang, (codes, counts) in totals.items():
        yield pd.DataFrame({"lang": lang, "gram": codes, "n": counts})


def _discounts(level: DataFrame) -> DataFrame:
    """The three discounts of each language, from how many grams occur 1 to 4
    times; 0.75 times the count's rank where too few grams are known."""
    seen = level.groupBy("lang").agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)])
    ratio = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))

    def discount(k: int) -> Column:
        value = k - (k + 1) * ratio * F.col(f"n{k + 1}") / F.col(f"n{k}")
        known = (F.col("n1") > 0) & (F.col(f"n{k}") > 0)
        return F.when(known, F.greatest(F.lit(0.1), F.least(F.lit(k - 0.05), value))).otherwise(0.75 * k)

    return seen.select(F.col("lang"), *[discount(k).alias(f"d{k}") for k in (1, 2, 3)])


def gram_scores(texts: DataFrame) -> DataFrame:
    """``lang, gram, score``: the log probability of the last character of every
    gram in ``texts``, given those before it.

    ``texts`` has ``text``, ``lang`` and ``trusted``; only trusted texts are
    counted, the grams of the others are looked up.
    """
    found = texts.select("text", "lang", "trusted").mapInPandas(_count_grams, "lang string, gram long, n long")
    levels = [saved(found.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")]
    for k in range(ORDER - 1, 0, -1):  # a shorter gram counts the characters seen before it
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (_WIDTH * k)) - 1))
        levels.append(levels[-1].groupBy("lang", shorter.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")))
    lower = None
    for k, level in enumerate(reversed(levels), 1):
        context = Window.partitionBy("lang", F.shiftright("gram", _WIDTH))
        ranks = {d: F.count_if(F.col("n") == d if d < 3 else F.col("n") >= 3).over(context) for d in (1, 2, 3)}
        level_discounts = small(saved(_discounts(level), "discounts"), 64)
        cut = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(
            F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        spread = F.col("d1") * F.col("m1") + F.col("d2") * F.col("m2") + F.col("d3") * F.col("m3")
        total = F.col("total")
        level = (level.select("lang", "gram", "n", F.sum("n").over(context).alias("total"),
                              *[rank.alias(f"m{d}") for d, rank in ranks.items()])
                 .join(level_discounts, "lang").select(
            "lang", "gram", F.when(total > 0, (F.col("n") - cut) / total).otherwise(0.0).alias("own"),
            F.when(total > 0, spread / total).otherwise(1.0).alias("rest")))
        if lower is None:
            level = level.withColumn("below", F.lit(1 / (1 << _WIDTH)))
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << (_WIDTH * (k - 1))) - 1))
            level = level.withColumn("shorter", shorter).join(
                lower.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("below")), ["lang", "shorter"])
        lower = level.select("lang", "gram", (F.col("own") + F.col("rest") * F.col("below")).alias("p"))
    return lower.select("lang", "gram", F.log("p").alias("score"))


def with_loss(docs: DataFrame, scores: DataFrame, text: str, lang: str, into: str,
              grams_per_shard: int = 4_000_000) -> DataFrame:
    """Add ``into``: minus the summed log probability of each text's characters.

    The scores are joined shard by shard: each holds at most ``grams_per_shard``
    grams (about 12 bytes each), is sent to the executors, and adds its part to
    every text's sum.
    """
    spark = docs.sparkSession
    shards = max(1, -(-scores.count() // grams_per_shard))

    def part(shard: int) -> Column:
        own = scores.filter(F.pmod(F.xxhash64("gram"), F.lit(shards)) == shard) if shards > 1 else scores
        rows = own.select("lang", "gram", F.col("score").cast("float")).toArrow().to_pandas()
        tables = {name: (g["gram"].to_numpy(), g["score"].to_numpy())
                  for name, g in rows.sort_values("gram").groupby("lang")}
        sent = spark.sparkContext.broadcast(tables)

        @F.pandas_udf("double")
        def loss(texts: pd.Series, langs: pd.Series) -> pd.Series:
            out = np.zeros(len(texts))
            for k, (t, name) in enumerate(zip(texts, langs)):
                known, values = sent.value.get(name, (None, None))
                if t and known is not None:
                    codes = grams(t)
                    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    out[k] = -values[place][known[place] == codes].sum(dtype=np.float64)
            return pd.Series(out)

        return loss(F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(lang), F.lit("")))

    return docs.withColumn(into, sum((part(k) for k in range(1, shards)), part(0)))


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, prior: int = 50) -> DataFrame:
    """Add ``perplexity`` (per character), ``limit`` and ``kept`` to documents
    with ``doc_id, text, lang``, replacing columns of those names.

    ``trusted`` lists the ``doc_id`` of trusted documents.  Half of their texts
    train the model; the other half, which it hasn't seen, sets each language's
    limit: its usual loss and a margin, which the given ``quantile`` of texts
    stay within.  The fewer texts a language has, the more its margin is that of
    all languages together.  A text counts as ``prior`` characters longer, at
    the language's usual loss, so that a few words are no reason to reject it.
    A language without any trusted text has nothing to be compared with and
    keeps all (``limit`` is null), and empty texts are kept; null languages are
    one language.
    """
    docs = docs.drop("perplexity", "limit", "kept")
    trusted = small(trusted.select("doc_id").filter("doc_id IS NOT NULL").distinct(), 16)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
    size, number = F.char_length("text"), F.xxhash64("text")
    good = texts.join(trusted, "doc_id", "left_semi").filter(size > 0)
    # Two texts are enough for a language to have one on either side.
    ends = small(saved(good.groupBy("lang").agg(F.min(number).alias("low"), F.max(number).alias("high")), "ends"), 64)
    trains = (number != F.col("low")) & ((number == F.col("high")) | (F.pmod(number, F.lit(2)) == 0))
    marked = texts.join(trusted.withColumn("listed", F.lit(True)), "doc_id", "left").join(ends, "lang", "left").withColumn(
        "trusted", F.coalesce(F.col("listed") & trains, F.lit(False)))
    scores = saved(gram_scores(marked), "scores")

    held_out = with_loss(good.join(ends, "lang").filter(~trains), scores, "text", "lang", "loss")
    held_out = saved(held_out.select("lang", size.alias("size"), "loss"), "held_out")
    usual = held_out.groupBy("lang").agg((F.sum("loss") / F.sum("size")).alias("usual"))
    over = (F.col("loss") - F.col("size") * F.col("usual")) / (F.col("size") + prior)
    held_out = held_out.join(usual, "lang").select("lang", "usual", over.alias("over"))
    margin = F.percentile_approx("over", quantile, 10_000)
    common = held_out.agg(margin).first()[0] or 0.0
    weight = 1 / (1 - quantile)  # so many texts have one beyond the quantile
    own = (F.col("texts") * F.col("margin") + weight * common) / (F.col("texts") + weight)
    limits = (held_out.groupBy("lang", "usual").agg(margin.alias("margin"), F.count("*").alias("texts"))
              .select(F.col("lang").alias("__lang"), "usual", (F.col("usual") + own + _ROUNDING).alias("most")))

    size = F.char_length(F.coalesce("text", F.lit("")))
    smoothed = (F.col("__loss") + prior * F.col("usual")) / (size + prior)
    return (with_loss(docs, scores, "text", "lang", "__loss")
            .join(small(saved(limits, "limits"), 64), F.coalesce("lang", F.lit("")) == F.col("__lang"), "left")
            .select(*docs.columns, F.when(size > 0, F.exp(F.col("__loss") / size)).alias("perplexity"),
                    F.exp("most").alias("limit"),
                    F.coalesce((size == 0) | (smoothed <= F.col("most")), F.lit(True)).alias("kept")))

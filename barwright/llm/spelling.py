"""Spelling variants: words that one inserted, deleted or replaced letter separates.

The words form a trie whose edges are a distributed table.  States (word,
position, node, edits) walk down that trie level by level: each state is joined
with the edges of its node.  A state without an edit takes any other letter as a
replaced or an inserted one; a state with its edit goes on only where the letters
agree.  States that end at a word give its neighbours.

The one edit is in the first or in the second half of a word.  The walk therefore
starts in the middle of every word, once forwards and once over the reversed
words, so that no state passes the crowded nodes near the root.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.session import saved

RUN = re.compile("[A-Za-zÀ-ÿ]+")
_HELD = 500_000  # different words counted in a task before they are handed over


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for the runs of letters in ``text``, A-Z as a-z."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                               "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                counts.update(RUN.findall((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if len(counts) > _HELD:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _key(back: Column, letters: Column) -> Column:
    """The trie node that a sequence of letters leads to."""
    return F.xxhash64(back, letters)


def neighbours(words: DataFrame) -> DataFrame:
    """``word, near`` for all pairs of ``words`` (distinct ``word``) that are one
    edit apart, each pair in both orders."""
    forms = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    forms = forms.withColumn("letters", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
    forms = saved(forms.select(_key(F.col("back"), F.col("letters")).alias("id"), "back", "letters", "word"), "words")
    size = F.char_length("letters")
    # A neighbour may be one letter longer, so edges start half a letter earlier.
    steps = forms.select("id", "back", "letters", size.alias("size"),
                         F.explode(F.sequence(F.floor((size - 1) / 2).cast("int"), size)).alias("at"))

    def rest(skipped: int) -> Column:
        return F.xxhash64(F.substring("letters", F.col("at") + 1 + skipped, F.col("size")))

    steps = saved(steps.select(
        "id", "at", (F.col("at") >= F.floor(F.col("size") / 2)).alias("starts"),
        _key(F.col("back"), F.substring("letters", F.lit(1), F.col("at"))).alias("node"),
        F.substring("letters", F.col("at") + 1, F.lit(1)).alias("letter"),
        _key(F.col("back"), F.substring("letters", F.lit(1), F.col("at") + 1)).alias("child"),
        rest(0).alias("rest"), rest(1).alias("rest_after")), "steps")
    # Below most edges there is one word only; its remaining letters decide at once.
    edges = saved(steps.filter("letter <> ''").groupBy("node", "letter", "child").agg(
        F.count("*").alias("words"), F.min("id").alias("only"), F.min("rest_after").alias("only_rest")), "edges")

    # The first edit: a smaller letter replaced by a larger one, or one inserted.
    # The other order of each pair follows from symmetry.
    other = edges.select("node", F.col("letter").alias("taken"), F.col("child").alias("next"), "words", "only", "only_rest")
    edited = (steps.filter("starts").join(other, "node").filter(F.col("letter") != F.col("taken"))
              .select("id", "next", "words", "only", "only_rest", F.explode(F.array(
                  F.struct(F.col("at").alias("at"), F.col("rest").alias("rest"), F.lit(True).alias("open")),
                  F.struct((F.col("at") + 1).alias("at"), F.col("rest_after").alias("rest"),
                           ((F.col("letter") != "") & (F.col("letter") < F.col("taken"))).alias("open")))).alias("to"))
              .filter("to.open AND (words > 1 OR only_rest = to.rest)")
              .select("id", F.col("to.at").alias("at"), F.col("next").alias("node"), "words", "only"))
    states = saved(edited, "states")
    found = states.filter("words = 1").select("id", F.col("only").alias("near"))
    letters = forms.select("id", "letters", size.alias("size"))
    states = saved(states.filter("words > 1").join(letters, "id").select("id", "at", "node", "letters", "size"), "states")
    while not states.isEmpty():
        found = found.union(states.filter("at = size").select("id", F.col("node").alias("near")))
        onward = states.filter("at < size").withColumn("letter", F.substring("letters", F.col("at") + 1, F.lit(1)))
        step = saved(onward.join(edges, ["node", "letter"]).withColumn("at", F.col("at") + 1).filter(
            (F.col("words") > 1) | (F.col("only_rest") == F.xxhash64(F.substring("letters", F.col("at") + 1, F.col("size"))))),
            "states")
        found = found.union(step.filter("words = 1").select("id", F.col("only").alias("near")))
        states = step.filter("words > 1").select("id", "at", F.col("child").alias("node"), "letters", "size")

    # Nodes where no word ends drop out here, as do equal hashes of different letters.
    pairs = (found.distinct().join(forms.select("id", "word"), "id")
             .join(forms.select(F.col("id").alias("near"), F.col("word").alias("near_word")), "near")
             .filter(F.levenshtein("word", "near_word") == 1).select("word", F.col("near_word").alias("near")))
    return saved(pairs.union(pairs.select("near", "word")).distinct(), "pairs")


def variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spelling variants of the words in ``docs`` (``text``).

    Words are runs of letters (A-Z as a-z) with ``least_letters`` letters and
    ``least_count`` occurrences.  Returns for each ``word``: ``form``, its most
    frequent neighbour (of equal ones the first by code point), if that is
    ``ratio`` times as frequent or more, else null; ``root``, the last word that
    forms lead to, itself without one; ``n``, its occurrences; ``n_near``, its
    neighbours; ``form_n``, the form's occurrences.

    Repeated rows count each time; null and empty texts have no words.
    """
    words = saved(count_words(docs).filter((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), "counts")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The smallest of these structs has the largest count, then the first word.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    taken = -F.col("best.less") >= ratio * F.col("n")
    judged = saved(words.join(best, "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, -F.col("best.less")).alias("form_n")), "forms")

    # Every form is several times as frequent, so chains are short; each turn doubles the way.
    links = judged.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        jumped = saved(links.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"),
                                                                 F.col("beyond").isNotNull().alias("moved")), "roots")
        links = jumped.select("word", "root")
        if jumped.filter("moved").isEmpty():
            break
    return judged.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

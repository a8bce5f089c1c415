"""Chat turns recovered from raw transcripts, in one canonical form.

A hidden Markov model over lines knows who speaks and whether a line starts a
turn; what it sees of a line is its speaker marker, its length, whether it asks and
whether it is the first of a part.  Viterbi's best path is exact for transcripts of any length: they are cut
into blocks, each block is reduced to the best score between any two states at
its borders, and the paths inside the blocks follow from those.
"""

from __future__ import annotations

from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.session import saved

ROLES = ("system", "user", "assistant")
# Speaker names of each role, in lower case.
MARKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|client|question|q|me",
    "assistant": "assistant|ai|bot|agent|model|answer|a",
}
STATES = 2 * len(ROLES)  # role r starts a turn in state 2 r and goes on in 2 r + 1
SYMBOLS = 8 * (len(ROLES) + 1)
PARTS_PER_BLOCK = 200
_PATHS = pa.list_(pa.list_(pa.struct([("state", pa.int32()), ("turn", pa.int32())])))


def _marker(names: str) -> str:
    return rf"(?i)^\s*[#*<|\[]*\s*({names})\s*(?:[|\]*]*\s*[:>]|\])[|\]>*\s]*"


def symbol(line: Column, place: Column) -> Column:
    """What the model sees of a line, as a number below ``SYMBOLS``; it is odd for the
    first line of a part."""
    marker = F.lit(0)
    for k, role in enumerate(ROLES, 1):
        marker = F.when(line.rlike(_marker(MARKERS[role])), k).otherwise(marker)
    return (marker * 8 + (F.length(line) > 200).cast("int") * 4 + F.rtrim(line).endswith("?").cast("int") * 2
            + (place == 0).cast("int"))


def _placed(parts: DataFrame, *more: str) -> DataFrame:
    """``chat_id, at, block, text``: all parts, numbered in the order of their
    transcripts.  Blocks are cut by that number, so none has more than
    ``PARTS_PER_BLOCK`` parts, however many share an id or a part number."""
    order = ["chat_id", "part", F.xxhash64("text")]
    rows = parts.select("chat_id", "part", F.coalesce("text", F.lit("")).alias("text"), *more)
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("chat_id", "text", *more, F.monotonically_increasing_id().alias("at")), "parts")
    return rows.withColumn("block", F.col("at") - F.pmod("at", F.lit(PARTS_PER_BLOCK)))


def _texts() -> Column:
    return F.split("text", r"\r?\n")


def _same_block() -> Column:
    return F.col("chat_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of moves (from each state, and from before the first
    line, to each state) and of symbols in each state.

    ``labelled`` has ``chat_id, part, text, role``, one turn a part; parts with
    other roles are left out.  Each line counts twice: as it stands, and as it would in
    a transcript that is all one part.  So the model knows that a part starts a turn,
    and still finds turns inside parts by their markers.  It has a few hundred numbers,
    counted over all labelled lines.
    """
    code = F.lit(None).cast("int")
    for k, role in enumerate(ROLES):
        code = F.when(F.col("role") == role, 2 * k).otherwise(code)
    rows = _placed(labelled.withColumn("code", code).filter("code IS NOT NULL"), "code").select(
        "chat_id", "block", "at", "code", F.transform(_texts(), symbol).alias("symbols"))
    rows = rows.withColumn("last", F.col("code") + (F.size("symbols") > 1).cast("int"))
    ends = rows.groupBy("chat_id", "block").agg(F.max_by("last", "at").alias("end"))
    earlier = F.lag("end", 1, STATES).over(Window.partitionBy("chat_id").orderBy("block"))
    ends = ends.select(F.col("chat_id").alias("of"), F.col("block").alias("of_block"), earlier.alias("earlier"))
    here = F.lag("last").over(Window.partitionBy("chat_id", "block").orderBy("at"))
    lines = rows.join(ends, _same_block()).select("code", "symbols", F.coalesce(here, "earlier").alias("before")).select(
        "code", "before", F.posexplode("symbols").alias("line", "symbol"))
    before = F.when(F.col("line") == 0, F.col("before")).otherwise(F.col("code") + (F.col("line") > 1).cast("int"))
    counts = lines.select((F.col("code") + (F.col("line") > 0).cast("int")).alias("state"), "symbol",
                          before.alias("before")).groupBy("before", "state", "symbol").count().collect()
    moves, seen = np.full((STATES + 1, STATES), 0.1), np.full((STATES, SYMBOLS), 0.1)
    for row in counts:
        unparted = row["symbol"] if row["before"] == STATES else row["symbol"] & ~1
        seen[row["state"], row["symbol"]] += row["count"]
        seen[row["state"], unparted] += row["count"]
        moves[row["before"], row["state"]] += row["count"]
    return (np.log(moves / moves.sum(1, keepdims=True)), np.log(seen / seen.sum(1, keepdims=True)))


def best_path(symbols: list[int], moves: np.ndarray, seen: np.ndarray, before: int, last: int | None) -> list[int]:
    """Viterbi's path after state ``before``, ending in ``last`` if given."""
    score, back = moves[before] + seen[:, symbols[0]], []
    for s in symbols[1:]:
        step = score[:, None] + moves[:STATES]
        back.append(step.argmax(0))
        score = step.max(0) + seen[:, s]
    path = [int(score.argmax()) if last is None else last]
    for choice in reversed(back):
        path.append(int(choice[path[-1]]))
    return path[::-1]


def border_scores(symbols: list[int], moves: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Best score of a block from each state before it to each last state."""
    score = moves + seen[:, symbols[0]]
    for s in symbols[1:]:
        score = (score[:, :, None] + moves[:STATES]).max(1) + seen[:, s]
    return score


def border_states(blocks: list[list[float]]) -> list[int]:
    """The best last state of every block."""
    tables = [np.array(b).reshape(STATES + 1, STATES) for b in blocks]
    score, back = tables[0][STATES], []
    for table in tables[1:]:
        step = score[:, None] + table[:STATES]
        back.append(step.argmax(0))
        score = step.max(0)
    last = [int(score.argmax())]
    for choice in reversed(back):
        last.append(int(choice[last[-1]]))
    return last[::-1]


def format_chats(parts: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``chat_id, turn, role, text, rendered`` for every turn of the transcripts.

    ``parts`` has ``chat_id, part, text``: a transcript's text, whole or as
    numbered parts.  ``rendered`` is ``<|role|>``, a line feed, the text without
    its speaker marker, and ``<|end|>``.  Null texts are empty lines, null ids
    are one transcript, null parts come first.  Parts with the same number follow
    each other, each as a whole.
    """
    moves, seen = model

    @F.arrow_udf("array<double>")
    def borders(symbols: pa.Array) -> pa.Array:
        return pa.array([border_scores(s, moves, seen).ravel().tolist() for s in symbols.to_pylist()], pa.list_(pa.float64()))

    @F.arrow_udf("array<int>")
    def lasts(blocks: pa.Array) -> pa.Array:
        return pa.array([border_states(b) for b in blocks.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<array<struct<state:int,turn:int>>>")
    def path(symbols: pa.Array, before: pa.Array, last: pa.Array) -> pa.Array:
        """State of each line of each part, and the turns that started so far."""
        out = []
        for parts, b, e in zip(symbols.to_pylist(), before.to_pylist(), last.to_pylist()):
            states = best_path(list(chain.from_iterable(parts)), moves, seen, b, e)
            turns = accumulate(s % 2 == 0 for s in states)
            lines = ({"state": s, "turn": int(t)} for s, t in zip(states, turns))
            out.append([list(islice(lines, len(p))) for p in parts])
        return pa.array(out, _PATHS)

    rows = _placed(parts)
    blocks = (rows.select("chat_id", "block", F.struct("at", F.transform(_texts(), symbol).alias("symbols")).alias("part"))
              .groupBy("chat_id", "block").agg(F.array_sort(F.collect_list("part")).alias("parts")))
    blocks = saved(blocks.withColumn("borders", borders(F.flatten("parts.symbols"))), "chats")
    tables = F.array_sort(F.collect_list(F.struct("block", "borders")))
    ends = (blocks.groupBy("chat_id").agg(tables.alias("tables"))
            .select("chat_id", "tables.block", lasts(F.col("tables.borders")).alias("last"))
            .select("chat_id", F.posexplode(F.arrays_zip("block", "last")).alias("at", "end"), "last")
            .select(F.col("chat_id").alias("of"), F.col("end.block").alias("of_block"), F.col("end.last").alias("last"),
                    F.when(F.col("at") > 0, F.try_element_at("last", F.greatest("at", F.lit(1)))).otherwise(STATES).alias("before")))
    decoded = saved(blocks.join(ends, _same_block()).select(
        "chat_id", "block", F.col("parts.at").alias("at"),
        path(F.col("parts.symbols"), F.col("before"), F.col("last")).alias("lines")), "chats")
    starts = F.element_at(F.element_at("lines", -1), -1)["turn"]
    earlier = Window.partitionBy("chat_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = decoded.select("chat_id", "block", starts.alias("starts")).select(
        F.col("chat_id").alias("of"), F.col("block").alias("of_block"),
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("offset"))
    marks = (decoded.join(offsets, _same_block()).select("offset", F.explode(F.arrays_zip("at", "lines")).alias("part"))
             .select("offset", F.col("part.at").alias("at"), F.col("part.lines").alias("lines")))
    lines = rows.select("chat_id", "at", _texts().alias("texts")).join(marks, "at").select(
        "chat_id", "at", "offset", F.posexplode(F.arrays_zip("texts", "lines")).alias("place", "line"))
    turns = lines.groupBy("chat_id", (F.col("offset") + F.col("line.lines.turn")).alias("turn")).agg(F.array_sort(
        F.collect_list(F.struct("at", "place", F.col("line.lines.state").alias("state"), F.col("line.texts").alias("text"))))
        .alias("lines"))
    any_marker = _marker("|".join(MARKERS.values()))
    text = F.trim(F.regexp_replace(F.array_join("lines.text", "\n"), any_marker, ""))
    role = F.element_at(F.array(*map(F.lit, ROLES)), F.floor(F.col("lines")[0]["state"] / 2).cast("int") + 1)
    return turns.select("chat_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        "rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("<|end|>")))

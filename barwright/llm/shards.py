"""A uniform shuffle into shards of exact size.

How many rows each partition sends to each shard follows the multivariate
hypergeometric law, the one that a uniform permutation of all rows would give.
Those counts are drawn exactly, every partition permutes its rows to fill them,
the rows are exchanged once, and every shard permutes what it has received.

The matrix of counts is never held as a whole.  Its rows are the leaves of a
tree that halves the partitions; each node splits its counts between its halves
with a generator seeded by the node, so any task can draw the row of its own
partition again, also when it is repeated after an executor was lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.session import saved

_ROW_BITS = 33  # of monotonically_increasing_id, the place within its partition
_EXACT = 1_000_000_000  # largest population that numpy draws from


def _draw_count(rng: np.random.Generator, size: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows come from a group of ``size`` rows, with
    ``others`` beside it.  The law is inverted from the ratios of neighbouring
    probabilities, over 12 standard deviations around the likeliest count; what
    lies beyond is less than a double can tell from 0."""
    total = size + others
    if total == 0:
        return 0
    likeliest = (drawn + 1) * (size + 1) // (total + 2)
    spread = (drawn * (size / total) * (others / total) * (total - drawn) / max(total - 1, 1)) ** 0.5
    reach = int(12 * spread) + 40
    low, high = max(0, drawn - others, likeliest - reach), min(size, drawn, likeliest + reach)
    k = np.arange(low, high, dtype=np.float64)
    ratios = np.log(size - k) + np.log(drawn - k) - np.log(k + 1) - np.log(others - drawn + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    below = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(below, rng.random() * below[-1], "right"))


def draw_counts(rng: np.random.Generator, sizes: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` rows come from each of the groups with ``sizes``, by
    the multivariate hypergeometric law."""
    if sizes.sum() < _EXACT:
        return rng.multivariate_hypergeometric(sizes, drawn, method="marginals")
    out, rest = np.zeros_like(sizes), int(sizes.sum())
    for k, size in enumerate(map(int, sizes)):
        rest -= size
        out[k] = _draw_count(rng, size, rest, drawn)
        drawn -= int(out[k])
    return out


def partition_counts(piece: int, starts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Row ``piece`` of the matrix: rows that this partition sends to each
    block.  ``starts`` are the partitions' first row numbers and the total."""
    low, high, left_over = 0, len(starts) - 1, sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower = draw_counts(rng, left_over, int(starts[middle] - starts[low]))
        if piece < middle:
            high, left_over = middle, lower
        else:
            low, left_over = middle, left_over - lower
    return left_over


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0,
                        rows_per_block: int = 500_000) -> DataFrame:
    """Put the rows of ``df`` into ``shards`` shards in uniformly random order.

    Adds ``shard`` (int from 0) and ``slot`` (long, the place in the shard,
    gapless from 0), replacing columns of those names.  Shard sizes differ by at
    most one row.  Repeated rows and nulls are rows like any other; an empty
    table stays empty.

    ``df`` is first written to the shared folder, which fixes its partitions.  A
    shard of more than ``rows_per_block`` rows is filled as several blocks of
    slots, so no task has to sort more.  The driver sees one count for each
    partition.
    """
    df = df.drop("shard", "slot")
    rows = saved(df.withColumn("__row", F.monotonically_increasing_id()), "shards")
    piece = F.shiftrightunsigned("__row", _ROW_BITS)
    counts = sorted(tuple(r) for r in rows.groupBy(piece.alias("piece")).count().collect())
    pieces = np.array([p for p, _ in counts], np.int64)
    starts = np.cumsum([0] + [n for _, n in counts])
    total = int(starts[-1])

    blocks = []  # shard, first slot, rows
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        parts = max(1, -(-size // rows_per_block))
        edges = [size * k // parts for k in range(parts + 1)]
        blocks += [(shard, a, b - a) for a, b in zip(edges, edges[1:])]
    shard_of, first_of, sizes = (np.array(x, np.int64) for x in zip(*blocks))

    def layout(index: int) -> np.ndarray:
        sent = partition_counts(index, starts, sizes, seed)
        order = np.random.default_rng([seed, index]).permutation(int(sent.sum()))
        return np.repeat(np.arange(len(sizes), dtype=np.int32), sent)[order]

    @F.pandas_udf("shard int, block int, first long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        current, blocks_of_rows = -1, np.zeros(0, np.int32)
        for row in batches:
            number = row.to_numpy()
            index, at = np.searchsorted(pieces, number >> _ROW_BITS), number & ((1 << _ROW_BITS) - 1)
            block = np.zeros(len(number), np.int64)
            for k in map(int, np.unique(index)):
                if k != current:
                    current, blocks_of_rows = k, layout(k)
                block[index == k] = blocks_of_rows[at[index == k]]
            yield pd.DataFrame({"shard": shard_of[block], "block": block, "first": first_of[block]})

    inside = Window.partitionBy("__to.block").orderBy(F.xxhash64(F.lit(seed), "__row"), "__row")
    return (rows.withColumn("__to", place("__row"))
            .withColumn("slot", F.col("__to.first") + F.row_number().over(inside) - 1)
            .select(*df.columns, F.col("__to.shard").alias("shard"), F.col("slot").cast("long").alias("slot")))

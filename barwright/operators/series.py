"""Ordered per-key window computations that stay balanced under skew.

A window partitioned by symbol puts every bar of a symbol into one task; a
symbol with a large share of all rows (an intraday series, say) would then
stall the job.  ``series_columns`` first measures each key (one partial
aggregate, a row per key).  When every key fits one task it runs a plain
per-key window.  Otherwise it cuts the rows of each larger key into chunks at
quantiles of the ordering, computes the window expressions per (key, chunk), and
recomputes only the rows whose frames cross a chunk boundary, on a small frame
holding the first and last rows of every chunk.  Either way the result equals an
unchunked window over the whole key.

Quantiles follow the rows wherever they bunch up, so no chunk has more than about
twice the target, unless its rows all stand at one place of the ordering.  Chunk
borders are a small table; Spark broadcasts it by its measured size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.session import saved

# Default number of rows one window task handles for a key.
DEFAULT_ROWS_PER_CHUNK = 1_000_000
# Chunks that one pass cuts a larger one into, at most.
_PIECES = 64

Stages = Sequence[dict[str, Column]]
Builder = Callable[[WindowSpec], Stages]

_ORD, CHUNK, _RN, _CNT, _DUP = "_s_ord", "_s_chunk", "_s_rn", "_s_cnt", "_s_dup"


def _apply(df: DataFrame, stages: Stages) -> DataFrame:
    for stage in stages:
        df = df.withColumns(dict(stage))
    return df


def rows_per_chunk_of(df: DataFrame) -> int:
    """The session's target size of a chunk."""
    return int(df.sparkSession.conf.get("barwright.series.rowsPerChunk", None) or DEFAULT_ROWS_PER_CHUNK)


def cut_into_chunks(df: DataFrame, key: str, order_num: str, rows_per_chunk: int) -> tuple[DataFrame, bool]:
    """``df`` with a chunk number, and whether any key was cut.

    Numbers ascend with ``order_num`` within a key, and equal values share a chunk.
    Keys of up to ``rows_per_chunk`` rows stay whole, as chunk 0.  Each pass cuts
    what is too large into up to 64 pieces, until nothing is.
    """
    df, most = df.withColumn(CHUNK, F.lit(0).cast("long")), rows_per_chunk
    while True:
        large = (df.groupBy(key, CHUNK).agg(F.count("*").alias("_n"), F.min(order_num).alias("_lo"), F.max(order_num).alias("_hi"))
                 .where((F.col("_n") > most) & (F.col("_lo") < F.col("_hi"))).persist(StorageLevel.MEMORY_AND_DISK))
        if not large.count():
            large.unpersist()
            return df, most > rows_per_chunk
        quantiles = F.percentile_approx(order_num, [k / _PIECES for k in range(1, _PIECES)], 10_000)
        pieces = F.least(F.lit(_PIECES), F.ceil(F.col("_n") / rows_per_chunk))

        def is_border(value: Column, place: Column) -> Column:
            """Whether a new piece starts after this quantile; the last value ends none."""
            return (F.floor((place + 1) * pieces / _PIECES) > F.floor(place * pieces / _PIECES)) & (value < F.col("_hi"))

        borders = (df.join(large, [key, CHUNK]).groupBy(key, CHUNK, "_n", "_lo", "_hi").agg(quantiles.alias("_q"))
                   .withColumn("_q", F.array_distinct(F.filter("_q", is_border)))
                   .select(key, CHUNK, F.when(F.size("_q") > 0, F.col("_q")).otherwise(F.array("_lo")).alias("_borders"))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        borders.count()
        large.unpersist()
        piece = F.size(F.filter("_borders", lambda border: border < F.col(order_num))) + (F.col(CHUNK) == 0).cast("int")
        df = (df.join(borders, [key, CHUNK], "left")
              .withColumn(CHUNK, F.col(CHUNK) * _PIECES + F.when(F.col("_borders").isNull(), 0).otherwise(piece))
              .drop("_borders"))
        most = 2 * rows_per_chunk


def apart_by_size(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Rows of the keys that fit one task, and those of larger keys, stored (None
    without any).  The first need no chunks: windows over them can follow each
    other in one exchange."""
    large = (df.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > rows_per_chunk_of(df)))
             .select(key).persist(StorageLevel.MEMORY_AND_DISK))
    if not large.count():
        large.unpersist()
        return df, None
    return df.join(large, key, "left_anti").select(df.columns), saved(df.join(large, key, "left_semi").select(df.columns), "large_keys")


def _first_of_ties(df: DataFrame, window: WindowSpec, order: Sequence[str]) -> DataFrame:
    """Keep the first row of each run of equal ``order`` values in ``window``
    (which orders by ``order`` and then the tie-breakers)."""
    current = F.struct(*[F.col(c) for c in order])
    previous = F.lag(current).over(window)
    return (df.withColumn(_DUP, previous.isNull() | ~previous.eqNullSafe(current))
            .where(F.col(_DUP)).drop(_DUP))


def series_columns(df: DataFrame, key: str, order: Sequence[str], order_num: Column,
                   build: Builder, back: int, forward: int = 0,
                   dedupe: Sequence[Column] | None = None,
                   where: Column | None = None,
                   rows_per_chunk: int | None = None,
                   index_col: str | None = None, fits: bool = False) -> DataFrame:
    """Add window columns computed per ``key`` in ``order``.

    ``build(window)`` returns stages of named expressions over ``window``;
    later stages may use earlier columns.  ``back`` and ``forward`` bound how
    many rows before and after the current one any expression reads,
    including through earlier stages.  ``order_num`` is a long that sorts
    like ``order`` and places the rows for chunking.  With ``dedupe``, rows
    that tie on (key, order) are reduced to the first by that ordering.
    Rows with a null key or ordering are dropped, as are those that don't meet
    ``where``; keys are measured with the latter, from two columns.  With ``index_col``, each row also
    gets its 0-based position within its key.  With ``fits``, every key is known to
    fit one task, and none is measured.
    """
    rows_per_chunk = rows_per_chunk or rows_per_chunk_of(df)
    base_cols = df.columns
    keyed = (df.withColumn(_ORD, order_num)
             .where(F.col(key).isNotNull() & F.col(_ORD).isNotNull()))

    chunked, cut = (keyed, False) if fits else cut_into_chunks(keyed, key, _ORD, rows_per_chunk)
    if where is not None:
        keyed, chunked = keyed.where(where), chunked.where(where)
    tie_order = [F.col(c) for c in order] + list(dedupe or [])

    if not cut:
        # No key outgrows one task: a plain window per key.
        per_key = Window.partitionBy(key).orderBy(*order)
        rows = keyed
        if dedupe:
            rows = _first_of_ties(rows, Window.partitionBy(key).orderBy(*tie_order), order)
        out_names = [name for stage in build(per_key) for name in stage]
        out = _apply(rows, build(per_key))
        extra = [(F.row_number().over(per_key) - F.lit(1)).cast("long").alias(index_col)] \
            if index_col else []
        return out.select(*base_cols, *out_names, *extra)

    if dedupe:
        chunked = _first_of_ties(chunked, Window.partitionBy(key, CHUNK).orderBy(*tie_order),
                                 order)

    per_chunk = Window.partitionBy(key, CHUNK).orderBy(*order)
    whole_chunk = Window.partitionBy(key, CHUNK)
    ranked = (chunked.withColumn(_RN, F.row_number().over(per_chunk))
              .withColumn(_CNT, F.count(F.lit(1)).over(whole_chunk)))
    out_names = [name for stage in build(per_chunk) for name in stage]
    computed = _apply(ranked, build(per_chunk))
    keep = [CHUNK, _RN] if index_col else []

    if back <= 0 and forward <= 0:
        return _with_index(computed.select(*base_cols, *out_names, *keep), ranked, key, index_col)

    # A recomputed row needs its ``back`` predecessors and ``forward``
    # successors in the boundary frame, so each chunk contributes its first
    # and last back + forward rows.
    reach = max(back, 0) + max(forward, 0)
    crosses = (F.col(CHUNK) > 0) & ((F.col(_RN) <= back) | (F.col(_CNT) - F.col(_RN) < forward))
    inner = computed.where(~crosses).select(*base_cols, *out_names, *keep)
    edge_rows = (ranked.where((F.col(CHUNK) > 0) & ((F.col(_RN) <= reach) | (F.col(_CNT) - F.col(_RN) < reach)))
                 .select(*base_cols, CHUNK, _RN, _CNT))
    per_key = Window.partitionBy(key).orderBy(*order)
    fixed = (_apply(edge_rows, build(per_key)).where(crosses)
             .select(*base_cols, *out_names, *keep))
    return _with_index(inner.unionByName(fixed), ranked, key, index_col)


def _with_index(rows: DataFrame, ranked: DataFrame, key: str, index_col: str | None) -> DataFrame:
    """Turn (chunk, rank in chunk) into a position within the key: each
    chunk's offset is the row count of the key's earlier chunks, taken from
    a table with one row per chunk."""
    if not index_col:
        return rows
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.where(F.col(_RN) == 1).select(key, CHUNK, _CNT)
               .select(key, CHUNK, F.coalesce(F.sum(_CNT).over(before), F.lit(0))
                       .alias("_s_offset")))
    return (rows.join(offsets, [key, CHUNK])
            .withColumn(index_col, (F.col("_s_offset") + F.col(_RN) - F.lit(1)).cast("long"))
            .drop(CHUNK, _RN, "_s_offset"))

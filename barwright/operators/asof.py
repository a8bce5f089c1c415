"""As-of lookup of stored features under two availability conditions.

For each bar, the wanted feature row has the latest feature time at or
before the bar time among rows that were already built (``generated_at``)
when the bar was ingested.  The two conditions together are a dominance
query, so a plain as-of join (latest time only) is not enough, and pairing
each bar with all earlier features of its symbol is quadratic.  The plan:

1. Collapse features to one row per (symbol, feature time) holding the
   earliest build time, and number these per symbol (skew-safe series
   index).
2. For each bar, find the index of the latest feature time at or before its
   bar time: a running maximum over bars and features in time order, per
   (symbol, chunk), with each chunk's start carried from earlier chunks
   through a table of one row per chunk.
3. Where that feature was not yet built at ingestion, walk back by binary
   lifting: tables of the minimum build time over whole blocks of 2^k indices let
   each bar skip whole blocks with nothing available, so the search takes
   log2(n) equi-joins on (symbol, index), run only for unresolved bars.
4. Among the rows at the chosen feature time (its few builds), pick the
   latest build available at ingestion, then the largest snapshot id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.session import checkpointed, saved
from barwright.functions.timeutil import ntz_micros
from barwright.operators.series import CHUNK, cut_into_chunks, rows_per_chunk_of, series_columns


def _latest_index_at_or_before(bars: DataFrame, groups: DataFrame) -> DataFrame:
    """Bars with ``_i0``: index of the latest group time <= bar time."""
    union = (groups.select("symbol", F.col("event_ts").alias("_t"), F.lit(0).alias("_tag"),
                           F.col("_idx"), F.lit(None).cast("timestamp_ntz").alias("_bar_ts"))
             .unionByName(bars.select("symbol", F.col("event_ts").alias("_t"), F.lit(1).alias("_tag"),
                                      F.lit(None).cast("long").alias("_idx"),
                                      F.col("event_ts").alias("_bar_ts"))))
    union = union.withColumn("_o", ntz_micros("_t"))
    chunked = cut_into_chunks(union, "symbol", "_o", rows_per_chunk_of(bars))[0].withColumnRenamed(CHUNK, "_c")
    # Features sort before bars at equal times, so "at or before" includes equal.
    running = Window.partitionBy("symbol", "_c").orderBy("_t", "_tag").rowsBetween(
        Window.unboundedPreceding, 0)
    local = chunked.withColumn("_local", F.max("_idx").over(running))
    per_chunk = chunked.where(F.col("_tag") == 0).groupBy("symbol", "_c").agg(
        F.max("_idx").alias("_chunk_max"))
    earlier = Window.partitionBy("symbol").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    # Every chunk, including those holding only bars, takes the carry from
    # the chunks before it (one row per chunk).
    chunks = chunked.select("symbol", "_c").distinct()
    carry = (chunks.join(per_chunk, ["symbol", "_c"], "left")
             .select("symbol", "_c", F.max("_chunk_max").over(earlier).alias("_carry")))
    return (local.where(F.col("_tag") == 1).join(carry, ["symbol", "_c"], "left")
            .select("symbol", F.col("_bar_ts").alias("event_ts"),
                    F.coalesce("_local", "_carry").alias("_i0")))


def asof_available_features(bars: DataFrame, features: DataFrame,
                            feature_columns: list[str]) -> DataFrame:
    """Per bar (event_ts, symbol, ingested_at): the latest feature row with
    feature time <= bar time and generated_at <= ingested_at."""
    feats = features.where(F.col("symbol").isNotNull() & F.col("event_ts").isNotNull()
                           & F.col("generated_at").isNotNull())
    groups = feats.groupBy("symbol", "event_ts").agg(F.min("generated_at").alias("_g"))
    groups = series_columns(groups, "symbol", ["event_ts"], ntz_micros("event_ts"),
                            lambda w: [], back=0, index_col="_idx")
    groups = checkpointed(groups)
    bar_keys = saved(bars.select("event_ts", "symbol", "ingested_at"), "bar_keys")  # read by three joins
    start = _latest_index_at_or_before(bar_keys, groups)
    located = bar_keys.join(start, ["symbol", "event_ts"])

    levels = [groups.select("symbol", "_idx", F.col("_g").alias("_m"))]
    largest = groups.agg(F.max("_idx")).first()[0]
    depth = max(1, int(largest or 0).bit_length())
    for k in range(depth):
        prev = levels[-1]
        shifted = prev.select("symbol", (F.col("_idx") + F.lit(1 << k)).alias("_idx"),
                              F.col("_m").alias("_m2"))
        # Only whole blocks: a symbol is in no level longer than its own series.
        nxt = (prev.join(shifted, ["symbol", "_idx"])
               .select("symbol", "_idx", F.least("_m", "_m2").alias("_m")))
        levels.append(checkpointed(nxt))

    g0 = levels[0].withColumnRenamed("_idx", "_i0").withColumnRenamed("_m", "_g0")
    checked = located.join(g0, ["symbol", "_i0"], "left")
    ready = checked.where(F.col("_g0") <= F.col("ingested_at")) \
        .select("event_ts", "symbol", "ingested_at", F.col("_i0").alias("_pick"))
    walking = checked.where(F.col("_i0").isNotNull() & ~(F.col("_g0") <= F.col("ingested_at"))) \
        .select("event_ts", "symbol", "ingested_at", F.col("_i0").alias("_cur"))
    walking = checkpointed(walking)
    for k in reversed(range(depth + 1)):
        block = levels[k].select("symbol", F.col("_idx").alias("_cur"), F.col("_m").alias("_bm"))
        stepped = walking.join(block, ["symbol", "_cur"], "left")
        walking = stepped.select(
            "event_ts", "symbol", "ingested_at",
            F.when(F.col("_bm") > F.col("ingested_at"), F.col("_cur") - F.lit(1 << k))
            .otherwise(F.col("_cur")).alias("_cur")).where(F.col("_cur") >= 0)
        walking = checkpointed(walking)
    picked = ready.unionByName(walking.withColumnRenamed("_cur", "_pick"))

    times = groups.select("symbol", F.col("_idx").alias("_pick"), F.col("event_ts").alias("_fts"))
    chosen = picked.join(times, ["symbol", "_pick"])
    candidates = feats.select("symbol", F.col("event_ts").alias("_fts"),
                              F.col("snapshot_id").alias("_fsnap"),
                              F.col("generated_at").alias("_fgen"), *feature_columns)
    best = (chosen.join(candidates, ["symbol", "_fts"])
            .where(F.col("_fgen") <= F.col("ingested_at"))
            .groupBy("event_ts", "symbol")
            .agg(F.max_by(F.struct("_fts", "_fsnap", "_fgen", *feature_columns),
                          F.struct("_fgen", "_fsnap")).alias("_w")))
    out = bar_keys.join(best, ["event_ts", "symbol"], "left")
    return out.select("event_ts", "symbol",
                      F.col("_w._fts").alias("feature_event_ts"),
                      F.col("_w._fsnap").alias("feature_snapshot_id"),
                      F.col("_w._fgen").alias("generated_at"),
                      *[F.col("_w." + c).alias(c) for c in feature_columns])

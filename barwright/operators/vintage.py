"""Features as they could have been computed when each bar first arrived.

A bar's versions are valid from their ingestion until the next version's.  The
window of a bar holds, for each earlier bar already delivered by then, the version
valid at that moment.

Most bars arrive in order and aren't restated before the next ones come: their
windows hold first versions only, and one pass over the series computes them.  A
trailing maximum of delivery times and a trailing minimum of restatement times
tell which bars are different.  Those search back for their nine predecessors in
blocks of growing length, skipping blocks that were delivered later as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.features import PIT_HISTORY, pit_stages, stamp_and_keep_complete
from barwright.operators.resolve import WINNER_COLUMNS, bar_series, valid_bar_rows
from barwright.schemas import PIT_FEATURES, PIT_VERSION
from barwright.session import saved

_FIRST_BLOCK = 64  # bars of a symbol in the first search; each later one reaches 8 times as far


def bar_versions(bars: DataFrame) -> DataFrame:
    """Valid versions of each bar, one per ingestion time: ``known_at`` is the first
    version's time, ``replaced_at`` the next one's (null for the last)."""
    key = Window.partitionBy("event_ts", "symbol")
    in_order = key.orderBy("ingested_at", *[F.col(c).desc() for c in WINNER_COLUMNS if c != "ingested_at"])
    earlier = F.lag("ingested_at").over(in_order)
    return (valid_bar_rows(bars).withColumn("_earlier", earlier)
            .where(F.col("_earlier").isNull() | (F.col("_earlier") < F.col("ingested_at"))).drop("_earlier")
            .withColumn("known_at", F.min("ingested_at").over(key))
            .withColumn("replaced_at", F.lead("ingested_at").over(key.orderBy("ingested_at"))))


def _predecessors(late: DataFrame, series: DataFrame, length: int) -> DataFrame:
    """``symbol, at, known_at, event_ts``: for each bar of ``late`` the last nine
    earlier ones of ``series`` that were known at its ``known_at``.  The first
    search reaches over ``length`` to twice as many bars."""
    open_bars = late.select("symbol", F.col("event_ts").alias("at"), "known_at", F.col("place").alias("at_place"))
    series = series.select("symbol", "event_ts", "place", F.col("known_at").alias("delivered"))
    found, bar = None, ["symbol", "at", "known_at"]
    while not open_bars.isEmpty():
        def block(place: str) -> Column:
            return F.floor(F.col(place) / length)

        first = series.groupBy("symbol", block("place").alias("block")).agg(F.min("delivered").alias("first"))
        looked = (open_bars.withColumn("block", F.explode(F.array(block("at_place"), block("at_place") - 1)))
                  .join(first, ["symbol", "block"]).where(F.col("first") <= F.col("known_at"))
                  .join(series.withColumn("block", block("place")), ["symbol", "block"])
                  .where((F.col("place") < F.col("at_place")) & (F.col("delivered") <= F.col("known_at"))))
        latest = Window.partitionBy(*bar).orderBy(F.desc("place"))
        nearest = saved(looked.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= PIT_HISTORY)
                        .select(*bar, "event_ts", "rank"), "vintage")
        # Done with nine bars found, or with none before the blocks.
        full = nearest.where(F.col("rank") == PIT_HISTORY).select(bar)
        rest = open_bars.where(block("at_place") > 1).join(full, bar, "left_anti")
        open_bars = saved(rest.select(*bar, "at_place"), "vintage")
        done = nearest.join(open_bars.select(bar), bar, "left_anti").drop("rank")
        found = done if found is None else found.union(done)
        length *= 8
    return found if found is not None else series.limit(0).select(
        "symbol", F.col("event_ts").alias("at"), F.col("delivered").alias("known_at"), "event_ts")


def features_as_known(asked: DataFrame, series: DataFrame, versions: DataFrame,
                      first_search: int = PIT_HISTORY + 1) -> DataFrame:
    """The bars of ``asked`` as they were known at its ``known_at``, with the
    point-in-time features of what was known then (null where that history is short).

    ``asked`` and ``series`` have ``event_ts, symbol, known_at, place``; ``series``
    holds every bar once, with its first delivery, and ``versions`` comes from
    ``bar_versions``.  A bar may be asked for at several times.
    """
    own = asked.select("symbol", F.col("event_ts").alias("at"), F.col("known_at").alias("seen_at"), "event_ts")
    history = (_predecessors(asked, series, first_search).withColumnRenamed("known_at", "seen_at")
               .select(*own.columns).union(own)
               .join(versions.drop("known_at"), ["symbol", "event_ts"])
               .where((F.col("ingested_at") <= F.col("seen_at"))
                      & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("seen_at")))))
    for stage in pit_stages(Window.partitionBy("symbol", "at", "seen_at").orderBy("event_ts")):
        history = history.withColumns(stage)
    return history.where(F.col("event_ts") == F.col("at")).withColumnRenamed("seen_at", "known_at")


def vintage_series(bars: DataFrame) -> DataFrame:
    """Every valid bar as it first arrived, with the point-in-time features of what
    was known then (null where that history is short)."""
    versions = saved(bar_versions(bars), "vintage")
    first = versions.where(F.col("ingested_at") == F.col("known_at"))

    def stages(w):
        before = w.rowsBetween(-PIT_HISTORY, -1)
        one, two = pit_stages(w)
        return [dict(one, _delivered=F.max("known_at").over(before), _replaced=F.min("replaced_at").over(before)), two]

    columns = ["event_ts", "symbol", "snapshot_id", "known_at", *PIT_FEATURES]
    series = saved(bar_series(first, stages, back=PIT_HISTORY, resolve=False, index_col="place")
                   .select(*columns, "place", "_delivered", "_replaced"), "vintage")
    in_order = (F.coalesce(F.col("_delivered") <= F.col("known_at"), F.lit(True))
                & F.coalesce(F.col("_replaced") > F.col("known_at"), F.lit(True)))
    late = series.where(~in_order)
    searched = features_as_known(late, series, versions, _FIRST_BLOCK)
    return series.where(in_order).select(columns).union(saved(searched.select(columns), "vintage"))


def build_vintage_snapshot(bars: DataFrame, feature_set_version: str = PIT_VERSION, generated_at=None) -> DataFrame:
    """Point-in-time feature snapshot without revision look-ahead: rows ingested
    after a bar first arrived never change its features."""
    return stamp_and_keep_complete(vintage_series(bars), PIT_FEATURES, feature_set_version, generated_at)

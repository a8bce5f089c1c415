"""Splitting hot symbols into chunks gives the same rows as whole-symbol
windows.  A tiny chunk size forces every symbol of the stored tables through
the chunked path, including the recomputed rows at chunk boundaries."""

from __future__ import annotations

import pytest

from barwright.plans import build
from barwright.sources.files import read_table
from barwright.operators.series import series_columns
from barwright.functions.timeutil import ntz_micros
from pyspark.sql import functions as F
from tests.frames import assert_same_rows


@pytest.fixture()
def tiny_chunks(spark):
    spark.conf.set("barwright.series.rowsPerChunk", "7")
    yield
    spark.conf.unset("barwright.series.rowsPerChunk")


def test_index_counts_rows_within_key(spark, sf001, tiny_chunks):
    bars = read_table(spark, sf001, "market_bars").select("symbol", "event_ts").dropDuplicates()
    out = series_columns(bars, "symbol", ["event_ts"], ntz_micros("event_ts"),
                         lambda w: [], back=0, index_col="i")
    check = out.groupBy("symbol").agg(F.count("*").alias("n"), F.min("i").alias("lo"),
                                      F.max("i").alias("hi"),
                                      F.count_distinct("i").alias("d")).collect()
    assert check and all(r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
                         for r in check)


def test_bursty_key_is_split_and_stays_exact(spark):
    import datetime as dt

    from barwright.functions.series import pct_change, rolling_std
    from tests.bars import bar, frame

    # Made-up bars: a sparse year, a dense burst of 300 bars in one week, and within
    # that another 2,000 bars in two seconds.
    sparse = [bar(dt.datetime(2018, 1, 1) + dt.timedelta(days=30 * i), "B", 10, 11, 9, 10 + i, 5)
              for i in range(12)]
    burst = [bar(dt.datetime(2019, 6, 3) + dt.timedelta(minutes=30 * i), "B", 10, 12, 9,
                 10 + (i % 7), 5 + i) for i in range(300)]
    inner = [bar(dt.datetime(2019, 6, 4, 0, 0, 1) + dt.timedelta(milliseconds=i), "B", 10, 12, 9, 10 + (i % 5), 5 + i)
             for i in range(2000)]
    rows = frame(spark, sparse + burst + inner).select("symbol", "event_ts", "close")

    def build(w):
        return [{"r": pct_change("close", 1, w)}, {"s": rolling_std("r", 5, w)}]

    whole = series_columns(rows, "symbol", ["event_ts"], ntz_micros("event_ts"), build,
                           back=6, rows_per_chunk=10 ** 9, index_col="i").toPandas()
    split = series_columns(rows, "symbol", ["event_ts"], ntz_micros("event_ts"), build,
                           back=6, rows_per_chunk=10, index_col="i").toPandas()
    assert_same_rows(split, whole, rel=1e-12)
    chunks = series_columns(rows, "symbol", ["event_ts"], ntz_micros("event_ts"),
                            lambda w: [{"c": F.col("_s_chunk")}], back=0,
                            rows_per_chunk=10).groupBy("c").count().collect()
    assert max(r["count"] for r in chunks) <= 20

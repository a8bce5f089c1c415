"""Small bar tables built inside tests.  Tickers, prices and volumes here are
made up for the tests; they are not market data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barwright.schemas import BAR_SCHEMA

UTC = dt.timezone.utc


def bar(day: dt.datetime, symbol: str, o: float, h: float, lo: float, c: float, v: int,
        snapshot: str = "snap_test", source: str = "feedhub",
        ingested: dt.datetime | None = None) -> tuple:
    ingested = ingested or (day + dt.timedelta(hours=23)).replace(tzinfo=UTC)
    return (day, symbol, float(o), float(h), float(lo), float(c), v, source, snapshot, ingested)


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BAR_SCHEMA)


def days(start: dt.datetime, n: int) -> list[dt.datetime]:
    return [start + dt.timedelta(days=i) for i in range(n)]


def two_symbol_bars() -> list[tuple]:
    """Three and two daily bars of two symbols."""
    d = dt.datetime
    return [
        bar(d(2025, 3, 3), "KEVO.T1", 50, 53, 48, 50, 4000),
        bar(d(2025, 3, 4), "KEVO.T1", 51, 52, 46, 47, 5000),
        bar(d(2025, 3, 5), "KEVO.T1", 47, 55, 47, 54, 3500),
        bar(d(2025, 3, 7), "SOLM.T1", 8, 9, 7.5, 8, 640),
        bar(d(2025, 3, 10), "SOLM.T1", 8, 8.5, 6, 6.5, 800),
    ]


CLOSES = [40, 42, 41, 44, 45, 43, 46, 48, 47, 50, 49, 52, 54, 53, 55]
VOLUMES = [700, 640, 810, 760, 905, 850, 720, 990, 1040, 880, 930, 1010, 1100, 970, 1060]


def daily_bars(n: int = 12, symbol: str = "KEVO.T1") -> list[tuple]:
    """The first ``n`` of fifteen bars from 2025-03-01 on; high and low are 3.5 apart."""
    return [bar(day, symbol, c - 0.5, c + 1.5, c - 2, c, v)
            for day, c, v in zip(days(dt.datetime(2025, 3, 1), n), CLOSES, VOLUMES)]

"""Vintage features against taking every bar's history by itself."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barwright.functions.timeutil import instant_literal
from barwright.operators import vintage
from barwright.operators.features import build_pit_snapshot
from tests.bars import UTC, bar, daily_bars, frame
from tests.frames import assert_same_rows

STAMP = "2026-01-06T00:00:00Z"


@pytest.fixture(scope="module")
def rows():
    """Made-up bars that arrive late, in bulk, newest first, repeated and restated."""
    rng = random.Random(3)
    start, out = dt.datetime(2025, 1, 1), []
    for symbol in ("LATE.T1", "BULK.T1", "BACK.T1", "CALM.T1"):
        for k in range(45):
            day = start + dt.timedelta(days=k)
            arrives = day + dt.timedelta(hours=20)
            if symbol == "LATE.T1" and rng.random() < 0.3:
                arrives += dt.timedelta(days=rng.randint(1, 25))
            if symbol == "BULK.T1" and 10 <= k < 28:
                arrives = start + dt.timedelta(days=40)
            if symbol == "BACK.T1":
                arrives = start + dt.timedelta(days=90 - k // 7)
            for version in range(1 + (symbol != "CALM.T1" and rng.random() < 0.3) * rng.randint(1, 2)):
                close = 20 + 5 * rng.random()
                row = bar(day, symbol, close, close + 1, close - 1, close, rng.randint(1, 900), f"s{version}",
                          ingested=(arrives + dt.timedelta(days=version * rng.randint(0, 9))).replace(tzinfo=UTC))
                out += [row] * rng.choice([1, 1, 2])
    return out + [bar(start, "CALM.T1", -1, 1, 1, 1, 5)]


def by_itself(spark, rows):
    """One snapshot for each moment at which a bar first arrived."""
    valid = [r for r in rows if r[2] > 0]
    known = {}
    for r in valid:
        known[r[:2]] = min(known.get(r[:2], r[9]), r[9])
    parts = []
    for moment in sorted(set(known.values())):
        history = [r for r in valid if r[9] <= moment and any(r[1] == s for (_, s), v in known.items() if v == moment)]
        for day, symbol in [k for k, v in known.items() if v == moment]:
            parts += [(*r[:1], f"{symbol}|{day}", *r[2:]) for r in history if r[1] == symbol and r[0] <= day]
    return build_pit_snapshot(frame(spark, parts), generated_at=STAMP).where(
        F.concat(F.lit("|"), F.col("event_ts").cast("string")) == F.regexp_extract("symbol", r"(\|.*)$", 1)).withColumn(
        "symbol", F.regexp_extract("symbol", r"^([^|]*)", 1))


@pytest.mark.parametrize("block", [64, 2])
def test_equal_to_separate_histories(spark, rows, monkeypatch, block):
    monkeypatch.setattr(vintage, "_FIRST_BLOCK", block)
    out = vintage.build_vintage_snapshot(frame(spark, rows), generated_at=STAMP).toPandas()
    assert_same_rows(out, by_itself(spark, rows).toPandas())
    assert {"LATE.T1", "BULK.T1", "CALM.T1"} <= set(out["symbol"])


def test_later_rows_change_nothing(spark, rows):
    moment = "2025-02-01T00:00:00Z"
    known = frame(spark, rows).where(F.col("ingested_at") <= instant_literal(moment))
    early = vintage.build_vintage_snapshot(known, generated_at=STAMP)
    first = frame(spark, rows).where(F.col("open") > 0).groupBy("event_ts", "symbol").agg(F.min("ingested_at").alias("known_at"))
    later = vintage.build_vintage_snapshot(frame(spark, rows), generated_at=STAMP).join(
        first.where(F.col("known_at") <= instant_literal(moment)), ["event_ts", "symbol"], "left_semi")
    assert_same_rows(later.toPandas(), early.toPandas())


def test_bars_in_order_equal_the_plain_snapshot(spark):
    bars = frame(spark, daily_bars(15))
    assert_same_rows(vintage.build_vintage_snapshot(bars, generated_at=STAMP).toPandas(),
                     build_pit_snapshot(bars, generated_at=STAMP).toPandas())
    assert vintage.build_vintage_snapshot(bars.limit(0)).count() == 0

"""Stored features and predictions held against later bars.  All bars, features
and predictions here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwright.functions.timeutil import instant_literal
from barwright.operators import scoring
from barwright.operators.asof import asof_available_features
from barwright.operators.features import build_pit_snapshot
from barwright.operators.reproduction import reproduction_audit
from barwright.operators.scoring import information_coefficients, version_comparison
from barwright.schemas import PIT_FEATURES
from tests.bars import UTC, bar, daily_bars, frame

BUILT = dt.datetime(2025, 3, 31, 23, tzinfo=UTC)
ABS, UP = "target_next_day_abs_return", "target_next_day_direction"


@pytest.fixture(scope="module")
def history():
    """Fifteen bars, one of them restated after the features were built."""
    rows = daily_bars(15)
    day, symbol = rows[8][:2]
    return rows, [bar(day, symbol, 60, 66, 55, 61, 10, "snap_r1", ingested=BUILT + dt.timedelta(days=3))]


def test_features_of_the_bars_known_then_are_reproduced(spark, history):
    rows, later = history
    stored = build_pit_snapshot(frame(spark, rows), generated_at=BUILT)
    out = reproduction_audit(stored, frame(spark, rows + later)).collect()
    assert {r["feature"] for r in out} == set(PIT_FEATURES)
    for r in out:
        assert r["month"] == dt.datetime(2025, 3, 1)
        assert r["n_stored"] == r["n_rebuilt"] == r["n_equal"] == 6
        assert r["max_abs_diff"] < 1e-12


def test_features_built_after_a_restatement_differ(spark, history):
    rows, later = history
    stored = build_pit_snapshot(frame(spark, rows), generated_at=BUILT)
    moved = stored.withColumn("generated_at", instant_literal(BUILT + dt.timedelta(days=10)))
    both = stored.union(moved).union(moved)
    out = {(r["month"].month, r["feature"]): r for r in reproduction_audit(both, frame(spark, rows + later)).collect()}
    assert out[3, "return_5d"]["n_equal"] == 6
    april = out[4, "return_5d"]
    assert (april["n_stored"], april["n_rebuilt"]) == (12, 12)
    assert april["n_equal"] == 10 and april["max_abs_diff"] > 0.1  # only the sixth bar on looks back to it


def test_rows_that_cannot_be_rebuilt(spark, history):
    rows, _ = history
    stored = build_pit_snapshot(frame(spark, rows), generated_at=BUILT)
    early = stored.withColumn("generated_at", instant_literal("2025-02-01T00:00:00Z"))
    odd = stored.withColumn("return_1d", F.lit(float("nan")))
    out = {(r["month"].month, r["feature"]): r for r in reproduction_audit(early.union(odd), frame(spark, rows)).collect()}
    assert tuple(out[2, "return_1d"])[2:] == (6, 0, 0, None)
    assert tuple(out[3, "return_1d"])[2:] == (6, 6, 0, None)
    assert reproduction_audit(stored.limit(0), frame(spark, rows)).count() == 0
    assert reproduction_audit(stored, frame(spark, [])).agg(F.sum("n_rebuilt")).first()[0] == 0


def test_rank_correlation_with_ties(spark):
    day = dt.datetime(2025, 5, 5)
    rows = [(day, 1.0, 10.0), (day, 2.0, 20.0), (day, 2.0, 15.0), (day, 9.0, 99.0),
            (day + dt.timedelta(days=1), 1.0, 5.0), (day + dt.timedelta(days=1), 2.0, 4.0),
            (day + dt.timedelta(days=2), 1.0, 5.0), (day + dt.timedelta(days=2), 1.0 + 1e-12, 4.0),
            (day + dt.timedelta(days=400), 3.0, 3.0)]
    df = spark.createDataFrame(rows, "event_ts timestamp_ntz, x double, y double").withColumn("minus", -F.col("x"))
    out = {r["feature"]: r for r in information_coefficients(df, ["x", "minus"], "y").collect()}
    tied = 4.5 / (4.5 * 5) ** 0.5  # ranks 1, 2.5, 2.5, 4 against 1, 3, 2, 4
    assert out["x"]["year"] == 2025 and out["x"]["n_times"] == 2
    assert out["x"]["mean_ic"] == pytest.approx((tied - 1) / 2)
    assert out["minus"]["mean_ic"] == pytest.approx((1 - tied) / 2)
    assert out["x"]["stddev_ic"] == pytest.approx((tied + 1) / 2 ** 0.5)


def test_versions_meet_on_the_bars_both_scored(spark):
    day, at = dt.datetime(2025, 5, 5), dt.datetime(2025, 6, 1, tzinfo=UTC)
    scores = [  # bar, target, version, prediction
        ("A", ABS, "2024.4", 0.5), ("A", ABS, "2024.10", 0.25), ("A", ABS, "2025.1", 0.25),
        ("B", ABS, "2024.4", 0.0), ("B", ABS, "2024.10", 1.0), ("B", ABS, "2024.10", 0.5), ("B", ABS, "2024.10", float("nan")),
        ("C", ABS, "2024.4", 9.0), ("A", UP, "2024.4", 0.5), ("A", UP, "2024.04", 0.5), ("A", UP, " 2025.1", 0.5),
        ("A", UP, "2025.1", 0.75), ("unknown", ABS, "2024.4", 1.0), ("unknown", ABS, "2025.1", 1.0), ("A", None, None, None)]
    predictions = spark.createDataFrame(
        [(k, day, s, t, v, at + dt.timedelta(hours=k), p) for k, (s, t, v, p) in enumerate(scores)],
        "prediction_id long, event_ts timestamp_ntz, symbol string, target string, model_version string,"
        " predicted_at timestamp, prediction double")
    labels = spark.createDataFrame([(day, s, 0.25, 1) for s in "ABC"], f"event_ts timestamp_ntz, symbol string, {ABS} double, {UP} long")
    out = sorted(tuple(r) for r in version_comparison(predictions, labels).collect())
    assert out == [
        (ABS, "2024.10", "2025.1", 1, 0.0, 0.0, 0, 0),
        (ABS, "2024.4", "2024.10", 2, 0.25, 0.125, 1, 0),
        (ABS, "2024.4", "2025.1", 1, 0.25, 0.0, 1, 0),
        (UP, "2024.04", "2025.1", 1, 0.25, 0.0625, 1, 0),
        (UP, "2024.4", "2025.1", 1, 0.25, 0.0625, 1, 0)]


def test_ranking_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(scoring, "ROWS_PER_TASK", 50)
    rows = spark.range(4000).selectExpr("timestamp_ntz'2024-01-01' + make_dt_interval(id % 1000) AS event_ts",
                                        "double(id) AS x", "double(id * id) AS y")
    with_sizes = scoring.dealt_by_time(rows, 4000).groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), F.count_distinct("event_ts").alias("times")).collect()
    assert len(with_sizes) > 60 and max(r.n for r in with_sizes) < 150
    assert sum(r.times for r in with_sizes) == 1000  # no bar time is split
    out = information_coefficients(rows, ["x"], "y").collect()
    assert sum(r.n_times for r in out) == 1000 and all(r.mean_ic == pytest.approx(1.0) for r in out)


def test_lookup_walks_back_to_built_features_and_reads_the_bars_once(spark):
    start, n = dt.datetime(2025, 1, 1), 21
    days = [start + dt.timedelta(days=k) for k in range(n)]
    # Features of the first three days were built at once, the others after every ingestion.
    built = [day.replace(tzinfo=UTC) if k < 3 else dt.datetime(2026, 1, 1, tzinfo=UTC) for k, day in enumerate(days)]
    features = spark.createDataFrame([(s, day, at, "snap", float(k)) for k, (day, at) in enumerate(zip(days, built))
                                      for s in ("A", "B") if s == "A" or k > 2],
                                     "symbol string, event_ts timestamp_ntz, generated_at timestamp, snapshot_id string, x double")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(symbol):
        read.add(1)
        return symbol

    bars = spark.createDataFrame([(s, day, day.replace(tzinfo=UTC)) for day in days for s in ("A", "B")],
                                 "name string, event_ts timestamp_ntz, ingested_at timestamp").withColumn("symbol", counted("name"))
    out = {(r.symbol, r.event_ts): r.x for r in asof_available_features(bars, features, ["x"]).collect()}
    assert [out["A", day] for day in days] == [0.0, 1.0] + [2.0] * (n - 2)
    assert [out["B", day] for day in days] == [None] * n
    assert read.value == 2 * n

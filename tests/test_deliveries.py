"""Admission of deliveries, kept rejects and strict builds."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barwright.operators import contracts
from barwright.plans import build, deliveries, ingest, quality
from barwright.schemas import BAR_COLUMNS
from barwright.sources.files import read_table_with_position
from tests.bars import bar, frame
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up deliveries; most break one rule."""
    day = [dt.datetime(2025, 5, d) for d in range(1, 9)]

    def good(name, symbols=("ORDA.T1", "ZETU.T1"), **more):
        return [bar(d, s, 10, 12, 9, 11, 100, name, **more) for s in symbols for d in day[:3]]

    rows = [*good("fine"), *good("again")]
    rows += [*good("repeat"), good("repeat")[-1]]
    rows += [*good("null"), (None, *good("null")[0][1:])]
    rows += [*good("blank"), bar(day[4], "　", 10, 12, 9, 11, 1, "blank")]
    rows += [*good("source", source=" ")]
    rows += [*good("price"), bar(day[4], "ZETU.T1", 10, 12, 9, 0, 1, "price")]
    rows += [*good("infinite"), bar(day[4], "ZETU.T1", 10, float("inf"), 9, 10, 1, "infinite")]
    rows += good("time", ("ORDA.T1",))[::-1]
    rows += good("order", ("ZETU.T1", "ORDA.T1"))
    rows += [*good("volume"), bar(day[4], "ZETU.T1", 10, 12, 9, 11, -1, "volume")]
    rows += [*good("range"), bar(day[4], "ZETU.T1", 10, 10, 9, 11, 1, "range")]
    rows += [*good(" "), *good(None)]
    path = str(tmp_path_factory.mktemp("deliveries"))
    frame(spark, rows).coalesce(1).write.parquet(f"{path}/market_bars.parquet")
    return path


EXPECTED = {"fine": None, "again": None, "repeat": "B4", "null": "B2", "blank": "B6", "source": "B6", "price": "B9",
            "infinite": "B8", "time": "B10", "order": "B13", "volume": "B12", "range": "B14", " ": "B6"}


def test_each_delivery_is_admitted_whole_or_refused(spark, folder, tmp_path):
    out = {r.snapshot_id: r for r in deliveries.delivery_admission(spark, folder, f"{tmp_path}/bars").collect()}
    assert {k: r.rule for k, r in out.items()} == EXPECTED
    assert all(r.admitted == (r.rule is None) == (r.message is None) for r in out.values())
    assert out["repeat"].n_rows == 7 and out["source"].message == "source must be not null"
    written = spark.read.parquet(f"{tmp_path}/bars")
    assert {r.snapshot_id for r in written.collect()} == {"fine", "again"} and written.count() == 12
    assert deliveries.strict_delivery(spark, folder, "fine").count() == 6
    with pytest.raises(ValueError, match="positive: close"):
        deliveries.strict_delivery(spark, folder, "price")


def test_a_verdict_is_that_of_the_delivery_alone(spark, data_root):
    bars = read_table_with_position(spark, f"{data_root}/odd", "market_bars")
    together = {r.snapshot_id: (r.passed, r.rule, r.message) for r in contracts.delivery_verdicts(bars).collect()}
    for name in sorted(together)[::len(together) // 4]:
        assert tuple(contracts.bar_contract_verdict(bars.where(bars.snapshot_id == name)).first()) == together[name]


def test_rejects_are_kept_and_strict_builds_stop(spark, sf001, folder, tmp_path):
    rejected = quality.bar_quarantine(spark, sf001).toPandas()
    for job in (build.pit_feature_snapshot, build.basic_feature_snapshot, ingest.bar_upsert_merge):
        job(spark, sf001, rejects_dir=f"{tmp_path}/{job.__name__}")
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{job.__name__}").toPandas(), rejected)
    with pytest.raises(ValueError, match="contain null values"):
        build.pit_feature_snapshot(spark, folder, strict=True)


def test_joint_history_of_both_inputs(spark, sf001, tmp_path):
    """Without CSV lines it is the plain training set; with them, their tickers join."""
    os.symlink(f"{sf001}/market_bars.parquet", f"{tmp_path}/market_bars.parquet")
    spark.read.parquet(f"{sf001}/bar_csv_lines.parquet").limit(0).write.parquet(f"{tmp_path}/bar_csv_lines.parquet")
    plain = build.training_set(spark, sf001).toPandas()
    assert_same_rows(build.all_source_training_set(spark, str(tmp_path)).toPandas(), plain)
    joint = build.all_source_training_set(spark, sf001)
    exported = ingest.csv_bar_ingest(spark, sf001).select(*BAR_COLUMNS)
    assert joint.count() > len(plain)
    assert joint.join(exported, "symbol", "left_semi").count() > 0

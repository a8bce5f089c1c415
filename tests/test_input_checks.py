"""What jobs do with tables that break the bar contract, and with files and
snapshots in an unusual order.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwright.operators import audits
from barwright.operators import features as feat
from barwright.operators import labels as lab
from barwright.plans.incremental import IncrementalSnapshotJob
from barwright.sources.files import with_file_position
from tests.bars import bar, daily_bars, days, frame
from tests.frames import assert_same_rows


@pytest.mark.parametrize("build", [feat.build_pit_snapshot, feat.build_basic_snapshot,
                                   lab.volatility_labels, lab.direction_labels])
def test_builders_reject_a_wrong_schema(spark, build):
    bars = frame(spark, daily_bars())
    with pytest.raises(ValueError, match="volume"):
        build(bars.withColumn("volume", F.col("volume").cast("double")))
    with pytest.raises(ValueError, match="close"):
        build(bars.withColumnRenamed("close", "Close"))


def test_order_audit_of_mixed_blocks(spark):
    first, second = days(dt.datetime(2025, 3, 3), 2)
    order = [("A", first), ("A", second), ("C", first), ("B", first), ("C", second), ("D", second), ("D", first)]
    rows = spark.createDataFrame([(s, t, k) for k, (s, t) in enumerate(order)],
                                 "symbol string, event_ts timestamp_ntz, position long")
    found = {r.symbol: (r.out_of_order, r.interleaved, r.misplaced) for r in audits.order_audit(rows).collect()}
    assert found == {"A": (0, False, False), "B": (0, False, True), "C": (0, True, True), "D": (1, False, False)}


def test_backlog_equals_snapshots_one_by_one(spark, tmp_path):
    rows = [bar(r[0], *r[1:7], snapshot=f"snap_{k // 5}") for k, r in enumerate(daily_bars(15))]
    bars = frame(spark, rows)
    manifest = spark.createDataFrame([(f"snap_{k}", "complete", dt.datetime(2025, 4, k + 1)) for k in range(3)],
                                     "snapshot_id string, status string, exported_at timestamp")
    results = []
    for name, step in (("single", 1), ("backlog", None)):
        job = IncrementalSnapshotJob(spark, bars, manifest, f"{tmp_path}/{name}", generated_at="2025-05-01T00:00:00Z")
        job.run_all(step)
        results.append(job.features().toPandas())
        assert job.series.derived.inputs(F.lit(True)) == ["snap_0", "snap_1", "snap_2"]
    assert len(results[0]) > 0
    assert_same_rows(*results)


def test_positions_follow_part_numbers(spark, tmp_path):
    for k, name in enumerate(["part-99999-x.parquet", "part-100000-x.parquet"]):
        spark.range(2 * k, 2 * k + 2).toPandas().to_parquet(f"{tmp_path}/{name}")
    rows = with_file_position(spark.read.parquet(str(tmp_path))).collect()
    assert sorted((r.id, r.position) for r in rows) == [(k, k) for k in range(4)]

"""Feature and label values, edge semantics and invariants on small bars."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from barwright.operators import features as feat
from barwright.operators import labels as lab
from barwright.plans.build import training_rows
from tests.bars import CLOSES, VOLUMES, bar, daily_bars, days, frame, two_symbol_bars

GENERATED_AT = "2026-01-06T00:00:00Z"


def rows_by_day(df, cols):
    return {r["event_ts"].day: tuple(r[c] for c in cols)
            for r in df.orderBy("symbol", "event_ts").collect()}


def test_basic_snapshot_of_two_symbols(spark):
    out = feat.build_basic_snapshot(frame(spark, two_symbol_bars()), generated_at=GENERATED_AT)
    got = {(r["symbol"], r["event_ts"].day): r for r in out.collect()}
    expected = {  # return, volume change, range by close, return within the day
        ("KEVO.T1", 4): (-3 / 50, 1 / 4, 6 / 47, -4 / 51),
        ("KEVO.T1", 5): (7 / 47, -3 / 10, 8 / 54, 7 / 47),
        ("SOLM.T1", 10): (-1.5 / 8, 1 / 4, 2.5 / 6.5, -1.5 / 8),
    }
    assert sorted(got) == sorted(expected)
    for key, values in expected.items():
        row = got[key]
        names = ("return_1d", "volume_change_1d", "high_low_range", "intraday_return")
        assert [row[name] for name in names] == pytest.approx(values)
        assert row["feature_set_version"] == "basic_v1"
        stamp = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc).timestamp()
        assert row["generated_at"].timestamp() == stamp


def test_pit_snapshot_of_twelve_bars(spark):
    out = feat.build_pit_snapshot(frame(spark, daily_bars()), generated_at=GENERATED_AT)
    got = rows_by_day(out, ["return_1d", "return_5d", "close_to_ma_5d", "close_to_ma_10d",
                            "high_low_range", "volume_change_1d", "rolling_volatility_5d",
                            "volume_zscore_5d"])
    expected = {  # sums of the last five and ten closes: 234, 446; 240, 455; 246, 465
        10: (3 / 47, 5 / 45, 50 / 46.8, 50 / 44.6, 3.5, -160 / 1040),
        11: (-1 / 50, 6 / 43, 49 / 48, 49 / 45.5, 3.5, 50 / 880),
        12: (3 / 49, 6 / 46, 52 / 49.2, 52 / 46.5, 3.5, 80 / 930),
    }
    assert sorted(got) == [10, 11, 12]
    for day, values in expected.items():
        returns = [CLOSES[k] / CLOSES[k - 1] - 1 for k in range(day - 5, day)]
        volumes = VOLUMES[day - 5:day]
        score = (volumes[-1] - statistics.mean(volumes)) / statistics.stdev(volumes)
        assert got[day] == pytest.approx((*values, statistics.stdev(returns), score))


def test_short_history_gives_empty_snapshot(spark):
    assert feat.build_pit_snapshot(frame(spark, daily_bars(5)), generated_at=GENERATED_AT).count() == 0


def test_nine_and_ten_bars(spark):
    rows = daily_bars(9, "NINE") + daily_bars(10, "TEN")
    out = feat.build_pit_snapshot(frame(spark, rows), generated_at=GENERATED_AT)
    assert [r["symbol"] for r in out.collect()] == ["TEN"]


def test_no_look_ahead_when_appending_or_changing_a_later_bar(spark):
    base = feat.build_pit_snapshot(frame(spark, daily_bars()), generated_at=GENERATED_AT)
    appended = feat.build_pit_snapshot(frame(spark, daily_bars(13)), generated_at=GENERATED_AT)
    changed_rows = daily_bars()
    last = changed_rows[-1]
    changed_rows[-1] = bar(last[0], "KEVO.T1", last[2], 63, last[4], 61, last[6])
    changed = feat.build_pit_snapshot(frame(spark, changed_rows), generated_at=GENERATED_AT)
    before = {r["event_ts"]: r.asDict() for r in base.collect()}
    for other in (appended, changed):
        after = {r["event_ts"]: r.asDict() for r in other.collect()}
        for ts, row in before.items():
            if ts < changed_rows[-1][0]:
                assert after[ts] == row


def test_zero_volume_handling(spark):
    d = days(dt.datetime(2026, 1, 1), 3)
    rows = [bar(d[0], "Z", 10, 11, 9, 10, 5), bar(d[1], "Z", 10, 11, 9, 10, 0),
            bar(d[2], "Z", 10, 11, 9, 10, 0)]
    out = feat.build_basic_snapshot(frame(spark, rows), generated_at=GENERATED_AT).collect()
    assert [(r["event_ts"].day, r["volume_change_1d"]) for r in out] == [(2, -1.0)]
    single = feat.single_feature(frame(spark, rows + [bar(dt.datetime(2026, 1, 4), "Z", 10, 11, 9,
                                                          10, 7)]),
                                 "v", feat.volume_change_1d, back=1)
    values = {r["event_ts"].day: r["v"] for r in single.collect()}
    assert values[1] is None and values[2] == -1.0
    assert math.isnan(values[3]) and values[4] == math.inf


def test_flat_volume_drops_a_mid_series_row(spark):
    rows = daily_bars(15)
    rows = [r[:6] + (2_000_000 if 5 <= i <= 9 else r[6],) + r[7:] for i, r in enumerate(rows)]
    out = feat.build_pit_snapshot(frame(spark, rows), generated_at=GENERATED_AT)
    kept = sorted(r["event_ts"].day for r in out.collect())
    assert 10 not in kept and kept[0] == 11


def test_windows_continue_across_snapshot_ids(spark):
    rows = daily_bars()
    rows = [r[:8] + (("snap_a" if i < 6 else "snap_b"),) + r[9:] for i, r in enumerate(rows)]
    out = feat.build_pit_snapshot(frame(spark, rows), generated_at=GENERATED_AT)
    assert {r["snapshot_id"] for r in out.collect()} == {"snap_b"}
    assert out.count() == 3


def test_symbols_do_not_leak_and_order_does_not_matter(spark):
    rows = daily_bars(12, "A") + [r[:1] + ("B",) + tuple(x * 2 if isinstance(x, float) else x
                                                   for x in r[2:]) for r in daily_bars(12)]
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    one = feat.build_pit_snapshot(frame(spark, rows), generated_at=GENERATED_AT)
    two = feat.build_pit_snapshot(frame(spark, shuffled).repartition(5), generated_at=GENERATED_AT)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in two.collect())
    assert a == b and len(a) == 6


def test_restatement_and_repeats_resolve_to_latest(spark):
    rows = daily_bars(12)
    late = rows[11]
    restated = bar(late[0], "KEVO.T1", late[2], 60, late[4], 58, late[6], snapshot="snap_r1",
                   ingested=late[9] + dt.timedelta(days=7))
    out = feat.build_pit_snapshot(frame(spark, rows + [rows[3], restated]),
                                  generated_at=GENERATED_AT)
    last = out.orderBy(F.col("event_ts").desc()).first()
    assert last["snapshot_id"] == "snap_r1"
    assert last["return_1d"] == pytest.approx(58 / 49 - 1)
    assert out.count() == 3


def test_labels_on_three_bars(spark):
    d = days(dt.datetime(2026, 1, 1), 3)
    rows = [bar(d[0], "L", 79, 82, 78, 80, 300), bar(d[1], "L", 80, 81, 75, 76, 420),
            bar(d[2], "L", 77, 96, 77, 95, 390)]
    vol = {r["event_ts"].day: r["target_next_day_abs_return"]
           for r in lab.volatility_labels(frame(spark, rows)).collect()}
    direction = {r["event_ts"].day: r["target_next_day_direction"]
                 for r in lab.direction_labels(frame(spark, rows)).collect()}
    assert vol[1] == pytest.approx(0.05) and vol[2] == pytest.approx(0.25)
    assert direction == {1: 0, 2: 1}


def test_unchanged_close_is_not_up(spark):
    d = days(dt.datetime(2026, 1, 1), 2)
    rows = [bar(d[0], "U", 10, 11, 9, 10, 5), bar(d[1], "U", 10, 11, 9, 10, 5)]
    assert [r[3] for r in lab.direction_labels(frame(spark, rows)).collect()] == [0]


def test_training_rows_join_features_to_both_labels(spark):
    rows = daily_bars(13)
    out = training_rows(frame(spark, rows), with_label_time=True).orderBy("event_ts").collect()
    assert [r["event_ts"].day for r in out] == [10, 11, 12]
    assert out[0]["label_event_ts"].day == 11
    assert out[0]["target_next_day_direction"] == 0


def test_invalid_rows_are_set_aside(spark):
    rows = daily_bars(12)
    bad = list(rows[4])
    bad[3] = 1.0
    rows_bad = rows[:4] + [tuple(bad)] + rows[5:]
    out = feat.pit_feature_series(frame(spark, rows_bad))
    assert out.count() == 11

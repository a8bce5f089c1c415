"""Feature tables that are brought up to date month by month."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from barwright.functions.timeutil import instant_literal
from barwright.operators.features import PIT_HISTORY, build_pit_snapshot
from barwright.operators.labels import labels_from_returns, next_bar_returns
from barwright.plans import refresh
from barwright.plans.incremental import CuratedSeries
from barwright.schemas import DEFAULT_GENERATED_AT, LABEL_SCHEMA, PIT_SNAPSHOT_SCHEMA
from barwright.sources.files import read_table
from tests.bars import bar, frame
from tests.frames import assert_same_rows


def month_files(table):
    return {m: sorted((f, os.path.getmtime(os.path.join(p.removeprefix("file:"), f)))
                      for f in os.listdir(p.removeprefix("file:"))) for m, p in table.files().items()}


def test_update_equals_a_new_build_and_leaves_other_months(spark, sf001, tmp_path):
    path, day = f"{tmp_path}/features", ("2024-02-05T00:00:00Z", "2024-02-06T00:00:00Z")
    bars = read_table(spark, sf001, "market_bars")
    table = refresh.MonthlyTable(spark, path, refresh._WITH_INPUTS)
    table.replace(refresh.features_with_inputs(bars.where(F.col("ingested_at") <= instant_literal(day[0]))))
    before = month_files(table)
    changed = refresh.monthly_feature_table_update(spark, sf001, *day, path=path).toPandas()
    after = month_files(table)
    months = {f"{m:%Y-%m}" for m in changed["month"]}
    assert months and {m for m in after if after[m] != before.get(m)} == months and len(months) < len(after)
    built = build_pit_snapshot(bars.where(F.col("ingested_at") <= instant_literal(day[1])), generated_at=DEFAULT_GENERATED_AT)
    assert_same_rows(table.read().select(*PIT_SNAPSHOT_SCHEMA.names).toPandas(), built.toPandas())
    assert changed["n_rows"].sum() == table.read(list(months)).count()
    assert refresh.monthly_feature_table_update(spark, sf001, *day, path=path).count() == 0


def test_a_second_refresh_finds_nothing(spark, sf001, tmp_path):
    path, later = f"{tmp_path}/features", "2030-01-01T00:00:00Z"
    first = refresh.restated_feature_refresh(spark, sf001, path, later)
    assert first.count() > 0 and first.where("newest_ingested_at <= built_at").count() == 0
    table = refresh.MonthlyTable(spark, path, PIT_SNAPSHOT_SCHEMA)
    before = month_files(table)
    assert refresh.restated_feature_refresh(spark, sf001, path, later).count() == 0
    assert month_files(table) == before


def test_a_late_bar_changes_rows_in_reach_and_no_other_months(spark, tmp_path):
    # Made-up bars, one every ten days, so that ten bars span several months.
    days = [dt.datetime(2021, 1, 1) + dt.timedelta(days=10 * k) for k in range(60)]
    rows = [bar(d, s, 10 + k % 5, 20, 5, 9 + k % 7, 100 + k % 11) for s in ("KEVO", "PRUL") for k, d in enumerate(days)]
    early = rows[:20] + rows[21:]
    late = bar(days[20], "KEVO", 11, 21, 5, 17, 500, ingested=dt.datetime(2024, 1, 1))

    def features(bars):
        return build_pit_snapshot(bars, generated_at=DEFAULT_GENERATED_AT)

    def labels(bars):
        return labels_from_returns(next_bar_returns(bars))

    for name, derive, schema, back, ahead in (("features", features, PIT_SNAPSHOT_SCHEMA, PIT_HISTORY, 0),
                                              ("labels", labels, LABEL_SCHEMA, 0, 1)):
        series = CuratedSeries(spark, f"{tmp_path}/{name}", derive, schema, back, ahead)
        series.fold(frame(spark, early), "first")
        before = month_files(series.derived)
        series.fold(frame(spark, [late]), "late")
        assert_same_rows(series.read().toPandas(), derive(frame(spark, [*early, late])).toPandas())
        reach = days[19 - ahead:22 + back]  # from the two other bars of that month
        changed = {m for m, f in month_files(series.derived).items() if f != before[m]}
        assert changed == {f"{d:%Y-%m}" for d in reach}

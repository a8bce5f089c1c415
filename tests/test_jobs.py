"""Writing, streaming, incremental and approximate jobs against brute-force
or batch results on the stored sf0.01 tables."""

from __future__ import annotations

import csv
import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwright.plans import build, incremental, ingest, monitor
from barwright.plans.incremental import IncrementalSnapshotJob
from barwright.schemas import BAR_COLUMNS, PIT_SNAPSHOT_SCHEMA
from barwright.sources.files import read_table
from barwright.streaming import bars as streaming
from tests.frames import assert_same_rows


def split_bar_files(sf_dir: str, folder: str, parts: int) -> list[str]:
    """Copy the stored bars into ``parts`` files of consecutive rows."""
    table = pq.read_table(os.path.join(sf_dir, "market_bars.parquet"))
    step = math.ceil(table.num_rows / parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"market_bars_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.mark.parametrize("kind", ["bars", "features", "labels"])
def test_stream_in_batches_with_a_restart(spark, sf001, tmp_path, kind):
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    files = split_bar_files(sf001, str(staging), 4)
    root = str(tmp_path / "state")
    run = {"bars": streaming.maintain_curated_bars, "features": streaming.maintain_features,
           "labels": streaming.maintain_labels}[kind]
    for batch_files in (files[:2], files[2:]):
        for f in batch_files:
            os.link(f, source / os.path.basename(f))
        series = run(spark, streaming.bar_stream(spark, str(source)), root)
    result = series.read().toPandas()
    if kind == "bars":
        expected = ingest.bar_upsert_merge(spark, sf001, str(tmp_path / "merge")).toPandas()
        result = result[BAR_COLUMNS]
    elif kind == "features":
        expected = build.pit_feature_snapshot(spark, sf001).toPandas()
    else:
        from barwright.operators import labels as lab
        expected = lab.labels_from_returns(
            lab.next_bar_returns(read_table(spark, sf001, "market_bars"))).toPandas()
    assert_same_rows(result[list(expected.columns)], expected)
    assert len(series.derived.inputs(F.col("input").startswith("batch-"))) == 4
    from barwright.plans import quality
    quarantined = streaming.quarantined_rows(spark, series, root).count()
    assert quarantined == quality.bar_quarantine(spark, sf001).count()


def test_replayed_batch_changes_nothing(spark, sf001, tmp_path):
    from barwright.operators import features as feat
    series = incremental.CuratedSeries(
        spark, str(tmp_path), lambda b: feat.build_pit_snapshot(b, generated_at="2026-01-06T00:00:00Z"),
        PIT_SNAPSHOT_SCHEMA, back=feat.PIT_HISTORY)
    bars = read_table(spark, sf001, "market_bars")
    assert series.fold(bars, "only")
    first = series.read().toPandas()
    assert not series.fold(bars, "only")
    assert_same_rows(series.read().toPandas(), first)


def test_incremental_job_resumes_after_a_stop(spark, sf001, duck_sf001, tmp_path):
    root = str(tmp_path)
    bars = read_table(spark, sf001, "market_bars")
    manifest = read_table(spark, sf001, "snapshot_manifest")
    first = IncrementalSnapshotJob(spark, bars, manifest, root)
    done = first.run(200)
    assert len(done) == 200
    resumed = IncrementalSnapshotJob(spark, bars, manifest, root)
    assert resumed.pending()[0] not in done
    resumed.run_all(200)
    assert resumed.pending() == []
    out = resumed.features().select(*[f.name for f in PIT_SNAPSHOT_SCHEMA.fields]).toPandas()
    assert_same_rows(out, duck_sf001.execute(incremental.INCREMENTAL_SNAPSHOT_JOB_SQL).df())


# -------------------------------------------------------------------- CSV

REQUIRED = BAR_COLUMNS


def _csv_expected(lines: pd.DataFrame) -> tuple[int, dict]:
    """Accepted line count and reject reasons from Python's csv module."""
    from barwright.functions.text import WHITESPACE
    import re
    accepted = 0
    reasons: dict = {}
    ts_re = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$")
    ing_re = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$")
    num_re = re.compile(r"^([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)$")
    vol_re = re.compile(r"^-?\d+$")
    for name, group in lines.sort_values("line_no").groupby("export_file"):
        rows = list(group.itertuples(index=False))
        header_text = rows[0].line.lstrip("\ufeff").rstrip("\r")
        header = header_text.split(",")
        if any(c not in header for c in REQUIRED):
            continue
        for r in rows[1:]:
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            if text == "" or text == header_text:
                continue
            fields = next(csv.reader([text]))
            reason = None
            if len(fields) != len(header):
                reason = "field_count"
            else:
                v = {c: fields[header.index(c)] for c in REQUIRED}
                checks = {"event_ts": ts_re, "ingested_at": ing_re, "volume": vol_re}
                parsed = {}
                for c in REQUIRED:
                    raw = v[c]
                    if raw == "":
                        continue
                    if c in checks and not checks[c].match(raw):
                        reason = reason or "parse"
                    elif c in ("open", "high", "low", "close"):
                        if not num_re.match(raw):
                            reason = reason or "parse"
                        else:
                            parsed[c] = float(raw)
                    elif c == "volume":
                        parsed[c] = int(raw)
                if reason is None:
                    for c in REQUIRED:
                        if v[c] == "" or (c in parsed and isinstance(parsed[c], float)
                                          and math.isnan(parsed[c])):
                            reason = "null"
                            break
                if reason is None:
                    for c in ("symbol", "source", "snapshot_id"):
                        if v[c].strip(WHITESPACE) == "":
                            reason = "blank"
                            break
                if reason is None:
                    p = [parsed[c] for c in ("open", "high", "low", "close")]
                    if any(math.isinf(x) for x in p):
                        reason = "non_finite"
                    elif any(x <= 0 for x in p):
                        reason = "non_positive"
                    elif parsed["volume"] < 0:
                        reason = "negative_volume"
                    elif p[1] < max(p[0], p[2], p[3]) or p[2] > min(p[0], p[1], p[3]):
                        reason = "ohlc"
            if reason is None:
                accepted += 1
            else:
                reasons[(name, r.line_no)] = reason
    return accepted, reasons


def test_csv_lines_match_python_csv(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    lines = pd.read_parquet(os.path.join(base, "bar_csv_lines.parquet"))
    lines["export_file"] = lines["export_file"].astype(str)
    lines["line"] = lines["line"].astype(str)
    accepted, reasons = _csv_expected(lines)
    got = {(r["export_file"], r["line_no"]): r["reason"]
           for r in ingest.csv_line_rejects(spark, base).collect()}
    assert got == reasons
    assert ingest.csv_bar_ingest(spark, base).count() == accepted


def test_csv_schema_report(spark, data_root):
    report = {r["export_file"]: r for r in
              ingest.csv_file_schema_report(spark, os.path.join(data_root, "sf0.1")).collect()}
    assert any(r["reordered"] for r in report.values())
    assert any(r["extra"] == ["adj_close", "vwap"] for r in report.values())
    assert all(r["loadable"] == (r["missing"] == []) for r in report.values())


# ------------------------------------------------------------ approximate

def test_quantiles_within_rank_error(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "feature_snapshots.parquet"))
    df["feature_set_version"] = df["feature_set_version"].astype(object)
    out = monitor.feature_quantiles_approx(spark, sf001).collect()
    assert out
    for r in out:
        vals = df.loc[df["feature_set_version"] == r["feature_set_version"], r["feature"]]
        vals = np.sort(vals[np.isfinite(vals)].to_numpy())
        assert len(vals) == r["n"]
        for name, q in [("p01", .01), ("p05", .05), ("p25", .25), ("p50", .5), ("p75", .75),
                        ("p95", .95), ("p99", .99)]:
            lo = np.searchsorted(vals, r[name], side="left")
            hi = np.searchsorted(vals, r[name], side="right")
            target = q * len(vals)
            assert lo - 0.001 * len(vals) - 1 <= target <= hi + 0.001 * len(vals) + 1


def test_distinct_symbols_within_bound(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "market_bars.parquet"))
    df = df.astype({"snapshot_id": object, "symbol": object})
    exact = df.dropna(subset=["snapshot_id"]).groupby("snapshot_id")["symbol"].nunique()
    rows = df.dropna(subset=["snapshot_id"]).groupby("snapshot_id").size()
    for r in monitor.distinct_symbols_approx(spark, sf001).collect():
        e = exact[r["snapshot_id"]]
        assert r["rows"] == rows[r["snapshot_id"]]
        assert abs(r["symbols"] - e) <= max(1, 0.05 * e)


def test_psi_close_to_exact(spark, sf001):
    df = pd.read_parquet(os.path.join(sf001, "feature_snapshots.parquet"))
    df = df[(df["feature_set_version"].astype(object) == "pit_features_v1") & df["event_ts"].notna()]
    ref = df[(df["event_ts"] >= "2018-01-01") & (df["event_ts"] < "2020-01-01")]
    got = {(r["feature"], r["month"]): r for r in monitor.feature_drift_psi(spark, sf001).collect()}
    assert got
    checked = 0
    for f in ["return_1d", "volume_zscore_5d"]:
        rv = ref[f][np.isfinite(ref[f])].to_numpy()
        edges = np.quantile(rv, [i / 10 for i in range(1, 10)], method="inverted_cdf")
        q = np.bincount(np.searchsorted(edges, rv, side="right"), minlength=10) / len(rv)
        later = df[df["event_ts"] >= "2020-01-01"]
        for month, grp in later.groupby(later["event_ts"].dt.to_period("M")):
            v = grp[f][np.isfinite(grp[f])].to_numpy()
            if len(v) == 0:
                continue
            p = np.bincount(np.searchsorted(edges, v, side="right"), minlength=10) / len(v)
            p, qq = np.maximum(p, 1e-4), np.maximum(q, 1e-4)
            exact = float(np.sum((p - qq) * np.log(p / qq)))
            row = got[(f, month.to_timestamp().to_pydatetime())]
            assert row["n"] == len(v)
            assert abs(row["psi"] - exact) <= 0.01
            checked += 1
    assert checked > 10


# ------------------------------------------------------------- writes

def test_snapshot_job_replaces_only_its_partitions(spark, sf001, tmp_path):
    out = str(tmp_path)
    other = build.basic_feature_snapshot(spark, sf001)
    ingest.write_snapshot(other, out)
    first = ingest.snapshot_job(spark, sf001, out).toPandas()
    again = ingest.snapshot_job(spark, sf001, out).toPandas()
    assert_same_rows(again, first)
    stored = spark.read.schema(
        "event_ts timestamp_ntz, symbol string, snapshot_id string, feature_set_version string,"
        " generated_at timestamp, return_1d double").parquet(out)
    assert stored.where(F.col("feature_set_version") == "basic_v1").count() == other.count()
    assert dict(stored.dtypes)["snapshot_id"] == "string"


def test_canonical_export_positions(spark, sf001, tmp_path):
    out = ingest.canonical_sort_export(spark, sf001, str(tmp_path / "export")).orderBy("position").toPandas()
    assert list(out["position"]) == list(range(len(out)))
    keys = list(zip(out["symbol"], out["event_ts"]))
    assert keys == sorted(keys)


def test_view_with_broken_schema_is_rejected(spark, sf001):
    from barwright.sources.files import read_table as read
    (read(spark, sf001, "market_bars").withColumn("volume", F.col("volume").cast("double"))
     .createOrReplaceTempView("bars_with_float_volume"))
    with pytest.raises(ValueError, match="volume must be integer"):
        ingest.bars_from_view(spark, "bars_with_float_volume")
    (read(spark, sf001, "market_bars").withColumnRenamed("close", "Close")
     .createOrReplaceTempView("bars_with_renamed_close"))
    with pytest.raises(ValueError, match=r"Missing required columns: \['close'\]"):
        ingest.bars_from_view(spark, "bars_with_renamed_close")

"""Bar and snapshot contracts: each rule fires on a seeded defect with its
message, clean input passes, and the reports agree with a brute-force count
over the stored tables in file order."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from barwright.functions.text import WHITESPACE, is_blank
from barwright.operators import contracts
from barwright.plans import quality
from barwright.schemas import BAR_COLUMNS, BAR_SCHEMA
from tests.bars import bar, two_symbol_bars

UTC = dt.timezone.utc


def with_position(spark, rows, schema):
    fields = list(schema.fields) + [StructField("position", LongType())]
    return spark.createDataFrame([tuple(r) + (i,) for i, r in enumerate(rows)],
                                 StructType(fields))


def verdict(df):
    row = contracts.bar_contract_verdict(df).first()
    return row["passed"], row["rule"], row["message"]


def replace_column(rows, schema, name, values, data_type):
    idx = [f.name for f in schema.fields].index(name)
    new_rows = [tuple(v if i == idx else x for i, x in enumerate(r)) for r, v in zip(rows, values)]
    fields = [StructField(f.name, data_type) if f.name == name else f for f in schema.fields]
    return new_rows, StructType(fields)


def set_value(rows, row_index, name, value):
    idx = BAR_COLUMNS.index(name)
    out = [list(r) for r in rows]
    out[row_index][idx] = value
    return [tuple(r) for r in out]


def test_clean_sample_passes(spark):
    assert verdict(with_position(spark, two_symbol_bars(), BAR_SCHEMA)) == (True, None, None)


def test_empty_table_passes_both_contracts(spark):
    assert verdict(with_position(spark, [], BAR_SCHEMA)) == (True, None, None)
    empty = spark.createDataFrame([], contracts_snapshot_schema())
    assert contracts.snapshot_contract_verdict(empty).first()["passed"]


def test_missing_column(spark):
    df = with_position(spark, two_symbol_bars(), BAR_SCHEMA).drop("close")
    assert verdict(df) == (False, "B1", "Missing required columns: ['close']")


def test_case_differs_counts_as_missing(spark):
    df = with_position(spark, two_symbol_bars(), BAR_SCHEMA).withColumnRenamed("close", "Close")
    assert verdict(df)[1] == "B1"


@pytest.mark.parametrize("rule,message,mutate", [
    ("B2", "Required columns contain null values.",
     lambda rows: set_value(rows, 1, "symbol", None)),
    ("B2", "Required columns contain null values.",
     lambda rows: set_value(rows, 1, "open", float("nan"))),
    ("B4", "Duplicate primary key found: event_ts + symbol.", lambda rows: rows + [rows[0]]),
    ("B6", "symbol must be not null", lambda rows: set_value(rows, 0, "symbol", "")),
    ("B6", "source must be not null", lambda rows: set_value(rows, 0, "source", "\t")),
    ("B6", "snapshot_id must be not null", lambda rows: set_value(rows, 0, "snapshot_id", "\u00a0")),
    ("B8", "open must contain finite values", lambda rows: set_value(rows, 0, "open", math.inf)),
    ("B8", "low must contain finite values", lambda rows: set_value(rows, 0, "low", -math.inf)),
    ("B9", "Price column must be positive: close", lambda rows: set_value(rows, 0, "close", -1.0)),
    ("B10", "rows must be ordered by symbol and event_ts",
     lambda rows: [rows[1], rows[0]] + rows[2:]),
    ("B12", "Volume must be non-negative.", lambda rows: set_value(rows, 0, "volume", -100)),
    ("B14", "invalid OHLC relationship", lambda rows: set_value(rows, 0, "high", 49.0)),
    ("B14", "invalid OHLC relationship", lambda rows: set_value(rows, 0, "low", 200.0)),
])
def test_row_rules(spark, rule, message, mutate):
    assert verdict(with_position(spark, mutate(two_symbol_bars()), BAR_SCHEMA)) == \
        (False, rule, message)


def test_interleaved_symbols_fail_only_the_table_order_rule(spark):
    rows = two_symbol_bars()
    interleaved = [rows[0], rows[3], rows[1], rows[4], rows[2]]
    report = {(r["rule"], r["column_name"]): r["violations"] for r in
              contracts.bar_contract_report(with_position(spark, interleaved, BAR_SCHEMA)).collect()}
    assert report[("B10", None)] == 0 and report[("B13", None)] == 2
    assert verdict(with_position(spark, interleaved, BAR_SCHEMA))[1] == "B13"


@pytest.mark.parametrize("name,data_type,value,rule,message", [
    ("event_ts", StringType(), "2026-01-01", "B3", "event_ts must be datetime"),
    ("ingested_at", StringType(), "2026-01-01", "B3", "ingested_at must be datetime"),
    ("symbol", LongType(), 1, "B5", "symbol must be string"),
    ("open", StringType(), "100", "B7", "open must be number"),
    ("volume", DoubleType(), 1.0, "B11", "volume must be integer"),
])
def test_schema_rules(spark, name, data_type, value, rule, message):
    rows = two_symbol_bars()
    new_rows, schema = replace_column(rows, BAR_SCHEMA, name, [value] * len(rows), data_type)
    assert verdict(with_position(spark, new_rows, schema)) == (False, rule, message)


def test_raising_validator(spark):
    with pytest.raises(ValueError, match="Volume must be non-negative."):
        contracts.validate_market_bars(
            with_position(spark, set_value(two_symbol_bars(), 0, "volume", -1), BAR_SCHEMA))


# ------------------------------------------------------------ snapshots

def contracts_snapshot_schema():
    return StructType([
        StructField("event_ts", TimestampNTZType()), StructField("symbol", StringType()),
        StructField("snapshot_id", StringType()), StructField("feature_set_version", StringType()),
        StructField("generated_at", TimestampType()), StructField("spread", DoubleType())])


def two_row_snapshot():
    """Two made-up stored rows of one symbol with one feature."""
    built = dt.datetime(2025, 11, 20, 6, 15, tzinfo=UTC)
    return [(dt.datetime(2025, 11, 17, 16), "RUDA.T2", "week_47", "ranges_a", built, 3.75),
            (dt.datetime(2025, 11, 19, 16), "RUDA.T2", "week_47", "ranges_a", built, -1.5)]


def snap_verdict(spark, rows, schema=None):
    df = with_position(spark, rows, schema or contracts_snapshot_schema())
    row = contracts.snapshot_contract_verdict(df).first()
    return row["passed"], row["rule"], row["message"]


def test_snapshot_clean_passes(spark):
    assert snap_verdict(spark, two_row_snapshot()) == (True, None, None)


@pytest.mark.parametrize("rule,message,mutate", [
    ("C2", "null required values: ['snapshot_id']",
     lambda r: [r[0][:2] + (None,) + r[0][3:], r[1]]),
    ("C3", "duplicate primary keys", lambda r: [r[0], r[0]]),
    ("C6", "symbol cannot contain blank values", lambda r: [(r[0][0], "  ") + r[0][2:], r[1]]),
    ("C7", "rows must be ordered by symbol and event_ts", lambda r: [r[1], r[0]]),
    ("C10", "spread must contain finite values", lambda r: [r[0][:5] + (math.inf,), r[1]]),
    ("C10", "spread must contain finite values", lambda r: [r[0][:5] + (None,), r[1]]),
])
def test_snapshot_row_rules(spark, rule, message, mutate):
    assert snap_verdict(spark, mutate(two_row_snapshot())) == (False, rule, message)


def test_snapshot_schema_rules(spark):
    rows = two_row_snapshot()
    no_feature = [r[:5] for r in rows]
    schema = StructType(contracts_snapshot_schema().fields[:5])
    assert snap_verdict(spark, no_feature, schema)[1] == "C8"
    text_rows, text_schema = replace_column(rows, contracts_snapshot_schema(), "spread",
                                            ["x", "y"], StringType())
    assert snap_verdict(spark, text_rows, text_schema) == (False, "C9", "spread must be numeric")
    ts_rows, ts_schema = replace_column(rows, contracts_snapshot_schema(), "event_ts",
                                        ["a", "b"], StringType())
    assert snap_verdict(spark, ts_rows, ts_schema) == (False, "C4", "event_ts must be datetime")


def test_two_versions_of_one_bar_pass(spark):
    rows = two_row_snapshot()
    both = [rows[0], rows[0][:3] + ("ranges_b",) + rows[0][4:], rows[1]]
    assert snap_verdict(spark, both) == (True, None, None)


# ------------------------------------------------- brute force on tables

def read_frame(path: str) -> pd.DataFrame:
    """A stored table as plain pandas columns (no categoricals), file order kept."""
    df = pq.read_table(path).to_pandas()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.CategoricalDtype):
            df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df


def _blank(v) -> bool:
    return isinstance(v, str) and v.strip(WHITESPACE) == ""


def bar_report_brute_force(path: str) -> dict:
    df = read_frame(path)
    out: dict = {}
    for c in BAR_COLUMNS:
        col = df[c]
        out[("B2", c)] = int(col.isna().sum())
    for c in ["symbol", "source", "snapshot_id"]:
        out[("B6", c)] = int(df[c].map(_blank).sum())
    for c in ["open", "high", "low", "close"]:
        x = df[c].to_numpy(dtype=float)
        out[("B8", c)] = int(np.isinf(x).sum())
        out[("B9", c)] = int((x <= 0).sum())
    out[("B12", "volume")] = int((df["volume"].fillna(0) < 0).sum())
    o, h, lo, c = (df[n].to_numpy(dtype=float) for n in ["open", "high", "low", "close"])
    present = ~(np.isnan(o) | np.isnan(h) | np.isnan(lo) | np.isnan(c))
    with np.errstate(invalid="ignore"):
        bad = (h < np.fmax(np.fmax(o, lo), c)) | (lo > np.fmin(np.fmin(o, h), c))
    out[("B14", None)] = int((present & bad).sum())
    keyed = df[df["event_ts"].notna() & df["symbol"].notna()]
    sizes = keyed.groupby(["event_ts", "symbol"], observed=True).size()
    out[("B4", None)] = int(sizes[sizes > 1].sum())
    b10 = 0
    last: dict = {}
    prev = None
    b13 = 0
    for sym, ts in zip(keyed["symbol"], keyed["event_ts"]):
        if sym in last and ts < last[sym]:
            b10 += 1
        last[sym] = ts
        if prev is not None and (sym, ts) < prev:
            b13 += 1
        prev = (sym, ts)
    out[("B10", None)] = b10
    out[("B13", None)] = b13
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bar_report_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = bar_report_brute_force(f"{base}/market_bars.parquet")
    got = {(r["rule"], r["column_name"]): r["violations"]
           for r in quality.bar_contract_report(spark, base).collect()}
    for key, value in expected.items():
        assert got[key] == value, key
    assert all(got[("B1", c)] == 0 for c in BAR_COLUMNS)


def test_bar_verdict_is_first_failing_rule(spark, sf001):
    row = quality.validate_market_bars(spark, sf001).first()
    assert (row["passed"], row["rule"]) == (False, "B2")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_report_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    df = read_frame(f"{base}/feature_snapshots.parquet")
    got = {(r["rule"], r["column_name"]): r["violations"]
           for r in quality.snapshot_contract_report(spark, base).collect()}
    meta = ["event_ts", "symbol", "snapshot_id", "feature_set_version", "generated_at"]
    for c in meta:
        assert got[("C2", c)] == int(df[c].isna().sum())
    for c in ["symbol", "snapshot_id", "feature_set_version"]:
        assert got[("C6", c)] == int(df[c].map(_blank).sum())
    key = df.dropna(subset=meta[:4])
    sizes = key.groupby(meta[:4], observed=True).size()
    assert got[("C3", None)] == int(sizes[sizes > 1].sum())
    keyed = df[df["symbol"].notna() & df["event_ts"].notna()]
    pairs = list(zip(keyed["symbol"], keyed["event_ts"]))
    assert got[("C7", None)] == sum(1 for a, b in zip(pairs, pairs[1:]) if b < a)
    for f in [c for c in df.columns if c not in meta]:
        x = df[f].to_numpy(dtype=float)
        assert got[("C10", f)] == int((~np.isfinite(x)).sum()), f


def test_partition_verdicts_cover_every_build(spark, sf001):
    df = read_frame(f"{sf001}/feature_snapshots.parquet")
    groups = df.dropna(subset=["feature_set_version", "snapshot_id"]).groupby(
        ["feature_set_version", "snapshot_id"], observed=True).size()
    out = quality.snapshot_partition_verdicts(spark, sf001)
    assert out.count() == len(groups)
    rows = {(r["feature_set_version"], r["snapshot_id"]): r for r in out.collect()}
    for k, n in groups.items():
        assert rows[k]["rows"] == n
    assert out.where(F.col("passed")).count() > 0


def test_blank_texts_are_those_that_python_strips_to_nothing(spark):
    texts = ["", " ", "!", "a", " a", "~", "\x7f", "\x00", "　", "　x", "\xa0 \t", "é", "\U0001f600", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_blank("t").alias("blank")).collect()
    assert [r.blank for r in rows] == [None if t is None else not t.strip() for t in texts]

"""Feature and label jobs over a folder of stored tables.

Each job takes the session and the folder holding ``<table>.parquet`` files
and returns a DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import audits, contracts, vintage
from barwright.operators import features as feat
from barwright.operators import labels as lab
from barwright.plans.ingest import ingest_csv_exports
from barwright.plans.sql import LABELS_CTE, PIT_FEATURES_CTE, RESOLVED_BARS_CTE, TRAINING_CTE
from barwright.schemas import (
    BAR_COLUMNS,
    BASIC_VERSION,
    DEFAULT_GENERATED_AT,
    PIT_VERSION,
)
from barwright.session import run_dir
from barwright.sources.files import read_table, with_file_position


def bars_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_bars")


def checked_bars(bars: DataFrame, strict: bool, rejects_dir: str) -> DataFrame:
    """``bars`` for a build.  Strict builds take all or nothing: one row that
    breaks the bar contract stops them with the first broken rule's message.
    Other builds leave invalid rows out, and those are written to ``rejects_dir``
    with the rule each one breaks."""
    if strict:
        contracts.validate_market_bars(with_file_position(bars))
    else:
        audits.quarantine_rows(bars).write.parquet(rejects_dir)
    return bars


# ------------------------------------------------------------ snapshots

def pit_feature_snapshot(spark: SparkSession, base_dir: str,
                         feature_set_version: str = PIT_VERSION,
                         generated_at=DEFAULT_GENERATED_AT, strict: bool = False,
                         rejects_dir: str | None = None) -> DataFrame:
    """Eight trailing features per resolved valid bar, complete rows only."""
    bars = checked_bars(bars_table(spark, base_dir), strict, rejects_dir or run_dir(spark, "rejected_bars"))
    return feat.build_pit_snapshot(bars, feature_set_version, generated_at)


PIT_FEATURE_SNAPSHOT_SQL = "WITH " + PIT_FEATURES_CTE + "\nSELECT * FROM pit_snapshot"


def basic_feature_snapshot(spark: SparkSession, base_dir: str,
                           feature_set_version: str = BASIC_VERSION,
                           generated_at=DEFAULT_GENERATED_AT, strict: bool = False,
                           rejects_dir: str | None = None) -> DataFrame:
    """Four basic features per resolved valid bar, finite rows only."""
    bars = checked_bars(bars_table(spark, base_dir), strict, rejects_dir or run_dir(spark, "rejected_bars"))
    return feat.build_basic_snapshot(bars, feature_set_version, generated_at)


def vintage_feature_snapshot(spark: SparkSession, base_dir: str,
                             feature_set_version: str = PIT_VERSION,
                             generated_at=DEFAULT_GENERATED_AT, strict: bool = False,
                             rejects_dir: str | None = None) -> DataFrame:
    """The point-in-time features that were known when each bar first arrived."""
    bars = checked_bars(bars_table(spark, base_dir), strict, rejects_dir or run_dir(spark, "rejected_bars"))
    return vintage.build_vintage_snapshot(bars, feature_set_version, generated_at)


BASIC_FEATURE_SNAPSHOT_SQL = "WITH " + RESOLVED_BARS_CTE + """,
basic_series AS (
    SELECT event_ts, symbol, snapshot_id,
        close / lag(close, 1) OVER w - 1 AS return_1d,
        CASE WHEN lag(volume, 1) OVER w = 0
             THEN CASE WHEN volume > 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
             ELSE volume::DOUBLE / lag(volume, 1) OVER w - 1 END AS volume_change_1d,
        close / open - 1 AS intraday_return,
        (high - low) / close AS high_low_range
    FROM resolved_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)
)
SELECT event_ts, symbol, snapshot_id, 'basic_v1' AS feature_set_version,
    TIMESTAMPTZ '2026-01-06 00:00:00+00' AS generated_at,
    return_1d, volume_change_1d, intraday_return, high_low_range
FROM basic_series
WHERE isfinite(return_1d) AND isfinite(volume_change_1d) AND isfinite(intraday_return)
  AND isfinite(high_low_range)"""


# ---------------------------------------------------------------- labels

def volatility_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """|next close / close - 1| per resolved valid bar with a next bar."""
    return lab.volatility_labels(bars_table(spark, base_dir))


VOLATILITY_LABELS_SQL = ("WITH " + LABELS_CTE
                         + "\nSELECT event_ts, symbol, snapshot_id, target_next_day_abs_return"
                         " FROM bar_labels")


def direction_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when the next close is higher, else 0, per bar with a next bar."""
    return lab.direction_labels(bars_table(spark, base_dir))


DIRECTION_LABELS_SQL = ("WITH " + LABELS_CTE
                        + "\nSELECT event_ts, symbol, snapshot_id, target_next_day_direction"
                        " FROM bar_labels")


def next_day_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """close[t+1] / close - 1 per resolved valid bar; null on the last bar."""
    return lab.next_bar_returns(bars_table(spark, base_dir)).select(
        "event_ts", "symbol", "next_day_return")


NEXT_DAY_RETURN_SQL = ("WITH " + LABELS_CTE
                       + "\nSELECT event_ts, symbol, next_day_return FROM next_returns")


# ------------------------------------------------------ single features

def _pit_column(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return feat.pit_feature_series(bars_table(spark, base_dir)).select(
            "event_ts", "symbol", name)
    job.__name__ = name
    job.__doc__ = f"``{name}`` of the point-in-time set per resolved valid bar, warm-up nulls kept."
    return job


def _pit_column_sql(name: str) -> str:
    return "WITH " + PIT_FEATURES_CTE + f"\nSELECT event_ts, symbol, {name} FROM pit_series"


return_1d = _pit_column("return_1d")
return_5d = _pit_column("return_5d")
volume_change_1d = _pit_column("volume_change_1d")
close_to_ma_5d = _pit_column("close_to_ma_5d")
close_to_ma_10d = _pit_column("close_to_ma_10d")
rolling_volatility_5d = _pit_column("rolling_volatility_5d")
volume_zscore_5d = _pit_column("volume_zscore_5d")
high_low_range_absolute = _pit_column("high_low_range")

RETURN_1D_SQL = _pit_column_sql("return_1d")
RETURN_5D_SQL = _pit_column_sql("return_5d")
VOLUME_CHANGE_1D_SQL = _pit_column_sql("volume_change_1d")
CLOSE_TO_MA_5D_SQL = _pit_column_sql("close_to_ma_5d")
CLOSE_TO_MA_10D_SQL = _pit_column_sql("close_to_ma_10d")
ROLLING_VOLATILITY_5D_SQL = _pit_column_sql("rolling_volatility_5d")
VOLUME_ZSCORE_5D_SQL = _pit_column_sql("volume_zscore_5d")
HIGH_LOW_RANGE_ABSOLUTE_SQL = _pit_column_sql("high_low_range")


def intraday_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """close / open - 1 of each resolved valid bar."""
    from barwright.operators.resolve import resolved_bars
    return resolved_bars(bars_table(spark, base_dir)).select(
        "event_ts", "symbol", feat.intraday_return().alias("intraday_return"))


INTRADAY_RETURN_SQL = ("WITH " + RESOLVED_BARS_CTE
                       + "\nSELECT event_ts, symbol, close / open - 1 AS intraday_return"
                       " FROM resolved_bars")


def high_low_range_relative(spark: SparkSession, base_dir: str) -> DataFrame:
    """(high - low) / close of each resolved valid bar."""
    from barwright.operators.resolve import resolved_bars
    return resolved_bars(bars_table(spark, base_dir)).select(
        "event_ts", "symbol", feat.high_low_range_relative().alias("high_low_range"))


HIGH_LOW_RANGE_RELATIVE_SQL = ("WITH " + RESOLVED_BARS_CTE
                               + "\nSELECT event_ts, symbol, (high - low) / close AS high_low_range"
                               " FROM resolved_bars")


def rolling_close_mean(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Mean close of the last n bars, full windows only."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    from barwright.functions.series import rolling_mean
    return feat.single_feature(bars_table(spark, base_dir), "close_mean",
                               lambda w: rolling_mean("close", n, w), back=n - 1)


ROLLING_CLOSE_MEAN_SQL = "WITH " + RESOLVED_BARS_CTE + """
SELECT event_ts, symbol,
    CASE WHEN count(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS close_mean
FROM resolved_bars
WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)"""


def rolling_return_std(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Sample deviation of the last n one-bar returns, full windows only."""
    return feat.rolling_volatility(bars_table(spark, base_dir), n, "return_std")


ROLLING_RETURN_STD_SQL = "WITH " + RESOLVED_BARS_CTE + """,
r AS (
    SELECT event_ts, symbol, close / lag(close) OVER w - 1 AS r1
    FROM resolved_bars WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)
)
SELECT event_ts, symbol,
    CASE WHEN count(r1) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(r1) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS return_std
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)"""


def pct_change_n(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """close / close[t-n] - 1 per resolved valid bar."""
    if n < 1:
        raise ValueError("n must be at least 1")
    from barwright.functions.series import pct_change
    return feat.single_feature(bars_table(spark, base_dir), "pct_change",
                               lambda w: pct_change("close", n, w), back=n)


PCT_CHANGE_N_SQL = "WITH " + RESOLVED_BARS_CTE + """
SELECT event_ts, symbol, close / lag(close, 20) OVER (PARTITION BY symbol ORDER BY event_ts) - 1
    AS pct_change
FROM resolved_bars"""


def training_rows(bars: DataFrame, feature_set_version: str = PIT_VERSION,
                  generated_at=DEFAULT_GENERATED_AT, with_label_time: bool = False,
                  fits: bool = False) -> DataFrame:
    """Complete point-in-time features joined to both next-bar labels.

    Features and labels come from one pass over the bars: the window
    computes the trailing features and the next close together, so the
    "join" on (event_ts, symbol, snapshot_id) is a projection of the same
    row and needs no shuffle.  Labels never enter the feature expressions.
    With ``with_label_time`` the next bar's time is kept as ``label_event_ts``.
    ``fits`` says that every symbol is known to fit one task.
    """
    from barwright.functions.series import next_value
    from barwright.operators.resolve import bar_series
    from barwright.schemas import DIRECTION_TARGET, PIT_FEATURES, VOLATILITY_TARGET

    def stages(w):
        s = feat.pit_stages(w)
        return [dict(s[0], _next_close=next_value("close", w),
                     _next_ts=next_value("event_ts", w)), s[1]]

    series = bar_series(bars, stages, back=feat.PIT_HISTORY, forward=1, fits=fits)
    r = F.col("_next_close") / F.col("close") - F.lit(1.0)
    carry = ("_next_ts",) if with_label_time else ()
    snap = feat.stamp_and_keep_complete(
        series.where(F.col("_next_close").isNotNull())
        .withColumn("_r", r), PIT_FEATURES + ["_r"], feature_set_version, generated_at, carry)
    out = snap.select(*[c for c in snap.columns if c not in ("_r", "_next_ts")],
                      F.abs(F.col("_r")).alias(VOLATILITY_TARGET),
                      (F.col("_r") > F.lit(0.0)).cast("long").alias(DIRECTION_TARGET),
                      *([F.col("_next_ts").alias("label_event_ts")] if with_label_time else []))
    return out


def training_set(spark: SparkSession, base_dir: str,
                 feature_set_version: str = PIT_VERSION,
                 generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Model-ready rows: features of a bar with the labels of its next bar."""
    return training_rows(bars_table(spark, base_dir), feature_set_version, generated_at)


TRAINING_SET_SQL = "WITH " + TRAINING_CTE + "\nSELECT * FROM training"


def all_source_training_set(spark: SparkSession, base_dir: str,
                            feature_set_version: str = PIT_VERSION,
                            generated_at=DEFAULT_GENERATED_AT, out_dir: str | None = None) -> DataFrame:
    """The training set of the stored bars and the CSV exports as one history.

    Written to ``out_dir``: rejected files, lines and bars with their reasons, and
    the training set itself (``training``)."""
    out = out_dir or run_dir(spark, "all_source_training_set")
    stored = checked_bars(bars_table(spark, base_dir), False, out + "/rejected_bars")
    exported = spark.read.parquet(ingest_csv_exports(read_table(spark, base_dir, "bar_csv_lines"), out))
    rows = training_rows(stored.select(*BAR_COLUMNS).unionByName(exported.select(*BAR_COLUMNS)),
                         feature_set_version, generated_at)
    rows.write.parquet(out + "/training")
    return spark.read.schema(rows.schema).parquet(out + "/training")

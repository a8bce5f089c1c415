"""Point-in-time and basic feature snapshots built from resolved bars.

Every feature of a bar uses only that bar and earlier bars of the same
symbol (by ``event_ts``), so appending or changing a later bar never changes
an earlier row.  Offsets count rows, not days.  A snapshot row is kept only
when all of its features are finite: each symbol loses its warm-up rows, and
rows hit by zero or flat volume drop out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.rules import is_finite
from barwright.functions.series import (
    pct_change,
    ratio_or_nan,
    pct_change_zero_aware,
    rolling_mean,
    rolling_std,
    zscore,
)
from barwright.functions.timeutil import instant_literal
from barwright.operators.resolve import bar_series
from barwright.operators.series import Stages
from barwright.schemas import BASIC_FEATURES, BASIC_VERSION, PIT_FEATURES, PIT_VERSION

# Rows of history (before the current bar) each feature set reads.
PIT_HISTORY = 9
BASIC_HISTORY = 1


def _close() -> Column:
    return F.col("close").cast("double")


def return_1d(w: WindowSpec) -> Column:
    return pct_change("close", 1, w)


def return_5d(w: WindowSpec) -> Column:
    return pct_change("close", 5, w)


def close_to_ma(n: int, w: WindowSpec) -> Column:
    """close / mean of the last n closes, current included (a ratio near 1)."""
    return _close() / rolling_mean("close", n, w)


def volume_change_1d(w: WindowSpec) -> Column:
    return pct_change_zero_aware("volume", 1, w)


def volume_zscore_5d(w: WindowSpec) -> Column:
    return zscore("volume", 5, w)


def high_low_range_absolute() -> Column:
    return F.col("high").cast("double") - F.col("low").cast("double")


def high_low_range_relative() -> Column:
    return high_low_range_absolute() / _close()


def intraday_return() -> Column:
    return _close() / F.col("open").cast("double") - F.lit(1.0)


def pit_stages(w: WindowSpec) -> Stages:
    """The eight point-in-time features.  The first stage computes each
    window aggregate once; the second derives volatility from the returns
    and the volume z-score from the 5-bar volume mean and deviation."""
    return [
        {
            "return_1d": return_1d(w),
            "return_5d": return_5d(w),
            "close_to_ma_5d": close_to_ma(5, w),
            "close_to_ma_10d": close_to_ma(10, w),
            "high_low_range": high_low_range_absolute(),
            "volume_change_1d": volume_change_1d(w),
            "_vol_mean_5": rolling_mean("volume", 5, w),
            "_vol_std_5": rolling_std("volume", 5, w),
        },
        {
            "rolling_volatility_5d": rolling_std("return_1d", 5, w),
            "volume_zscore_5d": ratio_or_nan(F.col("volume").cast("double") - F.col("_vol_mean_5"),
                                             F.col("_vol_std_5")),
        },
    ]


def basic_stages(w: WindowSpec) -> Stages:
    return [{
        "return_1d": return_1d(w),
        "volume_change_1d": volume_change_1d(w),
        "intraday_return": intraday_return(),
        "high_low_range": high_low_range_relative(),
    }]


def resolve_generated_at(generated_at) -> dt.datetime:
    """The build time stamped on every row: now in UTC when not given."""
    if generated_at is None:
        return dt.datetime.now(dt.timezone.utc)
    from barwright.functions.timeutil import parse_instant
    return parse_instant(generated_at)


def stamp_and_keep_complete(df: DataFrame, features: list[str], version: str,
                            generated_at, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add the lineage stamp, project the snapshot columns and keep rows whose
    features are all finite.  ``carry`` columns pass through unchecked."""
    from barwright.operators.contracts import check_snapshot_stamp, guard_snapshot_rows
    stamp = resolve_generated_at(generated_at)
    check_snapshot_stamp(version, stamp)
    complete = None
    for name in features:
        part = is_finite(F.col(name))
        complete = part if complete is None else complete & part
    out = (df.where(complete)
           .select("event_ts", "symbol", "snapshot_id",
                   F.lit(version).alias("feature_set_version"),
                   instant_literal(stamp).alias("generated_at"),
                   *[F.col(n).cast("double").alias(n) for n in features], *carry))
    return guard_snapshot_rows(out, features, carry)


def pit_feature_series(bars: DataFrame) -> DataFrame:
    """Resolved valid bars with the eight point-in-time features, warm-up
    rows included (null where history is short)."""
    return bar_series(bars, pit_stages, back=PIT_HISTORY)


def build_pit_snapshot(bars: DataFrame, feature_set_version: str = PIT_VERSION,
                       generated_at=None) -> DataFrame:
    """Point-in-time feature snapshot of raw bar deliveries.

    Invalid rows are set aside, restatements resolved, the eight features
    computed per symbol, and only complete rows kept.
    """
    return stamp_and_keep_complete(pit_feature_series(bars), PIT_FEATURES,
                                   feature_set_version, generated_at)


def basic_feature_series(bars: DataFrame) -> DataFrame:
    return bar_series(bars, basic_stages, back=BASIC_HISTORY)


def build_basic_snapshot(bars: DataFrame, feature_set_version: str = BASIC_VERSION,
                         generated_at=None) -> DataFrame:
    """Basic feature snapshot: one-bar returns, volume change, intraday return
    and the range relative to close."""
    return stamp_and_keep_complete(basic_feature_series(bars), BASIC_FEATURES,
                                   feature_set_version, generated_at)


def single_feature(bars: DataFrame, name: str, expr_of_window, back: int) -> DataFrame:
    """One feature per resolved valid bar, null where history is short;
    NaN and infinity stay values."""
    series = bar_series(bars, lambda w: [{name: expr_of_window(w)}], back=back)
    return series.select("event_ts", "symbol", name)


def rolling_volatility(bars: DataFrame, n: int, name: str) -> DataFrame:
    """Sample deviation of the last n one-bar returns, full windows only."""
    if n < 2:
        raise ValueError("n must be at least 2")
    series = bar_series(
        bars, lambda w: [{"_r1": return_1d(w)}, {name: rolling_std("_r1", n, w)}], back=n)
    return series.select("event_ts", "symbol", name)

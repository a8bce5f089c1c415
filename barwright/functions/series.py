"""Per-symbol series expressions over an ordered window.

``window`` is a WindowSpec partitioned by symbol (or a chunk of one) and
ordered by bar time.  Offsets count rows, not days, and rolling statistics
are defined only over full windows.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

NAN = float("nan")
INFINITY = float("inf")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lag_value(col: Column | str, n: int, window: WindowSpec) -> Column:
    return F.lag(_c(col), n).over(window)


def next_value(col: Column | str, window: WindowSpec) -> Column:
    """The value on the next row; null on the last row."""
    return F.lead(_c(col), 1).over(window)


def pct_change(col: Column | str, n: int, window: WindowSpec) -> Column:
    """x / x[t-n] - 1 for positive x; null for the first n rows."""
    x = _c(col).cast("double")
    prev = lag_value(x, n, window)
    return x / prev - F.lit(1.0)


def pct_change_zero_aware(col: Column | str, n: int, window: WindowSpec) -> Column:
    """x / x[t-n] - 1 where x may be zero: 0 before a positive value gives
    +infinity, 0 before 0 gives NaN, and a positive value before 0 gives -1."""
    x = _c(col).cast("double")
    prev = lag_value(x, n, window)
    return (F.when(prev == F.lit(0.0),
                   F.when(x > F.lit(0.0), F.lit(INFINITY)).otherwise(F.lit(NAN)))
            .otherwise(x / prev - F.lit(1.0)))


def _frame(window: WindowSpec, n: int) -> WindowSpec:
    return window.rowsBetween(-(n - 1), 0)


def rolling_mean(col: Column | str, n: int, window: WindowSpec) -> Column:
    """Mean of the last n rows, current included; null unless all n exist."""
    x = _c(col).cast("double")
    frame = _frame(window, n)
    return F.when(F.count(x).over(frame) == F.lit(n), F.avg(x).over(frame))


def rolling_std(col: Column | str, n: int, window: WindowSpec) -> Column:
    """Sample standard deviation (divisor n-1) of the last n rows; null unless
    all n values exist."""
    x = _c(col).cast("double")
    frame = _frame(window, n)
    return F.when(F.count(x).over(frame) == F.lit(n), F.stddev_samp(x).over(frame))


def ratio_or_nan(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NaN when the denominator is 0 (as 0/0 in IEEE)."""
    return (F.when(denominator == F.lit(0.0),
                   F.when(numerator == F.lit(0.0), F.lit(NAN))
                   .when(numerator > F.lit(0.0), F.lit(INFINITY))
                   .otherwise(F.lit(-INFINITY)))
            .otherwise(numerator / denominator))


def zscore(col: Column | str, n: int, window: WindowSpec) -> Column:
    """(x - mean) / sample std over the last n rows; NaN for n equal values."""
    x = _c(col).cast("double")
    return ratio_or_nan(x - rolling_mean(x, n, window), rolling_std(x, n, window))

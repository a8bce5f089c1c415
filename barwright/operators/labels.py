"""Next-bar labels.  Labels look one row ahead, so they are built apart from
features and never feed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.series import next_value
from barwright.operators.resolve import bar_series
from barwright.schemas import DIRECTION_TARGET, VOLATILITY_TARGET


def next_bar_returns(bars: DataFrame) -> DataFrame:
    """close[t+1] / close - 1 per resolved valid bar, where t+1 is the next
    bar of the symbol however far in time; null on its last bar."""
    series = bar_series(bars, lambda w: [{"_next_close": next_value("close", w)}],
                        back=0, forward=1)
    return series.select("event_ts", "symbol", "snapshot_id", "close",
                         (F.col("_next_close") / F.col("close") - F.lit(1.0))
                         .alias("next_day_return"))


def labels_from_returns(returns: DataFrame) -> DataFrame:
    """Both targets for bars that have a next bar."""
    r = F.col("next_day_return")
    return (returns.where(r.isNotNull())
            .select("event_ts", "symbol", "snapshot_id",
                    F.abs(r).alias(VOLATILITY_TARGET),
                    (r > F.lit(0.0)).cast("long").alias(DIRECTION_TARGET)))


def volatility_labels(bars: DataFrame) -> DataFrame:
    return labels_from_returns(next_bar_returns(bars)).drop(DIRECTION_TARGET)


def direction_labels(bars: DataFrame) -> DataFrame:
    """1 when the next close is higher, else 0; an unchanged close is 0."""
    return labels_from_returns(next_bar_returns(bars)).drop(VOLATILITY_TARGET)

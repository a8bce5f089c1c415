"""From raw bar deliveries to one valid bar per (event_ts, symbol).

Deliveries repeat rows exactly, restate a bar in a later snapshot with a
later ``ingested_at``, and carry invalid rows.  The resolved table keeps the
rows that pass the bar row rules and, per key, the one ingested last, ties
broken by the largest ``snapshot_id`` in code-point order.  Symbols compare
exactly as stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.rules import bar_row_valid
from barwright.functions.timeutil import ntz_micros
from barwright.operators.contracts import check_bar_schema
from barwright.operators.series import Stages, series_columns
from barwright.schemas import BAR_COLUMNS

# Which delivery of a bar wins: latest ingestion, then the largest snapshot
# id; the remaining columns only make the choice deterministic.
WINNER_COLUMNS = ["ingested_at", "snapshot_id", "close", "open", "high", "low", "volume",
                  "source"]


def winner_order() -> list[Column]:
    return [F.col(c).desc() for c in WINNER_COLUMNS]


def valid_bar_rows(bars: DataFrame) -> DataFrame:
    """Rows passing every bar row rule, with the ten contract columns.  Raises
    ``ValueError`` when a column is missing or has a wrong type."""
    check_bar_schema(bars)
    return bars.select(*BAR_COLUMNS).where(bar_row_valid())


def distinct_valid_rows(bars: DataFrame) -> DataFrame:
    """Valid rows with exact repeats counted once (restatements stay)."""
    return valid_bar_rows(bars).dropDuplicates()


def latest_per_key(bars: DataFrame) -> DataFrame:
    """One row per (event_ts, symbol): the winning delivery among ``bars``.

    An aggregate on the key: partial aggregation collapses repeats before
    the shuffle, and the key spreads evenly even when one symbol is hot.
    """
    winner_key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(WINNER_COLUMNS)])
    row = F.struct(*[F.col(c) for c in BAR_COLUMNS if c not in ("event_ts", "symbol")])
    return (bars.groupBy("event_ts", "symbol")
            .agg(F.max_by(row, winner_key).alias("_w"))
            .select("event_ts", "symbol", *[F.col("_w." + c).alias(c) for c in BAR_COLUMNS
                                            if c not in ("event_ts", "symbol")])
            .select(*BAR_COLUMNS))


def resolved_bars(bars: DataFrame) -> DataFrame:
    """Valid bars, one per (event_ts, symbol)."""
    return latest_per_key(valid_bar_rows(bars))


def bar_series(bars: DataFrame, build: Callable[[WindowSpec], Stages], back: int,
               forward: int = 0, resolve: bool = True,
               index_col: str | None = None, fits: bool = False) -> DataFrame:
    """Resolved valid bars with per-symbol window columns added.

    Resolution and the windows share one exchange on (symbol, chunk): the
    winning delivery is picked inside the window partition, so the bars are
    shuffled once.  With ``resolve=False`` the input must already hold one
    row per key.  ``fits`` says that every symbol is known to fit one task.
    """
    if resolve:
        check_bar_schema(bars)
        bars = bars.select(*BAR_COLUMNS)
    return series_columns(bars, "symbol", ["event_ts"], ntz_micros("event_ts"), build,
                          back=back, forward=forward,
                          dedupe=winner_order() if resolve else None,
                          where=bar_row_valid() if resolve else None, index_col=index_col,
                          fits=fits)

"""Shared fragments of the DuckDB statements that state each job's result
over the stored tables, registered as views under their table names; the
tests run them next to the Spark jobs."""

from __future__ import annotations

from barwright.functions.text import WHITESPACE

# The white-space set as a DuckDB expression, for trim(x, chars).
WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def not_blank(col: str) -> str:
    return f"trim({col}, {WS_SQL}) <> ''"


def blank(col: str) -> str:
    return f"trim({col}, {WS_SQL}) = ''"


VALID_BAR_CONDITION = " AND ".join(
    [f"{c} IS NOT NULL" for c in ("event_ts", "symbol", "open", "high", "low", "close",
                                  "volume", "source", "snapshot_id", "ingested_at")]
    + [f"NOT isnan({c}) AND NOT isinf({c}) AND {c} > 0" for c in ("open", "high", "low", "close")]
    + [not_blank(c) for c in ("symbol", "source", "snapshot_id")]
    + ["volume >= 0",
       "high >= greatest(open, low, close)",
       "low <= least(open, high, close)"]
)

VALID_BARS_CTE = f"""
valid_bars AS (
    SELECT event_ts, symbol, open, high, low, close, volume, source, snapshot_id, ingested_at
    FROM market_bars
    WHERE {VALID_BAR_CONDITION}
)"""

RESOLVED_BARS_CTE = VALID_BARS_CTE + """,
resolved_bars AS (
    SELECT event_ts, symbol, open, high, low, close, volume, source, snapshot_id, ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_ts, symbol
            ORDER BY ingested_at DESC, snapshot_id DESC, close DESC, open DESC,
                     high DESC, low DESC, volume DESC, source DESC) AS winner
        FROM valid_bars)
    WHERE winner = 1
)"""

PIT_FEATURES_CTE = RESOLVED_BARS_CTE + """,
pit_step AS (
    SELECT event_ts, symbol, snapshot_id,
        close / lag(close, 1) OVER w - 1 AS return_1d,
        close / lag(close, 5) OVER w - 1 AS return_5d,
        close / CASE WHEN count(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
                     THEN avg(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END
            AS close_to_ma_5d,
        close / CASE WHEN count(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
                     THEN avg(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END
            AS close_to_ma_10d,
        (high - low)::DOUBLE AS high_low_range,
        CASE WHEN lag(volume, 1) OVER w = 0
             THEN CASE WHEN volume > 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
             ELSE volume::DOUBLE / lag(volume, 1) OVER w - 1 END AS volume_change_1d,
        CASE WHEN count(volume) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
             THEN CASE WHEN stddev_samp(volume::DOUBLE) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 0
                       THEN 'nan'::DOUBLE
                       ELSE (volume - avg(volume::DOUBLE) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
                            / stddev_samp(volume::DOUBLE) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END
        END AS volume_zscore_5d
    FROM resolved_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)
),
pit_series AS (
    SELECT *,
        CASE WHEN count(return_1d) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
             THEN stddev_samp(return_1d) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END
            AS rolling_volatility_5d
    FROM pit_step
    WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)
),
pit_snapshot AS (
    SELECT event_ts, symbol, snapshot_id,
        'pit_features_v1' AS feature_set_version,
        TIMESTAMPTZ '2026-01-06 00:00:00+00' AS generated_at,
        return_1d, return_5d, close_to_ma_5d, close_to_ma_10d, rolling_volatility_5d,
        high_low_range, volume_change_1d, volume_zscore_5d
    FROM pit_series
    WHERE isfinite(return_1d) AND isfinite(return_5d) AND isfinite(close_to_ma_5d)
      AND isfinite(close_to_ma_10d) AND isfinite(rolling_volatility_5d)
      AND isfinite(high_low_range) AND isfinite(volume_change_1d) AND isfinite(volume_zscore_5d)
)"""

# Appended after a fragment that defines resolved_bars.
NEXT_RETURNS_CTE = """,
next_returns AS (
    SELECT event_ts, symbol, snapshot_id, close,
        lead(close, 1) OVER (PARTITION BY symbol ORDER BY event_ts) / close - 1 AS next_day_return
    FROM resolved_bars
),
bar_labels AS (
    SELECT event_ts, symbol, snapshot_id,
        abs(next_day_return) AS target_next_day_abs_return,
        CAST(next_day_return > 0 AS BIGINT) AS target_next_day_direction
    FROM next_returns
    WHERE next_day_return IS NOT NULL
)"""

LABELS_CTE = RESOLVED_BARS_CTE + NEXT_RETURNS_CTE

TRAINING_CTE = PIT_FEATURES_CTE + NEXT_RETURNS_CTE + """,
training AS (
    SELECT p.*, l.target_next_day_abs_return, l.target_next_day_direction
    FROM pit_snapshot p JOIN bar_labels l USING (event_ts, symbol, snapshot_id)
)"""

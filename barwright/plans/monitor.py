"""Monitoring jobs over stored feature snapshots and bar deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import stats
from barwright.operators.labels import next_bar_returns
from barwright.plans.sql import LABELS_CTE, RESOLVED_BARS_CTE
from barwright.schemas import STORED_FEATURES
from barwright.sources.files import read_table, read_table_with_position


def latest_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored feature rows with rebuilds removed, the latest build winning."""
    return stats.latest_feature_rows(read_table_with_position(spark, base_dir, "feature_snapshots"))


def snapshot_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue of stored builds per version and snapshot."""
    return stats.snapshot_catalog(read_table(spark, base_dir, "feature_snapshots"))


SNAPSHOT_CATALOG_SQL = """
SELECT feature_set_version, snapshot_id, count(*) AS rows, count(DISTINCT symbol) AS symbols,
    count(DISTINCT generated_at) AS builds, min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts, max(generated_at) AS last_generated_at
FROM feature_snapshots
WHERE feature_set_version IS NOT NULL AND snapshot_id IS NOT NULL
GROUP BY feature_set_version, snapshot_id"""


def feature_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, non-finite and moment statistics per build and feature."""
    return stats.feature_summary(read_table(spark, base_dir, "feature_snapshots"))


FEATURE_SUMMARY_STATS_SQL = "WITH long AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT feature_set_version, snapshot_id, '{f}' AS feature, {f} AS v FROM feature_snapshots"
    " WHERE feature_set_version IS NOT NULL AND snapshot_id IS NOT NULL"
    for f in STORED_FEATURES) + """
)
SELECT feature_set_version, snapshot_id, feature, count(*) AS n_rows,
    count(*) FILTER (WHERE v IS NULL) AS n_null,
    count(*) FILTER (WHERE isnan(v)) AS n_nan,
    count(*) FILTER (WHERE isinf(v)) AS n_inf,
    avg(v) FILTER (WHERE isfinite(v)) AS mean,
    stddev_samp(v) FILTER (WHERE isfinite(v)) AS stddev,
    min(v) FILTER (WHERE isfinite(v)) AS min,
    max(v) FILTER (WHERE isfinite(v)) AS max
FROM long GROUP BY feature_set_version, snapshot_id, feature"""


def feature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of each stored feature per version."""
    return stats.feature_quantiles(read_table(spark, base_dir, "feature_snapshots"))


def distinct_symbols_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows and approximate distinct symbols per delivered snapshot."""
    return stats.distinct_symbols(read_table(spark, base_dir, "market_bars"))


def feature_drift_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly PSI of each stored point-in-time feature against 2018-2019."""
    return stats.feature_drift_psi(read_table(spark, base_dir, "feature_snapshots"))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and year: label counts, up share and mean absolute return."""
    return stats.label_balance(next_bar_returns(read_table(spark, base_dir, "market_bars")))


LABEL_BALANCE_SQL = "WITH " + LABELS_CTE + """
SELECT symbol, year(event_ts)::INTEGER AS year, count(*) AS n_labels,
    avg(CASE WHEN next_day_return > 0 THEN 1.0 ELSE 0.0 END) AS up_share,
    avg(abs(next_day_return)) AS mean_abs_return
FROM next_returns WHERE next_day_return IS NOT NULL GROUP BY symbol, year(event_ts)"""


def feature_asof_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each resolved bar, the latest stored point-in-time feature row of
    its symbol that was built by the time the bar was ingested."""
    from pyspark.sql import functions as F

    from barwright.operators.asof import asof_available_features
    from barwright.operators.resolve import resolved_bars
    from barwright.schemas import PIT_FEATURES, PIT_VERSION
    bars = resolved_bars(read_table(spark, base_dir, "market_bars"))
    feats = read_table(spark, base_dir, "feature_snapshots").where(
        F.col("feature_set_version") == PIT_VERSION)
    return asof_available_features(bars, feats, PIT_FEATURES)


FEATURE_ASOF_LOOKUP_SQL = "WITH " + RESOLVED_BARS_CTE + """
SELECT b.event_ts, b.symbol, f.event_ts AS feature_event_ts, f.snapshot_id AS feature_snapshot_id,
    f.generated_at, f.return_1d, f.return_5d, f.close_to_ma_5d, f.close_to_ma_10d,
    f.rolling_volatility_5d, f.high_low_range, f.volume_change_1d, f.volume_zscore_5d
FROM resolved_bars b
LEFT JOIN LATERAL (
    SELECT * FROM feature_snapshots s
    WHERE s.feature_set_version = 'pit_features_v1' AND s.symbol = b.symbol
      AND s.event_ts <= b.event_ts AND s.generated_at <= b.ingested_at
    ORDER BY s.event_ts DESC, s.generated_at DESC, s.snapshot_id DESC NULLS LAST
    LIMIT 1) f ON true"""

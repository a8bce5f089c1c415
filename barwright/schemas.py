"""Column groups, keys and declared schemas of the bar and snapshot tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Required market-bar columns, in contract order.
BAR_COLUMNS = [
    "event_ts",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "source",
    "snapshot_id",
    "ingested_at",
]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_TIME_COLUMNS = ["event_ts", "ingested_at"]
BAR_TEXT_COLUMNS = ["symbol", "source", "snapshot_id"]
BAR_KEY = ["event_ts", "symbol"]

# Required feature-snapshot metadata columns; every other column is a feature.
SNAPSHOT_META_COLUMNS = [
    "event_ts",
    "symbol",
    "snapshot_id",
    "feature_set_version",
    "generated_at",
]
SNAPSHOT_TIME_COLUMNS = ["event_ts", "generated_at"]
SNAPSHOT_TEXT_COLUMNS = ["symbol", "snapshot_id", "feature_set_version"]
SNAPSHOT_KEY = ["event_ts", "symbol", "snapshot_id", "feature_set_version"]

# Feature sets and their default version tags.
PIT_VERSION = "pit_features_v1"
BASIC_VERSION = "basic_v1"
DEFAULT_GENERATED_AT = "2026-01-06T00:00:00Z"
PIT_FEATURES = [
    "return_1d",
    "return_5d",
    "close_to_ma_5d",
    "close_to_ma_10d",
    "rolling_volatility_5d",
    "high_low_range",
    "volume_change_1d",
    "volume_zscore_5d",
]
BASIC_FEATURES = ["return_1d", "volume_change_1d", "intraday_return", "high_low_range"]
# Union of both sets, in the column order of the stored snapshot table.
STORED_FEATURES = PIT_FEATURES + ["intraday_return"]

VOLATILITY_TARGET = "target_next_day_abs_return"
DIRECTION_TARGET = "target_next_day_direction"

BAR_SCHEMA = StructType([
    StructField("event_ts", TimestampNTZType()),
    StructField("symbol", StringType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", LongType()),
    StructField("source", StringType()),
    StructField("snapshot_id", StringType()),
    StructField("ingested_at", TimestampType()),
])

LABEL_SCHEMA = StructType([
    StructField("event_ts", TimestampNTZType()),
    StructField("symbol", StringType()),
    StructField("snapshot_id", StringType()),
    StructField(VOLATILITY_TARGET, DoubleType()),
    StructField(DIRECTION_TARGET, LongType()),
])

SNAPSHOT_META_SCHEMA = StructType([
    StructField("event_ts", TimestampNTZType()),
    StructField("symbol", StringType()),
    StructField("snapshot_id", StringType()),
    StructField("feature_set_version", StringType()),
    StructField("generated_at", TimestampType()),
])


def snapshot_schema(features: list[str]) -> StructType:
    """Declared schema of a snapshot with the given double features."""
    return StructType(SNAPSHOT_META_SCHEMA.fields
                      + [StructField(name, DoubleType()) for name in features])


PIT_SNAPSHOT_SCHEMA = snapshot_schema(PIT_FEATURES)
STORED_SNAPSHOT_SCHEMA = snapshot_schema(STORED_FEATURES)

"""Audit of stored features: can they be computed again from the bars that were
known when they were built?  Where they can't, a model was trained on other
values than it is served."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.rules import is_finite
from barwright.operators.resolve import bar_series
from barwright.operators.vintage import bar_versions, features_as_known
from barwright.schemas import PIT_FEATURES, PIT_VERSION
from barwright.session import saved


def rebuilt_features(asked: DataFrame, bars: DataFrame) -> DataFrame:
    """The complete point-in-time feature rows of ``asked`` (``event_ts, symbol,
    generated_at``), each from the bar versions ingested by its ``generated_at``.

    Rows whose bar wasn't there yet, or whose features aren't all finite, are left
    out.  The work grows with the asked rows, not with bars times build times.
    """
    versions = saved(bar_versions(bars), "rebuilt_features")
    first = versions.where(F.col("ingested_at") == F.col("known_at")).select("event_ts", "symbol", "known_at")
    series = saved(bar_series(first, lambda w: [], back=0, resolve=False, index_col="place"), "rebuilt_features")
    delivered = saved(asked.select("event_ts", "symbol", "generated_at").distinct().join(series, ["event_ts", "symbol"])
                      .where(F.col("known_at") <= F.col("generated_at")).drop("known_at")
                      .withColumnRenamed("generated_at", "known_at"), "rebuilt_features")
    complete = reduce(lambda a, b: a & b, [is_finite(F.col(f)) for f in PIT_FEATURES])
    return (features_as_known(delivered, series, versions).where(complete)
            .select("event_ts", "symbol", F.col("known_at").alias("generated_at"), *PIT_FEATURES))


def reproduction_audit(snapshots: DataFrame, bars: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per month of ``generated_at`` (UTC) and feature: stored rows, those that can
    be rebuilt, those of them within ``tolerance`` of the rebuilt value, and the
    largest distance.  Repeated rows count each time; a stored value that is null,
    NaN or infinite equals nothing and has no distance."""
    stored = snapshots.where((F.col("feature_set_version") == PIT_VERSION) & F.col("event_ts").isNotNull()
                             & F.col("symbol").isNotNull() & F.col("generated_at").isNotNull())
    rebuilt = rebuilt_features(stored, bars).withColumnsRenamed({f: f"new_{f}" for f in PIT_FEATURES})
    compared = stored.join(rebuilt, ["event_ts", "symbol", "generated_at"], "left")
    measures = []
    for f in PIT_FEATURES:
        # Null where nothing was rebuilt or nothing finite is stored.
        distance = F.when(is_finite(F.col(f)), F.abs(F.col(f) - F.col(f"new_{f}")))
        measures.append(F.struct(
            F.lit(f).alias("feature"), F.count("*").alias("n_stored"), F.count(f"new_{f}").alias("n_rebuilt"),
            F.count_if(distance <= tolerance).alias("n_equal"), F.max(distance).alias("max_abs_diff")))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    built = F.timestamp_add("SECOND", F.floor(F.unix_micros("generated_at") / 1_000_000), epoch)
    month = F.trunc(built, "month").cast("timestamp_ntz").alias("month")
    return compared.groupBy(month).agg(F.array(*measures).alias("features")).select("month", F.inline("features"))

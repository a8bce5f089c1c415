"""Keep stored feature tables current by rewriting only the months that change.

Jobs take ``(spark, tables_folder)`` and the folder of the feature table, by default
a new one under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barwright.functions.timeutil import instant_literal
from barwright.operators import audits
from barwright.operators.features import PIT_HISTORY, pit_stages, stamp_and_keep_complete
from barwright.operators.resolve import bar_series
from barwright.plans.sql import PIT_FEATURES_CTE
from barwright.plans.storage import MonthlyTable, month_of, months_in
from barwright.schemas import BAR_KEY, DEFAULT_GENERATED_AT, PIT_FEATURES, PIT_SNAPSHOT_SCHEMA, PIT_VERSION
from barwright.session import run_dir, saved
from barwright.sources.files import read_table

# ------------------------------------------------- rows made stale by new bars

def stale_features(bars: DataFrame, stored: DataFrame, generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """The stored point-in-time rows whose ten bars include one ingested after they
    were built, built anew, with ``built_at`` and ``newest_ingested_at``."""
    built = (stored.where((F.col("feature_set_version") == PIT_VERSION) & F.col("event_ts").isNotNull()
                          & F.col("symbol").isNotNull() & F.col("generated_at").isNotNull())
             .groupBy(*BAR_KEY).agg(F.max("generated_at").alias("built_at")))

    def stages(w):
        one, two = pit_stages(w)
        return [dict(one, newest_ingested_at=F.max("ingested_at").over(w.rowsBetween(-PIT_HISTORY, 0))), two]

    current = stamp_and_keep_complete(bar_series(bars, stages, back=PIT_HISTORY), PIT_FEATURES, PIT_VERSION,
                                      generated_at, carry=("newest_ingested_at",))
    return (current.join(built, BAR_KEY).where(F.col("newest_ingested_at") > F.col("built_at"))
            .select(*PIT_SNAPSHOT_SCHEMA.names, "built_at", "newest_ingested_at"))


def restated_feature_refresh(spark: SparkSession, base_dir: str, path: str | None = None,
                             generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Rebuild the stored feature rows that later bars made stale, and only those.

    The feature table at ``path`` starts as the stored point-in-time rows; then the
    months with stale rows are rewritten.  Returns the rebuilt rows.
    """
    table = MonthlyTable(spark, path or run_dir(spark, "restated_feature_refresh"), PIT_SNAPSHOT_SCHEMA)
    if table.is_new():
        table.replace(read_table(spark, base_dir, "feature_snapshots").where(F.col("feature_set_version") == PIT_VERSION))
    rebuilt = saved(stale_features(read_table(spark, base_dir, "market_bars"), table.read(), generated_at), "rebuilt")
    months = months_in(rebuilt)
    if months:
        kept = table.read(months).join(rebuilt.select(*BAR_KEY), BAR_KEY, "left_anti").select(*PIT_SNAPSHOT_SCHEMA.names)
        table.replace(kept.union(rebuilt.select(*PIT_SNAPSHOT_SCHEMA.names)), months)
    return rebuilt


RESTATED_FEATURE_REFRESH_SQL = "WITH " + PIT_FEATURES_CTE + """,
newest AS (
    SELECT event_ts, symbol, max(ingested_at) OVER (
        PARTITION BY symbol ORDER BY event_ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS newest_ingested_at
    FROM resolved_bars
),
built AS (
    SELECT event_ts, symbol, max(generated_at) AS built_at
    FROM feature_snapshots
    WHERE feature_set_version = 'pit_features_v1' AND generated_at IS NOT NULL
    GROUP BY event_ts, symbol
)
SELECT p.*, built_at, newest_ingested_at
FROM pit_snapshot p JOIN built USING (event_ts, symbol) JOIN newest USING (event_ts, symbol)
WHERE newest_ingested_at > built_at"""


# ------------------------------------------------------ update by new bars

_WITH_INPUTS = StructType([*PIT_SNAPSHOT_SCHEMA.fields, StructField("inputs", LongType())])


def features_with_inputs(bars: DataFrame) -> DataFrame:
    """The point-in-time snapshot with ``inputs``, a hash of all values behind a row."""
    def stages(w):
        one, two = pit_stages(w)
        return [dict(one, inputs=F.xxhash64(
            "snapshot_id", "high", "low", "close", "volume",
            F.collect_list("close").over(w.rowsBetween(-PIT_HISTORY, -1)),
            F.collect_list("volume").over(w.rowsBetween(-4, -1)))), two]

    return stamp_and_keep_complete(bar_series(bars, stages, back=PIT_HISTORY), PIT_FEATURES, PIT_VERSION,
                                   DEFAULT_GENERATED_AT, carry=("inputs",))


def monthly_feature_table_update(spark: SparkSession, base_dir: str, before: str = "2024-01-01T00:00:00Z",
                                 after: str = "2024-04-01T00:00:00Z", path: str | None = None) -> DataFrame:
    """Bring the feature table at ``path`` from the bars known at ``before`` to those
    known at ``after``.

    Only symbols with bars ingested in between are computed again, and only months
    in which their rows differ are rewritten.  Returns what changed in each of those
    months; a second run, or one after a stop, finds what is left to do.
    """
    table = MonthlyTable(spark, path or run_dir(spark, "monthly_feature_table"), _WITH_INPUTS)
    bars = read_table(spark, base_dir, "market_bars").where(F.col("ingested_at") <= instant_literal(after))
    if table.is_new():
        table.replace(features_with_inputs(bars.where(F.col("ingested_at") <= instant_literal(before))))
    new_bars = bars.where(F.col("ingested_at") > instant_literal(before))
    audits.quarantine_rows(new_bars).write.parquet(run_dir(spark, "rejected_bars"))
    touched = saved(new_bars.where(F.col("symbol").isNotNull()).select("symbol").distinct(), "touched")
    fresh = saved(features_with_inputs(bars.join(touched, "symbol", "left_semi")), "fresh")
    old = table.read().join(touched, "symbol", "left_semi").select(*BAR_KEY, F.col("inputs").alias("old_inputs"))
    pair = fresh.select(*BAR_KEY, "inputs").join(old, BAR_KEY, "full")
    is_new, is_gone = F.col("old_inputs").isNull(), F.col("inputs").isNull()
    changes = saved(pair.groupBy(F.date_trunc("month", "event_ts").cast("timestamp_ntz").alias("month")).agg(
        F.count_if(is_new).alias("n_added"), F.count_if(is_gone).alias("n_removed"),
        F.count_if(F.col("inputs") != F.col("old_inputs")).alias("n_changed"))
        .where("n_added + n_removed + n_changed > 0"), "changes")
    months = [r[0] for r in changes.select(month_of("month")).collect()]
    if months:
        others = table.read(months).join(touched, "symbol", "left_anti").select(*_WITH_INPUTS.names)
        table.replace(others.union(fresh.where(month_of().isin(months)).select(*_WITH_INPUTS.names)), months)
    sizes = table.read(months).groupBy(month_of().alias("of")).agg(F.count("*").alias("n"))
    return (changes.join(sizes, month_of("month") == F.col("of"), "left")
            .select("month", F.coalesce("n", F.lit(0)).alias("n_rows"), "n_added", "n_removed", "n_changed"))

"""Loading bars from Parquet, views and CSV exports; curating, merging and
exporting them; and the snapshot jobs that write features to storage.

Jobs that write take an output folder; without one they write under the
session's shared folder (``spark.checkpoint.dir``) in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.rules import is_finite
from barwright.functions.timeutil import instant_literal, wall_clock_literal
from barwright.operators import audits, contracts
from barwright.operators import features as feat
from barwright.operators.resolve import (
    bar_series,
    distinct_valid_rows,
    latest_per_key,
    valid_bar_rows,
)
from barwright.plans.sql import PIT_FEATURES_CTE, RESOLVED_BARS_CTE, VALID_BARS_CTE
from barwright.plans.storage import MonthlyTable, months_in
from barwright.schemas import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    BASIC_FEATURES,
    BASIC_VERSION,
    DEFAULT_GENERATED_AT,
    PIT_FEATURES,
    PIT_SNAPSHOT_SCHEMA,
    PIT_VERSION,
    STORED_SNAPSHOT_SCHEMA,
)
from barwright.session import checkpointed, run_dir
from barwright.sources import csv_lines
from barwright.sources.files import read_table, table_path


# -------------------------------------------------------------- parquet

def ingest_bars(bars: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid rows (exact repeats once) to ``out_dir/curated`` and
    rejects with their first failing rule to ``out_dir/quarantine``."""
    curated, quarantine = out_dir + "/curated", out_dir + "/quarantine"
    distinct_valid_rows(bars).write.parquet(curated)
    audits.quarantine_rows(bars).write.parquet(quarantine)
    return curated, quarantine


def parquet_bar_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the bar Parquet with its declared schema, split valid rows from
    rejects, write both, and return the curated rows as stored."""
    bars = spark.read.schema(BAR_SCHEMA).parquet(table_path(base_dir, "market_bars"))
    curated, _ = ingest_bars(bars, out_dir or run_dir(spark, "parquet_bar_ingest"))
    return spark.read.schema(BAR_SCHEMA).parquet(curated)


PARQUET_BAR_INGEST_SQL = "WITH " + VALID_BARS_CTE + "\nSELECT DISTINCT * FROM valid_bars"


def bars_from_view(spark: SparkSession, view_name: str) -> DataFrame:
    """Valid rows (exact repeats once) of a registered table or view, after
    checking its column names and types against the bar schema."""
    bars = spark.read.table(view_name)
    contracts.check_bar_schema(bars)
    return distinct_valid_rows(bars)


def view_bar_ingest(spark: SparkSession, base_dir: str, view_name: str = "market_bars") -> DataFrame:
    """Register the stored bar table as a view and ingest it by name."""
    read_table(spark, base_dir, "market_bars").createOrReplaceTempView(view_name)
    return bars_from_view(spark, view_name)


VIEW_BAR_INGEST_SQL = PARQUET_BAR_INGEST_SQL


# ------------------------------------------------------------------ CSV

def ingest_csv_exports(lines: DataFrame, out_dir: str) -> str:
    """Write rejected files, rejected lines and accepted bars; return the
    accepted bar table's folder."""
    report = csv_lines.file_schema_report(lines)
    (report.where(~F.col("loadable"))
     .select("export_file", F.concat(F.lit("missing required columns: "),
                                     F.array_join("missing", ", ")).alias("reason"))
     .write.parquet(out_dir + "/rejected_files"))
    # Parse once; both outputs read the checkpointed result.
    parsed = checkpointed(csv_lines.parsed_lines(lines))
    csv_lines.rejected_from(parsed).write.parquet(out_dir + "/rejected_lines")
    accepted = out_dir + "/bars"
    csv_lines.accepted_from(parsed).write.parquet(accepted)
    return accepted


def csv_bar_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bars from CSV export files bound by header name, valid lines only."""
    lines = read_table(spark, base_dir, "bar_csv_lines")
    accepted = ingest_csv_exports(lines, out_dir or run_dir(spark, "csv_bar_ingest"))
    return spark.read.parquet(accepted).select(*BAR_COLUMNS, "export_file", "line_no")


def csv_file_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: its header against the bar schema and loadability."""
    return csv_lines.file_schema_report(read_table(spark, base_dir, "bar_csv_lines"))


def csv_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of loadable exports that cannot become valid bars."""
    return csv_lines.rejected_lines(read_table(spark, base_dir, "bar_csv_lines"))


# --------------------------------------------------------- curated bars

def merge_bars(table: MonthlyTable, batch: DataFrame) -> list[str]:
    """Fold a batch of deliveries into the curated table, and return the months
    rewritten for it.  Invalid rows never enter, and per key the latest ingestion
    wins.  Replaying a batch, or merging batches in any split and order, gives the
    same table."""
    incoming = valid_bar_rows(batch)
    months = months_in(incoming)
    if months:
        table.replace(latest_per_key(table.read(months).unionByName(incoming)), months)
    return months


def bar_upsert_merge(spark: SparkSession, base_dir: str, target: str | None = None,
                     rejects_dir: str | None = None) -> DataFrame:
    """Merge the delivered bars into the curated table and return it.  Invalid rows
    are written to ``rejects_dir`` with the rule each one breaks."""
    table = MonthlyTable(spark, target or run_dir(spark, "bar_upsert_merge"), BAR_SCHEMA)
    bars = read_table(spark, base_dir, "market_bars")
    audits.quarantine_rows(bars).write.parquet(rejects_dir or run_dir(spark, "rejected_bars"))
    merge_bars(table, bars)
    return table.read()


BAR_UPSERT_MERGE_SQL = "WITH " + RESOLVED_BARS_CTE + "\nSELECT * FROM resolved_bars"


def point_in_time_bars(spark: SparkSession, base_dir: str,
                       as_of: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Each bar as known at ``as_of``: the latest valid version ingested by then."""
    bars = read_table(spark, base_dir, "market_bars")
    known = bars.where(F.col("ingested_at") <= instant_literal(as_of))
    return latest_per_key(valid_bar_rows(known))


POINT_IN_TIME_BARS_SQL = "WITH " + RESOLVED_BARS_CTE.replace(
    "FROM market_bars\n    WHERE ",
    "FROM market_bars\n    WHERE ingested_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ") + \
    "\nSELECT * FROM resolved_bars"


def canonical_sort_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolved bars written in (symbol, event_ts) order, read back with
    their 0-based position.

    The sort is a range-partitioned global sort; each output file holds one
    contiguous range, so file order is the canonical order and positions
    come from per-file row counts, with no single-task numbering.
    """
    from barwright.operators.resolve import resolved_bars
    from barwright.sources.files import with_file_position
    out = out_dir or run_dir(spark, "canonical_sort_export")
    (resolved_bars(read_table(spark, base_dir, "market_bars"))
     .orderBy("symbol", "event_ts").write.parquet(out))
    back = with_file_position(spark.read.schema(BAR_SCHEMA).parquet(out))
    return back.select(*BAR_COLUMNS, "position")


CANONICAL_SORT_EXPORT_SQL = "WITH " + RESOLVED_BARS_CTE + """
SELECT *, (row_number() OVER (ORDER BY symbol, event_ts) - 1)::BIGINT AS position
FROM resolved_bars"""


# -------------------------------------------------------- snapshot jobs

def write_snapshot(snapshot: DataFrame, out_dir: str) -> None:
    """Write a snapshot partitioned by version and snapshot id, replacing
    only the partitions it writes."""
    # Range partitioning keeps each task on a few (version, snapshot) values,
    # so the output has few files, and still splits a large snapshot (or a
    # hot symbol inside one) across tasks.
    ordered = snapshot.repartitionByRange("feature_set_version", "snapshot_id", "symbol", "event_ts")
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feature_set_version", "snapshot_id").parquet(out_dir))


def read_snapshot(spark: SparkSession, out_dir: str, schema, version: str | None = None) -> DataFrame:
    """Read a stored snapshot with its declared schema, so version and
    snapshot ids stay strings even when they look numeric."""
    df = spark.read.schema(schema).parquet(out_dir)
    if version is not None:
        df = df.where(F.col("feature_set_version") == version)
    return df.select(*[f.name for f in schema.fields])


def snapshot_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 feature_set_version: str = PIT_VERSION,
                 generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Build the point-in-time snapshot, write it partitioned, read it back
    and check the stored rows against the snapshot contract."""
    out = out_dir or run_dir(spark, "snapshot_job")
    snap = feat.build_pit_snapshot(read_table(spark, base_dir, "market_bars"),
                                   feature_set_version, generated_at)
    write_snapshot(snap, out)
    back = read_snapshot(spark, out, PIT_SNAPSHOT_SCHEMA, feature_set_version)
    contracts.validate_feature_snapshot(back)
    return back


SNAPSHOT_JOB_SQL = "WITH " + PIT_FEATURES_CTE + "\nSELECT * FROM pit_snapshot"


def both_feature_sets(bars: DataFrame, generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Basic and point-in-time snapshots from one pass over the bars, side by
    side under their versions; features a version lacks are null."""
    def stages(w):
        pit = feat.pit_stages(w)
        return [dict(pit[0], _b_intraday=feat.intraday_return(),
                     _b_range=feat.high_low_range_relative()), pit[1]]

    sources = {
        PIT_VERSION: {name: name for name in PIT_FEATURES},
        BASIC_VERSION: {name: name for name in BASIC_FEATURES}
        | {"intraday_return": "_b_intraday", "high_low_range": "_b_range"},
    }
    names = [f.name for f in STORED_SNAPSHOT_SCHEMA.fields]
    features = [n for n in names if n in PIT_FEATURES or n in BASIC_FEATURES]

    def row(version: str) -> Column:
        """The version's row of a bar, null unless all its features are finite."""
        source = sources[version]
        values = [F.col(source[n]) if n in source else F.lit(None) for n in features]
        complete = F.forall(F.array(*[is_finite(F.col(c)) for c in source.values()]), lambda ok: ok)
        return F.when(complete, F.struct(
            F.lit(version).alias("feature_set_version"),
            *[v.cast("double").alias(n) for n, v in zip(features, values)]))

    series = bar_series(bars, stages, back=feat.PIT_HISTORY)
    rows = F.array_compact(F.array(*[row(version) for version in sources]))
    stamp = instant_literal(feat.resolve_generated_at(generated_at)).alias("generated_at")
    return (series.select("event_ts", "symbol", "snapshot_id", stamp, F.inline(rows))
            .select(*names))


def multi_version_feature_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                   generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Build both feature sets in one run, store them partitioned by version and
    snapshot, and check every stored snapshot against the snapshot contract."""
    out = out_dir or run_dir(spark, "multi_version_feature_snapshot")
    both = both_feature_sets(read_table(spark, base_dir, "market_bars"), generated_at)
    contracts.check_snapshot_schema(both)
    write_snapshot(both, out)
    back = read_snapshot(spark, out, STORED_SNAPSHOT_SCHEMA)
    broken = contracts.snapshot_group_verdicts(back).where(~F.col("passed")).first()
    if broken is not None:
        raise ValueError(broken["message"])
    return back


MULTI_VERSION_FEATURE_SNAPSHOT_SQL = "WITH " + PIT_FEATURES_CTE + """,
basic AS (
    SELECT event_ts, symbol, snapshot_id, 'basic_v1' AS feature_set_version,
        TIMESTAMPTZ '2026-01-06 00:00:00+00' AS generated_at,
        return_1d, NULL::DOUBLE AS return_5d, NULL::DOUBLE AS close_to_ma_5d,
        NULL::DOUBLE AS close_to_ma_10d, NULL::DOUBLE AS rolling_volatility_5d,
        (high - low) / close AS high_low_range, volume_change_1d,
        NULL::DOUBLE AS volume_zscore_5d, close / open - 1 AS intraday_return
    FROM (SELECT *,
            close / lag(close, 1) OVER w - 1 AS return_1d,
            CASE WHEN lag(volume, 1) OVER w = 0
                 THEN CASE WHEN volume > 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
                 ELSE volume::DOUBLE / lag(volume, 1) OVER w - 1 END AS volume_change_1d
          FROM resolved_bars WINDOW w AS (PARTITION BY symbol ORDER BY event_ts))
    WHERE isfinite(return_1d) AND isfinite(volume_change_1d)
      AND isfinite((high - low) / close) AND isfinite(close / open - 1)
)
SELECT *, NULL::DOUBLE AS intraday_return FROM pit_snapshot
UNION ALL
SELECT * FROM basic"""


def feature_backfill_range(spark: SparkSession, base_dir: str,
                           start: str = "2024-01-01",
                           end: str = "2024-03-31 23:59:59.999999",
                           feature_set_version: str = PIT_VERSION,
                           generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Point-in-time rows with bar time in [start, end], computed from each
    symbol's whole history.  Bars after ``end`` cannot affect these rows, so
    that bound is pushed to the scan; the lower bound applies after the
    windows, because early rows of the range read bars before ``start``."""
    lo, hi = wall_clock_literal(start), wall_clock_literal(end)
    bars = read_table(spark, base_dir, "market_bars").where(F.col("event_ts") <= hi)
    snap = feat.build_pit_snapshot(bars, feature_set_version, generated_at)
    return snap.where(F.col("event_ts") >= lo)


FEATURE_BACKFILL_RANGE_SQL = "WITH " + PIT_FEATURES_CTE + """
SELECT * FROM pit_snapshot
WHERE event_ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59.999999'"""

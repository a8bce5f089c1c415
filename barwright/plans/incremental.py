"""Keeping curated bars and a table derived from them current as deliveries
arrive, one batch at a time, with restart safety.

Both tables are stored by month of bar time.  A batch rewrites the months of its
own bars, and then the derived rows within reach of them: a feature looks back over
a fixed number of bars, a label at the next one.  A small table with the number of
bars of every symbol and month tells which months these are, and which ones hold
the bars needed as context; no others are read or written.  Replaying a batch
changes nothing, and one already recorded with the derived table is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from barwright.operators import features as feat
from barwright.operators.resolve import valid_bar_rows
from barwright.plans.ingest import merge_bars
from barwright.plans.sql import PIT_FEATURES_CTE
from barwright.plans.storage import MonthlyTable, month_of, months_in
from barwright.schemas import BAR_SCHEMA, DEFAULT_GENERATED_AT, PIT_SNAPSHOT_SCHEMA, PIT_VERSION
from barwright.session import run_dir, saved
from barwright.sources.files import read_table

_COUNTS = StructType([StructField("event_ts", TimestampNTZType()), StructField("symbol", StringType()),
                      StructField("n", LongType())])


def _month_start() -> Column:
    return F.date_trunc("month", "event_ts").cast("timestamp_ntz").alias("event_ts")


def mark_reach(counts: DataFrame, marked: str, into: str, later: int, earlier: int) -> DataFrame:
    """Add ``into``: whether a month of a symbol is ``marked``, or has bars among the
    ``later`` ones after a marked month or the ``earlier`` ones before it.

    ``counts`` has a row with ``n`` bars for each symbol and month (``event_ts``)."""
    months = Window.partitionBy("symbol").orderBy("event_ts")
    before, after = months.rowsBetween(Window.unboundedPreceding, -1), months.rowsBetween(1, Window.unboundedFollowing)
    placed = counts.withColumn("_end", F.sum("n").over(months)).withColumn("_start", F.col("_end") - F.col("n"))
    since = F.col("_start") - F.max(F.when(F.col(marked), F.col("_end"))).over(before)
    until = F.min(F.when(F.col(marked), F.col("_start"))).over(after) - F.col("_end")
    near = F.col(marked) | F.coalesce(since < later, F.lit(False)) | F.coalesce(until < earlier, F.lit(False))
    return placed.withColumn(into, near).drop("_start", "_end")


class CuratedSeries:
    """Curated bars plus one derived per-bar table, updated per batch.

    ``derive(bars)`` maps resolved bars to derived rows of ``schema``, keyed by
    (event_ts, symbol).  A derived row depends on its bar, the ``back`` bars of the
    symbol before it and the ``ahead`` bars after it.
    """

    def __init__(self, spark: SparkSession, root: str, derive: Callable[[DataFrame], DataFrame],
                 schema: StructType, back: int = 0, ahead: int = 0):
        self.bars = MonthlyTable(spark, root + "/bars", BAR_SCHEMA)
        self.counts = MonthlyTable(spark, root + "/counts", _COUNTS)
        self.derived = MonthlyTable(spark, root + "/derived", schema)
        self.derive, self.back, self.ahead = derive, back, ahead

    def fold(self, batch: DataFrame, batch_id: str | list[str]) -> bool:
        """Fold one batch in; False when it was folded in before.  A batch id
        may be a list, as for a group of delivered snapshots."""
        ids = [batch_id] if isinstance(batch_id, str) else list(batch_id)
        if set(ids) <= set(self.derived.inputs(F.col("input").isin(ids))):
            return False
        incoming = saved(valid_bar_rows(batch), "incoming")
        touched = saved(incoming.select("symbol", _month_start()).distinct().withColumn("touched", F.lit(True)), "touched")
        months = merge_bars(self.bars, incoming)
        self.counts.replace(self.bars.read(months).groupBy(_month_start(), "symbol").agg(F.count("*").alias("n")), months)

        counts = self.counts.read().join(touched.select("symbol").distinct(), "symbol", "left_semi")
        counts = counts.join(touched, ["symbol", "event_ts"], "left").fillna(False, ["touched"])
        near = mark_reach(counts, "touched", "changed", later=self.back, earlier=self.ahead)
        near = mark_reach(near, "changed", "read", later=self.ahead, earlier=self.back).where("read")
        near = saved(near.select("symbol", "event_ts", month_of().alias("month"), "changed"), "near")
        changed = near.where("changed").select("symbol", "month")

        def of(rows: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
            return rows.withColumn("month", month_of()).join(wanted, ["symbol", "month"], how).select(*rows.columns)

        context = of(self.bars.read(months_in(near)), near.select("symbol", "month"), "left_semi")
        fresh = of(self.derive(context).select(*self.derived.schema.names), changed, "left_semi")
        months = months_in(near.where("changed"))
        self.derived.replace(of(self.derived.read(months), changed, "left_anti").union(fresh), months, ids)
        return True

    def read(self) -> DataFrame:
        return self.derived.read()


# ------------------------------------------------- delivered snapshots

def complete_snapshots(manifest: DataFrame) -> list[str]:
    """Complete snapshots in export order (ties by id).  The manifest holds
    one row per delivery, a small configuration-sized table."""
    rows = (manifest.where(F.col("status") == "complete")
            .orderBy("exported_at", "snapshot_id").select("snapshot_id").collect())
    return [r["snapshot_id"] for r in rows]


class IncrementalSnapshotJob:
    """Point-in-time features kept current as bar snapshots are delivered.

    Each run folds in the next unprocessed complete snapshots, in export
    order; failed and partial snapshots and ids missing from the manifest
    are never used.  The commit log is the checkpoint: a run resumes at the
    first uncommitted snapshot, and a stopped run repeats nothing.
    """

    def __init__(self, spark: SparkSession, bars: DataFrame, manifest: DataFrame, root: str,
                 feature_set_version: str = PIT_VERSION, generated_at=DEFAULT_GENERATED_AT):
        self.spark = spark
        self.bars_in = bars
        self.manifest = manifest
        self.root = root
        self.series = CuratedSeries(
            spark, root,
            lambda b: feat.build_pit_snapshot(b, feature_set_version, generated_at),
            PIT_SNAPSHOT_SCHEMA, back=feat.PIT_HISTORY)

    def pending(self) -> list[str]:
        listed = complete_snapshots(self.manifest)
        done = set(self.series.derived.inputs(F.col("input").isin(listed)))
        return [s for s in listed if s not in done]

    def report_unlisted(self) -> str:
        """Write the bars whose snapshot id the manifest does not list."""
        listed = self.manifest.select("snapshot_id").distinct()
        path = f"{self.root}/unlisted_bars/run={uuid.uuid4().hex}"
        self.bars_in.join(listed, "snapshot_id", "left_anti").write.parquet(path)
        return path

    def run(self, max_snapshots: int | None = 1) -> list[str]:
        """Fold in up to ``max_snapshots`` next snapshots, or all pending ones if
        None; returns their ids."""
        ids = self.pending()[:max_snapshots]
        if ids:
            wanted = self.spark.createDataFrame([(i,) for i in ids], "snapshot_id string")
            self.series.fold(self.bars_in.join(wanted, "snapshot_id", "left_semi"), ids)
        return ids

    def run_all(self, snapshots_per_run: int | None = 1) -> None:
        while self.run(snapshots_per_run):
            pass

    def features(self) -> DataFrame:
        return self.series.read()


def incremental_snapshot_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Fold the backlog of complete snapshots into the feature table and return
    it.  The log gets one entry for each snapshot, and the table is the same as
    after folding them one by one."""
    job = IncrementalSnapshotJob(spark, read_table(spark, base_dir, "market_bars"),
                                 read_table(spark, base_dir, "snapshot_manifest"),
                                 out_dir or run_dir(spark, "incremental_snapshot_job"),
                                 generated_at=generated_at)
    job.report_unlisted()
    job.run(None)
    return job.features()


INCREMENTAL_SNAPSHOT_JOB_SQL = "WITH " + PIT_FEATURES_CTE.replace(
    "FROM market_bars\n    WHERE ",
    "FROM market_bars\n    WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_manifest"
    " WHERE status = 'complete') AND ") + "\nSELECT * FROM pit_snapshot"

"""Structured Streaming jobs over bar deliveries.

The bar files are read as a stream with the declared bar schema.  Each
micro-batch goes through ``foreachBatch``: invalid rows are written to a
quarantine folder that the batch's commit names (so restarts never duplicate
quarantine rows), valid rows are merged into the curated bar table, and the
feature or label rows within reach of them are recomputed and upserted.  Only the
months of bar time that change are rewritten.  The stream checkpoint and the
tables' commit logs live under one folder, so a stopped job resumes where
it left off.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import audits
from barwright.operators import features as feat
from barwright.operators import labels as lab
from barwright.plans.incremental import CuratedSeries
from barwright.plans.sql import LABELS_CTE, PIT_FEATURES_CTE, RESOLVED_BARS_CTE
from barwright.schemas import BAR_COLUMNS, BAR_SCHEMA, DEFAULT_GENERATED_AT, LABEL_SCHEMA, PIT_SNAPSHOT_SCHEMA, PIT_VERSION
from barwright.session import run_dir


def bar_stream(spark: SparkSession, folder: str, file_pattern: str = "market_bars*.parquet",
               files_per_batch: int | None = 1) -> DataFrame:
    """Bar tables under ``folder``, single files or folders of files, as a stream
    that takes the oldest files first.

    With ``files_per_batch=None`` a batch holds all files that have arrived.  Every
    batch rewrites the months it touches, so a backlog of many files that each span
    the whole history is caught up in one rewrite rather than one per file."""
    reader = spark.readStream.schema(BAR_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{file_pattern}")


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _quarantine(batch: DataFrame, root: str, batch_id: int) -> str:
    """Write a batch's rejects to a fresh attempt folder; the batch's commit
    names it, so a replay after a stop adds no duplicate rows."""
    folder = f"quarantine/batch={batch_id:010d}-{uuid.uuid4().hex}"
    audits.quarantine_rows(batch).write.parquet(f"{root}/{folder}")
    return folder


def _fold_with_quarantine(series: CuratedSeries, batch: DataFrame, root: str,
                          batch_id: int) -> None:
    key = f"batch-{batch_id}"
    if series.derived.inputs(F.col("input") == key):
        return
    folder = _quarantine(batch, root, batch_id)
    series.fold(batch, [key, folder])


def quarantined_rows(spark: SparkSession, series: CuratedSeries, root: str) -> DataFrame:
    """Rejected rows of every committed batch of a stream folder."""
    folders = series.derived.inputs(F.col("input").startswith("quarantine/"))
    return spark.read.parquet(*[f"{root}/{f}" for f in folders])


def maintain_curated_bars(spark: SparkSession, stream: DataFrame, root: str) -> CuratedSeries:
    """Quarantine invalid rows and upsert valid ones into the curated table."""
    series = CuratedSeries(spark, root, lambda bars: bars, BAR_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _fold_with_quarantine(series, batch, root, batch_id)

    run_stream(stream, handle, root + "/_stream")
    return series


def maintain_features(spark: SparkSession, stream: DataFrame, root: str,
                      feature_set_version: str = PIT_VERSION,
                      generated_at=DEFAULT_GENERATED_AT) -> CuratedSeries:
    """Keep the point-in-time feature table current under late and restated bars."""
    series = CuratedSeries(
        spark, root, lambda bars: feat.build_pit_snapshot(bars, feature_set_version, generated_at),
        PIT_SNAPSHOT_SCHEMA, back=feat.PIT_HISTORY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _fold_with_quarantine(series, batch, root, batch_id)

    run_stream(stream, handle, root + "/_stream")
    return series


def maintain_labels(spark: SparkSession, stream: DataFrame, root: str) -> CuratedSeries:
    """Emit both next-bar labels once a bar's next bar has arrived."""
    series = CuratedSeries(
        spark, root, lambda bars: lab.labels_from_returns(lab.next_bar_returns(bars)),
        LABEL_SCHEMA, ahead=1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _fold_with_quarantine(series, batch, root, batch_id)

    run_stream(stream, handle, root + "/_stream")
    return series


def streaming_bar_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated bar table after streaming every stored bar delivery."""
    root = out_dir or run_dir(spark, "streaming_bar_validation")
    series = maintain_curated_bars(spark, bar_stream(spark, base_dir, files_per_batch=None), root)
    return series.read().select(*BAR_COLUMNS)


def streaming_feature_update(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Point-in-time feature table after streaming every stored bar delivery."""
    root = out_dir or run_dir(spark, "streaming_feature_update")
    series = maintain_features(spark, bar_stream(spark, base_dir, files_per_batch=None), root,
                               generated_at=generated_at)
    return series.read()


def streaming_label_update(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next-bar label table after streaming every stored bar delivery."""
    root = out_dir or run_dir(spark, "streaming_label_update")
    series = maintain_labels(spark, bar_stream(spark, base_dir, files_per_batch=None), root)
    return series.read().select("event_ts", "symbol", "snapshot_id",
                                "target_next_day_abs_return", "target_next_day_direction")


STREAMING_BAR_VALIDATION_SQL = "WITH " + RESOLVED_BARS_CTE + "\nSELECT * FROM resolved_bars"
STREAMING_FEATURE_UPDATE_SQL = "WITH " + PIT_FEATURES_CTE + "\nSELECT * FROM pit_snapshot"
STREAMING_LABEL_UPDATE_SQL = "WITH " + LABELS_CTE + "\nSELECT * FROM bar_labels"

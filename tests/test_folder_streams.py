"""Streams over tables stored as folders, and promotion over small folds."""

from __future__ import annotations
from barwright.streaming import bars as streaming
from tests.bars import daily_bars, frame


def test_stream_reads_tables_stored_as_folders(spark, tmp_path):
    frame(spark, daily_bars(12)).repartition(3).write.parquet(f"{tmp_path}/in/market_bars.parquet")
    seen = []
    streaming.run_stream(streaming.bar_stream(spark, f"{tmp_path}/in"),
                         lambda batch, _: seen.append(batch.count()), f"{tmp_path}/checkpoint")
    assert sum(seen) == 12 and len(seen) == 3


def test_a_backlog_of_files_is_one_batch(spark, tmp_path):
    frame(spark, daily_bars(12)).repartition(3).write.parquet(f"{tmp_path}/in/market_bars.parquet")
    for job in (streaming.streaming_bar_validation, streaming.streaming_feature_update, streaming.streaming_label_update):
        job(spark, f"{tmp_path}/in", f"{tmp_path}/{job.__name__}")
        log = spark.read.json(f"{tmp_path}/{job.__name__}/derived/_months")
        assert log.where("input LIKE 'batch-%'").count() == 1

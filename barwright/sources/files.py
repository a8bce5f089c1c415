"""Parquet tables and their file-order row position."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of files whose offsets are broadcast to the scan.
MAX_BROADCAST_FILES = 1_000_000

POSITION = "position"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``position``: 0-based row number in file order.  Files are taken by
    name, their part numbers as numbers, so more than 100,000 parts stay in order.

    ``df`` must come straight from a Parquet scan.  Per-file row counts are a
    table with one row per file, so its size is known from the file listing
    before anything runs; it is broadcast back to the scan, and the position
    is the file's offset plus the row index inside the file.
    """
    files_listed = df.inputFiles()
    if len(files_listed) <= 1:
        return df.select("*", F.col("_metadata.row_index").cast("long").alias(POSITION))
    meta = df.select("*", F.col("_metadata.file_path").alias("_p_file"),
                     F.col("_metadata.row_index").alias("_p_row"))
    files = meta.groupBy("_p_file").agg(F.count(F.lit(1)).alias("_p_rows"))
    part = F.regexp_extract("_p_file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    before = Window.orderBy(F.regexp_extract("_p_file", "^(.*)/", 1), part, "_p_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_p_file", F.coalesce(F.sum("_p_rows").over(before), F.lit(0))
                           .alias("_p_offset"))
    if len(files_listed) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (meta.join(offsets, "_p_file")
            .withColumn(POSITION, (F.col("_p_offset") + F.col("_p_row")).cast("long"))
            .drop("_p_file", "_p_row", "_p_offset"))


def read_table_with_position(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return with_file_position(read_table(spark, base_dir, name))

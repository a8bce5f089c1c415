"""From raw documents to shuffled training shards.

Each stage takes ``(spark, docs, tables_folder)`` and returns documents; what it
returns is written to the shared folder and read again as the next stage's
input.  The last stage adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import decontaminate, mixing, near_duplicates, quality, shards
from barwright.llm.jobs import trusted_ids
from barwright.llm.words import small, word_count
from barwright.session import saved


READ = ("doc_id", "text", "lang", "source")  # the columns that stages look at


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all other columns renamed, so that none has a name that a
    stage uses for its own."""
    return docs.toDF(*[c if c in READ else f"__kept_{k}" for k, c in enumerate(docs.columns)])


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that no trusted text of their language looks like.  Empty
    texts stay, as do all in a language without trusted texts."""
    own = apart(docs)
    return quality.judge(own, trusted_ids(spark, folder)).filter("kept").select(own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.  Documents without an id or
    without words stay."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.  Items of fewer than
    five words are too common to tell anything, and drop none."""
    text_id = F.xxhash64("text")
    found = decontaminate.find_passages(docs.select(text_id.alias("doc_id"), "text"),
                                        spark.read.parquet(f"{folder}/benchmark.parquet"), shortest_item=5)
    held = saved(found.select(F.col("doc_id").alias("__text")).distinct(), "passages")
    return docs.join(small(held, 16), text_id == F.col("__text"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights.  Null
    is a source of its own; repeated rows are chosen one by one."""
    own = apart(docs)
    rows = own.withColumn("draw", mixing.draw(["doc_id", "text"], seed=29))
    sized = saved(rows.select("source", "draw", word_count(F.col("text")).alias("size")), "mix")
    planned = mixing.targets(sized, (5, 2, 1), share=1.5, max_epochs=2)
    plan = saved(mixing.repetitions(sized, planned), "mix")
    return (mixing.with_copies(rows, small(plan, 256)).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(own.columns).toDF(*docs.columns))


def shuffle_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents into 40 shards in random order; columns named ``shard`` and
    ``slot`` are replaced."""
    return shards.shuffle_into_shards(docs, 40, seed=17)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shuffle_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus")
    return docs

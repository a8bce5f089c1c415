"""Admission of whole deliveries, and an audit of ticker spellings.

Jobs take ``(spark, tables_folder)``; what they write goes to ``out_dir``, by
default a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.functions.text import WHITESPACE
from barwright.operators import contracts
from barwright.operators.resolve import resolved_bars
from barwright.plans.sql import RESOLVED_BARS_CTE, WS_SQL
from barwright.schemas import BAR_COLUMNS
from barwright.session import checkpointed, run_dir
from barwright.sources.files import POSITION, read_table, read_table_with_position


def delivery_admission(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivered snapshot as a table of its own and admit it whole or
    not at all: one bad row refuses it.

    The bars of admitted deliveries are written to ``out_dir``.  Returns a verdict
    for each delivery, with the first rule that a refused one breaks.
    """
    bars = read_table_with_position(spark, base_dir, "market_bars")
    verdicts = checkpointed(contracts.delivery_verdicts(bars).withColumnRenamed("passed", "admitted"))
    admitted = bars.join(verdicts.where("admitted"), "snapshot_id", "left_semi")
    (admitted.select(*BAR_COLUMNS, POSITION)
     .write.parquet(out_dir or run_dir(spark, "delivery_admission")))
    return verdicts.select("snapshot_id", "n_rows", "admitted", "rule", "message")


def strict_delivery(spark: SparkSession, base_dir: str, snapshot_id: str) -> DataFrame:
    """The bars of one delivery, for a build that must not skip any: raises
    ``ValueError`` with the contract's message if the delivery is refused."""
    bars = read_table_with_position(spark, base_dir, "market_bars").where(F.col("snapshot_id") == snapshot_id)
    contracts.validate_market_bars(bars)
    return bars.select(*BAR_COLUMNS)


def ticker_of(symbol: str):
    """A symbol without outer white space, with a-z in upper case."""
    return F.translate(F.btrim(F.col(symbol), F.lit(WHITESPACE)), "abcdefghijklmnopqrstuvwxyz",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def symbol_alias_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings that split the price series of one ticker: how many bars each has,
    which is the main one, and how many bar times the main one lacks."""
    bars = resolved_bars(read_table(spark, base_dir, "market_bars")).select(
        ticker_of("symbol").alias("ticker"), "symbol", "event_ts")
    spellings = bars.groupBy("ticker", "symbol").agg(F.count("*").alias("n_bars"))
    ranked = Window.partitionBy("ticker").orderBy(F.desc("n_bars"), "symbol")
    split = checkpointed(spellings.withColumn("is_main", F.row_number().over(ranked) == 1)
                         .withColumn("spellings", F.count("*").over(Window.partitionBy("ticker")))
                         .where("spellings > 1").drop("spellings"))
    # Each bar time of a ticker tells whether its main spelling is among those there.
    in_main = F.max("is_main").over(Window.partitionBy("ticker", "event_ts"))
    missing = (bars.join(split.select("symbol", "is_main"), "symbol").withColumn("in_main", in_main)
               .groupBy("symbol").agg(F.count_if(~F.col("in_main")).alias("n_missing_in_main")))
    return split.join(missing, "symbol").select("ticker", "symbol", "n_bars", "is_main", "n_missing_in_main")


SYMBOL_ALIAS_AUDIT_SQL = "WITH " + RESOLVED_BARS_CTE + f""",
named AS (
    SELECT event_ts, symbol,
        translate(trim(symbol, {WS_SQL}), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker
    FROM resolved_bars
),
spellings AS (
    SELECT ticker, symbol, count(*) AS n_bars,
        row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, symbol) = 1 AS is_main,
        count(*) OVER (PARTITION BY ticker) AS n_spellings
    FROM named GROUP BY ticker, symbol
)
SELECT s.ticker, s.symbol, s.n_bars, s.is_main,
    (SELECT count(*) FROM named b WHERE b.symbol = s.symbol AND b.event_ts NOT IN (
        SELECT o.event_ts FROM named o JOIN spellings m ON o.symbol = m.symbol
        WHERE m.ticker = s.ticker AND m.is_main)) AS n_missing_in_main
FROM spellings s WHERE n_spellings > 1"""

"""How well features and stored predictions did once the next bar was known."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.rules import is_finite
from barwright.schemas import DIRECTION_TARGET, VOLATILITY_TARGET


# Rows that one task ranks.  It sorts them once for each feature, and each sort takes memory.
ROWS_PER_TASK = 250_000


def dealt_by_time(rows: DataFrame, most_rows: int) -> DataFrame:
    """``rows``, at most ``most_rows``, with each bar time in one of so many partitions that
    their mean size stays within ``ROWS_PER_TASK``.  Spark alone would size them by
    shuffled bytes, whatever the sorts after that need."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, ceil(most_rows / ROWS_PER_TASK))
    return rows.repartition(tasks, "event_ts")


def information_coefficients(rows: DataFrame, features: list[str], outcome: str, digits: int = 9,
                             most_rows: int | None = None) -> DataFrame:
    """Per feature and year: how many bar times have a rank correlation across
    symbols between the feature and ``outcome``, with its mean and sample deviation.

    Values are rounded to ``digits`` decimals; equal ones share the mean of their
    ranks.  Bar times where either side has one distinct value have no correlation.
    All ranks of a bar time come from one exchange; its symbols are sorted once per
    feature, in a sort that spills.  ``most_rows`` is a number that the rows don't
    exceed; they are counted if it isn't given.
    """
    def centred_rank(name: str) -> Column:
        # Of n values, those from rank() up to the number of values no larger tie; the mean rank is (n + 1) / 2.
        order = Window.partitionBy("event_ts").orderBy(F.round(F.col(name), digits))
        return (F.rank().over(order) + F.count("*").over(order) - F.col("_n") - 1) / 2

    names = [*features, outcome]
    dealt = dealt_by_time(rows.select("event_ts", *names), rows.count() if most_rows is None else most_rows)
    ranked = (dealt.withColumn("_n", F.count("*").over(Window.partitionBy("event_ts")))
              .where("_n > 1").select("event_ts", *[centred_rank(n).alias(n) for n in names]))
    per_time = ranked.groupBy("event_ts").agg(
        *[F.sum(F.col(n) * F.col(outcome)).alias(f"{n}_shared") for n in features],
        *[F.sum(F.col(n) * F.col(n)).alias(f"{n}_own") for n in names])

    def coefficient(name: str) -> Column:
        spread = F.sqrt(F.col(f"{name}_own")) * F.sqrt(F.col(f"{outcome}_own"))
        return F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"{name}_shared") / spread)))

    long = per_time.select(F.year("event_ts").alias("year"), F.inline(F.array(
        *[F.struct(F.lit(f).alias("feature"), coefficient(f).alias("ic")) for f in features])))
    return (long.where("ic IS NOT NULL").groupBy("feature", "year")
            .agg(F.count("*").alias("n_times"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("stddev_ic")))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per bar, target and model version: the finite one scored last,
    of equal times the one with the largest id.  Rows without a bar time or symbol,
    or with an unknown target, are left out."""
    usable = predictions.where(
        F.col("event_ts").isNotNull() & F.col("symbol").isNotNull() & F.col("model_version").isNotNull()
        & F.col("target").isin(VOLATILITY_TARGET, DIRECTION_TARGET) & is_finite(F.col("prediction")))
    return (usable.groupBy("event_ts", "symbol", "target", "model_version")
            .agg(F.max_by("prediction", F.struct("predicted_at", "prediction_id")).alias("prediction")))


def version_comparison(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per target and pair of model versions: their mean losses over the bars that
    both scored and that have a label, and how often each was strictly better.

    Versions are ``year.month`` and compare as numbers; others are left out.  The
    loss is the distance from the label for the absolute return, and its square for
    the probability of a rise.
    """
    number = F.array(*[F.regexp_extract("model_version", r"^([0-9]+)\.([0-9]+)\z", k).try_cast("long") for k in (1, 2)])
    bar = ["event_ts", "symbol", "target"]
    scored = (latest_predictions(predictions).withColumn("number", number)
              .where(F.col("number")[0].isNotNull() & F.col("number")[1].isNotNull())
              .groupBy(bar).agg(F.collect_list(F.struct("number", "model_version", "prediction")).alias("scores"))
              .where(F.size("scores") > 1)  # at most one for each model version
              .join(labels.select("event_ts", "symbol", VOLATILITY_TARGET, DIRECTION_TARGET), ["event_ts", "symbol"]))
    pairs = (scored.withColumn("older", F.explode("scores"))
             .withColumn("newer", F.explode(F.filter("scores", lambda s: s["number"] > F.col("older.number")))))

    def loss(side: str) -> Column:
        prediction = F.col(f"{side}.prediction")
        return F.when(F.col("target") == VOLATILITY_TARGET, F.abs(prediction - F.col(VOLATILITY_TARGET))).otherwise(
            F.pow(prediction - F.col(DIRECTION_TARGET), F.lit(2.0)))

    return (pairs.select("target", F.col("older.model_version").alias("older_version"),
                         F.col("newer.model_version").alias("newer_version"), loss("older").alias("o"), loss("newer").alias("n"))
            .groupBy("target", "older_version", "newer_version")
            .agg(F.count("*").alias("n_bars"), F.avg("o").alias("older_loss"), F.avg("n").alias("newer_loss"),
                 F.count_if(F.col("n") < F.col("o")).alias("n_newer_better"),
                 F.count_if(F.col("o") < F.col("n")).alias("n_older_better")))

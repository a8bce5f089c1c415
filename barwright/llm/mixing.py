"""Mix sources to target weights by capped water-filling.

Every source has a weight and may be repeated at most ``max_epochs`` times.  The
level at which the weighted shares, clamped at those caps, add up to the wanted
total is found in closed form; then every document is repeated a whole number of
times, and a seeded choice of documents once more for the fraction that is left.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A draw has 63 bits; its highest 12 place it in one of 4096 buckets.
_BUCKET_SHIFT = 51
_SEED = 71  # of the choice among equal rows


def draw(columns: Sequence[str], seed: int) -> Column:
    """A seeded number from 0 to 2^63 - 1 for each row, the same in every run.
    Rows that are equal in ``columns`` have equal numbers."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns],
                                           *[F.col(c).isNull() for c in columns]), 1)


def targets(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    ``sized`` has ``source`` and ``size``.  Sources take the ``weights`` in turn,
    by code point with null last, and together aim at ``share`` times all sizes.
    No target exceeds ``max_epochs`` times its source's size; the excess goes to
    the others by weight.  The two windows run over one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights) + 1)
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    # With the k smallest caps reached, the rest would stand at this level.  The
    # true level is the highest of these.
    level = (share * F.sum("source_size").over(everything) - capped) / open_weight
    return (sources.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * float(max_epochs))
            .withColumn("level", level)
            .select("source", "source_size", F.least(
                F.col("cap"), F.max("level").over(everything) * F.col("weight")).alias("target")))


def repetitions(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """Add to each source's target how its documents are repeated: ``whole``
    times each, once more if their draw is below ``cutoff``, and ``part`` of the
    rows at the cutoff.

    ``sized`` has ``source``, ``size`` and ``draw``.  Documents are taken by
    ascending draw until the fraction is filled, to the nearest document; of equal
    rows, which share a draw, as many are taken as fit (``part``).  The
    cutoff is found in two steps, among buckets of draws and then inside one
    bucket, so that a source with most of the rows isn't sorted as a whole.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    planned = (planned.withColumn("whole", whole.cast("long"))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    bucket = F.shiftrightunsigned("draw", _BUCKET_SHIFT)
    in_order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    rest = planned.select(F.col("source").alias("of"), "rest")
    crossed = (sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("in_bucket"))
               .withColumn("before", F.coalesce(F.sum("in_bucket").over(in_order), F.lit(0)))
               .join(rest, F.col("source").eqNullSafe(F.col("of")))
               .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("in_bucket")))
               .select("of", F.col("bucket").alias("crossed"), (F.col("rest") - F.col("before")).alias("left")))
    by_draw = Window.partitionBy("of").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum("sizes").over(by_draw), F.lit(0))
    fitting = F.when(F.col("sizes") > 0, F.floor(room * F.col("rows") / F.col("sizes") + 0.5)).otherwise(F.col("rows"))
    cutoffs = (sized.join(crossed, F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("crossed")))
               .groupBy("of", "crossed", "left", "draw").agg(F.count("*").alias("rows"), F.sum("size").alias("sizes"))
               .withColumn("part", F.least(F.lit(1.0), F.greatest(F.lit(0.0), fitting / F.col("rows"))))
               .groupBy("of", "crossed").agg(F.max(F.when(F.col("part") > 0, F.struct("draw", "part"))).alias("last"))
               .select("of", F.coalesce("last.draw", F.shiftleft("crossed", _BUCKET_SHIFT)).alias("cutoff"),
                       F.coalesce("last.part", F.lit(0.0)).alias("part")))
    return (planned.join(cutoffs, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole",
                    F.coalesce("cutoff", F.lit(-1).cast("long")).alias("cutoff"),
                    F.coalesce("part", F.lit(0.0)).alias("part")))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies`` (how often the mix takes the row), ``source_size`` and
    ``target`` to rows with ``source`` and ``draw``."""
    plan = plan.withColumnRenamed("source", "__of")
    at_cutoff = (F.col("draw") == F.col("cutoff")) & ((F.col("part") == 1) | (F.rand(_SEED) < F.col("part")))
    copies = F.col("whole") + ((F.col("draw") < F.col("cutoff")) | at_cutoff).cast("long")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("__of")))
            .withColumn("copies", copies).drop("__of", "whole", "cutoff", "part"))

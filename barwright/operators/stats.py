"""Monitoring statistics over stored feature snapshots and bar deliveries.

Per-feature statistics are computed as one wide aggregate per group (every
feature's counts and moments side by side) and only the small result is
unpivoted, so the shuffle carries partial aggregates rather than nine copies
of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.rules import INFINITY, is_finite
from barwright.functions.timeutil import wall_clock_literal
from barwright.schemas import PIT_FEATURES, PIT_VERSION, SNAPSHOT_KEY, STORED_FEATURES
from barwright.sources.files import POSITION

# Rank accuracy of approximate percentiles: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 100_000
QUANTILES = [0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99]
DECILES = [i / 10 for i in range(1, 10)]
PSI_FLOOR = 0.0001


def _finite_or_null(name: str) -> Column:
    return F.when(is_finite(F.col(name)), F.col(name).cast("double"))


def latest_feature_rows(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot key: the latest build (a null ``generated_at``
    loses), ties broken by the row stored last.  ``snapshots`` carries the
    file ``position``."""
    no_null = None
    for c in SNAPSHOT_KEY:
        part = F.col(c).isNotNull()
        no_null = part if no_null is None else no_null & part
    others = [c for c in snapshots.columns if c not in SNAPSHOT_KEY and c != POSITION]
    winner = F.max_by(F.struct(*[F.col(c) for c in others]),
                      F.struct(F.col("generated_at"), F.col(POSITION)))
    names = [c for c in snapshots.columns if c != POSITION]
    return (snapshots.where(no_null).groupBy(*SNAPSHOT_KEY).agg(winner.alias("_w"))
            .select(*[F.col(c) if c in SNAPSHOT_KEY else F.col("_w." + c).alias(c)
                      for c in names]))


def snapshot_catalog(snapshots: DataFrame) -> DataFrame:
    """Per stored (version, snapshot): rows, symbols, builds and bar times."""
    return (snapshots.where(F.col("feature_set_version").isNotNull()
                            & F.col("snapshot_id").isNotNull())
            .groupBy("feature_set_version", "snapshot_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("symbol").alias("symbols"),
                 F.count_distinct("generated_at").alias("builds"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts"),
                 F.max("generated_at").alias("last_generated_at")))


def feature_summary(snapshots: DataFrame, features: list[str] = STORED_FEATURES) -> DataFrame:
    """Per (version, snapshot, feature): missing and non-finite counts and
    moments of the finite values."""
    groups = ["feature_set_version", "snapshot_id"]
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    for f in features:
        x = F.col(f)
        fin = _finite_or_null(f)
        aggs += [
            F.count_if(x.isNull()).alias(f"{f}__null"),
            F.count_if(F.isnan(x)).alias(f"{f}__nan"),
            F.count_if(F.abs(x) == F.lit(INFINITY)).alias(f"{f}__inf"),
            F.avg(fin).alias(f"{f}__mean"),
            F.stddev_samp(fin).alias(f"{f}__std"),
            F.min(fin).alias(f"{f}__min"),
            F.max(fin).alias(f"{f}__max"),
        ]
    wide = (snapshots.where(F.col("feature_set_version").isNotNull()
                            & F.col("snapshot_id").isNotNull())
            .groupBy(*groups).agg(*aggs))
    entries = F.array(*[F.struct(
        F.lit(f).alias("feature"), F.col(f"{f}__null").alias("n_null"),
        F.col(f"{f}__nan").alias("n_nan"), F.col(f"{f}__inf").alias("n_inf"),
        F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__std").alias("stddev"),
        F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max")) for f in features])
    return (wide.select(*groups, "n_rows", F.explode(entries).alias("_e"))
            .select(*groups, "_e.feature", "n_rows", "_e.n_null", "_e.n_nan", "_e.n_inf",
                    "_e.mean", "_e.stddev", "_e.min", "_e.max"))


def feature_quantiles(snapshots: DataFrame, features: list[str] = STORED_FEATURES) -> DataFrame:
    """Approximate percentiles of each feature's finite values per version."""
    aggs: list[Column] = []
    for f in features:
        fin = _finite_or_null(f)
        aggs += [F.count(fin).alias(f"{f}__n"),
                 F.percentile_approx(fin, QUANTILES, PERCENTILE_ACCURACY).alias(f"{f}__q")]
    wide = (snapshots.where(F.col("feature_set_version").isNotNull())
            .groupBy("feature_set_version").agg(*aggs))
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"),
                                 F.col(f"{f}__q").alias("q")) for f in features])
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    return (wide.select("feature_set_version", F.explode(entries).alias("_e"))
            .where(F.col("_e.n") > 0)
            .select("feature_set_version", "_e.feature", "_e.n",
                    *[F.col("_e.q")[i].alias(n) for i, n in enumerate(names)]))


def distinct_symbols(bars: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per delivered snapshot id: exact rows and approximate distinct symbols
    (HyperLogLog++, mergeable partial sketches)."""
    return (bars.where(F.col("snapshot_id").isNotNull()).groupBy("snapshot_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("symbol", relative_error).alias("symbols")))


def feature_drift_psi(snapshots: DataFrame, features: list[str] = PIT_FEATURES,
                      version: str = PIT_VERSION, reference_start: str = "2018-01-01",
                      reference_end: str = "2020-01-01") -> DataFrame:
    """Monthly population stability index of each feature against the
    reference period's deciles.

    The reference deciles are one row of arrays; every value is binned by the
    number of edges at or below it (an edge belongs to the upper bin), and the
    monthly bin counts for all features come from one wide aggregate.
    """
    rows = snapshots.where((F.col("feature_set_version") == version)
                           & F.col("event_ts").isNotNull())
    lo, hi = wall_clock_literal(reference_start), wall_clock_literal(reference_end)
    in_ref = (F.col("event_ts") >= lo) & (F.col("event_ts") < hi)
    edges = (rows.where(in_ref)
             .agg(*[F.percentile_approx(_finite_or_null(f), DECILES, PERCENTILE_ACCURACY)
                    .alias(f"{f}__edges") for f in features])
             .withColumn("_k", F.lit(1)))
    binned = rows.withColumn("_k", F.lit(1)).join(F.broadcast(edges), "_k")
    def edges_at_or_below(f: str) -> Column:
        value = F.col(f)
        return F.size(F.filter(F.col(f"{f}__edges"), lambda e: e <= value))

    bins = {f: F.when(is_finite(F.col(f)), edges_at_or_below(f)) for f in features}
    binned = binned.select("event_ts", *[b.alias(f"{f}__bin") for f, b in bins.items()])

    def counts(df: DataFrame, group: list[Column]) -> DataFrame:
        aggs = []
        for f in features:
            b = F.col(f"{f}__bin")
            aggs.append(F.count(b).alias(f"{f}__n"))
            aggs.append(F.array(*[F.count_if(b == i) for i in range(10)]).alias(f"{f}__c"))
        return df.groupBy(*group).agg(*aggs)

    month = F.trunc("event_ts", "month").cast("timestamp_ntz").alias("month")
    monthly = counts(binned.where(F.col("event_ts") >= hi), [month])
    reference = counts(binned.where(in_ref).withColumn("_k", F.lit(1)), [F.col("_k")])
    joined = monthly.withColumn("_k", F.lit(1)).join(
        F.broadcast(reference.select("_k", *[F.col(f"{f}__n").alias(f"{f}__rn")
                                             for f in features],
                                     *[F.col(f"{f}__c").alias(f"{f}__rc") for f in features])),
        "_k")
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"),
                                 F.col(f"{f}__c").alias("c"), F.col(f"{f}__rn").alias("rn"),
                                 F.col(f"{f}__rc").alias("rc")) for f in features])
    per = joined.select("month", F.explode(entries).alias("_e")).select("month", "_e.*")
    floor = F.lit(PSI_FLOOR)
    terms = F.zip_with(
        F.col("c"), F.col("rc"),
        lambda c, r: F.struct(F.greatest(c / F.col("n"), floor).alias("p"),
                              F.greatest(r / F.col("rn"), floor).alias("q")))
    psi = F.aggregate(terms, F.lit(0.0),
                      lambda acc, t: acc + (t["p"] - t["q"]) * F.ln(t["p"] / t["q"]))
    return (per.where((F.col("n") > 0) & (F.col("rn") > 0))
            .select("feature", "month", F.col("n").cast("long").alias("n"), psi.alias("psi")))


def label_balance(returns: DataFrame) -> DataFrame:
    """Per symbol and calendar year: label count, share of up moves and mean
    absolute next-bar return."""
    r = F.col("next_day_return")
    return (returns.where(r.isNotNull())
            .groupBy("symbol", F.year("event_ts").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_labels"),
                 F.avg((r > 0).cast("double")).alias("up_share"),
                 F.avg(F.abs(r)).alias("mean_abs_return")))

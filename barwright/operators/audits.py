"""Audits of stored bar and snapshot tables: file order, duplicate keys,
coverage, delivery completeness, halts, late rows and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.session import checkpointed
from barwright.functions.rules import bar_row_valid, first_failed_bar_rule
from barwright.functions.series import next_value
from barwright.functions.timeutil import instant_micros, ntz_micros
from barwright.operators.contracts import rows_sorting_before_previous
from barwright.operators.resolve import bar_series, distinct_valid_rows, resolved_bars
from barwright.operators.series import series_columns
from barwright.schemas import BAR_COLUMNS, SNAPSHOT_KEY
from barwright.sources.files import POSITION

MICROS = 1_000_000


# ------------------------------------------------------------ quarantine

def quarantine_rows(bars: DataFrame) -> DataFrame:
    """Rows breaking a bar row rule, as stored, with the first rule broken
    and the column it concerns."""
    rule, column = first_failed_bar_rule(bars.columns)
    return (bars.select(*BAR_COLUMNS).where(~F.coalesce(bar_row_valid(), F.lit(False)))
            .select(*BAR_COLUMNS, rule.alias("failed_rule"), column.alias("column_name")))


# ---------------------------------------------------------- order audit

def order_audit(rows: DataFrame) -> DataFrame:
    """Per symbol: time order within the symbol and whether its rows form one
    block in canonical (symbol, then time) order.  ``rows`` carries
    ``position``, the 0-based file order.

    The per-symbol summary has one row per symbol; the "misplaced" test is a
    running minimum and maximum over that summary in symbol order.
    """
    keyed = rows.where(F.col("symbol").isNotNull())
    timed = keyed.where(F.col("event_ts").isNotNull())
    out_of_order = (rows_sorting_before_previous(timed, ["symbol"], [POSITION], ["event_ts"])
                    .withColumnRenamed("_c_before", "out_of_order"))
    summary = keyed.groupBy("symbol").agg(
        F.count(F.col("event_ts")).alias("n_rows"),
        F.count(F.lit(1)).alias("_all"),
        F.min(POSITION).alias("first_position"),
        F.max(POSITION).alias("last_position"))
    # Both frames only grow from row to row, so each is one linear pass.
    after = Window.orderBy(F.desc("symbol")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    return (summary.join(out_of_order, "symbol", "left")
            .select(
                "symbol", "n_rows",
                F.coalesce(F.col("out_of_order"), F.lit(0)).cast("long").alias("out_of_order"),
                "first_position", "last_position",
                (F.col("last_position") - F.col("first_position") + 1 > F.col("_all"))
                .alias("interleaved"),
                (F.coalesce(F.min("first_position").over(after) < F.col("last_position"),
                            F.lit(False))
                 | F.coalesce(F.max("last_position").over(before) > F.col("first_position"),
                              F.lit(False))).alias("misplaced")))


# ------------------------------------------------------- duplicate keys

def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """Bar keys held by two or more rows of any validity, telling exact
    repeats (``n_distinct`` 1) from restatements."""
    whole_row = F.struct(*[F.col(c) for c in BAR_COLUMNS])
    return (bars.where(F.col("event_ts").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("event_ts", "symbol")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(whole_row).alias("n_distinct"),
                 F.array_sort(F.collect_set("snapshot_id")).alias("snapshot_ids"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("n_rows") > 1))


def duplicate_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """Snapshot keys stored more than once, as from rebuilt snapshots."""
    no_null = None
    for c in SNAPSHOT_KEY:
        part = F.col(c).isNotNull()
        no_null = part if no_null is None else no_null & part
    return (snapshots.where(no_null).groupBy(*SNAPSHOT_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("generated_at").alias("first_generated_at"),
                 F.max("generated_at").alias("last_generated_at"))
            .where(F.col("n_rows") > 1))


# -------------------------------------------------------------- coverage

def symbol_coverage(bars: DataFrame, min_history: int = 10) -> DataFrame:
    """Per symbol: resolved valid history and whether it reaches the length
    the point-in-time features need for a first row."""
    return (resolved_bars(bars).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_bars"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts"),
                 F.count_distinct("snapshot_id").alias("n_snapshots"),
                 F.count_if(F.col("volume") == 0).alias("zero_volume_bars"))
            .withColumn("feature_ready", F.col("n_bars") >= F.lit(min_history)))


def snapshot_completeness(bars: DataFrame, manifest: DataFrame) -> DataFrame:
    """Manifest entries reconciled with the rows delivered under each id."""
    delivered = (bars.where(F.col("snapshot_id").isNotNull())
                 .groupBy("snapshot_id")
                 .agg(F.count(F.lit(1)).alias("bar_rows"),
                      F.count_if(F.coalesce(bar_row_valid(), F.lit(False))).alias("valid_rows"),
                      F.count_distinct("symbol").alias("symbols"),
                      F.min("event_ts").alias("min_event_ts"),
                      F.max("event_ts").alias("max_event_ts")))
    listed = manifest.select("snapshot_id", "status", F.lit(True).alias("_listed"))
    return (listed.join(delivered, "snapshot_id", "full")
            .select("snapshot_id",
                    F.coalesce(F.col("_listed"), F.lit(False)).alias("in_manifest"),
                    "status",
                    F.coalesce(F.col("bar_rows"), F.lit(0)).cast("long").alias("bar_rows"),
                    F.coalesce(F.col("valid_rows"), F.lit(0)).cast("long").alias("valid_rows"),
                    F.coalesce(F.col("symbols"), F.lit(0)).cast("long").alias("symbols"),
                    "min_event_ts", "max_event_ts"))


# ------------------------------------------------------ zero-volume runs

def zero_volume_runs(bars: DataFrame) -> DataFrame:
    """Maximal runs of consecutive zero-volume resolved bars per symbol, and
    whether trading resumed on the next bar."""
    def marks(w):
        prev_vol = F.lag("volume", 1).over(w)
        next_vol = next_value("volume", w)
        zero = F.col("volume") == 0
        return [{
            "_start": zero & F.coalesce(prev_vol != 0, F.lit(True)),
            "_end": zero & F.coalesce(next_vol != 0, F.lit(True)),
            "_resumed": F.coalesce(next_vol > 0, F.lit(False)),
        }]

    # _i is each bar's position within its symbol's resolved series.
    series = bar_series(bars, marks, back=1, forward=1, index_col="_i")
    edges = series.where(F.col("_start") | F.col("_end")).select(
        "symbol", "event_ts", "_start", "_end", "_resumed", "_i")

    def pair(w):
        return [{
            "_end_ts": F.when(F.col("_end"), F.col("event_ts")).otherwise(F.lead("event_ts").over(w)),
            "_end_i": F.when(F.col("_end"), F.col("_i")).otherwise(F.lead("_i").over(w)),
            "_end_resumed": F.when(F.col("_end"), F.col("_resumed"))
            .otherwise(F.lead("_resumed").over(w)),
        }]

    runs = series_columns(edges, "symbol", ["event_ts"], ntz_micros("event_ts"), pair,
                          back=0, forward=1)
    return (runs.where(F.col("_start"))
            .select("symbol", F.col("event_ts").alias("first_event_ts"),
                    F.col("_end_ts").alias("last_event_ts"),
                    (F.col("_end_i") - F.col("_i") + 1).cast("long").alias("n_bars"),
                    F.col("_end_resumed").alias("resumed")))


# ------------------------------------------------------------- late rows

def late_bar_audit(bars: DataFrame, max_delay_hours: float = 48) -> DataFrame:
    """Per symbol and month of bar time: valid rows that arrived late (delay
    above the limit) or before their bar time.  Restatements count as rows."""
    delay = instant_micros("ingested_at") - ntz_micros("event_ts")
    limit = F.lit(int(max_delay_hours * 3600 * MICROS))
    return (distinct_valid_rows(bars)
            .withColumn("_delay", delay)
            .withColumn("month", F.trunc("event_ts", "month").cast("timestamp_ntz"))
            .groupBy("symbol", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_delay") > limit).alias("n_late"),
                 F.count_if(F.col("_delay") < 0).alias("n_early"),
                 F.max("_delay").alias("_max"))
            .withColumn("max_delay_seconds",
                        F.floor(F.col("_max") / F.lit(MICROS)).cast("long"))
            .drop("_max"))


# -------------------------------------------------------- restatements

RESTATED_COLUMNS = ["close", "high", "low", "open", "source", "volume"]


def restatement_diff(bars: DataFrame) -> DataFrame:
    """What each newer valid version of a bar changed relative to the one
    before it.  Versions of one key are few, so the window partitions by the
    full key and stays small."""
    versions = Window.partitionBy("event_ts", "symbol").orderBy(
        "ingested_at", "snapshot_id", "close", "open", "high", "low", "volume", "source")
    rows = distinct_valid_rows(bars)
    prev = {c: F.lag(c).over(versions) for c in RESTATED_COLUMNS + ["snapshot_id", "ingested_at"]}
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_p_" + c)), F.lit(c)) for c in RESTATED_COLUMNS]))
    return (rows.select("*", *[v.alias("_p_" + k) for k, v in prev.items()])
            .where(F.col("_p_snapshot_id").isNotNull())
            .select("event_ts", "symbol", F.col("_p_snapshot_id").alias("prev_snapshot_id"),
                    "snapshot_id", changed.alias("changed"),
                    (F.col("close") / F.col("_p_close") - F.lit(1.0)).alias("close_change"),
                    F.floor((instant_micros("ingested_at") - instant_micros("_p_ingested_at"))
                            / F.lit(MICROS)).cast("long").alias("delay_seconds")))


def restatement_chains(manifest: DataFrame) -> DataFrame:
    """Root and newest restatement of every manifest snapshot.

    Links run from ``snapshot_id`` to ``supersedes``.  Pointer jumping
    doubles the followed distance each step, so a chain of length L takes
    log2(L) joins; walks still open after enough steps to cover every link
    are on or lead into a cycle and get nulls.
    """
    nodes = manifest.select("snapshot_id", "supersedes", "exported_at")
    ids = nodes.select(F.col("snapshot_id").alias("_id"))
    parent_listed = nodes.join(ids, F.col("supersedes") == F.col("_id"), "left")
    state = parent_listed.select(
        "snapshot_id",
        F.when(F.col("supersedes").isNull(), F.col("snapshot_id"))
        .when(F.col("_id").isNull(), F.col("supersedes")).alias("root"),
        F.when(F.col("supersedes").isNull(), F.lit(0))
        .otherwise(F.lit(1)).alias("depth"),
        F.when(F.col("_id").isNotNull(), F.col("supersedes")).alias("jump"))
    n = manifest.count()
    steps = max(1, (max(n, 1)).bit_length() + 1)
    for _ in range(steps):
        target = state.select(F.col("snapshot_id").alias("_t_id"), F.col("root").alias("_t_root"),
                              F.col("depth").alias("_t_depth"), F.col("jump").alias("_t_jump"))
        joined = state.join(target, F.col("jump") == F.col("_t_id"), "left")
        open_walk = F.col("jump").isNotNull()
        state = joined.select(
            "snapshot_id",
            F.when(open_walk & F.col("_t_root").isNotNull(), F.col("_t_root"))
            .otherwise(F.col("root")).alias("root"),
            F.when(open_walk, F.col("depth") + F.col("_t_depth")).otherwise(F.col("depth"))
            .alias("depth"),
            F.when(open_walk & F.col("_t_root").isNull(), F.col("_t_jump")).alias("jump"))
        state = checkpointed(state)
    done = state.where(F.col("jump").isNull() & F.col("root").isNotNull())
    heads = (done.join(nodes.select("snapshot_id", "exported_at"), "snapshot_id")
             .groupBy("root")
             .agg(F.max_by("snapshot_id", F.struct("depth", "exported_at", "snapshot_id"))
                  .alias("head_snapshot_id")))
    resolved = done.join(heads, "root").select(
        "snapshot_id", F.col("root").alias("root_snapshot_id"),
        F.col("depth").cast("int").alias("depth"), "head_snapshot_id")
    return (nodes.select("snapshot_id").join(resolved, "snapshot_id", "left")
            .select("snapshot_id", "root_snapshot_id", "depth", "head_snapshot_id"))

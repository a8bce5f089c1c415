"""Contract checks and audits over a folder of stored tables.

Jobs that depend on physical row order read the tables with their file
position; the others read only the columns they need.  ``*_SQL`` constants
state order-free results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import audits, contracts
from barwright.plans.sql import RESOLVED_BARS_CTE, VALID_BAR_CONDITION, VALID_BARS_CTE, blank
from barwright.sources.files import read_table, read_table_with_position


# -------------------------------------------------------------- contracts

def validate_market_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the bar contract on the stored table, file order kept."""
    return contracts.bar_contract_verdict(read_table_with_position(spark, base_dir, "market_bars"))


def bar_contract_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per bar rule and column, zeros included."""
    return contracts.bar_contract_report(read_table_with_position(spark, base_dir, "market_bars"))


def validate_feature_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the snapshot contract on the stored feature table."""
    return contracts.snapshot_contract_verdict(
        read_table_with_position(spark, base_dir, "feature_snapshots"))


def snapshot_contract_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per snapshot rule and column, zeros included."""
    return contracts.snapshot_contract_report(
        read_table_with_position(spark, base_dir, "feature_snapshots"))


def snapshot_partition_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot contract per stored (version, snapshot) build."""
    return contracts.snapshot_group_verdicts(
        read_table_with_position(spark, base_dir, "feature_snapshots"))


def bar_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bar rows that break a row rule, with the first rule broken."""
    return audits.quarantine_rows(read_table(spark, base_dir, "market_bars"))


BAR_QUARANTINE_SQL = f"""
WITH checked AS (
    SELECT *,
        CASE
            WHEN event_ts IS NULL THEN 'B2'
            WHEN symbol IS NULL THEN 'B2'
            WHEN open IS NULL OR isnan(open) THEN 'B2'
            WHEN high IS NULL OR isnan(high) THEN 'B2'
            WHEN low IS NULL OR isnan(low) THEN 'B2'
            WHEN close IS NULL OR isnan(close) THEN 'B2'
            WHEN volume IS NULL THEN 'B2'
            WHEN source IS NULL THEN 'B2'
            WHEN snapshot_id IS NULL THEN 'B2'
            WHEN ingested_at IS NULL THEN 'B2'
            WHEN {blank('symbol')} THEN 'B6'
            WHEN {blank('source')} THEN 'B6'
            WHEN {blank('snapshot_id')} THEN 'B6'
            WHEN isinf(open) THEN 'B8' WHEN open <= 0 THEN 'B9'
            WHEN isinf(high) THEN 'B8' WHEN high <= 0 THEN 'B9'
            WHEN isinf(low) THEN 'B8' WHEN low <= 0 THEN 'B9'
            WHEN isinf(close) THEN 'B8' WHEN close <= 0 THEN 'B9'
            WHEN volume < 0 THEN 'B12'
            WHEN high < greatest(open, low, close) OR low > least(open, high, close) THEN 'B14'
        END AS failed_rule,
        CASE
            WHEN event_ts IS NULL THEN 'event_ts'
            WHEN symbol IS NULL THEN 'symbol'
            WHEN open IS NULL OR isnan(open) THEN 'open'
            WHEN high IS NULL OR isnan(high) THEN 'high'
            WHEN low IS NULL OR isnan(low) THEN 'low'
            WHEN close IS NULL OR isnan(close) THEN 'close'
            WHEN volume IS NULL THEN 'volume'
            WHEN source IS NULL THEN 'source'
            WHEN snapshot_id IS NULL THEN 'snapshot_id'
            WHEN ingested_at IS NULL THEN 'ingested_at'
            WHEN {blank('symbol')} THEN 'symbol'
            WHEN {blank('source')} THEN 'source'
            WHEN {blank('snapshot_id')} THEN 'snapshot_id'
            WHEN isinf(open) OR open <= 0 THEN 'open'
            WHEN isinf(high) OR high <= 0 THEN 'high'
            WHEN isinf(low) OR low <= 0 THEN 'low'
            WHEN isinf(close) OR close <= 0 THEN 'close'
        END AS column_name
    FROM market_bars
)
SELECT event_ts, symbol, open, high, low, close, volume, source, snapshot_id, ingested_at,
    failed_rule, column_name
FROM checked WHERE failed_rule IS NOT NULL"""


# ---------------------------------------------------------------- order

def bar_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol of the stored bars: time order and block placement."""
    return audits.order_audit(read_table_with_position(spark, base_dir, "market_bars"))


def snapshot_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol of the stored feature table: time order (ties allowed) and
    block placement."""
    return audits.order_audit(read_table_with_position(spark, base_dir, "feature_snapshots"))


# ------------------------------------------------------- duplicate keys

def duplicate_bar_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar keys stored more than once, exact repeats told from restatements."""
    return audits.duplicate_bar_keys(read_table(spark, base_dir, "market_bars"))


DUPLICATE_BAR_KEYS_SQL = """
SELECT event_ts, symbol, count(*) AS n_rows,
    count(DISTINCT (event_ts, symbol, open, high, low, close, volume, source, snapshot_id,
                    ingested_at)) AS n_distinct,
    list_sort(list_distinct(list(snapshot_id) FILTER (WHERE snapshot_id IS NOT NULL)))
        AS snapshot_ids,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM market_bars
WHERE event_ts IS NOT NULL AND symbol IS NOT NULL
GROUP BY event_ts, symbol
HAVING count(*) > 1"""


def duplicate_snapshot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-snapshot keys stored more than once."""
    return audits.duplicate_snapshot_keys(read_table(spark, base_dir, "feature_snapshots"))


DUPLICATE_SNAPSHOT_KEYS_SQL = """
SELECT event_ts, symbol, snapshot_id, feature_set_version, count(*) AS n_rows,
    min(generated_at) AS first_generated_at, max(generated_at) AS last_generated_at
FROM feature_snapshots
WHERE event_ts IS NOT NULL AND symbol IS NOT NULL AND snapshot_id IS NOT NULL
  AND feature_set_version IS NOT NULL
GROUP BY event_ts, symbol, snapshot_id, feature_set_version
HAVING count(*) > 1"""


# ------------------------------------------------------------- coverage

def symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: resolved valid history and feature readiness."""
    return audits.symbol_coverage(read_table(spark, base_dir, "market_bars"))


SYMBOL_COVERAGE_SQL = "WITH " + RESOLVED_BARS_CTE + """
SELECT symbol, count(*) AS n_bars, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    count(DISTINCT snapshot_id) AS n_snapshots, count(*) FILTER (WHERE volume = 0) AS zero_volume_bars,
    count(*) >= 10 AS feature_ready
FROM resolved_bars GROUP BY symbol"""


def snapshot_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest snapshots reconciled with the bars delivered under each id."""
    return audits.snapshot_completeness(read_table(spark, base_dir, "market_bars"),
                                        read_table(spark, base_dir, "snapshot_manifest"))


SNAPSHOT_COMPLETENESS_SQL = f"""
WITH delivered AS (
    SELECT snapshot_id, count(*) AS bar_rows,
        count(*) FILTER (WHERE coalesce({VALID_BAR_CONDITION}, false)) AS valid_rows,
        count(DISTINCT symbol) AS symbols, min(event_ts) AS min_event_ts,
        max(event_ts) AS max_event_ts
    FROM market_bars WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id
)
SELECT coalesce(m.snapshot_id, d.snapshot_id) AS snapshot_id,
    m.snapshot_id IS NOT NULL AS in_manifest, m.status,
    coalesce(d.bar_rows, 0) AS bar_rows, coalesce(d.valid_rows, 0) AS valid_rows,
    coalesce(d.symbols, 0) AS symbols, d.min_event_ts, d.max_event_ts
FROM snapshot_manifest m FULL OUTER JOIN delivered d ON m.snapshot_id = d.snapshot_id"""


# ------------------------------------------------------------ halts, late rows

def zero_volume_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive zero-volume bars per symbol and whether trading
    resumed after each."""
    return audits.zero_volume_runs(read_table(spark, base_dir, "market_bars"))


ZERO_VOLUME_RUNS_SQL = "WITH " + RESOLVED_BARS_CTE + """,
numbered AS (
    SELECT symbol, event_ts, volume,
        row_number() OVER (PARTITION BY symbol ORDER BY event_ts) AS i,
        lead(volume) OVER (PARTITION BY symbol ORDER BY event_ts) AS next_volume
    FROM resolved_bars
),
islands AS (
    SELECT *, i - row_number() OVER (PARTITION BY symbol ORDER BY event_ts) AS island
    FROM numbered WHERE volume = 0
)
SELECT symbol, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    count(*) AS n_bars, coalesce(arg_max(next_volume, event_ts) > 0, false) AS resumed
FROM islands GROUP BY symbol, island"""


def late_bar_audit(spark: SparkSession, base_dir: str, max_delay_hours: float = 48) -> DataFrame:
    """Per symbol and month: valid rows that arrived late or impossibly early."""
    return audits.late_bar_audit(read_table(spark, base_dir, "market_bars"), max_delay_hours)


LATE_BAR_AUDIT_SQL = "WITH " + VALID_BARS_CTE + """,
rows AS (
    SELECT DISTINCT * FROM valid_bars
),
delays AS (
    SELECT symbol, date_trunc('month', event_ts) AS month,
        epoch_us(ingested_at) - epoch_us(event_ts) AS delay
    FROM rows
)
SELECT symbol, month, count(*) AS n_rows,
    count(*) FILTER (WHERE delay > 48::BIGINT * 3600 * 1000000) AS n_late,
    count(*) FILTER (WHERE delay < 0) AS n_early,
    floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds
FROM delays GROUP BY symbol, month"""


# ---------------------------------------------------------- restatements

def restatement_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each newer delivery of a bar changed against the previous one."""
    return audits.restatement_diff(read_table(spark, base_dir, "market_bars"))


RESTATEMENT_DIFF_SQL = "WITH " + VALID_BARS_CTE + """,
rows AS (SELECT DISTINCT * FROM valid_bars),
paired AS (
    SELECT *,
        lag(snapshot_id) OVER w AS p_snapshot_id, lag(ingested_at) OVER w AS p_ingested_at,
        lag(open) OVER w AS p_open, lag(high) OVER w AS p_high, lag(low) OVER w AS p_low,
        lag(close) OVER w AS p_close, lag(volume) OVER w AS p_volume,
        lag(source) OVER w AS p_source
    FROM rows
    WINDOW w AS (PARTITION BY event_ts, symbol
                 ORDER BY ingested_at, snapshot_id, close, open, high, low, volume, source)
)
SELECT event_ts, symbol, p_snapshot_id AS prev_snapshot_id, snapshot_id,
    list_filter([
        CASE WHEN close IS DISTINCT FROM p_close THEN 'close' END,
        CASE WHEN high IS DISTINCT FROM p_high THEN 'high' END,
        CASE WHEN low IS DISTINCT FROM p_low THEN 'low' END,
        CASE WHEN open IS DISTINCT FROM p_open THEN 'open' END,
        CASE WHEN source IS DISTINCT FROM p_source THEN 'source' END,
        CASE WHEN volume IS DISTINCT FROM p_volume THEN 'volume' END], lambda x: x IS NOT NULL)
        AS changed,
    close / p_close - 1 AS close_change,
    floor((epoch_us(ingested_at) - epoch_us(p_ingested_at)) / 1000000)::BIGINT AS delay_seconds
FROM paired WHERE p_snapshot_id IS NOT NULL"""


def restatement_chain_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root and newest restatement of every manifest snapshot."""
    return audits.restatement_chains(read_table(spark, base_dir, "snapshot_manifest"))


RESTATEMENT_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE walk(start_id, cur, next_id, depth, cyclic) AS (
    SELECT m.snapshot_id, m.snapshot_id, m.supersedes, 0, false FROM snapshot_manifest m
    UNION ALL
    SELECT w.start_id, w.next_id, m.supersedes, w.depth + 1,
        w.depth + 1 > (SELECT count(*) FROM snapshot_manifest)
    FROM walk w LEFT JOIN snapshot_manifest m ON m.snapshot_id = w.next_id
    WHERE w.next_id IS NOT NULL AND NOT w.cyclic
      AND w.cur IN (SELECT snapshot_id FROM snapshot_manifest)
),
ends AS (
    SELECT start_id, arg_max(cur, depth) AS root, max(depth) AS depth,
        bool_or(cyclic) AS cyclic
    FROM walk GROUP BY start_id
),
roots AS (
    SELECT e.start_id AS snapshot_id, CASE WHEN NOT e.cyclic THEN e.root END AS root_snapshot_id,
        CASE WHEN NOT e.cyclic THEN e.depth END AS depth, m.exported_at
    FROM ends e JOIN snapshot_manifest m ON m.snapshot_id = e.start_id
),
heads AS (
    SELECT root_snapshot_id,
        arg_max(snapshot_id, (depth, exported_at, snapshot_id)) AS head_snapshot_id
    FROM roots WHERE root_snapshot_id IS NOT NULL GROUP BY root_snapshot_id
)
SELECT r.snapshot_id, r.root_snapshot_id, r.depth::INTEGER AS depth, h.head_snapshot_id
FROM roots r LEFT JOIN heads h USING (root_snapshot_id)"""


# ------------------------------------------------------------- folds

def fold_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each walk-forward fold definition checked before any split uses it."""
    from barwright.operators.walk_forward import validate_folds
    return validate_folds(read_table(spark, base_dir, "walk_forward_folds"))


FOLD_VALIDATION_SQL = """
SELECT fold_id,
    train_start <= train_end AND train_end < test_start AND test_start <= test_end
        AND embargo_bars >= 0 AS valid,
    CASE WHEN train_start > train_end THEN 'train_bounds'
         WHEN test_start <= train_end THEN 'overlap'
         WHEN test_start > test_end THEN 'test_bounds'
         WHEN embargo_bars < 0 THEN 'embargo' END AS reason
FROM walk_forward_folds"""

"""Market-bar and feature-snapshot data contracts.

Each contract has two faces over one list of rules:

* a report, one row per (rule, column) with the number of rows that break
  it (schema rules give 1 or 0), so every failure is visible at once;
* a verdict, one row with ``passed`` and the first failing rule in
  evaluation order with its message, and ``validate_*`` functions that raise
  ``ValueError`` with that message.

Schema rules are decided from the DataFrame schema on the driver without a
job.  Row rules are one partial aggregate; key uniqueness is an aggregate on
the key; file-order rules compare each row with the previous one through the
skew-safe series operator, so no rule gathers a table or a symbol in one
task.  Rules whose columns are missing or mistyped count 0, which leaves the
schema rule to report them first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from barwright.functions.rules import INFINITY, is_finite
from barwright.functions.text import is_blank
from barwright.operators.series import series_columns
from barwright.schemas import (
    BAR_COLUMNS,
    BAR_TEXT_COLUMNS,
    BAR_TIME_COLUMNS,
    PRICE_COLUMNS,
    SNAPSHOT_KEY,
    SNAPSHOT_META_COLUMNS,
    SNAPSHOT_TEXT_COLUMNS,
    SNAPSHOT_TIME_COLUMNS,
)
from barwright.sources.files import POSITION

# Messages of the market-bar contract, by rule.
BAR_MESSAGES = {
    "B1": "Missing required columns: {missing}",
    "B2": "Required columns contain null values.",
    "B3": "{c} must be datetime",
    "B4": "Duplicate primary key found: event_ts + symbol.",
    "B5": "{c} must be string",
    "B6": "{c} must be not null",
    "B7": "{c} must be number",
    "B8": "{c} must contain finite values",
    "B9": "Price column must be positive: {c}",
    "B10": "rows must be ordered by symbol and event_ts",
    "B11": "volume must be integer",
    "B12": "Volume must be non-negative.",
    "B13": "rows must be ordered by symbol and event_ts",
    "B14": "invalid OHLC relationship",
}

# Messages of the feature-snapshot contract, by rule.
SNAPSHOT_MESSAGES = {
    "C1": "missing required columns: {missing}",
    "C2": "null required values: {nulls}",
    "C3": "duplicate primary keys",
    "C4": "{c} must be datetime",
    "C5": "{c} must contain string values",
    "C6": "{c} cannot contain blank values",
    "C7": "rows must be ordered by symbol and event_ts",
    "C8": "at least one feature column is required",
    "C9": "{c} must be numeric",
    "C10": "{c} must contain finite values",
}

GROUP = "_c_group"


# ----------------------------------------------------------------- types

def is_timestamp_type(t: DataType | None) -> bool:
    return isinstance(t, (TimestampType, TimestampNTZType, DateType))


def is_string_type(t: DataType | None) -> bool:
    return isinstance(t, (StringType, CharType, VarcharType))


def is_number_type(t: DataType | None) -> bool:
    return isinstance(t, NumericType)


def is_floating_type(t: DataType | None) -> bool:
    return isinstance(t, (DoubleType, FloatType))


def column_types(df: DataFrame) -> dict[str, DataType]:
    """Column name to type, compared case-sensitively."""
    return {f.name: f.dataType for f in df.schema.fields}


def python_list_text(names: list[str]) -> str:
    return "[" + ", ".join(repr(n) for n in names) + "]"


@dataclass(frozen=True)
class Rule:
    """One (rule, column) entry: ``count`` is a column of the wide count
    table or a constant from the schema; ``message`` is its text."""

    rule: str
    column: str | None
    count: Column
    message: str


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rows_sorting_before_previous(rows: DataFrame, key_cols: list[str], order_cols: list[str],
                         compare_cols: list[str]) -> DataFrame:
    """Per group, count rows whose ``compare_cols`` sort before the previous
    row's (by ``POSITION``) within ``key_cols``."""
    key = "_c_k"
    keyed = rows.withColumn(key, F.struct(*[F.col(c) for c in key_cols]))
    prev = {c: "_c_prev_" + c for c in compare_cols}

    def build(w):
        return [{prev[c]: F.lag(F.col(c), 1).over(w) for c in compare_cols}]

    with_prev = series_columns(keyed, key, order_cols, F.col(POSITION), build, back=1)
    # Lexicographic "current < previous" over compare_cols.
    before = None
    for i in reversed(range(len(compare_cols))):
        c = F.col(compare_cols[i])
        p = F.col(prev[compare_cols[i]])
        term = c < p
        if before is not None:
            term = term | ((c == p) & before)
        before = term
    has_prev = F.col(prev[compare_cols[0]]).isNotNull()
    return with_prev.groupBy(*[F.col(key)[c].alias(c) for c in key_cols]).agg(
        _count_if(has_prev & before).alias("_c_before"))


# --------------------------------------------------------- bar contract

def _bar_counts(bars: DataFrame, types: dict[str, DataType], group: str | None = None) -> DataFrame:
    """Per-rule counts: one row over the whole table (group key 0), or one for
    each value of ``group``, each checked as a table of its own."""
    g = bars if group else bars.withColumn(GROUP, F.lit(0))
    key = group or GROUP
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for c in BAR_COLUMNS:
        if c in types:
            miss = F.col(c).isNull()
            if is_floating_type(types[c]):
                miss = miss | F.isnan(F.col(c))
            aggs.append(_count_if(miss).alias(f"B2__{c}"))
    for c in BAR_TEXT_COLUMNS:
        if is_string_type(types.get(c)):
            aggs.append(_count_if(is_blank(c)).alias(f"B6__{c}"))
    for c in PRICE_COLUMNS:
        if is_number_type(types.get(c)):
            x = F.col(c).cast("double")
            aggs.append(_count_if(F.abs(x) == F.lit(INFINITY)).alias(f"B8__{c}"))
            aggs.append(_count_if(x <= F.lit(0.0)).alias(f"B9__{c}"))
    if is_number_type(types.get("volume")):
        aggs.append(_count_if(F.col("volume") < F.lit(0)).alias("B12__"))
    if all(is_number_type(types.get(c)) for c in PRICE_COLUMNS):
        o, h, lo, c = (F.col(n).cast("double") for n in PRICE_COLUMNS)
        present = None
        for x in (o, h, lo, c):
            part = x.isNotNull() & ~F.isnan(x)
            present = part if present is None else present & part
        bad = (h < F.greatest(o, lo, c)) | (lo > F.least(o, h, c))
        aggs.append(_count_if(present & bad).alias("B14__"))
    # A global aggregate gives one row even for an empty table.
    counts = bars.groupBy(group).agg(*aggs) if group else bars.agg(*aggs).withColumn(GROUP, F.lit(0))

    if "event_ts" in types and "symbol" in types:
        keyed = g.where(F.col("event_ts").isNotNull() & F.col("symbol").isNotNull())
        dup = (keyed.groupBy(key, "event_ts", "symbol").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(key).agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0))
                                 .alias("B4__")))
        counts = counts.join(dup, key, "left")
        if POSITION in types:
            in_symbol = (rows_sorting_before_previous(keyed, [key, "symbol"], [POSITION],
                                              ["event_ts"])
                         .groupBy(key).agg(F.sum("_c_before").alias("B10__")))
            whole = (rows_sorting_before_previous(keyed, [key], [POSITION],
                                          ["symbol", "event_ts"])
                     .withColumnRenamed("_c_before", "B13__"))
            counts = counts.join(in_symbol, key, "left").join(whole, key, "left")
    return counts


def _bar_rules(types: dict[str, DataType], counts_cols: set[str]) -> list[Rule]:
    """Bar rules in evaluation order."""

    def value(name: str) -> Column:
        if name in counts_cols:
            return F.coalesce(F.col(name), F.lit(0)).cast("long")
        return F.lit(0).cast("long")

    def flag(broken: bool) -> Column:
        return F.lit(1 if broken else 0).cast("long")

    missing = [c for c in BAR_COLUMNS if c not in types]
    rules: list[Rule] = []
    b1 = BAR_MESSAGES["B1"].format(missing=python_list_text(missing))
    rules += [Rule("B1", c, flag(c in missing), b1) for c in BAR_COLUMNS]
    rules += [Rule("B2", c, value(f"B2__{c}"), BAR_MESSAGES["B2"]) for c in BAR_COLUMNS]
    rules += [Rule("B3", c, flag(c in types and not is_timestamp_type(types[c])),
                   BAR_MESSAGES["B3"].format(c=c)) for c in BAR_TIME_COLUMNS]
    rules.append(Rule("B4", None, value("B4__"), BAR_MESSAGES["B4"]))
    for c in BAR_TEXT_COLUMNS:
        rules.append(Rule("B5", c, flag(c in types and not is_string_type(types[c])),
                          BAR_MESSAGES["B5"].format(c=c)))
        rules.append(Rule("B6", c, value(f"B6__{c}"), BAR_MESSAGES["B6"].format(c=c)))
    for c in PRICE_COLUMNS:
        rules.append(Rule("B7", c, flag(c in types and not is_number_type(types[c])),
                          BAR_MESSAGES["B7"].format(c=c)))
        rules.append(Rule("B8", c, value(f"B8__{c}"), BAR_MESSAGES["B8"].format(c=c)))
        rules.append(Rule("B9", c, value(f"B9__{c}"), BAR_MESSAGES["B9"].format(c=c)))
    rules.append(Rule("B10", None, value("B10__"), BAR_MESSAGES["B10"]))
    rules.append(Rule("B11", "volume",
                      flag("volume" in types and not isinstance(types["volume"], IntegralType)),
                      BAR_MESSAGES["B11"]))
    rules.append(Rule("B12", "volume", value("B12__"), BAR_MESSAGES["B12"]))
    rules.append(Rule("B13", None, value("B13__"), BAR_MESSAGES["B13"]))
    rules.append(Rule("B14", None, value("B14__"), BAR_MESSAGES["B14"]))
    return rules


def _report(counts: DataFrame, rules: list[Rule], group_cols: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(r.rule).alias("rule"),
                                 F.lit(r.column).cast("string").alias("column_name"),
                                 r.count.alias("violations")) for r in rules])
    return (counts.select(*group_cols, F.explode(entries).alias("_e"))
            .select(*group_cols, "_e.rule", "_e.column_name", "_e.violations"))


def _verdict(counts: DataFrame, rules: list[Rule], group_cols: list[str | Column]) -> DataFrame:
    """First failing rule per group, as (passed, rule, message)."""
    rule: Column = F.lit(None).cast("string")
    message: Column = F.lit(None).cast("string")
    for r in reversed(rules):
        broken = r.count > F.lit(0)
        rule = F.when(broken, F.lit(r.rule)).otherwise(rule)
        message = F.when(broken, F.lit(r.message)).otherwise(message)
    return counts.select(*group_cols, rule.isNull().alias("passed"), rule.alias("rule"),
                         message.alias("message"))


def bar_contract_report(bars: DataFrame) -> DataFrame:
    """Violations per bar rule and column; order rules need ``position``."""
    types = column_types(bars)
    counts = _bar_counts(bars, types)
    rules = _bar_rules(types, set(counts.columns))
    return _report(counts, rules, [])


def bar_contract_verdict(bars: DataFrame) -> DataFrame:
    """One row: passed, and the first failing bar rule with its message."""
    types = column_types(bars)
    counts = _bar_counts(bars, types)
    rules = _bar_rules(types, set(counts.columns))
    return _verdict(counts, rules, [])


def delivery_verdicts(bars: DataFrame) -> DataFrame:
    """The bar contract for each delivery: ``snapshot_id, n_rows, passed, rule,
    message``.  A delivery is all rows with one ``snapshot_id``, compared exactly;
    rows without one belong to none.  Order rules need ``position``."""
    types = column_types(bars)
    counts = _bar_counts(bars.where(F.col("snapshot_id").isNotNull()), types, "snapshot_id")
    rules = _bar_rules(types, set(counts.columns))
    return _verdict(counts, rules, ["snapshot_id", F.col("_rows").alias("n_rows")])


def check_bar_schema(bars: DataFrame) -> None:
    """Raise ``ValueError`` when column names (case-sensitive) or types break
    the bar contract.  Reads the schema only; no job runs."""
    types = column_types(bars)
    missing = [c for c in BAR_COLUMNS if c not in types]
    if missing:
        raise ValueError(BAR_MESSAGES["B1"].format(missing=python_list_text(missing)))
    for rule, columns, allowed in (("B3", BAR_TIME_COLUMNS, is_timestamp_type),
                                   ("B5", BAR_TEXT_COLUMNS, is_string_type),
                                   ("B7", PRICE_COLUMNS, is_number_type)):
        for c in columns:
            if not allowed(types[c]):
                raise ValueError(BAR_MESSAGES[rule].format(c=c))
    if not isinstance(types["volume"], IntegralType):
        raise ValueError(BAR_MESSAGES["B11"])


def validate_market_bars(bars: DataFrame) -> None:
    """Raise ``ValueError`` with the first failing bar rule's message."""
    row = bar_contract_verdict(bars).first()
    if row is not None and not row["passed"]:
        raise ValueError(row["message"])


# ---------------------------------------------------- snapshot contract

def snapshot_feature_columns(df: DataFrame) -> list[str]:
    """Every column that is not snapshot metadata (nor the file position)."""
    return [c for c in df.columns if c not in SNAPSHOT_META_COLUMNS and c != POSITION]


def _snapshot_counts(df: DataFrame, types: dict[str, DataType], group_cols: list[str],
                     features: list[str]) -> DataFrame:
    g = df.withColumn(GROUP, F.lit(0)) if not group_cols else df
    keys = group_cols or [GROUP]
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for c in SNAPSHOT_META_COLUMNS:
        if c in types:
            aggs.append(_count_if(F.col(c).isNull()).alias(f"C2__{c}"))
    for c in SNAPSHOT_TEXT_COLUMNS:
        if is_string_type(types.get(c)):
            aggs.append(_count_if(is_blank(c)).alias(f"C6__{c}"))
    for c in features:
        t = types[c]
        if is_number_type(t) or isinstance(t, BooleanType):
            aggs.append(_count_if(~is_finite(F.col(c).cast("double"))).alias(f"C10__{c}"))
        aggs.append(F.count(F.col(c)).alias(f"_nn__{c}"))
    if group_cols:
        counts = g.groupBy(*keys).agg(*aggs)
    else:
        # A global aggregate gives one row even for an empty table.
        counts = df.agg(*aggs).withColumn(GROUP, F.lit(0))

    if all(c in types for c in SNAPSHOT_KEY):
        no_null = None
        for c in SNAPSHOT_KEY:
            part = F.col(c).isNotNull()
            no_null = part if no_null is None else no_null & part
        dup = (g.where(no_null).groupBy(*keys, *SNAPSHOT_KEY)
               .agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(*keys).agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0))
                                   .alias("C3__")))
        counts = counts.join(dup, keys, "left")
    if "symbol" in types and "event_ts" in types and POSITION in types:
        keyed = g.where(F.col("symbol").isNotNull() & F.col("event_ts").isNotNull())
        order = (rows_sorting_before_previous(keyed, keys, [POSITION], ["symbol", "event_ts"])
                 .withColumnRenamed("_c_before", "C7__"))
        counts = counts.join(order, keys, "left")
    return counts


def _snapshot_rules(types: dict[str, DataType], counts_cols: set[str],
                    features: list[str], present_features: bool
                    ) -> tuple[list[Rule], Column]:
    """Snapshot rules in evaluation order.  With ``present_features`` a
    feature counts only in groups where it has a non-null value."""

    def value(name: str) -> Column:
        if name in counts_cols:
            return F.coalesce(F.col(name), F.lit(0)).cast("long")
        return F.lit(0).cast("long")

    def flag(broken: bool) -> Column:
        return F.lit(1 if broken else 0).cast("long")

    def used(c: str) -> Column:
        return (F.col(f"_nn__{c}") > 0) if present_features else F.lit(True)

    missing = [c for c in SNAPSHOT_META_COLUMNS if c not in types]
    rules: list[Rule] = []
    c1 = SNAPSHOT_MESSAGES["C1"].format(missing=python_list_text(missing))
    rules += [Rule("C1", c, flag(c in missing), c1) for c in SNAPSHOT_META_COLUMNS]
    # C2 names every metadata column holding a null, in column order.
    null_cols = F.array_compact(F.array(*[
        F.when(value(f"C2__{c}") > 0, F.lit(c)) for c in SNAPSHOT_META_COLUMNS]))
    c2_message = F.concat(F.lit("null required values: ["),
                          F.array_join(F.transform(null_cols, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", "),
                          F.lit("]"))
    for c in SNAPSHOT_META_COLUMNS:
        rules.append(Rule("C2", c, value(f"C2__{c}"), "__C2__"))
    rules.append(Rule("C3", None, value("C3__"), SNAPSHOT_MESSAGES["C3"]))
    for c in SNAPSHOT_TIME_COLUMNS:
        rules.append(Rule("C4", c, flag(c in types and not is_timestamp_type(types[c])),
                          SNAPSHOT_MESSAGES["C4"].format(c=c)))
    for c in SNAPSHOT_TEXT_COLUMNS:
        rules.append(Rule("C5", c, flag(c in types and not is_string_type(types[c])),
                          SNAPSHOT_MESSAGES["C5"].format(c=c)))
        rules.append(Rule("C6", c, value(f"C6__{c}"), SNAPSHOT_MESSAGES["C6"].format(c=c)))
    rules.append(Rule("C7", None, value("C7__"), SNAPSHOT_MESSAGES["C7"]))
    if present_features:
        any_feature = F.lit(False)
        for c in features:
            any_feature = any_feature | used(c)
        c8 = F.when(any_feature, F.lit(0)).otherwise(F.lit(1)).cast("long")
    else:
        c8 = flag(not features)
    rules.append(Rule("C8", None, c8, SNAPSHOT_MESSAGES["C8"]))
    for c in features:
        t = types[c]
        numeric = is_number_type(t) or isinstance(t, BooleanType)
        c9 = F.when(used(c), F.lit(0 if numeric else 1)).otherwise(F.lit(0)).cast("long")
        rules.append(Rule("C9", c, c9, SNAPSHOT_MESSAGES["C9"].format(c=c)))
        c10 = F.when(used(c), value(f"C10__{c}")).otherwise(F.lit(0)).cast("long")
        rules.append(Rule("C10", c, c10, SNAPSHOT_MESSAGES["C10"].format(c=c)))
    return rules, c2_message


def _snapshot_verdict(counts: DataFrame, rules: list[Rule], c2_message: Column,
                      group_cols: list[str], extra: list[str]) -> DataFrame:
    rule: Column = F.lit(None).cast("string")
    message: Column = F.lit(None).cast("string")
    for r in reversed(rules):
        broken = r.count > F.lit(0)
        text = c2_message if r.message == "__C2__" else F.lit(r.message)
        rule = F.when(broken, F.lit(r.rule)).otherwise(rule)
        message = F.when(broken, text).otherwise(message)
    return counts.select(*group_cols, *extra, rule.isNull().alias("passed"),
                         rule.alias("rule"), message.alias("message"))


def snapshot_contract_report(snapshots: DataFrame) -> DataFrame:
    """Violations per snapshot rule and column; C7 needs ``position``."""
    types = column_types(snapshots)
    features = snapshot_feature_columns(snapshots)
    counts = _snapshot_counts(snapshots, types, [], features)
    rules, _ = _snapshot_rules(types, set(counts.columns), features, False)
    return _report(counts, rules, [])


def snapshot_contract_verdict(snapshots: DataFrame) -> DataFrame:
    types = column_types(snapshots)
    features = snapshot_feature_columns(snapshots)
    counts = _snapshot_counts(snapshots, types, [], features)
    rules, c2 = _snapshot_rules(types, set(counts.columns), features, False)
    return _snapshot_verdict(counts, rules, c2, [], [])


def snapshot_group_verdicts(snapshots: DataFrame,
                            group_cols: tuple[str, ...] = ("feature_set_version", "snapshot_id")
                            ) -> DataFrame:
    """The snapshot contract per group, each group checked as its own table;
    a feature counts in a group only where it has a non-null value."""
    group_cols = list(group_cols)
    types = column_types(snapshots)
    features = snapshot_feature_columns(snapshots)
    grouped = snapshots.where(F.col(group_cols[0]).isNotNull() & F.col(group_cols[1]).isNotNull())
    counts = _snapshot_counts(grouped, types, group_cols, features)
    rules, c2 = _snapshot_rules(types, set(counts.columns), features, True)
    return _snapshot_verdict(counts, rules, c2, group_cols, ["rows"])


def validate_feature_snapshot(snapshots: DataFrame) -> None:
    """Raise ``ValueError`` with the first failing snapshot rule's message."""
    row = snapshot_contract_verdict(snapshots).first()
    if row is not None and not row["passed"]:
        raise ValueError(row["message"])


# --------------------------------------------- builder output guarantees

def check_snapshot_stamp(version: str, generated_at: dt.datetime) -> None:
    """Driver-side checks of the constant stamp columns (C2, C5, C6)."""
    if not isinstance(version, str):
        raise ValueError(SNAPSHOT_MESSAGES["C5"].format(c="feature_set_version"))
    if version.strip() == "":
        raise ValueError(SNAPSHOT_MESSAGES["C6"].format(c="feature_set_version"))
    if generated_at is None:
        raise ValueError(SNAPSHOT_MESSAGES["C2"].format(nulls=python_list_text(["generated_at"])))


def check_snapshot_schema(df: DataFrame) -> None:
    """Schema rules C1, C4, C5, C8, C9, decided without running a job."""
    types = column_types(df)
    missing = [c for c in SNAPSHOT_META_COLUMNS if c not in types]
    if missing:
        raise ValueError(SNAPSHOT_MESSAGES["C1"].format(missing=python_list_text(missing)))
    for c in SNAPSHOT_TIME_COLUMNS:
        if not is_timestamp_type(types[c]):
            raise ValueError(SNAPSHOT_MESSAGES["C4"].format(c=c))
    for c in SNAPSHOT_TEXT_COLUMNS:
        if not is_string_type(types[c]):
            raise ValueError(SNAPSHOT_MESSAGES["C5"].format(c=c))
    features = snapshot_feature_columns(df)
    if not features:
        raise ValueError(SNAPSHOT_MESSAGES["C8"])
    for c in features:
        if not (is_number_type(types[c]) or isinstance(types[c], BooleanType)):
            raise ValueError(SNAPSHOT_MESSAGES["C9"].format(c=c))


def guard_snapshot_rows(df: DataFrame, features: list[str],
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Check a freshly built snapshot against the contract in the same job.

    Schema rules run on the driver.  The row rules a build could break (C2
    null metadata, C6 blank identifiers, C10 non-finite features) become a
    filter that raises when a row breaks them, so the check costs no extra
    scan.  Uniqueness (C3) holds by construction: one row per resolved bar.
    ``carry`` columns are not part of the snapshot and are not checked.
    """
    check_snapshot_schema(df.drop(*carry))
    ok = None
    for c in SNAPSHOT_META_COLUMNS:
        part = F.col(c).isNotNull()
        ok = part if ok is None else ok & part
    for c in SNAPSHOT_TEXT_COLUMNS:
        ok = ok & ~is_blank(c)
    for c in features:
        ok = ok & is_finite(F.col(c))
    guard = F.assert_true(ok, F.lit("feature snapshot row breaks the snapshot contract"))
    return df.where(guard.isNull())

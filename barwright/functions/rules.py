"""Row rules of the market-bar contract as column expressions.

A bar row is valid when no required column is null or NaN, no identifier is
blank, every price is finite and positive, volume is not negative, and high
and low bound the four prices.  ``first_failed_bar_rule`` names the first
rule a row breaks, in contract order, so rejects can be quarantined with a
reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.text import is_blank
from barwright.schemas import BAR_COLUMNS, BAR_TEXT_COLUMNS, PRICE_COLUMNS

INFINITY = float("inf")


def is_missing(name: str, floating: bool) -> Column:
    """Null, or NaN for a floating column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def is_infinite(col: Column) -> Column:
    return F.abs(col) == F.lit(INFINITY)


def is_finite(col: Column) -> Column:
    """Neither null, NaN nor infinite."""
    return F.coalesce(F.abs(col) < F.lit(INFINITY), F.lit(False))


def ohlc_inconsistent(prefix: str = "") -> Column:
    o, h, l, c = (F.col(prefix + n) for n in PRICE_COLUMNS)
    return (h < F.greatest(o, l, c)) | (l > F.least(o, h, c))


def bar_row_checks(columns: list[str] | None = None) -> list[tuple[str, str | None, Column]]:
    """(rule, column, broken) triples in evaluation order.

    ``columns`` is the table's column order, which decides which missing
    value is reported first.  Each expression is true when the rule is broken
    and false otherwise (never null), given that earlier rules passed.
    """
    order = [c for c in (columns or BAR_COLUMNS) if c in BAR_COLUMNS]
    checks: list[tuple[str, str | None, Column]] = []
    for name in order:
        checks.append(("B2", name, is_missing(name, name in PRICE_COLUMNS)))
    for name in BAR_TEXT_COLUMNS:
        checks.append(("B6", name, is_blank(name)))
    for name in PRICE_COLUMNS:
        checks.append(("B8", name, is_infinite(F.col(name))))
        checks.append(("B9", name, F.col(name) <= F.lit(0.0)))
    checks.append(("B12", None, F.col("volume") < F.lit(0)))
    checks.append(("B14", None, ohlc_inconsistent()))
    return checks


def bar_row_valid() -> Column:
    """True for rows that pass every bar row rule."""
    cond = None
    for name in BAR_COLUMNS:
        part = F.col(name).isNotNull()
        cond = part if cond is None else cond & part
    for name in PRICE_COLUMNS:
        cond = cond & ~F.isnan(F.col(name)) & (F.abs(F.col(name)) < F.lit(INFINITY)) \
            & (F.col(name) > F.lit(0.0))
    for name in BAR_TEXT_COLUMNS:
        cond = cond & ~is_blank(name)
    cond = cond & (F.col("volume") >= F.lit(0)) & ~ohlc_inconsistent()
    return cond


def first_failed_bar_rule(columns: list[str] | None = None) -> tuple[Column, Column]:
    """(rule, column_name) of the first broken row rule; nulls for a valid row."""
    rule = None
    column = None
    for rule_id, name, broken in reversed(bar_row_checks(columns)):
        rule = F.when(broken, F.lit(rule_id)).otherwise(rule if rule is not None else F.lit(None).cast("string"))
        column = F.when(broken, F.lit(name).cast("string")).otherwise(
            column if column is not None else F.lit(None).cast("string"))
    return rule, column

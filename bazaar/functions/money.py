"""Fixed-point money columns.

A money value is the export's number turned into ``decimal(16, places)``.
Two modes exist:

* ``round`` (default): half away from zero, as the decimal text of the value
  reads (``10.999`` -> 11.00, ``-1.239`` -> -1.24, ``1.005`` -> 1.01).  Spark's
  double-to-decimal cast goes through the shortest decimal text of the
  double and rounds half up, which is exactly this rule.
* ``truncate``: the value times 10^places in double arithmetic, cut toward
  zero (``19.99`` -> 19.98, ``0.29`` -> 0.28), which is what a database that
  truncates binary floats into decimals produces.

Money sums are taken over the decimals, never over doubles, so a total does
not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.parsing import double_text, parse_double_sql

MONEY_MODES = ("round", "truncate")


def money_text(value: str, places: int = 2, mode: str = "round") -> str:
    """SQL text of a double as ``decimal(16, places)``; NULL stays NULL and so does overflow."""
    if mode == "round":
        return f"try_cast({value} AS DECIMAL(16, {places}))"
    if mode == "truncate":
        scale = 10**places
        units = f"try_cast(({value}) * {float(scale)}D AS BIGINT)"
        return f"try_cast(CAST({units} AS DECIMAL(18, 0)) / {scale} AS DECIMAL(16, {places}))"
    raise ValueError(f"unknown money mode {mode!r}; expected one of {MONEY_MODES}")


def strict_money_text(text: str, places: int = 2, mode: str = "round", what: str = "money value") -> str:
    """SQL text of money from export text that must be a number.

    NULL stays NULL.  Text that is not a number, or a value too large for
    ``decimal(16, places)``, raises an error and so fails the whole job:
    a payment amount is never silently dropped.
    """
    money = money_text(double_text(text), places, mode)
    failure = f"raise_error(concat('{what} is not a valid amount: ', {text}))"
    # The error branch runs only for present text that could not be read.
    return f"coalesce({money}, CASE WHEN {text} IS NOT NULL THEN CAST({failure} AS DECIMAL(16, {places})) END)"


def to_money(value: str, places: int = 2, mode: str = "round") -> Column:
    """``money_text`` of a double column (or SQL expression) as a column."""
    return F.expr(money_text(value, places, mode))


def strict_money(text: str, places: int = 2, mode: str = "round", what: str = "money value") -> Column:
    """``strict_money_text`` of a text column (or SQL expression) as a column."""
    return F.expr(strict_money_text(text, places, mode, what))


# DuckDB twins ---------------------------------------------------------------


def to_money_sql(double_expr: str, places: int = 2, mode: str = "round") -> str:
    if mode == "round":
        # DuckDB casts a double to decimal from its binary value; going
        # through the shortest text first gives the same result as Spark.
        return (
            f"CAST(round(CAST(CAST({double_expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) "
            f"AS DECIMAL(16, {places}))"
        )
    scale = 10**places
    return f"CAST(CAST(trunc(({double_expr}) * {float(scale)}) AS BIGINT) / {scale} AS DECIMAL(16, {places}))"


def strict_money_sql(text_expr: str, places: int = 2, mode: str = "round") -> str:
    number = parse_double_sql(text_expr)
    return (
        f"(CASE WHEN {text_expr} IS NULL THEN NULL "
        f"WHEN {number} IS NULL THEN error('not a valid amount: ' || {text_expr}) "
        f"ELSE {to_money_sql(number, places, mode)} END)"
    )

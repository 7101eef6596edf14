"""Lenient text parsers used by the staging layer.

Raw exports deliver every value as text, and a small share of it is dirty.
These parsers turn text into timestamps, doubles and integers with one fixed
set of rules, and give NULL for anything outside them instead of failing.
Each is stated once, as Spark SQL text, so that SQL views and DataFrames share
it.  All of them are plain expressions (character checks, one regular
expression for the rarer timestamp forms, and Spark's ``try_*`` casts and
strict formatter), so they run inside whole-stage code generation.

Each parser has a DuckDB twin (``*_sql``) that states the same rule as SQL
text; the DuckDB statements used in tests are built from those twins.

Timestamp rules (results are UTC instants in whole seconds):

* surrounding blanks are ignored;
* ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``,
  optional fractional seconds (dropped, not rounded) and an optional ``Z``
  or ``+HH:mm`` / ``-HH:mm`` offset, which is converted to UTC;
* ``dd/MM/yyyy`` with an optional `` HH:mm:ss``;
* ``yyyyMMdd`` and ``yyyyMMddHHmmss``;
* 9 or 10 digits as Unix seconds;
* a bare date is midnight; anything else, impossible dates included, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted timestamp forms other than Unix seconds, as one anchored
# pattern.  Groups 1-7: yyyy-MM-dd[( |T)HH:mm:ss[.fraction][zone]];
# groups 8-13: dd/MM/yyyy[ HH:mm:ss]; groups 14-19: yyyyMMdd[HHmmss].
DATE_TIME_FORMS = (
    r"^(?:(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?"
    r"|(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?"
    r"|(\d{4})(\d{2})(\d{2})(?:(\d{2})(\d{2})(\d{2}))?)$"
)
# Rewrites any of those forms to "yyyy-MM-dd HH:mm:ss zone"; only one
# alternative's groups are non-empty, so they land in the same places.  A
# missing time leaves " ::" and a missing zone leaves a trailing blank,
# which are filled in afterwards.
CANONICAL_TEXT = "$1$10$14-$2$9$15-$3$8$16 $4$11$17:$5$12$18:$6$13$19 $7"
CANONICAL_PATTERN = "yyyy-MM-dd HH:mm:ss XXX"
# Numbers: optional sign, digits with an optional fraction (a leading or a
# trailing point is allowed) and an optional exponent.  The Spark parser
# checks this with a character whitelist and a cast; the pattern states it.
DECIMAL_FORM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Integers: optional sign and digits only.
INTEGER_FORM = r"^[+-]?\d+$"


def strip_blanks(value: str) -> str:
    """SQL text of a value without surrounding blanks (spaces, tabs, CR, LF)."""
    return f"btrim({value}, ' \\t\\r\\n')"


def _only(s: str, characters: str) -> str:
    """SQL text that is true when every character of ``s`` is one of ``characters``."""
    return f"translate({s}, '{characters}', '') = ''"


def timestamp_text(value: str) -> str:
    """SQL text that parses export text into a UTC timestamp, NULL when it is not readable.

    The usual ``yyyy-MM-dd HH:mm:ss`` form is parsed directly; other forms
    are matched by one pattern, rewritten to ``yyyy-MM-dd HH:mm:ss zone``
    and parsed with an explicit offset, so the result does not depend on the
    session time zone.  The strict resolver of ``try_to_timestamp`` rejects
    impossible dates such as February 30 or month 13.  Regular expressions
    run only for values outside the usual form, and the expression stays
    small enough for whole-stage code generation with many columns.
    """
    s = strip_blanks(value)
    rewritten = f"concat(replace(regexp_replace({s}, r'{DATE_TIME_FORMS}', '{CANONICAL_TEXT}'), ' ::', ' 00:00:00'), '|')"
    canonical = f"replace(replace({rewritten}, ' |', ' Z'), '|', '')"
    return (
        f"coalesce(CASE WHEN length({s}) = 19 THEN try_to_timestamp(concat({s}, ' Z'), '{CANONICAL_PATTERN}') END, "
        f"CASE WHEN length({s}) IN (9, 10) AND {_only(s, '0123456789')} THEN timestamp_seconds(CAST({s} AS BIGINT)) "
        f"WHEN {s} RLIKE r'{DATE_TIME_FORMS}' THEN try_to_timestamp({canonical}, '{CANONICAL_PATTERN}') END)"
    )


def double_text(value: str) -> str:
    """SQL text that parses export text into a double, NULL unless it is a plain number.

    ``1,5``, ``12.5d``, ``12kg``, ``NaN`` and empty text give NULL; ``1e3``
    and ``1.234e+02`` are accepted.  Only sign, digit, point and exponent
    characters may occur, and the text must then cast to a double; that is
    the same set as ``DECIMAL_FORM`` without running a regular expression.
    """
    s = strip_blanks(value)
    return f"CASE WHEN {_only(s, '0123456789+-.eE')} AND {s} != '' THEN try_cast({s} AS DOUBLE) END"


def integer_text(value: str) -> str:
    """SQL text that parses export text into a 64-bit integer, NULL unless it is one.

    ``+3`` gives 3; ``4.0``, ``abc``, empty text and values beyond 64 bits
    give NULL.
    """
    s = strip_blanks(value)
    return f"CASE WHEN {_only(s, '0123456789+-')} AND {s} != '' THEN try_cast({s} AS BIGINT) END"


def parse_timestamp(value: str) -> Column:
    """``timestamp_text`` of a column (or of any SQL expression) as a column."""
    return F.expr(timestamp_text(value))


def parse_double(value: str) -> Column:
    """``double_text`` of a column (or of any SQL expression) as a column."""
    return F.expr(double_text(value))


def parse_integer(value: str) -> Column:
    """``integer_text`` of a column (or of any SQL expression) as a column."""
    return F.expr(integer_text(value))


# DuckDB twins --------------------------------------------------------------
#
# These return SQL text for DuckDB that applies the same rules to the SQL
# expression ``expr``.  They are used only to state DuckDB statements, and
# they state each timestamp form with its own pattern, independently of the
# combined pattern above.

ISO_FORM = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
DAY_FIRST_FORM = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}:\d{2}:\d{2}))?$"
COMPACT_FORM = r"^(\d{4})(\d{2})(\d{2})(?:(\d{2})(\d{2})(\d{2}))?$"
UNIX_SECONDS_FORM = r"^\d{9,10}$"


def strip_blanks_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def parse_timestamp_sql(expr: str) -> str:
    s = strip_blanks_sql(expr)
    iso_local = (
        f"try_strptime(regexp_extract({s}, '{ISO_FORM}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({s}, '{ISO_FORM}', 2), ''), '00:00:00'), "
        "'%Y-%m-%d %H:%M:%S')"
    )
    zone = f"regexp_extract({s}, '{ISO_FORM}', 3)"
    offset_minutes = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    dmy = (
        f"try_strptime(regexp_extract({s}, '{DAY_FIRST_FORM}', 3) || '-' || "
        f"regexp_extract({s}, '{DAY_FIRST_FORM}', 2) || '-' || "
        f"regexp_extract({s}, '{DAY_FIRST_FORM}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({s}, '{DAY_FIRST_FORM}', 4), ''), '00:00:00'), "
        "'%Y-%m-%d %H:%M:%S')"
    )
    compact = (
        f"try_strptime(regexp_extract({s}, '{COMPACT_FORM}', 1) || '-' || "
        f"regexp_extract({s}, '{COMPACT_FORM}', 2) || '-' || "
        f"regexp_extract({s}, '{COMPACT_FORM}', 3) || ' ' || "
        f"(CASE WHEN length({s}) = 8 THEN '00:00:00' ELSE "
        f"regexp_extract({s}, '{COMPACT_FORM}', 4) || ':' || "
        f"regexp_extract({s}, '{COMPACT_FORM}', 5) || ':' || "
        f"regexp_extract({s}, '{COMPACT_FORM}', 6) END), '%Y-%m-%d %H:%M:%S')"
    )
    return (
        "(CASE "
        f"WHEN regexp_matches({s}, '{UNIX_SECONDS_FORM}') "
        f"THEN make_timestamp(CAST({s} AS BIGINT) * 1000000) "
        f"WHEN regexp_matches({s}, '{ISO_FORM}') "
        f"THEN {iso_local} - to_minutes({offset_minutes}) "
        f"WHEN regexp_matches({s}, '{DAY_FIRST_FORM}') THEN {dmy} "
        f"WHEN regexp_matches({s}, '{COMPACT_FORM}') THEN {compact} "
        "END)"
    )


def parse_double_sql(expr: str) -> str:
    s = strip_blanks_sql(expr)
    return f"(CASE WHEN regexp_matches({s}, '{DECIMAL_FORM}') THEN TRY_CAST({s} AS DOUBLE) END)"


def parse_integer_sql(expr: str) -> str:
    s = strip_blanks_sql(expr)
    return f"(CASE WHEN regexp_matches({s}, '{INTEGER_FORM}') THEN TRY_CAST({s} AS BIGINT) END)"

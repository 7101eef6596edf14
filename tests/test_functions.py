"""Column functions: lenient parsers, money, calendar helpers and their DuckDB twins."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bazaar.functions import dates, money, numeric, parsing

T0 = dt.datetime(2018, 1, 5, 10, 11, 12)

TIMESTAMP_CASES = [
    ("2018-01-05 10:11:12", T0),
    ("2018-01-05T10:11:12Z", T0),
    ("2018-01-05 10:11:12.987", T0),
    ("2018-01-05T10:11:12.5+00:00", T0),
    ("05/01/2018 10:11:12", T0),
    ("20180105101112", T0),
    ("1515147072", T0),
    ("  2018-01-05 10:11:12\t", T0),
    ("2018-01-05T10:11:12-03:00", dt.datetime(2018, 1, 5, 13, 11, 12)),
    ("2018-01-05T10:11:12+02:30", dt.datetime(2018, 1, 5, 7, 41, 12)),
    ("2018-01-05", dt.datetime(2018, 1, 5)),
    ("05/01/2018", dt.datetime(2018, 1, 5)),
    ("20180105", dt.datetime(2018, 1, 5)),
    ("999999999", dt.datetime(2001, 9, 9, 1, 46, 39)),
    ("", None),
    ("n/a", None),
    ("NA", None),
    ("null", None),
    ("unknown", None),
    ("2018-02-30", None),
    ("2018-02-30 10:00:00", None),
    ("2018-13-01 10:00:00", None),
    ("2018-01-05 24:00:00", None),
    ("10:11:12", None),
    ("2018-01-05 10:11", None),
    ("5/1/2018", None),
    ("12345678901", None),
    ("2018-01-05T10:11:12", T0),
    ("2018-01-05 10:11:12Z", T0),
    ("2018-01-05T10:11:12.123456789123Z", T0),
    ("2018-01-05 10:11:12 +03:00", None),
    ("+018-01-05 10:11:12", None),
    ("20180-01-05 10:11:12", None),
    ("2018-1-05 10:11:12", None),
    ("2018-01-05 10:11:1x", None),
    ("20180105 101112", None),
    ("05/01/2018T10:11:12", None),
    ("2018-01-05Z", None),
    (None, None),
]

DOUBLE_CASES = [
    ("1.5", 1.5),
    ("1e3", 1000.0),
    ("1.234e+02", 123.4),
    (" 97.13 ", 97.13),
    (".5", 0.5),
    ("5.", 5.0),
    ("+1.5", 1.5),
    ("-2", -2.0),
    ("1.e5", 100000.0),
    ("-.5e-1", -0.05),
    ("e5", None),
    ("1e", None),
    (".", None),
    ("+", None),
    ("--1", None),
    ("1-", None),
    ("1e5.5", None),
    ("0x1p3", None),
    ("1,5", None),
    ("1d", None),
    ("12.5d", None),
    ("12kg", None),
    ("NaN", None),
    ("Infinity", None),
    ("", None),
    ("n/a", None),
    (None, None),
]

INTEGER_CASES = [
    ("4", 4),
    ("+4", 4),
    ("-3", -3),
    (" 7 ", 7),
    ("007", 7),
    ("+", None),
    ("1-", None),
    ("+-1", None),
    ("4.0", None),
    ("x", None),
    ("five", None),
    ("", None),
    ("99999999999999999999", None),
    (None, None),
]


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr("v")).collect()]


def _duck_values(values, expr_sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return [r[0] for r in con.sql(f"SELECT {expr_sql('v')} FROM t ORDER BY i").fetchall()]


@pytest.mark.parametrize(
    "cases, spark_fn, duck_fn",
    [
        (TIMESTAMP_CASES, parsing.parse_timestamp, parsing.parse_timestamp_sql),
        (DOUBLE_CASES, parsing.parse_double, parsing.parse_double_sql),
        (INTEGER_CASES, parsing.parse_integer, parsing.parse_integer_sql),
    ],
    ids=["timestamp", "double", "integer"],
)
def test_parsers_follow_the_rules_in_both_engines(spark, cases, spark_fn, duck_fn):
    values = [v for v, _ in cases]
    expected = [e for _, e in cases]
    assert _spark_values(spark, values, spark_fn) == expected
    assert [v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in _duck_values(values, duck_fn)] == expected


def test_timestamp_parse_does_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2018-01-05 10:11:12",), ("1515147072",)], "v string")
        seconds = [r[0] for r in df.select(F.unix_seconds(parsing.parse_timestamp("v"))).collect()]
        day = df.select(dates.utc_date(parsing.parse_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert seconds == [1515147072, 1515147072]
    assert day == dt.date(2018, 1, 5)


MONEY_TEXT = ["19.99", "0.29", "10.999", "-1.239", "1.005", "100", "0.125"]


def test_money_rounds_half_away_from_zero_as_the_text_reads(spark):
    got = _spark_values(spark, MONEY_TEXT, lambda c: money.strict_money(c))
    assert got == [Decimal(x) for x in ["19.99", "0.29", "11.00", "-1.24", "1.01", "100.00", "0.13"]]
    duck = _duck_values(MONEY_TEXT, lambda c: money.strict_money_sql(c))
    assert duck == got


def test_truncated_money_cuts_toward_zero(spark):
    got = _spark_values(spark, MONEY_TEXT, lambda c: money.strict_money(c, mode="truncate"))
    assert got == [Decimal(x) for x in ["19.98", "0.28", "10.99", "-1.23", "1.00", "100.00", "0.12"]]
    duck = _duck_values(MONEY_TEXT, lambda c: money.strict_money_sql(c, mode="truncate"))
    assert duck == got


def test_money_keeps_null(spark):
    assert _spark_values(spark, [None], lambda c: money.strict_money(c)) == [None]


@pytest.mark.parametrize("bad", ["x", "1e15", "1,5"])
def test_money_fails_the_job_on_bad_text(spark, bad):
    with pytest.raises(PySparkException):
        _spark_values(spark, ["1.00", bad], lambda c: money.strict_money(c))


def test_guarded_percentage_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (1, 0), (2, 2)], "a long, b long")
    got = [r[0] for r in df.select(numeric.guarded_percentage(F.col("a"), F.col("b"))).collect()]
    assert got == [3.12, 33.33, None, 100.0]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 31), dt.date(2018, 2, 1))], "a date, b date")
    row = df.select(
        dates.months_between_starts(dates.month_start(F.col("a")), dates.month_start(F.col("b"))).alias("n"),
        dates.month_start(F.col("a")).alias("m"),
        F.unix_seconds(dates.date_to_timestamp(F.col("b"))).alias("s"),
        F.unix_seconds(dates.fill_epoch(F.lit(None).cast("timestamp"))).alias("e"),
    ).first()
    assert (row.n, row.m, row.s, row.e) == (1, dt.date(2018, 1, 1), 1517443200, 0)

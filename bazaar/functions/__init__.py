"""Column expressions: lenient parsers, money, calendar buckets, numeric helpers."""

from bazaar.functions.dates import (
    date_to_timestamp,
    epoch_timestamp,
    fill_epoch,
    month_start,
    months_between_starts,
    utc_date,
    utc_month,
)
from bazaar.functions.money import strict_money, to_money
from bazaar.functions.numeric import fill_zero, guarded_percentage, non_null_key, stable
from bazaar.functions.parsing import parse_double, parse_integer, parse_timestamp, strip_blanks

__all__ = [
    "date_to_timestamp",
    "epoch_timestamp",
    "fill_epoch",
    "fill_zero",
    "guarded_percentage",
    "month_start",
    "months_between_starts",
    "non_null_key",
    "parse_double",
    "parse_integer",
    "parse_timestamp",
    "stable",
    "strict_money",
    "strip_blanks",
    "to_money",
    "utc_date",
    "utc_month",
]

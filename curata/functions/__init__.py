"""Column expressions shared by every plan."""

from curata.functions.parse import (
    exact_decimal,
    integer,
    is_integer_text,
    is_number_text,
    is_time_text,
    exact_number,
    exact_total,
    nearest_double,
    number,
    parse_seconds,
    parse_time,
    stable_avg,
    stable_sum,
)
from curata.functions.text import folded_lower, folded_upper, zip5
from curata.functions.time import utc_date, utc_month

__all__ = [
    "exact_decimal",
    "folded_lower",
    "folded_upper",
    "integer",
    "is_integer_text",
    "is_number_text",
    "is_time_text",
    "exact_number",
    "exact_total",
    "nearest_double",
    "number",
    "parse_seconds",
    "parse_time",
    "stable_avg",
    "stable_sum",
    "utc_date",
    "utc_month",
    "zip5",
]

"""Strict text grammars for Raw values, as JVM-side column expressions.

Raw landings hold numbers and times as text. Spark's own casts are both more
lenient (``try_cast`` accepts ``'1d'``, ``'0x1p3'``, ``'NaN'``, ``'inf'`` as
doubles; a plain timestamp cast accepts bare dates) and stricter (ANSI casts
raise on bad text) than the Silver datasets allow. Each parser here first
matches the text against an explicit grammar and only then casts, so malformed
text becomes NULL and the query never fails on it. Everything stays inside
whole-stage codegen: no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number text, checked after trimming spaces: optional sign, then digits with an
# optional '.' and fraction digits, or '.' and digits; then an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same grammar without an exponent, for values read as exact decimals.
PLAIN_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Integer text, checked after trimming spaces: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Time text: exactly 'yyyy-MM-dd HH:mm:ss', optionally '.' and 1 to 9 fraction digits.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"

# Whole-second time text: exactly 'yyyy-MM-dd HH:mm:ss'.
SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SECONDS_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the value is number text; NULL for NULL input."""
    return F.trim(_col(c)).rlike(NUMBER_TEXT)


def number(c: Column | str) -> Column:
    """Number text as a double; NULL when NULL or malformed."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def is_integer_text(c: Column | str) -> Column:
    t = F.trim(_col(c))
    return t.rlike(INTEGER_TEXT) & t.try_cast("int").isNotNull()


def integer(c: Column | str) -> Column:
    """Integer text within int range as an int; NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def exact_decimal(c: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """Plain decimal text as an exact decimal, rounded half-up to ``scale``.

    No binary floating point is involved, so every written digit up to the
    scale is kept.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def is_time_text(c: Column | str) -> Column:
    """True when the value is time text naming a real calendar instant."""
    return parse_time(c).isNotNull()


def parse_time(c: Column | str, pattern: str = TIME_PATTERN, grammar: str = TIME_TEXT) -> Column:
    """Time text as a timestamp read as UTC, fraction truncated to microseconds.

    NULL for NULL, '', bare dates, 'T'-separated values, padded values and
    impossible instants such as '2023-02-30 00:00:00'.
    """
    s = _col(c)
    # The explicit 'Z' offset makes the instant independent of the session zone.
    return F.when(s.rlike(grammar), F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(pattern + "X")))


def parse_seconds(c: Column | str) -> Column:
    """Whole-second time text as a timestamp read as UTC; no fraction allowed."""
    return parse_time(c, SECONDS_PATTERN, SECONDS_TEXT)


def exact_number(c: Column | str) -> Column:
    """Number text (exponent allowed) as an exact decimal(38,18).

    Used where sums must be exact, such as payment reconciliation. Values that
    do not fit the type give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("decimal(38,18)"))


EXACT_TOTAL = "decimal(38,10)"
EXACT_LIMIT = 1e15  # smaller values can be summed as decimals over any number of rows


def nearest_double(c: Column | str) -> Column:
    """The double nearest to an exact decimal, read through its decimal text."""
    return _col(c).cast("string").cast("double")


def exact_part(c: Column | str) -> Column:
    """A double as a decimal with ten fraction digits; NULL from ``EXACT_LIMIT`` on."""
    return F.when(F.abs(_col(c)) < EXACT_LIMIT, _col(c).try_cast(EXACT_TOTAL))


def exact_total(c: Column | str) -> Column:
    """Sum of the exact parts of double values, which hold any money amount in full.

    ``rest_total`` has what they leave out.
    """
    return F.sum(exact_part(c))


def rest_total(c: Column | str) -> Column:
    """Sum of what the exact parts lack: 0 for money, all of a value that has no exact part."""
    return F.sum(_col(c) - F.coalesce(exact_part(c).cast("double"), F.lit(0.0)))


def whole_total(exact: Column, rest: Column) -> Column:
    """The double for an exact total and its rest; NULL when no value was summed."""
    return F.coalesce(nearest_double(exact), F.lit(0.0)) + rest


def stable_sum(c: Column | str) -> Column:
    """Sum of doubles that does not depend on row order or partitioning.

    A plain double sum differs in the last bits from run to run as partitions
    arrive in a different order; for money amounts this one is the double nearest
    to the exact total. Values beyond exact decimals are added as doubles.
    """
    return whole_total(exact_total(c), rest_total(c))


def stable_avg(c: Column | str) -> Column:
    """Mean of all non-null values, as a double."""
    return stable_sum(c) / F.count(_col(c)).cast("double")

"""Text grammars of the Silver casts, on made-up edge values."""

import datetime as dt

from pyspark.sql import functions as F

from curata.functions import (
    exact_decimal, integer, number, parse_seconds, parse_time, stable_avg, stable_sum, zip5,
)
from curata.plans.quality import payment_reconciliation


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_number_text(spark):
    values = ["12.90", " 12.90 ", "-1.00", "+.5", "7.", "1e3", "2E-2", "", "n/a", "12,90",
              "NaN", "inf", "1d", "0x1p3", "1_000", None]
    got = [r[0] for r in one_column(spark, values).select(number("s")).collect()]
    assert got == [12.9, 12.9, -1.0, 0.5, 7.0, 1000.0, 0.02, None, None, None,
                   None, None, None, None, None, None]


def test_integer_text(spark):
    values = ["5", " 5", "+4", "-2", "5.0", "", "4.5", "99999999999", None]
    got = [r[0] for r in one_column(spark, values).select(integer("s")).collect()]
    assert got == [5, 5, 4, -2, None, None, None, None, None]


def test_time_text(spark):
    values = ["2018-01-02 03:04:05", "2018-01-02 03:04:05.1", "2018-01-02 03:04:05.123456789",
              "2023-02-30 00:00:00", "0000-00-00 00:00:00", "2018-01-02", "2018-01-02T03:04:05",
              " 2018-01-02 03:04:05", "", None]
    got = [r[0] for r in one_column(spark, values).select(parse_time("s")).collect()]
    assert got[:3] == [dt.datetime(2018, 1, 2, 3, 4, 5), dt.datetime(2018, 1, 2, 3, 4, 5, 100000),
                       dt.datetime(2018, 1, 2, 3, 4, 5, 123456)]
    assert got[3:] == [None] * 7


def test_time_text_ignores_session_zone(spark):
    df = one_column(spark, ["2018-01-02 03:04:05"]).select(F.unix_micros(parse_time("s")))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert df.collect()[0][0] == 1514862245000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_seconds_text_rejects_fraction(spark):
    got = [r[0] for r in one_column(spark, ["2018-01-02 00:00:00", "2018-01-02 00:00:00.5", "2018-01-02"])
           .select(parse_seconds("s")).collect()]
    assert got == [dt.datetime(2018, 1, 2), None, None]


def test_exact_decimal_keeps_digits(spark):
    got = [r[0] for r in one_column(spark, ["-23.545600000000001", "-7,08", "1e3", " 1.5 ", None])
           .select(exact_decimal("s")).collect()]
    assert str(got[0]) == "-23.545600000000001000"
    assert got[1:] == [None, None, got[3], None] and str(got[3]) == "1.500000000000000000"


def test_days_and_months_are_utc_in_any_session_zone(spark):
    from curata.functions import utc_date, utc_month

    df = spark.range(1).select(F.timestamp_micros(F.lit(1704151800000000)).alias("t"))  # 2024-01-01 23:30 UTC
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(utc_date("t"), utc_month("t")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (dt.date(2024, 1, 1), dt.date(2024, 1, 1))


def test_line_breaks_are_malformed(spark):
    # Made-up values that end in a line break, which '$' would overlook.
    rows = one_column(spark, ["5\n", "5\r", "12.90\n", "2018-01-02 03:04:05\n"])
    for parse in (number, integer, exact_decimal, parse_time, parse_seconds):
        assert [r[0] for r in rows.select(parse("s")).collect()] == [None] * 4


def test_sums_keep_values_beyond_exact_decimals(spark):
    prices = spark.createDataFrame([(1e30, 1e-11), (1.0, 1e-11), (None, None)], "big double, tiny double")
    row = prices.select(stable_sum("big"), stable_avg("big"), stable_sum("tiny")).first()
    assert tuple(row) == (1e30, 5e29, 2e-11)


def test_zips_are_padded_but_never_cut(spark):
    got = [r[0] for r in one_column(spark, ["123", " 12345 ", "123456", "", None]).select(zip5("s")).collect()]
    assert got == ["00123", "12345", "123456", "00000", None]


def test_amounts_too_large_for_cents_are_a_mismatch(spark):
    orders = spark.createDataFrame([("a",), ("b",)], "order_id string")
    items = spark.createDataFrame(
        [("a", 1, "p", "12345678901234567.00", "1"), ("b", 1, "p", "2.00", "1")],
        "order_id string, order_item_id bigint, product_id string, price string, freight_value string",
    )
    payments = spark.createDataFrame(
        [("a", 1, "card", "3"), ("b", 1, "card", "3")],
        "order_id string, payment_sequential bigint, payment_type string, payment_value string",
    )
    got = {r["order_id"]: (r["items_total"], r["status"])
           for r in payment_reconciliation(orders, items, payments).collect()}
    assert got["a"] == (None, "mismatch") and got["b"][1] == "match"

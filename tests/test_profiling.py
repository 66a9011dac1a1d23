"""Exact column profile against a brute-force count, on made-up rows."""

from curata.plans import profiling

ROWS = [("12.90", "2024-01-01 00:00:00", 1), ("12,90", "2024-01-01", 1), ("", None, None),
        (None, "2024-02-30 00:00:00", 2), ("12.90", "2024-01-01 00:00:00", 2)]


def test_profile_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "price string, shipping_limit_date string, n bigint")
    got = {r["column_name"]: tuple(r)[2:] for r in profiling.column_profile("t", df).collect()}
    assert got == {
        # rows, nulls, empty, malformed, distinct_values
        "price": (5, 1, 1, 1, 3),
        "shipping_limit_date": (5, 1, 0, 2, 3),
        "n": (5, 1, 0, 0, 2),
    }


def test_empty_table_reports_every_column(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    got = sorted(tuple(r) for r in profiling.column_profile("t", df).collect())
    assert got == [("t", "a", 0, 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0, 0)]

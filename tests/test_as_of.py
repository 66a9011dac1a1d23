"""The as-of join against a plain lookup, with spans and pieces small enough to matter."""

import datetime as dt
import random

import pytest

from curata.operators.as_of import as_of

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("span_days, piece_rows", [(1, 3), (7, 10), (5000, 10_000)])
def test_every_row_gets_the_version_of_its_time(spark, span_days, piece_rows):
    rng = random.Random(span_days)

    def moment():
        return START + dt.timedelta(hours=rng.randint(0, 24 * 40))

    rows = [(i, rng.choice(["hot", "hot", "hot", "a", "b", "new", None]), rng.choice([moment(), moment(), None])) for i in range(400)]
    versions = [(rng.choice(["hot", "a", "b", None]), moment(), i) for i in range(80)]  # begun in any order
    versions += versions[:5]
    found = as_of(
        spark.createDataFrame(rows, "id int, key string, at timestamp"),
        spark.createDataFrame(versions, "key string, begins timestamp, n int").selectExpr("key", "begins", "struct(n) AS version"),
        "key", "at", "was", span_days, piece_rows,
    )
    assert found.columns == ["id", "key", "at", "was"]
    got = {r["id"]: r["was"] and r["was"]["n"] for r in found.collect()}
    assert got == {
        i: max((n for k, begins, n in versions if at and key is not None and k == key and begins <= at), default=None)
        for i, key, at in rows
    }

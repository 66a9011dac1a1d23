"""NOT IN semantics of the null-aware anti join, against Spark SQL's own NOT IN."""

import pytest

from curata.operators.joins import not_in, orphans


@pytest.mark.parametrize("parent", [[1, None], [], [1, 3], [None]])
def test_not_in_matches_sql(spark, parent):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    par = spark.createDataFrame([(p,) for p in parent], "k int")
    child.createOrReplaceTempView("c")
    par.createOrReplaceTempView("p")
    want = sorted(spark.sql("SELECT k FROM c WHERE k NOT IN (SELECT k FROM p)").collect(), key=str)
    assert sorted(not_in(child, par, "k").collect(), key=str) == want


def test_orphans_ignore_null_keys(spark):
    child = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "id string, k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert [tuple(r) for r in orphans(child, parent, "k").collect()] == [("c", 3)]

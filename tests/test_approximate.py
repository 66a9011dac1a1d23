"""Sketch-based figures stay within their stated error of the exact values."""

import pytest
from pyspark.sql import functions as F

from curata.jobs import analytics, quality
from curata.jobs.common import RawTables
from curata.plans import silver
from tests.conftest import data_dir


def within(estimate, exact):
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_column_cardinality(spark, dataset):
    root = data_dir(dataset)
    exact = {(r[0], r[1]): r[6] for r in quality.run_raw_column_profile(spark, root).collect()}
    approx = {(r[0], r[1]): r[2] for r in quality.run_approx_column_cardinality(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_distinct_people_per_state(spark, dataset):
    root = data_dir(dataset)
    customers = silver.clean_customers(RawTables(spark, root).customers)
    exact = {r[0]: r[1] for r in customers.groupBy(F.upper(F.trim("customer_state"))).agg(
        F.count_distinct("customer_unique_id")).collect()}
    approx = {r[0]: r[1] for r in analytics.run_approx_distinct_customers_by_state(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[s], exact[s]) for s in exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_price_quantile_ranks(spark, dataset):
    root = data_dir(dataset)
    raw = RawTables(spark, root)
    from curata.plans.analytics import product_categories

    lines = silver.sales_lines(silver.clean_order_items(raw.items)).join(
        product_categories(raw.products, raw.categories), "product_id", "left"
    ).withColumn("category", F.coalesce("category", F.lit("unknown")))
    prices = {}
    for r in lines.select("category", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for row in analytics.run_approx_price_quantiles_by_category(spark, root).collect():
        values = sorted(prices[row["category"]])
        assert row["lines"] == len(values)
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert any(abs(r - q * len(values)) <= 0.01 * len(values) + 1 for r in ranks)

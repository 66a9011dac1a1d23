"""Physical-plan properties that matter at scale."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from curata.jobs import gold, quality
from curata.jobs.common import RawTables
from curata.plans import analytics as analytics_plans
from curata.plans import gold as gold_plans
from curata.plans import quality as quality_plans
from curata.plans import silver
from curata.sources.raw import RAW_SCHEMAS
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    """Plan as for tables too large to broadcast, without runtime re-planning."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_replays_collapse_before_any_shuffle(no_broadcast):
    raw = RawTables(no_broadcast, data_dir("sf0.01"))
    plan = silver.validated_sales(raw.orders, raw.items, raw.payments)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "SortMergeJoin" in text
    # Every input scan feeds a partial (map-side) de-duplication before its first exchange.
    lines = text.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line]
    assert len(scans) == 3
    for at in scans:
        above = lines[:at]
        first_exchange = max(i for i, line in enumerate(above) if "Exchange" in line)
        between = lines[first_exchange:at]
        assert any("HashAggregate" in line for line in between)


def test_replenishment_aggregates_before_joining(no_broadcast):
    raw = RawTables(no_broadcast, data_dir("sf0.01"))
    products, lines = gold.gold_inputs(raw)
    plan = plan_text(gold.build_replenishment(products, lines, dt.datetime(2025, 1, 1)))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan
    join_at = plan.index("SortMergeJoin")
    assert "HashAggregate" in plan[join_at:]


def test_not_in_does_not_broadcast_the_parent(no_broadcast):
    plan = plan_text(quality.run_orphan_item_orders(no_broadcast, data_dir("sf0.01")))
    assert "BroadcastNestedLoopJoin" not in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("job", [
    gold.run_replenishment, quality.run_null_audit, quality.run_payment_reconciliation,
    quality.run_raw_column_profile,
])
def test_no_python_in_plans(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_columns_are_pruned_at_the_scan(spark):
    raw = RawTables(spark, data_dir("sf0.01"))
    plan = plan_text(quality_plans.price_stats(silver.typed_order_items(raw.items)))
    assert "ReadSchema: struct<price:string>" in plan


def test_money_totals_do_not_depend_on_partitioning(spark):
    from curata.jobs import analytics

    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            rows = analytics.run_revenue_per_day(spark, data_dir("sf0.01")).collect()
            results.append(sorted((r["day"], r["revenue"]) for r in rows))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]


def test_history_window_is_split_by_position_range(spark):
    from curata.operators import changes as ops

    plan = plan_text(ops.history_versions(RawTables(spark, data_dir("sf0.01")).changes))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The window over changes is keyed by product and position range; only the
    # small per-range table (first change of each range) has a window keyed by
    # product alone.
    over_changes = [w for w in windows if "next_in_bucket" in w]
    over_ranges = [w for w in windows if "next_bucket_first" in w]
    assert len(over_changes) == len(over_ranges) == 1
    assert "bucket" in over_changes[0].split("], [")[1]
    assert "first_ts" in over_ranges[0]


def test_gold_reads_only_the_columns_it_uses(spark):
    raw = RawTables(spark, data_dir("sf0.01"))
    products, lines = gold.gold_inputs(raw)
    plan = plan_text(gold.build_replenishment(products, lines, dt.datetime(2025, 1, 1)))
    assert "ReadSchema: struct<product_id:string,product_weight_g:string>" in plan
    assert "ReadSchema: struct<order_id:string,product_id:string,price:string>" in plan


@pytest.mark.parametrize("job", [
    quality.run_fanout_audit, quality.run_validated_sales_summary, quality.run_row_counts_long,
])
def test_sales_summaries_count_before_joining(no_broadcast, job):
    """Orders and payments reach the joins as counts per order."""
    plan = job(no_broadcast, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    at = plan.index("Join Inner")
    assert "payment_type" not in plan[at:].split("Join Inner")[0] and "RLIKE" not in plan[:at]
    assert plan.count("count(1) AS order_rows") == plan.count("count(1) AS payments") == 1


def test_gold_of_many_runs_folds_the_change_log_once(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    lines = silver.sales_lines(silver.clean_order_items(raw.items))

    def scans(months):
        runs = [gold_plans.as_of_instant(f"2024-{m:02}-01") for m in months]
        sales = gold_plans.sales_by_first_run(lines, silver.clean_orders(raw.orders), runs)
        plan = gold_plans.replenishment_of_runs(raw.changes, sales, runs)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("Relation [")

    assert scans(range(1, 13)) == scans([1])


def test_a_verdict_reads_the_reviews_once(spark):
    read = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame([(f"r{i}", "o") for i in range(9)], "review_id string, order_id string")
    counted = rows.rdd.map(lambda r: read.add(1) or r).toDF(rows.schema)
    verdict = quality_plans.foreign_key_verdict(counted, "review_id")
    assert (verdict.orphan_count, [r["review_id"] for r in verdict.sample], read.value) == (9, ["r0", "r1", "r2", "r3", "r4"], 9)
    assert quality_plans.foreign_key_verdict(rows.limit(0), "review_id").passed


def shuffled_columns(df) -> list[set[str]]:
    """The columns that each shuffle of a plan moves."""
    def below(node):
        yield node
        children = node.children()
        for i in range(children.size()):
            yield from below(children.apply(i))

    return [{re.sub(r"#.*", "", c) for c in node.output().mkString(" ").split()}
            for node in below(df._jdf.queryExecution().executedPlan()) if node.nodeName() == "Exchange"]


def sales_360(spark, **made_up):
    """The wide sales table of made-up Raw rows, each a tuple of a table's first columns."""
    raw = {
        name: spark.createDataFrame([(*row, *[None] * (len(schema) - len(row))) for row in made_up.get(name, [])], schema)
        for name, schema in RAW_SCHEMAS.items()
    }
    return analytics_plans.sales_360(
        silver.clean_order_items(raw["raw_order_items"]), silver.clean_orders(raw["raw_orders"]),
        silver.clean_customers(raw["raw_customers"]), raw["raw_products"], raw["category_translation"],
        silver.clean_payments(raw["raw_payments"]), silver.typed_reviews(raw["raw_reviews"]),
    )


def test_sales_lines_are_shuffled_without_the_columns_of_their_order(no_broadcast):
    moved = [columns for columns in shuffled_columns(sales_360(no_broadcast)) if "item_number" in columns]
    assert moved and not any(columns & {"order_status", "customer_unique_id", "payment_type"} for columns in moved)


def test_wide_sales_with_repeated_and_missing_keys(spark):
    lines = [(o, 1, p, "s", "2.5") for o, p in (("o1", "p1"), ("o1", "p1"), ("o2", "p2"), ("o3", "p3"), ("o4", "p1"))]
    found = sales_360(
        spark, raw_order_items=lines,
        raw_orders=[("o1", "c2", "sent"), ("o1", "c1", "sent"), ("o1", None, "sent"), ("o2", None, "new"), ("o3", "c9", None), (None, "c1", "new")],
        raw_customers=[("c1", "u2", "1", "x", " sp "), ("c1", "u1", "1", "x", "rj"), ("c2", "u0", "1", "x", "mg"), (None, "u7", "1", "x", "ba")],
        raw_products=[("p1", "b"), ("p1", "a"), ("p2", None), (None, "a")], category_translation=[("a", "Art"), ("b", "Books")],
    ).select("order_id", "order_status", "customer_unique_id", "state", "category").collect()
    assert sorted(tuple(r) for r in found) == [
        ("o1", "sent", "u1", "RJ", "Art"), ("o2", "new", None, None, "unknown"),
        ("o3", None, None, None, "unknown"), ("o4", None, None, None, "Art"),
    ]


def gold_of_runs(spark, changes, sold, months):
    """Gold at the start of each of ``months``, from made-up changes and sales lines with their purchase dates."""
    runs = [gold_plans.as_of_instant(f"2024-{m:02}-01") for m in months]
    log = spark.createDataFrame(
        [(p, c, at and dt.datetime.fromisoformat(at), n, w) for p, c, at, n, w in changes],
        "product_id string, change_type string, source_ts timestamp, log_position bigint, product_weight_g string",
    )
    lines = spark.createDataFrame([(str(i), p) for i, (p, _) in enumerate(sold)], "order_id string, product_id string")
    orders = spark.createDataFrame(
        [(str(i), dt.datetime.fromisoformat(at)) for i, (_, at) in enumerate(sold)], "order_id string, purchase_at timestamp"
    )
    return gold_plans.replenishment_of_runs(log, gold_plans.sales_by_first_run(lines, orders, runs), runs)


def test_gold_of_many_runs_is_not_shuffled_again_after_versions_are_found(no_broadcast):
    moved = shuffled_columns(gold_of_runs(no_broadcast, [("p", "INSERT", "2024-01-01", 1, "2")], [("p", "2024-01-01")], range(1, 13)))
    assert moved and not any("run_at" in columns for columns in moved)


def test_gold_of_many_runs_counts_what_was_known_by_each(spark):
    changes = [
        ("a", "INSERT", "2024-01-05", 1, "10"), ("a", "UPDATE", "2024-03-01", 4, "4"), ("a", "UPDATE", "2024-03-02", 3, "5"),
        ("b", "INSERT", None, 5, "8"), ("b", "DELETE", "2024-02-09", 6, None), ("b", "DELETE", "2024-02-09", 6, None),
        ("c", "INSERT", "2024-06-01", 7, "1"), ("d", "INSERT", "2024-01-01", 8, "x"), (None, "INSERT", "2024-01-01", 9, "1"),
    ]
    sold = [("a", "2024-01-01"), ("a", "2024-02-03"), ("a", "2024-02-04"), ("a", "2024-09-01"), ("b", "2024-01-09"), ("c", "2024-01-09"),
            ("d", "2024-01-09"), ("unknown", "2024-01-09"), (None, "2024-01-09")]
    found = gold_of_runs(spark, changes, sold, (1, 2, 3, 4))
    rows = found.select("product_id", F.month("processing_timestamp"), "weight_g", "total_sales").collect()
    assert sorted(tuple(r) for r in rows) == [("a", 2, 10.0, 1), ("a", 3, 4.0, 3), ("a", 4, 4.0, 3), ("b", 2, 8.0, 1)]

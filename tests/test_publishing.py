"""Versioned tables: atomic publishing, gated daily runs, dated history."""

import datetime as dt

import pytest

from curata.jobs import gold
from curata.jobs.common import RawTables
from curata.plans.gold import as_of_instant
from curata.sources import tables as store
from tests.conftest import data_dir


def test_failed_gate_keeps_previous_table(spark, scratch):
    raw = RawTables(spark, data_dir("sf0.01"))
    products, lines = gold.gold_inputs(raw)
    table = f"{scratch}/gold"
    ok = {r["check_name"]: r["passed"] for r in gold.daily_run(spark, products, lines, table, "2025-01-01", min_rows=10).collect()}
    assert all(ok.values())
    first = store.current_version(spark, table)
    failed = gold.daily_run(spark, products, lines, table, "2025-01-02", min_rows=10**9).collect()
    assert not [r for r in failed if r["check_name"] == "gold_volume"][0]["passed"]
    assert store.current_version(spark, table) == first
    stamps = {r[0] for r in store.read_current(spark, table).select("processing_timestamp").distinct().collect()}
    assert stamps == {dt.datetime(2025, 1, 1)}


def test_empty_input_blocks_the_build(spark, scratch):
    raw = RawTables(spark, data_dir("sf0.01"))
    products, lines = gold.gold_inputs(raw)
    checks = gold.daily_run(spark, products.limit(0), lines, f"{scratch}/gold", "2025-01-01", 0).collect()
    assert [(r[0], r[2]) for r in checks] == [("products_not_empty", False), ("sales_not_empty", True), ("gold_volume", False)]
    assert store.current_version(spark, f"{scratch}/gold") is None


def test_history_replaces_only_the_rerun_day(spark):
    rows = gold.run_gold_history_append(spark, data_dir("sf0.001")).collect()
    per_day = {}
    for r in rows:
        per_day.setdefault(r["run_date"], set()).add(r["processing_timestamp"])
    assert per_day == {dt.date(2025, 1, 1): {dt.datetime(2025, 1, 1, 6)},
                       dt.date(2025, 1, 2): {dt.datetime(2025, 1, 2, 9, 30)}}


def test_views_hold_when_one_outcome_is_empty(spark, scratch):
    from curata.jobs import silver

    # One made-up clean line: the quarantine partition is never written.
    spark.createDataFrame(
        [("o1", 1, "p1", "s1", "1.00", "0.5", "2024-01-01 00:00:00")],
        "order_id string, order_item_id bigint, product_id string, seller_id string, price string, "
        "freight_value string, shipping_limit_date string",
    ).write.parquet(f"{scratch}/raw_order_items.parquet")
    assert silver.run_clean_order_items(spark, scratch).count() == 1
    assert silver.run_quarantine_order_items(spark, scratch).count() == 0


def test_history_reads_a_date_range(spark, scratch):
    raw = RawTables(spark, data_dir("sf0.001"))
    products, lines = gold.gold_inputs(raw)
    history = f"{scratch}/history"
    for as_of in ("2025-01-01T06:00:00Z", "2025-01-02T06:00:00Z", "2025-01-03T06:00:00Z"):
        instant = as_of_instant(as_of)
        gold.append_history(spark, gold.build_replenishment(products, lines, instant), history, instant)
    days = {r[0] for r in gold.read_history(spark, history, since=dt.date(2025, 1, 2)).select("run_date").distinct().collect()}
    assert days == {dt.date(2025, 1, 2), dt.date(2025, 1, 3)}


def test_command_lines_report_failures_by_exit_status(spark, scratch, capsys):
    from curata.jobs import quality

    root = data_dir("sf0.001")
    table = f"{scratch}/gold"
    assert gold.main([root, table, "--as-of", "2025-01-01T06:00:00Z", "--min-rows", "1"]) == 0
    published = store.current_version(spark, table)
    assert gold.main([root, table, "--min-rows", "1000000"]) == 1
    assert store.current_version(spark, table) == published
    orphans = quality.run_cross_domain_review_check(spark, root).count()
    assert quality.main([root]) == (1 if orphans else 0)
    assert f"orphan reviews: {orphans}" in capsys.readouterr().out


def test_views_of_an_empty_landing_are_empty(spark, scratch):
    from curata.jobs import silver
    from curata.sources.raw import RAW_SCHEMAS

    for table in ("raw_order_items", "raw_orders", "raw_payments"):
        spark.createDataFrame([], RAW_SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    clean = silver.run_clean_order_items(spark, scratch)
    assert clean.count() == 0 and len(clean.columns) == 7
    assert silver.run_quarantine_order_items(spark, scratch).count() == 0
    assert silver.run_validated_sales(spark, scratch).count() == 0


def test_failed_history_run_changes_nothing(spark, scratch):
    from pyspark.sql import functions as F

    raw = RawTables(spark, data_dir("sf0.001"))
    products, lines = gold.gold_inputs(raw)
    history = f"{scratch}/history"
    day_one = as_of_instant("2025-01-01T06:00:00Z")
    gold.append_history(spark, gold.build_replenishment(products, lines, day_one), history, day_one)
    before = sorted(map(tuple, gold.read_history(spark, history).collect()))
    rerun = as_of_instant("2025-01-01T08:00:00Z")
    # A run that fails while writing (a value that raises on every row).
    failing = gold.build_replenishment(products, lines, rerun).withColumn(
        "weight_g", F.raise_error(F.lit("write failed")).cast("double")
    )
    with pytest.raises(Exception):
        gold.append_history(spark, failing, history, rerun)
    assert sorted(map(tuple, gold.read_history(spark, history).collect())) == before


def test_failed_daily_write_keeps_previous_gold(spark, scratch):
    from pyspark.sql import functions as F

    raw = RawTables(spark, data_dir("sf0.001"))
    products, lines = gold.gold_inputs(raw)
    table = f"{scratch}/gold"
    gold.daily_run(spark, products, lines, table, "2025-01-01T06:00:00Z", min_rows=1)
    published = store.current_version(spark, table)
    # Weights that raise while the new version is being written (made-up failure).
    broken = products.withColumn("weight_g", F.raise_error(F.lit("write failed")).cast("double"))
    with pytest.raises(Exception):
        gold.daily_run(spark, broken.union(products), lines, table, "2025-01-02T06:00:00Z", min_rows=1)
    assert store.current_version(spark, table) == published


def test_the_gold_name_shows_the_last_run_that_passed(spark):
    root = data_dir("sf0.001")
    good, earlier, bad = ("2025-01-05T06:00:00Z", 0), ("2025-01-01T06:00:00Z", 0), ("2025-01-06T06:00:00Z", 10**12)

    def rows(df):
        return sorted(map(tuple, df.collect()))

    def expected(run):
        return rows(gold.run_replenishment(spark, root, as_of=run[0]))

    assert rows(gold.run_gold_catalog_run(spark, root, [good, bad])) == expected(good) != []
    assert rows(gold.run_gold_catalog_run(spark, root, [good, bad, earlier])) == expected(earlier)
    assert rows(gold.run_gold_catalog_run(spark, root, [bad])) == []


def test_raw_tables_in_another_format(spark, scratch):
    raw = RawTables(spark, data_dir("sf0.001"))
    raw.products.write.option("header", True).csv(f"{scratch}/raw_products.csv")
    read = RawTables(spark, scratch, file_format="csv", options={"header": "true"}).products
    assert read.schema == raw.products.schema and read.count() == raw.products.count()


def test_status_changes_by_hand(spark, scratch):
    # Made-up shop: p1 gets heavier in February, p2 is sold in January and deleted before March.
    from curata.sources.raw import RAW_SCHEMAS

    def at(month, day):
        return dt.datetime(2024, month, day)

    tables = {
        "product_changes": [
            (1, "p1", "INSERT", at(1, 1), at(1, 1), "toys", "1"), (2, "p2", "INSERT", at(1, 1), at(1, 1), "toys", "4"),
            (3, "p1", "UPDATE", at(2, 10), at(2, 10), "toys", "100"), (4, "p2", "DELETE", at(2, 20), at(2, 20), None, None),
        ],
        "raw_orders": [("o1", "c1", "delivered", "2024-01-05 00:00:00", None, None),
                       ("o2", "c1", "delivered", "2024-02-05 00:00:00", None, None),
                       ("o3", "c1", "delivered", None, None, None)],
        "raw_order_items": [("o1", 1, "p1", "s", "1.0", None, None), ("o2", 1, "p2", "s", "1.0", None, None),
                            ("o3", 1, "p2", "s", "1.0", None, None), ("o1", 2, "p2", "s", "1.0", None, None)],
        "raw_products": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    days = gold.month_starts(dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    got = sorted(map(tuple, gold.run_reorder_status_changes(spark, scratch, days).collect()))
    assert got == [
        ("p1", days[1], "URGENTE", None, False), ("p1", days[2], "ESTABLE", "URGENTE", True),
        ("p2", days[1], "MONITORIZAR", None, False),
    ]

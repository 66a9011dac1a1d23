"""Tables stored in buckets by order join without a shuffle and give the same rows."""

import pytest
from curata.jobs import silver as jobs
from curata.jobs.common import RawTables
from curata.plans import silver
from tests.conftest import data_dir
from tests.test_plans import no_broadcast, plan_text

__all__ = ["no_broadcast"]


def test_joins_need_no_exchange(no_broadcast):
    raw = RawTables(no_broadcast, data_dir("sf0.01"))
    jobs.store_order_tables(raw, buckets=5)
    no_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    views = [no_broadcast.table(f"curated.{name}_by_order") for name in ("orders", "items", "payments")]
    plan = plan_text(silver.good_sales(silver.joined_sales(*views)))
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
    assert "Exchange" in plan_text(silver.validated_sales(raw.orders, raw.items, raw.payments))


def test_a_new_run_leaves_earlier_rows_readable(spark):
    first = jobs.run_sales_by_order_buckets(spark, data_dir("sf0.001"))
    rows = first.count()
    jobs.store_order_tables(RawTables(spark, data_dir("odd")))
    assert first.count() == rows > 0

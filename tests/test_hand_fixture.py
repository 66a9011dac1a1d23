"""A small hand-checkable shop (made-up rows) with thresholds, fan-out and NULL keys."""

import datetime as dt

import pytest

from curata.jobs import gold, quality, silver
from curata.jobs.common import RawTables
from curata.plans import silver as silver_plans
from tests.conftest import data_dir, write_parquet

AS_OF = "2025-03-01T06:00:00Z"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shop"))
    products = [("A", "2"), ("B", "4"), ("C", "5"), ("D", "1"), ("E", "0"), ("F", None), ("G", "NaN"), ("H", "10")]
    write_parquet(spark, [(p, "cat", w, 1) for p, w in products],
                  "product_id string, product_category_name string, product_weight_g string, product_photos_qty bigint",
                  f"{root}/raw_products.parquet")
    orders = [("o1", "delivered", "2018-01-02 03:04:05"), ("o2", "canceled", "2018-01-03 00:00:00"),
              ("o3", None, "2018-01-04 00:00:00"), ("o4", "delivered", "2018-01-05 00:00:00.25"),
              ("o5", "delivered", None), ("o6", "delivered", "2018-01-06 00:00:00")]
    write_parquet(spark, [(o, "c1", s, t, None, None) for o, s, t in orders],
                  "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
                  "order_approved_at string, order_estimated_delivery_date string", f"{root}/raw_orders.parquet")
    items = [("o1", "A", "10.00"), ("o1", "D", "20.00"), ("o2", "B", "5.00"), ("o3", "C", "7.00"),
             ("o4", "E", "8.00"), ("o6", "A", ""), ("o6", "F", "3.00"), ("o9", "G", "1.00"), ("o9", "B", None)]
    write_parquet(spark, [(o, i + 1, p, "s1", pr, "0.00", "2018-02-01 00:00:00") for i, (o, p, pr) in enumerate(items)],
                  "order_id string, order_item_id bigint, product_id string, seller_id string, price string, "
                  "freight_value string, shipping_limit_date string", f"{root}/raw_order_items.parquet")
    payments = [("o1", 1, "credit_card", "25.00"), ("o1", 2, "voucher", "5.00"), ("o2", 1, "credit_card", "5.00"),
                ("o3", 1, "credit_card", "7.00"), ("o6", 1, "credit_card", "3.00")]
    write_parquet(spark, [(o, s, t, 1, v) for o, s, t, v in payments],
                  "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, "
                  "payment_value string", f"{root}/raw_payments.parquet")
    reviews = [("r1", "o1"), ("r2", "o9"), ("r3", "o9"), ("r4", None), (None, "o8")]
    write_parquet(spark, [(r, o, "5", None, None, "2018-01-10 00:00:00", None) for r, o in reviews],
                  "review_id string, order_id string, review_score string, review_comment_title string, "
                  "review_comment_message string, review_creation_date string, review_answer_timestamp string",
                  f"{root}/raw_reviews.parquet")
    return root


def test_silver_lines_drop_empty_and_null_prices(spark, shop):
    assert silver.run_clean_order_items(spark, shop).count() == 7


def test_replenishment_thresholds(spark, shop):
    rows = gold.run_replenishment(spark, shop, as_of=AS_OF).collect()
    got = {r["product_id"]: (r["sales_velocity"], r["reorder_status"]) for r in rows}
    assert got == {"D": (1.0, "URGENTE"), "A": (0.5, "MONITORIZAR"), "B": (0.25, "MONITORIZAR"),
                   "C": (0.2, "ESTABLE")}
    assert {r["processing_timestamp"] for r in rows} == {dt.datetime(2025, 3, 1, 6, 0)}


def test_validated_sales_fan_out(spark, shop):
    summary = quality.run_validated_sales_summary(spark, shop).collect()[0]
    assert (summary["sales_rows"], summary["price_sum"]) == (5, 63.0)
    fan = quality.run_fanout_audit(spark, shop).collect()[0]
    assert (fan["item_rows"], fan["price_sum_once"], fan["overstatement"]) == (3, 33.0, 30.0)


def test_null_audit_counts_missing_children(spark, shop):
    r = quality.run_null_audit(spark, shop).collect()[0]
    assert tuple(r) == (10, 1, 2, 2)


def test_orphan_order_ids_and_review_check(spark, shop):
    assert quality.run_orphan_item_orders(spark, shop).collect()[0][0] == 1
    orphans = sorted(tuple(r) for r in quality.run_cross_domain_review_check(spark, shop).collect())
    assert orphans == [("r2", "o9"), ("r3", "o9")]
    verdict = quality.check_reviews(spark, shop)
    assert (verdict.orphan_count, verdict.passed) == (2, False)
    assert [s["review_id"] for s in verdict.sample] == ["r2", "r3"]


def test_price_cast_audit(spark, shop):
    assert tuple(quality.run_price_cast_audit(spark, shop).collect()[0]) == (9, 1, 1)


@pytest.fixture(scope="module")
def edge_shop(spark, tmp_path_factory):
    """Made-up rows for rounding, replayed products and malformed strict values."""
    root = str(tmp_path_factory.mktemp("edge"))
    products = [("I", "1.9999984"), ("J", "4"), ("J", "4"), ("K", "3")]
    write_parquet(spark, [(p, "cat", w, 1) for p, w in products],
                  "product_id string, product_category_name string, product_weight_g string, product_photos_qty bigint",
                  f"{root}/raw_products.parquet")
    items = [("o1", "I", "1.00", "2.00"), ("o1", "J", "2.00", "bad"), (None, "K", "3.00", "1.00")]
    write_parquet(spark, [(o, i + 1, p, "s1", pr, fr, None) for i, (o, p, pr, fr) in enumerate(items)],
                  "order_id string, order_item_id bigint, product_id string, seller_id string, price string, "
                  "freight_value string, shipping_limit_date string", f"{root}/raw_order_items.parquet")
    write_parquet(spark, [("o1", "c1", "delivered", "2024-01-01 00:00:00", None, None)],
                  "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
                  "order_approved_at string, order_estimated_delivery_date string", f"{root}/raw_orders.parquet")
    write_parquet(spark, [("o1", 1, "credit_card", 1, "1,50")],
                  "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, "
                  "payment_value string", f"{root}/raw_payments.parquet")
    return root


def test_tier_reads_the_rounded_velocity(spark, edge_shop):
    rows = {r["product_id"]: r for r in gold.run_replenishment(spark, edge_shop, as_of=AS_OF).collect()}
    assert (rows["I"]["sales_velocity"], rows["I"]["reorder_status"]) == (0.5, "MONITORIZAR")


def test_replayed_product_rows_repeat_in_gold(spark, edge_shop):
    rows = [r for r in gold.run_replenishment(spark, edge_shop, as_of=AS_OF).collect() if r["product_id"] == "J"]
    assert len(rows) == 2 and {r["total_sales"] for r in rows} == {1}


def test_lines_without_order_ids_count_zero(spark, edge_shop):
    # K's only line has no order id, so clean lines drop it and K has no sales.
    sales = {r["product_id"]: r["total_sales"] for r in gold.run_sales_per_product(spark, edge_shop).collect()}
    assert "K" not in sales and sales == {"I": 1, "J": 1}


def test_malformed_strict_values_are_quarantined_by_column(spark, edge_shop):
    raw = RawTables(spark, edge_shop)
    assert silver.run_validated_sales(spark, edge_shop).count() == 0
    errors = sorted(r["bad_columns"] for r in
                    silver_plans.validated_sales_errors(raw.orders, raw.items, raw.payments).collect())
    assert errors == ["freight,total_payment", "total_payment"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_every_raw_line_is_clean_or_quarantined(spark, dataset):
    items = RawTables(spark, data_dir(dataset)).items
    clean = silver_plans.clean_order_items(items).count()
    quarantined = silver_plans.quarantine_order_items(items)
    assert clean + quarantined.count() == items.count()
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"missing_order_id", "missing_product_id", "missing_price", "malformed_price"}

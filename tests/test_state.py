"""Merge-on-read keyed state: deltas, compaction, replays, latest batch wins."""

from pyspark.sql import functions as F

from curata.jobs.ingest import read_items_state, upsert_items_batch
from curata.streaming.batches import KeyedState

COUNTS = "product_id string, total_sales bigint"


def largest(rows):
    return rows.groupBy("product_id").agg(F.max("total_sales").alias("total_sales"))


def test_replays_skip_and_compaction_keeps_state(spark, scratch):
    state = KeyedState(f"{scratch}/counts", largest, COUNTS, compact_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1), ("b", 5)], [("a", 4)]]
    for batch_id, rows in enumerate(batches):
        assert state.apply(spark, spark.createDataFrame(rows, COUNTS), batch_id)
    # Replaying batch 3 (and an older one) changes nothing.
    assert not state.apply(spark, spark.createDataFrame([("a", 99)], COUNTS), 3)
    assert not state.apply(spark, spark.createDataFrame([("z", 99)], COUNTS), 1)
    assert sorted(tuple(r) for r in state.read(spark).collect()) == [("a", 4), ("b", 5), ("c", 1)]


ITEMS = ("order_id string, order_item_id bigint, product_id string, seller_id string, price string, "
         "freight_value string, shipping_limit_date string")


def test_upsert_latest_batch_wins(spark, scratch):
    # Made-up order lines: key (o1, 1) changes price between batches.
    first = [("o1", 1, "p1", "s1", "10.00", "1.00", None), ("o2", 1, "p2", "s1", "5.00", None, None)]
    second = [("o1", 1, "p1", "s1", "12.00", "1.00", None), ("o3", 1, "p3", "s2", "", None, None)]
    table = f"{scratch}/items"
    assert upsert_items_batch(spark, spark.createDataFrame(first, ITEMS), table, 0, compact_every=1)
    assert upsert_items_batch(spark, spark.createDataFrame(second, ITEMS), table, 1, compact_every=5)
    assert not upsert_items_batch(spark, spark.createDataFrame(first, ITEMS), table, 0)
    got = sorted((r["order_id"], r["item_number"], r["price"]) for r in read_items_state(spark, table).collect())
    assert got == [("o1", "1", 12.0), ("o2", "1", 5.0)]

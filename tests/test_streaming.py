"""Streams over multi-file landings: several micro-batches, stops and restarts."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from curata.jobs.common import RawTables
from curata.operators import changes as ops
from curata.plans import gold, silver
from curata.sources.raw import stream_raw
from curata.streaming import jobs as streams
from tests.conftest import data_dir


def land_in_files(spark, table, root, files):
    """Copy a table into a landing folder of several files, in row order."""
    df = RawTables(spark, data_dir("sf0.01"))[table]
    df.repartitionByRange(files, F.monotonically_increasing_id()).write.parquet(f"{root}/{table}.parquet")


def test_product_stream_survives_restarts(spark, scratch):
    land_in_files(spark, "product_changes", scratch, 5)
    table, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    for _ in range(3):
        q = streams.stream_product_changes(
            stream_raw(spark, scratch, "product_changes", 2), table, ckpt, compact_every=2
        )
        q.awaitTermination()
    got = sorted(tuple(r) for r in ops.live_rows(streams.product_state(table).read(spark)).collect())
    batch = RawTables(spark, data_dir("sf0.01")).changes
    want = sorted(tuple(r) for r in ops.live_rows(ops.fold_changes(ops.change_rows(batch))).collect())
    assert got == want
    files = [n for n in os.listdir(f"{scratch}/product_changes.parquet") if n.endswith(".parquet")]
    # Two files per micro-batch, one delta per batch, a base every two batches;
    # the restarts apply nothing.
    deltas = [n for epoch in os.listdir(f"{table}/_deltas")
              for n in os.listdir(f"{table}/_deltas/{epoch}/commits") if not n.startswith(".")]
    bases = [n for n in os.listdir(f"{table}/commits") if not n.startswith(".")]
    assert len(deltas) == (len(files) + 1) // 2 > 1
    assert len(bases) == len(deltas) // 2


def test_sales_counts_and_silver_stream(spark, scratch):
    land_in_files(spark, "raw_order_items", scratch, 4)
    items = RawTables(spark, data_dir("sf0.01")).items
    counts, ckpt = f"{scratch}/counts", f"{scratch}/ckpt_counts"
    sink, ckpt2 = f"{scratch}/silver", f"{scratch}/ckpt_silver"
    for _ in range(2):
        streams.stream_sales_counts(
            stream_raw(spark, scratch, "raw_order_items", 1), counts, ckpt, compact_every=3
        ).awaitTermination()
        streams.stream_items_to_silver(stream_raw(spark, scratch, "raw_order_items", 1), sink, ckpt2).awaitTermination()
    got = sorted(tuple(r) for r in streams.sales_counts(counts).read(spark).collect())
    want = sorted(tuple(r) for r in gold.sales_per_product(silver.sales_lines(silver.clean_order_items(items))).collect())
    assert got == want
    clean, quarantined = streams.read_streamed_items(spark, sink)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(map(tuple, silver.clean_order_items(items).collect()), key=str)
    assert clean.count() + quarantined.count() == items.count()


def test_product_history_stream_matches_batch(spark, scratch):
    land_in_files(spark, "product_changes", scratch, 4)
    table, ckpt = f"{scratch}/history", f"{scratch}/ckpt_history"
    for _ in range(2):
        streams.stream_product_history(
            stream_raw(spark, scratch, "product_changes", 1), table, ckpt, compact_every=3
        ).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_product_history(spark, table).collect())
    batch = RawTables(spark, data_dir("sf0.01")).changes
    assert got == sorted(tuple(r) for r in ops.history_versions(batch).collect())


def test_stream_command_line_resumes(spark, scratch):
    root = data_dir("sf0.001")
    args = ["product_state", root, f"{scratch}/state", f"{scratch}/ckpt", "--available-now"]
    assert streams.main(args) == 0
    assert streams.main(args) == 0
    got = sorted(tuple(r) for r in ops.live_rows(streams.product_state(f"{scratch}/state").read(spark)).collect())
    batch = RawTables(spark, root).changes
    assert got == sorted(tuple(r) for r in ops.live_rows(ops.fold_changes(ops.change_rows(batch))).collect())


def test_review_stream_with_no_orphans_reads_empty(spark, scratch):
    # Made-up landing: every review names a known order, so no orphan file is ever written.
    from curata.sources.raw import RAW_SCHEMAS

    spark.createDataFrame([("o1", "c1", "delivered", None, None, None)], RAW_SCHEMAS["raw_orders"]) \
        .write.parquet(f"{scratch}/raw_orders.parquet")
    spark.createDataFrame([("r1", "o1", "5", None, None, "2024-01-01 00:00:00", None)], RAW_SCHEMAS["raw_reviews"]) \
        .write.parquet(f"{scratch}/raw_reviews.parquet")
    assert streams.run_stream_review_fk_check(spark, scratch).count() == 0


def test_a_new_checkpoint_loses_nothing(spark, scratch):
    # Made-up change log: a second product lands after the checkpoint was replaced.
    from curata.sources.raw import RAW_SCHEMAS

    def land(position, product):
        row = (position, product, "INSERT", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "toys", "100")
        spark.createDataFrame([row], RAW_SCHEMAS["product_changes"]).write.mode("append").parquet(
            f"{scratch}/product_changes.parquet")

    table = f"{scratch}/state"
    for position, product in enumerate(["p1", "p2"]):
        land(position, product)
        streams.stream_product_changes(
            stream_raw(spark, scratch, "product_changes"), table, f"{scratch}/ckpt{position}"
        ).awaitTermination()
    assert sorted(r["product_id"] for r in streams.product_state(table).read(spark).collect()) == ["p1", "p2"]


def test_running_counts_refuse_a_new_checkpoint(spark, scratch):
    root, table = data_dir("sf0.001"), f"{scratch}/counts"

    def count(checkpoint):
        streams.stream_sales_counts(
            stream_raw(spark, root, "raw_order_items"), table, f"{scratch}/{checkpoint}").awaitTermination()

    count("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        count("second")

"""Streaming jobs over continuously landing Raw files.

Each job has a library function that takes a streaming DataFrame plus the
target and checkpoint locations and returns the started query, and an entry
point taking ``(spark, raw_root)`` that consumes everything landed so far
(``availableNow``), stops, restarts once on the same checkpoint (which must find
nothing new to apply) and reads the maintained table back.

* Product state: ``foreachBatch`` writes each batch's folded changes as a delta
  named by checkpoint and batch and compacts periodically (``KeyedState``); tombstones
  and positions stay in the state, so late and replayed changes cannot alter it, nor
  can a new checkpoint that reads the log again.
* Sales counts: a streaming aggregation whose counts live in Spark's
  checkpointed state store; each batch's updated counts become a delta of the
  maintained table.
* Silver order lines and review orphans: the file sink, whose metadata log
  makes every micro-batch's output visible exactly once.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curata.jobs.common import RawTables, run_folder
from curata.operators import changes as change_ops
from curata.plans import gold, silver
from curata.session import prepare
from curata.sources.raw import RAW_SCHEMAS, stream_raw
from curata.streaming.batches import KeyedState

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


ROCKSDB_SETTINGS = {
    # Counting a store's rows, for progress reports alone, takes another lookup at each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition has up to four stores, and each would reserve disk space ahead of its data.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state off the JVM heap (only if nothing else is chosen)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for key, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- product state from the change log ---------------------------------------------------


def product_state(table: str, compact_every: int = 16) -> KeyedState:
    """Product state (tombstones and positions included), merge-on-read."""
    return KeyedState(table, fold_product_rows, change_ops.STATE_SCHEMA, compact_every)


def fold_product_rows(rows: DataFrame) -> DataFrame:
    return change_ops.fold_changes(rows)


def stream_product_changes(
    changes: DataFrame, state_table: str, checkpoint: str, available_now: bool = True,
    compact_every: int = 16,
) -> StreamingQuery:
    """Keep the product state table current from a stream of change-log rows."""
    state = product_state(state_table, compact_every)
    writer = changes.writeStream.foreachBatch(state.foreach_batch(change_ops.change_rows))
    return _start(writer, checkpoint, available_now)


# --- product history from the change log ---------------------------------------------------

CHANGE_SCHEMA = (
    "log_position bigint, product_id string, change_type string, source_ts timestamp, "
    "ingested_at timestamp, product_category_name string, product_weight_g string"
)


def one_row_per_change(rows: DataFrame) -> DataFrame:
    """Landing replays share a log position and are identical: keep one."""
    return rows.dropDuplicates(["log_position"])


def change_set(table: str, compact_every: int = 16) -> KeyedState:
    """Every change seen so far, once each, merge-on-read."""
    return KeyedState(table, one_row_per_change, CHANGE_SCHEMA, compact_every)


def stream_product_history(
    changes: DataFrame, table: str, checkpoint: str, available_now: bool = True,
    compact_every: int = 16,
) -> StreamingQuery:
    """Keep the change set current; the versioned history is derived from it on read."""
    state = change_set(table, compact_every)
    writer = changes.writeStream.foreachBatch(state.foreach_batch(lambda b: b))
    return _start(writer, checkpoint, available_now)


def read_product_history(spark: SparkSession, table: str) -> DataFrame:
    """Versions with validity intervals from the changes stored so far."""
    rows = change_set(table).read(spark)
    if rows is None:
        rows = spark.createDataFrame([], CHANGE_SCHEMA)
    return change_ops.history_versions(rows)


# --- running sales counts -------------------------------------------------------------------

COUNT_SCHEMA = "product_id string, total_sales bigint"


def largest_count(rows: DataFrame) -> DataFrame:
    """Counts only grow, so the newest count of a product is its largest one."""
    return rows.groupBy("product_id").agg(F.max("total_sales").alias("total_sales"))


def sales_counts(table: str, compact_every: int = 16) -> KeyedState:
    return KeyedState(table, largest_count, COUNT_SCHEMA, compact_every, one_source=True)


def stream_sales_counts(
    items: DataFrame, table: str, checkpoint: str, available_now: bool = True,
    compact_every: int = 16,
) -> StreamingQuery:
    """Running sales-line count per product over a stream of raw order lines.

    The counts live in Spark's checkpointed aggregation state; each micro-batch
    emits only the products whose count changed, merged into the table. A new
    checkpoint counts from zero, so it needs a new table; an existing one is refused.
    """
    counts = gold.sales_per_product(silver.sales_lines(silver.clean_order_items(items)))
    state = sales_counts(table, compact_every)
    writer = counts.writeStream.outputMode("update").foreachBatch(state.foreach_batch(lambda b: b))
    return _start(writer, checkpoint, available_now)


# --- Silver order lines ---------------------------------------------------------------------


def stream_items_to_silver(
    items: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean order lines as they land; rejected lines go to the quarantine partition."""
    tagged = silver.order_items_outcome(items).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    writer = tagged.writeStream.format("parquet").option("path", sink).partitionBy("outcome")
    return _start(writer, checkpoint, available_now)


def tagged_items_schema(spark: SparkSession):
    """Schema of the rows ``stream_items_to_silver`` stores (outcome included)."""
    empty = spark.createDataFrame([], RAW_SCHEMAS["raw_order_items"])
    return silver.order_items_outcome(empty).withColumn("outcome", F.lit("clean")).schema


def read_streamed_items(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame]:
    """(Silver lines, quarantined lines) committed so far by ``stream_items_to_silver``.

    The schema is declared, so a sink that has not received a file yet reads as
    empty.
    """
    stored = spark.read.schema(tagged_items_schema(spark)).parquet(sink)
    clean, rejected = (stored.where(F.col("outcome") == outcome) for outcome in ("clean", "quarantine"))
    return silver.clean_from_outcome(clean), silver.quarantine_from_outcome(rejected)


ORPHAN_SCHEMA = "review_id string, order_id string"


def read_review_orphans(spark: SparkSession, sink: str) -> DataFrame:
    """Orphan reviews appended so far (empty while none has been found)."""
    return spark.read.schema(ORPHAN_SCHEMA).parquet(sink).select("review_id", "order_id")


# --- review orphans ---------------------------------------------------------------------------


def stream_review_orphans(
    reviews: DataFrame, orders: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving reviews whose order is unknown to a violations table.

    The known order ids are stored once when the stream starts, so a micro-batch reads
    them alone and not all orders. A restart stores them anew.
    """
    spark = orders.sparkSession
    path = f"{run_folder(spark, 'known_orders')}/order_ids"
    known = silver.clean_orders(orders).select("order_id").where(F.col("order_id").isNotNull()).distinct()
    known.write.parquet(path)
    arrived = silver.clean_reviews(reviews).select("review_id", "order_id").where(F.col("order_id").isNotNull())
    flagged = arrived.join(spark.read.schema(known.schema).parquet(path), "order_id", "left_anti").select(*arrived.columns)
    writer = flagged.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, available_now)


# --- entry points -----------------------------------------------------------------------------


def run_until_caught_up(start: Callable[[], StreamingQuery], restarts: int = 1) -> None:
    """Consume everything available, then restart on the same checkpoint ``restarts`` times."""
    for _ in range(1 + restarts):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def run_products_stream_changes(spark: SparkSession, root: str) -> DataFrame:
    """Catch the product state stream up, restart once, read the live rows."""
    prepare(spark)
    folder = run_folder(spark, "products_stream")
    table, ckpt = f"{folder}/products_state", f"{folder}/_checkpoint"
    run_until_caught_up(
        lambda: stream_product_changes(stream_raw(spark, root, "product_changes"), table, ckpt)
    )
    state = product_state(table).read(spark)
    if state is None:
        return spark.createDataFrame([], change_ops.STATE_SCHEMA).select(*change_ops.CURRENT_COLUMNS)
    return change_ops.live_rows(state)


def run_stream_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Catch the change-set stream up, restart once, read the versions."""
    prepare(spark)
    folder = run_folder(spark, "product_history")
    table, ckpt = f"{folder}/product_changes", f"{folder}/_checkpoint"
    run_until_caught_up(
        lambda: stream_product_history(stream_raw(spark, root, "product_changes"), table, ckpt)
    )
    return read_product_history(spark, table)


def run_stream_sales_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catch the running sales counts up, restart once, read them."""
    prepare(spark)
    _use_rocksdb_state(spark)
    folder = run_folder(spark, "sales_counts")
    table, ckpt = f"{folder}/sales_counts", f"{folder}/_checkpoint"
    run_until_caught_up(
        lambda: stream_sales_counts(stream_raw(spark, root, "raw_order_items"), table, ckpt)
    )
    counts = sales_counts(table).read(spark)
    if counts is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return counts.select("product_id", F.col("total_sales").cast("bigint"))


def run_stream_items_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Catch the Silver order-line stream up, restart once, read the clean lines."""
    prepare(spark)
    folder = run_folder(spark, "items_stream")
    sink, ckpt = f"{folder}/order_items", f"{folder}/_checkpoint"
    run_until_caught_up(
        lambda: stream_items_to_silver(stream_raw(spark, root, "raw_order_items"), sink, ckpt)
    )
    clean, _ = read_streamed_items(spark, sink)
    return clean


def run_stream_review_fk_check(spark: SparkSession, root: str) -> DataFrame:
    """Catch the review check stream up, restart once, read the orphans."""
    prepare(spark)
    raw = RawTables(spark, root)
    folder = run_folder(spark, "review_fk")
    sink, ckpt = f"{folder}/review_orphans", f"{folder}/_checkpoint"
    run_until_caught_up(
        lambda: stream_review_orphans(stream_raw(spark, root, "raw_reviews"), raw.orders, sink, ckpt)
    )
    return read_review_orphans(spark, sink)


# --- command line -----------------------------------------------------------------------------

STREAMS = {
    # name: (Raw table streamed, starter taking (stream, spark, raw_root, target, checkpoint, now))
    "product_state": (
        "product_changes",
        lambda s, spark, root, target, ckpt, now: stream_product_changes(s, target, ckpt, now),
    ),
    "product_history": (
        "product_changes",
        lambda s, spark, root, target, ckpt, now: stream_product_history(s, target, ckpt, now),
    ),
    "sales_counts": (
        "raw_order_items",
        lambda s, spark, root, target, ckpt, now: stream_sales_counts(s, target, ckpt, now),
    ),
    "silver_order_items": (
        "raw_order_items",
        lambda s, spark, root, target, ckpt, now: stream_items_to_silver(s, target, ckpt, now),
    ),
    "review_orphans": (
        "raw_reviews",
        lambda s, spark, root, target, ckpt, now: stream_review_orphans(
            s, RawTables(spark, root).orders, target, ckpt, now
        ),
    ),
}


def main(argv: list[str] | None = None) -> int:
    """Run one stream: ``python -m curata.streaming.jobs NAME RAW_ROOT TARGET CHECKPOINT``.

    Without ``--available-now`` the query runs until stopped, one micro-batch a
    minute; with it, the query consumes what has landed and exits. Restarting on
    the same checkpoint resumes where the last run stopped.
    """
    parser = argparse.ArgumentParser(prog="curata.streaming.jobs", description=main.__doc__)
    parser.add_argument("name", choices=sorted(STREAMS))
    parser.add_argument("raw_root")
    parser.add_argument("target")
    parser.add_argument("checkpoint")
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    spark = prepare(SparkSession.builder.appName(f"stream-{args.name}").getOrCreate())
    if args.name == "sales_counts":
        _use_rocksdb_state(spark)
    table, start = STREAMS[args.name]
    stream = stream_raw(spark, args.raw_root, table, args.max_files_per_trigger)
    query = start(stream, spark, args.raw_root, args.target, args.checkpoint, args.available_now)
    query.awaitTermination()
    return 0 if query.exception() is None else 1


if __name__ == "__main__":
    raise SystemExit(main())

"""Reviews whose order never arrives, while reviews and orders both stream in.

A review may land before its order. It is therefore joined with all orders that land until
``max_wait`` after it, and reported only if none came: a stream-stream outer join, whose
watermark is the time up to which everything that landed has been read.

A row's time is that of the file it landed in, not that at which a batch happens to read
it (which stands in only where a file carries no time). After a stop, a review and its order are thus as far apart as they landed, however long
the backlog is and in whatever portions it is read.

Watermarks only move with rows, so the last reviews would wait for ever if nothing landed
after them. Each run therefore adds a tick to a small table, the clock, which both sides of
the join read as well, but never before anything that landed earlier: a run whose batches
hold a limited number of files adds it only when it has read all that has landed.

Order ids stay in the join's state for good, since a review may come long after its order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curata.jobs.common import run_folder
from curata.plans import silver
from curata.plans.gold import instant_literal
from curata.session import prepare
from curata.sources import fs
from curata.sources.raw import stream_raw
from curata.streaming.jobs import _start, _use_rocksdb_state, read_review_orphans

DEFAULT_WAIT = dt.timedelta(days=30)
# Files may turn up so much later than the time they carry, as when clocks differ.
DEFAULT_DELAY = dt.timedelta(minutes=10)

_CLOCK = "landed_at timestamp"


def _seconds(span: dt.timedelta) -> str:
    return f"{int(span.total_seconds())} seconds"


def _with_ticks(rows: DataFrame, clock: DataFrame, kind: str, delay: dt.timedelta) -> DataFrame:
    """``rows`` and the clock's ticks, with a watermark on the time they landed.

    Ticks get a kind that the other side of the join never has, so they match nothing. It
    holds their time as well: were it constant, Spark would see that and not even read them.
    """
    at = F.col("landed_at").cast("string")
    ticks = clock.select(*(at.alias(c) for c in rows.columns), F.concat(F.lit(f"{kind} "), at).alias("kind"), "landed_at")
    written = F.col("_metadata.file_modification_time")
    landed = rows.select(
        *rows.columns, F.lit("row").alias("kind"),
        F.when(F.unix_micros(written) > 0, written).otherwise(F.current_timestamp()).alias("landed_at"),
    )
    return landed.union(ticks).withWatermark("landed_at", _seconds(delay))


def stream_unmatched_reviews(
    reviews: DataFrame, orders: DataFrame, clock: DataFrame, sink: str, checkpoint: str,
    max_wait: dt.timedelta = DEFAULT_WAIT, delay: dt.timedelta = DEFAULT_DELAY, available_now: bool = True,
) -> StreamingQuery:
    """Append each review with an order id that no order had by ``max_wait`` after it.

    ``reviews`` and ``orders`` are streams of landed files, ``clock`` one of ticks.
    """
    waiting = silver.clean_reviews(reviews).select("review_id", "order_id").where(F.col("order_id").isNotNull())
    known = orders.select("order_id").where(F.col("order_id").isNotNull())
    r = _with_ticks(waiting, clock, "reviews", delay).alias("r")
    o = _with_ticks(known, clock, "orders", delay).alias("o")
    in_time = F.col("o.landed_at") <= F.col("r.landed_at") + F.expr(f"INTERVAL {_seconds(max_wait)}")
    same = (F.col("r.order_id") == F.col("o.order_id")) & (F.col("r.kind") == F.col("o.kind"))
    # Named by both sides, as a filter on the reviews alone would be moved below their watermark and hold the ticks back.
    kind = F.coalesce("o.kind", "r.kind")
    overdue = r.join(o, same & in_time, "left").where(F.col("o.order_id").isNull() & (kind == "row"))
    writer = overdue.select("r.review_id", "r.order_id").writeStream.format("parquet").option("path", sink)
    return _start(writer.outputMode("append"), checkpoint, available_now)


def tick(spark: SparkSession, clock: str, at: dt.datetime | Column) -> None:
    """Say that everything that landed until ``at`` has been read."""
    instant = at if isinstance(at, Column) else instant_literal(at)
    spark.range(1).select(instant.alias("landed_at")).coalesce(1).write.mode("append").parquet(clock)


def report_unmatched_reviews(
    spark: SparkSession, root: str, table: str, now: dt.datetime | None = None,
    max_wait: dt.timedelta = DEFAULT_WAIT, delay: dt.timedelta = DEFAULT_DELAY, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read what has landed, report the reviews that are overdue by ``now``, and return all reports so far.

    Made to be run again and again, say every hour, with the same folder ``table``, which
    holds the reports, the clock and the checkpoint.
    """
    _use_rocksdb_state(prepare(spark))
    now = now or dt.datetime.now(dt.timezone.utc)
    sink, clock = f"{table}/reports", f"{table}/clock"
    if max_files_per_trigger and not fs.exists(spark, clock):
        tick(spark, clock, dt.datetime(1970, 1, 1))  # a stream needs a folder to watch
    # Every batch opens and stores the whole state, so they are few: without a limit, one reads all files and the tick.
    for at in (None, now) if max_files_per_trigger else (now,):
        if at:
            tick(spark, clock, at)
        query = stream_unmatched_reviews(
            *(stream_raw(spark, root, name, max_files_per_trigger) for name in ("raw_reviews", "raw_orders")),
            spark.readStream.schema(_CLOCK).parquet(clock), sink, f"{table}/checkpoint", max_wait, delay,
        )
        query.awaitTermination()
    return read_review_orphans(spark, sink)


def run_stream_unmatched_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Read both tables as streams, and again when the wait for the last review is over."""
    table = run_folder(spark, "unmatched_reviews")
    report_unmatched_reviews(spark, root, table)
    later = dt.datetime.now(dt.timezone.utc) + DEFAULT_WAIT + 2 * DEFAULT_DELAY
    return report_unmatched_reviews(spark, root, table, later)

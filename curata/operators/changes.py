"""Folding an inventory change log into current and historical product tables.

A change is identified by its ``log_position``; rows sharing a position are
landing replays of one change. For each product the change with the highest
position wins, whatever the order in which rows landed. A winning ``DELETE``
keeps a tombstone (the product id with its position and ``deleted = true``) in
the state so that an older change arriving later can never revive the row.

Folding is ``groupBy(product_id).agg(max_by(struct, log_position))``: a
declarative aggregate with a map-side partial step, so a product that changes
very often is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE_VALUE_COLUMNS = [
    "product_category_name", "product_weight_g", "last_change_at", "log_position", "deleted",
]
STATE_COLUMNS = ["product_id", *STATE_VALUE_COLUMNS]
STATE_SCHEMA = (
    "product_id string, product_category_name string, product_weight_g string, "
    "last_change_at timestamp, log_position bigint, deleted boolean"
)
CURRENT_COLUMNS = [
    "product_id", "product_category_name", "product_weight_g", "last_change_at", "log_position",
]


def is_delete() -> Column:
    return F.col("change_type") == F.lit("DELETE")


def change_rows(changes: DataFrame) -> DataFrame:
    """Change-log rows in state shape (a DELETE becomes a tombstone)."""
    return changes.select(
        "product_id",
        "product_category_name",
        "product_weight_g",
        F.col("source_ts").alias("last_change_at"),
        "log_position",
        is_delete().alias("deleted"),
    )


def fold_changes(changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Latest change per product over ``state`` plus a batch of changes.

    Both inputs are in state shape. The result keeps tombstones; the outcome does
    not depend on row order, batch split or replays.
    """
    rows = changes if state is None else state.select(*STATE_COLUMNS).unionByName(changes)
    latest = rows.groupBy("product_id").agg(
        F.max_by(F.struct(*STATE_VALUE_COLUMNS), F.col("log_position")).alias("s")
    )
    return latest.select("product_id", *[F.col(f"s.{c}").alias(c) for c in STATE_VALUE_COLUMNS])


def live_rows(state: DataFrame) -> DataFrame:
    """Current products: state rows that are not tombstones."""
    return state.where(~F.col("deleted")).select(*CURRENT_COLUMNS)


def changes_until(changes: DataFrame, instant: Column) -> DataFrame:
    """Changes committed at or before ``instant`` (pushed into the scan)."""
    return changes.where(F.col("source_ts") <= instant)


def history_versions(changes: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """One version per non-DELETE change with its validity interval.

    ``valid_to`` is the commit time of the product's next change by position (of
    any type), NULL for the latest. A plain window partitioned by product would
    put every change of a hot product into one task. Instead positions are cut
    into fixed ranges of ``bucket_size``: the next change is found inside each
    (product, range) group, and only the last change of a group looks up the
    first change of the product's next non-empty range, through a small
    per-group table. No task ever holds more than one range of one product.
    """
    one_per_change = changes.dropDuplicates(["log_position"]).withColumn(
        "bucket", F.floor(F.col("log_position") / F.lit(bucket_size))
    )
    in_bucket = Window.partitionBy("product_id", "bucket").orderBy("log_position")
    with_next = one_per_change.withColumn("next_in_bucket", F.lead("source_ts").over(in_bucket))
    firsts = with_next.groupBy("product_id", "bucket").agg(
        F.min_by("source_ts", "log_position").alias("first_ts")
    )
    across = Window.partitionBy("product_id").orderBy("bucket")
    following = firsts.select(
        "product_id", "bucket", F.lead("first_ts").over(across).alias("next_bucket_first")
    )
    return (
        with_next.where(~is_delete())
        .join(following, ["product_id", "bucket"], "left")
        .select(
            "log_position",
            "product_id",
            "product_category_name",
            "product_weight_g",
            F.col("source_ts").alias("valid_from"),
            F.coalesce("next_in_bucket", "next_bucket_first").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def change_log_audit(changes: DataFrame, late_after_seconds: int = 24 * 3600) -> DataFrame:
    """One-row health report of the change log.

    Replays are collapsed first (one row per position with its copy count), then
    one aggregate computes every figure. ``updates_without_insert`` counts
    UPDATE changes whose product has no INSERT at a lower position; the first
    INSERT position per product comes from a per-product aggregate joined back.
    Products are counted at their first change, not as distinct values: nothing
    after the join needs a product's changes together, so a very active product
    can be split over tasks.
    """
    per_change = changes.groupBy("log_position").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("product_id").alias("product_id"),
        F.first("change_type").alias("change_type"),
        F.first("source_ts").alias("source_ts"),
        F.first("ingested_at").alias("ingested_at"),
    )
    firsts = per_change.groupBy("product_id").agg(
        F.min("log_position").alias("first_change"),
        F.min(F.when(F.col("change_type") == "INSERT", F.col("log_position"))).alias("first_insert"),
    )
    lag = F.unix_micros("ingested_at") - F.unix_micros("source_ts")
    update_without_insert = (F.col("change_type") == "UPDATE") & (
        F.col("first_insert").isNull() | (F.col("first_insert") > F.col("log_position"))
    )
    return per_change.join(firsts, "product_id", "left").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("changes"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("replayed_rows"),
        F.count_if(lag > F.lit(late_after_seconds * 1_000_000)).alias("late_changes"),
        F.count_if(F.col("change_type") == "DELETE").alias("deletes"),
        F.count_if(F.col("log_position") == F.col("first_change")).alias("products"),
        F.count_if(update_without_insert).alias("updates_without_insert"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("changes").cast("bigint"),
        F.coalesce("replayed_rows", F.lit(0)).cast("bigint").alias("replayed_rows"),
        F.col("late_changes").cast("bigint"),
        F.col("deletes").cast("bigint"),
        F.col("products").cast("bigint"),
        F.col("updates_without_insert").cast("bigint"),
    )

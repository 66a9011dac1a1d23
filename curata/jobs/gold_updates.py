"""Gold kept current from new order lines and product changes alone.

The stored table has one row for each product ever named: its sales so far, its latest
change, and how often it was updated. A batch counts its lines and folds its changes, adds
the stored rows of the products it names, and stores these products anew; no other product
is read or written. The replenishment table is a view of the stored rows, so products that
are deleted, or whose weight is unusable for a while, keep their sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.jobs.common import run_folder
from curata.operators import changes as change_ops
from curata.plans import gold, silver
from curata.streaming.batches import KeyedState

PARTS = 64  # folders of the stored table; a batch opens those that hold its products

_VERSION = ("log_position", "deleted", "product_weight_g")
_VALUES = ("updates", "total_sales", "version", "updated_at")
_SCHEMA = (
    "part int, product_id string, updates bigint, total_sales bigint, "
    "version struct<log_position:bigint,deleted:boolean,product_weight_g:string>, updated_at timestamp"
)


def _latest(rows: DataFrame) -> DataFrame:
    found = rows.groupBy("part", "product_id").agg(F.max_by(F.struct(*_VALUES), "updates").alias("row"))
    return found.select("part", "product_id", *(F.col(f"row.{c}").alias(c) for c in _VALUES))


def sales_state(table: str, compact_every: int = 16) -> KeyedState:
    return KeyedState(table, _latest, _SCHEMA, compact_every, split_by="part")


def _part(product_id: Column) -> Column:
    return F.pmod(F.xxhash64(product_id), F.lit(PARTS)).cast("int")


def update_replenishment(
    spark: SparkSession, items: DataFrame, changes: DataFrame, table: str, batch_id: int,
    as_of: dt.datetime | str | None = None, compact_every: int = 16,
) -> bool:
    """Apply a batch of raw order lines and product changes; False if it was applied before.

    Batches are numbered in the order they are applied. Their rows may come in any order.
    """
    counts = gold.sales_per_product(silver.sales_lines(silver.clean_order_items(items)))
    latest = change_ops.fold_changes(change_ops.change_rows(changes))
    named = counts.select("product_id", "total_sales", F.lit(None).alias("version")).union(
        latest.select("product_id", F.lit(0).alias("total_sales"), F.struct(*_VERSION).alias("version"))
    ).select(_part(F.col("product_id")).alias("part"), "product_id", F.lit(0).cast("long").alias("updates"), "total_sales", "version")
    path = f"{run_folder(spark, 'gold_batch')}/named"
    named.write.parquet(path)
    named = spark.read.schema(named.schema).parquet(path)

    state = sales_state(table, compact_every)
    stored = state.read(spark)
    if stored is not None:
        parts = [r["part"] for r in named.select("part").distinct().collect()]  # PARTS at most
        known = stored.where(F.col("part").isin(parts)).join(named.select("product_id").distinct(), "product_id", "left_semi")
        named = named.unionByName(known.select(*named.columns))
    updated = named.groupBy("part", "product_id").agg(
        (F.max("updates") + 1).alias("updates"), F.sum("total_sales").alias("total_sales"), F.max("version").alias("version"),
    ).withColumn("updated_at", gold.instant_literal(gold.as_of_instant(as_of)))
    return state.apply(spark, updated, batch_id)


def read_replenishment(spark: SparkSession, table: str) -> DataFrame:
    """The replenishment table after all batches so far."""
    rows = sales_state(table).read(spark)
    if rows is None:
        rows = spark.createDataFrame([], _SCHEMA)
    live = rows.where(~F.col("version.deleted") & (F.col("total_sales") > 0)).withColumn(
        "weight_g", gold.number("version.product_weight_g")
    )
    return gold.rated(gold.eligible_inventory(live, ("total_sales", "updated_at")), F.col("updated_at"))

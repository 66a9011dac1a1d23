"""Ingestion jobs: Raw snapshots, seed lookups and incremental Silver merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.jobs.common import RawTables, run_folder
from curata.plans import silver
from curata.sources import tables as store
from curata.sources.seeds import CATEGORY_SEED_SCHEMA, load_csv
from curata.streaming.batches import KeyedState


def land_snapshot(source: DataFrame, raw_table: str) -> store.Staged:
    """Copy a source relation into the Raw store as a full replacement.

    The source is read in parallel partitions and written unchanged (same
    columns, order and types, no casts); the previous snapshot stays current
    until the new one is complete.
    """
    return store.replace_table(source, raw_table)


def run_land_raw_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the landed order lines into the Raw store as a new snapshot and read it back."""
    source = RawTables(spark, root).items
    table = f"{run_folder(spark, 'raw_store')}/raw_order_items"
    staged = land_snapshot(source, table)
    return store.read_version(spark, table, staged.version, source.schema)


def load_category_lookup(spark: SparkSession, csv_path: str, lookup_table: str) -> DataFrame:
    """Read the category seed CSV with its declared schema and store the lookup."""
    seed = load_csv(spark, csv_path, CATEGORY_SEED_SCHEMA)
    staged = store.replace_table(seed, lookup_table)
    return store.read_version(spark, lookup_table, staged.version, CATEGORY_SEED_SCHEMA)


# --- incremental Silver order lines -------------------------------------------------------

ITEM_KEY = ["order_id", "item_number"]
ITEM_STATE_SCHEMA = (
    "order_id string, item_number string, product_id string, seller_id string, "
    "price double, freight double, ship_by timestamp, applied_batch bigint"
)


def latest_batch_per_key(rows: DataFrame) -> DataFrame:
    """For each (order_id, item_number), the row from the latest batch holding it."""
    values = [c for c in silver.CLEAN_ORDER_ITEM_COLUMNS if c not in ITEM_KEY] + ["applied_batch"]
    latest = rows.groupBy(*ITEM_KEY).agg(
        F.max_by(F.struct(*values), F.col("applied_batch")).alias("s")
    )
    return latest.select(*ITEM_KEY, *[F.col(f"s.{c}").alias(c) for c in values])


def items_state(table: str, compact_every: int = 16) -> KeyedState:
    return KeyedState(table, latest_batch_per_key, ITEM_STATE_SCHEMA, compact_every)


def upsert_items_batch(
    spark: SparkSession, raw_batch: DataFrame, state_table: str, batch_id: int,
    compact_every: int = 16,
) -> bool:
    """Clean one batch of raw lines and merge it into the stored Silver table.

    A key's row from a later batch replaces the earlier one; inside one batch
    one row per key is kept. Each applied batch is recorded by its commit, so
    re-running a batch after a stop changes nothing; returns False then.
    """
    rows = (
        silver.clean_order_items(raw_batch)
        .dropDuplicates(ITEM_KEY)
        .withColumn("applied_batch", F.lit(batch_id).cast("bigint"))
    )
    return items_state(state_table, compact_every).apply(spark, rows, batch_id)


def read_items_state(spark: SparkSession, state_table: str) -> DataFrame:
    state = items_state(state_table).read(spark)
    if state is None:
        return spark.createDataFrame([], ITEM_STATE_SCHEMA).select(*silver.CLEAN_ORDER_ITEM_COLUMNS)
    return state.select(*silver.CLEAN_ORDER_ITEM_COLUMNS)

"""Silver jobs: each takes ``(spark, raw_root)`` and returns a Silver dataset.

Jobs whose dataset is a plain view return the lazy plan. Jobs that must store
or publish (order lines with their quarantine, validated sales, the curated
layer) write versioned tables under a fresh run folder of the shared root and
return what was stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.jobs.common import (
    CURATED_SCHEMA,
    RawTables,
    curated_location,
    run_concurrently,
    run_folder,
)
from curata.plans import silver
from curata.sources.buckets import buckets_for, store_in_buckets
from curata.sources.tables import publish_view, replace_table


def store_order_items(items: DataFrame, table: str):
    """Clean and quarantine raw order lines in one scan and one write.

    The tagged lines are stored partitioned by outcome, so the Silver table and
    its quarantine sit side by side in one version of one table.
    """
    tagged = silver.order_items_outcome(items).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    return replace_table(tagged, table, partition_by=["outcome"])


def _view_body(staged, select: str, outcome: str, empty_schema: T.StructType) -> str:
    """SQL of a view over one outcome of a stored, outcome-partitioned version.

    A version written from no rows has no files (and so no schema to read); its
    views are typed empty relations instead.
    """
    if staged.rows == 0:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in empty_schema)
        return f"SELECT {nulls} WHERE false"
    return f"SELECT {select} FROM parquet.`{staged.path}` WHERE outcome = '{outcome}'"


def _publish(spark: SparkSession, bodies: dict[str, str]) -> dict[str, DataFrame]:
    """Create or replace curated views; returns the rows of these bodies.

    A view may soon show another run's data, so callers read what they stored.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CURATED_SCHEMA} LOCATION '{curated_location(spark)}'")
    for name, body in bodies.items():
        spark.sql(f"CREATE OR REPLACE VIEW {CURATED_SCHEMA}.{name} AS {body}")
    return {name: spark.sql(body) for name, body in bodies.items()}


def _publish_order_items(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Store Silver lines and their quarantine in one pass; publish both views."""
    raw = RawTables(spark, root)
    staged = store_order_items(raw.items, f"{run_folder(spark, 'order_items')}/order_items")
    return _publish(spark, {
        "clean_order_items": _view_body(
            staged, "order_id, item_number, product_id, seller_id, price_value AS price, freight, ship_by",
            "clean", silver.clean_order_items(raw.items).schema,
        ),
        "quarantine_order_items": _view_body(
            staged, f"{', '.join(silver.ORDER_ITEM_RAW_COLUMNS)}, reason", "quarantine",
            silver.quarantine_order_items(raw.items).schema,
        ),
    })


def run_clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Store and publish Silver lines and their quarantine; read the good lines."""
    return _publish_order_items(spark, root)["clean_order_items"]


def run_quarantine_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Store and publish Silver lines and their quarantine; read the rejected lines."""
    return _publish_order_items(spark, root)["quarantine_order_items"]


def run_typed_order_items(spark: SparkSession, root: str) -> DataFrame:
    """All raw lines with numeric price and freight."""
    return silver.typed_order_items(RawTables(spark, root).items)


def run_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales at order-line grain."""
    return silver.sales_lines(silver.clean_order_items(RawTables(spark, root).items))


def run_validated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store validated sales with malformed rows quarantined, publish the view."""
    raw = RawTables(spark, root)
    checked = silver.validated_sales_checked(raw.orders, raw.items, raw.payments).withColumn(
        "outcome", F.when(F.col("bad_columns").isNull(), "valid").otherwise("error")
    )
    # Valid rows need only their typed values; the raw text stays on error rows.
    texts = [c for c in checked.columns if c.endswith("_text")]
    checked = checked.select(
        *[F.when(F.col("outcome") == "error", F.col(c)).alias(c) if c in texts else F.col(c)
          for c in checked.columns]
    )
    staged = replace_table(checked, f"{run_folder(spark, 'validated_sales')}/validated_sales",
                           partition_by=["outcome"])
    valid_schema = checked.select(*silver.VALIDATED_SALES_COLUMNS).schema
    return _publish(spark, {
        "validated_sales": _view_body(
            staged, ", ".join(silver.VALIDATED_SALES_COLUMNS), "valid", valid_schema
        ),
        "validated_sales_errors": _view_body(staged, "*", "error", checked.schema),
    })["validated_sales"]


def store_order_tables(raw: RawTables, buckets: int | None = None) -> dict[str, DataFrame]:
    """Orders, lines and payments, distinct and typed, in buckets by ``order_id``.

    The views ``orders_by_order``, ``items_by_order`` and ``payments_by_order`` of the curated
    schema show the latest tables; joins of them on ``order_id`` need no shuffle. Each run
    stores tables of its own, so that readers of earlier ones are not disturbed.
    """
    spark = raw.spark
    buckets = buckets or buckets_for(raw.orders, raw.items, raw.payments)
    inputs = silver.sales_inputs(raw.orders, raw.items, raw.payments)
    folder, run = run_folder(spark, "by_order"), uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CURATED_SCHEMA} LOCATION '{curated_location(spark)}'")
    named = dict(zip(("orders_by_order", "items_by_order", "payments_by_order"), inputs))
    stored = run_concurrently({
        name: lambda name=name, df=df: store_in_buckets(
            df, f"{CURATED_SCHEMA}.{name}_{run}", f"{folder}/{name}", "order_id", buckets
        )
        for name, df in named.items()
    })
    _publish(spark, {name: f"SELECT * FROM {CURATED_SCHEMA}.{name}_{run}" for name in named})
    return stored


def run_sales_by_order_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Validated sales, joined from tables stored in buckets by order."""
    return silver.good_sales(silver.joined_sales(*store_order_tables(RawTables(spark, root)).values()))


def run_clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with a numeric weight."""
    return silver.clean_products(RawTables(spark, root).products)


def run_clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with a numeric amount."""
    return silver.clean_payments(RawTables(spark, root).payments)


def run_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a parsed purchase time."""
    return silver.clean_orders(RawTables(spark, root).orders)


def run_typed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with an integer score and a parsed creation time."""
    return silver.typed_reviews(RawTables(spark, root).reviews)


def run_clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that have an id, as landed."""
    return silver.clean_reviews(RawTables(spark, root).reviews)


def run_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """The five customer columns, unfiltered."""
    return silver.customer_profile(RawTables(spark, root).customers)


def run_clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers that have an id, as landed."""
    return silver.clean_customers(RawTables(spark, root).customers)


def run_typed_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation with exact decimal coordinates."""
    return silver.typed_geolocation(RawTables(spark, root).geolocation)


def run_silver_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation as landed."""
    return silver.silver_geolocation(RawTables(spark, root).geolocation)


def run_dedupe_raw_replays(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw orders (all columns compared, NULL equal to NULL)."""
    return RawTables(spark, root).orders.distinct()


def silver_views(raw: RawTables) -> dict[str, DataFrame]:
    """Every Silver dataset of the curated layer, by view name."""
    clean_items = silver.clean_order_items(raw.items)
    return {
        "clean_order_items": clean_items,
        "validated_sales": silver.validated_sales(raw.orders, raw.items, raw.payments),
        "typed_reviews": silver.typed_reviews(raw.reviews),
        "typed_geolocation": silver.typed_geolocation(raw.geolocation),
        "customer_profile": silver.customer_profile(raw.customers),
        "clean_customers": silver.clean_customers(raw.customers),
        "clean_reviews": silver.clean_reviews(raw.reviews),
        "silver_geolocation": silver.silver_geolocation(raw.geolocation),
        "clean_payments": silver.clean_payments(raw.payments),
        "clean_orders": silver.clean_orders(raw.orders),
        "typed_order_items": silver.typed_order_items(raw.items),
        "clean_products": silver.clean_products(raw.products),
        "sales_lines": silver.sales_lines(clean_items),
    }


def publish_curated_views(spark: SparkSession, raw: RawTables, warehouse: str) -> DataFrame:
    """Store every Silver dataset and create or replace its curated view.

    Each view names its stored version, so it outlives the session's temporary
    views; publishing again stores new versions and re-points the views. Returns
    one row per view with the rows written (counted during the write).
    """
    location = curated_location(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CURATED_SCHEMA} LOCATION '{location}'")
    views = silver_views(raw)
    tasks = {
        name: (lambda df=df, name=name: replace_table(df, f"{warehouse}/silver/{name}"))
        for name, df in views.items() if name != "sales_lines"
    }
    staged = run_concurrently(tasks)
    for name, st in staged.items():
        publish_view(spark, CURATED_SCHEMA, name, st.path, location)
    # Sales lines are columns of the clean order lines, so they are not stored again.
    lines = staged["sales_lines"] = staged["clean_order_items"]
    publish_view(spark, CURATED_SCHEMA, "sales_lines", lines.path, location, ", ".join(views["sales_lines"].columns))
    rows = [(name, staged[name].rows) for name in views]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def run_publish_curated_views(spark: SparkSession, root: str) -> DataFrame:
    """Store and publish every Silver view; rows per view."""
    return publish_curated_views(spark, RawTables(spark, root), run_folder(spark, "curated"))

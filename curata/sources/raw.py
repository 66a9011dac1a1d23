"""Declared schemas of the Raw landing tables and their readers.

Raw tables keep the operational schema: ids and most values are text, a few
counters are integers, and the change log carries UTC timestamps. Schemas are
declared here and passed to every read; nothing is inferred from the files.

A Raw root holds one dataset per table, named ``<table>.parquet`` (a single file
or a folder of files) or after another format. Tables and views of the catalog can
be read by name instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.sources.fs import is_dir

S, L, TS = T.StringType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_estimated_delivery_date", S),
    ),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("price", S), ("freight_value", S), ("shipping_limit_date", S),
    ),
    "raw_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", S),
    ),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_weight_g", S),
        ("product_photos_qty", L),
    ),
    "product_changes": _schema(
        ("log_position", L), ("product_id", S), ("change_type", S), ("source_ts", TS),
        ("ingested_at", TS), ("product_category_name", S), ("product_weight_g", S),
    ),
    "raw_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "raw_geolocation": _schema(("zip_code", S), ("lat", S), ("lng", S), ("city", S), ("state", S)),
    "category_translation": _schema(("category_name", S), ("category_name_english", S)),
}

# The Raw tables that the profiling audits walk, in report order.
PROFILED_TABLES = (
    "raw_orders", "raw_order_items", "raw_payments", "raw_products",
    "raw_reviews", "raw_customers", "raw_geolocation",
)


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(
    spark: SparkSession, root: str, table: str, file_format: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read one Raw table with its declared schema from ``<root>/<table>.<file_format>``."""
    reader = spark.read.format(file_format).options(**(options or {})).schema(RAW_SCHEMAS[table])
    return reader.load(f"{root.rstrip('/')}/{table}.{file_format}")


def read_named(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read the catalog table or view ``name`` as the Raw table ``table``, in its declared types."""
    return spark.read.table(name).select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[table]])


def stream_raw(
    spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one Raw table as a stream of newly landed files.

    A folder landing (``<table>.parquet/part-*.parquet``) is watched directly;
    a single-file landing is picked out of the root folder by name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = raw_path(root, table)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)

"""Shared plumbing of the job entry points."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from curata.session import new_run_folder, prepare, shared_root
from curata.sources.raw import read_named, read_raw

CURATED_SCHEMA = "curated"


class RawTables:
    """The Raw landings, each read with its declared schema.

    Tables that ``names`` maps to a catalog table or view are read from there, all
    others from files of ``file_format`` under ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str = "", names: dict[str, str] | None = None,
        file_format: str = "parquet", options: dict[str, str] | None = None,
    ):
        self.spark = prepare(spark)
        self.root, self.names = root, names or {}
        self.file_format, self.options = file_format, options

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.names:
            return read_named(self.spark, table, self.names[table])
        return read_raw(self.spark, self.root, table, self.file_format, self.options)

    @property
    def orders(self) -> DataFrame:
        return self["raw_orders"]

    @property
    def items(self) -> DataFrame:
        return self["raw_order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["raw_payments"]

    @property
    def products(self) -> DataFrame:
        return self["raw_products"]

    @property
    def changes(self) -> DataFrame:
        return self["product_changes"]

    @property
    def reviews(self) -> DataFrame:
        return self["raw_reviews"]

    @property
    def customers(self) -> DataFrame:
        return self["raw_customers"]

    @property
    def geolocation(self) -> DataFrame:
        return self["raw_geolocation"]

    @property
    def categories(self) -> DataFrame:
        return self["category_translation"]


def run_folder(spark: SparkSession, label: str) -> str:
    """Fresh folder for one run's stored tables under the shared root."""
    return new_run_folder(spark, label)


def curated_location(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/{CURATED_SCHEMA}.db"


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent Spark actions from several driver threads.

    Each task is a zero-argument callable; Spark schedules the resulting jobs
    side by side, so small writes do not leave the cluster idle.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

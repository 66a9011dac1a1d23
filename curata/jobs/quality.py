"""Data-quality and profiling jobs over the Raw tables and their Silver views."""

from __future__ import annotations

import sys
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.jobs.common import RawTables, run_folder
from curata.plans import gold, profiling, quality, silver
from curata.plans.outliers import geolocation_outliers
from curata.sources.raw import PROFILED_TABLES


def run_item_totals_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First n lines with price plus freight, to eyeball the casts."""
    return quality.item_totals_preview(silver.typed_order_items(RawTables(spark, root).items), n)


def run_row_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row with the sizes of the orders, order-line and payment views."""
    raw = RawTables(spark, root)
    return quality.row_counts_wide({
        "total_orders": silver.clean_orders(raw.orders),
        "total_items": silver.typed_order_items(raw.items),
        "total_payments": silver.clean_payments(raw.payments),
    })


# Source domain and owning team of each curated view, as catalogued.
VIEW_LABELS = {
    "clean_customers": ("marketing_db", "logistics"),
    "clean_reviews": ("marketing_db", None),
    "silver_geolocation": ("marketing_db", None),
    "clean_payments": ("transactions_db", None),
    "clean_orders": ("transactions_db", "operations"),
    "validated_sales": ("transactions_db", None),
    "clean_products": ("inventory_db", "inventory_team"),
}


def run_row_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Size of each curated view with its source domain and owner."""
    raw = RawTables(spark, root)
    views = {
        "clean_customers": silver.clean_customers(raw.customers),
        "clean_reviews": silver.clean_reviews(raw.reviews),
        "silver_geolocation": silver.silver_geolocation(raw.geolocation),
        "clean_payments": silver.clean_payments(raw.payments),
        "clean_orders": silver.clean_orders(raw.orders),
        "validated_sales": silver.validated_sales_lines(raw.orders, raw.items, raw.payments),
        "clean_products": silver.clean_products(raw.products),
    }
    return quality.row_counts_long(
        {n: (df, *VIEW_LABELS[n]) for n, df in views.items()}, {"validated_sales": F.sum("sales_rows")}
    )


def run_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing purchase times, prices and amounts over the order fan-out."""
    raw = RawTables(spark, root)
    return quality.null_audit(
        silver.clean_orders(raw.orders), silver.typed_order_items(raw.items),
        silver.clean_payments(raw.payments),
    )


def run_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sum, mean and maximum line price."""
    return quality.price_stats(silver.typed_order_items(RawTables(spark, root).items))


def run_orphan_item_orders(spark: SparkSession, root: str) -> DataFrame:
    """Line order ids missing from the orders, with NOT IN semantics."""
    raw = RawTables(spark, root)
    return quality.orphan_item_orders(
        silver.typed_order_items(raw.items), silver.clean_orders(raw.orders)
    )


def run_price_cast_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing and malformed raw line prices."""
    return quality.cast_audit(RawTables(spark, root).items, "price")


def run_validated_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, price total and missing prices of validated sales."""
    raw = RawTables(spark, root)
    return quality.validated_sales_summary(silver.validated_sales_lines(raw.orders, raw.items, raw.payments))


def run_order_items_summary(spark: SparkSession, root: str) -> DataFrame:
    """Line count, rounded mean and total price of the Silver lines."""
    return quality.order_items_summary(silver.clean_order_items(RawTables(spark, root).items))


def review_orphans(raw: RawTables) -> DataFrame:
    return quality.review_orphans(silver.clean_reviews(raw.reviews), silver.clean_orders(raw.orders))


def run_geolocation_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Points far from the others of their zip code."""
    raw, folder, written = RawTables(spark, root), run_folder(spark, "outliers"), count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(written)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return geolocation_outliers(raw.geolocation, store)


def run_cross_domain_review_check(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose order is missing from the transactional orders."""
    return review_orphans(RawTables(spark, root))


def check_reviews(spark: SparkSession, root: str) -> quality.ForeignKeyVerdict:
    """Count orphan reviews on the cluster and keep the five smallest review ids."""
    return quality.foreign_key_verdict(review_orphans(RawTables(spark, root)), "review_id", 5)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m curata.jobs.quality RAW_ROOT``; exit 1 on orphans."""
    argv = sys.argv[1:] if argv is None else argv
    spark = SparkSession.builder.appName("review-foreign-key-check").getOrCreate()
    verdict = check_reviews(spark, argv[0])
    print(f"orphan reviews: {verdict.orphan_count}; passed: {verdict.passed}")
    for row in verdict.sample:
        print(f"  review {row['review_id']} -> order {row['order_id']}")
    return 0 if verdict.passed else 1


def run_referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and keys for every Raw foreign key."""
    raw = RawTables(spark, root)
    names = {"raw_orders", "raw_order_items", "raw_payments", "raw_reviews", "raw_products",
             "raw_customers"}
    return quality.referential_integrity_report({n: raw[n] for n in names})


def run_raw_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and replays per landed table."""
    raw = RawTables(spark, root)
    names = [*PROFILED_TABLES, "product_changes", "category_translation"]
    return quality.duplicate_audit({n: raw[n] for n in names})


def run_key_uniqueness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Presence and uniqueness of each table's natural key."""
    raw = RawTables(spark, root)
    return quality.key_uniqueness_audit({n: raw[n] for n in quality.NATURAL_KEYS})


def run_ship_by_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose shipping deadline precedes the purchase."""
    raw = RawTables(spark, root)
    return quality.ship_by_before_purchase(
        silver.clean_order_items(raw.items), silver.clean_orders(raw.orders)
    )


def run_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order: exact line cost against exact amount paid."""
    raw = RawTables(spark, root)
    return quality.payment_reconciliation(raw.orders, raw.items, raw.payments)


def run_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """How much the line-by-payment grain overstates revenue."""
    raw = RawTables(spark, root)
    return quality.fanout_audit(silver.validated_sales_lines(raw.orders, raw.items, raw.payments))


def run_source_freshness(
    spark: SparkSession, root: str, as_of=None, max_lag_hours: float = 24.0
) -> DataFrame:
    raw = RawTables(spark, root)
    return quality.source_freshness(
        spark,
        {
            "raw_orders": (silver.clean_orders(raw.orders), "purchase_at"),
            "raw_reviews": (silver.typed_reviews(raw.reviews), "creation_date"),
            "product_changes": (raw.changes, "ingested_at"),
        },
        gold.as_of_instant(as_of),
        max_lag_hours,
    )


def run_raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, empty strings, malformed and distinct values per Raw column."""
    raw = RawTables(spark, root)
    return profiling.raw_column_profile({t: raw[t] for t in PROFILED_TABLES})


def run_approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct values per Raw column."""
    raw = RawTables(spark, root)
    return profiling.approx_column_cardinality({t: raw[t] for t in PROFILED_TABLES})


def run_category_name_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How raw category names resolve against the lookup."""
    raw = RawTables(spark, root)
    return quality.category_name_coverage(raw.products, raw.categories)


def run_customer_zip_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Customers and zips without a geolocation point, per state."""
    raw = RawTables(spark, root)
    return quality.customer_zip_coverage(silver.clean_customers(raw.customers), raw.geolocation)


if __name__ == "__main__":
    raise SystemExit(main())

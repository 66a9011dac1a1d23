"""Analytics jobs over the Silver datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from curata.jobs.common import CURATED_SCHEMA, RawTables, curated_location, run_folder
from curata.plans import analytics, people, silver
from curata.sources.tables import publish_view, replace_table


def run_revenue_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and revenue per UTC purchase day, cancelled orders excluded."""
    raw = RawTables(spark, root)
    return analytics.revenue_per_day(silver.clean_orders(raw.orders), silver.clean_order_items(raw.items))


def run_seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders, revenue and mean review score per seller."""
    raw = RawTables(spark, root)
    return analytics.seller_scorecard(silver.clean_order_items(raw.items), silver.typed_reviews(raw.reviews))


def run_review_score_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per product over the orders containing it."""
    raw = RawTables(spark, root)
    return analytics.review_score_by_product(
        silver.clean_order_items(raw.items), silver.typed_reviews(raw.reviews)
    )


def run_monthly_sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per customer state and UTC purchase month."""
    raw = RawTables(spark, root)
    return analytics.monthly_sales_by_state(
        silver.clean_orders(raw.orders), silver.clean_order_items(raw.items),
        silver.clean_customers(raw.customers),
    )


def run_payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments, orders and amount per payment type with its share."""
    return analytics.payment_type_mix(silver.clean_payments(RawTables(spark, root).payments))


def run_top_products_by_lines(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products with most sales lines and their share."""
    lines = silver.sales_lines(silver.clean_order_items(RawTables(spark, root).items))
    return analytics.top_products_by_lines(lines, k)


def run_order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per normalised status."""
    return analytics.order_status_counts(RawTables(spark, root).orders)


def run_customer_unique_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids, orders, first and last purchase per person."""
    raw = RawTables(spark, root)
    return analytics.customer_unique_rollup(
        silver.clean_customers(raw.customers), silver.clean_orders(raw.orders)
    )


def run_zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinate per zip code."""
    return analytics.zip_centroids(RawTables(spark, root).geolocation)


def run_customer_geo_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each customer with the centroid of its padded zip code."""
    raw = RawTables(spark, root)
    return analytics.customer_geo_enrichment(
        silver.clean_customers(raw.customers), analytics.zip_centroids(raw.geolocation)
    )


def run_approx_distinct_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct people per state."""
    return analytics.approx_distinct_customers_by_state(
        silver.clean_customers(RawTables(spark, root).customers)
    )


def run_approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90, p99 line price per category."""
    raw = RawTables(spark, root)
    return analytics.approx_price_quantiles_by_category(
        silver.sales_lines(silver.clean_order_items(raw.items)), raw.products, raw.categories
    )


def run_approval_delay_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approval delay and early approvals per UTC purchase month."""
    return analytics.approval_delay_by_month(RawTables(spark, root).orders)


def run_seller_late_shipping(spark: SparkSession, root: str) -> DataFrame:
    """Share of each seller's lines bought after their shipping deadline, by month."""
    raw = RawTables(spark, root)
    return analytics.seller_late_shipping(silver.clean_order_items(raw.items), silver.clean_orders(raw.orders))


def run_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers of each cohort in the months after their first purchase."""
    raw = RawTables(spark, root)
    return analytics.customer_retention(silver.clean_customers(raw.customers), silver.clean_orders(raw.orders))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return analytics.products_bought_together(silver.clean_order_items(RawTables(spark, root).items))


def run_demand_forecast(
    spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 12, 2), weeks: int = 4
) -> DataFrame:
    """Weekly sales lines per product from ``cutoff`` on, forecast from the sales before."""
    raw = RawTables(spark, root)
    return analytics.demand_forecast(
        silver.clean_order_items(raw.items), silver.clean_orders(raw.orders), cutoff, weeks
    )


def run_complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words that go with low review scores."""
    return analytics.complaint_terms(silver.typed_reviews(RawTables(spark, root).reviews))


def run_sales_360(spark: SparkSession, root: str) -> DataFrame:
    """Store the wide sales table, publish it as ``curated.sales_360`` and read what was stored."""
    raw = RawTables(spark, root)
    rows = analytics.sales_360(
        silver.clean_order_items(raw.items), silver.clean_orders(raw.orders), silver.clean_customers(raw.customers),
        raw.products, raw.categories, silver.clean_payments(raw.payments), silver.typed_reviews(raw.reviews),
    )
    staged = replace_table(rows, f"{run_folder(spark, 'sales_360')}/sales_360")
    publish_view(spark, CURATED_SCHEMA, "sales_360", staged.path, curated_location(spark))
    return spark.read.schema(rows.schema).parquet(staged.path)


def run_sales_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with its product as it was when sold."""
    raw = RawTables(spark, root)
    return analytics.sales_as_sold(silver.clean_order_items(raw.items), silver.clean_orders(raw.orders), raw.changes)


def run_active_people(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each day's buyers, then count people over ranges of days from these alone."""
    raw = RawTables(spark, root)
    summaries = people.day_summaries(f"{run_folder(spark, 'active_people')}/days")
    summaries.apply(spark, people.buyers_per_day(silver.clean_orders(raw.orders), silver.clean_customers(raw.customers)), 0)
    return people.active_people(summaries.read(spark))

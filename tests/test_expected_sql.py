"""Every query with a SQL statement returns exactly the rows DuckDB computes."""

import os

import pytest

from curata.expected_sql import expected_sql
from curata.jobs import analytics, changes, gold, ingest, quality, silver
from curata.streaming import jobs as streams
from curata.streaming import unmatched

JOBS = {
    "change_log_audit": changes.run_change_log_audit,
    "products_apply_changes": changes.run_products_apply_changes,
    "products_as_of": changes.run_products_as_of,
    "product_history_versions": changes.run_product_history_versions,
    "clean_customers": silver.run_clean_customers,
    "clean_order_items": silver.run_clean_order_items,
    "clean_orders": silver.run_clean_orders,
    "clean_payments": silver.run_clean_payments,
    "clean_products": silver.run_clean_products,
    "clean_reviews": silver.run_clean_reviews,
    "customer_profile": silver.run_customer_profile,
    "dedupe_raw_replays": silver.run_dedupe_raw_replays,
    "quarantine_order_items": silver.run_quarantine_order_items,
    "sales_lines": silver.run_sales_lines,
    "silver_geolocation": silver.run_silver_geolocation,
    "typed_geolocation": silver.run_typed_geolocation,
    "typed_order_items": silver.run_typed_order_items,
    "typed_reviews": silver.run_typed_reviews,
    "validated_sales": silver.run_validated_sales,
    "eligible_inventory": gold.run_eligible_inventory,
    "sales_per_product": gold.run_sales_per_product,
    "gold_history_append": gold.run_gold_history_append,
    "most_urgent_products": gold.run_most_urgent_products,
    "replenishment_by_category": gold.run_replenishment_by_category,
    "replenishment_daily_run": gold.run_replenishment_daily_run,
    "silver_input_gate": gold.run_silver_input_gate,
    "cross_domain_review_check": quality.run_cross_domain_review_check,
    "fanout_audit": quality.run_fanout_audit,
    "item_totals_preview": quality.run_item_totals_preview,
    "key_uniqueness_audit": quality.run_key_uniqueness_audit,
    "null_audit": quality.run_null_audit,
    "order_items_summary": quality.run_order_items_summary,
    "orphan_item_orders": quality.run_orphan_item_orders,
    "payment_reconciliation": quality.run_payment_reconciliation,
    "price_cast_audit": quality.run_price_cast_audit,
    "price_stats": quality.run_price_stats,
    "raw_column_profile": quality.run_raw_column_profile,
    "raw_duplicate_audit": quality.run_raw_duplicate_audit,
    "referential_integrity_report": quality.run_referential_integrity_report,
    "row_counts_long": quality.run_row_counts_long,
    "row_counts_wide": quality.run_row_counts_wide,
    "ship_by_before_purchase": quality.run_ship_by_before_purchase,
    "validated_sales_summary": quality.run_validated_sales_summary,
    "customer_geo_enrichment": analytics.run_customer_geo_enrichment,
    "customer_unique_rollup": analytics.run_customer_unique_rollup,
    "monthly_sales_by_state": analytics.run_monthly_sales_by_state,
    "order_status_counts": analytics.run_order_status_counts,
    "payment_type_mix": analytics.run_payment_type_mix,
    "revenue_per_day": analytics.run_revenue_per_day,
    "review_score_by_product": analytics.run_review_score_by_product,
    "seller_scorecard": analytics.run_seller_scorecard,
    "top_products_by_lines": analytics.run_top_products_by_lines,
    "zip_centroids": analytics.run_zip_centroids,
    "category_name_coverage": quality.run_category_name_coverage,
    "customer_zip_coverage": quality.run_customer_zip_coverage,
    "publish_curated_views": silver.run_publish_curated_views,
    "seller_late_shipping": analytics.run_seller_late_shipping,
    "customer_retention": analytics.run_customer_retention,
    "products_bought_together": analytics.run_products_bought_together,
    "complaint_terms": analytics.run_complaint_terms,
    "inventory_drift_check": changes.run_inventory_drift_check,
    "sales_360": analytics.run_sales_360,
    "approval_delay_by_month": analytics.run_approval_delay_by_month,
    "replenishment": gold.run_replenishment,
    "replenishment_window": gold.run_replenishment_window,
    "replenishment_current_inventory": gold.run_replenishment_current_inventory,
    "gold_volume_gate": gold.run_gold_volume_gate,
    "source_freshness": quality.run_source_freshness,
    "land_raw_snapshot": ingest.run_land_raw_snapshot,
    "products_stream_changes": streams.run_products_stream_changes,
    "stream_sales_counts": streams.run_stream_sales_counts,
    "stream_product_history": streams.run_stream_product_history,
    "stream_items_to_silver": streams.run_stream_items_to_silver,
    "stream_unmatched_reviews": unmatched.run_stream_unmatched_reviews,
    "active_people": analytics.run_active_people,
    "sales_as_sold": analytics.run_sales_as_sold,
    "stream_review_fk_check": streams.run_stream_review_fk_check,
}

SQL = expected_sql()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)

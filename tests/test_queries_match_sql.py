"""Compare every query that has a SQL equivalent against DuckDB, on both sample and edge-case tables."""

import pytest

from orderlake.queries import (
    audits,
    exports,
    gold,
    messages,
    model,
    outlook,
    reports,
    silver,
    whole_lake,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    exports.publish_orders: exports.PUBLISHED_ORDERS_SQL,
    exports.export_header_check: exports.EXPORT_HEADERS_SQL,
    exports.export_cell_errors: exports.EXPORT_CELL_ERRORS_SQL,
    exports.export_load_once: exports.LOADED_EXPORTS_SQL,
    exports.export_watch_stream: exports.PUBLISHING_LOG_SQL,
    messages.bronze_ingest: messages.BRONZE_ROWS_SQL,
    messages.message_dead_letters: messages.DEAD_LETTERS_SQL,
    messages.message_field_errors: messages.FIELD_ERRORS_SQL,
    messages.message_schema_drift: messages.SCHEMA_DRIFT_SQL,
    messages.message_key_audit: messages.KEY_AUDIT_SQL,
    messages.topic_partition_load: messages.PARTITION_LOAD_SQL,
    silver.silver_refine: silver.SILVER_ROWS_SQL,
    silver.silver_without_personal_fields: silver.SILVER_ROWS_WITHOUT_PII_SQL,
    silver.silver_resume_after_backfill: silver.RESUMED_SILVER_SQL,
    silver.silver_rejects: silver.REJECTED_ROWS_SQL,
    silver.silver_merge: silver.MERGED_SILVER_SQL,
    silver.order_line_upsert: silver.CURRENT_LINES_SQL,
    silver.recent_sales_read: silver.RECENT_SALES_SQL,
    audits.validation_funnel: audits.VALIDATION_FUNNEL_SQL,
    audits.duplicate_events: audits.DUPLICATE_EVENTS_SQL,
    audits.replayed_order_lines: audits.REPLAYED_LINES_SQL,
    audits.order_line_consistency: audits.LINE_CONSISTENCY_SQL,
    audits.heavy_customers_approx: audits.HEAVY_CUSTOMERS_SQL,
    gold.gold_summaries: gold.GOLD_SUMMARIES_SQL,
    gold.backfill_to_served_gold: gold.BACKFILLED_SUMMARIES_SQL,
    gold.sales_summary_rebuild: gold.DAILY_SALES_SQL,
    gold.customer_sales_rebuild: gold.CUSTOMER_SALES_SQL,
    gold.shipping_performance_rebuild: gold.SHIPPING_PERFORMANCE_SQL,
    gold.gold_orders_build: gold.ORDER_TABLE_SQL,
    gold.layer_reconciliation: gold.LAYER_TOTALS_SQL,
    gold.sales_summary_restatement: gold.RESTATED_DAYS_SQL,
    gold.customer_sales_upsert: gold.CUSTOMER_ACTIVITY_SQL,
    gold.hourly_sales_stream: gold.HOURLY_SALES_SQL,
    gold.sliding_market_sales_stream: gold.MARKET_WINDOWS_SQL,
    gold.ingestion_lag_stream: gold.INGESTION_LAG_SQL,
    reports.sales_calendar_rollup: reports.CALENDAR_ROLLUP_SQL,
    reports.order_totals: reports.ORDER_TOTALS_SQL,
    reports.sales_seasonality: reports.SEASONALITY_SQL,
    reports.sales_by_segment_market_mode: reports.CATEGORY_CUBE_SQL,
    reports.daily_sales_trend: reports.DAILY_TREND_SQL,
    reports.top_customers: reports.TOP_CUSTOMERS_SQL,
    reports.top_products_by_market: reports.TOP_PRODUCTS_SQL,
    reports.late_shipments_by_month: reports.LATE_SHIPMENTS_SQL,
    reports.sales_completeness: reports.COMPLETENESS_SQL,
    model.category_indexes: model.CATEGORY_INDEXES_SQL,
    model.training_features: model.TRAINING_FEATURES_SQL,
    model.baseline_rmse: model.BASELINE_ERRORS_SQL,
    model.feature_correlations: model.FEATURE_CORRELATIONS_SQL,
    model.category_drift: model.CATEGORY_DRIFT_SQL,
    outlook.product_demand_smoothing: outlook.PRODUCT_DEMAND_SQL,
    whole_lake.export_to_gold: whole_lake.EXPORTED_DAILY_SALES_SQL,
    whole_lake.topic_to_gold_restart: whole_lake.TOPIC_CUSTOMER_SALES_SQL,
    whole_lake.object_store_lake: whole_lake.LAKE_INVENTORY_SQL,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_sample_tables(spark, data_dir, database, query):
    assert_matches_sql(query(spark, data_dir), database, SQL_BY_QUERY[query])


@parametrize_queries
def test_query_matches_sql_on_edge_case_tables(
    spark, awkward_dir, open_database, query
):
    assert_matches_sql(
        query(spark, awkward_dir), open_database(awkward_dir), SQL_BY_QUERY[query]
    )

"""Each job against SQL run by DuckDB over the same tables."""

import pytest

from compare import compare, duckdb_views
from starloom.plans import calendar, planning, quality, refresh, sales, traffic

CASES = {
    "top_devices": (traffic.top_devices, traffic.TOP_DEVICES_SQL, True),
    "popular_products": (sales.popular_products, sales.POPULAR_PRODUCTS_SQL, True),
    "monthly_sales": (sales.monthly_sales, sales.MONTHLY_SALES_2021_SQL, True),
    "monthly_sales_by_order": (sales.monthly_sales_by_order, sales.MONTHLY_SALES_BY_ORDER_2021_SQL, True),
    "weblogs_table": (traffic.weblogs_table, traffic.WEBLOGS_TABLE_SQL, False),
    "price_order_lines": (sales.price_order_lines, sales.PRICED_LINES_SQL, False),
    "order_lines": (sales.order_lines_b2c, sales.B2C_ORDER_LINES_SQL, False),
    "all_sales_lines": (sales.all_sales_lines, sales.ALL_SALES_LINES_SQL, False),
    "flatten_catalog": (sales.flatten_catalog_job, sales.CATALOGUE_SQL, False),
    "order_total_mismatch": (sales.order_total_mismatch, sales.ORDER_TOTAL_MISMATCH_SQL, False),
    "repeated_item_rows": (sales.repeated_item_rows, sales.REPEATED_ITEM_ROWS_SQL, False),
    "monthly_sales_by_channel": (sales.monthly_sales_by_channel, sales.MONTHLY_SALES_BY_CHANNEL_SQL, False),
    "sales_by_category": (sales.sales_by_category, sales.SALES_BY_CATEGORY_SQL, False),
    "top_sellers_by_revenue": (sales.top_sellers_by_revenue, sales.TOP_SELLERS_BY_REVENUE_SQL, False),
    "top_b2b_buyers": (sales.top_b2b_buyers, sales.TOP_B2B_BUYERS_SQL, False),
    "revenue_by_country_region": (sales.revenue_by_country_region, sales.REVENUE_BY_COUNTRY_REGION_SQL, False),
    "customer_purchase_summary": (sales.customer_purchase_summary, sales.CUSTOMER_PURCHASE_SUMMARY_SQL, False),
    "customer_cohort_retention": (sales.customer_cohort_retention, sales.CUSTOMER_COHORT_RETENTION_SQL, False),
    "stock_value_by_seller": (sales.stock_value_by_seller, sales.STOCK_VALUE_BY_SELLER_SQL, False),
    "late_arriving_orders": (sales.late_arriving_orders, sales.LATE_ARRIVING_ORDERS_SQL, False),
    "product_copurchase_pairs": (sales.product_copurchase_pairs, sales.PRODUCT_COPURCHASE_PAIRS_SQL, False),
    "weekday_weekend_sales": (sales.weekday_weekend_sales, sales.WEEKDAY_WEEKEND_SALES_SQL, False),
    "weekly_sales": (sales.weekly_sales, sales.WEEKLY_SALES_SQL, False),
    "fact_product_lines": (sales.fact_product_lines, sales.FACT_PRODUCT_LINES_SQL, False),
    "fact_source_reconciliation": (sales.fact_source_reconciliation, sales.FACT_SOURCE_RECONCILIATION_SQL, False),
    "stock_days_left": (planning.stock_days_left, planning.STOCK_DAYS_LEFT_SQL, False),
    "sales_by_region_at_order": (planning.sales_by_region_at_order, planning.SALES_BY_REGION_AT_ORDER_SQL, False),
    "parse_weblogs": (traffic.parse_weblogs, traffic.PARSE_WEBLOGS_SQL, False),
    "parse_weblogs_add_offset": (traffic.parse_weblogs_add_offset, traffic.PARSE_WEBLOGS_ADD_OFFSET_SQL, False),
    "quarantine_invalid_weblogs": (traffic.quarantine_invalid_weblogs, traffic.QUARANTINE_SQL, False),
    "extract_device": (traffic.extract_device_job, traffic.EXTRACT_DEVICE_SQL, False),
    "device_counts": (traffic.device_counts, traffic.DEVICE_COUNTS_SQL, False),
    "error_rate_by_device": (traffic.error_rate_by_device, traffic.ERROR_RATE_BY_DEVICE_SQL, False),
    "hourly_traffic": (traffic.hourly_traffic, traffic.HOURLY_TRAFFIC_SQL, False),
    "status_code_summary": (traffic.status_code_summary, traffic.STATUS_CODE_SUMMARY_SQL, False),
    "top_client_ips": (traffic.top_client_ips, traffic.TOP_CLIENT_IPS_SQL, False),
    "top_users_by_requests": (traffic.top_users_by_requests, traffic.TOP_USERS_BY_REQUESTS_SQL, False),
    "sessionize_weblogs": (traffic.sessionize_weblogs, traffic.SESSIONIZE_WEBLOGS_SQL, False),
    "assign_agents": (traffic.assign_agents_job, traffic.ASSIGN_AGENTS_SQL, False),
    "format_weblogs": (traffic.format_weblogs, traffic.FORMAT_WEBLOGS_SQL, False),
    "assign_surrogate_keys": (sales.assign_surrogate_keys, sales.SURROGATE_KEYS_SQL, False),
    "approx_top_products": (sales.approx_top_products, sales.APPROX_TOP_PRODUCTS_SQL, True),
    "load_dim_companies": (refresh.load_dim_companies, refresh.DIM_COMPANIES_FIRST_LOAD_SQL, False),
    "load_dim_customers": (refresh.load_dim_customers, refresh.DIM_CUSTOMERS_FIRST_LOAD_SQL, False),
    "load_dim_company_products": (refresh.load_dim_company_products, refresh.DIM_COMPANY_PRODUCTS_FIRST_LOAD_SQL,
                                  False),
    "facts_with_inferred_members": (refresh.load_facts_inferring_members, refresh.FACTS_WITH_INFERRED_MEMBERS_SQL, False),
    "weblog_referrer_summary": (traffic.referrer_summary, traffic.REFERRER_SUMMARY_SQL, False),
    "dim_date": (calendar.order_calendar, calendar.ORDER_CALENDAR_SQL, False),
    "checkout_funnel": (traffic.checkout_funnel, traffic.CHECKOUT_FUNNEL_SQL, False),
    "rebuilt_customer_history": (quality.rebuilt_customer_history, quality.REBUILT_CUSTOMER_HISTORY_SQL, False),
    "dq_not_null": (quality.dq_not_null, quality.NOT_NULL_SQL, False),
    "dq_duplicate_keys": (quality.dq_duplicate_keys, quality.DUPLICATE_KEYS_SQL, False),
    "dq_orphan_rows": (quality.dq_orphan_rows, quality.ORPHAN_ROWS_SQL, False),
    "dq_domain_violations": (quality.dq_domain_violations, quality.DOMAIN_VIOLATIONS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, name):
    job, sql, ordered = CASES[name]
    ok, msg = compare(job(spark, odd_dir), duckdb_views(odd_dir), sql, ordered=ordered)
    assert ok, msg


@pytest.mark.parametrize("name", ["popular_products", "monthly_sales", "top_devices", "dq_orphan_rows",
                                  "checkout_funnel", "rebuilt_customer_history"])
def test_matches_duckdb_sql_small_scale(spark, sf_small, name):
    job, sql, ordered = CASES[name]
    ok, msg = compare(job(spark, sf_small), duckdb_views(sf_small), sql, ordered=ordered)
    assert ok, msg

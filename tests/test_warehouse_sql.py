"""Each warehouse query equals its DuckDB SQL, on regular and on odd data."""

from __future__ import annotations

import pytest

from agora.operators import warehouse_sql as sql
from agora.plans import warehouse as w

CASES = [
    ("clean_customers", w.clean_customers, sql.CLEAN_CUSTOMERS, False),
    ("clean_orders", w.clean_orders, sql.CLEAN_ORDERS, False),
    ("clean_order_items", w.clean_order_items, sql.CLEAN_ORDER_ITEMS, False),
    ("clean_payments", w.clean_payments, sql.CLEAN_PAYMENTS, False),
    ("clean_reviews", w.clean_reviews, sql.CLEAN_REVIEWS, False),
    ("clean_products", w.clean_products, sql.CLEAN_PRODUCTS, False),
    ("clean_sellers", w.clean_sellers, sql.CLEAN_SELLERS, False),
    ("clean_leads", w.clean_leads, sql.CLEAN_LEADS, False),
    ("clean_deals", w.clean_deals, sql.CLEAN_DEALS, False),
    ("geolocation_centroids", w.geolocation_centroids, sql.GEOLOCATION_CENTROIDS, False),
    ("dim_customers", w.dim_customers, sql.DIM_CUSTOMERS, False),
    ("order_item_rollup", w.order_item_rollup, sql.ORDER_ITEM_ROLLUP, False),
    ("order_payment_rollup", w.order_payment_rollup, sql.ORDER_PAYMENT_ROLLUP, False),
    ("order_review_rollup", w.order_review_rollup, sql.ORDER_REVIEW_ROLLUP, False),
    ("delivery_outcomes", w.delivery_outcomes, sql.DELIVERY_OUTCOMES, False),
    ("fact_orders", w.fact_orders, sql.FACT_ORDERS, False),
    ("fact_order_items", w.fact_order_items, sql.FACT_ORDER_ITEMS, False),
    ("executive_kpis", w.executive_kpis, sql.EXECUTIVE_KPIS, False),
    ("executive_summary", w.executive_summary, sql.EXECUTIVE_SUMMARY, False),
    ("monthly_sales", w.monthly_sales, sql.MONTHLY_SALES, False),
    ("monthly_trend", w.monthly_trend, sql.MONTHLY_TREND, True),
    ("category_performance", w.category_performance, sql.CATEGORY_PERFORMANCE, False),
    ("state_performance", w.state_performance, sql.STATE_PERFORMANCE, False),
    ("top_categories", w.top_categories, sql.TOP_CATEGORIES, True),
    ("top_states", w.top_states, sql.TOP_STATES, True),
    ("order_status_counts", w.order_status_counts, sql.ORDER_STATUS_COUNTS, False),
    ("logistics_summary", w.logistics_summary, sql.LOGISTICS_SUMMARY, False),
    ("state_delay_rates", w.state_delay_rates, sql.STATE_DELAY_RATES, True),
    ("label_readiness", w.label_readiness, sql.LABEL_READINESS, False),
    ("categories_by_gmv_high", w.categories_by_gmv_high, sql.CATEGORIES_BY_GMV_HIGH, True),
    ("categories_by_gmv_low", w.categories_by_gmv_low, sql.CATEGORIES_BY_GMV_LOW, True),
    ("categories_by_orders_high", w.categories_by_orders_high, sql.CATEGORIES_BY_ORDERS_HIGH, True),
    ("categories_by_orders_low", w.categories_by_orders_low, sql.CATEGORIES_BY_ORDERS_LOW, True),
    ("states_by_delay_high", w.states_by_delay_high, sql.STATES_BY_DELAY_HIGH, True),
    ("states_by_delay_low", w.states_by_delay_low, sql.STATES_BY_DELAY_LOW, True),
    ("order_lookup", w.order_lookup, sql.ORDER_LOOKUP, False),
    ("kpi_reconciliation", w.kpi_reconciliation, sql.KPI_RECONCILIATION, False),
    ("grain_check", w.grain_check, sql.GRAIN_CHECK, False),
    ("data_quality_checks", w.data_quality_checks, sql.DATA_QUALITY_CHECKS, False),
    ("funnel_conversion_by_origin", w.funnel_conversion_by_origin, sql.FUNNEL_CONVERSION_BY_ORIGIN, False),
    ("deal_seller_sales", w.deal_seller_sales, sql.DEAL_SELLER_SALES, False),
    ("seller_delivery_performance", w.seller_delivery_performance, sql.SELLER_DELIVERY_PERFORMANCE, False),
    ("monthly_category_gmv", w.monthly_category_gmv, sql.MONTHLY_CATEGORY_GMV, False),
    ("kpis_by_state_month", w.kpis_by_state_month, sql.KPIS_BY_STATE_MONTH, False),
    ("customer_seller_distance", w.customer_seller_distance, sql.CUSTOMER_SELLER_DISTANCE, False),
    ("cast_failure_report", w.cast_failure_report, sql.CAST_FAILURE_REPORT, False),
    ("payment_type_mix", w.payment_type_mix, sql.PAYMENT_TYPE_MIX, False),
    ("review_score_by_delay", w.review_score_by_delay, sql.REVIEW_SCORE_BY_DELAY, False),
    ("repeat_customer_rate", w.repeat_customer_rate, sql.REPEAT_CUSTOMER_RATE, False),
    ("delivery_days_by_route", w.delivery_days_by_route, sql.DELIVERY_DAYS_BY_ROUTE, False),
    ("late_delivery_causes", w.late_delivery_causes, sql.LATE_DELIVERY_CAUSES, False),
    ("products_bought_together", w.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER, False),
    ("customer_address_history", w.customer_address_history, sql.CUSTOMER_ADDRESS_HISTORY, False),
    ("daily_order_backlog", w.daily_order_backlog, sql.DAILY_ORDER_BACKLOG, False),
    ("customer_rfm_scores", w.customer_rfm_scores, sql.CUSTOMER_RFM_SCORES, False),
    ("seller_history_features", w.seller_history_features, sql.SELLER_HISTORY_FEATURES, False),
    ("relationship_checks", w.relationship_checks, sql.RELATIONSHIP_CHECKS, False),
    ("source_profile", w.source_profile, sql.SOURCE_PROFILE, False),
]


@pytest.mark.parametrize("name,job,expected_sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, job, expected_sql, ordered):
    from tests.compare import assert_same

    assert_same(job(spark, sf001), expected_sql, sf001, ordered)


@pytest.mark.parametrize("name,job,expected_sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd, name, job, expected_sql, ordered):
    from tests.compare import assert_same

    assert_same(job(spark, odd), expected_sql, odd, ordered)

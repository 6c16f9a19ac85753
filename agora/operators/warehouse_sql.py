"""DuckDB SQL for the warehouse queries.

Each constant computes one published result from the raw source tables,
registered as views under their table names. The SQL states each result
independently of the Spark code, and the test suite compares the two.
"""

from __future__ import annotations

from agora.functions.columns import UNICODE_SPACES
from agora.sources.tables import SOURCE_SCHEMAS, SOURCE_TABLES

_SPACES = UNICODE_SPACES.replace("'", "''")
_TS_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
_DATE_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _trim(x: str) -> str:
    return f"trim({x}, '{_SPACES}')"


def _ts(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_TS_SHAPE}') THEN try_cast({x} AS TIMESTAMP) END)"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_DATE_SHAPE}') THEN try_cast({x} AS DATE) END)"


def _money(x: str) -> str:
    return f"(sum(CAST(round({x} * 100.0) AS BIGINT)) / 100.0)"


def _r2(x: str) -> str:
    return f"(round(({x}) * 100.0) / 100.0)"


def _pct(flag: str) -> str:
    late = f"count(*) FILTER (WHERE {flag})"
    known = f"count({flag})"
    return _r2(f"CASE WHEN {known} = 0 THEN NULL ELSE 100.0 * {late} / {known} END")


# Cleaned (s_*) and modelled (g_*) tables as common table expressions.
PRELUDE = f"""
WITH s_customers AS (
  SELECT customer_id, customer_unique_id, CAST(customer_zip_code_prefix AS VARCHAR) AS customer_zip_code_prefix,
         {_trim('customer_city')} AS customer_city, upper({_trim('customer_state')}) AS customer_state
  FROM customers
), s_orders AS (
  SELECT order_id, customer_id, lower({_trim('order_status')}) AS order_status,
         {_ts('order_purchase_timestamp')} AS order_purchase_ts,
         {_ts('order_approved_at')} AS order_approved_ts,
         {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_ts,
         {_ts('order_delivered_customer_date')} AS order_delivered_customer_ts,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_ts
  FROM order_headers
), s_items AS (
  SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
         {_ts('shipping_limit_date')} AS shipping_limit_ts,
         CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value
  FROM order_items
), s_payments AS (
  SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential,
         lower({_trim('payment_type')}) AS payment_type,
         CAST(payment_installments AS INTEGER) AS payment_installments,
         CAST(payment_value AS DOUBLE) AS payment_value
  FROM order_payments
), s_reviews AS (
  SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score,
         review_comment_title, review_comment_message,
         {_ts('review_creation_date')} AS review_creation_ts,
         {_ts('review_answer_timestamp')} AS review_answer_ts
  FROM order_reviews
), s_products AS (
  SELECT p.product_id, p.product_category_name,
         coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name_en,
         CAST(p.product_name_lenght AS INTEGER) AS product_name_length,
         CAST(p.product_description_lenght AS INTEGER) AS product_description_length,
         CAST(p.product_photos_qty AS INTEGER) AS product_photos_qty,
         CAST(p.product_weight_g AS DOUBLE) AS product_weight_g,
         CAST(p.product_length_cm AS DOUBLE) AS product_length_cm,
         CAST(p.product_height_cm AS DOUBLE) AS product_height_cm,
         CAST(p.product_width_cm AS DOUBLE) AS product_width_cm
  FROM products p LEFT JOIN category_names t ON p.product_category_name = t.product_category_name
), s_sellers AS (
  SELECT seller_id, CAST(seller_zip_code_prefix AS VARCHAR) AS seller_zip_code_prefix,
         {_trim('seller_city')} AS seller_city, upper({_trim('seller_state')}) AS seller_state
  FROM sellers
), s_leads AS (
  SELECT mql_id, {_date('first_contact_date')} AS first_contact_date, landing_page_id,
         lower({_trim('origin')}) AS origin
  FROM marketing_leads
), s_deals AS (
  SELECT mql_id, seller_id, sdr_id, sr_id, {_ts('won_date')} AS won_ts,
         business_segment, lead_type, lead_behaviour_profile,
         CASE has_company WHEN 'True' THEN true WHEN 'False' THEN false END AS has_company,
         CASE has_gtin WHEN 'True' THEN true WHEN 'False' THEN false END AS has_gtin,
         average_stock, business_type,
         CAST(round(try_cast(declared_product_catalog_size AS DECIMAL(38, 9))) AS INTEGER)
           AS declared_product_catalog_size,
         CAST(declared_monthly_revenue AS DOUBLE) AS declared_monthly_revenue
  FROM closed_deals
), g_item_rollup AS (
  SELECT order_id, count(*) AS item_count, count(DISTINCT product_id) AS product_count,
         count(DISTINCT seller_id) AS seller_count, {_money('price')} AS item_gmv,
         {_money('freight_value')} AS freight_value
  FROM s_items GROUP BY order_id
), g_payment_rollup AS (
  SELECT order_id, count(*) AS payment_count, {_money('payment_value')} AS payment_value,
         max(payment_installments) AS max_installments
  FROM s_payments GROUP BY order_id
), g_review_rollup AS (
  SELECT order_id, avg(review_score) AS review_score FROM s_reviews GROUP BY order_id
), g_delivery AS (
  SELECT order_id,
         datediff('day', CAST(order_purchase_ts AS DATE), CAST(order_delivered_customer_ts AS DATE)) AS delivery_time_days,
         datediff('day', CAST(order_estimated_delivery_ts AS DATE), CAST(order_delivered_customer_ts AS DATE)) AS delivery_delay_days,
         order_delivered_customer_ts > order_estimated_delivery_ts AS is_delayed
  FROM s_orders
), g_fact_orders AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
         o.order_status, o.order_purchase_ts, o.order_approved_ts, o.order_delivered_carrier_ts,
         o.order_delivered_customer_ts, o.order_estimated_delivery_ts,
         coalesce(i.item_count, 0) AS item_count, coalesce(i.product_count, 0) AS product_count,
         coalesce(i.seller_count, 0) AS seller_count, coalesce(i.item_gmv, 0.0) AS item_gmv,
         coalesce(i.freight_value, 0.0) AS freight_value, coalesce(p.payment_value, 0.0) AS payment_value,
         coalesce(p.payment_count, 0) AS payment_count, coalesce(p.max_installments, 0) AS max_installments,
         r.review_score, d.delivery_time_days, d.delivery_delay_days, d.is_delayed
  FROM s_orders o
  LEFT JOIN s_customers c ON o.customer_id = c.customer_id
  LEFT JOIN g_item_rollup i ON o.order_id = i.order_id
  LEFT JOIN g_payment_rollup p ON o.order_id = p.order_id
  LEFT JOIN g_review_rollup r ON o.order_id = r.order_id
  LEFT JOIN g_delivery d ON o.order_id = d.order_id
), g_fact_order_items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, p.product_category_name,
         p.product_category_name_en, i.price, i.freight_value, i.shipping_limit_ts
  FROM s_items i LEFT JOIN s_products p ON i.product_id = p.product_id
), g_state_performance AS (
  SELECT customer_state AS state, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
         {_r2(_money('item_gmv'))} AS gmv, {_r2('avg(review_score)')} AS avg_review_score,
         {_pct('is_delayed')} AS delayed_delivery_pct
  FROM g_fact_orders WHERE customer_state IS NOT NULL GROUP BY customer_state
), g_category_sales AS (
  SELECT p.product_category_name_en AS category, count(DISTINCT i.order_id) AS orders,
         {_money('i.price')} AS gmv
  FROM s_items i JOIN s_products p ON i.product_id = p.product_id
  GROUP BY p.product_category_name_en
), g_category_performance AS (
  SELECT coalesce(product_category_name_en, 'unknown') AS category, count(*) AS items,
         count(DISTINCT order_id) AS orders, {_r2(_money('price'))} AS gmv,
         {_r2(f"{_money('price')} / nullif(count(price), 0)")} AS avg_item_price
  FROM g_fact_order_items GROUP BY 1
), g_kpis AS (
  SELECT count(*) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
         count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
         {_r2(_money('item_gmv'))} AS total_gmv, {_r2(_money('payment_value'))} AS total_payments,
         {_r2(f"{_money('item_gmv')} / nullif(count(*), 0)")} AS avg_order_gmv,
         {_r2('avg(review_score)')} AS avg_review_score,
         {_pct('is_delayed')} AS delayed_delivery_pct,
         {_r2('avg(delivery_time_days)')} AS avg_delivery_days
  FROM g_fact_orders
)
"""

CLEAN_CUSTOMERS = PRELUDE + "SELECT * FROM s_customers"
CLEAN_ORDERS = PRELUDE + "SELECT * FROM s_orders"
CLEAN_ORDER_ITEMS = PRELUDE + "SELECT * FROM s_items"
CLEAN_PAYMENTS = PRELUDE + "SELECT * FROM s_payments"
CLEAN_REVIEWS = PRELUDE + "SELECT * FROM s_reviews"
CLEAN_PRODUCTS = PRELUDE + "SELECT * FROM s_products"
CLEAN_SELLERS = PRELUDE + "SELECT * FROM s_sellers"
CLEAN_LEADS = PRELUDE + "SELECT * FROM s_leads"
CLEAN_DEALS = PRELUDE + "SELECT * FROM s_deals"
GEOLOCATION_CENTROIDS = PRELUDE + f"""
SELECT CAST(geolocation_zip_code_prefix AS VARCHAR) AS geolocation_zip_code_prefix,
       {_trim('geolocation_city')} AS geolocation_city, upper({_trim('geolocation_state')}) AS geolocation_state,
       avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude, count(*) AS source_rows
FROM geolocation GROUP BY 1, 2, 3"""
DIM_CUSTOMERS = PRELUDE + "SELECT DISTINCT customer_unique_id, customer_city, customer_state FROM s_customers"
ORDER_ITEM_ROLLUP = PRELUDE + "SELECT * FROM g_item_rollup"
ORDER_PAYMENT_ROLLUP = PRELUDE + "SELECT * FROM g_payment_rollup"
ORDER_REVIEW_ROLLUP = PRELUDE + "SELECT * FROM g_review_rollup"
DELIVERY_OUTCOMES = PRELUDE + "SELECT * FROM g_delivery"
FACT_ORDERS = PRELUDE + "SELECT * FROM g_fact_orders"
FACT_ORDER_ITEMS = PRELUDE + "SELECT * FROM g_fact_order_items"
EXECUTIVE_KPIS = PRELUDE + "SELECT * FROM g_kpis"
EXECUTIVE_SUMMARY = PRELUDE + """
SELECT total_orders, unique_customers, total_gmv, avg_review_score, delayed_delivery_pct,
       avg_delivery_days FROM g_kpis"""
MONTHLY_SALES = PRELUDE + f"""
SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS purchase_month, count(*) AS orders,
       count(DISTINCT customer_unique_id) AS customers, {_r2(_money('item_gmv'))} AS gmv,
       {_r2(_money('payment_value'))} AS payments,
       {_r2(f"{_money('item_gmv')} / count(*)")} AS avg_order_gmv,
       {_r2('avg(review_score)')} AS avg_review_score, {_pct('is_delayed')} AS delayed_delivery_pct
FROM g_fact_orders WHERE order_purchase_ts IS NOT NULL GROUP BY 1"""
MONTHLY_TREND = PRELUDE + f"""
SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS purchase_month,
       {_r2(_money('item_gmv'))} AS gmv, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers
FROM g_fact_orders WHERE order_purchase_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""
CATEGORY_PERFORMANCE = PRELUDE + "SELECT * FROM g_category_performance"
STATE_PERFORMANCE = PRELUDE + "SELECT * FROM g_state_performance"
TOP_CATEGORIES = PRELUDE + """
SELECT category, gmv FROM g_category_performance ORDER BY gmv DESC NULLS LAST, category LIMIT 10"""
TOP_STATES = PRELUDE + """
SELECT state, gmv, delayed_delivery_pct FROM g_state_performance
ORDER BY gmv DESC NULLS LAST, state LIMIT 5"""
ORDER_STATUS_COUNTS = PRELUDE + """
SELECT order_status, count(*) AS orders FROM g_fact_orders GROUP BY 1"""
LOGISTICS_SUMMARY = PRELUDE + f"""
SELECT {_r2('avg(delivery_time_days)')} AS avg_delivery_days,
       {_r2('avg(delivery_delay_days) FILTER (WHERE delivery_delay_days > 0)')} AS avg_delay_days,
       count(*) FILTER (WHERE is_delayed) AS delayed_orders, count(is_delayed) AS evaluated_deliveries
FROM g_fact_orders"""
STATE_DELAY_RATES = PRELUDE + """
SELECT state, orders, delayed_delivery_pct FROM g_state_performance WHERE orders >= 100
ORDER BY delayed_delivery_pct DESC NULLS LAST, state"""
LABEL_READINESS = PRELUDE + f"""
SELECT count(*) AS total_orders, count(is_delayed) AS labeled_orders,
       count(*) FILTER (WHERE is_delayed) AS delayed_orders,
       {_r2("CASE WHEN count(is_delayed) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE is_delayed) / count(is_delayed) END")} AS delayed_rate
FROM g_fact_orders"""
CATEGORIES_BY_GMV_HIGH = PRELUDE + """
SELECT category, orders, gmv FROM g_category_sales ORDER BY gmv DESC NULLS LAST, category LIMIT 5"""
CATEGORIES_BY_GMV_LOW = PRELUDE + """
SELECT category, orders, gmv FROM g_category_sales ORDER BY gmv ASC NULLS LAST, category LIMIT 5"""
CATEGORIES_BY_ORDERS_HIGH = PRELUDE + """
SELECT category, orders, gmv FROM g_category_sales
ORDER BY orders DESC, gmv DESC NULLS LAST, category LIMIT 5"""
CATEGORIES_BY_ORDERS_LOW = PRELUDE + """
SELECT category, orders, gmv FROM g_category_sales
ORDER BY orders ASC, gmv DESC NULLS LAST, category LIMIT 5"""
STATES_BY_DELAY_HIGH = PRELUDE + """
SELECT state, orders, delayed_delivery_pct FROM g_state_performance
WHERE orders >= 100 AND delayed_delivery_pct IS NOT NULL
ORDER BY delayed_delivery_pct DESC, state LIMIT 5"""
STATES_BY_DELAY_LOW = PRELUDE + """
SELECT state, orders, delayed_delivery_pct FROM g_state_performance
WHERE orders >= 100 AND delayed_delivery_pct IS NOT NULL
ORDER BY delayed_delivery_pct ASC, state LIMIT 5"""
ORDER_LOOKUP = PRELUDE + r"""
, requested AS (
  SELECT DISTINCT nullif(regexp_extract(
           ' ' || regexp_replace(strip_accents(lower(text)), '^\s+|\s+$', '', 'g') || ' ',
           '[^\p{L}\p{N}_]([0-9a-f]{32})[^\p{L}\p{N}_]', 1), '') AS order_id
  FROM question_turns
)
SELECT q.order_id, d.is_delayed, d.delivery_delay_days, o.order_status,
       CASE WHEN d.is_delayed THEN 'late' WHEN NOT d.is_delayed THEN 'on time'
            WHEN o.order_id IS NOT NULL THEN 'no outcome' ELSE 'not found' END AS outcome
FROM requested q LEFT JOIN s_orders o ON q.order_id = o.order_id
LEFT JOIN g_delivery d ON q.order_id = d.order_id
WHERE q.order_id IS NOT NULL"""
KPI_RECONCILIATION = PRELUDE + """
SELECT 'orders_reconcile' AS "check", CAST(total_orders AS DOUBLE) AS observed,
       coalesce(total_orders = (SELECT count(*) FROM g_fact_orders), false) AS passed FROM g_kpis
UNION ALL SELECT 'gmv_positive', total_gmv, coalesce(total_gmv > 0, false) FROM g_kpis
UNION ALL SELECT 'delay_pct_in_range', delayed_delivery_pct,
       coalesce(delayed_delivery_pct BETWEEN 0 AND 100, false) FROM g_kpis
UNION ALL SELECT 'review_in_range', avg_review_score, coalesce(avg_review_score BETWEEN 0 AND 5, false)
FROM g_kpis"""


def _grain(table: str, keys: list[str], name: str) -> str:
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cols = ", ".join(keys)
    return (f"SELECT '{name}' AS table_name, count(*) AS total, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} WHERE {complete})) AS unique_keys "
            f"FROM {table}")


_SOURCE_GRAINS = [("order_headers", ["order_id"]), ("customers", ["customer_id"]),
                  ("order_items", ["order_id", "order_item_id"]),
                  ("order_payments", ["order_id", "payment_sequential"]),
                  ("products", ["product_id"]), ("sellers", ["seller_id"]),
                  ("marketing_leads", ["mql_id"])]
GRAIN_CHECK = "SELECT table_name, total, unique_keys, total > 0 AND unique_keys = total AS passed FROM (" + \
    " UNION ALL ".join(_grain(t, k, t) for t, k in _SOURCE_GRAINS) + ")"

_CLEAN_GRAINS = [("s_orders", ["order_id"], "clean_orders"), ("s_customers", ["customer_id"], "clean_customers"),
                 ("s_items", ["order_id", "order_item_id"], "clean_order_items"),
                 ("s_payments", ["order_id", "payment_sequential"], "clean_payments"),
                 ("s_products", ["product_id"], "clean_products"), ("s_sellers", ["seller_id"], "clean_sellers"),
                 ("s_leads", ["mql_id"], "clean_leads"), ("g_fact_orders", ["order_id"], "fact_orders")]
DATA_QUALITY_CHECKS = PRELUDE + ", grains AS (" + " UNION ALL ".join(
    _grain(t, k, n) for t, k, n in _CLEAN_GRAINS) + """)
SELECT 'grain_' || table_name AS "check", CAST(total - unique_keys AS DOUBLE) AS observed,
       total > 0 AND total = unique_keys AS passed FROM grains
UNION ALL """ + KPI_RECONCILIATION[len(PRELUDE):]

FUNNEL_CONVERSION_BY_ORIGIN = PRELUDE + f"""
SELECT origin, count(*) AS leads, count(*) FILTER (WHERE closed) AS closed,
       {_r2("100.0 * count(*) FILTER (WHERE closed) / count(*)")} AS conversion_pct
FROM (SELECT l.origin, l.mql_id IN (SELECT mql_id FROM closed_deals) AS closed FROM s_leads l)
GROUP BY origin"""
DEAL_SELLER_SALES = PRELUDE + f"""
, d AS (SELECT seller_id, count(*) AS deals FROM closed_deals GROUP BY seller_id)
, s AS (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, {_money('price')} AS gmv
        FROM s_items WHERE seller_id IN (SELECT seller_id FROM d) GROUP BY seller_id)
SELECT d.seller_id, d.deals, coalesce(s.items, 0) AS items, coalesce(s.orders, 0) AS orders,
       coalesce(s.gmv, 0.0) AS gmv
FROM d LEFT JOIN s ON d.seller_id = s.seller_id"""
SELLER_DELIVERY_PERFORMANCE = PRELUDE + f"""
, lines AS (SELECT seller_id, count(*) AS items, {_money('price')} AS gmv FROM s_items GROUP BY seller_id)
, pairs AS (SELECT DISTINCT seller_id, order_id FROM s_items)
, per_order AS (
  SELECT p.seller_id, count(*) AS orders, {_pct('f.is_delayed')} AS delayed_delivery_pct,
         {_r2('avg(f.review_score)')} AS avg_review_score
  FROM pairs p LEFT JOIN g_fact_orders f ON p.order_id = f.order_id GROUP BY p.seller_id)
SELECT l.seller_id, s.seller_state, l.items, l.gmv, o.orders, o.delayed_delivery_pct, o.avg_review_score
FROM lines l JOIN per_order o ON l.seller_id = o.seller_id
LEFT JOIN s_sellers s ON l.seller_id = s.seller_id"""
MONTHLY_CATEGORY_GMV = PRELUDE + f"""
SELECT CAST(date_trunc('month', o.order_purchase_ts) AS DATE) AS purchase_month,
       coalesce(i.product_category_name_en, 'unknown') AS category, count(*) AS items,
       count(DISTINCT i.order_id) AS orders, {_r2(_money('i.price'))} AS gmv
FROM g_fact_order_items i JOIN s_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_ts IS NOT NULL GROUP BY 1, 2"""
KPIS_BY_STATE_MONTH = PRELUDE + f"""
, f AS (SELECT customer_state AS state, CAST(date_trunc('month', order_purchase_ts) AS DATE) AS purchase_month,
               item_gmv, is_delayed
        FROM g_fact_orders WHERE customer_state IS NOT NULL AND order_purchase_ts IS NOT NULL)
SELECT CASE grouping(state, purchase_month) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       state, purchase_month, count(*) AS orders, {_r2(_money('item_gmv'))} AS gmv,
       {_pct('is_delayed')} AS delayed_delivery_pct
FROM f GROUP BY ROLLUP (state, purchase_month)"""
CUSTOMER_SELLER_DISTANCE = PRELUDE + """
, centroid AS (
  SELECT CAST(geolocation_zip_code_prefix AS VARCHAR) AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1)
, pairs AS (SELECT DISTINCT order_id, seller_id FROM s_items)
, located AS (
  SELECT p.order_id, p.seller_id, cc.lat AS c_lat, cc.lng AS c_lng, sc.lat AS s_lat, sc.lng AS s_lng
  FROM pairs p
  LEFT JOIN s_orders o ON p.order_id = o.order_id
  LEFT JOIN s_customers c ON o.customer_id = c.customer_id
  LEFT JOIN s_sellers s ON p.seller_id = s.seller_id
  LEFT JOIN centroid cc ON c.customer_zip_code_prefix = cc.zip
  LEFT JOIN centroid sc ON s.seller_zip_code_prefix = sc.zip)
SELECT order_id, seller_id,
       2 * 6371.0 * asin(least(1.0, sqrt(
         pow(sin((radians(s_lat) - radians(c_lat)) / 2), 2)
         + cos(radians(c_lat)) * cos(radians(s_lat)) * pow(sin((radians(s_lng) - radians(c_lng)) / 2), 2)
       ))) AS distance_km
FROM located"""
CAST_FAILURE_REPORT = PRELUDE + f"""
, checked(table_name, column_name, raw, cleaned) AS (
  SELECT 'order_headers', 'order_purchase_timestamp', order_purchase_timestamp, {_ts('order_purchase_timestamp')} FROM order_headers
  UNION ALL SELECT 'order_headers', 'order_approved_at', order_approved_at, {_ts('order_approved_at')} FROM order_headers
  UNION ALL SELECT 'order_headers', 'order_delivered_carrier_date', order_delivered_carrier_date, {_ts('order_delivered_carrier_date')} FROM order_headers
  UNION ALL SELECT 'order_headers', 'order_delivered_customer_date', order_delivered_customer_date, {_ts('order_delivered_customer_date')} FROM order_headers
  UNION ALL SELECT 'order_headers', 'order_estimated_delivery_date', order_estimated_delivery_date, {_ts('order_estimated_delivery_date')} FROM order_headers
  UNION ALL SELECT 'order_items', 'shipping_limit_date', shipping_limit_date, {_ts('shipping_limit_date')} FROM order_items
  UNION ALL SELECT 'order_reviews', 'review_creation_date', review_creation_date, {_ts('review_creation_date')} FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', review_answer_timestamp, {_ts('review_answer_timestamp')} FROM order_reviews
  UNION ALL SELECT 'closed_deals', 'won_date', won_date, {_ts('won_date')} FROM closed_deals
  UNION ALL SELECT 'marketing_leads', 'first_contact_date', first_contact_date, CAST({_date('first_contact_date')} AS TIMESTAMP) FROM marketing_leads
  UNION ALL SELECT 'closed_deals', 'declared_product_catalog_size', declared_product_catalog_size,
         CASE WHEN try_cast(declared_product_catalog_size AS DECIMAL(38, 9)) IS NOT NULL THEN TIMESTAMP '2000-01-01' END
         FROM closed_deals)
SELECT table_name, column_name, count(*) FILTER (WHERE raw IS NOT NULL AND cleaned IS NULL) AS failed_values
FROM checked GROUP BY 1, 2"""
PAYMENT_TYPE_MIX = PRELUDE + f"""
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       {_r2(_money('payment_value'))} AS payment_value,
       {_r2(f"100.0 * {_money('payment_value')} / (SELECT {_money('payment_value')} FROM s_payments)")} AS value_share_pct,
       {_r2('avg(payment_installments)')} AS avg_installments
FROM s_payments GROUP BY payment_type"""
REVIEW_SCORE_BY_DELAY = PRELUDE + f"""
SELECT CASE WHEN is_delayed THEN 'late' WHEN NOT is_delayed THEN 'on time' ELSE 'no outcome' END AS delivery_outcome,
       count(*) AS orders, count(review_score) AS reviewed_orders, {_r2('avg(review_score)')} AS avg_review_score,
       {_r2("CASE WHEN count(review_score) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE review_score <= 2) / count(review_score) END")} AS low_score_pct
FROM g_fact_orders GROUP BY 1"""
REPEAT_CUSTOMER_RATE = PRELUDE + f"""
SELECT CAST(date_trunc('month', first) AS DATE) AS first_order_month, count(*) AS customers,
       count(*) FILTER (WHERE orders > 1) AS repeat_customers,
       {_r2('100.0 * count(*) FILTER (WHERE orders > 1) / count(*)')} AS repeat_pct
FROM (SELECT c.customer_unique_id, min(o.order_purchase_ts) AS first, count(*) AS orders
      FROM s_orders o JOIN s_customers c USING (customer_id) GROUP BY c.customer_unique_id)
WHERE first IS NOT NULL GROUP BY 1"""
DELIVERY_DAYS_BY_ROUTE = PRELUDE + f"""
SELECT seller_state, customer_state, count(*) AS orders, {_r2('avg(delivery_time_days)')} AS avg_delivery_days,
       quantile_cont(CAST(delivery_time_days AS DOUBLE), 0.5) AS p50_days,
       quantile_cont(CAST(delivery_time_days AS DOUBLE), 0.9) AS p90_days
FROM (SELECT DISTINCT i.order_id, s.seller_state FROM s_items i JOIN s_sellers s USING (seller_id)) r
JOIN g_fact_orders o USING (order_id)
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND delivery_time_days IS NOT NULL
GROUP BY 1, 2"""

LATE_DELIVERY_CAUSES = PRELUDE + """
SELECT o.order_id, o.delivery_delay_days, l.shipping_limit_ts,
       datediff('day', CAST(l.shipping_limit_ts AS DATE), CAST(o.order_delivered_carrier_ts AS DATE)) AS handover_delay_days,
       CASE WHEN l.shipping_limit_ts IS NULL OR o.order_delivered_carrier_ts IS NULL THEN 'unknown'
            WHEN o.order_delivered_carrier_ts > l.shipping_limit_ts THEN 'seller' ELSE 'carrier' END AS cause
FROM g_fact_orders o
LEFT JOIN (SELECT order_id, max(shipping_limit_ts) AS shipping_limit_ts FROM s_items GROUP BY 1) l USING (order_id)
WHERE o.is_delayed"""
PRODUCTS_BOUGHT_TOGETHER = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items)
, popularity AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
, pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
            FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, pa.n AS orders_a, pb.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_items) / (pa.n * pb.n) AS lift
FROM pairs JOIN popularity pa ON product_a = pa.product_id JOIN popularity pb ON product_b = pb.product_id"""
CUSTOMER_RFM_SCORES = PRELUDE + f"""
, people AS (
  SELECT customer_unique_id, max(order_purchase_ts) AS latest, count(*) AS orders, {_r2(_money('item_gmv'))} AS gmv
  FROM g_fact_orders WHERE customer_unique_id IS NOT NULL AND order_purchase_ts IS NOT NULL GROUP BY 1)
, measured AS (
  SELECT customer_unique_id, orders, gmv, count(*) OVER () AS n,
         datediff('day', CAST(latest AS DATE), CAST(max(latest) OVER () AS DATE)) AS recency_days FROM people)
SELECT customer_unique_id, recency_days, orders, gmv,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // n AS monetary_score
FROM measured"""
SELLER_HISTORY_FEATURES = PRELUDE + """
, sold AS (
  SELECT DISTINCT i.order_id, i.seller_id, o.order_purchase_ts AS t, o.order_delivered_customer_ts AS delivered, o.is_delayed
  FROM s_items i JOIN g_fact_orders o USING (order_id) WHERE o.order_purchase_ts IS NOT NULL)
SELECT a.order_id, a.seller_id, count(b.order_id) AS prior_orders,
       count(b.is_delayed) FILTER (WHERE b.delivered < a.t) AS prior_outcomes,
       avg(CAST(b.is_delayed AS DOUBLE)) FILTER (WHERE b.delivered < a.t) AS prior_delay_rate
FROM sold a LEFT JOIN sold b ON a.seller_id = b.seller_id AND b.t < a.t GROUP BY 1, 2"""
CUSTOMER_ADDRESS_HISTORY = PRELUDE + """
, seen AS (
  SELECT customer_unique_id, order_purchase_ts AS t, lower(customer_city) AS city, customer_state AS state
  FROM g_fact_orders
  WHERE customer_unique_id IS NOT NULL AND order_purchase_ts IS NOT NULL AND customer_city <> '' AND customer_state <> ''
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id, order_purchase_ts ORDER BY order_id DESC) = 1)
, moves AS (
  SELECT * FROM seen WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t)
  QUALIFY lag(city) OVER w IS DISTINCT FROM city OR lag(state) OVER w IS DISTINCT FROM state)
SELECT customer_unique_id, t AS valid_from, lead(t) OVER (PARTITION BY customer_unique_id ORDER BY t) AS valid_to,
       city AS customer_city, state AS customer_state FROM moves"""
DAILY_ORDER_BACKLOG = PRELUDE + """
, known AS (
  SELECT order_purchase_ts AS bought, order_approved_ts AS approved, order_delivered_carrier_ts AS shipped,
         order_delivered_customer_ts AS delivered, order_estimated_delivery_ts AS due
  FROM s_orders WHERE order_purchase_ts IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_ts IS NULL))
, days AS (
  SELECT CAST(unnest(generate_series(CAST(min(bought) AS DATE), CAST(max(bought) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM known)
, open_orders AS (
  SELECT day, coalesce(shipped < day + 1, false) AS shipped, coalesce(approved < day + 1, false) AS approved,
         coalesce(due < day + 1, false) AS late
  FROM days JOIN known ON bought < day + 1 AND (delivered IS NULL OR delivered >= day + 1))
SELECT day, count(*) FILTER (WHERE NOT shipped AND NOT approved) AS awaiting_approval,
       count(*) FILTER (WHERE NOT shipped AND approved) AS awaiting_handover,
       count(*) FILTER (WHERE shipped) AS in_transit, count(*) FILTER (WHERE late) AS overdue
FROM days LEFT JOIN open_orders o USING (day) GROUP BY day"""
RELATIONSHIP_CHECKS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS column_name, '{parent}' AS parent_table, count(*) AS child_rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent})) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent})) AS orphan_values,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent})) = 0 AS passed FROM {child}"""
    for column, parent, children in (
        ("customer_id", "customers", ("order_headers",)),
        ("order_id", "order_headers", ("order_items", "order_payments", "order_reviews")),
        ("product_id", "products", ("order_items",)),
        ("seller_id", "sellers", ("order_items", "closed_deals")),
        ("mql_id", "marketing_leads", ("closed_deals",)))
    for child in children)


def _profile(table: str, column: str, kind: str) -> str:
    head = f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    if kind == "string":
        return head + f"""count(*) FILTER (WHERE {column} IS NULL) AS nulls,
       count(*) FILTER (WHERE {_trim(column)} = '') AS blanks, count(DISTINCT {column}) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number,
       min(length({column})) AS min_length, max(length({column})) AS max_length FROM {table}"""
    number = f"CASE WHEN NOT isnan(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END"
    return head + f"""count(*) - count({number}) AS nulls, 0 AS blanks, count(DISTINCT {number}) AS distinct_values,
       min({number}) AS min_number, max({number}) AS max_number, NULL AS min_length, NULL AS max_length FROM {table}"""


SOURCE_PROFILE = " UNION ALL ".join(
    _profile(table, *field.split()) for table in SOURCE_TABLES for field in SOURCE_SCHEMAS[table].split(", "))

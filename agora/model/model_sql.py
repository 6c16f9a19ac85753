"""DuckDB SQL for the delay-model data queries.

Built on the warehouse prelude; the raw source tables are registered as views
under their names. The test suite compares each query with its Spark job.
"""

from __future__ import annotations

from agora.operators.warehouse_sql import PRELUDE

_NUMERIC = ("item_count", "product_count", "seller_count", "item_gmv", "freight_value", "payment_value",
            "payment_count", "max_installments", "avg_item_price", "max_item_price",
            "avg_product_weight_g", "avg_product_volume_cm3", "freight_ratio", "promised_delivery_days",
            "same_state", "purchase_month", "purchase_day_of_week", "purchase_hour")
_CATEGORICAL = ("customer_state", "main_category", "main_seller_state")

MODEL_PRELUDE = PRELUDE + """
, m_lines AS (
  SELECT i.order_id, i.price, p.product_category_name_en AS cat, p.product_weight_g AS weight,
         p.product_length_cm * p.product_height_cm * p.product_width_cm AS volume, s.seller_state AS st
  FROM s_items i LEFT JOIN s_products p ON i.product_id = p.product_id
  LEFT JOIN s_sellers s ON i.seller_id = s.seller_id
), m_cat AS (
  SELECT order_id, first(cat ORDER BY n DESC, cat) AS main_category
  FROM (SELECT order_id, cat, count(*) AS n FROM m_lines WHERE cat IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), m_state AS (
  SELECT order_id, first(st ORDER BY n DESC, st) AS main_seller_state
  FROM (SELECT order_id, st, count(*) AS n FROM m_lines WHERE st IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), m_item_features AS (
  SELECT l.order_id, avg(price) AS avg_item_price, max(price) AS max_item_price,
         avg(weight) AS avg_product_weight_g, avg(volume) AS avg_product_volume_cm3,
         any_value(c.main_category) AS main_category, any_value(s.main_seller_state) AS main_seller_state
  FROM m_lines l LEFT JOIN m_cat c ON l.order_id = c.order_id LEFT JOIN m_state s ON l.order_id = s.order_id
  GROUP BY l.order_id
), m_features AS (
  SELECT f.order_id, f.order_status, f.order_purchase_ts, f.order_estimated_delivery_ts, f.is_delayed,
         f.item_count, f.product_count, f.seller_count, f.item_gmv, f.freight_value, f.payment_value,
         f.payment_count, f.max_installments, x.avg_item_price, x.max_item_price, x.avg_product_weight_g,
         x.avg_product_volume_cm3,
         CASE WHEN f.item_gmv > 0 THEN f.freight_value / f.item_gmv ELSE 0.0 END AS freight_ratio,
         datediff('day', CAST(f.order_purchase_ts AS DATE), CAST(f.order_estimated_delivery_ts AS DATE))
           AS promised_delivery_days,
         CASE WHEN f.customer_state = x.main_seller_state THEN 1 ELSE 0 END AS same_state,
         CAST(month(f.order_purchase_ts) AS BIGINT) AS purchase_month,
         CAST(dayofweek(f.order_purchase_ts) AS BIGINT) AS purchase_day_of_week,
         CAST(hour(f.order_purchase_ts) AS BIGINT) AS purchase_hour,
         f.customer_state, x.main_category, x.main_seller_state
  FROM g_fact_orders f LEFT JOIN m_item_features x ON f.order_id = x.order_id
), m_training AS (
  SELECT order_id, order_purchase_ts, """ + ", ".join(_NUMERIC + _CATEGORICAL) + """,
         CAST(is_delayed AS INTEGER) AS target
  FROM m_features
  WHERE order_status = 'delivered' AND is_delayed IS NOT NULL AND order_purchase_ts IS NOT NULL
    AND order_estimated_delivery_ts IS NOT NULL
), m_split AS (
  SELECT *, CASE WHEN pos <= floor(n * CAST(0.70 AS DOUBLE)) THEN 'train'
                 WHEN pos <= floor(n * CAST(0.85 AS DOUBLE)) THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (ORDER BY order_purchase_ts, order_id) AS pos, count(*) OVER () AS n
        FROM m_training)
)
"""

ITEM_FEATURES = MODEL_PRELUDE + "SELECT * FROM m_item_features"
ORDER_FEATURES = MODEL_PRELUDE + "SELECT order_id, " + ", ".join(_NUMERIC + _CATEGORICAL) + " FROM m_features"
TRAINING_SET = MODEL_PRELUDE + "SELECT * FROM m_training"
TEMPORAL_SPLIT = MODEL_PRELUDE + "SELECT order_id, split FROM m_split"
SPLIT_PROFILE = MODEL_PRELUDE + """
SELECT split, count(*) AS rows, avg(target) AS delay_rate FROM m_split GROUP BY split"""
IMPUTE_MEDIAN = MODEL_PRELUDE + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature,
       (SELECT median(CAST({c} AS DOUBLE)) FROM m_split WHERE split = 'train' AND {c} IS NOT NULL
          AND NOT isnan(CAST({c} AS DOUBLE))) AS fill_value,
       (SELECT count(*) FROM m_split WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS filled_rows"""
    for c in _NUMERIC)
IMPUTE_MOST_FREQUENT = MODEL_PRELUDE + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature,
       (SELECT first(v ORDER BY n DESC, v) FROM (SELECT {c} AS v, count(*) AS n FROM m_split
          WHERE split = 'train' AND {c} IS NOT NULL GROUP BY 1)) AS fill_value,
       (SELECT count(*) FROM m_split WHERE {c} IS NULL) AS filled_rows"""
    for c in _CATEGORICAL)
_FILLED = ", ".join(
    f"""coalesce({c}, (SELECT first(v ORDER BY n DESC, v) FROM (SELECT {c} AS v, count(*) AS n
        FROM m_split WHERE split = 'train' AND {c} IS NOT NULL GROUP BY 1))) AS {c}""" for c in _CATEGORICAL)
ONE_HOT_ENCODE = MODEL_PRELUDE + f"""
, filled AS (SELECT order_id, split, {_FILLED} FROM m_split)
, pairs AS (""" + " UNION ALL ".join(
    f"SELECT order_id, split, '{c}' AS feature, {i} AS f, {c} AS category FROM filled"
    for i, c in enumerate(_CATEGORICAL)) + """)
, slots AS (
  SELECT feature, category, CAST(17 + row_number() OVER (ORDER BY f, category) AS INTEGER) AS "index"
  FROM (SELECT DISTINCT feature, f, category FROM pairs WHERE split = 'train' AND category IS NOT NULL))
SELECT p.order_id, p.feature, p.category, s."index"
FROM pairs p JOIN slots s ON p.feature = s.feature AND p.category = s.category"""
CLASS_WEIGHTS = MODEL_PRELUDE + """
SELECT count(*) FILTER (WHERE target = 0) AS negatives, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 0) AS DOUBLE) / count(*) FILTER (WHERE target = 1) AS positive_weight
FROM m_split WHERE split = 'train'"""
_MISSING = """SELECT '{c}' AS feature, avg(CAST({c} IS NULL AS INTEGER)) FILTER (WHERE split = 'train') AS train_missing,
       avg(CAST({c} IS NULL AS INTEGER)) FILTER (WHERE split = 'test') AS test_missing, """
FEATURE_DRIFT = MODEL_PRELUDE + " UNION ALL ".join([
    _MISSING.format(c=c) + f"""
       (SELECT max(abs(a - b)) FROM (
          SELECT sum(count(*) FILTER (WHERE split = 'train')) OVER (ORDER BY v) / nullif(sum(count(*) FILTER (WHERE split = 'train')) OVER (), 0) AS a,
                 sum(count(*) FILTER (WHERE split = 'test')) OVER (ORDER BY v) / nullif(sum(count(*) FILTER (WHERE split = 'test')) OVER (), 0) AS b
          FROM (SELECT split, round(CAST({c} AS DOUBLE), 6) AS v FROM m_split WHERE split <> 'validation' AND {c} IS NOT NULL)
          GROUP BY v)) AS drift
       FROM m_split""" for c in _NUMERIC] + [
    _MISSING.format(c=c) + f"""
       (SELECT sum(abs(a - b)) / 2 FROM (
          SELECT count(*) FILTER (WHERE split = 'train') / nullif(sum(count(*) FILTER (WHERE split = 'train')) OVER (), 0) AS a,
                 count(*) FILTER (WHERE split = 'test') / nullif(sum(count(*) FILTER (WHERE split = 'test')) OVER (), 0) AS b
          FROM m_split WHERE split <> 'validation' AND {c} IS NOT NULL GROUP BY {c})) AS drift
       FROM m_split""" for c in _CATEGORICAL])

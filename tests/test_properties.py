"""Properties that must hold for any input (Hypothesis-generated rows)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agora.model import preparation
from agora.operators import facts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
ORDER_IDS = st.sampled_from(["a", "b", "c", "d"])
PRICES = st.one_of(st.none(), st.integers(min_value=0, max_value=100_000).map(lambda c: c / 100))


def _orders(spark, ids):
    rows = [(o, f"c{o}", "delivered", None, None, None, None, None) for o in ids]
    return spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, "
                                 "order_purchase_ts timestamp_ntz, order_approved_ts timestamp_ntz, "
                                 "order_delivered_carrier_ts timestamp_ntz, order_delivered_customer_ts timestamp_ntz, "
                                 "order_estimated_delivery_ts timestamp_ntz")


def _items(spark, rows):
    return spark.createDataFrame([(o, i, "p", "s", p, 0.0) for i, (o, p) in enumerate(rows)],
                                 "order_id string, order_item_id int, product_id string, seller_id string, "
                                 "price double, freight_value double")


def _payments(spark, rows):
    return spark.createDataFrame([(o, i, v, 1) for i, (o, v) in enumerate(rows)],
                                 "order_id string, payment_sequential int, payment_value double, "
                                 "payment_installments int")


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "order_id string, review_score int")


def _gmv(fact):
    return {r.order_id: r.item_gmv for r in fact.select("order_id", "item_gmv").collect()}


@SETTINGS
@given(items=st.lists(st.tuples(ORDER_IDS, PRICES), max_size=12),
       payments=st.lists(st.tuples(ORDER_IDS, PRICES), max_size=8),
       reviews=st.lists(st.tuples(ORDER_IDS, st.integers(1, 5)), max_size=8))
def test_payments_and_reviews_never_change_gmv(spark, items, payments, reviews):
    orders = _orders(spark, ["a", "b", "c", "d"])
    customers = spark.createDataFrame([], "customer_id string, customer_unique_id string, "
                                      "customer_city string, customer_state string")
    base = facts.fact_orders(orders, customers, _items(spark, items), _payments(spark, []), _reviews(spark, []))
    more = facts.fact_orders(orders, customers, _items(spark, items), _payments(spark, payments),
                             _reviews(spark, reviews))
    assert _gmv(base) == _gmv(more)
    expected = {o: round(sum(p for oo, p in items if oo == o and p is not None), 2) for o in "abcd"}
    assert {k: round(v, 2) for k, v in _gmv(base).items()} == expected


@SETTINGS
@given(items=st.lists(st.tuples(ORDER_IDS, PRICES), min_size=1, max_size=20), parts=st.integers(1, 7))
def test_repartitioning_changes_no_result(spark, items, parts):
    orders = _orders(spark, ["a", "b", "c", "d"])
    customers = spark.createDataFrame([], "customer_id string, customer_unique_id string, "
                                      "customer_city string, customer_state string")
    one = facts.order_item_rollup(_items(spark, items).coalesce(1))
    many = facts.order_item_rollup(_items(spark, items).repartition(parts))
    assert sorted(one.collect()) == sorted(many.collect())
    fact = facts.fact_orders(orders.repartition(parts), customers, _items(spark, items).repartition(parts),
                             _payments(spark, []), _reviews(spark, []))
    assert _gmv(fact) == _gmv(facts.fact_orders(orders, customers, _items(spark, items),
                                                _payments(spark, []), _reviews(spark, [])))


@SETTINGS
@given(train=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=15),
       other=st.lists(st.one_of(st.none(), st.floats(-1e9, 1e9)), max_size=15))
def test_held_out_rows_never_change_fill_values(spark, train, other):
    rows = [("train", v) for v in train] + [("test", v) for v in other]
    df = spark.createDataFrame(rows, "split string, x double")
    fills = preparation.exact_medians(df.where(F.col("split") == "train"), ["x"])
    ordered = sorted(train)
    n = len(ordered)
    assert fills["x"] == (ordered[(n - 1) // 2] + ordered[n // 2]) / 2

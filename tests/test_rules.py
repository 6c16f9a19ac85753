"""Hand-computed cases for the business rules, on rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.functions import fold_text, lenient_date, lenient_timestamp, r2, rounded_int, trim_spaces
from agora.operators import cleaning, facts, metrics, reports

ORDER_COLS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
              "order_approved_at string, order_delivered_carrier_date string, "
              "order_delivered_customer_date string, order_estimated_delivery_date string")


def _orders(spark, rows):
    return cleaning.clean_orders(spark.createDataFrame(rows, ORDER_COLS))


def test_lenient_times_need_a_full_date(spark):
    texts = ["2023-02-01 10:00:00", "2023-02-01", "2023-02", "2022", "n/a", "31/12/2023 10:00:00", "",
             "2023-13-01 10:00:00", "2022-02-30", "0000-00-00 00:00:00", "2023-02-01 10:00:00.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2023, 2, 1, 10) and got[1] == dt.datetime(2023, 2, 1)
    assert got[10] == dt.datetime(2023, 2, 1, 10, 0, 0, 500000)
    assert all(v is None for v in got[2:10] + got[11:])
    dates = [r[0] for r in df.select(lenient_date("t")).collect()]
    assert dates[1] == dt.date(2023, 2, 1) and dates[0] is None and dates[8] is None


def test_trim_keeps_tabs_and_removes_unicode_spaces(spark):
    df = spark.createDataFrame([("  são paulo　",), ("\tx\t",), (None,)], "c string")
    assert [r[0] for r in df.select(trim_spaces("c")).collect()] == ["são paulo", "\tx\t", None]


def test_rounding_rules(spark):
    df = spark.createDataFrame([("20.0", 1.005), ("2.5", 2.675), ("-2.5", -0.125), ("x", None), ("", 0.0)],
                               "s string, d double")
    rows = df.select(rounded_int("s").alias("i"), r2("d").alias("r")).collect()
    assert [r.i for r in rows] == [20, 3, -3, None, None]
    # r2 rounds the double x * 100 half away from zero
    assert [r.r for r in rows] == [1.0, 2.68, -0.13, None, 0.0]


def test_fold_text(spark):
    df = spark.createDataFrame([("  Visão GERAL Ação ",)], "t string")
    assert df.select(fold_text("t")).first()[0] == "visao geral acao"


def test_fact_combines_children_without_multiplying_money(spark):
    orders = _orders(spark, [("o1", "c1", "delivered", "2024-01-10 08:00:00", None, None,
                              "2024-01-10 12:00:00", "2024-01-10 00:00:00"),
                             ("o2", "c2", " DELIVERED ", None, None, None, None, None)])
    customers = cleaning.clean_customers(spark.createDataFrame(
        [("c1", "u1", "01234", " São Paulo ", " sp ")], "customer_id string, customer_unique_id string, "
        "customer_zip_code_prefix string, customer_city string, customer_state string"))
    items = spark.createDataFrame([("o1", 1, "p1", "s1", 10.0, 1.0), ("o1", 2, "p2", "s1", 20.0, None)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, "
                                  "price double, freight_value double")
    payments = spark.createDataFrame([("o1", 1, 15.0, 2), ("o1", 2, 18.0, 3)],
                                     "order_id string, payment_sequential int, payment_value double, "
                                     "payment_installments int")
    reviews = spark.createDataFrame([("o1", 2), ("o1", 5)], "order_id string, review_score int")
    fact = {r.order_id: r for r in facts.fact_orders(orders, customers, items, payments, reviews).collect()}
    o1, o2 = fact["o1"], fact["o2"]
    assert (o1.item_gmv, o1.payment_value, o1.review_score, o1.item_count) == (30.0, 33.0, 3.5, 2)
    assert (o1.product_count, o1.seller_count, o1.max_installments, o1.freight_value) == (2, 1, 3, 1.0)
    assert (o1.customer_city, o1.customer_state, o1.customer_unique_id) == ("São Paulo", "SP", "u1")
    # Late by hours only: delayed, by 0 days.
    assert (o1.is_delayed, o1.delivery_delay_days, o1.delivery_time_days) == (True, 0, 0)
    assert (o2.item_count, o2.item_gmv, o2.payment_count, o2.max_installments) == (0, 0.0, 0, 0)
    assert o2.review_score is None and o2.is_delayed is None and o2.order_status == "delivered"
    summary = reports.logistics_summary(facts.fact_orders(orders, customers, items, payments, reviews))
    row = summary.first()
    assert (row.delayed_orders, row.evaluated_deliveries, row.avg_delay_days) == (1, 1, None)


def test_average_review_is_a_mean_of_order_means(spark):
    fact = spark.createDataFrame([("a", 1.0), ("b", 4.0), ("c", None)], "order_id string, review_score double")
    fact = fact.select("order_id", "review_score", F.lit("u").alias("customer_unique_id"),
                       F.lit("delivered").alias("order_status"), F.lit(1.0).alias("item_gmv"),
                       F.lit(1.0).alias("payment_value"), F.lit(None).cast("boolean").alias("is_delayed"),
                       F.lit(None).cast("long").alias("delivery_time_days"))
    assert metrics.executive_kpis(fact).first().avg_review_score == 2.5


def test_kpis_of_an_empty_fact(spark):
    fact = spark.createDataFrame([], "order_id string, customer_unique_id string, order_status string, "
                                 "item_gmv double, payment_value double, review_score double, "
                                 "is_delayed boolean, delivery_time_days long")
    row = metrics.executive_kpis(fact).first()
    assert (row.total_orders, row.unique_customers, row.delivered_orders, row.canceled_orders) == (0, 0, 0, 0)
    assert row.total_gmv is None and row.avg_order_gmv is None and row.delayed_delivery_pct is None


def test_state_floor_is_inclusive(spark):
    perf = spark.createDataFrame([("AA", 99, 50.0), ("BB", 100, 10.0), ("CC", 300, None)],
                                 "state string, orders long, delayed_delivery_pct double")
    assert [r.state for r in reports.state_delay_rates(perf).collect()] == ["BB", "CC"]
    assert [r.state for r in reports.states_by_delay(perf, highest=True).collect()] == ["BB"]


def test_missing_product_is_unknown_in_performance_but_dropped_in_chat_rankings(spark):
    items = spark.createDataFrame([("o1", "p1", 10.0), ("o2", "gone", 5.0)],
                                  "order_id string, product_id string, price double")
    products = spark.createDataFrame([("p1", "tools")], "product_id string, product_category_name_en string")
    fact_items = items.join(products, "product_id", "left")
    perf = {r.category: r.gmv for r in metrics.category_performance(fact_items).collect()}
    assert perf == {"tools": 10.0, "unknown": 5.0}
    assert [r.category for r in reports.category_sales(items, products).collect()] == ["tools"]


def test_order_lookup_outcomes(spark):
    orders = _orders(spark, [("a" * 32, "c", "delivered", "2024-01-01 00:00:00", None, None,
                              "2024-01-05 00:00:00", "2024-01-04 00:00:00"),
                             ("b" * 32, "c", "shipped", "2024-01-01 00:00:00", None, None, None,
                              "2024-01-04 00:00:00")])
    ids = spark.createDataFrame([("a" * 32,), ("b" * 32,), ("c" * 32,), ("a" * 32,)], "order_id string")
    got = {r.order_id[0]: (r.outcome, r.delivery_delay_days) for r in reports.order_lookup(ids, orders).collect()}
    assert got == {"a": ("late", 1), "b": ("no outcome", None), "c": ("not found", None)}


def test_strict_casts_fail_the_job(spark):
    import pytest

    raw = spark.createDataFrame([("o", "x", 1.0)], "order_id string, order_item_id string, price double") \
        .select("order_id", "order_item_id", F.lit("p").alias("product_id"), F.lit("s").alias("seller_id"),
                F.lit(None).cast("string").alias("shipping_limit_date"), "price",
                F.lit(None).cast("double").alias("freight_value"))
    with pytest.raises(Exception):
        cleaning.clean_order_items(raw).collect()

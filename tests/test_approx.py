"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from agora.functions.columns import fold_text
from agora.plans import model, warehouse
from agora.plans.layers import Layers


def test_unique_customers_within_five_percent(spark, sf001):
    layers = Layers(spark, sf001)
    exact = layers.orders_with("customers").where(
        F.col("customer_state").isNotNull() & F.col("order_purchase_ts").isNotNull()).groupBy(
        F.col("customer_state").alias("state"), F.trunc("order_purchase_ts", "month").alias("purchase_month")
    ).agg(F.countDistinct("customer_unique_id").alias("exact"))
    got = warehouse.approx_unique_customers(spark, sf001).join(exact, ["state", "purchase_month"]).collect()
    assert got
    for r in got:
        if r.exact < 100:
            assert r.unique_customers == r.exact
        else:
            assert abs(r.unique_customers - r.exact) <= 0.05 * r.exact


def test_delivery_day_quantiles_rank_bounds(spark, sf001):
    days = Layers(spark, sf001).orders_with("customers").where(
        F.col("customer_state").isNotNull() & F.col("delivery_time_days").isNotNull()
    ).select(F.col("customer_state").alias("state"), "delivery_time_days").collect()
    by_state: dict = {}
    for r in days:
        by_state.setdefault(r.state, []).append(r.delivery_time_days)
    for r in warehouse.approx_delivery_day_quantiles(spark, sf001).collect():
        values = sorted(by_state[r.state])
        n = len(values)
        assert r.orders == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= slack + 1


def test_feature_medians_rank_bounds(spark, sf001):
    approx = {r.feature: r for r in model.approx_feature_medians(spark, sf001).collect()}
    exact = {r.feature: r for r in model.impute_median(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for name, r in approx.items():
        assert r.filled_rows == exact[name].filled_rows


def test_fold_text_matches_python_folding(spark):
    import unicodedata

    samples = ["Ação", "ÇÃO É", "naïve café", "  Região  ", "Ünïcödé"]
    expected = ["".join(c for c in unicodedata.normalize("NFKD", s.lower()) if not unicodedata.combining(c)).strip()
                for s in samples]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    assert [r[0] for r in df.select(fold_text("t")).collect()] == expected

"""Shared metric aggregations over the facts.

Each measure is defined once as a Column (``order_measures``) and reused by
every grouping, so the executive, monthly, state and state-month tables can
never disagree on what "GMV" or "delay rate" means. All of them are single
``groupBy`` aggregations: partial aggregation on the map side, one shuffle of
the (small) partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions import delay_pct, money_sum, r2, safe_ratio


def _orders():
    return F.count(F.lit(1))


def _customers():
    return F.countDistinct("customer_unique_id")


def _gmv():
    return money_sum("item_gmv")


def order_measures() -> dict:
    """Measures over order-fact rows, by output name."""
    return {
        "orders": _orders(),
        "customers": _customers(),
        "gmv": r2(_gmv()),
        "payments": r2(money_sum("payment_value")),
        "avg_order_gmv": r2(safe_ratio(_gmv(), _orders())),
        "avg_review_score": r2(F.avg("review_score")),
        "delayed_delivery_pct": delay_pct("is_delayed"),
        "avg_delivery_days": r2(F.avg("delivery_time_days")),
    }


def _pick(*names: str) -> list:
    measures = order_measures()
    return [measures[n].alias(n) for n in names]


def executive_kpis(fact: DataFrame) -> DataFrame:
    """One row of marketplace KPIs over all orders (canceled ones included in GMV)."""
    m = order_measures()
    return fact.agg(
        m["orders"].alias("total_orders"),
        m["customers"].alias("unique_customers"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
        m["gmv"].alias("total_gmv"),
        m["payments"].alias("total_payments"),
        m["avg_order_gmv"].alias("avg_order_gmv"),
        m["avg_review_score"].alias("avg_review_score"),
        m["delayed_delivery_pct"].alias("delayed_delivery_pct"),
        m["avg_delivery_days"].alias("avg_delivery_days"),
    )


def purchase_month(col: str = "order_purchase_ts"):
    """First day of the purchase's calendar month, as a DATE."""
    return F.trunc(F.col(col), "month")


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Per purchase month: orders, customers, GMV, payments, order value, review, delay rate."""
    return (
        fact.where(F.col("order_purchase_ts").isNotNull())
        .groupBy(purchase_month().alias("purchase_month"))
        .agg(*_pick("orders", "customers", "gmv", "payments", "avg_order_gmv",
                    "avg_review_score", "delayed_delivery_pct"))
    )


def category_performance(fact_items: DataFrame) -> DataFrame:
    """Per English category ('unknown' for a missing product): items, orders, GMV, mean price."""
    gmv = money_sum("price")
    return (
        fact_items.groupBy(F.coalesce("product_category_name_en", F.lit("unknown")).alias("category"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.countDistinct("order_id").alias("orders"),
            r2(gmv).alias("gmv"),
            r2(safe_ratio(gmv, F.count("price"))).alias("avg_item_price"),
        )
    )


def state_performance(fact: DataFrame) -> DataFrame:
    """Per customer state: orders, customers, GMV, review and delay rate."""
    return (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy(F.col("customer_state").alias("state"))
        .agg(*_pick("orders", "customers", "gmv", "avg_review_score", "delayed_delivery_pct"))
    )


def state_totals(fact: DataFrame) -> DataFrame:
    """The measures of every customer state and, where ``is_total``, of all orders, in one aggregation.

    Orders without a state count in the total and in a row with a NULL state.
    """
    return fact.withColumnRenamed("customer_state", "state").rollup("state").agg(
        (F.grouping_id() == 1).alias("is_total"),
        *_pick("orders", "customers", "gmv", "avg_review_score", "delayed_delivery_pct", "avg_delivery_days"))


def kpis_by_state_month(fact: DataFrame) -> DataFrame:
    """Orders, GMV and delay rate per (state, month), per state, and in total.

    One ``rollup`` gives the three levels in a single aggregation; the level
    comes from ``grouping_id`` so that data NULLs never pass for subtotals.
    """
    keyed = fact.where(F.col("customer_state").isNotNull() & F.col("order_purchase_ts").isNotNull()) \
        .select(F.col("customer_state").alias("state"), purchase_month().alias("purchase_month"),
                "item_gmv", "is_delayed")
    rolled = keyed.rollup("state", "purchase_month").agg(
        F.grouping_id().alias("_gid"), *_pick("orders", "gmv", "delayed_delivery_pct"))
    level = (F.when(F.col("_gid") == 0, "state_month")
             .when(F.col("_gid") == 1, "state").otherwise("total"))
    return rolled.select(level.alias("level"), "state", "purchase_month", "orders", "gmv",
                         "delayed_delivery_pct")


def monthly_category_gmv(fact_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item sales per (purchase month, English category) for orders with a purchase time."""
    months = orders.where(F.col("order_purchase_ts").isNotNull()).select(
        "order_id", purchase_month().alias("purchase_month"))
    return (
        fact_items.join(months, "order_id", "inner")
        .groupBy("purchase_month",
                 F.coalesce("product_category_name_en", F.lit("unknown")).alias("category"))
        .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"),
             r2(money_sum("price")).alias("gmv"))
    )


def approx_unique_customers(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per (state, month) with mergeable HLL sketches.

    Sketches are built map-side and merged, so memory per group is fixed
    (2^lg_config_k registers) whatever the history's size. Small groups stay
    in the sketch's exact list mode.
    """
    keyed = fact.where(F.col("customer_state").isNotNull() & F.col("order_purchase_ts").isNotNull())
    return keyed.groupBy(F.col("customer_state").alias("state"), purchase_month().alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_config_k))
        .cast("double").alias("unique_customers"),
    )


def approx_delivery_day_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state (rank error ≤ n / accuracy)."""
    known = fact.where(F.col("customer_state").isNotNull() & F.col("delivery_time_days").isNotNull())
    q = F.percentile_approx("delivery_time_days", [0.5, 0.9], accuracy)
    return known.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select("state", "orders", F.col("_q")[0].cast("long").alias("p50_days"),
             F.col("_q")[1].cast("long").alias("p90_days"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per cleaned payment type: payments, orders, value, share of all value, mean instalments.

    The grand total is one extra row of the same aggregation (a ``rollup``),
    spread back with a window over the small per-type result.
    """
    value = money_sum("payment_value")
    per_type = payments.rollup("payment_type").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"), value.alias("_value"),
        r2(F.avg("payment_installments")).alias("avg_installments"))
    # One row per payment type plus the total: a window over a vocabulary-sized table.
    everything = Window.partitionBy(F.lit(1))
    total = F.max(F.when(F.col("_gid") == 1, F.col("_value"))).over(everything)
    return per_type.withColumn("_total", total).where(F.col("_gid") == 0).select(
        "payment_type", "payments", "orders", r2(F.col("_value")).alias("payment_value"),
        r2(safe_ratio(F.lit(100.0) * F.col("_value"), F.col("_total"))).alias("value_share_pct"),
        "avg_installments")


def review_score_by_delay(orders: DataFrame) -> DataFrame:
    """Review scores of late, on-time and not-yet-known deliveries.

    ``orders`` needs ``is_delayed`` and ``review_score`` (an order view with
    reviews). low_score_pct is the share of reviewed orders whose mean score
    is at most 2.
    """
    outcome = (F.when(F.col("is_delayed"), "late").when(~F.col("is_delayed"), "on time")
               .otherwise("no outcome"))
    reviewed = F.count("review_score")
    return orders.groupBy(outcome.alias("delivery_outcome")).agg(
        F.count(F.lit(1)).alias("orders"), reviewed.alias("reviewed_orders"),
        r2(F.avg("review_score")).alias("avg_review_score"),
        r2(safe_ratio(F.lit(100.0) * F.count_if(F.col("review_score") <= 2), reviewed)).alias("low_score_pct"))


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Customers and those who order more than once, by the month of their first order.

    ``orders`` needs ``customer_unique_id`` (an order view with customers). All
    orders of a person count, whatever their status; a person without any
    readable purchase time has no first month and is left out.
    """
    people = orders.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.min("order_purchase_ts").alias("first"), F.count(F.lit(1)).alias("orders")).where(F.col("first").isNotNull())
    customers, repeats = F.count(F.lit(1)), F.count_if(F.col("orders") > 1)
    return people.groupBy(F.trunc(F.to_date("first"), "month").alias("first_order_month")).agg(
        customers.alias("customers"), repeats.alias("repeat_customers"),
        r2(safe_ratio(F.lit(100.0) * repeats, customers)).alias("repeat_pct"))

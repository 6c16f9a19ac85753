"""Facts and dimensions: the order fact, the item fact and two dimensions.

The order fact is built the way money must be combined: every child table
(items, payments, reviews) is first reduced to one row per order, and only
then joined, so a payment or a review never multiplies an item's value. The
three rollups come out hash-partitioned on ``order_id``; the joins that
follow reuse that partitioning instead of shuffling the rollups again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import day_diff, money_sum

# Columns of the order fact, in published order.
FACT_ORDER_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
    "order_status", "order_purchase_ts", "order_approved_ts", "order_delivered_carrier_ts",
    "order_delivered_customer_ts", "order_estimated_delivery_ts", "item_count", "product_count",
    "seller_count", "item_gmv", "freight_value", "payment_value", "payment_count",
    "max_installments", "review_score", "delivery_time_days", "delivery_delay_days", "is_delayed",
)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Distinct (person, city, state) of cleaned customers; NULL is a value."""
    return customers.select("customer_unique_id", "customer_city", "customer_state").distinct()


def dim_products(products: DataFrame) -> DataFrame:
    """The cleaned products, published unchanged as the product dimension."""
    return products


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order: lines, distinct products and sellers, merchandise value, freight.

    Money is summed exactly (see ``money_sum``). An order holds few lines, so
    its products and sellers are gathered as sets in the one shuffle that the
    sums need.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.size(F.collect_set("product_id")).cast("long").alias("product_count"),
        F.size(F.collect_set("seller_id")).cast("long").alias("seller_count"),
        money_sum("price").alias("item_gmv"),
        money_sum("freight_value").alias("freight_value"),
    )


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: number of payments, total paid, most instalments."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        money_sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
    )


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score over all its review rows."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def delivery_measures() -> dict:
    """Delivery time, signed delay and the three-valued late flag, by name.

    Day counts are calendar-day differences; the flag compares full times,
    so a noon delivery against a same-day midnight estimate is late by 0 days.
    Each is NULL when one of its two times is NULL, whatever the status.
    """
    delivered = F.col("order_delivered_customer_ts")
    return {
        "delivery_time_days": day_diff(delivered, "order_purchase_ts"),
        "delivery_delay_days": day_diff(delivered, "order_estimated_delivery_ts"),
        "is_delayed": delivered > F.col("order_estimated_delivery_ts"),
    }


def delivery_outcomes(orders: DataFrame) -> DataFrame:
    """Per order: delivery_time_days, delivery_delay_days, is_delayed."""
    return orders.select("order_id", *[c.alias(n) for n, c in delivery_measures().items()])


def order_view(orders: DataFrame, customers: DataFrame | None = None,
               items: DataFrame | None = None, payments: DataFrame | None = None,
               reviews: DataFrame | None = None) -> DataFrame:
    """One row per order with the measures of the child tables given, and delivery measures.

    Queries that need only some measures join only those children, which keeps
    their plans short.
    """
    # Order-keyed rollups first: they share the orders' partitioning on
    # ``order_id`` (or bucketing, when the inputs are bucketed tables). The
    # customer lookup, keyed differently, comes last.
    joined = orders
    for child, rollup in ((items, order_item_rollup), (payments, order_payment_rollup),
                          (reviews, order_review_rollup)):
        if child is not None:
            joined = joined.join(rollup(child), "order_id", "left")
    if customers is not None:
        people = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
        joined = joined.join(people, "customer_id", "left")
    zero = {
        "item_count": "long", "product_count": "long", "seller_count": "long",
        "item_gmv": "double", "freight_value": "double", "payment_value": "double",
        "payment_count": "long", "max_installments": "int",
    }
    present = set(joined.columns)
    derived = {c: F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t).alias(c)
               for c, t in zero.items() if c in present}
    derived.update({n: c.alias(n) for n, c in delivery_measures().items()})
    names = [c for c in FACT_ORDER_COLUMNS if c in present or c in derived]
    return joined.select(*[derived.get(name, F.col(name)) for name in names])


def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with customer, item, payment, review and delivery measures.

    All inputs are cleaned tables. The three per-order rollups join on
    ``order_id``, then customers on ``customer_id``. Item and payment
    measures default to 0 for orders without such rows; the review stays NULL.
    """
    return order_view(orders, customers, items, payments, reviews)


def fact_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleaned item line with its product's raw and English category.

    Product ids are unique, so the left join neither multiplies nor drops a
    line; an unknown product gives NULL categories.
    """
    categories = products.select("product_id", "product_category_name", "product_category_name_en")
    return items.join(categories, "product_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "product_category_name",
        "product_category_name_en", "price", "freight_value", "shipping_limit_ts",
    )

"""Reports, rankings and lookups behind the dashboard and the chat tool.

Rankings are ``orderBy(...).limit(n)``, which Spark plans as a top-k
(``TakeOrderedAndProject``): each task keeps only its n best rows, so no full
sort happens. Ties always end on the group key, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions import fold_text, money_sum, r2, safe_ratio


def monthly_trend(monthly: DataFrame, metrics=("gmv", "orders", "customers")) -> DataFrame:
    """Chosen monthly metrics in ascending month order, for a trend chart."""
    return monthly.select("purchase_month", *metrics).orderBy("purchase_month")


def top_categories(category_perf: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the highest GMV; ties to the smaller name."""
    return category_perf.select("category", "gmv").orderBy(
        F.desc_nulls_last("gmv"), F.asc("category")).limit(n)


def top_states(state_perf: DataFrame, n: int = 5) -> DataFrame:
    """The n states with the highest GMV, with their delay rate."""
    return state_perf.select("state", "gmv", "delayed_delivery_pct").orderBy(
        F.desc_nulls_last("gmv"), F.asc("state")).limit(n)


def order_status_counts(fact: DataFrame) -> DataFrame:
    """Orders per cleaned status, largest first; NULL is its own group."""
    return fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders")).orderBy(
        F.desc("orders"), F.asc_nulls_last("order_status"))


def logistics_summary(fact: DataFrame) -> DataFrame:
    """Mean delivery days, mean positive delay, delayed and evaluated deliveries."""
    delay = F.col("delivery_delay_days")
    return fact.agg(
        r2(F.avg("delivery_time_days")).alias("avg_delivery_days"),
        r2(F.avg(F.when(delay > 0, delay))).alias("avg_delay_days"),
        F.count_if(F.col("is_delayed")).alias("delayed_orders"),
        F.count("is_delayed").alias("evaluated_deliveries"),
    )


def state_delay_rates(state_perf: DataFrame, min_orders: int = 100) -> DataFrame:
    """States with at least ``min_orders`` orders, worst delay rate first (NULL rates last)."""
    return state_perf.where(F.col("orders") >= min_orders).select(
        "state", "orders", "delayed_delivery_pct").orderBy(
        F.desc_nulls_last("delayed_delivery_pct"), F.asc("state"))


def label_readiness(fact: DataFrame) -> DataFrame:
    """How many orders carry a delay label, and the share of late ones (all statuses)."""
    labeled = F.count("is_delayed")
    delayed = F.count_if(F.col("is_delayed"))
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        labeled.alias("labeled_orders"),
        delayed.alias("delayed_orders"),
        r2(safe_ratio(F.lit(100.0) * delayed, labeled)).alias("delayed_rate"),
    )


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per English category of items with a known product: distinct orders, unrounded GMV."""
    known = items.join(products.select("product_id", "product_category_name_en"), "product_id", "inner")
    return known.groupBy(F.col("product_category_name_en").alias("category")).agg(
        F.countDistinct("order_id").alias("orders"), money_sum("price").alias("gmv"))


def categories_by_gmv(sales: DataFrame, highest: bool = True, n: int = 5) -> DataFrame:
    """Top or bottom n categories by GMV; NULL GMV last; ties to the smaller name."""
    gmv = F.desc_nulls_last("gmv") if highest else F.asc_nulls_last("gmv")
    return sales.orderBy(gmv, F.asc("category")).limit(n).select("category", "orders", "gmv")


def categories_by_orders(sales: DataFrame, highest: bool = True, n: int = 5) -> DataFrame:
    """Top or bottom n categories by orders; ties to the higher GMV, then the smaller name."""
    orders = F.desc("orders") if highest else F.asc("orders")
    return sales.orderBy(orders, F.desc_nulls_last("gmv"), F.asc("category")).limit(n).select(
        "category", "orders", "gmv")


def states_by_delay(state_perf: DataFrame, highest: bool = True, n: int = 5,
                    min_orders: int = 100) -> DataFrame:
    """Top or bottom n states by delay rate among states with enough orders."""
    rate = F.desc("delayed_delivery_pct") if highest else F.asc("delayed_delivery_pct")
    return (
        state_perf.where((F.col("orders") >= min_orders) & F.col("delayed_delivery_pct").isNotNull())
        .select("state", "orders", "delayed_delivery_pct")
        .orderBy(rate, F.asc("state")).limit(n)
    )


# A requested order id: the first whole word of exactly 32 hexadecimal characters.
ORDER_ID_PATTERN = r"(?<![\p{L}\p{N}_])([0-9a-f]{32})(?![\p{L}\p{N}_])"


def requested_order_id(text_col) -> F.Column:
    """The order id named in a question (after folding), or NULL."""
    found = F.regexp_extract(fold_text(text_col), ORDER_ID_PATTERN, 1)
    return F.when(found != "", found)


def order_lookup(ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivery outcome of each requested id: late, on time, no outcome, or not found.

    ``ids`` has one column ``order_id``. Only the order header is needed, so
    the lookup joins the requested ids to cleaned orders without building the
    whole fact.
    """
    from agora.operators.facts import delivery_measures

    measures = delivery_measures()
    known = orders.select(
        "order_id", "order_status",
        measures["is_delayed"].alias("is_delayed"),
        measures["delivery_delay_days"].alias("delivery_delay_days"),
        F.lit(True).alias("_found"),
    )
    wanted = ids.distinct()
    # Only the requested orders go on, so a short list can be broadcast to the scan.
    joined = wanted.join(known.join(wanted, "order_id", "left_semi"), "order_id", "left")
    outcome = (F.when(F.col("is_delayed"), "late")
               .when(~F.col("is_delayed"), "on time")
               .when(F.col("_found"), "no outcome")
               .otherwise("not found"))
    return joined.select("order_id", "is_delayed", "delivery_delay_days", "order_status",
                         outcome.alias("outcome"))


def executive_summary(kpis: DataFrame) -> DataFrame:
    """The six headline KPIs of the chat tool's summary."""
    return kpis.select("total_orders", "unique_customers", "total_gmv", "avg_review_score",
                       "delayed_delivery_pct", "avg_delivery_days")


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Orders that wait for approval, handover or delivery at the end of each day, and how many are overdue.

    ``orders`` are cleaned orders. Canceled and unavailable orders, and delivered
    ones without a delivery time, are left out, as their end is unknown. Every
    order adds one to a column on the day it enters a state and takes it off
    on the day it leaves; running totals over the calendar give the report, so
    the work does not grow with the days an order is open.
    """
    status, never = F.col("order_status"), F.lit("9999-12-31").cast("date")
    endless = status.isin("canceled", "unavailable") | ((status == "delivered") & F.col("order_delivered_customer_ts").isNull())
    known = orders.where(F.col("order_purchase_ts").isNotNull() & ~F.coalesce(endless, F.lit(False))).select(
        F.to_date("order_purchase_ts").alias("bought"),
        *[F.coalesce(F.to_date(f"order_{time}_ts"), never).alias(name) for name, time in (
            ("approved", "approved"), ("shipped", "delivered_carrier"), ("delivered", "delivered_customer"),
            ("due", "estimated_delivery"))])
    states = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "shipped", "delivered")),
        "awaiting_handover": (F.greatest("bought", "approved"), F.least("shipped", "delivered")),
        "in_transit": (F.greatest("bought", "shipped"), F.col("delivered")),
        "overdue": (F.greatest("bought", "due"), F.col("delivered")),
    }
    steps = [F.when(start < end, F.struct(day.alias("day"), F.lit(name).alias("state"), F.lit(step).alias("step")))
             for name, (start, end) in states.items() for day, step in ((start, 1), (end, -1))]
    changes = known.select(F.explode(F.array_compact(F.array(*steps))).alias("c")).groupBy("c.day").agg(
        *[F.sum(F.when(F.col("c.state") == name, F.col("c.step"))).alias(name) for name in states])
    calendar = known.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in states])

"""What customers buy together, how much they are worth, and why deliveries are late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions import day_diff, money_sum
from agora.functions.ordering import running_totals
from agora.session import written_once


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each late order: did the seller hand over after the shipping limit, or was the carrier slow?

    ``orders`` needs the delivery measures. The latest shipping limit of the
    order's lines counts; without it or the handover time the cause is unknown.
    """
    limits = items.groupBy("order_id").agg(F.max("shipping_limit_ts").alias("shipping_limit_ts"))
    handover, limit = F.col("order_delivered_carrier_ts"), F.col("shipping_limit_ts")
    cause = F.when(handover > limit, "seller").when(handover <= limit, "carrier").otherwise("unknown")
    return orders.where("is_delayed").join(limits, "order_id", "left").select(
        "order_id", "delivery_delay_days", "shipping_limit_ts",
        day_diff(handover, limit).alias("handover_delay_days"), cause.alias("cause"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Orders that hold both products of each pair, and how much more often than chance (``lift``).

    Orders with a single product take no part in the join. Pairs are counted
    before they are shuffled, and the counts of single products are looked up
    only for finished pairs.
    """
    baskets = items.select("order_id", "product_id").distinct()
    several = baskets.groupBy("order_id").count().where("count > 1").select("order_id")
    shared = baskets.join(several, "order_id", "left_semi")
    pairs = (
        shared.withColumnRenamed("product_id", "product_a")
        .join(shared.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = items.select(F.count_distinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(held.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(held.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
    )


# Measures of a customer that get a score, each as a number of which more is better.
_SCORED = {"recency": "-recency_days", "frequency": "orders", "monetary": "gmv"}


def _fifths(people: DataFrame) -> dict[str, Column]:
    """Score 1 to 5 of each measure: 1 + floor(5 × share of people who are strictly worse).

    A score rises with its measure, so four boundary values describe it. They
    come from running totals over the distinct values of all three measures,
    and only they reach the driver.
    """
    measures = F.array(*[F.struct(F.lit(i).alias("measure"), F.expr(value).cast("double").alias("value"))
                         for i, value in enumerate(_SCORED.values())])
    counts = people.select(F.explode(measures).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("people"))
    ranked, totals = running_totals(counts, "key", ["people"])
    everyone = int(totals["people"]) // len(_SCORED)
    worse = (F.col("cum_people") - F.col("people")).cast("long") - F.col("key.measure") * F.lit(everyone)
    score = F.floor(worse * 5 / F.lit(max(everyone, 1))) + 1
    lowest = ranked.groupBy("key.measure", score.alias("score")).agg(F.min("key.value").alias("value")).collect()
    scores = {}
    for i, (name, value) in enumerate(_SCORED.items()):
        column = F.lit(1)
        for row in sorted((r for r in lowest if r["measure"] == i), key=lambda r: r["score"]):
            column = F.when(F.expr(value).cast("double") >= row["value"], F.lit(int(row["score"]))).otherwise(column)
        scores[name] = column
    return scores


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Recency, frequency and money of each customer person, each scored from 1 to 5 (best).

    ``orders`` needs ``customer_unique_id``, ``order_purchase_ts`` and
    ``item_gmv``. Recency counts days back from the latest purchase of all.
    Equal values get equal scores.
    """
    known = orders.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_ts").isNotNull())
    people = written_once(known.groupBy("customer_unique_id").agg(
        F.max("order_purchase_ts").alias("latest"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum("item_gmv"), F.lit(0.0)).alias("gmv")), "customers")
    newest = people.select(F.max("latest")).scalar()
    measured = people.select("customer_unique_id", day_diff(newest, "latest").alias("recency_days"), "orders", "gmv")
    scores = _fifths(measured)
    return measured.select("*", *[scores[name].alias(f"{name}_score") for name in _SCORED])


def seller_history_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each order and seller: the seller's earlier orders and late rate as known at purchase time.

    ``orders`` needs ``order_purchase_ts``, ``order_delivered_customer_ts`` and
    ``is_delayed``. An order becomes known when it is bought, its outcome when
    it is delivered; only what is strictly earlier counts. Each seller's events
    are totalled by hour first, so even a seller with a large share of all
    orders is spread over as many tasks as it has busy hours.
    """
    bought = orders.where(F.col("order_purchase_ts").isNotNull()).select(
        "order_id", "order_purchase_ts", "order_delivered_customer_ts", "is_delayed")
    sales = items.select("order_id", "seller_id").distinct().join(bought, "order_id")

    def event(at, order, outcome, late):
        return F.struct(at.alias("at"), order.alias("order_id"), F.when(order.isNotNull(), 1).otherwise(0).alias("orders"),
                        F.lit(outcome).alias("outcomes"), late.alias("late"))

    purchase = event(F.col("order_purchase_ts"), F.col("order_id"), 0, F.lit(0))
    # A delivery dated before its own purchase is known from the purchase on.
    outcome = event(F.greatest("order_purchase_ts", "order_delivered_customer_ts"), F.lit(None).cast("string"), 1,
                    F.col("is_delayed").cast("int"))
    events = sales.select("seller_id", F.explode(F.when(F.col("is_delayed").isNull(), F.array(purchase))
                                                 .otherwise(F.array(purchase, outcome))).alias("e")) \
        .select("seller_id", "e.*").withColumn("hour", F.unix_date(F.to_date("at")).cast("long") * 24 + F.hour("at"))
    counts = ("orders", "outcomes", "late")

    earlier_hours = Window.partitionBy("seller_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("seller_id", "hour").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "seller_id", "hour", *[F.coalesce(F.sum(c).over(earlier_hours), F.lit(0)).alias(f"before_{c}") for c in counts])
    # Microseconds into the hour: a number, so a range frame can end just before the row's own instant.
    within = F.expr("CAST(extract(MINUTE FROM at) * 60000000L + extract(SECOND FROM at) * 1000000L AS BIGINT)")
    same_hour = Window.partitionBy("seller_id", "hour").orderBy("within").rangeBetween(Window.unboundedPreceding, -1)
    running = events.withColumn("within", within).select(
        "seller_id", "hour", "order_id", *[F.coalesce(F.sum(c).over(same_hour), F.lit(0)).alias(c) for c in counts])
    known = {c: F.col(c) + F.col(f"before_{c}") for c in counts}
    return running.where(F.col("order_id").isNotNull()).join(before, ["seller_id", "hour"]).select(
        "order_id", "seller_id", known["orders"].alias("prior_orders"), known["outcomes"].alias("prior_outcomes"),
        F.try_divide(known["late"].cast("double"), known["outcomes"].cast("double")).alias("prior_delay_rate"))


def customer_address_history(orders: DataFrame) -> DataFrame:
    """Each customer person's city and state with the period in which they held, taken from their orders.

    ``orders`` needs the customer columns and ``order_purchase_ts``. City names
    compare without case. Of orders at one instant the greatest id counts. An
    address holds until the next purchase that shows another one; the latest
    has no end. Neighbouring orders are compared within a day first and then
    from day to day, so an account with very many orders is spread over tasks.
    """
    known = orders.where("customer_unique_id IS NOT NULL AND order_purchase_ts IS NOT NULL "
                         "AND customer_city != '' AND customer_state != ''")
    address = F.struct(F.lower("customer_city").alias("customer_city"), "customer_state")
    seen = known.groupBy("customer_unique_id", F.col("order_purchase_ts").alias("valid_from")).agg(
        F.max_by(address, "order_id").alias("address")).withColumn("day", F.to_date("valid_from"))
    person_day = ["customer_unique_id", "day"]
    days, within = Window.partitionBy("customer_unique_id").orderBy("day"), Window.partitionBy(*person_day).orderBy("valid_from")

    last = seen.groupBy(*person_day).agg(F.max_by("address", "valid_from").alias("last")).select(
        *person_day, F.lag("last").over(days).alias("day_before"))
    moves = seen.withColumn("before", F.lag("address").over(within)).join(last, person_day) \
        .where(~F.col("address").eqNullSafe(F.coalesce("before", "day_before"))) \
        .select(*person_day, "valid_from", "address")
    first = moves.groupBy(*person_day).agg(F.min("valid_from").alias("first")).select(
        *person_day, F.lead("first").over(days).alias("later_day"))
    return moves.withColumn("next", F.lead("valid_from").over(within)).join(first, person_day).select(
        "customer_unique_id", "valid_from", F.coalesce("next", "later_day").alias("valid_to"), "address.*")

"""Warehouse jobs: cleaned tables, facts, dimensions, metrics and reports.

Each function reads the source tables below ``root`` and returns one result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import behaviour, cleaning, facts, metrics, quality, reports, sellers
from agora.plans.layers import Layers
from agora.plans.publish import publish
from agora.sources.tables import SOURCE_TABLES


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed customers."""
    return publish(Layers(spark, root).customers, "silver", "clean_customers")


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders with normalised status and lenient times."""
    return publish(Layers(spark, root).orders, "silver", "clean_orders")


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed item lines."""
    return publish(Layers(spark, root).order_items, "silver", "clean_order_items")


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments."""
    return publish(Layers(spark, root).payments, "silver", "clean_payments")


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Typed reviews."""
    return publish(Layers(spark, root).reviews, "silver", "clean_reviews")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed products with English categories, also published as the product dimension."""
    products = publish(Layers(spark, root).products, "silver", "clean_products")
    return publish(products, "gold", "dim_products")


def clean_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Typed, trimmed sellers."""
    return publish(Layers(spark, root).sellers, "silver", "clean_sellers")


def geolocation_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinates per zip prefix, city and state."""
    return publish(Layers(spark, root).geolocation_zip, "silver", "geolocation_centroids")


def clean_leads(spark: SparkSession, root: str) -> DataFrame:
    """Typed marketing leads."""
    return publish(Layers(spark, root).leads, "silver", "clean_leads")


def clean_deals(spark: SparkSession, root: str) -> DataFrame:
    """Typed closed deals."""
    return publish(Layers(spark, root).deals, "silver", "clean_deals")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer person, city and state."""
    return publish(Layers(spark, root).dim_customers, "gold", "dim_customers")


def order_item_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-order item measures."""
    return facts.order_item_rollup(Layers(spark, root).order_items)


def order_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-order payment measures."""
    return facts.order_payment_rollup(Layers(spark, root).payments)


def order_review_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-order mean review score."""
    return facts.order_review_rollup(Layers(spark, root).reviews)


def delivery_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per-order delivery time, delay and late flag."""
    return facts.delivery_outcomes(Layers(spark, root).orders)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order fact."""
    return publish(Layers(spark, root).fact_orders, "gold", "fact_orders")


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The item fact."""
    return publish(Layers(spark, root).fact_order_items, "gold", "fact_order_items")


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row marketplace KPIs."""
    return publish(Layers(spark, root).executive_kpis, "metrics", "executive_kpis")


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales metrics."""
    return publish(Layers(spark, root).monthly_sales, "metrics", "monthly_sales")


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Item sales per English category."""
    return publish(Layers(spark, root).category_performance, "metrics", "category_performance")


def state_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales, review and delay rate per customer state."""
    return publish(Layers(spark, root).state_performance, "metrics", "state_performance")


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly GMV, orders and customers in time order."""
    return reports.monthly_trend(Layers(spark, root).monthly_sales)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the highest GMV."""
    return reports.top_categories(Layers(spark, root).category_performance)


def top_states(spark: SparkSession, root: str) -> DataFrame:
    """The five states with the highest GMV."""
    return reports.top_states(Layers(spark, root).state_performance)


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per cleaned status."""
    return reports.order_status_counts(Layers(spark, root).orders)


def logistics_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row logistics summary (needs only the order headers)."""
    return reports.logistics_summary(delivery_outcomes(spark, root))


def state_delay_rates(spark: SparkSession, root: str) -> DataFrame:
    """Delay rate of states with at least 100 orders, worst first."""
    return reports.state_delay_rates(Layers(spark, root).state_performance)


def label_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Labelled orders and the share of late ones."""
    return reports.label_readiness(delivery_outcomes(spark, root))


def _category_sales(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.category_sales(layers.order_items, layers.products)


def categories_by_gmv_high(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the highest GMV (known products only)."""
    return reports.categories_by_gmv(_category_sales(spark, root), highest=True)


def categories_by_gmv_low(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the lowest GMV (known products only)."""
    return reports.categories_by_gmv(_category_sales(spark, root), highest=False)


def categories_by_orders_high(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the most orders."""
    return reports.categories_by_orders(_category_sales(spark, root), highest=True)


def categories_by_orders_low(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the fewest orders."""
    return reports.categories_by_orders(_category_sales(spark, root), highest=False)


def states_by_delay_high(spark: SparkSession, root: str) -> DataFrame:
    """The five states with the highest delay rate (at least 100 orders)."""
    return reports.states_by_delay(Layers(spark, root).state_performance, highest=True)


def states_by_delay_low(spark: SparkSession, root: str) -> DataFrame:
    """The five states with the lowest delay rate (at least 100 orders)."""
    return reports.states_by_delay(Layers(spark, root).state_performance, highest=False)


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Six headline KPIs."""
    return reports.executive_summary(Layers(spark, root).executive_kpis)


def order_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Delivery outcome of every order id asked about in the question log."""
    layers = Layers(spark, root)
    ids = layers.raw.question_turns.select(reports.requested_order_id(F.col("text")).alias("order_id")) \
        .where(F.col("order_id").isNotNull())
    return reports.order_lookup(ids, layers.orders)


def kpi_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the KPIs against the order fact; publishes nothing. Builds run them on the tables they wrote."""
    layers = Layers(spark, root)
    return quality.kpi_reconciliation(layers.fact_orders, layers.executive_kpis)


# Documented grains of the source tables: (table, key columns).
SOURCE_GRAINS = (
    ("order_headers", ["order_id"]),
    ("customers", ["customer_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("products", ["product_id"]),
    ("sellers", ["seller_id"]),
    ("marketing_leads", ["mql_id"]),
)


def grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Row count, distinct keys and pass flag of each documented source grain."""
    raw = Layers(spark, root).raw
    return quality.grain_checks([(t, getattr(raw, t), keys) for t, keys in SOURCE_GRAINS])


def data_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Grain checks of the cleaned tables and the order fact, plus KPI reconciliation."""
    layers = Layers(spark, root)
    grains = quality.grain_checks([
        ("clean_orders", layers.orders, ["order_id"]),
        ("clean_customers", layers.customers, ["customer_id"]),
        ("clean_order_items", layers.order_items, ["order_id", "order_item_id"]),
        ("clean_payments", layers.payments, ["order_id", "payment_sequential"]),
        ("clean_products", layers.products, ["product_id"]),
        ("clean_sellers", layers.sellers, ["seller_id"]),
        ("clean_leads", layers.leads, ["mql_id"]),
        ("fact_orders", layers.fact_orders, ["order_id"]),
    ])
    return quality.grain_results(grains).unionByName(
        quality.kpi_reconciliation(layers.fact_orders, layers.executive_kpis))


def funnel_conversion_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Lead-to-seller conversion per origin."""
    layers = Layers(spark, root)
    return sellers.funnel_conversion_by_origin(layers.leads, layers.deals)


def deal_seller_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of sellers who joined through closed deals."""
    layers = Layers(spark, root)
    return sellers.deal_seller_sales(layers.deals, layers.order_items)


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: items, GMV, orders, delay rate and review."""
    layers = Layers(spark, root)
    return sellers.seller_delivery_performance(layers.order_items, layers.sellers,
                                               layers.orders_with("reviews"))


def monthly_category_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Item sales per purchase month and category."""
    layers = Layers(spark, root)
    return metrics.monthly_category_gmv(layers.fact_order_items, layers.orders)


def kpis_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, GMV and delay rate by state and month with subtotals."""
    return metrics.kpis_by_state_month(Layers(spark, root).orders_with("customers", "items"))


def customer_seller_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance between customer and seller zip centroids per order and seller."""
    layers = Layers(spark, root)
    return sellers.customer_seller_distance(layers.order_items, layers.orders, layers.customers,
                                            layers.sellers, layers.raw.geolocation)


def approx_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per state and month."""
    return metrics.approx_unique_customers(Layers(spark, root).orders_with("customers"))


def approx_delivery_day_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    return metrics.approx_delivery_day_quantiles(Layers(spark, root).orders_with("customers"))


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed lenient casts per checked column; failing values go to a quarantine table.

    The failing rows are published as ``meta.cast_failures`` first and the
    report is read back from them, so the sources are scanned once.
    """
    raw = Layers(spark, root).raw
    names = ("order_headers", "order_items", "order_reviews", "marketing_leads", "closed_deals")
    failures = cleaning.cast_failures({n: getattr(raw, n) for n in names})
    return cleaning.cast_failure_report(publish(failures, "meta", "cast_failures"))


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments, orders, value share and instalments per payment type."""
    return metrics.payment_type_mix(Layers(spark, root).payments)


def review_score_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """Review scores of late versus on-time orders."""
    return metrics.review_score_by_delay(Layers(spark, root).orders_with("reviews"))


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers who order again, by the month of their first order."""
    return metrics.repeat_customer_rate(Layers(spark, root).orders_with("customers"))


def delivery_days_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Delivery days for every route from seller state to customer state."""
    layers = Layers(spark, root)
    return sellers.delivery_days_by_route(layers.order_items, layers.sellers, layers.orders_with("customers"))


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    """Whether the seller or the carrier made each late delivery late."""
    layers = Layers(spark, root)
    return behaviour.late_delivery_causes(layers.orders_with(), layers.order_items)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that share an order, with its lift."""
    return behaviour.products_bought_together(Layers(spark, root).raw.order_items)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary score of every customer person."""
    return behaviour.customer_rfm_scores(Layers(spark, root).orders_with("customers", "items"))


def seller_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's earlier orders and late rate at the time of each of its orders."""
    layers = Layers(spark, root)
    return behaviour.seller_history_features(layers.orders_with(), layers.order_items)


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """City and state of every customer person, with the period in which they held."""
    return behaviour.customer_address_history(Layers(spark, root).orders_with("customers"))


def daily_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open and overdue orders at the end of every day."""
    return reports.daily_order_backlog(Layers(spark, root).orders)


# Documented references between the source tables: (child, column, parent).
REFERENCES = (
    ("order_headers", "customer_id", "customers"),
    ("order_items", "order_id", "order_headers"),
    ("order_payments", "order_id", "order_headers"),
    ("order_reviews", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("closed_deals", "seller_id", "sellers"),
    ("closed_deals", "mql_id", "marketing_leads"),
)


def relationship_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows and values of each documented reference that lead nowhere."""
    raw = Layers(spark, root).raw
    return reduce(DataFrame.unionByName, [
        quality.relationship_check(getattr(raw, child), getattr(raw, parent), column, (child, parent))
        for child, column, parent in REFERENCES])


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and distinct values and ranges of every source column, before cleaning."""
    raw = Layers(spark, root).raw
    return quality.source_profile({name: getattr(raw, name) for name in SOURCE_TABLES})

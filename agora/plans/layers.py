"""The layered model of the warehouse as lazy DataFrames.

``Layers`` reads the raw tables below a root and exposes each cleaned,
fact, dimension and metric table as a property. Nothing runs until an action
is called on a returned DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from agora.operators import cleaning, facts, metrics
from agora.sources.tables import Sources


class Layers:
    """Lazy silver, gold and metric tables built from the sources below ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, raw=None):
        self.spark = spark
        self.raw = raw if raw is not None else Sources(spark, root)
        self.materialized: set[str] = set()

    def use_stored(self, attribute: str, table: DataFrame) -> None:
        """Let later tables read ``table``, which is written, instead of deriving it again."""
        self.__dict__[attribute] = table
        self.materialized.add(attribute)

    # silver
    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.customers)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw.order_headers)

    @cached_property
    def order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw.order_items)

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw.order_payments)

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw.order_reviews)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.products, self.raw.category_names)

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.clean_sellers(self.raw.sellers)

    @cached_property
    def geolocation_zip(self) -> DataFrame:
        return cleaning.geolocation_centroids(self.raw.geolocation)

    @cached_property
    def leads(self) -> DataFrame:
        return cleaning.clean_leads(self.raw.marketing_leads)

    @cached_property
    def deals(self) -> DataFrame:
        return cleaning.clean_deals(self.raw.closed_deals)

    # gold
    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.orders, self.customers, self.order_items, self.payments,
                                 self.reviews)

    def orders_with(self, *children: str) -> DataFrame:
        """Order view joined only to the named children: customers, items, payments, reviews.

        Once the full order fact has been written and read back, it is used
        instead: a scan of the fact is cheaper than repeating the joins.
        """
        if "fact_orders" in self.materialized:
            return self.fact_orders
        tables = {"customers": self.customers, "items": self.order_items,
                  "payments": self.payments, "reviews": self.reviews}
        return facts.order_view(self.orders, **{c: tables[c] for c in children})

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.order_items, self.products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return facts.dim_customers(self.customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return facts.dim_products(self.products)

    # metrics
    @cached_property
    def executive_kpis(self) -> DataFrame:
        return metrics.executive_kpis(self.fact_orders)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return metrics.monthly_sales(self.fact_orders)

    @cached_property
    def category_performance(self) -> DataFrame:
        return metrics.category_performance(self.fact_order_items)

    @cached_property
    def state_performance(self) -> DataFrame:
        return metrics.state_performance(self.orders_with("customers", "items", "reviews"))


# Published tables of the warehouse: (layer, table name, Layers attribute).
PUBLISHED_TABLES = (
    ("silver", "clean_customers", "customers"),
    ("silver", "clean_orders", "orders"),
    ("silver", "clean_order_items", "order_items"),
    ("silver", "clean_payments", "payments"),
    ("silver", "clean_reviews", "reviews"),
    ("silver", "clean_products", "products"),
    ("silver", "clean_sellers", "sellers"),
    ("silver", "geolocation_centroids", "geolocation_zip"),
    ("silver", "clean_leads", "leads"),
    ("silver", "clean_deals", "deals"),
    ("gold", "dim_customers", "dim_customers"),
    ("gold", "dim_products", "dim_products"),
    ("gold", "fact_orders", "fact_orders"),
    ("gold", "fact_order_items", "fact_order_items"),
    ("metrics", "executive_kpis", "executive_kpis"),
    ("metrics", "monthly_sales", "monthly_sales"),
    ("metrics", "category_performance", "category_performance"),
    ("metrics", "state_performance", "state_performance"),
)


def stored_layers(spark: SparkSession, build: str, *attributes: str) -> Layers:
    """Layers whose named tables are those that a finished build stored."""
    layers = Layers(spark, build)
    for layer, table, attribute in PUBLISHED_TABLES:
        if attribute in attributes:
            layers.use_stored(attribute, spark.read.parquet(f"{build}/{layer}/{table}"))
    return layers

"""Reading the marketplace source tables.

Every source is one Parquet dataset named after its table below a root folder
(``<root>/<table>.parquet``). Readers stay lazy, so Catalyst prunes columns
and pushes filters down into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven raw exports of the marketplace, by table name.
SOURCE_TABLES = (
    "customers",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_names",
    "marketing_leads",
    "closed_deals",
)


# Declared schemas of the source tables. Reading with a declared schema skips
# the footer-reading pass that schema inference needs, and pins the types the
# cleaning jobs expect.
SOURCE_SCHEMAS = {
    "customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                 "customer_city string, customer_state string",
    "order_headers": "order_id string, customer_id string, order_status string, "
                     "order_purchase_timestamp string, order_approved_at string, "
                     "order_delivered_carrier_date string, order_delivered_customer_date string, "
                     "order_estimated_delivery_date string",
    "order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
                   "shipping_limit_date string, price double, freight_value double",
    "order_payments": "order_id string, payment_sequential int, payment_type string, "
                      "payment_installments int, payment_value double",
    "order_reviews": "review_id string, order_id string, review_score int, review_comment_title string, "
                     "review_comment_message string, review_creation_date string, "
                     "review_answer_timestamp string",
    "products": "product_id string, product_category_name string, product_name_lenght long, "
                "product_description_lenght long, product_photos_qty long, product_weight_g double, "
                "product_length_cm double, product_height_cm double, product_width_cm double",
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "geolocation": "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
                   "geolocation_city string, geolocation_state string",
    "category_names": "product_category_name string, product_category_name_english string",
    "marketing_leads": "mql_id string, first_contact_date string, landing_page_id string, origin string",
    "closed_deals": "mql_id string, seller_id string, sdr_id string, sr_id string, won_date string, "
                    "business_segment string, lead_type string, lead_behaviour_profile string, "
                    "has_company string, has_gtin string, average_stock string, business_type string, "
                    "declared_product_catalog_size string, declared_monthly_revenue double",
    "question_turns": "conv_id long, turn int, text string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan ``<root>/<name>.parquet`` (with its declared schema when known)."""
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy access to the raw tables below one root, each read at most once per plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

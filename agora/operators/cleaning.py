"""Cleaning: raw exports → typed, trimmed tables (one output row per input row).

Casts come in two kinds. A *strict* cast (line numbers, sequence numbers,
scores) fails the job on bad input, because a broken key must stop a build. A
*lenient* cast (times, dates, measurements) turns bad input into NULL, and
``cast_failure_report`` counts those values. No row is dropped or merged,
except by ``geolocation_centroids``, which changes grain on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import lenient_date, lenient_timestamp, rounded_int, strict_int, trim_spaces

# Time columns of the order header export and their cleaned names.
ORDER_TIME_COLUMNS = (
    ("order_purchase_timestamp", "order_purchase_ts"),
    ("order_approved_at", "order_approved_ts"),
    ("order_delivered_carrier_date", "order_delivered_carrier_ts"),
    ("order_delivered_customer_date", "order_delivered_customer_ts"),
    ("order_estimated_delivery_date", "order_estimated_delivery_ts"),
)


def _strict_int(name: str):
    """A value that is not an integer fails the job."""
    return strict_int(F.col(name), name)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Trim the city (case kept); trim and upper-case the state."""
    return raw.select(
        F.col("customer_id").cast("string"),
        F.col("customer_unique_id").cast("string"),
        F.col("customer_zip_code_prefix").cast("string"),
        trim_spaces("customer_city").alias("customer_city"),
        F.upper(trim_spaces("customer_state")).alias("customer_state"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Normalise the status and read the five lifecycle times leniently."""
    return raw.select(
        F.col("order_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.lower(trim_spaces("order_status")).alias("order_status"),
        *[lenient_timestamp(src).alias(dst) for src, dst in ORDER_TIME_COLUMNS],
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Strict line number; lenient shipping limit; prices as given."""
    return raw.select(
        F.col("order_id").cast("string"),
        _strict_int("order_item_id").alias("order_item_id"),
        F.col("product_id").cast("string"),
        F.col("seller_id").cast("string"),
        lenient_timestamp("shipping_limit_date").alias("shipping_limit_ts"),
        F.col("price").try_cast("double").alias("price"),
        F.col("freight_value").try_cast("double").alias("freight_value"),
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Strict sequence and instalments; normalised payment type."""
    return raw.select(
        F.col("order_id").cast("string"),
        _strict_int("payment_sequential").alias("payment_sequential"),
        F.lower(trim_spaces("payment_type")).alias("payment_type"),
        _strict_int("payment_installments").alias("payment_installments"),
        F.col("payment_value").try_cast("double").alias("payment_value"),
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Strict score; comments untouched; lenient creation and answer times."""
    return raw.select(
        F.col("review_id").cast("string"),
        F.col("order_id").cast("string"),
        _strict_int("review_score").alias("review_score"),
        F.col("review_comment_title").cast("string"),
        F.col("review_comment_message").cast("string"),
        lenient_timestamp("review_creation_date").alias("review_creation_ts"),
        lenient_timestamp("review_answer_timestamp").alias("review_answer_ts"),
    )


def clean_products(raw: DataFrame, category_names: DataFrame) -> DataFrame:
    """Attach the English category and fix the misspelt length columns.

    The translation matches the raw category exactly (case and spaces count).
    It is a left join on a unique key, so no product is multiplied; Spark
    broadcasts the translation when its measured size is small.
    """
    translation = category_names.select(
        F.col("product_category_name").alias("_category"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = raw.join(translation, raw["product_category_name"] == translation["_category"], "left")
    return joined.select(
        F.col("product_id").cast("string"),
        F.col("product_category_name").cast("string"),
        F.coalesce(F.col("_english"), F.col("product_category_name"), F.lit("unknown"))
        .alias("product_category_name_en"),
        rounded_int("product_name_lenght").alias("product_name_length"),
        rounded_int("product_description_lenght").alias("product_description_length"),
        rounded_int("product_photos_qty").alias("product_photos_qty"),
        *[F.col(c).try_cast("double").alias(c) for c in (
            "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")],
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Trim the city (suffixes such as ' / sp' stay); trim and upper-case the state."""
    return raw.select(
        F.col("seller_id").cast("string"),
        F.col("seller_zip_code_prefix").cast("string"),
        trim_spaces("seller_city").alias("seller_city"),
        F.upper(trim_spaces("seller_state")).alias("seller_state"),
    )


def geolocation_centroids(raw: DataFrame) -> DataFrame:
    """Mean coordinates per (zip prefix, trimmed city, normalised state).

    Repeated observations weigh in; rows without coordinates count only in
    ``source_rows``. The aggregation is partial on the map side, so a zip
    prefix with a huge number of observations never gathers them in one task.
    """
    keyed = raw.select(
        F.col("geolocation_zip_code_prefix").cast("string").alias("geolocation_zip_code_prefix"),
        trim_spaces("geolocation_city").alias("geolocation_city"),
        F.upper(trim_spaces("geolocation_state")).alias("geolocation_state"),
        F.col("geolocation_lat").try_cast("double").alias("lat"),
        F.col("geolocation_lng").try_cast("double").alias("lng"),
    )
    return keyed.groupBy("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state").agg(
        F.avg("lat").alias("latitude"),
        F.avg("lng").alias("longitude"),
        F.count(F.lit(1)).alias("source_rows"),
    )


def clean_leads(raw: DataFrame) -> DataFrame:
    """Lenient first-contact date; trimmed lower-case origin."""
    return raw.select(
        F.col("mql_id").cast("string"),
        lenient_date("first_contact_date").alias("first_contact_date"),
        F.col("landing_page_id").cast("string"),
        F.lower(trim_spaces("origin")).alias("origin"),
    )


def _flag(name: str):
    c = F.col(name)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False)).alias(name)


def clean_deals(raw: DataFrame) -> DataFrame:
    """Lenient won time, rounded catalogue size, text flags as booleans."""
    return raw.select(
        *[F.col(c).cast("string") for c in ("mql_id", "seller_id", "sdr_id", "sr_id")],
        lenient_timestamp("won_date").alias("won_ts"),
        *[F.col(c).cast("string") for c in ("business_segment", "lead_type", "lead_behaviour_profile")],
        _flag("has_company"),
        _flag("has_gtin"),
        F.col("average_stock").cast("string"),
        F.col("business_type").cast("string"),
        rounded_int("declared_product_catalog_size").alias("declared_product_catalog_size"),
        F.col("declared_monthly_revenue").try_cast("double").alias("declared_monthly_revenue"),
    )


# Columns whose lenient cleaning can turn a present raw value into NULL:
# (table, raw column, cleaning rule).
LENIENT_COLUMNS = (
    ("order_headers", "order_purchase_timestamp", "timestamp"),
    ("order_headers", "order_approved_at", "timestamp"),
    ("order_headers", "order_delivered_carrier_date", "timestamp"),
    ("order_headers", "order_delivered_customer_date", "timestamp"),
    ("order_headers", "order_estimated_delivery_date", "timestamp"),
    ("order_items", "shipping_limit_date", "timestamp"),
    ("order_reviews", "review_creation_date", "timestamp"),
    ("order_reviews", "review_answer_timestamp", "timestamp"),
    ("closed_deals", "won_date", "timestamp"),
    ("marketing_leads", "first_contact_date", "date"),
    ("closed_deals", "declared_product_catalog_size", "rounded_int"),
)

_RULES = {"timestamp": lenient_timestamp, "date": lenient_date, "rounded_int": rounded_int}


def cast_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values that lenient cleaning turns into NULL: (table_name, column_name, raw_value).

    Each table is scanned once: its checked columns are unpivoted into
    (column, raw, failed) triples with ``inline`` and filtered, so the work is
    one narrow pass per table.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in LENIENT_COLUMNS):
        checks = [(c, rule) for t, c, rule in LENIENT_COLUMNS if t == table]
        triples = F.array(*[
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("raw_value"),
                (F.col(column).isNotNull() & _RULES[rule](F.col(column)).isNull()).alias("failed"),
            )
            for column, rule in checks
        ])
        parts.append(
            tables[table].select(F.inline(triples))
            .where("failed")
            .select(F.lit(table).alias("table_name"), "column_name", "raw_value")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cast_failure_report(quarantine: DataFrame) -> DataFrame:
    """Failed values per checked column, zero for columns without failures."""
    spark = quarantine.sparkSession
    checked = spark.createDataFrame(
        [(t, c) for t, c, _ in LENIENT_COLUMNS], "table_name string, column_name string")
    counts = quarantine.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failed_values"))
    return checked.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("failed_values", F.lit(0)).cast("long").alias("failed_values"))

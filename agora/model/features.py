"""Model features, defined once for training and for scoring.

No delivery outcome enters a feature: the label is ``is_delayed`` and the
delivery times it derives from are never read by ``order_features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import day_diff

# The 18 numeric features, in vector order.
NUMERIC_FEATURES = (
    "item_count", "product_count", "seller_count", "item_gmv", "freight_value", "payment_value",
    "payment_count", "max_installments", "avg_item_price", "max_item_price",
    "avg_product_weight_g", "avg_product_volume_cm3", "freight_ratio", "promised_delivery_days",
    "same_state", "purchase_month", "purchase_day_of_week", "purchase_hour",
)
# The 3 categorical features, in vector order after the numerics.
CATEGORICAL_FEATURES = ("customer_state", "main_category", "main_seller_state")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def item_features(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order over its item rows: prices, weight, volume, main category and seller state.

    Main values are the most frequent non-NULL value, the smallest on ties
    (``mode`` keeps a small value → count map per group, bounded by the
    number of distinct categories or states, not by the rows).
    """
    lines = (
        items.select("order_id", "product_id", "seller_id", "price")
        .join(products.select("product_id", "product_category_name_en", "product_weight_g",
                              "product_length_cm", "product_height_cm", "product_width_cm"),
              "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    return lines.groupBy("order_id").agg(
        F.avg("price").alias("avg_item_price"),
        F.max("price").alias("max_item_price"),
        F.avg("product_weight_g").alias("avg_product_weight_g"),
        F.avg(volume).alias("avg_product_volume_cm3"),
        F.mode("product_category_name_en", True).alias("main_category"),
        F.mode("seller_state", True).alias("main_seller_state"),
    )


def order_features(fact: DataFrame, item_feats: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 21 features for every order of the fact (plus ``keep`` columns of the fact)."""
    purchase = F.col("order_purchase_ts")
    joined = fact.join(item_feats, "order_id", "left")
    derived = {
        "freight_ratio": F.when(F.col("item_gmv") > 0, F.col("freight_value") / F.col("item_gmv"))
        .otherwise(F.lit(0.0)),
        "promised_delivery_days": day_diff("order_estimated_delivery_ts", purchase),
        "same_state": F.when(F.col("customer_state") == F.col("main_seller_state"), F.lit(1))
        .otherwise(F.lit(0)),
        "purchase_month": F.month(purchase).cast("long"),
        "purchase_day_of_week": (F.dayofweek(purchase) - 1).cast("long"),
        "purchase_hour": F.hour(purchase).cast("long"),
    }
    columns = [derived[c].alias(c) if c in derived else F.col(c) for c in FEATURES]
    return joined.select("order_id", *[F.col(k) for k in keep], *columns)


def training_set(features_with_outcome: DataFrame) -> DataFrame:
    """Delivered orders with a known outcome, purchase time and estimate; ``target`` = late.

    Expects ``order_features(..., keep=("order_status", "order_purchase_ts",
    "order_estimated_delivery_ts", "is_delayed"))``.
    """
    f = features_with_outcome
    labelled = f.where(
        (F.col("order_status") == "delivered") & F.col("is_delayed").isNotNull()
        & F.col("order_purchase_ts").isNotNull() & F.col("order_estimated_delivery_ts").isNotNull())
    return labelled.select("order_id", "order_purchase_ts", *FEATURES,
                           F.col("is_delayed").cast("int").alias("target"))

"""Bringing a finished warehouse up to date with a delivery of new and changed source rows.

A delivery holds exports in the form of the first landing, any number of them. What it
says about a key replaces what the warehouse knew: an order's header by ``order_id``, the
items, payments or reviews of an order together, a customer, product, seller, category,
lead or deal by its id. Coordinates have no key, so a delivery of them replaces all.

Only delivered rows are cleaned, and only the orders they touch get a new row in the
facts. Rows that stay are copied from the last build in their buckets, without a shuffle.
Everything goes into a build of its own, and readers switch to it when it is complete. So
a refresh that stops leaves the warehouse as it was, and a second one with the same
delivery finds the rows it would write already there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import cleaning, facts
from agora.plans.build import BronzeSources, BuildWriter, bucket_count, current_build, row_counts, write_exports
from agora.plans.layers import PUBLISHED_TABLES, Layers
from agora.session import written_once
from agora.sources import files

# Cleaned tables that a delivery updates row by row: the source, and the key whose rows it replaces.
KEYED = {
    "customers": ("customers", "customer_id"),
    "orders": ("order_headers", "order_id"),
    "order_items": ("order_items", "order_id"),
    "payments": ("order_payments", "order_id"),
    "reviews": ("order_reviews", "order_id"),
    "sellers": ("sellers", "seller_id"),
    "leads": ("marketing_leads", "mql_id"),
    "deals": ("closed_deals", "mql_id"),
}
ORDER_TABLES = ("orders", "order_items", "payments", "reviews")
# Sources that are cleaned together, and so are kept as they came.
CATALOGUE = {"products": "product_id", "category_names": "product_category_name"}


def _without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """``rows`` whose key is not in ``gone``; a merge join leaves bucketed rows where they are."""
    return rows.join(gone.select(key).distinct().hint("merge"), key, "left_anti").select(*rows.columns)


def _with(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """``rows`` whose key is in ``chosen``."""
    return rows.join(chosen.select(key), key, "left_semi").select(*rows.columns)


def _touched_orders(new: Layers, delivered: Layers, tables: set[str]) -> DataFrame:
    """Ids of the orders whose fact row may change."""
    ids = [getattr(delivered, a).select("order_id") for a in ORDER_TABLES if KEYED[a][0] in tables]
    if "customers" in tables:
        ids.append(_with(new.orders, delivered.customers, "customer_id").select("order_id"))
    none = new.orders.select("order_id").limit(0)
    return written_once(reduce(DataFrame.unionByName, ids, none).distinct(), "touched-orders")


def _renamed_products(new: DataFrame, old: DataFrame) -> DataFrame:
    """Ids of products that are new or have another category."""
    columns = ["product_id", "product_category_name", "product_category_name_en"]
    return new.select(*columns).exceptAll(old.select(*columns)).select("product_id").distinct()


def warehouse_refresh(spark: SparkSession, delivery_root: str, warehouse_root: str) -> DataFrame:
    """Merge a delivery into the newest build; (layer, table_name, rows_before, row_count) per table.

    Fails when no finished build exists, or when the delivery holds no export.
    """
    build = current_build(spark, warehouse_root)
    if build is None:
        raise FileNotFoundError(f"no complete warehouse build below {warehouse_root}")
    present = files.source_inventory(spark, delivery_root, fail=False).where("present").collect()
    tables = {r["table_name"] for r in present}
    if not tables:
        raise FileNotFoundError(f"no source files below {delivery_root}")

    writer = BuildWriter(spark, warehouse_root, bucket_count(spark, build))
    write_exports(spark, delivery_root, f"{writer.folder}/delivery", tuple(sorted(tables)))
    raw = BronzeSources(spark, f"{writer.folder}/delivery")
    delivered, new = Layers(spark, raw=raw), Layers(spark, raw=BronzeSources(spark, f"{writer.folder}/bronze"))
    for source, key in CATALOGUE.items():
        rows = spark.read.parquet(f"{build}/bronze/{source}")
        if source in tables:
            rows = _without(rows, getattr(raw, source), key).unionByName(getattr(raw, source))
        rows.write.mode("errorifexists").parquet(f"{writer.folder}/bronze/{source}")

    for layer, name, attribute in PUBLISHED_TABLES:
        before = writer.earlier(build, layer, name)
        kept = None
        if attribute in KEYED:
            source, key = KEYED[attribute]
            table = getattr(delivered, attribute) if source in tables else before.limit(0)
            kept = _without(before, table, key)
        elif attribute == "geolocation_zip":
            table = cleaning.geolocation_centroids(raw.geolocation) if "geolocation" in tables else before
        elif attribute == "fact_orders":
            touched = _touched_orders(new, delivered, tables)
            kept = _without(before, touched, "order_id")
            table = facts.fact_orders(*[_with(rows, touched, "order_id") if rows is not new.customers else rows
                                        for rows in (new.orders, new.customers, new.order_items, new.payments, new.reviews)])
        elif attribute == "fact_order_items":
            renamed = _renamed_products(new.products, writer.earlier(build, "silver", "clean_products"))
            stale = _with(new.order_items, renamed, "product_id").select("order_id")
            if "order_items" in tables:
                stale = stale.unionByName(delivered.order_items.select("order_id"))
            stale = written_once(stale.distinct(), "stale-items")
            kept = _without(before, stale, "order_id")
            table = facts.fact_order_items(_with(new.order_items, stale, "order_id"), new.products)
        else:
            table = getattr(new, attribute)
        new.use_stored(attribute, writer.write(layer, name, table, kept))
    counted = {(layer, name): spark.read.parquet(f"{build}/{layer}/{name}") for layer, name, _ in PUBLISHED_TABLES}
    earlier = row_counts(spark, counted, ("layer", "table_name")).withColumnRenamed("row_count", "rows_before")
    return writer.switch().join(F.broadcast(earlier), ["layer", "table_name"]).select(
        "layer", "table_name", "rows_before", "row_count")

"""Raw CSV exports: inventory, checksums and all-text reading.

The exports land as ``<table>.csv`` anywhere below a landing folder: a single
file, or a folder of that name whose part files each have the header line, as
Spark writes a large table.
Listing uses Spark's ``binaryFile`` source with only the path and length
selected, so no file content is read to list them. Checksums stream each file
in fixed-size chunks inside a task, one task per file, so a file of any size
is hashed whole without being loaded into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from agora.session import ship_code_to_workers
from agora.sources.tables import SOURCE_TABLES

# Header columns of each raw export, in file order.
SOURCE_COLUMNS = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                  "customer_state"],
    "order_headers": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_approved_at", "order_delivered_carrier_date",
                      "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments",
                       "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title",
                      "review_comment_message", "review_creation_date", "review_answer_timestamp"],
    "products": ["product_id", "product_category_name", "product_name_lenght",
                 "product_description_lenght", "product_photos_qty", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                    "geolocation_city", "geolocation_state"],
    "category_names": ["product_category_name", "product_category_name_english"],
    "marketing_leads": ["mql_id", "first_contact_date", "landing_page_id", "origin"],
    "closed_deals": ["mql_id", "seller_id", "sdr_id", "sr_id", "won_date", "business_segment",
                     "lead_type", "lead_behaviour_profile", "has_company", "has_gtin",
                     "average_stock", "business_type", "declared_product_catalog_size",
                     "declared_monthly_revenue"],
}

# Exports whose free text may hold quoted line breaks, so that a line is not always a record.
FREE_TEXT_TABLES = frozenset({"order_reviews"})

ship_code_to_workers()

CHUNK_BYTES = 8 << 20


def file_name(table: str) -> str:
    return f"{table}.csv"


def text_schema(table: str) -> StructType:
    """All-text schema of a raw export."""
    return StructType([StructField(c, StringType()) for c in SOURCE_COLUMNS[table]])


def list_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """(path, source_file, size_bytes) of every file below ``root`` matching ``pattern``."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", pattern).load(root).select("path", "length"))
    return listed.select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"),
                         F.col("length").alias("size_bytes"))


def list_exports(spark: SparkSession, root: str) -> DataFrame:
    """(export, source_file, path, size_bytes) of every file; ``export`` is its folder where that is named ``*.csv``."""
    folder = F.regexp_extract("path", r"^(.*\.csv)/[^/]+$", 1)
    return list_files(spark, root).select(F.when(folder != "", folder).otherwise(F.col("path")).alias("export"), "path", "size_bytes") \
        .select("export", F.regexp_extract("export", r"([^/]+)$", 1).alias("source_file"), "path", "size_bytes")


def source_inventory(spark: SparkSession, root: str, expected: Iterable[str] = SOURCE_TABLES,
                     fail: bool = True) -> DataFrame:
    """(source_file, table_name, present) per expected export; fails listing absent ones.

    Also fails when two exports share an expected base name, since it would be
    unclear which one to land.
    """
    wanted = spark.createDataFrame([(file_name(t), t) for t in expected],
                                   "source_file string, table_name string")
    found = list_exports(spark, root).groupBy("source_file").agg(F.count_distinct("export").alias("copies"))
    report = wanted.join(found, "source_file", "left").select(
        "source_file", "table_name", F.col("copies").isNotNull().alias("present"),
        F.coalesce("copies", F.lit(0)).alias("copies"))
    if fail:
        rows = report.collect()  # one row per expected export
        missing = sorted(r["source_file"] for r in rows if not r["present"])
        if missing:
            raise FileNotFoundError(f"missing source files: {', '.join(missing)}")
        doubled = sorted(r["source_file"] for r in rows if r["copies"] > 1)
        if doubled:
            raise ValueError(f"several files share the name: {', '.join(doubled)}")
    return report.select("source_file", "table_name", "present")


def _sha256_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    for batch in batches:
        digests = []
        for path in batch["path"]:
            uri = "file://" + path[len("file:"):] if path.startswith("file:/") and not \
                path.startswith("file://") else path
            filesystem, inner = fs.FileSystem.from_uri(uri)
            h = hashlib.sha256()
            with filesystem.open_input_stream(inner) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    h.update(chunk)
            digests.append(h.hexdigest())
        yield pd.DataFrame({"path": batch["path"], "sha256": digests})


def _hashed(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """The listed files with their ``sha256``."""
    files = list_files(spark, root, pattern)
    n = max(1, files.count())
    hashed = files.select("path").repartition(n, "path").mapInPandas(
        _sha256_partitions, "path string, sha256 string")
    return files.join(hashed, "path")


def file_checksums(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """(source_file, size_bytes, sha256) of every file below ``root``, hashed whole."""
    return _hashed(spark, root, pattern).select("source_file", "size_bytes", "sha256")


def export_checksums(spark: SparkSession, root: str) -> DataFrame:
    """(source_file, size_bytes, sha256) of every export below ``root``.

    The hash of an export in several parts is that of its parts' hashes, in
    the order of their names, so that the parts are hashed side by side.
    """
    parts = F.sort_array(F.collect_list(F.struct("path", "sha256")))["sha256"]
    exports = list_exports(spark, root).select("export", F.col("source_file").alias("name"), "path")
    return _hashed(spark, root).join(exports, "path").groupBy("export", "name").agg(
        F.sum("size_bytes").alias("size_bytes"), parts.alias("parts")).select(
        F.col("name").alias("source_file"), "size_bytes",
        F.when(F.size("parts") == 1, F.col("parts")[0]).otherwise(F.sha2(F.array_join("parts", ""), 256)).alias("sha256"))


def line_separator(spark: SparkSession, path: str) -> str:
    """The record separator of a CSV export, read from the end of its (first part's) header line.

    Spark normalises line breaks inside quoted fields to the separator it
    guesses; naming the file's own separator keeps quoted text byte for byte.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        hpath = min((s.getPath() for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, "*.csv"))), key=str)
    stream = fs.open(hpath)
    try:
        previous = -1
        while True:
            byte = stream.read()
            if byte in (-1, 10):
                return "\r\n" if byte == 10 and previous == 13 else "\n"
            previous = byte
    finally:
        stream.close()


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """(record) of a CSV export whose quoted text may hold line breaks, without headers; read by many tasks.

    A task that starts in the middle of the file can't tell whether it starts
    inside quotes. Lines with an odd number of quotes settle that: they open
    and close the records of several lines in turn. So one light pass counts
    them for each split of a file, and a line's number among them tells which
    record it belongs to. Only lines of such records are brought together.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"),
        (quotes % 2).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split of a file: a bounded window and broadcast.
    splits = lines.groupBy("file", "split").agg(F.sum("odd").alias("odds")).select(
        "file", "split", F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("file", "split").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = lines.join(F.broadcast(splits), ["file", "split"]).select(
        "value", "file", "split", "line", "odd", (F.col("before") + F.sum("odd").over(so_far)).alias("odds"),
        F.row_number().over(so_far).alias("nth")).where("split > 0 or nth > 1")
    alone = (F.col("odd") == 0) & (F.col("odds") % 2 == 0)
    parts = F.sort_array(F.collect_list(F.struct("split", "line", "value")))
    several = numbered.where(~alone).groupBy("file", F.ceil(F.col("odds") / 2).alias("number")).agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record"))
    records = numbered.where(alone).select(F.col("value").alias("record")).union(several.select("record"))
    if line_separator(spark, path) == "\r\n":
        records = records.select(F.regexp_replace("record", r"\r\z", "").alias("record"))
    return records.where("record != ''")


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw export with its all-text schema; quoted multi-line text stays whole."""
    options = {"escape": '"', "mode": "FAILFAST"}
    if table in FREE_TEXT_TABLES:
        columns = ", ".join(f"{c} string" for c in SOURCE_COLUMNS[table])
        return quoted_records(spark, path).select(F.from_csv("record", columns, options).alias("r")).select("r.*")
    return (spark.read.schema(text_schema(table)).options(header="true", lineSep=line_separator(spark, path), **options)
            .csv(path))


def locate_exports(spark: SparkSession, root: str, tables: Iterable[str] = SOURCE_TABLES) -> dict:
    """table → path of its export below ``root`` (checked by ``source_inventory``)."""
    tables = list(tables)
    source_inventory(spark, root, tables)
    names = [file_name(t) for t in tables]
    # At most one row per expected export once the inventory has passed.
    paths = {r["source_file"]: r["export"] for r in list_exports(spark, root)
             .where(F.col("source_file").isin(names)).select("source_file", "export").distinct().collect()}
    return {t: paths[file_name(t)] for t in tables}


def csv_ingest(spark: SparkSession, path: str, table: str = "order_reviews") -> DataFrame:
    """Read a raw export as text: every record whole, leading zeros and line breaks kept."""
    return read_export(spark, path, table)

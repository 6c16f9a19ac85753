"""Keeping the order fact and monthly sales current from streaming sources.

Each micro-batch of the five order sources (headers, customers, items,
payments, reviews) is handled in ``foreachBatch``:

1. *Land*: the batch's raw rows are appended, in one write, to a landing
   table partitioned by source (its columns are the union of the sources'
   columns), tagged with a bucket (``pmod(xxhash64(key), buckets)``) and sorted
   by it, so Parquet row-group statistics skip other buckets on read. All later
   steps read the landed rows. A replayed batch is not landed twice. Children that arrive before their order simply
   wait in the landing table.
2. *Append versions*: the orders that the batch concerns, and no others, are
   computed from their landed rows with the same cleaning and fact operators as
   the batch warehouse, and appended as a new version of each. Readers take the
   latest version of every order (``read_fact``), which makes this an upsert by
   ``order_id``: a batch with one order writes one row, whatever the history.
3. *Refresh months* (optional): the purchase months of these orders are
   recomputed from the fact table and replace only those month partitions of
   the monthly table, so late-arriving old orders update their own month.

``compact_fact`` folds all versions into one base table. It runs apart from the
stream, as often as reading should stay fast, and deletes nothing.

Progress lives in the stream checkpoint; every step is idempotent, so a
restart after a stop resumes without loss or double counting.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from agora.operators import cleaning, facts, metrics
from agora.plans.publish import COMPLETE_MARKER, latest_complete, mark_complete, run_id

# Streamed sources and the key that places their rows in an order bucket.
ORDER_SOURCES = ("order_headers", "order_items", "order_payments", "order_reviews")
SOURCES = ORDER_SOURCES + ("customers",)

# Small row groups: many tasks can share a landed file, and more buckets are skipped.
ROW_GROUP_BYTES = 16 << 20

# Parts of the fact table: versions of orders by batch, and compacted tables.
VERSIONS, BASE = "versions", "base"
FACT_SCHEMA = (
    "order_id string, customer_id string, customer_unique_id string, customer_city string, customer_state string, "
    "order_status string, order_purchase_ts timestamp_ntz, order_approved_ts timestamp_ntz, "
    "order_delivered_carrier_ts timestamp_ntz, order_delivered_customer_ts timestamp_ntz, "
    "order_estimated_delivery_ts timestamp_ntz, item_count long, product_count long, seller_count long, "
    "item_gmv double, freight_value double, payment_value double, payment_count long, max_installments int, "
    "review_score double, delivery_time_days long, delivery_delay_days long, is_delayed boolean")

# What monthly sales need of the fact.
MONTHLY_INPUTS = ("order_id", "order_purchase_ts", "customer_unique_id", "item_gmv", "payment_value", "review_score", "is_delayed")


def bucket_of_column(col, buckets: int):
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def bucket_of(col: str, buckets: int):
    return bucket_of_column(F.col(col), buckets)


class OrderFactStream:
    """Maintain the order fact (and optionally monthly sales) from five streams."""

    def __init__(self, spark: SparkSession, state_root: str, fact_path: str,
                 monthly_path: str | None = None, buckets: int = 1024):
        self.spark = spark
        self.landed = f"{state_root.rstrip('/')}/landed"
        self.fact_path = fact_path
        self.monthly_path = monthly_path
        self.buckets = buckets
        self.schemas: dict[str, StructType] = {}

    # -- stream wiring -------------------------------------------------------
    def start(self, streams: dict[str, DataFrame], checkpoint_path: str,
              available_now: bool = True) -> StreamingQuery:
        """Start one query over the union of the five streams."""
        self.schemas = {name: streams[name].schema for name in SOURCES}
        fields: dict = {}
        for name in SOURCES:
            for f in self.schemas[name].fields:
                if f.name in fields and fields[f.name].dataType != f.dataType:
                    raise ValueError(f"column {f.name} has two types across the sources")
                fields.setdefault(f.name, f)
        # All sources share one landing table: the union of their columns.
        self.landing_schema = StructType(list(fields.values()))
        tagged = [
            streams[name].select(F.lit(name).alias("source"), *[
                F.col(f.name) if f.name in self.schemas[name].names else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.landing_schema.fields])
            for name in SOURCES
        ]
        writer = (reduce(DataFrame.union, tagged).writeStream
                  .foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint_path))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime="30 seconds")
        return writer.start()

    # -- one micro-batch -----------------------------------------------------
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._land(batch, batch_id)
        months = self._append_versions(batch_id)
        if months:
            self._refresh_months(months)

    def _committed(self) -> list[str]:
        """Landed attempt folders that finished (one per micro-batch at most)."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.landed}/batch=*/attempt=*/{COMPLETE_MARKER}")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern) or []
        return [status.getPath().getParent().toString() for status in found]

    def _landed_rows(self) -> DataFrame:
        """All landed rows from finished attempts, with their source, batch and bucket."""
        schema = (StructType(list(self.landing_schema.fields)).add("bucket", IntegerType())
                  .add("batch", LongType()).add("attempt", StringType()).add("source", StringType()))
        return self.spark.read.schema(schema).option("basePath", self.landed).parquet(*self._committed())

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        """Land the batch's rows, in one write for all sources.

        A replayed batch whose earlier attempt finished is not landed again;
        an unfinished attempt is left aside and a new one is written.
        """
        batch_folder = f"{self.landed}/batch={batch_id}/"
        if not any(p.startswith(batch_folder) or f"/batch={batch_id}/" in p for p in self._committed()):
            attempt = f"{batch_folder}attempt={uuid.uuid4().hex}"
            key = F.when(F.col("source") == "customers", F.col("customer_id")).otherwise(F.col("order_id"))
            (batch.withColumn("bucket", bucket_of_column(key, self.buckets))
             .sortWithinPartitions("source", "bucket").write.mode("errorifexists")
             .option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("source").parquet(attempt))
            mark_complete(self.spark, attempt)

    def _in_buckets_of(self, rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
        """``rows`` without the buckets that hold none of the ``keys``."""
        # At most ``buckets`` distinct values.
        buckets = [r["bucket"] for r in keys.select(bucket_of(key, self.buckets).alias("bucket")).distinct().collect()]
        return rows if len(buckets) == self.buckets else rows.where(F.col("bucket").isin(buckets))

    def _append_versions(self, batch_id: int) -> list:
        """Write the new version of every order that the batch concerns.

        Returns their purchase months where monthly sales are kept.
        """
        landed = self._landed_rows()
        of_customer = F.col("source") == "customers"
        new = landed.where(F.col("batch") == batch_id)
        new_customers = new.where(of_customer).select("customer_id")
        # The last part: orders whose customer row arrived only now.
        changed = new.where(~of_customer).select("order_id").unionByName(
            landed.where(F.col("source") == "order_headers").join(new_customers, "customer_id", "left_semi").select("order_id"))
        changed = changed.where(F.col("order_id").isNotNull()).distinct().persist()
        near = self._in_buckets_of(landed, changed, "order_id")

        def of_changed(name):
            return near.where(F.col("source") == name).select(*self.schemas[name].names).join(changed, "order_id", "left_semi")

        orders = cleaning.clean_orders(of_changed("order_headers")).persist()
        ids = orders.where("customer_id IS NOT NULL").select("customer_id").distinct()
        customers = cleaning.clean_customers(
            self._in_buckets_of(landed.where(of_customer), ids, "customer_id").join(ids, "customer_id", "left_semi"))
        versions = facts.fact_orders(orders, customers, cleaning.clean_order_items(of_changed("order_items")),
                                     cleaning.clean_payments(of_changed("order_payments")),
                                     cleaning.clean_reviews(of_changed("order_reviews")))
        try:
            # A replay writes the same versions once more, and readers take one of them.
            (versions.sortWithinPartitions("order_purchase_ts").write.mode("errorifexists")
             .parquet(f"{self.fact_path}/{VERSIONS}/batch={batch_id}/attempt={uuid.uuid4().hex}"))
            if not self.monthly_path:
                return []
            return [r["m"] for r in orders.where(F.col("order_purchase_ts").isNotNull())
                    .select(metrics.purchase_month().alias("m")).distinct().collect()]
        finally:
            orders.unpersist()
            changed.unpersist()

    def _refresh_months(self, months: list) -> None:
        """Recompute the touched months from the fact and replace their partitions.

        The month filter is written as purchase-time ranges, which Parquet
        row-group statistics can use (the fact is written sorted by purchase time).
        """
        ts = F.col("order_purchase_ts")
        in_months = reduce(lambda a, b: a | b, [
            (ts >= F.lit(m).cast("timestamp_ntz")) & (ts < F.add_months(F.lit(m), 1).cast("timestamp_ntz"))
            for m in months])
        touched = read_fact(self.spark, self.fact_path, in_months, MONTHLY_INPUTS)
        (metrics.monthly_sales(touched).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("purchase_month")
         .parquet(self.monthly_path))


def _newest_base(spark: SparkSession, fact_path: str) -> tuple[str | None, int]:
    """The last compacted table and the last batch in it."""
    base = latest_complete(spark, f"{fact_path}/{BASE}")
    return base, -1 if base is None else int(base.rsplit("-through-", 1)[1])


def read_fact(spark: SparkSession, fact_path: str, which: Column | None = None,
              columns: Sequence[str] = facts.FACT_ORDER_COLUMNS) -> DataFrame:
    """The latest version of every order, in published column order.

    ``which`` picks orders by columns that no later version changes, such as the
    purchase time; it reaches the files. Only ``columns`` are read and shuffled;
    ``order_id`` must be one of them.
    """
    base, through = _newest_base(spark, fact_path)
    which = F.lit(True) if which is None else which
    versions = spark.read.schema(f"{FACT_SCHEMA}, batch long, attempt string").parquet(f"{fact_path}/{VERSIONS}") \
        .where((F.col("batch") > through) & which)
    latest = versions.groupBy("order_id").agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("row.*")
    if base is None:
        return latest
    return spark.read.schema(FACT_SCHEMA).parquet(base).where(which).join(latest, "order_id", "left_anti") \
        .select(*columns).unionByName(latest)


def compact_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """Fold all versions so far into a new base table, and return it.

    The stream may go on meanwhile: batches that it adds are read on top of the base.
    """
    _, through = _newest_base(spark, fact_path)
    versions = spark.read.schema(f"{FACT_SCHEMA}, batch long, attempt string").parquet(f"{fact_path}/{VERSIONS}")
    # The last batch may still be in the middle of its write.
    last = versions.agg(F.max("batch")).first()[0]
    done = max(through, -1 if last is None else last - 1)
    fact = read_fact(spark, fact_path)
    target = f"{fact_path}/{BASE}/{run_id()}-through-{done}"
    fact.sortWithinPartitions("order_purchase_ts").write.mode("errorifexists").parquet(target)
    mark_complete(spark, target)
    return spark.read.schema(FACT_SCHEMA).parquet(target)


MONTHLY_COLUMNS = ("purchase_month", "orders", "customers", "gmv", "payments", "avg_order_gmv",
                   "avg_review_score", "delayed_delivery_pct")


def read_monthly(spark: SparkSession, monthly_path: str) -> DataFrame:
    """The maintained monthly sales table."""
    schema = ("orders long, customers long, gmv double, payments double, avg_order_gmv double, "
              "avg_review_score double, delayed_delivery_pct double, purchase_month date")
    return spark.read.schema(schema).parquet(monthly_path).select(*MONTHLY_COLUMNS)

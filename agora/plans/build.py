"""Landing and the end-to-end warehouse build.

``bronze_ingest`` lands the raw CSV exports as all-text Parquet tables and
records a manifest. ``warehouse_build`` then cleans, models and aggregates
them into the silver, gold and metrics layers.

A build writes every table into a new folder named after the build, and
only when all tables are written and counted does it switch the catalog to
that folder and mark the build complete. A build that fails or is stopped
while computing leaves the previous complete build in place
(``current_build`` names the newest complete one). The catalog switch
itself is a short loop of table re-registrations; should the catalog fail
in the middle of it, the build is not marked complete and a rerun
re-registers every table. Nothing is deleted: old builds stay until a
retention policy removes them.
"""

from __future__ import annotations

import datetime as dt
import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import quality
from agora.plans.layers import PUBLISHED_TABLES, Layers
from agora.plans.publish import CLUSTER_BY, latest_complete, mark_complete, register, run_id
from agora.sources import files
from agora.sources.tables import SOURCE_TABLES

# Silver tables the layered build writes bucketed, and their bucket column.
BUCKETED = {"clean_orders": "order_id", "clean_order_items": "order_id", "clean_payments": "order_id",
            "clean_reviews": "order_id", "clean_customers": "customer_id"}

# Where a build notes how many buckets its bucketed tables have.
LAYOUT = "_layout"
# The check that no build may fail; the others depend on the sources and only give a warning.
RECONCILED = "orders_reconcile"

MANIFEST_SCHEMA = ("source_file string, table_name string, row_count long, size_bytes long, "
                   "sha256 string, ingested_at timestamp")


def bronze_ingest(spark: SparkSession, landing_root: str, bronze_root: str) -> DataFrame:
    """Land every raw export as Parquet (all text) in ``bronze``, and write the manifest.

    Fails, naming the files in sorted order, when an expected export is
    missing, and when two files share an expected name. Each run lands into
    its own folder below ``bronze_root`` and then re-points the tables, so the
    manifest and the landed tables are replaced without deleting anything.
    """
    return land_exports(spark, landing_root, f"{bronze_root.rstrip('/')}/{run_id()}")


def write_exports(spark: SparkSession, landing_root: str, run: str, tables: tuple = SOURCE_TABLES) -> DataFrame:
    """Write the named exports as Parquet into the fresh folder ``run``, with their manifest."""
    located = files.locate_exports(spark, landing_root, tables)
    for table, path in located.items():
        files.read_export(spark, path, table).write.mode("errorifexists").parquet(f"{run}/{table}")
    counts = row_counts(spark, {(files.file_name(t), t): f"{run}/{t}" for t in located},
                        ("source_file", "table_name"))
    sums = files.export_checksums(spark, landing_root).where(
        F.col("source_file").isin([files.file_name(t) for t in located]))
    ingested_at = dt.datetime.now(dt.timezone.utc)
    manifest = counts.join(sums, "source_file", "left").select(
        "source_file", "table_name", "row_count", "size_bytes", "sha256",
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"))
    target = f"{run}/_manifest"
    manifest.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def land_exports(spark: SparkSession, landing_root: str, run: str) -> DataFrame:
    """Land all exports into the fresh folder ``run``; register them and the manifest."""
    manifest = write_exports(spark, landing_root, run)
    # Readers switch to the new landing only once every table and the manifest are written.
    for table in SOURCE_TABLES:
        register(spark, "bronze", table, f"{run}/{table}")
    register(spark, "meta", "ingestion_manifest", f"{run}/_manifest")
    mark_complete(spark, run)
    return manifest


def row_counts(spark: SparkSession, tables: dict, key_names: tuple[str, str]) -> DataFrame:
    """(key..., row_count) of written tables (paths or DataFrames), counted in a single Spark job."""
    parts = [(spark.read.parquet(t) if isinstance(t, str) else t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(a).alias(key_names[0]), F.lit(b).alias(key_names[1]), "row_count")
             for (a, b), t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


class BronzeSources:
    """Source access over the landed bronze tables (all text)."""

    def __init__(self, spark: SparkSession, bronze_root: str):
        self.spark, self.root = spark, bronze_root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(f"{self.root}/{name}")


class BuildWriter:
    """Writes the tables of one build; readers see none of them before ``switch``."""

    def __init__(self, spark: SparkSession, warehouse_root: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.folder = f"{warehouse_root.rstrip('/')}/builds/{run_id()}"
        self.staging = f"build_{self.folder.rsplit('/', 1)[-1].replace('-', '_').lower()}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.staging}")
        self.tables: dict[tuple[str, str], DataFrame] = {}

    def write(self, layer: str, name: str, table: DataFrame, kept: DataFrame | None = None) -> DataFrame:
        """Write one table and read it back.

        ``kept`` are rows of an earlier build of the table; if it is bucketed,
        they lie in their buckets already and are not shuffled again.
        """
        path = f"{self.folder}/{layer}/{name}"
        if name in BUCKETED:
            # Bucketed on their join key, so the fact's rollups and joins read
            # them without a shuffle. Repartitioning on it first gives one file per bucket.
            key = BUCKETED[name]
            for rows in ([] if kept is None else [kept]) + [table.repartition(self.buckets, key)]:
                (rows.write.mode("append").bucketBy(self.buckets, key).sortBy(key)
                 .option("path", path).saveAsTable(f"{self.staging}.{name}"))
            written = self.spark.table(f"{self.staging}.{name}")
        else:
            rows = table if kept is None else kept.unionByName(table)
            if name in CLUSTER_BY:
                rows = rows.sortWithinPartitions(CLUSTER_BY[name])
            rows.write.mode("errorifexists").parquet(path)
            written = self.spark.read.parquet(path)
        self.tables[(layer, name)] = written
        return written

    def earlier(self, build: str, layer: str, name: str) -> DataFrame:
        """A table of another finished build, with its buckets."""
        path = f"{build}/{layer}/{name}"
        rows = self.spark.read.parquet(path)
        if name not in BUCKETED:
            return rows
        register(self.spark, self.staging, f"earlier_{name}", path, (BUCKETED[name], bucket_count(self.spark, build), rows.schema))
        return self.spark.table(f"{self.staging}.earlier_{name}")

    def switch(self) -> DataFrame:
        """Count all tables, point readers to them and mark the build complete: layer, table_name, row_count.

        A build whose KPIs contradict its own order fact is refused, and readers keep the last one.
        """
        checks = quality.kpi_reconciliation(self.tables["gold", "fact_orders"], self.tables["metrics", "executive_kpis"])
        failed = {r["check"] for r in checks.where("NOT passed").collect()}
        if RECONCILED in failed:
            raise ValueError(f"{self.folder}: the KPIs do not reconcile with the order fact")
        if failed:
            warnings.warn(f"{self.folder}: KPIs out of their ranges: {', '.join(sorted(failed))}", stacklevel=2)
        counts = row_counts(self.spark, self.tables, ("layer", "table_name")).collect()
        self.spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.mode("errorifexists").json(
            f"{self.folder}/{LAYOUT}")
        for (layer, name), table in self.tables.items():
            bucketing = (BUCKETED[name], self.buckets, table.schema) if name in BUCKETED else None
            register(self.spark, layer, name, f"{self.folder}/{layer}/{name}", bucketing)
        # The staging entries this run created are external tables: dropping them
        # removes catalog entries only; the files now back the layer tables.
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.staging} CASCADE")
        mark_complete(self.spark, self.folder)
        return self.spark.createDataFrame([tuple(r) for r in counts], "layer string, table_name string, row_count long")


def bucket_count(spark: SparkSession, build: str) -> int:
    """Number of buckets of a finished build's bucketed tables."""
    return spark.read.schema("buckets int").json(f"{build}/{LAYOUT}").first()["buckets"]


def warehouse_build(spark: SparkSession, landing_root: str, warehouse_root: str) -> DataFrame:
    """Build every layer from the raw exports; (layer, table_name, row_count) per published table.

    Each table is written once and read back for the tables built on it, so
    the facts are computed from materialised silver tables, not re-derived.
    """
    writer = BuildWriter(spark, warehouse_root, int(spark.conf.get("spark.sql.shuffle.partitions")))
    land_exports(spark, landing_root, f"{writer.folder}/bronze")
    layers = Layers(spark, raw=BronzeSources(spark, f"{writer.folder}/bronze"))
    for layer, name, attribute in PUBLISHED_TABLES:
        layers.use_stored(attribute, writer.write(layer, name, getattr(layers, attribute)))
    return writer.switch()


def current_build(spark: SparkSession, warehouse_root: str) -> str | None:
    """Folder of the newest complete build below ``warehouse_root``."""
    return latest_complete(spark, f"{warehouse_root.rstrip('/')}/builds")

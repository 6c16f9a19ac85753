"""Publishing results as versioned Parquet tables of layer databases.

Every write goes to a fresh version folder and nothing earlier is deleted: a
published table ``layer.name`` lives under ``<warehouse>/<layer>/<name>/``
(the session's ``spark.sql.warehouse.dir`` unless another root is given),
each run adds ``v=<time>-<id>/`` there, and the catalog entry is re-pointed to
the new version, which replaces the table for every reader. Old versions
stay until an operator's retention policy removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame

# Columns that published tables are clustered by inside each file, so filters
# on them skip Parquet row groups (a sort within partitions, no shuffle).
CLUSTER_BY = {"fact_orders": "order_purchase_ts", "fact_order_items": "order_id"}

COMPLETE_MARKER = "_COMPLETE"


def run_id() -> str:
    """A sortable, unique name for one run: UTC time, then a random suffix."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def fresh_version(base: str) -> str:
    """A new version folder below ``base`` (never an existing one)."""
    return f"{base.rstrip('/')}/v={run_id()}"


def table_path(spark, layer: str, name: str, root: str | None = None) -> str:
    base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    return f"{base}/{layer}/{name}"


def _shape(spark, table: str) -> tuple:
    """Columns and buckets of a catalog table."""
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    buckets = (described["Bucket Columns"].strip("[]`"), int(described["Num Buckets"])) if "Num Buckets" in described else None
    return spark.table(table).schema.simpleString(), buckets


def register(spark, layer: str, name: str, path: str, bucketing: tuple | None = None) -> None:
    """Create the layer database if missing and point ``layer.name`` at ``path``.

    ``bucketing`` = (column, buckets, schema) declares how the files were
    bucketed, so joins and aggregations on that column skip the shuffle.

    A table that keeps its columns and buckets is moved in one step, so readers
    always find it. Only a table whose form has changed is created anew.
    """
    table = f"{layer}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    schema = bucketing[2] if bucketing else spark.read.parquet(path).schema
    if spark.catalog.tableExists(table):
        if _shape(spark, table) == (schema.simpleString(), bucketing and (bucketing[0], int(bucketing[1]))):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    if bucketing is None:
        spark.catalog.createTable(table, path=path, source="parquet")
        return
    column, buckets, _ = bucketing
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{column}`) "
              f"SORTED BY (`{column}`) INTO {int(buckets)} BUCKETS LOCATION '{path}'")


def publish(df: DataFrame, layer: str, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``layer.name``, point the table at it, return it."""
    spark = df.sparkSession
    path = fresh_version(table_path(spark, layer, name, root))
    if name in CLUSTER_BY:
        df = df.sortWithinPartitions(CLUSTER_BY[name])
    df.write.mode("errorifexists").parquet(path)
    register(spark, layer, name, path)
    return spark.read.parquet(path)


def mark_complete(spark, folder: str) -> None:
    """Write the completion marker of a folder this run filled."""
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("errorifexists").text(
        f"{folder.rstrip('/')}/{COMPLETE_MARKER}")


def latest_complete(spark, base: str) -> str | None:
    """The newest sub-folder of ``base`` that carries a completion marker, or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    done = [s.getPath().toString() for s in fs.listStatus(hpath)
            if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), COMPLETE_MARKER))]
    return max(done, key=lambda p: p.rstrip("/").rsplit("/", 1)[-1]) if done else None

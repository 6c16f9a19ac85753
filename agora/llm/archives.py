"""Web archives (WARC) and their fixity audit with Merkle trees.

An archive is a file of records in a fixed order. Each record is hashed; records
that begin in the same range of offsets form a leaf, neighbouring leaves form a
node, and so on up to one root for each archive. Two replicas of an archive agree when
their roots do. Where they don't, the audit goes down only into the branches that
differ, and compares records in the ranges at the bottom.

Spark reads archives as text that ends where the next record begins, so large
uncompressed archives are split among tasks and no file is held in memory. Bytes
are kept as they are.

Defined results: a NULL payload is an empty record, a NULL address an empty one;
a payload that itself quotes a record's first line is hashed in parts. An archive
that one replica lacks is reported record by record. A record that only
moved, because others before it grew or went, is not reported. Replicas without
records agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.shared import stored

# Records of format 1.0 and 1.1 begin alike.
BEGIN = "WARC/1."
END = "\r\n\r\n"
# Offsets in one leaf share all but so many low bits; each level above joins 16 nodes.
LEAF_BITS = 16
LEVEL_BITS = 4
LEVELS = 7


def write_archives(pages: DataFrame, path: str, url_col: str = "url", payload_col: str = "html",
                   date: str = "2024-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write one archive file for each partition of ``pages``, a record for each row."""
    url = F.regexp_replace(F.coalesce(url_col, F.lit("")), r"\s", "%20")
    payload = F.coalesce(payload_col, F.lit(""))
    digest = F.md5(F.concat_ws("\n", url, payload))
    uuid = F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    record = F.concat(
        F.lit(f"{BEGIN}0\r\nWARC-Type: resource\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit(END), payload)
    pages.select(record.alias("value")).write.option("lineSep", END).option("compression", compression).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``: archive, offset, url, digest, n_bytes.

    ``archive`` is the number in the file's name, which replicas share. A payload with a
    blank line and then "WARC/1." counts as two records, in all replicas alike.
    """
    value = F.col("value")
    raw = spark.read.option("lineSep", END + BEGIN).text(path)
    body = F.when(value.startswith(BEGIN), F.substr(value, F.lit(len(BEGIN) + 1))).otherwise(value)
    # The last record of a file still has its end, as its stated length shows.
    stated = F.octet_length(F.substring_index(body, END, 1)) + len(END) \
        + F.regexp_extract(value, r"Content-Length: (\d+)", 1).try_cast("long")
    over = F.coalesce(F.octet_length(body) == stated + len(END), F.lit(False)) & body.endswith(END)
    body = F.when(over, F.substr(body, F.lit(1), F.length(body) - len(END))).otherwise(body)
    read = raw.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).alias("archive"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        F.regexp_extract(value, r"WARC-Target-URI: (\S*)", 1).alias("url"),
        F.sha2(body.cast("binary"), 256).alias("digest"), F.octet_length(body).cast("long").alias("n_bytes"))
    before = Window.partitionBy("archive").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.col("n_bytes") + len(BEGIN + END)).over(before), F.lit(0))
    return read.withColumn("offset", offset).select("archive", "offset", "url", "digest", "n_bytes")


def _joined_hash(order: str) -> Column:
    """One hash over the hashes of a group, in order."""
    ordered = F.array_sort(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: x["digest"]), ""), 256)


def merkle_tree(records: DataFrame) -> DataFrame:
    """Nodes of the tree over each archive and replica: level, replica, archive, node, digest."""
    level = stored(records.groupBy("replica", "archive", F.shiftright("offset", LEAF_BITS).alias("node"))
                   .agg(_joined_hash("offset").alias("digest")), "merkle-leaves")
    tree = level.select(F.lit(0).alias("level"), "*")
    for height in range(1, LEVELS + 1):
        parent = F.shiftright("node", LEVEL_BITS) if height < LEVELS else F.lit(0).cast("long")
        level = level.withColumn("parent", parent).groupBy("replica", "archive", "parent") \
            .agg(_joined_hash("node").alias("digest")).withColumnRenamed("parent", "node")
        tree = tree.union(level.select(F.lit(height).alias("level"), "replica", "archive", "node", "digest"))
    return stored(tree, "merkle-tree")


def differing_leaves(tree: DataFrame) -> DataFrame:
    """Leaves below roots that differ between the two replicas: archive, node."""
    found = None
    for height in range(LEVELS, -1, -1):
        level = tree.where(F.col("level") == height)
        if found is not None:
            above = F.shiftright("node", LEVEL_BITS) if height < LEVELS - 1 else F.lit(0).cast("long")
            level = level.withColumn("parent", above).join(
                found.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi")
        found = level.groupBy("archive", "node").agg(
            F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")) \
            .where("n <> 2 or low <> high").select("archive", "node")
    return found


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, from their :func:`read_records` tables.

    Returns archive, url, state (``changed``, ``missing`` from or ``extra`` in
    the replica), offset (the first of its places) and records (how many).
    """
    both = stored(primary.withColumn("replica", F.lit(0)).union(replica.withColumn("replica", F.lit(1))), "records")
    leaves = differing_leaves(merkle_tree(both))
    held = both.withColumn("node", F.shiftright("offset", LEAF_BITS)).join(leaves, ["archive", "node"], "left_semi")
    surplus = held.groupBy("archive", "url", "digest").agg(
        F.sum(F.when(F.col("replica") == 0, 1).otherwise(-1)).alias("surplus"), F.min("offset").alias("offset")) \
        .where("surplus <> 0")
    lost = F.coalesce(F.sum(F.when(F.col("surplus") > 0, F.col("surplus"))), F.lit(0))
    new = F.coalesce(F.sum(F.when(F.col("surplus") < 0, -F.col("surplus"))), F.lit(0))
    state = F.when(lost == 0, "extra").when(new == 0, "missing").otherwise("changed")
    return surplus.groupBy("archive", "url").agg(state.alias("state"), F.min("offset").alias("offset"),
                                                 F.greatest(lost, new).alias("records"))

"""Audit of how text filters interact: what each one removes, alone and behind the others.

All files are read once, as a stream of micro-batches that ends when none is left. Four
filters look at a text alone. The fifth, "an earlier document holds the same text",
depends on all others, so the document with the smallest id is kept as the state of every
text. Part counters hold the documents by the filters they fail. A document is counted as
a copy until it turns out to be the first of its text; when a later batch brings a
smaller id, that entry is taken back. Every order of the filters follows from the counters.

A batch writes its changes of state and counters beside those of earlier batches, under
its number, so a batch that is run again replaces its own. Each batch reads the earlier
states once, so a table is read in a set number of batches, each of an equal share of its
files: the states are then read as often for a large table as for a small one.

Defined results: NULL texts are empty texts, a NULL part is "". A NULL id counts as
greater than all others. Of rows that share an id and a text, one counts as the first. A
document is good or toxic if any of its labels says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.shared import read
from agora.session import scratch_path

FILTERS = "ABCDE"
COPY = "E"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
BATCHES = 8
PROFILE = ["part", "fails", "good", "toxic"]


def failed_filters(text: bytes, code_points: int) -> str:
    """Letters of the filters that a text fails by itself.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 3 % of the
    characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    words = text.split()
    return "".join(letter for letter, fails in (
        ("A", len(words) < 200),
        ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * (len(text) - len(text.translate(None, CAPITALS))) > 3 * code_points),
        ("D", len(text.translate(None, MARKUP)) < len(text))) if fails)


def _judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each text by its digest and the filters that it fails."""
    for batch in batches:
        raw = [text.encode() for text in batch["text"]]
        yield batch[["id", "part"]].assign(key=[sha256(r).digest()[:16] for r in raw],
                                           fails=[failed_filters(r, len(t)) for r, t in zip(raw, batch["text"])])


def count_profiles(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """Documents by part, failed filters and label: part, fails, good, toxic, documents.

    ``documents`` is a stream; it is read until nothing is left.
    """
    spark, folder = labels.sparkSession, scratch_path(labels.sparkSession, "filter-audit")
    judged = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"),
                              F.coalesce(text_col, F.lit("")).alias("text")) \
        .mapInPandas(_judged, "id long, part string, key binary, fails string")
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", *PROFILE)
    done: list[int] = []

    def process(batch: DataFrame, number: int) -> None:
        def kept(df: DataFrame, what: str) -> DataFrame:
            path = f"{folder}/{what}/batch={number}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        rows = kept(batch, "judged")
        rows = rows.join(known, "id", "left").fillna(False, ["good", "toxic"])
        now = rows.groupBy("key").agg(F.min(first).alias("now"))
        if earlier := [f"{folder}/firsts/batch={n}" for n in done if n != number]:
            before = spark.read.parquet(*earlier).groupBy("key").agg(F.min("now").alias("before"))
            now = now.join(before, "key", "left").where("before IS NULL OR now < before")
        else:
            now = now.withColumn("before", F.lit(None).cast(now.schema["now"].dataType))
        firsts = kept(now, "firsts")

        as_copy = rows.select("part", F.concat("fails", F.lit(COPY)).alias("fails"), "good", "toxic", F.lit(1).alias("change"))
        changes = [F.struct(f"{who}.part", F.concat(f"{who}.fails", F.lit(mark)).alias("fails"), f"{who}.good",
                            f"{who}.toxic", F.lit(sign).alias("change"))
                   for who, mark, sign in (("now", COPY, -1), ("now", "", 1), ("before", "", -1), ("before", COPY, 1))]
        moved = firsts.select(F.inline(F.array(*changes))).where("part IS NOT NULL")
        kept(as_copy.unionByName(moved).groupBy(PROFILE).agg(F.sum("change").alias("change")), "counters")
        done.append(number)

    judged.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/stream") \
        .trigger(availableNow=True).start().awaitTermination()
    schema = "part string, fails string, good boolean, toxic boolean, change long"
    counters = spark.read.schema(schema).parquet(*[f"{folder}/counters/batch={n}" for n in done]) if done \
        else spark.createDataFrame([], schema)
    return counters.groupBy(PROFILE).agg(F.sum("change").alias("documents")).where("documents > 0")


def filter_orders(profiles: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order.

    Columns: part, filter_order, step, kept, removed, redundant (fail the filter, but are
    gone already), unique_fails (fail no other), good_lost, toxic_lost, and shapley (what
    the filter removes over all orders).
    """
    steps = profiles.select("*", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])).alias("filter_order")) \
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    behind = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    gone, fails = F.call_function("translate", behind, F.col("fails"), F.lit("")) != behind, F.contains("fails", letter)

    def number(which: Column) -> Column:
        return F.sum(F.when(which, F.col("documents")).otherwise(0))

    counted = steps.withColumns({"letter": letter, "gone": gone, "fails_it": fails}).groupBy(
        "part", "filter_order", "step", "letter").agg(
        number(~F.col("gone") & ~F.col("fails_it")).alias("kept"),
        number(~F.col("gone") & F.col("fails_it")).alias("removed"),
        number(F.col("gone") & F.col("fails_it")).alias("redundant"),
        number(F.col("fails") == F.col("letter")).alias("unique_fails"),
        number(~F.col("gone") & F.col("fails_it") & F.col("good")).alias("good_lost"),
        number(~F.col("gone") & F.col("fails_it") & F.col("toxic")).alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def audit_table(spark: SparkSession, root: str, batches: int = BATCHES) -> DataFrame:
    """Interaction of the five filters over all ``documents``, for each language and order of filters."""
    documents = read(spark, root, "documents")
    share = max(1, -(-len(documents.inputFiles()) // batches))
    # As a pattern, the path may be a single file as well as a folder of files.
    stream = spark.readStream.schema(documents.schema).option("maxFilesPerTrigger", share) \
        .parquet(f"{root.rstrip('/')}/{{documents}}.parquet")
    return filter_orders(count_profiles(stream, read(spark, root, "labels")))

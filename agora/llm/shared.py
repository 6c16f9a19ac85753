"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.session import scratch_path, ship_code_to_workers

ship_code_to_workers()

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
COUNT_SLICE = 4_096


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan ``<root>/<table>.parquet`` with Spark's reader."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage with files that every executor can read, so a lost
    executor costs no recomputation of what came before.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


# Rows of ids or line ranges (tens of bytes each) that may be broadcast.
BROADCAST_ROWS = 1_000_000


def sized_broadcast(small: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table whose counted ``rows`` stay below the bound; else hash it beside the other side."""
    return F.broadcast(small) if rows <= BROADCAST_ROWS else small.hint("shuffle_hash")


def drop_documents(documents: DataFrame, gone: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``documents`` without those of ``gone``, whose columns are (id, hash of the text)."""
    d, g = documents.alias("d"), sized_broadcast(gone.distinct().toDF("gone_id", "gone_key"), gone.count()).alias("g")
    return d.join(g, F.col(f"d.`{id_col}`").eqNullSafe(F.col("gone_id"))
                  & (F.xxhash64(F.col(f"d.`{text_col}`")) == F.col("gone_key")), "left_anti")


def summed_counts(rows: DataFrame, width: int, count: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``count(batch)``, a vector of fixed ``width``.

    Each task adds up its own rows and hands on one vector in slices, which Spark
    merges; the driver gets ``width`` numbers whatever the size of the table.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width)
        for batch in batches:
            total += count(batch)
        parts = [total[at:at + COUNT_SLICE] for at in range(0, width, COUNT_SLICE)]
        yield pd.DataFrame({"slice": range(len(parts)), "counts": parts})

    merged = rows.mapInPandas(partial, "slice int, counts array<double>").groupBy("slice").agg(
        vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts")).collect()
    found = {r["slice"]: r["counts"] for r in merged}
    return np.concatenate([found.get(i, np.zeros(min(COUNT_SLICE, width - at)))
                           for i, at in enumerate(range(0, width, COUNT_SLICE))])


def least_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """Where each window of hashes has its least one (by the upper 32 bits, then the first)."""
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.full(-(-len(keyed) // window) * window, np.iinfo(np.uint64).max)
    rows[:len(keyed)] = keyed
    blocks = rows.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:len(keyed) - window + 1], ahead[window - 1:len(keyed)])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

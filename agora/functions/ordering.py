"""Exact global order without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here the rows are range-partitioned on the sort key (Spark samples the
key to balance partitions, and a composite key splits even one hot value),
sorted within partitions and written to the shared checkpoint folder, which
fixes the layout. Per-partition totals — one small row per partition — give
each partition its offset, and rows are numbered inside their partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ranged(df: DataFrame, order_cols: list, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def _offsets(ranged: DataFrame, value_cols: list[str]) -> tuple[DataFrame, dict]:
    """Exclusive prefix totals of each partition, and the grand totals."""
    spark = ranged.sparkSession
    totals = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(c) for c in value_cols]).collect()
    rows, running = [], {"_rows": 0, **{c: 0.0 for c in value_cols}}
    for t in sorted(totals, key=lambda r: r["_pid"]):
        rows.append((t["_pid"], running["_rows"], *[float(running[c]) for c in value_cols]))
        for c in running:
            running[c] += t[c] or 0
    schema = "_pid int, _off_rows long" + "".join(f", _off_{c} double" for c in value_cols)
    return spark.createDataFrame(rows, schema), running


def global_positions(df: DataFrame, order_cols: list, position_col: str = "position",
                     partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows 1..n in the order of ``order_cols`` (which must be a total order).

    Returns the numbered DataFrame and n. After the checkpoint no shuffle is
    needed: the row index within a partition comes from
    ``monotonically_increasing_id`` over the sorted, checkpointed partition.
    """
    ranged = _ranged(df, order_cols, partitions)
    offsets, totals = _offsets(ranged, [])
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # The offsets table has one row per partition, so broadcasting it is bounded.
    numbered = ranged.withColumn("_within", within).join(F.broadcast(offsets), "_pid")
    out = numbered.withColumn(position_col, F.col("_off_rows") + F.col("_within") + 1)
    return out.drop("_pid", "_within", "_off_rows"), int(totals["_rows"])


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], descending: bool = False,
                   partitions: int | None = None) -> tuple[DataFrame, dict]:
    """Inclusive running sums of ``value_cols`` along a unique ``order_col``.

    Adds ``cum_<col>`` for each value column and returns the grand totals.
    """
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = _ranged(df, [key], partitions)
    offsets, totals = _offsets(ranged, value_cols)
    window = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_pid")
    for c in value_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(window))
    return out.drop("_pid", "_off_rows", *[f"_off_{c}" for c in value_cols]), totals

"""Mixing sources to target weights by fitting subsets to word budgets.

Every source gets a share of the words of the mix. Within a source the
documents are counted by exact length. A pass from the longest to the shortest
length takes an even share of each, and a bounded-knapsack table over the
lengths left then fills what remains of the budget, as a rule to the word.
Which documents of a length are taken follows from a seeded draw, so reruns
agree.

Only (source, length, count) rows enter the fitting; texts are read once.

Defined results: a NULL text has size 0; documents of size 0 are never taken;
NULL is a source of its own, last in order; rows that are equal in id and text
have the same draw and are taken or left together; an empty table gives an
empty mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.ordering import global_positions
from agora.llm.shared import read, stored, word_count

# Words of the budget left to the knapsack table; its memory is a few bytes for each.
KNAPSACK_WORDS = 32_768
# Lengths of all sources that may be broadcast when documents are selected.
BROADCAST_LENGTHS = 500_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Word targets by source: source, source_size, target.

    ``sizes`` has a row (source, source_size) for each source. Sources in code
    point order (NULL last) take the ``weights`` in turn and divide ``share``
    times all words. A target stops at ``repeats`` times its source's size; the
    excess goes to the other sources by weight until none is above.
    """
    ranked, _ = global_positions(sizes, [F.col("source").asc_nulls_last()], "position")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.select(
        "source", "source_size", (F.col("source_size") * F.lit(repeats)).alias("most"),
        F.element_at(cycle, ((F.col("position") - 1) % len(weights) + 1).cast("int")).alias("weight"))
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        is_full = F.col("most") <= F.col("weight") * F.lit(level)
        held, free, count = ranked.agg(
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(is_full, 1))).first()
        if count == full or not free:
            break
        level, full = max(0.0, share * words - held) / free, count
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level))
    if not words:
        target = F.lit(0.0)
    elif not free:
        target = F.col("most").cast("double")
    return ranked.select("source", "source_size", target.alias("target"))


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.zeros_like(counts)
    spread = max(0, budget - KNAPSACK_WORDS) / total
    goal, used = 0.0, 0
    for i in np.argsort(-lengths, kind="stable"):
        goal += spread * float(lengths[i] * counts[i])
        taken[i] = min(int(counts[i]), int((goal - used) // int(lengths[i])))
        used += int(taken[i] * lengths[i])
    return taken + _knapsack(lengths, counts - taken, budget - used)


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded subset sum: the fullest subset of at most ``counts`` documents by length.

    Bit s of ``reached`` says that s words can be taken. For each sum the table
    keeps the step that reached it first, which leads back to the subset.
    """
    chosen = np.zeros_like(counts)
    within, reached = (1 << (budget + 1)) - 1, 1
    first_step = np.full(budget + 1, -1, dtype=np.int64)
    steps: list[tuple[int, int]] = []
    for i in range(len(lengths)):
        left, block = min(int(counts[i]), budget // int(lengths[i])), 1
        while left > 0:
            block = min(block, left)
            fresh = (reached << (block * int(lengths[i]))) & within & ~reached
            if fresh:
                bits = np.frombuffer(fresh.to_bytes(budget // 8 + 1, "little"), dtype=np.uint8)
                first_step[np.flatnonzero(np.unpackbits(bits, bitorder="little")[: budget + 1])] = len(steps)
                steps.append((i, block))
                reached |= fresh
            left -= block
            block *= 2
        if reached >> budget & 1:
            break
    total = reached.bit_length() - 1
    while total:
        i, block = steps[first_step[total]]
        chosen[i] += block
        total -= block * int(lengths[i])
    return chosen


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")  # Spark's order varies; the choice must not
    lengths, counts = rows["size"].to_numpy(np.int64), rows["documents"].to_numpy(np.int64)
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    whole = int(target // size)
    rows["copies"] = whole
    rows["extra"] = fill_budget(lengths, counts, int(round(target - whole * size)))
    return rows[["source", "size", "documents", "source_size", "target", "copies", "extra"]]


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    """A seeded number of 63 bits for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)


def _cuts(sized: DataFrame, fitted: DataFrame) -> DataFrame:
    """The largest draw that is still taken, for lengths of which only some documents are.

    The documents of a length fall into about as many buckets of draws as each
    bucket has documents; only the bucket that holds the cut is put in order.
    So no task meets all documents of a common length.
    """
    some = fitted.where("extra > 0 and extra < documents").select(
        "source", "size", "extra", F.ceil(F.sqrt("documents")).alias("buckets"))
    bucket = F.floor(F.shiftrightunsigned("draw", 32) * F.col("buckets") / F.lit(float(1 << 31)))
    s, k = sized.alias("s"), some.alias("k")
    dealt = s.join(k, F.col("s.source").eqNullSafe(F.col("k.source")) & (F.col("s.size") == F.col("k.size"))) \
        .select("k.source", "k.size", "k.extra", "s.draw", bucket.alias("bucket"))
    key = ["source", "size", "extra"]
    counts = dealt.groupBy(*key, "bucket").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*key).orderBy("bucket"))
    last = counts.withColumn("upto", upto).where("upto >= extra and upto - n < extra") \
        .select("source", "size", "bucket", (F.col("extra") - F.col("upto") + F.col("n")).alias("nth"))
    d, c = dealt.alias("d"), last.alias("c")
    held = d.join(c, F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.size") == F.col("c.size"))
                  & (F.col("d.bucket") == F.col("c.bucket"))).select("c.source", "c.size", "c.nth", "d.draw")
    order = Window.partitionBy("source", "size").orderBy("draw")
    return held.withColumn("row", F.row_number().over(order)).where("row = nth") \
        .select("source", "size", F.col("draw").alias("cut"))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                seed: int = 17, keep_text: bool = False) -> DataFrame:
    """How often the mix takes each document.

    Returns id, source, size (words), source_size, target (words of its source
    in the mix), copies (times the mix takes it) and taken (words it takes);
    with ``keep_text`` the columns of ``documents`` and copies, for the
    documents that the mix takes.
    """
    def sizes(df: DataFrame) -> dict[str, Column]:
        return {"size": word_count(F.col(text_col)), "draw": _draw(id_col, text_col, seed)}

    sized = stored(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    *[c.alias(n) for n, c in sizes(documents).items()]), "mix-sizes")
    lengths = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")), "mix-lengths")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = source_targets(totals, weights, share, repeats)
    t, n = targets.alias("t"), lengths.where("size > 0").alias("n")
    schema = (f"source {dict(lengths.dtypes)['source']}, size long, documents long, source_size long, "
              "target double, copies long, extra long")
    fitted = stored(
        n.join(t, F.col("n.source").eqNullSafe(F.col("t.source")))
        .select("n.source", "n.size", "n.documents", "t.source_size", "t.target")
        .groupBy("source").applyInPandas(_fit_source, schema), "mix-fitted")

    f, c = fitted.alias("f"), _cuts(sized, fitted).alias("c")
    cut = F.when(F.col("f.extra") == F.col("f.documents"), F.lit((1 << 63) - 1)) \
        .when(F.col("f.extra") == 0, F.lit(-1)).otherwise(F.col("c.cut"))
    plan = stored(
        f.join(c, F.col("f.source").eqNullSafe(F.col("c.source")) & (F.col("f.size") == F.col("c.size")), "left")
        .select("f.source", "f.size", "f.copies", cut.alias("cut")), "mix-plan")
    by_length = F.broadcast(plan) if plan.count() <= BROADCAST_LENGTHS else plan
    p = by_length.alias("p")
    copies = F.coalesce(F.col("p.copies") + (F.col("_mix_draw") <= F.col("p.cut")).cast("long"), F.lit(0))
    if keep_text:
        own = documents.withColumns({f"_mix_{k}": v for k, v in sizes(documents).items()}).alias("d")
        on = F.col(f"d.{source_col}").eqNullSafe(F.col("p.source")) & (F.col("_mix_size") == F.col("p.size"))
        return own.join(p, on).select(*[F.col(f"d.`{x}`") for x in documents.columns if x != "copies"],
                                      copies.alias("copies")).where("copies > 0")
    own = sized.withColumnRenamed("draw", "_mix_draw").alias("s")
    on = F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("s.size") == F.col("p.size"))
    mixed = own.join(p, on, "left").select("s.id", "s.source", "s.size", copies.alias("copies")).alias("m")
    return mixed.join(F.broadcast(targets).alias("t") if plan.count() <= BROADCAST_LENGTHS else targets.alias("t"),
                      F.col("m.source").eqNullSafe(F.col("t.source"))) \
        .select(F.col("m.id").alias(id_col), "m.source", "m.size", "t.source_size", "t.target", "m.copies",
                (F.col("m.copies") * F.col("m.size")).alias("taken"))


def mix_table(spark: SparkSession, root: str) -> DataFrame:
    """Mix ``documents``: doc_id, size, source_size, target, taken, copies, source."""
    return mix_sources(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")

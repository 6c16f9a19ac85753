"""Removing runs of lines that an earlier place already holds.

From each line two stretches are taken: the shortest one that begins there and
holds ``min_words`` words, and the shortest one that ends there. A stretch is
known by the hash of all its lines, so whoever holds the same hash holds the same
lines. Every run of ``min_words`` words or more is covered by such stretches
without a gap: lines near its end, from which no stretch fits any more, are
covered by those that end there. So all stretches that came before are deleted,
and with them exactly the repeated runs.

Only DataFrame functions run here: texts are split, hashed and rebuilt inside
Spark's generated code, and what is shuffled are line hashes.

Defined results: lines count as equal when all their characters are; lines
without a word neither make nor break a run, and go when the lines around them
do. "First" follows (id, text hash, line), NULL ids before others. Every line keeps its first
occurrence. Rows that are equal in id and text count as one document and get the
same result. NULL texts stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.shared import read, sized_broadcast, stored, word_count

DOC = ["id", "text_key"]


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col))


def hashed_lines(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines with words: id, text_key, line, at (its place among them), start (words before it), words, h1, h2."""
    lines = documents.select(F.col(id_col).alias("id"), _text_key(text_col).alias("text_key"),
                             F.posexplode(F.split(text_col, "\n")).alias("line", "content"))
    lines = lines.select(*DOC, "line", word_count(F.col("content")).alias("words"),
                         F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"))
    once = lines.where("words > 0").repartition(*DOC).groupBy(*DOC, "line").agg(
        *[F.first(c).alias(c) for c in ("words", "h1", "h2")])
    in_order = Window.partitionBy(*DOC).orderBy("line")
    return once.withColumns({
        "at": F.row_number().over(in_order),
        "start": F.sum("words").over(in_order) - F.col("words")})


def stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest stretches of ``min_words`` words from and up to each line: id, text_key, first, last, h1, h2.

    ``first`` and ``last`` hold the place among lines with words and the line.
    """
    own, end = F.struct("at", "line"), F.col("start") + F.col("words")
    ahead = Window.partitionBy(*DOC).orderBy("start").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*DOC).orderBy("end").rangeBetween(1 - min_words, 0)
    hashes = F.collect_list(F.struct("h1", "h2"))
    around = lines.withColumn("end", end).select(
        *DOC, "words",
        F.struct(own.alias("first"), F.max(own).over(ahead).alias("last"),
                 F.sum("words").over(ahead).alias("held"), hashes.over(ahead).alias("hashes")).alias("from"),
        F.struct(F.min(own).over(behind).alias("first"), own.alias("last"),
                 F.sum("words").over(behind).alias("held"), hashes.over(behind).alias("hashes")).alias("to"))
    # A stretch that needs its last line is also the shortest from its first one.
    also = F.when(F.col("to.held") - F.col("words") >= min_words, F.col("to"))
    return around.select(*DOC, F.explode(F.array("from", also)).alias("s")).where(F.col("s.held") >= min_words) \
        .select(*DOC, "s.first", "s.last", F.xxhash64("s.hashes").alias("h1"), F.xxhash64(F.lit(1), "s.hashes").alias("h2"))


def repeated_runs(found: DataFrame) -> DataFrame:
    """Runs of lines to delete, from all stretches: id, text_key, first_line, last_line."""
    place = F.struct(*DOC, "first.at")
    firsts = found.groupBy("h1", "h2").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = found.join(firsts, ["h1", "h2"]).where(~place.eqNullSafe(F.col("earliest"))).select(*DOC, "first", "last")
    in_order = Window.partitionBy(*DOC).orderBy("first", "last")
    reached = F.max("last.at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first.at") <= reached + 1, 0).otherwise(1)
    return later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order)) \
        .groupBy(*DOC, "run").agg(F.min("first.line").alias("first_line"), F.max("last.line").alias("last_line")) \
        .select(*DOC, "first_line", "last_line")


def dedup_lines(documents: DataFrame, min_words: int = 8, id_col: str = "doc_id", text_col: str = "text",
                removed_col: str = "removed_lines") -> DataFrame:
    """``documents`` without the runs of ``min_words`` words or more that came before.

    Keeps all rows and columns; ``removed_col`` (which replaces a column of that
    name) counts the lines taken from each text.
    """
    found = stored(stretches(hashed_lines(documents, id_col, text_col), min_words), "stretches")
    runs = stored(repeated_runs(found).groupBy(*DOC).agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("runs")), "line-runs")
    rows = runs.agg(F.sum(F.size("runs"))).first()[0] or 0
    d, r = documents.alias("d"), sized_broadcast(runs, rows).alias("r")
    joined = d.join(r, F.col(f"d.`{id_col}`").eqNullSafe(F.col("r.id"))
                    & (F.xxhash64(F.col(f"d.`{text_col}`")) == F.col("r.text_key")), "left")
    before = F.split(F.col(f"d.`{text_col}`"), "\n")
    left = F.filter(before, lambda _, i: ~F.exists(
        F.col("r.runs"), lambda run: (i >= run["first_line"]) & (i <= run["last_line"])))
    touched = F.col("r.runs").isNotNull()
    columns = [F.when(touched, F.array_join(left, "\n")).otherwise(F.col(f"d.`{c}`")).alias(c) if c == text_col
               else F.col(f"d.`{c}`") for c in documents.columns if c != removed_col]
    return joined.select(*columns, F.when(touched, F.size(before) - F.size(left)).otherwise(0).alias(removed_col))


def dedup_lines_table(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without repeated runs of lines: doc_id, removed_lines, text."""
    return dedup_lines(read(spark, root, "documents")).select("doc_id", "removed_lines", "text")

"""Keeping good documents by importance resampling.

Two generative models count hashed n-grams: one over the documents that labels
call good, one over the whole corpus. The log of their ratio says how much more
likely an n-gram is in good text. A document's importance is the mean of its
ratios, so long and short texts compare, and words that the labels tie to
rejected documents lower it. Gumbel noise on the importance and a top-k over all
documents draw the sample: k documents without replacement, likelier ones first.

The n-grams are three bytes long, which suits any language and rare words, plus
one that stands for a word that repeats the word before it. Corpus counts cover
all documents. The labels used are a bounded sample (``max_labels``).

Defined results: NULL and empty texts have no n-gram, hence importance 0, like a
text that is as likely in either model, and are judged like others. A document
with several labels counts as good if all are. Without labels of both kinds
nothing is rejected. Equal rows are kept or rejected together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.shared import read, stored, summed_counts

BUCKETS = 1 << 16
REPEATED, NEW = BUCKETS, BUCKETS + 1
# Importance, on the scale of the Gumbel noise, that a mean log ratio of 1 is worth.
SHARPNESS = 200.0
# A word tells against a document after so many different words before it in rejected texts...
MIN_CONTEXTS = 8
# ...and if it is so much likelier there than in good ones. At most MAX_TELLING words are kept.
MIN_LOG_ODDS = 4.0
MAX_TELLING = 2_000


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of the n-grams of a text."""
    raw = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass") + b" ", np.uint8)
    codes = np.where(raw < 33, 32, raw).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    begins = np.flatnonzero((codes[:-2] == 32) & (codes[1:-1] != 32))
    words = np.add.reduceat(mixed.astype(np.uint64), begins) if len(begins) else np.zeros(0, np.uint64)
    repeated = np.full(len(words), NEW)
    repeated[1:][words[1:] == words[:-1]] = REPEATED
    return np.concatenate([(mixed >> np.uint32(16)).astype(np.int64), repeated])


def _label_sample(labels: DataFrame, id_col: str, good: Column, max_labels: int) -> DataFrame:
    """A bounded sample of labelled ids, by hash: id, good."""
    marked = labels.select(F.col(id_col).alias("label_id"), good.alias("good")).where("label_id is not null and good is not null")
    once = marked.groupBy("label_id").agg(F.min("good").alias("good"))
    return stored(once.orderBy(F.xxhash64("label_id"), "label_id").limit(max_labels), "labels")


def log_ratios(documents: DataFrame, labelled: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log ratio of the good and the corpus model for each bucket."""
    def count(batch: pd.DataFrame) -> np.ndarray:
        counts = np.zeros((2, BUCKETS + 2))
        for text, good in zip(batch["text"], batch["good"]):
            found = np.bincount(ngrams(text), minlength=BUCKETS + 2)
            counts[1] += found
            if good is True:
                counts[0] += found
        return counts.ravel()

    rows = documents.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(labelled), "label_id", "left").select("text", "good")
    good, corpus = summed_counts(rows, 2 * (BUCKETS + 2), count).reshape(2, -1)
    scale = good.sum() / max(1.0, corpus.sum())
    return np.log((good + 1) / (corpus * scale + 1)).astype(np.float32)


def telling_words(documents: DataFrame, labelled: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Words that labelled documents tie to rejection.

    Counts the different words that stand before a word rather than its
    occurrences, so that many copies of one text count once.
    """
    text = F.lower(F.coalesce("text", F.lit("")))
    words = F.regexp_extract_all(text, F.lit(r"[^\s\p{Punct}]+"), F.lit(0))
    texts = documents.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text"))
    pairs = texts.join(F.broadcast(labelled), "label_id") \
        .select("good", words.alias("words")) \
        .select("good", F.explode(F.arrays_zip(F.slice("words", 2, 1 << 30).alias("word"), F.col("words").alias("before"))).alias("p")) \
        .select("good", "p.word", "p.before").where("word is not null").distinct()
    of = pairs.groupBy("word").agg(F.count(F.when(F.col("good"), 1)).alias("fine"),
                                   F.count(F.when(~F.col("good"), 1)).alias("rejected"))
    of = stored(of, "word-contexts")
    fine, rejected = of.agg(F.sum("fine"), F.sum("rejected")).first()
    if not fine or not rejected:
        return []
    odds = F.log((F.col("rejected") + 0.5) / F.lit(float(rejected))) - F.log((F.col("fine") + 0.5) / F.lit(float(fine)))
    found = of.where(F.col("rejected") >= MIN_CONTEXTS).select("word", odds.alias("odds")) \
        .where(F.col("odds") >= MIN_LOG_ODDS).orderBy(F.desc("odds"), "word").limit(MAX_TELLING)
    return [r["word"] for r in found.collect()]


def _best_cut(scores: np.ndarray, good: np.ndarray, keep_weight: float) -> float:
    """The score below which documents go: rejecting a good one costs ``keep_weight`` times keeping a bad one."""
    if not good.any() or good.all():
        return -np.inf
    order = np.argsort(scores, kind="stable")
    ranked, fine = scores[order], good[order]
    lost = np.concatenate([[0], np.cumsum(fine)]) * keep_weight / fine.sum()
    kept = (~fine).sum() - np.concatenate([[0], np.cumsum(~fine)])
    at = int(np.argmin(lost + kept / (~fine).sum()))
    if at == 0:
        return -np.inf
    return float(ranked[at - 1] + ranked[min(at, len(ranked) - 1)]) / 2


def kth_largest(values: DataFrame, k: int, few: int = 10_000) -> float:
    """The k-th largest of a column of doubles, by narrowing the range that holds it."""
    (name,) = values.columns
    low, high = values.agg(F.min(name), F.max(name)).first()
    while True:
        inside = values.where((F.col(name) >= low) & (F.col(name) <= high))
        step = (high - low) / 1000
        if inside.count() <= few or low + step == low:
            return sorted((r[0] for r in inside.limit(few).collect()), reverse=True)[min(k, few) - 1]
        bins = inside.groupBy(F.floor((F.col(name) - low) / step).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect()
        for b in sorted(bins, key=lambda b: -b["bin"]):
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]


def resample(documents: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text_col: str = "text",
             max_labels: int = 20_000, keep_weight: float = 20.0, seed: int = 29) -> DataFrame:
    """Importance of each document and whether the sample keeps it: id, text_key, importance, kept.

    ``good`` is a boolean expression over ``labels``. The sample has as many
    documents as lie above the importance that parts the labelled ones best,
    where losing a good document weighs ``keep_weight`` times keeping a bad one.
    """
    labelled = _label_sample(labels, id_col, good, max_labels)
    ratios = log_ratios(documents, labelled, id_col, text_col)
    telling = set(telling_words(documents, labelled, id_col, text_col))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            means = [float(ratios[found].mean()) if len(found := ngrams(t)) else 0.0 for t in batch.pop("text")]
            yield batch.assign(mean=means)

    text = F.col(text_col)
    told = F.lit(0)
    if telling:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\s\p{Punct}]+"), F.lit(0))
        told = F.coalesce(F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in sorted(telling)]))), F.lit(0))
    kind = dict(documents.dtypes)[id_col]
    scored = documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), told.cast("int").alias("told"), text.alias("text")) \
        .mapInPandas(score, f"id {kind}, text_key long, told int, mean double")
    scored = stored(scored.select("id", "text_key", (F.col("mean") - F.col("told")).alias("score")), "quality")

    sample = scored.join(F.broadcast(labelled), F.col("id") == F.col("label_id")).select("score", "good").limit(4 * max_labels).toPandas()
    cut = _best_cut(sample["score"].to_numpy(float), sample["good"].to_numpy(bool), keep_weight)
    if np.isinf(cut):
        return scored.select(F.col("id").alias(id_col), "text_key", F.col("score").alias("importance"), F.lit(True).alias("kept"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text_key"), 11) + 0.5) / float(1 << 53)
    importance = (F.col("score") - F.lit(cut)) * SHARPNESS
    noisy = scored.select("id", "text_key", importance.alias("importance"), (importance - F.log(-F.log(draw))).alias("key"))
    k = noisy.where("importance >= 0").count()
    least = kth_largest(noisy.select("key"), k) if k else float("inf")
    return noisy.select(F.col("id").alias(id_col), "text_key", "importance", (F.col("key") >= F.lit(least)).alias("kept"))


def good_documents_table(spark: SparkSession, root: str) -> DataFrame:
    """The documents that importance resampling keeps: doc_id, importance."""
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    found = resample(read(spark, root, "documents"), read(spark, root, "labels"), good)
    return found.where("kept").select("doc_id", "importance")

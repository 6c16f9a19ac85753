"""Fuzzy passages that an earlier document holds, by chaining shared seeds.

Seeds are runs of ``SEED_WORDS`` words, thinned to the least hash of each window,
so that equal stretches keep equal seeds. Each seed is joined to its first
occurrence only, which links all holders of a passage without listing their
pairs. Matches of two documents that lie in the same order form chains: a
Fenwick tree over places in the first document finds for each match the best
chain to extend, at a cost for the words between. The words of a chain are then
aligned on both sides; it counts when enough of them agree.

Defined results: words compare without case and ASCII punctuation; "first"
follows (id, text hash, place), NULL ids before others; repeats within one
document are left alone; rows that are equal in id and text are one
document; NULL and short texts have no passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.decontaminate import common_subsequence, word_buckets
from agora.llm.shared import least_places, read, sized_broadcast, stored

SEED_WORDS = 8
SEED_WINDOW = 20
# Cost of each word that lies between two matches on one side only, in words matched.
GAP_COST = 0.3
# Slices of the first document begin and end on multiples of this, so that many chains share one.
SLICE_WORDS = 64


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds of a text."""
    count = len(words) - SEED_WORDS + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count].astype(np.uint64) + np.uint64(1)
        hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    places = np.unique(least_places(hashes, min(SEED_WINDOW, count)))
    return hashes[places].view(np.int64), places


def chain(own: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """Chains of matches at rising places on both sides, best first; each match is in one chain.

    A chain gains up to a seed's words for each match and pays for gaps. The
    tree holds for each place on the other side the best end of a chain so far.
    """
    order = np.lexsort((other, own))
    places = np.unique(other)
    tree = np.full(len(places) + 1, -1)
    score, before = np.zeros(len(order)), np.full(len(order), -1)
    worth = np.zeros(len(order))  # score without what all later matches pay alike

    def best(i: int) -> int:
        found = -1
        while i:
            if tree[i] >= 0 and (found < 0 or worth[tree[i]] > worth[found]):
                found = tree[i]
            i &= i - 1
        return found

    waiting: list[tuple[int, int]] = []
    for at, match in enumerate(order):
        x, y = own[match], other[match]
        while waiting and own[order[waiting[0][0]]] < x:
            done, i = waiting.pop(0)
            while i < len(tree):
                if tree[i] < 0 or worth[done] > worth[tree[i]]:
                    tree[i] = done
                i += i & -i
        place = int(np.searchsorted(places, y))
        score[at] = SEED_WORDS
        if (last := best(place)) >= 0:
            step = min(x - own[order[last]], y - other[order[last]])
            longer = score[last] + min(SEED_WORDS, step) - GAP_COST / 2 * max(0, x - own[order[last]] + y - other[order[last]] - 2 * SEED_WINDOW)
            if longer > score[at]:
                score[at], before[at] = longer, last
        worth[at] = score[at] + GAP_COST / 2 * (x + y)
        waiting.append((at, place + 1))
    chains, used = [], np.zeros(len(order), bool)
    for end in np.argsort(-score, kind="stable"):
        links = []
        while end >= 0 and not used[end]:
            used[end] = True
            links.append(order[end])
            end = before[end]
        if links:
            chains.append(np.array(links[::-1]))
    return chains


def _align(own: np.ndarray, other: np.ndarray, at: int, end: int, first: int, last: int) -> tuple[int, int, float]:
    """Grow a chain over equal words at both ends; its range in ``own`` and the share of words that agree."""
    while at and first and own[at - 1] == other[first - 1]:
        at, first = at - 1, first - 1
    while end < len(own) and last < len(other) and own[end] == other[last]:
        end, last = end + 1, last + 1
    same = common_subsequence(other[first:last], own[at:end])
    return at, end, same / max(end - at, last - first, 1)


def fuzzy_passages(documents: DataFrame, min_words: int = 40, similarity: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Passages of ``min_words`` or more that an earlier document holds too.

    Returns id, text_key, first_word, n_words, earlier_id and similarity.
    """
    kind = dict(documents.dtypes)[id_col]
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def sow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [seeds(word_buckets(t)) for t in batch.pop("text")]
            sizes = [len(places) for _, places in found]
            yield batch.loc[np.repeat(batch.index, sizes)].assign(
                seed=np.concatenate([h for h, _ in found] or [[]]).astype(np.int64),
                at=np.concatenate([p for _, p in found] or [[]]).astype(np.int32))

    sown = stored(texts.mapInPandas(sow, f"id {kind}, text_key long, seed long, at int"), "seeds")
    firsts = sown.groupBy("seed").agg(F.min(F.struct("id", "text_key", "at")).alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("seed", "first")
    shared = sown.join(firsts, "seed").where(
        ~F.struct("id", "text_key").eqNullSafe(F.struct("first.id", "first.text_key")))
    matches = shared.groupBy("id", "text_key").agg(F.collect_set(F.struct(
        F.xxhash64("first.id", "first.text_key").alias("pair"), "at", F.col("first.at").alias("to"),
        F.col("first.id").alias("earlier_id"), F.col("first.text_key").alias("earlier_key"))).alias("m"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text_key, *columns in zip(*[batch[c] for c in ("id", "text_key", "pair", "at", "to", "earlier_id", "earlier_key")]):
                pair, at, to, earlier, earlier_key = columns
                order = np.argsort(pair, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
                    for links in chain(at[part], to[part]):
                        own, other = at[part][links], to[part][links]
                        reach = own[-1] - own[0] + SEED_WORDS
                        if reach + 2 * (SEED_WINDOW + SEED_WORDS) >= min_words:
                            rows.append((key, text_key, own[0], own[-1] + SEED_WORDS, other[0], other[-1] + SEED_WORDS,
                                         earlier[part[0]], earlier_key[part[0]]))
            yield pd.DataFrame(rows, columns=["id", "text_key", "at", "end", "first", "last", "earlier_id", "earlier_key"])

    chains = stored(matches.select("id", "text_key", *[F.col(f"m.{c}").alias(c) for c in ("pair", "at", "to", "earlier_id", "earlier_key")])
                    .mapInPandas(link, f"id {kind}, text_key long, at int, end int, first int, last int, earlier_id {kind}, earlier_key long")
                    .withColumns({"low": F.greatest(F.lit(0), F.floor((F.col("first") - SLICE_WORDS) / SLICE_WORDS) * SLICE_WORDS).cast("int"),
                                  "high": (F.ceil((F.col("last") + SLICE_WORDS) / SLICE_WORDS) * SLICE_WORDS).cast("int")}), "chains")
    asked = chains.select("earlier_id", "earlier_key", "low", "high").union(chains.select(
        "id", "text_key", F.greatest(F.lit(0), F.col("at") - SLICE_WORDS), F.col("end") + SLICE_WORDS)).distinct() \
        .toDF("asked_id", "asked_key", "low", "high")
    by_text = stored(asked.groupBy("asked_id", "asked_key").agg(F.collect_list(F.struct("low", "high")).alias("s")), "slices-asked")
    wanted = texts.join(sized_broadcast(by_text, by_text.agg(F.sum(F.size("s"))).first()[0] or 0),
                        F.col("id").eqNullSafe(F.col("asked_id")) & (F.col("text_key") == F.col("asked_key")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text_key, text, lows, highs in zip(*[batch[c] for c in ("id", "text_key", "text", "low", "high")]):
                words = word_buckets(text)
                rows += [(key, text_key, low, high, words[low:high].astype(np.int32)) for low, high in zip(lows, highs)]
            yield pd.DataFrame(rows, columns=["slice_id", "slice_key", "low", "high", "words"])

    slices = stored(wanted.select("id", "text_key", "text", "s.low", "s.high").mapInPandas(
        cut, f"slice_id {kind}, slice_key long, low int, high int, words array<int>")
        .dropDuplicates(["slice_id", "slice_key", "low", "high"]), "slices")
    c, own, other = chains.alias("c"), slices.alias("own"), slices.alias("other")
    paired = c.join(own, F.col("c.id").eqNullSafe(F.col("own.slice_id")) & (F.col("c.text_key") == F.col("own.slice_key"))
                    & (F.greatest(F.lit(0), F.col("c.at") - SLICE_WORDS) == F.col("own.low"))
                    & (F.col("c.end") + SLICE_WORDS == F.col("own.high"))) \
        .join(other, F.col("c.earlier_id").eqNullSafe(F.col("other.slice_id")) & (F.col("c.earlier_key") == F.col("other.slice_key"))
              & (F.col("c.low") == F.col("other.low")) & (F.col("c.high") == F.col("other.high"))) \
        .select("c.*", F.col("own.words").alias("own"), F.col("own.low").alias("own_low"), F.col("other.words").alias("other"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                at, end, share = _align(r.own, r.other, r.at - r.own_low, r.end - r.own_low, r.first - r.low, r.last - r.low)
                if end - at >= min_words and share >= similarity:
                    rows.append((r.id, r.text_key, at + r.own_low, end - at, r.earlier_id, share))
            yield pd.DataFrame(rows, columns=["id", "text_key", "first_word", "n_words", "earlier_id", "similarity"])

    return paired.mapInPandas(align, f"id {kind}, text_key long, first_word int, n_words int, earlier_id {kind}, similarity double")


def fuzzy_passages_table(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``documents`` that an earlier document holds: doc_id, earlier_id, first_word, n_words, similarity."""
    found = fuzzy_passages(read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "earlier_id", "first_word", "n_words", "similarity")

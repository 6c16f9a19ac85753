"""Ranked search of documents by words, exact and without scoring every document.

Tasks hold their documents in segments. In a segment, every term has a list of the
documents with it, in order of ids, and of what the term adds to each one's score. A
sparse table over each list gives the greatest such value in any range at once. A range
of documents can then score no more than the sum of the greatest values of the item's
terms in it. The search takes the range with the highest bound, scores the document with
the greatest single value, and goes on with the ranges left and right of it. It ends
when no bound reaches the item's worst kept score; short ranges are scored as a whole.

Items go to the documents in blocks with a bounded number of terms. A sample of the documents
is searched first, which tells every task a score that k documents are known to reach.

Defined results: terms are runs of letters and digits, ASCII capitals in lower case, and
all other characters beyond ASCII. NULL texts have none. Rows that share an item id make
up one item. Documents without an id take no part at all. Equal scores go by ascending id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.shared import read, stored, summed_counts

SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
CAPITALS = range(0x41, 0x5B)
LOWER = bytes(0x20 if c in SEPARATORS and c not in CAPITALS else c + 0x20 if c in CAPITALS else c for c in range(256))
TERMS_AT_ONCE = 500_000
SEGMENT_ROWS = 4_096
SHORT_RANGE = 1_024
SAMPLED = 64  # one document in so many is searched first


def terms(text: str) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.encode().translate(LOWER).split()


@dataclass
class Item:
    """An item's terms (numbers in ascending order) and its best documents so far."""

    terms: np.ndarray
    k: int
    floor: int = 1  # a score that the kept documents must reach
    scores: np.ndarray = None
    ids: np.ndarray = None

    def __post_init__(self) -> None:
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def can_use(self, score: int, least_id: int) -> bool:
        """Whether a document with at most ``score`` and at least ``least_id`` may still be among the best."""
        if score < self.floor:
            return False
        return len(self.ids) < self.k or (score, -least_id) > (self.scores[-1], -self.ids[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of the known documents and these."""
        use = scores >= self.floor
        scores, ids = np.append(self.scores, scores[use]), np.append(self.ids, ids[use])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[best], ids[best]


class Segment:
    """The lists of documents of all terms, with a sparse table of greatest values over them."""

    def __init__(self, ids: np.ndarray, documents: np.ndarray, term: np.ndarray, values: np.ndarray, width: int):
        in_order = np.lexsort((documents, term))
        self.ids, self.documents = ids, documents[in_order]
        self.keys = term[in_order] * len(ids) + self.documents
        self.borders = np.searchsorted(term[in_order], np.arange(width + 1))
        longest = int(np.diff(self.borders).max(initial=1))
        self.greatest = np.zeros((longest.bit_length(), len(values) + 1), np.int64)
        self.greatest[0, :-1] = values[in_order]
        for level in range(1, len(self.greatest)):
            below, half = self.greatest[level - 1], 1 << level - 1
            self.greatest[level] = below
            np.maximum(below[:-half], below[half:], out=self.greatest[level, :-half])
        self.level = np.frexp(np.arange(longest + 1))[1] - 1

    def values(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The greatest value in the range from ``first`` to ``end`` of each list, 0 for empty ones."""
        size = end - first
        level = self.level[size]
        found = np.maximum(self.greatest[level, first], self.greatest[level, end - (1 << np.maximum(level, 0))])
        return np.where(size > 0, found, 0)

    def search(self, item: Item) -> None:
        """Add the segment's best documents to those of ``item``."""
        left = [(0, 0, self.borders[item.terms], self.borders[item.terms + 1])]
        left[0] = (-int(self.values(*left[0][2:]).sum()), *left[0][1:])
        while left:
            bound, start, first, end = heappop(left)
            if -bound < item.floor or len(item.ids) == item.k and -bound < item.scores[-1]:
                return
            if not item.can_use(-bound, self.ids[start]):
                continue
            size = end - first
            if size.sum() <= SHORT_RANGE:
                places = np.repeat(end - size.cumsum(), size) + np.arange(size.sum())
                found, at = np.unique(self.documents[places], return_inverse=True)
                item.add(np.bincount(at, self.greatest[0, places]).astype(np.int64), self.ids[found])
                continue
            best = int(self.values(first, end).argmax())
            middle = self.documents[first[best] + self.greatest[0, first[best]:end[best]].argmax()]
            cut = np.searchsorted(self.keys, item.terms * len(self.ids) + middle)
            holds = cut < end
            holds[holds] = self.documents[cut[holds]] == middle
            item.add(self.greatest[0, cut[holds]].sum(keepdims=True), self.ids[[middle]])
            for begins, a, b in ((start, first, cut), (middle + 1, cut + holds, end)):
                most = int(self.values(a, b).sum())
                if most and item.can_use(most, self.ids[begins]):
                    heappush(left, (-most, int(begins), a, b))


def _search_block(index: DataFrame, items: list[tuple], vocabulary_size: int, k: int) -> DataFrame:
    """The best documents of a block of (item id, terms): item_id, doc_id, score."""
    total, length = index.agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = summed_counts(index.select("terms"), vocabulary_size,
                            lambda rows: np.bincount(np.concatenate([*rows["terms"], np.zeros(0, np.int64)]).astype(np.int64),
                                                     minlength=vocabulary_size))
    weights = np.array([floor(1000 * log((2 * total + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    def search(floors: list[int]):
        def best_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = [Item(terms, k, least) for (_, terms), least in zip(items, floors)]
            for batch in batches:
                batch = batch.sort_values("id", ignore_index=True)
                for at in range(0, len(batch), SEGMENT_ROWS):
                    rows = batch.iloc[at:at + SEGMENT_ROWS]
                    sizes = rows["terms"].map(len).to_numpy()
                    if not sizes.sum():
                        continue
                    norm = 10 + 90 * rows["length"].to_numpy() * total // length
                    documents = np.repeat(np.arange(len(rows)), sizes)
                    term, times = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
                    values = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[documents]))
                    segment = Segment(rows["id"].to_numpy(), documents, term, values, vocabulary_size)
                    for item in found:
                        segment.search(item)
            yield pd.DataFrame({"item": np.repeat(np.arange(len(found)), [len(i.ids) for i in found]),
                                "doc_id": np.concatenate([i.ids for i in found]),
                                "score": np.concatenate([i.scores for i in found])})
        return best_of

    schema = "item int, doc_id long, score long"
    in_sample = F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    floors = [1] * len(items)
    for row in index.where(in_sample).mapInPandas(search(floors), schema).withColumn("rank", F.row_number().over(in_order)) \
            .where(F.col("rank") == k).collect():
        floors[row["item"]] = row["score"]
    names = index.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], "item int, item_id long")
    return index.mapInPandas(search(floors), schema).withColumn("rank", F.row_number().over(in_order)) \
        .where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, doc_id, score."""
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    asked = items.groupBy(F.col(item_id_col).cast("long").alias("id")).agg(
        F.array_join(F.collect_list(item_text_col), " ").alias("text"))

    def best(block: list[tuple]) -> DataFrame:
        numbers = {term: n for n, term in enumerate(sorted(set().union(*[t for _, t in block])))}

        def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            width = len(numbers)
            for batch in batches:
                lengths, found = [], []
                for row, text in enumerate(batch["text"]):
                    own = terms(text)
                    lengths.append(len(own))
                    found.append(np.array([numbers[t] for t in own if t in numbers], np.int64) + row * width)
                keys, counts = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
                cuts = np.searchsorted(keys, np.arange(1, len(batch)) * width)
                yield pd.DataFrame({"id": batch["id"], "length": lengths, "terms": np.split((keys % width).astype(np.int32), cuts),
                                    "counts": np.split(counts.astype(np.int32), cuts)})

        index = stored(texts.mapInPandas(indexed, "id long, length long, terms array<int>, counts array<int>")
                       .where("length > 0"), "term-index")
        return stored(_search_block(index, [(i, np.array(sorted(numbers[t] for t in own))) for i, own in block],
                                    len(numbers), k), "ranked")

    found, block, size = [], [], 0
    for row in asked.toLocalIterator():
        own = set(terms(row["text"]))
        if own and size + len(own) > terms_at_once and block:
            found.append(best(block))
            block, size = [], 0
        if own:
            block.append((row["id"], own))
            size += len(own)
    if block:
        found.append(best(block))
    empty = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found) if found else empty


def ranked_documents_table(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best ``documents`` for every item of ``benchmark``: item_id, rank, doc_id, score."""
    return rank_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))

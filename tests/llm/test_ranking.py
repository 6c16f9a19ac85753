"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from agora.llm import ranking
from agora.llm.ranking import Item, Segment, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_ranking(documents, items, k):
    held = {i: Counter(TERM.findall(lower(t))) for i, t in documents if i is not None}
    held = {i: c for i, c in held.items() if c}
    n_all, length = len(held), sum(sum(c.values()) for c in held.values())
    out = []
    for item, text in items.items():
        scores = []
        for i, counts in held.items():
            m = 100 - 90 + (90 * sum(counts.values()) * n_all) // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * sum(t in c for c in held.values()) + 1)))
                        * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 8 * m))
                        for t in set(TERM.findall(lower(text))) if counts[t])
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out, key=str)


def test_best_documents_equal_those_of_a_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SHORT_RANGE", 4)
    draw = random.Random(2)
    words = ["the", "a", "Of", "naïve", "ÀB", "x1", "42", "語", "rare"] + [f"w{i}" for i in range(40)]
    weights = [40, 30, 20, 3, 3, 3, 3, 2, 1] + [1] * 40
    texts = [" ".join(draw.choices(words, weights, k=draw.randint(1, 60))) for _ in range(300)]
    texts += [texts[0]] * 40 + [None, "", "-- !", "the," * 3000]
    documents = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[1])]
    items = [(1, texts[0]), (2, "the a of"), (3, "RARE-w1_w2"), (4, None), (5, "unseen"), (6, texts[7]), (6, "w5 w6"), (None, "naïve 語")]
    joined = {}
    for i, t in items:
        joined[i] = f"{joined.get(i, '')} {t or ''}"
    found = rank_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), k=5, terms_at_once=60)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(documents, joined, 5)


def test_few_documents_of_a_segment_are_scored(monkeypatch):
    monkeypatch.setattr(ranking, "SHORT_RANGE", 0)
    values = np.random.default_rng(1).permutation(4000)
    segment = Segment(np.arange(4000), np.arange(4000), np.zeros(4000, np.int64), values, 1)
    item, scored = Item(np.array([0]), 3), []
    keep = Item.add
    monkeypatch.setattr(Item, "add", lambda self, scores, ids: (scored.extend(ids), keep(self, scores, ids)))
    segment.search(item)
    assert item.scores.tolist() == [3999, 3998, 3997] and len(scored) < 10


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, id int")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents, items).collect() == []
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []

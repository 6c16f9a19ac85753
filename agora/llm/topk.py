"""Exact top-k search by inner product with two cover trees.

Vectors are held as whole numbers, so scores are exact. Queries and candidates
each form a cover tree: a node has a centre and a radius that covers what lies
below it, and its children cover it at half the radius. For a pair of nodes the
centres' product and the radii bound every score between them. Where that bound
is below the worst k-th score of the node's queries, the pair goes as a whole.

Tasks first compare the queries with a sample, which gives each a score that its
k best reach at least. The queries then go to the candidates a bounded block at a
time; each task searches its own candidates and returns k rows a query, which are
written before the next block is taken. So the driver holds one block of packed
vectors, however many queries there are. Near vectors are first brought
together, by the nearest of a few pivots, which makes radii small; a hash splits
pivots that many vectors share.

Defined results: a vector that is NULL or holds a NULL or non-finite component
takes no part, nor does one without id. Shorter vectors count as filled up with
zeros. Rows with the query's id are its own. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.shared import read, stored

QUERY_BLOCK = 8_192
CANDIDATE_BLOCK = 16_384
SAMPLE_VECTORS = 4_096
PIVOTS = 64
LEAF = 256
# Scores that are worked out at once.
MOST_SCORES = 1 << 22
MOST_CHILDREN = 24
FLOAT_EXACT = float(1 << 53)


@dataclass
class Node:
    """A node of a cover tree: ``rows`` of a matrix within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Cover tree over the rows of a matrix; a node that few smaller balls cannot cover stays a leaf."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows].mean(axis=0)
    radius = float(np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1).max()))
    node = Node(rows, centre, radius)
    if len(rows) <= LEAF or not radius:
        return node
    left, parts = rows, []
    while len(left) and len(parts) < MOST_CHILDREN:
        near = ((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1) <= radius ** 2 / 4
        parts.append(left[near])
        left = left[~near]
    if len(left) <= len(rows) // 2:
        node.children = [cover_tree(vectors, p) for p in [*parts, left] if len(p)]
    return node


class BestScores:
    """The k best candidates of each query so far."""

    def __init__(self, ids: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.k = ids, k
        self.worst = floor.copy()  # a score that k candidates are known to reach
        self.found = np.zeros((0, 3), np.int64)  # query row, score, candidate id

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of ``queries`` with the candidates ``ids``."""
        q, c = np.nonzero((scores >= self.worst[queries][:, None]) & (self.ids[queries][:, None] != ids[None, :]))
        if not len(q):
            return
        fresh = np.column_stack([queries[q], scores[q, c].astype(np.int64), ids[c]])
        every = np.concatenate([self.found, fresh])
        every = every[np.lexsort((every[:, 2], -every[:, 1], every[:, 0]))]
        first = np.flatnonzero(np.concatenate([[True], every[1:, 0] != every[:-1, 0]]))
        rank = np.arange(len(every)) - np.repeat(first, np.diff(np.append(first, len(every))))
        self.found = every[rank < self.k]
        last = every[rank == self.k - 1]
        self.worst[last[:, 0]] = np.maximum(self.worst[last[:, 0]], last[:, 1])


def dual_search(queries: np.ndarray, query_tree: Node, vectors: np.ndarray, ids: np.ndarray, best: BestScores) -> None:
    """Compare two trees, leaving out pairs of nodes that cannot improve any query."""
    def bound(a: Node, b: Node) -> float:
        most = a.centre @ b.centre + np.linalg.norm(a.centre) * b.radius + np.linalg.norm(b.centre) * a.radius + a.radius * b.radius
        return float(most + 1e-9 * abs(most) + 1e-6)

    tree = cover_tree(vectors)
    stack = [(bound(query_tree, tree), query_tree, tree)]
    while stack:
        most, q, c = stack.pop()
        if most < best.worst[q.rows].min():
            continue
        if not q.children and not c.children:
            step = max(1, MOST_SCORES // len(q.rows))
            for at in range(0, len(c.rows), step):
                part = c.rows[at:at + step]
                best.add(q.rows, queries[q.rows] @ vectors[part].T, ids[part])
            continue
        split_query = q.children and (not c.children or q.radius > c.radius)
        pairs = [(x, c) for x in q.children] if split_query else [(q, x) for x in c.children]
        stack += sorted(((bound(*p), *p) for p in pairs), key=lambda p: p[0])


def reached_scores(queries: np.ndarray, ids: np.ndarray, known: np.ndarray, known_ids: np.ndarray, k: int) -> np.ndarray:
    """For each query the score that k of the known vectors reach; minus infinity if there are fewer."""
    reached = np.full(len(ids), -np.inf)
    step = max(1, MOST_SCORES // max(1, len(known)))
    for at in range(0, len(ids) if len(known) >= k else 0, step):
        scores, own = queries[at:at + step] @ known.T, ids[at:at + step, None] == known_ids[None, :]
        scores[own] = np.iinfo(np.int64).min
        enough = len(known) - own.sum(axis=1) >= k
        reached[at:at + step][enough] = np.partition(scores, -k, axis=1)[enough, -k]
    return reached


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows of whole numbers as a matrix of doubles, or of longs where doubles could round a score."""
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The ``k`` best partners of each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition over ``vectors``. Components become
    ``floor(scale * x)``, and a score is the inner product of such vectors.
    """
    column = F.col(vector_col)
    sound = column.isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    rows = stored(vectors.where(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    size, largest = rows.agg(F.max(F.size("vector")), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    result = "query_id long, vec_id long, score long"
    if not size:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    kind = np.float64 if largest < FLOAT_EXACT else np.int64

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()
    known, known_ids = _matrix(sample["vector"], size).astype(kind), sample["id"].to_numpy()
    pivots = known[np.linspace(0, len(known) - 1, min(PIVOTS, len(known)), dtype=int)].astype(np.float64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = _matrix(batch["vector"], size).astype(np.float64)
            yield batch.assign(pivot=np.argmin((pivots ** 2).sum(axis=1) - 2 * own @ pivots.T, axis=1))

    near = stored(rows.select("id", "vector").mapInPandas(place, "id long, vector array<long>, pivot int")
                  .repartitionByRange("pivot", F.xxhash64("id")), "vectors-near")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = _matrix(batch["vector"], size).astype(kind)
            yield pd.DataFrame({"id": batch["id"], "vector": [row.tobytes() for row in own],
                                "reached": reached_scores(own, batch["id"].to_numpy(), known, known_ids, k)})

    def search(block: list) -> DataFrame:
        asked = np.frombuffer(b"".join(row["vector"] for row in block), kind).reshape(len(block), size)
        ids, floor = np.array([row["id"] for row in block], np.int64), np.array([row["reached"] for row in block])

        def best_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best, tree = BestScores(ids, k, floor), cover_tree(asked)
            for batch in batches:
                for at in range(0, len(batch), CANDIDATE_BLOCK):
                    part = batch.iloc[at:at + CANDIDATE_BLOCK]
                    dual_search(asked, tree, _matrix(part["vector"], size).astype(kind), part["id"].to_numpy(), best)
            row, score, partner = best.found.T
            yield pd.DataFrame({"query_id": ids[row], "vec_id": partner, "score": score})

        return stored(near.select("id", "vector").mapInPandas(best_of, result), "nearest")

    found = [vectors.sparkSession.createDataFrame([], result)]
    queries = rows.where("asks").select("id", "vector").dropDuplicates(["id"]) \
        .mapInPandas(pack, "id long, vector binary, reached double").toLocalIterator()
    while block := list(islice(queries, QUERY_BLOCK)):
        found.append(search(block))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_table(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best partners of every 50th of ``embeddings``: query_id, rank, vec_id, score."""
    return top_k(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)

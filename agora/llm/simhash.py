"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

A document's 64-bit fingerprint holds the majority of each bit over the hashes
of its word shingles. Equal fingerprints collapse first. The distinct ones are
put in Gray order, in which neighbours share leading bits; a bounded sample in
that order is cut into nodes, each the bit pattern that its fingerprints share.
A fingerprint walks down from the root, adds up the bits in which it differs
from the patterns, and leaves a whole group as soon as the sum is too large. It
reaches all groups that can hold a partner, and only those.

Each group returns the links of a spanning forest instead of all its pairs, and
Spark joins the forests to components.

Defined results: a text with fewer words than a shingle is one shingle; without
any word (or NULL) the fingerprint is zero, and links like any other. Repeated
rows share a fingerprint. A NULL id counts as no id: the component's id is the
smallest that is not NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.components import connected_components
from agora.llm.shared import read, stored

# Distinct fingerprints that fit the upper nodes of the index (2 MB on the driver).
SAMPLE_PRINTS = 262_144
# A node is cut while it holds more fingerprints than this, and enough of the sample to tell.
NODE_PRINTS = 4_096
NODE_SAMPLE = 4
HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text over shingles of ``shingle`` lower-cased words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    # Eight bytes, each a 0 or 1, add up side by side in one number for up to 255 rows.
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash fingerprint of a text column, as a signed long."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))
    return signed(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected binary Gray order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def upper_nodes(sample: np.ndarray, total: int) -> list[tuple[int, int, int]]:
    """The index above the groups, from fingerprints that stand for ``total``.

    Returns (bit, child for 0, child for 1) by node; a child below zero is
    group -1 - child. In Gray order the fingerprints that share leading bits lie
    side by side, so each node is a slice of the sorted sample.
    """
    ordered = sample[np.argsort(gray_rank(sample))]
    nodes: list[tuple[int, int, int]] = []
    groups = 0

    def cut(part: np.ndarray, bit: int) -> int:
        nonlocal groups
        large = len(part) * total > NODE_PRINTS * len(ordered) and len(part) > NODE_SAMPLE
        if bit < 0 or not large:
            groups += 1
            return -groups
        at, one = len(nodes), (part >> np.uint64(bit)) & np.uint64(1) == 1
        nodes.append((bit, 0, 0))
        nodes[at] = (bit, cut(part[~one], bit - 1), cut(part[one], bit - 1))
        return at

    cut(ordered, 63)
    return nodes


def _walk(nodes: list[tuple[int, int, int]], prints: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups that hold or may link to ``prints``: group, places in ``prints``, differing bits so far."""
    stack = [(0 if nodes else -1, np.arange(len(prints)), np.zeros(len(prints), np.int8))]
    while stack:
        node, at, differing = stack.pop()
        if not len(at):
            continue
        if node < 0:
            yield -1 - node, at, differing
            continue
        bit, *children = nodes[node]
        value = (prints[at] >> np.uint64(bit)) & np.uint64(1)
        for wanted, child in enumerate(children):
            now = differing + (value != wanted)
            near = now <= most
            stack.append((child, at[near], now[near]))


def _near_pairs(own: np.ndarray, others: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in own, in others) of fingerprints at ``most`` differing bits or fewer."""
    stack = [(63, np.arange(len(own)), np.arange(len(others)), np.zeros(len(others), np.int8))]
    while stack:
        bit, mine, theirs, differing = stack.pop()
        if not len(mine) or not len(theirs):
            continue
        if len(mine) <= 48 or bit < 0:
            for start in range(0, len(theirs), 65_536):
                part = theirs[start:start + 65_536]
                apart = np.bitwise_count(own[mine][:, None] ^ others[part][None, :])
                i, j = np.nonzero(apart <= most)
                yield mine[i], part[j]
            continue
        shared = np.bitwise_and.reduce(own[mine]) | ~np.bitwise_or.reduce(own[mine])
        while bit >= 0 and shared >> np.uint64(bit) & np.uint64(1):  # a pattern that the whole node shares
            value = own[mine[0]] >> np.uint64(bit) & np.uint64(1)
            differing = differing + ((others[theirs] >> np.uint64(bit) & np.uint64(1)) != value)
            bit -= 1
        near = differing <= most
        theirs, differing = theirs[near], differing[near]
        if bit < 0:
            stack.append((bit, mine, theirs, differing))
            continue
        one = (own[mine] >> np.uint64(bit)) & np.uint64(1) == 1
        value = (others[theirs] >> np.uint64(bit)) & np.uint64(1)
        for wanted, part in ((0, mine[~one]), (1, mine[one])):
            now = differing + (value != wanted)
            near = now <= most
            stack.append((bit - 1, part, theirs[near], now[near]))


def spanning_links(own: np.ndarray, guests: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``most`` bits in a group: fingerprint, its least reachable one."""
    prints = np.concatenate([own, guests])
    root = np.arange(len(prints))
    for a, b in _near_pairs(own, prints, most):
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(prints))
    return prints[linked], prints[root[linked]]


def link_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Links among distinct fingerprints (column ``print``) that join all within ``most`` bits."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE_PRINTS).toPandas()["print"]
    nodes = upper_nodes(sample.to_numpy(np.int64).view(np.uint64), total)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = batch["print"].to_numpy(np.int64).view(np.uint64)
            home, found = np.zeros(len(codes), np.int64), list(_walk(nodes, codes, most))
            for group, at, differing in found:
                home[at[differing == 0]] = group
            for group, at, _ in found:
                at = at[home[at] >= group]  # a pair meets once, in the group that comes first
                yield pd.DataFrame({"group": group, "own": home[at] == group, "print": codes[at].view(np.int64)})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        codes, own = group["print"].to_numpy(np.int64).view(np.uint64), group["own"].to_numpy(bool)
        a, b = spanning_links(codes[own], codes[~own], most)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.mapInPandas(deal, "group int, own boolean, print long") \
        .groupBy("group").applyInPandas(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int, most_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and component of each document: id, text_key, fingerprint, component_id.

    Fingerprints link at ``most_bits`` differing bits or fewer. ``fingerprint``
    is 16 hex digits, ``component_id`` the smallest id reachable over links, the
    document's own included; ``text_key`` a hash that tells texts under one id
    apart.
    """
    prints = stored(documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                                     fingerprint(F.col(text_col), shingle).alias("print")), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("least_id")), "simhash-distinct")
    parts = connected_components(link_fingerprints(distinct.select("print"), most_bits))
    labelled = distinct.join(parts, F.col("print") == F.col("node"), "left") \
        .select("print", "least_id", F.coalesce("component", "print").alias("component"))
    labelled = stored(labelled, "simhash-components")
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_print = labelled.join(least, "component").select("print", "component_id")
    return prints.join(by_print, "print").select(
        F.col("id").alias(id_col), "text_key", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_duplicates_table(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: doc_id, fingerprint, component_id."""
    found = near_duplicates(read(spark, root, "documents"), shingle=3, most_bits=2)
    return found.select("doc_id", "fingerprint", "component_id")

"""Removing long byte strings that occur anywhere else in a corpus.

Prefix-free parsing cuts texts where their own content says so: a rolling hash
over ``TRIGGER`` bytes marks the least place of every window as long as a
repeated string. Equal strings hence hold an equal trigger at the same place, and
each trigger with the bytes around it is a phrase. The dictionary of distinct
phrases is far smaller than a repetitive corpus, and one pass over it settles
most of the text:

- a phrase that occurs again is repeated as a whole;
- a phrase whose core, the bytes shared by all strings in it, is unique holds no repeated string;
- any other phrase lies at the edge of a repeat. It is cut into shorter phrases,
  which go through the same steps, down to single strings.

The dictionary is ordered by phrase digests instead of by suffix, which answers the same
question (does a string occur twice) with counts that Spark adds up before it
shuffles. So no task needs all places of a frequent passage.

Defined results: NULL is an empty text; strings never cross texts; strings within
one text count, also where they overlap; repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.shared import least_places, read, sized_broadcast, stored

# Share of a repeated string that triggers hash.
TRIGGER_SHARE = 4
# Each round cuts the open phrases into pieces with so many times fewer strings.
CUT = 7
CORE_BITS = 26
# Phrases that a task holds before it hands them on.
ROWS_AT_ONCE = 20_000
_FACTOR = 0x9E3779B97F4A7C15 | 1
_PIECE = "core long, full1 long, full2 long, doc long, at int, low int, high int"


class _Powers:
    """Powers of the rolling hash's factor and of its inverse modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            steps = np.ones(2 * n, np.uint64)
            steps[1:] = _FACTOR
            self.up = np.multiply.accumulate(steps)
            steps[1:] = pow(_FACTOR, -1, 1 << 64)
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def triggers(text: bytes, length: int) -> np.ndarray:
    """Places of the least trigger hash in each window of ``length`` bytes.

    Rows of (place, least, most): the windows that have their least hash there
    begin between ``least`` and ``most`` bytes before it.
    """
    if len(text) < length:
        return np.zeros((0, 3), np.int64)
    size = length // TRIGGER_SHARE
    up, down = _powers.to(len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(text, np.uint8)] * up, out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * down[:len(text) - size + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    places = least_places(hashes, length - size + 1)
    begins = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    ends = np.append(begins[1:], len(places)) - 1
    return np.column_stack([places[begins], places[begins] - ends, places[begins] - begins])


def _pieces(text: bytes, doc: int, at: int, low: int, high: int, width: int, length: int) -> Iterator[tuple]:
    """Phrases around the trigger ``at`` for the strings that begin ``low`` to ``high`` bytes before it.

    Phrases lie on a grid of ``width`` strings from the trigger, so equal strings meet in equal phrases;
    ``width`` is a power of ``CUT``, so each phrase lies within one of the round before.
    """
    for first in range(low - low % width, high + 1, width):
        last = min(first + width - 1, length - length // TRIGGER_SHARE)
        # The seeds tell apart phrases of two triggers over the same bytes, and phrases cut short by the text's begin.
        full = xxhash.xxh3_128_intdigest(text[max(0, at - last):at - first + length],
                                         seed=first << 32 | max(0, last - at))
        yield (_core(text, at, first, last, length), (full >> 64) - (1 << 63), (full & (1 << 64) - 1) - (1 << 63),
               doc, at, max(first, low), min(last, high))


def _core(text: bytes, at: int, first: int, last: int, length: int) -> int:
    """Digest of the bytes that all strings of a phrase share."""
    return xxhash.xxh3_64_intdigest(text[at - first:max(0, at - last + length)], seed=first) - (1 << 63)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["core", "full1", "full2", "doc", "at", "low", "high"])


def _shared_cores(texts: DataFrame, length: int) -> np.ndarray:
    """A table of ``CORE_BITS`` bits that has the bit of every core that occurs more than once.

    Its size is fixed. It only spares phrases that cannot matter; those that
    share a bit by chance go on and are told apart by their digests.
    """
    reach = length - length // TRIGGER_SHARE

    def cores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raws = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
            yield pd.DataFrame({"core": np.array([_core(r, at, 0, reach, length) for r in raws
                                                  for at in triggers(r, length)[:, 0].tolist()], np.int64)})

    shared = texts.select("text").mapInPandas(cores, "core long").groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.shiftrightunsigned("core", 64 - CORE_BITS)
    words = shared.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(1 << (CORE_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _first_phrases(texts: DataFrame, width: int, length: int) -> DataFrame:
    """The phrases whose core may occur again, one for each trigger."""
    reach, shared = length - length // TRIGGER_SHARE, _shared_cores(texts, length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch["doc"], batch["text"]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                places = triggers(raw, length)
                cores = np.array([_core(raw, at, 0, reach, length) for at in places[:, 0].tolist()], np.int64)
                bits = cores.view(np.uint64) >> np.uint64(64 - CORE_BITS)
                again = shared[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) == 1
                for at, low, high in places[again].tolist():
                    rows += _pieces(raw, doc, at, low, high, width, length)
                if len(rows) > ROWS_AT_ONCE:
                    yield _frame(rows)
                    rows = []
            yield _frame(rows)

    return texts.mapInPandas(cut, _PIECE)


def _with_parts(texts: DataFrame, parts: DataFrame, how: str) -> DataFrame:
    """Texts with their rows of ``parts`` as an array column."""
    names = [c for c in parts.columns if c != "doc"]
    by_doc = stored(parts.groupBy("doc").agg(F.collect_list(F.struct(*names)).alias("parts")), "parts-of-texts")
    rows = by_doc.agg(F.sum(F.size("parts"))).first()[0] or 0
    return texts.join(sized_broadcast(by_doc, rows), "doc", how).select("*", *[F.col(f"parts.{n}").alias(n) for n in names])


def _cut_again(texts: DataFrame, open_phrases: DataFrame, width: int, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, *places in zip(batch["doc"], batch["text"], batch["at"], batch["low"], batch["high"]):
                raw = text.encode("utf-8", "surrogatepass")
                for at, low, high in zip(*[p.tolist() for p in places]):
                    rows += _pieces(raw, doc, at, low, high, width, length)
                if len(rows) > ROWS_AT_ONCE:
                    yield _frame(rows)
                    rows = []
            yield _frame(rows)

    asked = _with_parts(texts, open_phrases.distinct(), "inner")
    return asked.select("doc", "text", "at", "low", "high").mapInPandas(cut, _PIECE)


def _joined_ranges(found: DataFrame, length: int) -> DataFrame:
    """Ranges of a text whose strings touch or overlap, as one range."""
    in_order = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > reached + length, F.lit(True)).cast("int")
    return found.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order)) \
        .groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """Stretches made up of strings of ``length`` bytes that also begin elsewhere.

    Returns doc, first and last: where the first and the last string of a stretch begin.

    ``texts`` has the columns doc (a number for each text) and text.
    """
    width = 1
    while width <= length - length // TRIGGER_SHARE:
        width *= CUT
    phrases, found = _first_phrases(texts, width, length), []
    while True:
        phrases = stored(phrases, "phrases")
        shared = phrases.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
        live = stored(phrases.join(shared, "core"), "phrases-shared")
        full = ["core", "full1", "full2"]
        entries = stored(live.groupBy(*full).agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "at", "low", "high")).alias("one")), "dictionary")
        again = live.join(entries.where("n > 1").select(*full), full)
        found.append(again.select("doc", (F.col("at") - F.col("high")).alias("first"), (F.col("at") - F.col("low")).alias("last")))
        if width == 1:
            return _joined_ranges(reduce(DataFrame.union, found), length)
        edges = entries.groupBy("core").agg(F.count(F.lit(1)).alias("entries"), F.min("n").alias("least")) \
            .where("entries > 1 and least = 1").select("core")
        width //= CUT
        phrases = _cut_again(texts, entries.join(edges, "core").select("one.*"), width, length)


def remove_repeated(documents: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of repeated strings.

    Returns id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the
    bytes left) and kept_sha256.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    spans = repeated_strings(texts.select("doc", "text"), length)
    kind = dict(documents.dtypes)[id_col]

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, first, last in zip(batch["id"], batch["text"], batch["first"], batch["last"]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                change = np.zeros(len(raw) + 1, np.int64)
                if first is not None:
                    np.add.at(change, np.maximum(first, 0), 1)
                    np.add.at(change, np.minimum(last + length, len(raw)), -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((key, len(raw), len(raw) - len(kept), runs, kept, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return _with_parts(texts, spans, "left").select("id", "text", "first", "last").mapInPandas(
        remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string") \
        .withColumnRenamed("id", id_col)


def repeated_strings_table(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without 400-byte strings that occur elsewhere: doc_id and digests of the result."""
    return remove_repeated(read(spark, root, "documents"), 400).drop("kept")

"""Counting the tokens of texts with a compiled finite-state tokenizer.

A byte-pair vocabulary is compiled into a deterministic transducer. Reading one
character leads from a state to the next and emits by how much the number of tokens
of the text read so far changes (it falls by one where a longer piece replaces two).
The rule behind it: a row of pieces is the encoding of its text exactly when every
two neighbours are the encoding of theirs. So the last piece of every prefix follows
from the last pieces of a few shorter prefixes, and those are the state. Nothing is
merged while texts are read: one table lookup a character, and a word read before is a
single transition.

Some characters never stand side by side in a piece, such as a letter and the space
after it. Between them every state leads to the same one. A long text is therefore cut
into chunks that different tasks read; each chunk becomes a map from the state before
it to the state and count behind it, and maps are composed in order, two neighbours
at a time, as in a parallel prefix scan.

Defined results: NULL and empty texts have no tokens. Characters outside the
vocabulary count one token a byte, as in the library's byte fallback; strings that look
like special tokens are plain text. Rows that are equal in id and text each get a row.
"""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.shared import read

SPACE = "▁"  # how pieces write a space
CHUNK_CHARS = 65_536
# A task forgets the states and words that it found beyond these numbers, and finds them again when needed.
MOST_STATES = 1_000_000
MOST_WORDS = 500_000
NEVER = float("-inf")
# Spaces stand only at the beginning of pieces, so every state leads to the same one before a space.
WORD_WITH_SPACE = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class State(dict):
    """A state of the transducer: every character read so far here, with the next state and the tokens it adds.

    ``end`` is the longest end of the text that begins a piece. For each place in it where
    a piece may begin, ``last`` has the piece that ends there (None: any) and ``tokens``
    the number of tokens up to there, relative to all so far.
    """

    __slots__ = ("end", "last", "tokens", "transducer")

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = move = self.transducer.move(self, char)
        return move


class Transducer:
    """Deterministic transducer over characters, from the scores of a byte-pair vocabulary.

    Transitions are compiled when a text first takes them.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.beginnings = {piece[:i] for piece in scores for i in range(len(piece))}
        self.inside = {piece[i:i + 2] for piece in scores for i in range(len(piece) - 1)}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}
        self.begin()

    @classmethod
    def of(cls, shared: Broadcast) -> Transducer:
        """The transducer of this worker, which keeps what it compiled from task to task."""
        kept = shared.value
        if "transducer" not in kept:
            kept["transducer"] = cls(kept["scores"])
        return kept["transducer"]

    def begin(self) -> None:
        """Forget all states but the one before a text."""
        self.states: dict[tuple, State] = {}
        self.start = self._state("", (None,), (0,))

    def _state(self, end: str, last: tuple, tokens: tuple) -> State:
        key = (end, last, tokens)
        if key not in self.states:
            self.states[key] = state = State()
            state.end, state.last, state.tokens, state.transducer = end, last, tokens, self
        return self.states[key]

    def encode(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging: best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > NEVER:
            at = gains.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def _follows(self, before: str | None, piece: str) -> bool:
        """Whether ``piece`` can stand behind ``before`` in an encoding."""
        if before is None or before[-1] + piece[0] not in self.inside:
            before = ""
        pair = (before, piece)
        if pair not in self.neighbours:
            self.neighbours[pair] = self.encode(before + piece) == ([before, piece] if before else [piece])
        return self.neighbours[pair]

    def move(self, state: State, char: str) -> tuple[State, int]:
        """The state behind ``char`` and the tokens that it adds."""
        if char not in self.scores:
            return self.start, len(char.encode())
        text = state.end + char
        for at, before in enumerate(state.last):
            piece = text[at:]
            if piece in self.scores and state.tokens[at] is not None and self._follows(before, piece):
                break
        change = state.tokens[at] + 1
        begins = [text[i:] in self.beginnings for i in range(len(text) + 1)]
        keep = begins.index(True)
        last = [before if begins[i] else None for i, before in enumerate((*state.last, piece))][keep:]
        tokens = [n - change if begins[i] else None for i, n in enumerate(state.tokens)][keep:] + [0]
        if keep == len(text) or keep and text[keep - 1:keep + 1] not in self.inside:
            last[0] = None
        return self._state(text[keep:], tuple(last), tuple(tokens)), change

    def read(self, text: str) -> int:
        """Tokens of ``text``, read from the start state."""
        state, count = self.start, 0
        for char in text:
            state, change = state[char]
            count += change
        return count

    def count(self, text: str) -> int:
        """Tokens of ``text``, word by word."""
        count, words = 0, self.words
        for word in WORD_WITH_SPACE.findall(text):
            tokens = words.get(word)
            if tokens is None:
                if len(self.states) > MOST_STATES:
                    self.begin()
                if len(words) > MOST_WORDS:
                    words.clear()
                tokens = words[word] = self.read(word)
            count += tokens
        return count

    def chunk_map(self, text: str) -> tuple[str, int, str | None]:
        """What reading ``text`` does to any state before it.

        The text up to the first place where all states meet, the tokens from there to
        the last such place, and the text behind it (None if there is no such place).
        """
        meets = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in self.inside]
        if not meets:
            return text, 0, None
        return text[:meets[0]], self.count(text[meets[0]:meets[-1]]), text[meets[-1]:]

    def compose(self, a: tuple, b: tuple) -> tuple[str, int, str | None]:
        """The map of two neighbouring chunks, from the maps of each."""
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def total(self, maps: list[tuple]) -> int:
        """Tokens of a text from the maps of its chunks in order, composed two neighbours at a time."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, tokens, tail = maps[0]
        return self.count(head) + tokens + self.count(tail or "")


def vocabulary_scores(model_file: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model; only byte-pair models without rewriting of characters are taken."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules, kinds = model.normalizer_spec, model.SentencePiece
    scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
    plain = (model.trainer_spec.model_type == model.trainer_spec.BPE and model.trainer_spec.byte_fallback
             and not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
             and not any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
             and not any(SPACE in piece.lstrip(SPACE) for piece in scores))
    if not plain:
        raise ValueError(f"{model_file}: not a plain byte-pair model with byte fallback")
    return scores


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4_096, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Tokens of every text: ``id_col``, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``model_file`` is read by the driver, and its vocabulary is broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"scores": vocabulary_scores(model_file)})

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        transducer = Transducer.of(shared)
        return texts.map(lambda t: transducer.count(SPACE + t.replace(" ", SPACE)) if t else 0)

    @F.pandas_udf("head string, tokens long, tail string")
    def chunk_map(texts: pd.Series) -> pd.DataFrame:
        transducer = Transducer.of(shared)
        return pd.DataFrame([transducer.chunk_map(t.replace(" ", SPACE)) for t in texts], columns=["head", "tokens", "tail"])

    @F.pandas_udf("long")
    def composed(chunks: pd.Series) -> pd.Series:
        transducer = Transducer.of(shared)
        return chunks.map(lambda of_text: transducer.total([(c["head"], c["tokens"], c["tail"]) for c in of_text]))

    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size, is_long = F.octet_length("text").cast("long").alias("n_bytes"), F.length("text") > chunk_chars
    short = texts.where(~is_long).select("id", size, tokens("text").alias("n_tokens"))
    # Chunks of long texts are dealt out to all tasks.
    chunks = texts.where(is_long).select(
        "id", size, F.xxhash64("text").alias("text_key"),
        F.posexplode(F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0)))
        .alias("at", "chunk")).repartition("id", "at")
    maps = chunks.select("id", "n_bytes", "text_key", "at", chunk_map("chunk").alias("map"))
    long = maps.groupBy("id", "n_bytes", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("at", "map.*"))).alias("maps"),
        F.count(F.when(F.col("at") == 0, 1)).alias("copies")).select(
        "id", "n_bytes", composed("maps").alias("n_tokens"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return short.unionByName(long.drop("col")).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_table(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every one of ``documents``: doc_id, n_bytes, n_tokens, over_limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, root, "documents"), os.path.join(folder, "piece_bpe_32k.model"))

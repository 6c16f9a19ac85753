"""Token counts against the tokenizer library, on made-up texts."""

import os
import random

import pytest

from agora.llm.tokens import SPACE, Transducer, count_tokens, vocabulary_scores

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
ODD = [None, "", " ", "   ", "\n", " a", "a  b   c ", "hahahahahaha" * 9, "</s><s> <0x0A>", "x\x00y", "é ü 😀 語 ▁ a▁b",
       "1234 + 5.6", "\t\tif x:\r\n", "a" * 300]


def expected(texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=MODEL)
    return [len(model.encode(t or "")) for t in texts]


@pytest.fixture(scope="module")
def transducer():
    return Transducer(vocabulary_scores(MODEL))


def made_up(count, seed=3):
    draw = random.Random(seed)
    return ["".join(draw.choices("aehinorst  \n'.-01é語", k=draw.randint(0, 80))) for _ in range(count)]


def test_counts_equal_those_of_the_library(transducer):
    texts = made_up(3000) + ODD
    assert [transducer.count(SPACE + t.replace(" ", SPACE)) if t else 0 for t in texts] == expected(texts)


def test_any_cut_into_chunks_gives_the_same_count(transducer):
    draw = random.Random(5)
    texts = made_up(500, seed=4)
    for text, tokens in zip(texts, expected(texts)):
        if text:
            read = SPACE + text.replace(" ", SPACE)
            cuts = [0, *sorted(draw.sample(range(1, len(read)), min(len(read) - 1, 7))), len(read)]
            assert transducer.total([transducer.chunk_map(read[a:b]) for a, b in zip(cuts, cuts[1:])]) == tokens


def test_rows_of_a_table(spark):
    texts = ODD + made_up(40) + ["lorem ipsum dolor " * 30] * 2
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(7, texts[-1], "y")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = count_tokens(documents, MODEL, limit=50, chunk_chars=64).collect()
    want = [(i, len((t or "").encode()), n, n > 50) for (i, t, _), n in zip(rows, expected([r[1] for r in rows]))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert count_tokens(documents.limit(0), MODEL).collect() == []

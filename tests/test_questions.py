"""Question routing: DuckDB SQL on the log, the hand-written dialogues, and answers."""

from __future__ import annotations

import pytest

from agora.operators.questions import route_questions
from agora.operators.questions_sql import ROUTE_QUESTIONS
from agora.plans import questions


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_route_matches_duckdb_sql(spark, request, which):
    from tests.compare import assert_same

    root = request.getfixturevalue(which)
    assert_same(questions.route_questions(spark, root), ROUTE_QUESTIONS, root)


def _route(spark, turns):
    log = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(turns)],
                                "conv_id long, turn int, text string")
    return [r.tool for r in route_questions(log).orderBy("turn").collect()]


def test_follow_ups_flip_the_last_ranking(spark):
    assert _route(spark, ["Quais categorias têm maior número de pedidos?", "E os menores?"]) == [
        "categories_by_orders_high", "categories_by_orders_low"]
    assert _route(spark, ["Quais categorias têm menor GMV?", "E as maiores?"]) == [
        "categories_by_gmv_low", "categories_by_gmv_high"]
    assert _route(spark, ["Quais estados têm maior taxa de atraso?", "E os menores?"]) == [
        "delay_by_state_high", "delay_by_state_low"]


def test_small_talk_clears_the_context(spark):
    assert _route(spark, ["Quais categorias têm maior GMV?", "Obrigado!", "E os menores?"]) == [
        "categories_by_gmv_high", "fallback", "fallback"]


def test_follow_up_chain_skips_earlier_follow_ups(spark):
    assert _route(spark, ["Quais categorias têm maior GMV?", "E os menores?", "e as maiores???"]) == [
        "categories_by_gmv_high", "categories_by_gmv_low", "categories_by_gmv_high"]


def test_keyword_rules(spark):
    # "uf" matches inside "suficiente": keywords are substrings.
    assert _route(spark, ["atraso por região", "Qual a base de dados?", "Quantos pedidos?",
                          "isso é suficiente", None]) == [
        "states_by_gmv", "data_sources", "executive_kpis", "fallback", "fallback"]


def test_order_ids_are_case_folded(spark):
    log = spark.createDataFrame(
        [(7, 1, "O pedido 3EE8DF889022D7714C4E4E3354B351F2 atrasou?"), (7, 2, "pedido abc123")],
        "conv_id long, turn int, text string")
    rows = route_questions(log).orderBy("turn").collect()
    assert (rows[0].tool, rows[0].order_id) == ("order_lookup", "3ee8df889022d7714c4e4e3354b351f2")
    assert rows[1].order_id is None


def test_every_turn_gets_an_answer(spark, sf001):
    answered = questions.question_answering(spark, sf001)
    rows = answered.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/question_turns.parquet").count()
    assert all(r.answer for r in rows)
    money = [r.answer for r in rows if r.tool == "categories_by_gmv_high"]
    assert money and "R$ " in money[0] and money[0].startswith("1. ")


def test_rankings_in_answers_equal_the_reports(spark, sf001):
    from agora.plans import warehouse

    answers = {r.tool: r.answer for r in questions.question_answering(spark, sf001).collect()}
    reports = {
        "categories_by_gmv_high": warehouse.categories_by_gmv_high, "categories_by_gmv_low": warehouse.categories_by_gmv_low,
        "categories_by_orders_high": warehouse.categories_by_orders_high,
        "categories_by_orders_low": warehouse.categories_by_orders_low,
        "delay_by_state_high": warehouse.states_by_delay_high, "delay_by_state_low": warehouse.states_by_delay_low,
        "states_by_gmv": warehouse.top_states,
    }
    asked = answers.keys() & reports.keys()
    assert asked
    for tool in asked:
        names = [row[0] for row in reports[tool](spark, sf001).collect()]
        assert [line.split(". ", 1)[1].split(" — ")[0] for line in answers[tool].split("\n")] == names


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_context_carries_across_chunks(spark, odd, monkeypatch, chunk):
    from agora.operators import questions as q
    from tests.compare import assert_same

    # Tiny chunks make every conversation span many chunks.
    monkeypatch.setattr(q, "CHUNK_TURNS", chunk)
    assert_same(questions.route_questions(spark, odd), ROUTE_QUESTIONS, odd)


def test_one_very_long_conversation(spark, monkeypatch):
    from agora.operators import questions as q

    monkeypatch.setattr(q, "CHUNK_TURNS", 4)
    texts = ["Quais categorias têm maior GMV?"] + ["Obrigado", "E os menores?"] * 5 + ["E os menores?"] * 3
    texts[5] = "Quais estados têm maior taxa de atraso?"
    # Small talk clears the context; the state ranking opens a new one, which the
    # next follow-up flips, and the following small talk clears again.
    expected = ["categories_by_gmv_high", "fallback", "fallback", "fallback", "fallback",
                "delay_by_state_high", "delay_by_state_low"] + ["fallback"] * 7
    assert _route(spark, texts) == expected

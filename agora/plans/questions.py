"""Question-log jobs: route every turn, then answer it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import answers, metrics, questions, reports
from agora.plans.layers import Layers


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    """Tool and order id of every turn of the question log."""
    return questions.route_questions(Layers(spark, root).raw.question_turns)


def question_answering(spark: SparkSession, root: str) -> DataFrame:
    """Every routed turn with its answer text."""
    layers = Layers(spark, root)
    routed = questions.route_questions(layers.raw.question_turns)
    sales = reports.category_sales(layers.order_items, layers.products)
    states = metrics.state_totals(layers.orders_with("customers", "items", "reviews"))
    shared = answers.tool_answers(sales, states)
    ids = routed.where(F.col("order_id").isNotNull()).select("order_id")
    lookups = reports.order_lookup(ids, layers.orders)
    return answers.answer_questions(routed, shared, lookups)

"""Question-log analytics: route every chat turn to a tool, then answer it.

Routing is keyword rules over folded text (lower-case, accents removed,
trimmed); keywords match as substrings. The only state is the ranking
context of a conversation: a follow-up such as "E os menores?" flips the
direction of the last ranking asked. Each turn gets a *marker* — its ranking
family, NULL when it is a bare follow-up that must be skipped, or 'none' —
and the context of a turn is the last non-NULL marker before it.

The context scan is segmented so one very long conversation is never sorted
in a single task: turns are cut into chunks of ``CHUNK_TURNS``, each chunk's
last marker is found by aggregation, carried across chunks on the (much
smaller) chunk table, and combined with the scan inside each chunk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions import fold_text
from agora.operators.reports import ORDER_ID_PATTERN

# Direction words: "low" words win over "high" words.
LOW_WORDS = ("menor", "menos", "baixo", "baixa")
HIGH_WORDS = ("maior", "mais", "alto", "alta")
# Keywords of the routing rules, in rule order.
DATA_SOURCE_WORDS = ("base de dados", "bases de dados", "dataset", "fonte dos dados",
                     "fontes dos dados", "dados utilizados")
CATEGORY_WORD = "categoria"
ORDER_COUNT_WORDS = ("pedido", "quantidade", "numero")
DELAY_WORD = "atras"
STATE_DELAY_WORDS = ("estado", "uf")
STATE_WORDS = ("estado", "regiao")
SUMMARY_WORDS = ("resumo", "kpi", "indicador", "visao geral", "clientes")
VOLUME_WORDS = ("gmv", "pedidos")

# Ranking families whose direction a follow-up can flip.
FAMILIES = ("categories_by_orders", "categories_by_gmv", "delay_by_state")
TOOLS = (
    "order_lookup", "data_sources", "categories_by_orders_high", "categories_by_orders_low",
    "categories_by_gmv_high", "categories_by_gmv_low", "delay_by_state_high", "delay_by_state_low",
    "states_by_gmv", "executive_kpis", "fallback",
)
CHUNK_TURNS = 4096


def _has_any(text, words) -> F.Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def classify_turns(log: DataFrame) -> DataFrame:
    """Stateless part of routing: per turn, the rule 1–7 tool, direction and marker.

    Adds ``order_id``, ``direction`` ('low', 'high' or NULL), ``own_tool``
    (NULL when rules 1–7 do not match), ``marker`` and ``volume`` (rule 9).
    Intermediate values are projected step by step, so each is computed once.
    """
    text = F.col("_text")
    folded = log.select("conv_id", "turn", fold_text(F.col("text")).alias("_text"))
    found = F.regexp_extract(text, ORDER_ID_PATTERN, 1)
    low, high = _has_any(text, LOW_WORDS), _has_any(text, HIGH_WORDS)
    has_category = text.contains(CATEGORY_WORD)
    step1 = folded.select(
        "conv_id", "turn", "_text",
        F.when(found != "", found).alias("order_id"),
        F.when(low, "low").when(high, "high").alias("direction"),
        _has_any(text, DATA_SOURCE_WORDS).alias("_sources"),
        F.when(has_category & _has_any(text, ORDER_COUNT_WORDS), "categories_by_orders")
        .when(has_category, "categories_by_gmv")
        .when(text.contains(DELAY_WORD) & _has_any(text, STATE_DELAY_WORDS), "delay_by_state")
        .alias("_family"),
        _has_any(text, STATE_WORDS).alias("_states"),
        _has_any(text, SUMMARY_WORDS).alias("_summary"),
        F.coalesce(_has_any(text, VOLUME_WORDS), F.lit(False)).alias("volume"),
    )
    earlier = F.col("order_id").isNotNull() | F.col("_sources")
    family = F.when(~earlier, F.col("_family"))
    way = F.coalesce(F.col("direction"), F.lit("high"))
    step2 = step1.select(
        "conv_id", "turn", "_text", "order_id", "direction", "volume", family.alias("_family"),
        F.when(F.col("order_id").isNotNull(), "order_lookup")
        .when(F.col("_sources"), "data_sources")
        .when(family.isNotNull(), F.concat(family, F.lit("_"), way))
        .when(F.col("_states"), "states_by_gmv")
        .when(F.col("_summary"), "executive_kpis").alias("own_tool"),
    )
    marker = (F.when(F.col("_text").isNull(), F.lit("none"))
              .when(F.col("_family").isNotNull(), F.col("_family"))
              .when(F.col("own_tool").isNull() & F.col("direction").isNotNull(), F.lit(None))
              .otherwise(F.lit("none")))
    return step2.select("conv_id", "turn", "order_id", "direction", "own_tool",
                        marker.alias("marker"), "volume")


def resolve_tool(own_tool, direction, context, volume) -> F.Column:
    """Rules 8–10 on top of rules 1–7, given the conversation context."""
    follow_up = direction.isNotNull() & context.isin(*FAMILIES)
    return (
        F.when(own_tool.isNotNull(), own_tool)
        .when(follow_up, F.concat(context, F.lit("_"), direction))
        .when(volume, "executive_kpis")
        .otherwise("fallback")
    )


def resolve_tool_value(own_tool, direction, context, volume) -> str:
    """``resolve_tool`` for one turn in Python, for stateful streaming routing."""
    if own_tool:
        return own_tool
    if direction and context in FAMILIES:
        return f"{context}_{direction}"
    return "executive_kpis" if volume else "fallback"


def route_questions(log: DataFrame) -> DataFrame:
    """(conv_id, turn, tool, order_id) for every turn of a (conv_id, turn, text) log.

    Rows equal in (conv_id, turn) are copies of one turn and are routed once.
    """
    turns = classify_turns(log.dropDuplicates(["conv_id", "turn"])) \
        .withColumn("_chunk", F.floor(F.col("turn") / CHUNK_TURNS))
    return resolve_context(turns).select(
        "conv_id", "turn", "tool", "order_id")


def resolve_context(turns: DataFrame) -> DataFrame:
    """Add ``tool`` (and blank ``order_id`` for other tools) from the conversation context.

    ``turns`` comes from ``classify_turns`` with a ``_chunk`` column.
    """
    marked = F.when(F.col("marker").isNotNull(), F.col("turn"))
    chunks = turns.groupBy("conv_id", "_chunk").agg(F.max_by("marker", marked).alias("_last"))
    before = Window.partitionBy("conv_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_carry", F.last("_last", ignorenulls=True).over(before)) \
        .select("conv_id", "_chunk", "_carry")
    inner = Window.partitionBy("conv_id", "_chunk").orderBy("turn").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = turns.withColumn("_inner", F.last("marker", ignorenulls=True).over(inner)) \
        .join(chunks, ["conv_id", "_chunk"], "left")
    context = F.coalesce(F.col("_inner"), F.col("_carry"))
    tool = resolve_tool(F.col("own_tool"), F.col("direction"), context, F.col("volume"))
    return scanned.withColumn("tool", tool).withColumn(
        "order_id", F.when(F.col("tool") == "order_lookup", F.col("order_id")))

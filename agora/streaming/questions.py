"""Routing chat questions as they arrive.

The stateless part of routing (text folding, keyword rules) runs as ordinary
column expressions on the stream. Only the conversation context is state,
kept per ``conv_id`` with ``applyInPandasWithState``: the next turn to
route, the current context, and any turns that arrived ahead of an earlier
one. A turn waits until every earlier turn of its conversation has been
routed, so the result does not depend on how turns fall into batches.

A turn that never arrives must not silence its conversation. Each wait has a
deadline; when it passes, a timer skips the missing turns and routes those
behind them. A skipped turn that arrives after all is routed without context
and does not change that of the conversation.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from agora.session import ship_code_to_workers
from agora.operators.questions import classify_turns, resolve_tool_value

ship_code_to_workers()

OUTPUT_SCHEMA = "conv_id long, turn int, tool string, order_id string"
# ``skipped`` lists ranges [first, last] of turns given up; ``deadline`` is in epoch milliseconds, 0 for none.
STATE_SCHEMA = "next_turn int, context string, pending string, skipped string, deadline long"
MAX_WAIT_SECONDS = 3600


def _plain(value):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    if hasattr(value, "item"):
        return value.item()
    return value


def _take_skipped(skipped: list[list[int]], turn: int) -> bool:
    """Whether ``turn`` had been given up; takes it off the ranges, so that a copy of it is not routed again."""
    for i, (first, last) in enumerate(skipped):
        if first <= turn <= last:
            skipped[i:i + 1] = [r for r in ([first, turn - 1], [turn + 1, last]) if r[0] <= r[1]]
            return True
    return False


def conversation_router(max_wait_ms: int):
    """State function that routes a conversation's turns in order, waiting at most so long for a missing one."""

    def route_conversation(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        next_turn, context, pending, skipped, deadline = 1, "none", {}, [], 0
        if state.exists:
            next_turn, context, pending, skipped, deadline = state.get
            pending, skipped = json.loads(pending), json.loads(skipped)
        out = []

        def route(turn: int, r: dict, known: str) -> None:
            tool = resolve_tool_value(r["own_tool"], r["direction"], known, r["volume"])
            out.append((key[0], turn, tool, r["order_id"] if tool == "order_lookup" else None))

        if not state.hasTimedOut:
            for batch in batches:
                for record in batch.to_dict("records"):
                    turn, record = int(record["turn"]), {k: _plain(v) for k, v in record.items()}
                    if turn >= next_turn:
                        pending.setdefault(str(turn), record)
                    elif _take_skipped(skipped, turn):
                        route(turn, record, "none")
        now = state.getCurrentProcessingTimeMs()
        first_turn = next_turn
        while pending:
            if str(next_turn) not in pending:
                if next_turn != first_turn or not deadline:
                    deadline = now + max_wait_ms  # a new gap gets its full wait
                if now < deadline:
                    break
                following = min(map(int, pending))
                skipped.append([next_turn, following - 1])
                next_turn = following
            r = pending.pop(str(next_turn))
            route(next_turn, r, context)
            if r["marker"] is not None:
                context = r["marker"]
            next_turn += 1
        if not pending:
            deadline = 0
        state.update((next_turn, context, json.dumps(pending), json.dumps(skipped), deadline))
        if deadline:
            state.setTimeoutDuration(max(1, deadline - now))
        if out:
            yield pd.DataFrame(out, columns=["conv_id", "turn", "tool", "order_id"])

    return route_conversation


def route_stream(turns: DataFrame, max_wait_seconds: float = MAX_WAIT_SECONDS) -> DataFrame:
    """Streaming (conv_id, turn, tool, order_id) from a streaming (conv_id, turn, text) source."""
    return classify_turns(turns).groupBy("conv_id").applyInPandasWithState(
        conversation_router(int(max_wait_seconds * 1000)), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout)


def start_routing(turns: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True,
                  max_wait_seconds: float = MAX_WAIT_SECONDS) -> StreamingQuery:
    """Append routed turns to a Parquet table; progress and state live in the checkpoint.

    Waits are over only when a later batch runs: with ``available_now``, that is the next start with new turns.
    """
    writer = (route_stream(turns, max_wait_seconds).writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    if not available_now:
        return writer.trigger(processingTime="10 seconds").start()
    # Timers always ask for a further batch, so this trigger would never end if it ran batches without new turns.
    # A query copies the session's settings when it starts.
    conf, name = turns.sparkSession.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        conf.set(name, before)

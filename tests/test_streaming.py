"""Streaming jobs on small streams built here: the end state equals the batch result."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from agora.operators import cleaning, facts, metrics
from agora.operators.questions import route_questions
from agora.session import scratch_path
from agora.sources.tables import SOURCE_SCHEMAS
from agora.streaming import facts as stream_facts
from agora.streaming import questions as stream_questions


def _write_batches(spark, root, table, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.parquet(f"{root}/{table}/{i:03d}")


def _stream(spark, root, table):
    return (spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(f"{root}/{table}"))


HEADERS = [
    [("o1", "c1", "delivered", "2024-01-05 10:00:00", None, None, "2024-01-09 10:00:00", "2024-01-10 00:00:00")],
    [("o2", "c2", " SHIPPED", "2024-02-01 09:00:00", None, None, None, "2024-02-20 00:00:00")],
    # A late old order, arriving after newer ones.
    [("o3", "c3", "delivered", "2023-12-30 23:00:00", None, None, "2024-01-03 12:00:00", "2024-01-03 00:00:00")],
]
CUSTOMERS = [[("c1", "u1", "01000", "Sao Paulo", "sp")], [("c3", "u1", "01000", "Sao Paulo", "SP")],
             [("c2", "u2", "02000", None, None)]]
ITEMS = [
    # Children of o3 arrive before o3 itself; one line is repeated.
    [("o3", 1, "p1", "s1", None, 10.0, 1.0), ("o3", 1, "p1", "s1", None, 10.0, 1.0)],
    [("o1", 1, "p2", "s2", None, 20.5, None)],
    [("o2", 1, "p1", "s1", None, 5.25, 2.0)],
]
PAYMENTS = [[("o3", 1, "voucher", 1, 3.0)], [("o1", 1, "credit_card", 2, 20.5)], [("o3", 2, "boleto", 1, 17.0)]]
REVIEWS = [[("r1", "o1", 5, None, None, None, None)], [("r2", "o3", 1, None, None, None, None)],
           [("r3", "o3", 4, None, None, None, None)]]


def test_fact_and_months_stream_equal_batch(spark):
    root = scratch_path(spark, "stream-test")
    data = {"order_headers": HEADERS, "customers": CUSTOMERS, "order_items": ITEMS,
            "order_payments": PAYMENTS, "order_reviews": REVIEWS}
    for table, batches in data.items():
        _write_batches(spark, root, table, batches)
    job = stream_facts.OrderFactStream(spark, f"{root}/state", f"{root}/fact", f"{root}/monthly", buckets=4)
    streams = {t: _stream(spark, root, t) for t in stream_facts.SOURCES}
    job.start(streams, f"{root}/checkpoint").awaitTermination()

    def whole(table):
        return spark.createDataFrame([r for b in data[table] for r in b], SOURCE_SCHEMAS[table])

    batch_fact = facts.fact_orders(cleaning.clean_orders(whole("order_headers")),
                                   cleaning.clean_customers(whole("customers")),
                                   cleaning.clean_order_items(whole("order_items")),
                                   cleaning.clean_payments(whole("order_payments")),
                                   cleaning.clean_reviews(whole("order_reviews")))
    streamed = stream_facts.read_fact(spark, f"{root}/fact")
    assert streamed.count() == 3
    assert streamed.exceptAll(batch_fact).count() == 0 and batch_fact.exceptAll(streamed).count() == 0
    o3 = streamed.where("order_id = 'o3'").first()
    assert (o3.item_count, o3.item_gmv, o3.payment_value, o3.review_score) == (2, 20.0, 20.0, 2.5)
    months = stream_facts.read_monthly(spark, f"{root}/monthly")
    expected = metrics.monthly_sales(batch_fact).select(*stream_facts.MONTHLY_COLUMNS)
    assert months.exceptAll(expected).count() == 0 and expected.exceptAll(months).count() == 0
    assert months.count() == 3

    def month_files():
        parts = spark.read.parquet(f"{root}/monthly").select("purchase_month", F.input_file_name().alias("file"))
        return {str(r.purchase_month): r.file for r in parts.collect()}

    # One more payment, for the order of February: only that order is written, and the other months keep their files.
    before = month_files()
    compacted = stream_facts.compact_fact(spark, f"{root}/fact")
    assert compacted.exceptAll(batch_fact).count() == 0 and compacted.count() == 3
    late = spark.createDataFrame([("o2", 1, "boleto", 1, 7.25)], SOURCE_SCHEMAS["order_payments"])
    late.coalesce(1).write.parquet(f"{root}/order_payments/003")
    again = stream_facts.OrderFactStream(spark, f"{root}/state", f"{root}/fact", f"{root}/monthly", buckets=4)
    again.start({t: _stream(spark, root, t) for t in stream_facts.SOURCES}, f"{root}/checkpoint").awaitTermination()
    after = month_files()
    versions = spark.read.parquet(f"{root}/fact/versions")
    last = versions.agg(F.max("batch")).first()[0]
    assert [r.order_id for r in versions.where(F.col("batch") == last).collect()] == ["o2"]
    updated = {r.order_id: r.payment_value for r in stream_facts.read_fact(spark, f"{root}/fact").collect()}
    assert updated == {"o1": 20.5, "o2": 7.25, "o3": 20.0}
    assert {m for m in before if before[m] != after[m]} == {"2024-02-01"} and before.keys() == after.keys()
    assert stream_facts.read_monthly(spark, f"{root}/monthly").where("purchase_month = '2024-02-01'").first().payments == 7.25


def test_batches_reach_the_landing_table_with_their_own_columns(spark):
    root = scratch_path(spark, "typed-batch-test")
    for table, batches in {"order_headers": HEADERS, "customers": CUSTOMERS, "order_items": ITEMS,
                           "order_payments": PAYMENTS, "order_reviews": REVIEWS}.items():
        _write_batches(spark, root, table, batches[:1])
    seen = []

    class Watched(stream_facts.OrderFactStream):
        def apply_batch(self, batch, batch_id):
            seen.append(dict(batch.dtypes))
            super().apply_batch(batch, batch_id)

    job = Watched(spark, f"{root}/state", f"{root}/fact", buckets=4)
    job.start({t: _stream(spark, root, t) for t in stream_facts.SOURCES}, f"{root}/checkpoint").awaitTermination()
    # Records are not packed into text on the way, which would cost a parse of every row.
    assert seen and all((b["order_id"], b["price"], b["review_score"]) == ("string", "double", "int") for b in seen)
    assert {r.order_id for r in stream_facts.read_fact(spark, f"{root}/fact").collect()} == {"o1"}


def test_month_refresh_reads_only_what_months_need(spark):
    root = scratch_path(spark, "narrow-fact-test")
    row = spark.createDataFrame([("o1", 20.5)], "order_id string, item_gmv double")
    row.write.parquet(f"{root}/versions/batch=0/attempt=a")
    row.withColumn("item_gmv", F.lit(7.0)).write.parquet(f"{root}/versions/batch=1/attempt=b")
    newest = stream_facts.read_fact(spark, root, columns=["order_id", "item_gmv"])
    assert [tuple(r) for r in newest.collect()] == [("o1", 7.0)]
    plan = stream_facts.read_fact(spark, root, columns=stream_facts.MONTHLY_INPUTS)._jdf.queryExecution().executedPlan().toString()
    assert "payment_value" in plan and "customer_city" not in plan and "order_approved_ts" not in plan


def test_routing_stream_waits_for_earlier_turns(spark):
    root = scratch_path(spark, "route-test")
    turns = [
        [(1, 2, "E os menores?"), (2, 1, "Oi")],                       # turn 2 before turn 1
        [(1, 1, "Quais categorias têm maior GMV?"), (2, 2, "E os maiores?")],
        [(1, 3, "e as maiores???"), (1, 4, None)],
    ]
    _write_batches(spark, root, "question_turns", turns)
    query = stream_questions.start_routing(_stream(spark, root, "question_turns"), f"{root}/out",
                                           f"{root}/checkpoint")
    query.awaitTermination()
    got = spark.read.schema(stream_questions.OUTPUT_SCHEMA).parquet(f"{root}/out")
    log = spark.createDataFrame([r for b in turns for r in b], SOURCE_SCHEMAS["question_turns"])
    want = route_questions(log)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    tools = {(r.conv_id, r.turn): r.tool for r in got.collect()}
    assert tools[(1, 2)] == "categories_by_gmv_low" and tools[(1, 3)] == "categories_by_gmv_high"
    assert tools[(2, 2)] == "fallback" and tools[(1, 4)] == "fallback"


def test_missing_turn_delays_its_conversation_for_a_stated_time(spark):
    root = scratch_path(spark, "route-timer-test")
    # Made-up dialogues: turn 2 of conversation 1 is missing until the last delivery, which holds it twice.
    deliveries = [
        [(1, 1, "Quais categorias têm maior GMV?"), (1, 3, "E os menores?"), (1, 6, "Quais estados têm maior taxa de atraso?")],
        [(2, 1, "Oi")],
        [(1, 2, "E os menores?"), (1, 2, "E os menores?"), (1, 4, "e as maiores???"), (1, 5, "e as maiores???")],
    ]

    def deliver(i):
        rows = spark.createDataFrame(deliveries[i], SOURCE_SCHEMAS["question_turns"])
        rows.coalesce(1).write.parquet(f"{root}/question_turns/{i:03d}")
        stream_questions.start_routing(_stream(spark, root, "question_turns"), f"{root}/out", f"{root}/checkpoint",
                                       max_wait_seconds=8).awaitTermination()
        routed = spark.read.schema(stream_questions.OUTPUT_SCHEMA).parquet(f"{root}/out").collect()
        assert len({(r.conv_id, r.turn) for r in routed}) == len(routed)
        return {(r.conv_id, r.turn): r.tool for r in routed}

    assert deliver(0) == {(1, 1): "categories_by_gmv_high"}
    time.sleep(8)
    # The wait for turn 2 is over; that for turns 4 and 5 has just begun.
    waited = deliver(1)
    assert waited == {(1, 1): "categories_by_gmv_high", (1, 3): "categories_by_gmv_low", (2, 1): "fallback"}
    # Turn 2 comes after all, without context; turns 4 to 6 follow on from turn 3.
    assert deliver(2) == waited | {(1, 2): "fallback", (1, 4): "categories_by_gmv_high", (1, 5): "categories_by_gmv_high",
                                   (1, 6): "delay_by_state_high"}

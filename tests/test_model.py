"""Delay-model pieces: exact split positions, fill values, encoding, evaluation, training."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from agora.functions.ordering import global_positions
from agora.model import preparation


def _labelled(spark, n):
    base = dt.datetime(2024, 1, 1)
    rows = [(f"o{i:03d}", base + dt.timedelta(hours=i // 3), i % 2) for i in range(n)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "order_id string, order_purchase_ts timestamp_ntz, target int")


def test_split_sizes_use_double_products(spark):
    split = preparation.temporal_split(_labelled(spark, 90)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 62, "validation": 14, "test": 14}


def test_split_is_time_ordered_with_id_ties(spark):
    rows = preparation.temporal_split(_labelled(spark, 30)).orderBy("order_purchase_ts", "order_id").collect()
    order = {"train": 0, "validation": 1, "test": 2}
    assert [order[r.split] for r in rows] == sorted(order[r.split] for r in rows)


def test_split_cuts_inside_one_hour_and_for_few_rows(spark):
    moment = dt.datetime(2024, 3, 1, 10, 30, 0, 123456)
    same = spark.createDataFrame([(f"o{i:02d}", moment, 0) for i in range(20)], _labelled(spark, 1).schema)
    rows = preparation.temporal_split(same).orderBy("order_id").collect()
    assert [r.split for r in rows] == ["train"] * 14 + ["validation"] * 3 + ["test"] * 3
    assert [r.split for r in preparation.temporal_split(same.limit(1)).collect()] == ["test"]
    assert preparation.temporal_split(same.limit(0)).collect() == []


def test_split_reads_only_what_is_asked(spark, tiny):
    from agora.plans import model

    plan = model.temporal_split(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "payment_value" not in plan and "freight_value" not in plan and "rangepartitioning" not in plan


def test_global_positions_are_exact_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    numbered, n = global_positions(df, [F.col("k"), F.col("v")], "pos", partitions=7)
    rows = numbered.orderBy("pos").collect()
    assert n == 5000 and [r.pos for r in rows] == list(range(1, 5001))
    assert [(r.k, r.v) for r in rows] == sorted((r.k, r.v) for r in rows)


def test_exact_median_and_nan_handling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    assert preparation.exact_medians(df, ["x"])["x"] == 2.5
    big = spark.range(0, 100001).select((F.col("id") * 7 % 100001).cast("double").alias("x"))
    assert preparation.exact_medians(big, ["x"], accuracy=100)["x"] == 50000.0


def test_exact_medians_of_many_distinct_and_of_heavy_values(spark):
    even = spark.range(0, 1_000_000).select(
        (F.col("id") * 7 % 1_000_000).cast("double").alias("distinct"),
        F.when(F.col("id") < 499_999, 1.0).when(F.col("id") < 500_000, 2.0).otherwise(7.0).alias("heavy"),
        F.lit(None).cast("double").alias("missing"), F.lit(3).alias("same"))
    assert preparation.exact_medians(even, ["distinct", "heavy", "missing", "same"], accuracy=50) == {
        "distinct": 499_999.5, "heavy": 4.5, "missing": None, "same": 3.0}


def test_most_frequent_prefers_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    assert preparation.most_frequent(df, ["s"]) == {"s": "a"}


def test_unseen_category_sets_no_slot(spark):
    train = spark.createDataFrame([("o1", "b"), ("o2", "a")], "order_id string, customer_state string")
    slots = preparation.category_slots(train, cols=("customer_state",))
    assert sorted((r["category"], r["index"]) for r in slots.collect()) == [("a", 18), ("b", 19)]
    rows = spark.createDataFrame([("o3", "z"), ("o4", "b")], "order_id string, customer_state string")
    got = preparation.one_hot_positions(rows, slots, cols=("customer_state",)).collect()
    assert [(r["order_id"], r["index"]) for r in got] == [("o4", 19)]


def test_class_weights_fail_without_positives(spark):
    ok = spark.createDataFrame([(0,), (0,), (1,)], "target int")
    assert preparation.class_weights(ok).first().positive_weight == 2.0
    with pytest.raises(Exception):
        preparation.class_weights(spark.createDataFrame([(0,)], "target int")).collect()


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "p double, label int")


def test_training_and_reloaded_bundle_score_identically(spark, tiny, tmp_path):
    from agora.plans import model

    # Few boosting rounds keep this unit test fast; the job's default is 400.
    path = str(tmp_path / "bundle")
    metrics = model.delay_model_training(spark, tiny, bundle_path=path, params={"maxIter": 5}).first()
    assert metrics.feature_count == 21 and 0.0 <= metrics.threshold <= 1.0
    first = {r.order_id: r.delay_probability for r in model.delay_batch_scoring(spark, tiny, path).collect()}
    again = {r.order_id: r.delay_probability for r in model.delay_batch_scoring(spark, tiny, path).collect()}
    assert first == again and all(0.0 <= p <= 1.0 for p in first.values())
    assert len(first) == spark.read.parquet(f"{tiny}/order_headers.parquet").count()
    chosen = sorted(first)[:3]
    ids = spark.createDataFrame([(i,) for i in chosen + chosen[:1] + ["no such order", None]], "order_id string")
    risks = {r.order_id: r for r in model.score_chosen_orders(spark, tiny, ids, path).collect()}
    assert {i: risks[i].delay_probability for i in chosen} == {i: first[i] for i in chosen}
    assert len(risks) == 4 and not risks["no such order"].found and risks["no such order"].risk_label is None


def test_model_beats_chance_on_held_out_orders(spark, sf001, tmp_path):
    from agora.plans import model

    # A shortened boosting run keeps the test quick; the held-out split is the job's own.
    metrics = model.delay_model_training(spark, sf001, bundle_path=str(tmp_path / "m"),
                                         params={"maxIter": 15}).first()
    assert metrics.roc_auc > 0.5 and metrics.test_rows > 0
    assert metrics.train_rows + metrics.validation_rows + metrics.test_rows == \
        model.training_set(spark, sf001).count()

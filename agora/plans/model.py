"""Delay-model jobs: features, labelled rows, split, learned values, training and scoring."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.model import features as feats
from agora.model import drift, evaluation, preparation, training
from agora.operators.reports import requested_order_id
from agora.plans.layers import Layers
from agora.plans.publish import fresh_version
from agora.session import written_once
from agora.sources.tables import Sources

_OUTCOME = ("order_status", "order_purchase_ts", "order_estimated_delivery_ts", "is_delayed")


def _feature_orders(layers: Layers) -> DataFrame:
    # Reviews carry no feature: the order view skips that join.
    return layers.orders_with("customers", "items", "payments")


def item_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-order item features."""
    layers = Layers(spark, root)
    return feats.item_features(layers.order_items, layers.products, layers.sellers)


def order_features(spark: SparkSession, root: str) -> DataFrame:
    """The 21 features for every order."""
    layers = Layers(spark, root)
    return feats.order_features(_feature_orders(layers), item_features(spark, root))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows: delivered orders with a known outcome."""
    layers = Layers(spark, root)
    return feats.training_set(
        feats.order_features(_feature_orders(layers), item_features(spark, root), keep=_OUTCOME))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """The training set with its temporal ``split`` column."""
    return preparation.temporal_split(training_set(spark, root))


def _split_columns(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``split`` and some columns of the training set, written once for jobs that pass over them several times."""
    return written_once(split_rows(spark, root).select("split", *columns), "split-rows")


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, split) of the 70/15/15 temporal split."""
    return split_rows(spark, root).select("order_id", "split")


def split_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and delay rate per split."""
    return preparation.split_profile(split_rows(spark, root))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact train medians of the numeric features and how many values they fill."""
    rows = _split_columns(spark, root, *feats.NUMERIC_FEATURES)
    fills = preparation.exact_medians(rows.where(F.col("split") == "train"))
    return preparation.fill_report(rows, fills, feats.NUMERIC_FEATURES)


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate train medians (one pass) and exact fill counts."""
    rows = _split_columns(spark, root, *feats.NUMERIC_FEATURES)
    fills = preparation.approx_medians(rows.where(F.col("split") == "train"))
    return preparation.fill_report(rows, fills, feats.NUMERIC_FEATURES)


def impute_most_frequent(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent train values of the categorical features."""
    rows = _split_columns(spark, root, *feats.CATEGORICAL_FEATURES)
    fills = preparation.most_frequent(rows.where(F.col("split") == "train"))
    return preparation.most_frequent_report(rows, fills)


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Vector slots of each order's categorical values, categories learned on train."""
    rows = _split_columns(spark, root, "order_id", *feats.CATEGORICAL_FEATURES)
    fills = preparation.most_frequent(rows.where(F.col("split") == "train"))
    filled = preparation.fill_columns(rows, {}, fills)
    slots = preparation.category_slots(filled.where(F.col("split") == "train"))
    return preparation.one_hot_positions(filled, slots)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights over the train split."""
    rows = split_rows(spark, root)
    return preparation.class_weights(rows.where(F.col("split") == "train"))


def default_bundle_path(spark: SparkSession, root: str) -> str:
    """Where the bundle trained on the sources below ``root`` is kept.

    The folder lies in the catalog's warehouse, so later sessions find the
    bundle and its runs.
    """
    digest = hashlib.sha256(root.encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/models/delay-{digest}"


def delay_model_training(spark: SparkSession, root: str, bundle_path: str | None = None,
                         params: dict | None = None, run_name: str = "delay_model") -> DataFrame:
    """Train on train, tune on validation, evaluate on test; save the bundle and the run.

    Returns the run's metrics read back from the runs table.
    """
    path = bundle_path or default_bundle_path(spark, root)
    bundle, metrics = training.train_and_evaluate(_split_columns(spark, root, "target", *feats.FEATURES), params)
    run_id = uuid.uuid4().hex
    bundle.extra["run_id"] = run_id
    bundle.save(path)
    runs = training.record_run(metrics, f"{path}/runs", run_name, run_id)
    return runs.where(F.col("run_id") == run_id).drop("run_id", "run_name", "split_name")


def delay_model_monitoring(spark: SparkSession, root: str, bundle_path: str | None = None) -> DataFrame:
    """The saved model's recorded evaluation, and its quality in every month since then.

    Columns: period ('evaluation' or 'YYYY-MM'), orders, delay_rate, roc_auc, pr_auc,
    precision, recall, f1, threshold. Months cover the test split only, so the model is
    never judged on orders that it was fitted or tuned on. Nothing is fitted; without a
    saved model or its run record the job fails.
    """
    path = bundle_path or default_bundle_path(spark, root)
    bundle = training.Bundle.load(spark, path)
    run = training.read_runs(spark, f"{path}/runs").where(F.col("run_id") == bundle.extra.get("run_id"))
    if run.isEmpty():
        raise FileNotFoundError(f"no run record of the newest model below {path}")
    measures = ["roc_auc", "pr_auc", "precision", "recall", "f1", "threshold"]
    recorded = run.select(F.lit("evaluation").alias("period"), F.col("test_rows").alias("orders"),
                          F.col("test_delay_rate").alias("delay_rate"), *measures)
    unseen = split_rows(spark, root).where(F.col("split") == "test")
    scored = written_once(bundle.model.transform(unseen).select(
        F.date_format("order_purchase_ts", "yyyy-MM").alias("period"), F.col("target").alias("label"),
        training.late_probability().alias("p")), "monitored-scores")
    return recorded.unionByName(evaluation.metrics_by_group(scored, "period", bundle.threshold))


class _OrdersOf:
    """Sources in which the order-keyed tables hold the chosen orders only."""

    _KEYED = ("order_headers", "order_items", "order_payments", "order_reviews")

    def __init__(self, raw, ids: DataFrame):
        self._raw, self._ids = raw, ids

    def __getattr__(self, name: str) -> DataFrame:
        table = getattr(self._raw, name)
        return table.join(self._ids, "order_id", "left_semi") if name in self._KEYED else table


def score_chosen_orders(spark: SparkSession, root: str, ids: DataFrame, bundle_path: str | None = None) -> DataFrame:
    """Delay risk of each distinct ``order_id`` of ``ids`` by the saved bundle; fails if there is none.

    The order tables are cut down to the chosen orders before any feature is
    computed. An id that no order has gets ``found`` = false and no score.
    """
    bundle = training.Bundle.load(spark, bundle_path or default_bundle_path(spark, root))
    wanted = ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    layers = Layers(spark, raw=_OrdersOf(Sources(spark, root), wanted))
    items = feats.item_features(layers.order_items, layers.products, layers.sellers)
    scores = training.score(feats.order_features(_feature_orders(layers), items), bundle).withColumn("found", F.lit(True))
    return wanted.join(scores, "order_id", "left").select(
        "order_id", F.coalesce("found", F.lit(False)).alias("found"),
        "delay_probability", "threshold", "delay_risk", "risk_label")


def requested_order_risk(spark: SparkSession, root: str, bundle_path: str | None = None) -> DataFrame:
    """Delay risk of the orders that the question log asks about."""
    asked = Sources(spark, root).question_turns.select(requested_order_id(F.col("text")).alias("order_id"))
    return score_chosen_orders(spark, root, asked, bundle_path)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature has moved between the train and the test orders."""
    rows = _split_columns(spark, root, *feats.FEATURES)
    return drift.feature_drift(rows, feats.NUMERIC_FEATURES, feats.CATEGORICAL_FEATURES)


def delay_batch_scoring(spark: SparkSession, root: str, bundle_path: str | None = None,
                        scores_path: str | None = None) -> DataFrame:
    """Score every order with the saved bundle ; fails if there is none.

    The scores are written as a new version of a table (below
    ``<bundle>/scores`` unless given) and read back.
    """
    path = bundle_path or default_bundle_path(spark, root)
    bundle = training.Bundle.load(spark, path)
    target = fresh_version(scores_path or f"{path}/scores")
    training.score(order_features(spark, root), bundle).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)

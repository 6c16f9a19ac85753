"""The layered build: complete, repeatable, and never half-switched after a failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.plans import build
from tests.test_files import _write_exports


def _current(spark, warehouse):
    return build.current_build(spark, warehouse)


def test_rebuild_gives_the_same_tables(spark, tmp_path):
    landing, warehouse = tmp_path / "landing", str(tmp_path / "wh")
    _write_exports(landing)
    first = {(r.layer, r.table_name): r.row_count for r in build.warehouse_build(spark, str(landing), warehouse).collect()}
    first_build = _current(spark, warehouse)
    customers_1 = spark.read.parquet(f"{first_build}/silver/clean_customers").collect()
    second = {(r.layer, r.table_name): r.row_count for r in build.warehouse_build(spark, str(landing), warehouse).collect()}
    second_build = _current(spark, warehouse)
    assert first == second and len(first) == 18 and second_build != first_build
    assert spark.read.parquet(f"{second_build}/silver/clean_customers").collect() == customers_1
    assert spark.table("silver.clean_customers").count() == 1


def test_failed_build_keeps_the_previous_build_current(spark, tmp_path, monkeypatch):
    from agora.plans import layers

    landing, warehouse = tmp_path / "landing", str(tmp_path / "wh")
    _write_exports(landing)
    build.warehouse_build(spark, str(landing), warehouse)
    before = _current(spark, warehouse)
    registered = spark.table("gold.fact_orders").inputFiles()

    kpis = layers.metrics.executive_kpis

    def stopped(fact):
        raise RuntimeError("stopped while building metrics")

    monkeypatch.setattr(layers.metrics, "executive_kpis", stopped)
    with pytest.raises(RuntimeError):
        build.warehouse_build(spark, str(landing), warehouse)
    assert _current(spark, warehouse) == before
    assert spark.table("gold.fact_orders").inputFiles() == registered

    monkeypatch.setattr(layers.metrics, "executive_kpis", lambda fact: kpis(fact).withColumn("total_orders", F.col("total_orders") + 1))
    with pytest.raises(ValueError, match="do not reconcile"):
        build.warehouse_build(spark, str(landing), warehouse)
    assert _current(spark, warehouse) == before
    assert spark.table("gold.fact_orders").inputFiles() == registered


def test_dashboard_reads_the_newest_complete_build(spark, tmp_path):
    from agora.plans.dashboard import dashboard_refresh

    landing, warehouse = tmp_path / "landing", str(tmp_path / "wh")
    with pytest.raises(FileNotFoundError):
        dashboard_refresh(spark, warehouse)
    _write_exports(landing)
    build.warehouse_build(spark, str(landing), warehouse)
    shown = dashboard_refresh(spark, warehouse)
    stored = spark.read.parquet(f"{_current(spark, warehouse)}/metrics/executive_kpis").first()
    kpis = {r.measure: r.value for r in shown.where("view = 'executive_kpis'").collect()}
    assert kpis["total_orders"] == stored.total_orders and set(kpis) == set(stored.asDict())
    newest = _current(spark, warehouse).rsplit("/", 1)[-1]
    assert all(f"/builds/{newest}/" in f for f in shown.inputFiles())

"""Refreshing a warehouse: the result of a full build, again and again, or the old one after a failure."""

from __future__ import annotations

import pandas as pd
import pytest

from agora.plans import build, refresh
from agora.plans.layers import PUBLISHED_TABLES
from agora.sources.files import SOURCE_COLUMNS

CUT = "2024-01-01"


def _write(folder, tables):
    folder.mkdir()
    for name, rows in tables.items():
        rows[SOURCE_COLUMNS[name]].to_csv(folder / f"{name}.csv", index=False)
    return str(folder)


@pytest.fixture(scope="module")
def deliveries(tiny, tmp_path_factory):
    """All sources; those known at first; what came later, with made-up changes of an old order and two products."""
    full = {t: pd.read_parquet(f"{tiny}/{t}.parquet") for t in SOURCE_COLUMNS}
    orders = full["order_headers"]
    known = orders[orders["order_purchase_timestamp"].fillna("9") < CUT]
    first = dict(full, order_headers=known.assign(
        order_status=["created" if i == 0 else s for i, s in enumerate(known["order_status"])]))
    second = {"order_headers": pd.concat([orders.drop(known.index), known.head(1)])}
    for table in ("order_items", "order_payments", "order_reviews"):
        early = full[table]["order_id"].isin(known["order_id"])
        first[table], second[table] = full[table][early], full[table][~early]
    early = full["customers"]["customer_id"].isin(known["customer_id"])
    first["customers"], second["customers"] = full["customers"][early], full["customers"][~early]
    names = full["category_names"]
    first["category_names"] = names.assign(product_category_name_english=names["product_category_name_english"].where(names.index > 1, "old"))
    second["category_names"] = names.head(2)
    root = tmp_path_factory.mktemp("deliveries")
    return [_write(root / name, tables) for name, tables in (("full", full), ("first", first), ("second", second))]


def _contents(spark, warehouse):
    folder = build.current_build(spark, warehouse)
    return {name: sorted(map(str, spark.read.parquet(f"{folder}/{layer}/{name}").collect())) for layer, name, _ in PUBLISHED_TABLES}


def test_refresh_equals_a_full_build(spark, deliveries, tmp_path, monkeypatch):
    full, first, second = deliveries
    build.warehouse_build(spark, full, str(tmp_path / "full"))
    wanted = _contents(spark, str(tmp_path / "full"))
    warehouse = str(tmp_path / "wh")
    with pytest.raises(FileNotFoundError):
        refresh.warehouse_refresh(spark, second, warehouse)
    built = {r.table_name: r.row_count for r in build.warehouse_build(spark, first, warehouse).collect()}
    before = build.current_build(spark, warehouse)

    def stopped(*tables):
        raise RuntimeError("stopped in the middle")

    with monkeypatch.context() as patched:
        patched.setattr(refresh.facts, "fact_order_items", stopped)
        with pytest.raises(RuntimeError):
            refresh.warehouse_refresh(spark, second, warehouse)
    assert build.current_build(spark, warehouse) == before
    assert all(before.split("/")[-1] in f for f in spark.table("silver.clean_orders").inputFiles())

    for expected in (built, {name: len(rows) for name, rows in wanted.items()}):
        counts = {r.table_name: (r.rows_before, r.row_count) for r in refresh.warehouse_refresh(spark, second, warehouse).collect()}
        assert counts == {name: (expected[name], len(rows)) for name, rows in wanted.items()}
        assert _contents(spark, warehouse) == wanted


def test_rows_that_stay_are_not_shuffled(spark, deliveries, tmp_path):
    warehouse = str(tmp_path / "wh")
    build.warehouse_build(spark, deliveries[1], warehouse)
    writer = build.BuildWriter(spark, warehouse, 4)
    items = writer.earlier(build.current_build(spark, warehouse), "silver", "clean_order_items")
    plan = refresh._without(items, items.limit(5), "order_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") > plan.index("Scan parquet") and "Bucketed: true" in plan

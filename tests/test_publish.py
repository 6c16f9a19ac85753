"""Publishing replaces what a table shows without deleting earlier versions."""

from __future__ import annotations

from pathlib import Path

from agora.plans.publish import latest_complete, mark_complete, publish


def test_publish_repoints_and_keeps_versions(spark, tmp_path):
    first = publish(spark.createDataFrame([(1,)], "x int"), "silver", "demo", root=str(tmp_path))
    second = publish(spark.createDataFrame([(2,), (3,)], "x int"), "silver", "demo", root=str(tmp_path))
    versions = sorted(p.name for p in (tmp_path / "silver" / "demo").iterdir())
    assert len(versions) == 2 and all(v.startswith("v=") for v in versions)
    assert sorted(r.x for r in spark.table("silver.demo").collect()) == [2, 3]
    assert first.count() == 1 and second.count() == 2


def test_latest_complete_ignores_unfinished_folders(spark, tmp_path):
    for name, done in (("20240101T000000-a", True), ("20240102T000000-b", True), ("20240103T000000-c", False)):
        folder = tmp_path / name
        folder.mkdir()
        if done:
            mark_complete(spark, str(folder))
    assert Path(latest_complete(spark, str(tmp_path)).replace("file:", "")).name == "20240102T000000-b"
    assert latest_complete(spark, str(tmp_path / "missing")) is None


def test_a_table_moves_to_its_new_version_in_one_step(spark, monkeypatch):
    publish(spark.range(3), "scratch_layer", "moved")
    said = []
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *rest, **more: (said.append(text), run(self, text, *rest, **more))[1])
    publish(spark.range(5), "scratch_layer", "moved")
    assert spark.table("scratch_layer.moved").count() == 5 and not any("DROP" in text for text in said)
    publish(spark.range(2).selectExpr("id", "id AS more"), "scratch_layer", "moved")
    assert spark.table("scratch_layer.moved").columns == ["id", "more"]

"""CSV exports: inventory, checksums and all-text reading, on files written here."""

from __future__ import annotations

import csv
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from agora.sources import files
from agora.sources.tables import SOURCE_TABLES

# Made-up review rows for the test, with awkward text.
REVIEWS = [
    ["r1", "o1", "5", "Ótimo", 'Chegou "rápido", recomendo\nsegunda linha 😀', "2024-01-02 00:00:00", ""],
    ["r2", "o2", "1", "", "", "2024-01-03", "2024-01-04 10:00:00"],
    ["r3", "o3", "3", "a,b", "linha1\r\nlinha2", "n/a", "2024-01-05 00:00:00"],
]


def _write_exports(root, skip=()):
    for i, table in enumerate(SOURCE_TABLES):
        if table in skip:
            continue
        folder = root / f"part{i % 3}" / ("deep" if i % 2 else "")
        folder.mkdir(parents=True, exist_ok=True)
        with open(folder / f"{table}.csv", "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle)
            writer.writerow(files.SOURCE_COLUMNS[table])
            if table == "order_reviews":
                writer.writerows(REVIEWS)
            elif table == "customers":
                writer.writerow(["c1", "u1", "01234", "São Paulo", "SP"])
    (root / "notes.txt").write_text("ignored")


def test_inventory_finds_nested_exports(spark, tmp_path):
    _write_exports(tmp_path)
    rows = files.source_inventory(spark, str(tmp_path)).collect()
    assert len(rows) == 11 and all(r.present for r in rows)


def test_inventory_names_missing_files_in_order(spark, tmp_path):
    _write_exports(tmp_path, skip=("sellers", "closed_deals"))
    with pytest.raises(FileNotFoundError, match="closed_deals.csv, sellers.csv"):
        files.source_inventory(spark, str(tmp_path))
    report = files.source_inventory(spark, str(tmp_path), fail=False).collect()
    assert sorted(r.source_file for r in report if not r.present) == ["closed_deals.csv", "sellers.csv"]


def test_inventory_rejects_two_files_with_one_name(spark, tmp_path):
    _write_exports(tmp_path)
    (tmp_path / "again").mkdir()
    (tmp_path / "again" / "products.csv").write_text("product_id\n")
    with pytest.raises(ValueError, match="products.csv"):
        files.source_inventory(spark, str(tmp_path))


def test_checksums_equal_hashlib(spark, tmp_path):
    _write_exports(tmp_path)
    got = {r.source_file: (r.size_bytes, r.sha256) for r in files.file_checksums(spark, str(tmp_path)).collect()}
    for path in tmp_path.rglob("*.csv"):
        data = path.read_bytes()
        assert got[path.name] == (len(data), hashlib.sha256(data).hexdigest())


def test_large_file_is_hashed_whole(spark, tmp_path, monkeypatch):
    big = tmp_path / "big.csv"
    big.write_bytes(b"x" * 300_000 + b"tail")
    monkeypatch.setattr(files, "CHUNK_BYTES", 4096)
    row = files.file_checksums(spark, str(tmp_path)).first()
    assert row.sha256 == hashlib.sha256(big.read_bytes()).hexdigest()


def test_csv_reads_every_value_as_text(spark, tmp_path):
    _write_exports(tmp_path)
    path = files.locate_exports(spark, str(tmp_path))["order_reviews"]
    rows = {r.review_id: r for r in files.csv_ingest(spark, path).collect()}
    assert len(rows) == 3
    assert rows["r1"].review_comment_message == 'Chegou "rápido", recomendo\nsegunda linha 😀'
    assert rows["r3"].review_comment_message == "linha1\r\nlinha2" and rows["r3"].review_comment_title == "a,b"
    assert rows["r2"].review_comment_title is None and rows["r1"].review_score == "5"
    customers = files.read_export(spark, files.locate_exports(spark, str(tmp_path))["customers"], "customers")
    assert customers.first().customer_zip_code_prefix == "01234"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [7, 64, 1_000_000])
def test_records_of_many_lines_survive_any_split(spark, tmp_path, line_end, split_bytes):
    # Made-up messages full of quotes, commas and line breaks, one longer than several splits.
    draw = random.Random(5)
    rows = [[f"r{i}", "o", "5", "", "".join(draw.choices(['"', ",", "\n", "\r\n", "é", "😀", " ", "x"], k=draw.randint(0, 12))), "", ""]
            for i in range(60)]
    rows += [["long", "o", "1", "t", 'line "one"\n\n' * 40, "", ""], rows[0]]
    path = tmp_path / "order_reviews.csv"
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle, lineterminator=line_end)
        writer.writerow(files.SOURCE_COLUMNS["order_reviews"])
        writer.writerows(rows)
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = [tuple(r) for r in files.csv_ingest(spark, str(path)).collect()]
        tasks = spark.read.text(str(path)).select(F.spark_partition_id()).distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks > 1
    assert sorted(found, key=str) == sorted((tuple(v or None for v in row) for row in rows), key=str)


def test_malformed_records_fail(spark, tmp_path):
    path = tmp_path / "order_reviews.csv"
    path.write_text(",".join(files.SOURCE_COLUMNS["order_reviews"]) + "\nr1,o1,5\n")
    with pytest.raises(Exception, match="MALFORMED"):
        files.csv_ingest(spark, str(path)).collect()


def test_bronze_manifest_matches_the_files(spark, tmp_path):
    from agora.plans.build import bronze_ingest

    landing = tmp_path / "landing"
    _write_exports(landing)
    manifest = {r.table_name: r for r in bronze_ingest(spark, str(landing), str(tmp_path / "bronze")).collect()}
    assert set(manifest) == set(SOURCE_TABLES)
    assert len({r.ingested_at for r in manifest.values()}) == 1
    for path in landing.rglob("*.csv"):
        row = manifest[path.stem]
        data = path.read_bytes()
        assert (row.source_file, row.size_bytes, row.sha256) == (path.name, len(data), hashlib.sha256(data).hexdigest())
    assert manifest["order_reviews"].row_count == 3 and manifest["customers"].row_count == 1
    landed = spark.table("bronze.order_reviews")
    assert all(f.dataType.simpleString() == "string" for f in landed.schema.fields)
    assert {r.review_comment_message for r in landed.collect()} == {row[4] or None for row in REVIEWS}


def test_exports_in_part_files_are_read_and_hashed_whole(spark, tmp_path):
    from agora.plans.build import write_exports

    # Made-up reviews with line breaks, and a header line in every part.
    landing, rows = tmp_path / "landing", [[f"r{i}", "o", "5", "", f'part "{i}"\n\nof six', "", ""] for i in range(6)]
    folder = landing / "deep" / "order_reviews.csv"
    folder.mkdir(parents=True)
    for part in range(3):
        with open(folder / f"part-{part}.csv", "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle)
            writer.writerow(files.SOURCE_COLUMNS["order_reviews"])
            writer.writerows(rows[part * 2:part * 2 + 2])
    (landing / "sellers.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns,01,c,SP\n")
    found = {r.table_name: r for r in write_exports(spark, str(landing), str(tmp_path / "run"), ("order_reviews", "sellers")).collect()}
    landed = spark.read.parquet(str(tmp_path / "run" / "order_reviews")).collect()
    assert sorted(tuple(r) for r in landed) == sorted(((*row[:3], None, row[4], None, None) for row in rows))
    parts = sorted(folder.glob("*.csv"))
    hashes = "".join(hashlib.sha256(p.read_bytes()).hexdigest() for p in parts)
    assert (found["order_reviews"].source_file, found["order_reviews"].row_count) == ("order_reviews.csv", 6)
    assert found["order_reviews"].size_bytes == sum(p.stat().st_size for p in parts)
    assert found["order_reviews"].sha256 == hashlib.sha256(hashes.encode()).hexdigest()
    assert found["sellers"].sha256 == hashlib.sha256((landing / "sellers.csv").read_bytes()).hexdigest()

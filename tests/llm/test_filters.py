"""The filter audit against a plain count over made-up documents."""

import re
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

from agora.llm.filters import audit_table, count_profiles, filter_orders
from agora.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i}" for i in range(220))
# Made-up texts: one for each filter, some for several, and texts that only white space or case tells apart.
TEXTS = [LONG, LONG + " $", LONG.upper(), LONG + "\n", "a b c", "a a a a", "A B | C", "", None, "same " * 250, LONG + "\x1c é"]


def plain_audit(documents, labels):
    fails = {}
    for at, (i, text, lang) in enumerate(documents):
        text = text or ""
        words = WORD.findall(text)
        fails[at] = {name for name, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text and j < i for j, other, _ in documents)}.items() if bad}
    out = {}
    for part in {lang or "" for _, _, lang in documents}:
        rows = [(fails[at], labels.get(i, (0, 0))) for at, (i, _, lang) in enumerate(documents) if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                lost = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[name] += len(lost)
                out[part, "".join(order), step] = [
                    len(left), len(lost), sum(name in f for f, _ in rows) - len(lost), sum(f == {name} for f, _ in rows),
                    sum(label[0] for _, label in lost), sum(label[1] for _, label in lost)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_batches_in_any_order_give_the_plain_count(spark, tmp_path):
    rows = [(100 - n, TEXTS[n % len(TEXTS)], ("en", "de", None)[n % 3]) for n in range(60)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i, _, _ in rows if i % 4}
    schema = "doc_id long, text string, lang string"
    for at in range(0, 60, 20):  # later files hold smaller ids, so earlier entries must be taken back
        spark.createDataFrame(rows[at:at + 20], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "docs"))
    marks = spark.createDataFrame([(i, *q) for i, q in labels.items()] + [(None, 1, 1), (99, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = filter_orders(count_profiles(stream, marks)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found} == plain_audit(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_tables_are_merged_over_several_batches(spark, tmp_path):
    rows = [(100 - n, TEXTS[n % len(TEXTS)], ("en", None)[n % 2]) for n in range(45)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(9).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(90, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    seen = set(Path(urlparse(checkpoint_root(spark)).path).glob("filter-audit-*"))
    found = audit_table(spark, str(tmp_path)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found} == plain_audit(rows, {90: (1, 1)})
    own, = set(Path(urlparse(checkpoint_root(spark)).path).glob("filter-audit-*")) - seen
    assert len(list(own.glob("counters/batch=*"))) == 5


def test_empty_tables_and_missing_ids(spark, tmp_path):
    schema = "part int, doc_id long, text string, lang string, fails string"  # some names clash with the operator's own
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    (tmp_path / "none").mkdir()
    assert count_profiles(spark.readStream.schema(schema).parquet(str(tmp_path / "none")), marks).collect() == []
    rows = [(1, None, LONG, "en", ""), (1, 5, LONG, "en", ""), (1, 5, LONG, "en", "")]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "docs"))
    found = count_profiles(spark.readStream.schema(schema).parquet(str(tmp_path / "docs")), marks).collect()
    assert {(r["fails"], r["documents"]) for r in found} == {("", 1), ("E", 2)}

"""Corpus operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm.archives import audit_replicas, read_records, write_archives
from agora.llm.lines import dedup_lines
from agora.llm.mixing import fill_budget, mix_sources
from agora.llm.pages import main_text, page_texts
from agora.llm.passages import fuzzy_passages
from agora.llm.quality import resample
from agora.llm.simhash import near_duplicates, simhash
from agora.llm.substrings import remove_repeated
from agora.llm.topk import top_k

SCHEMA = "doc_id long, text string, source string, size string, copies string"


def words(seed: int, n: int) -> list[str]:
    """Made-up words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies, a shared passage, NULLs, an empty and a long text, clashing columns."""
    passage, base = " ".join(words(1, 90)), words(2, 200)
    near = [*base[:100], "changed", *base[101:]]
    rows = [(1, " ".join(base), "a"), (2, " ".join(near), "b"), (3, " ".join(base), None),
            (4, " ".join(words(4, 60)) + "\n" + passage, "a"), (5, passage + "\n" + " ".join(words(5, 50)), "b"),
            (6, None, "a"), (7, "", "a"), (None, "no id here", "c"), (8, " ".join(words(8, 9000)), "c"), (9, "aaaa " * 300, "b"),
            (10, "same row", "a"), (10, "same row", "a")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets_and_repeats(documents, nothing):
    found = mix_sources(documents).toPandas()
    assert len(found) == documents.count() and (found.taken <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), longest=("size", "max"))
    assert ((by_source.target - by_source.taken).abs() <= by_source.longest).all()
    again = mix_sources(documents.repartition(5)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert sorted(map(str, found[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))
    assert mix_sources(nothing).count() == 0


def test_fill_budget_is_exact_where_a_subset_exists():
    lengths, counts = np.array([3, 7, 50, 1200]), np.array([4, 9, 30, 2])
    for budget in (0, 13, 500, 2999, 10 ** 6):
        taken = fill_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == min(budget, (counts * lengths).sum())


def test_fuzzy_passages_find_near_copies(documents, nothing):
    found = {(r.doc_id, r.earlier_id) for r in fuzzy_passages(documents).select(
        F.col("id").alias("doc_id"), "earlier_id").collect()}
    assert {(2, 1), (3, 1), (5, 4)} <= found
    assert not any(d in (6, 7, 8, None) for d, _ in found)
    assert fuzzy_passages(nothing).count() == 0


def test_near_duplicates_match_brute_force(documents, nothing):
    rows = [(r.doc_id, simhash(r.text, 3)) for r in documents.collect()]
    found = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(documents, 3, 2).collect()}
    for key, own in rows:
        reached, before = {own}, 0
        while len(reached) != before:
            before = len(reached)
            reached |= {b for _, b in rows if any((a ^ b).bit_count() <= 2 for a in reached)}
        assert found[key, f"{own:016x}"] == min((k for k, b in rows if b in reached and k is not None), default=None)
    assert near_duplicates(nothing, 3, 2).count() == 0


def test_lines_keep_first_occurrence(documents, nothing):
    found = dedup_lines(documents)
    left = {r.doc_id: r.text for r in found.collect()}
    assert left[3] == "" and left[6] is None and left[1] and left[5] == " ".join(words(5, 50))
    assert found.columns == [*documents.columns, "removed_lines"]
    assert dedup_lines(nothing).count() == 0


def test_repeated_runs_of_short_lines_match_brute_force(spark):
    """Made-up menus that share entries, so that most lines first occur outside of the run that repeats."""
    draw = random.Random(11)
    entries = ["Home", "About us", "Contact", "Terms of use", "Help and support", "News", "one line of eight words is a run"]
    menus = [draw.choices(entries, k=draw.randint(3, 9)) for _ in range(12)]
    texts = [[line for _ in range(3) for line in [*draw.choice(menus), *words(draw.randrange(10 ** 6), 2)]] for _ in range(60)]
    seen: set[tuple] = set()
    expected = {}
    for key, lines in enumerate(texts):
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if sum(len(line.split()) for line in run) >= 8:
                    gone |= set(range(i, j)) if run in seen else set()
                    seen.add(run)
        expected[key] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    table = spark.createDataFrame([(k, "\n".join(lines)) for k, lines in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in dedup_lines(table.repartition(3)).collect()} == expected


def test_repeated_strings_match_brute_force(documents, nothing):
    length = 100
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    seen: dict[bytes, int] = {}
    for _, text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    expected = []
    for key, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((str(key), len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    found = [(str(r.doc_id), r.n_bytes, r.n_removed, r.kept_sha256) for r in remove_repeated(documents, length).collect()]
    assert sorted(found) == sorted(expected)
    assert remove_repeated(nothing, length).count() == 0


def test_planted_passages_are_removed_and_other_text_stays(spark):
    """Made-up passages of 100 words, each planted in two documents; every third document has none."""
    texts, planted = {}, {}
    for i in range(30):
        own = words(1000 + i, 150)
        planted[i] = None if i % 3 == 2 else " ".join(words(2000 + i // 3, 100))
        texts[i] = " ".join(own[:70]) + (f" {planted[i]} " if planted[i] else " ") + " ".join(own[70:])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in remove_repeated(rows, 400).collect():
        assert r.n_bytes == len(texts[r.doc_id])
        if planted[r.doc_id] is None:
            assert r.n_removed == 0 and bytes(r.kept).decode() == texts[r.doc_id]
        else:
            assert r.n_spans == 1 and r.n_removed >= len(planted[r.doc_id]) and planted[r.doc_id] not in bytes(r.kept).decode()


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 8)).round(2)
    vectors[100:200] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in top_k(table, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == expected
    assert top_k(table.limit(0), F.col("vec_id") % 50 == 0, 5).count() == 0


def test_top_k_works_out_no_scores_on_the_driver(spark):
    table = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    tracemalloc.start()
    assert top_k(table, F.lit(True), 2).count() == 6000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000  # all scores would take 72 MB


def test_page_text(spark):
    page = ("<title>x</title><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Be."
            "<div class='comments'><p>The best of all the posts that I have read in a year</div></article><footer>End</footer>")
    assert main_text(page) == "A & B\n\nOne two three\n\nBe."
    assert main_text(None) == main_text("<script>var a = '<p>';") == ""
    assert main_text("<p>Only this") == "Only this"
    table = spark.createDataFrame([(1, page), (2, None)], "page_id long, html string")
    assert [(r.page_id, r.n_chars) for r in page_texts(table).orderBy("page_id").collect()] == [(1, 25), (2, 0)]


def test_page_names_do_not_hide_the_article():
    """Made-up pages whose class names only mention what surrounds an article."""
    text = "This is the text of the article and it is all that a reader of the page wants."
    side = "<div class='%s'><p>The rest of the page is here and it is not for the reader.</div>"
    for page in (f"<html class='widget'><body class='no-sidebar social'><p>{text}</p>{side % 'sidebar'}</body></html>",
                 f"<body><article class='post comments-open'><p>{text}</p>{side % 'comments'}</article></body>",
                 f"<main id='comments'><p>{text}</p>{side % 'x comments-area'}</main>",
                 f"<div class='has-social-share ad-free'><p>{text}</p></div>{side % 'related_posts'}"):
        assert main_text(page) == text


def test_adverts_and_links_inside_an_article_hide_nothing_else():
    """Made-up pages with an advert or an anchor between two paragraphs."""
    text = "This is the text of the article and it is all that a reader of the page wants."
    both = f"{text}\n\n{text}"
    for between in ("<p class='ad'>Buy</p>", "<p class=ad>Buy", "<span class='ad'>Buy <b>now</b></span>", "<span class=ad>Buy</p>",
                    "<a name=here>", "<ul><li class=ad>Buy<li class=ad>Buy more</ul>", "<table><tr class=ad><td>Buy</table>"):
        assert main_text(f"<article><p>{text}</p>{between}<p>{text}</p></article>") == both, between
    assert main_text(f"<ul><li class=ad>Buy<ul><li>It is one of the best that you can get for this</li></ul> or<li>{text}</ul>") == text


def test_very_long_pages_take_linear_time():
    begin = time.monotonic()
    cells = main_text("<table><tr>" + "<td>1</td>" * 100_000 + "</table>")
    main_text("<section>x" * 100_000 + "</b></i></div>" * 100_000)
    assert cells.count("1") == 100_000 and time.monotonic() - begin < 60


def test_quality_takes_any_column_names(spark):
    documents = spark.createDataFrame([(i, f"word{i % 2} and more", 1, 2) for i in range(20)], "doc_id long, text string, good int, label_id int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    assert {r.doc_id % 2 for r in resample(documents, labels, F.col("quality") == 1).where("kept").collect()} == {1}


def test_quality_on_held_out_labels(spark):
    """Made-up good prose and made-up junk; half of the labels are withheld."""
    vocabulary = words(0, 300)
    draw = random.Random(5)
    rows = [(i, " ".join(w + ("###" if i % 5 == 0 else "") for w in draw.choices(vocabulary, k=80))) for i in range(300)]
    documents = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    found = resample(documents, labels, F.col("quality") == 1).where("kept and doc_id < 300").collect()
    assert {r.doc_id for r in found} == {i for i in range(300) if i % 5}
    assert resample(documents.limit(0), labels, F.col("quality") == 1).count() == 0
    assert resample(documents, labels.limit(0), F.col("quality") == 1).where("kept").count() == 302


def test_archive_audit_finds_damage(spark, tmp_path):
    rows = [(f"http://a/{i}", f"<p>{i}</p>\r\n\r\n" * i) for i in range(40)] + [(None, None)]
    pages = spark.createDataFrame(rows, "url string, html string").coalesce(1)
    damaged = pages.where("url is null or url <> 'http://a/9'").withColumn(
        "html", F.when(F.col("url") == "http://a/30", F.lit("gone")).otherwise(F.col("html")))
    for name, table in (("one", pages), ("two", damaged), ("none", pages.limit(0))):
        write_archives(table, str(tmp_path / name))
    one, two, none = [read_records(spark, str(tmp_path / n)) for n in ("one", "two", "none")]
    assert one.count() == 41
    assert {(r.url, r.state) for r in audit_replicas(one, two).collect()} == {("http://a/9", "missing"), ("http://a/30", "changed")}
    assert audit_replicas(one, one).count() == 0 and audit_replicas(none, none).count() == 0


def test_archives_of_both_formats_are_read(spark, tmp_path):
    """Made-up records, one of them with the end of a record inside its payload."""
    payloads = ["<p>one", "two\r\n\r\nmore", "", "on WARC/1.1\\r\\n"]
    for version in ("1.0", "1.1"):
        records = [f"WARC/{version}\r\nWARC-Type: resource\r\nWARC-Target-URI: http://x/{i}\r\nContent-Length: {len(p)}\r\n\r\n{p}\r\n\r\n"
                   for i, p in enumerate(payloads)]
        (tmp_path / version).mkdir()
        (tmp_path / version / "part-00000").write_bytes("".join(records).encode())
        found = read_records(spark, str(tmp_path / version)).orderBy("offset").collect()
        assert [r.url for r in found] == [f"http://x/{i}" for i in range(4)]
        assert [r.offset for r in found] == [sum(map(len, records[:i])) for i in range(4)]

"""Page text, web archives, vector search and the corpus pipeline.

The pages and vectors are made up for the tests.
"""

import hashlib
import itertools
import random

import numpy as np
import pytest

import corpus_pipeline
from fareflow.llm import html_text, multi_index, warc

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header><p>Welcome to our site.</p></header>
<div id="cookie-notice">We use cookies. Please accept them.</div><nav><a href=/>Home</a></nav>
<div class="wrapper"><h1>A title</h1><p>First &amp; <b>bold</b> words,<br>with <a href=q>a link</a>.<p>Second one.
<ul><li>item<li>other</ul></div><aside><p>Another story that is long enough to look like text.</p></aside>
<section class="comments"><p>I agree with this, it is well written. Thanks.</p></section>
<form><label>Mail</label><button>Send</button></form><footer>&copy; us</footer><script>var a = "<p>x</p>";</script>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "A title First & bold words, with a link. Second one. item other"
    assert html_text.main_text("a < b") == "a < b"
    for empty in (None, "", "<p>", "<script>x", "<!-- x", "<"):
        assert html_text.main_text(empty) in ("", "<")


PARAGRAPH = "The river rose again last night, and people moved their boats to the upper quay before dawn."


@pytest.mark.parametrize("inner", ["{}", "<article><h1>The flood</h1>{}</article>"])
@pytest.mark.parametrize(
    "name",
    [
        "content has-sidebar", "site no-sidebar", "sticky-header site", "main-content search-enabled", "post comments-open",
        "legal-news", "wrapper with-banner", "page",
    ],
)
def test_an_article_is_kept_whatever_its_wrapper_is_called(name, inner):
    """A made-up page with a sidebar in the wrapper and comments after it."""
    text = inner.format(f"<p>{PARAGRAPH}</p>" * 9)
    page = f"""<body><nav><a href=/>Home</a></nav><div class="{name}">{text}<div class="sidebar"><p>{PARAGRAPH}</p></div></div>
    <section class="comments"><p>{PARAGRAPH}</p></section><footer>&copy; us</footer></body>"""
    title = "The flood " if "h1" in inner else ""
    assert html_text.main_text(page) == title + " ".join([PARAGRAPH] * 9)


def test_comments_longer_than_the_article_are_left_out():
    page = f"<body><article><h1>Short</h1><p>{PARAGRAPH}</p></article><div class=comments>{f'<p>{PARAGRAPH}</p>' * 15}</div>"
    assert html_text.main_text(page) == f"Short {PARAGRAPH}"


def test_formulas_are_text():
    page = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds in all of these cases.</p>"
    assert html_text.main_text(page) == "So x=2 holds in all of these cases."


def test_minimum_cut_equals_all_labellings():
    rng = random.Random(4)
    for _ in range(40):
        n = rng.randrange(1, 8)
        source, sink = ([rng.choice([0, rng.random() * 3]) for _ in range(n)] for _ in "ab")
        edges = {(i, j): rng.random() for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def cost(labels):
            alone = sum(t if keep else s for keep, s, t in zip(labels, source, sink))
            return alone + sum(c for (i, j), c in edges.items() if labels[i] != labels[j])

        found = html_text.minimum_cut(source, sink, edges)
        assert abs(cost(found) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>" + "x y " * 200_000
    htmls = [None, "", "short", "short", PAGE, PAGE, PAGE, long, "ü" * 50, "ü" * 50]
    urls = ["http://a.example/x y", None, "", "no url", "https://b.a.example:8443/q?z=1#f", "http://a.example/", "http://a.example/", "http://[bad", "x:", "//"]
    rows = [(i, u, h, "e", 1) for i, (u, h) in enumerate(zip(urls, htmls))]
    return spark.createDataFrame([*rows, rows[4]], "page_id long, url string, html string, payload string, digest int")


def test_page_table(spark, pages):
    found = html_text.extract(pages).collect()
    assert len(found) == 11 and all(r["n_chars"] == len(r["text"]) for r in found)
    assert html_text.extract(pages.where("false")).count() == 0


def test_pages_without_an_id_are_archived(spark):
    page = "<p>" + "the same text on several pages " * 9
    rows = [(None, "http://a.example/", page), (None, "http://a.example/", page), (None, None, "alone " * 50), (7, "b", page), (3, "c", page), (None, None, None)]
    found = warc.archive(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    kinds = sorted(((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found), key=str)
    size = len(page)
    assert kinds == sorted(
        [(3, "response", None, size), (7, "revisit", 3, size), *[(0, "revisit", 3, size)] * 2, (0, "response", None, 300), (0, "response", None, 0)],
        key=str,
    )


def test_archives_are_read_back_by_size(spark, scratch):
    rows = spark.range(300).selectExpr("id page_id", "'http://a.example/' || id url", "repeat(sha2(string(id), 256), 40) html")
    captures = warc.write_archives(rows, scratch)
    files = warc.write_index(captures, scratch)
    total = sum(r["length"] for r in captures.collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    parts = warc.read_back(captures, scratch, files, task_bytes=total // 40).rdd.getNumPartitions()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 40 <= parts <= 42


def test_folders_may_have_the_schemes_of_spark(scratch):
    assert warc.store_address("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert warc.store_address("dbfs:/a/b") == "/dbfs/a/b"
    assert warc.file_store(f"file://{scratch}")[1] == scratch


def test_archives_give_every_page_back(pages):
    found = sorted(warc.archive(pages).collect(), key=lambda r: r["page_id"])
    rows = sorted(pages.collect(), key=lambda r: r["page_id"])
    assert len(found) == len(rows)
    first = {}
    for got, row in zip(found, rows):
        payload = (row["html"] or "").encode()
        owner = first.setdefault(payload, row["page_id"]) if len(payload) >= 100 else row["page_id"]
        assert (got["payload_bytes"], got["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got["refers_to"] == (None if owner == row["page_id"] else owner)
        assert got["record_type"] == ("response" if owner == row["page_id"] else "revisit")
    assert warc.archive(pages.where("false")).count() == 0


def test_index_finds_keys_over_many_blocks(spark, pages, scratch):
    many = spark.range(300).selectExpr("id as page_id", "concat('http://h', id % 7, '.example/', id) as url", "cast(id as string) as html")
    captures = warc.write_archives(many, scratch)
    files = warc.write_index(captures, scratch, block_lines=9)
    reader = warc.Reader(scratch, files)
    for i in range(300):
        (found,) = reader.find((warc.url_key(f"http://h{i % 7}.example/{i}"), i))
        assert found.page_id == i and found.payload == str(i).encode()
    assert [*reader.find(("example,h9)/", 1))] == []
    assert warc.url_key("https://b.a.example:8443/q?z=1#f") == "example,a,b:8443)/q?z=1"


def test_nearest_vectors(spark):
    """Clustered vectors with one large group of equal ones, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    x = np.concatenate([centres[rng.integers(0, 8, 900)] + 0.3 * rng.normal(size=(900, 16)), np.ones((300, 16))])
    x = x.astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    table = spark.createDataFrame([*rows, *((5000 + 10 * i, v) for i, v in enumerate(odd))], "vec_id long, embedding array<float>")
    found = {}
    for r in multi_index.search(table, "vec_id % 10 = 0", task_rows=200).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == {*range(0, 1200, 10)}
    hits = 0
    for q, got in found.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(x)), distance))[:10]
        assert sorted(got) == [*range(1, 11)]
        assert all(abs(distance[i] - d) < 1e-12 for i, d in got.values())
        hits += len({*best} & {i for i, _ in got.values()})
        if q >= 900:
            assert [got[k][0] for k in range(1, 11)] == best.tolist()
    assert hits >= 0.9 * 10 * len(found)
    assert multi_index.search(table.where("vec_id >= 5000 and vec_id < 5060"), "true").count() == 0


def test_pairs_are_walked_by_summed_distance():
    rng = np.random.default_rng(5)
    a, b = rng.random(6), rng.random(6)
    order = [*multi_index.walk(a, b)]
    assert len({*order}) == 36
    assert np.all(np.diff([a[i] + b[j] for i, j in order]) >= 0)


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    size = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept
    assert 0.5 * size < docs.count() < size
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()

"""Operators on web pages and embeddings; pages, urls and the damaged archive are made up for the tests."""

import gzip
import hashlib
import time

import numpy as np
import pytest

from memberlens.llm import warc
from memberlens.llm.html_text import page_texts, visible_text
from memberlens.llm.nearest_neighbours import nearest_neighbours
from memberlens.llm.url_filter import judged_urls
from memberlens.llm.warc import read_archives, salvage, write_archives


def record(name: str, payload: bytes) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
    return f"{head}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage_recovers_what_follows_damage(pack):
    parts = [pack(record(f"r{i}", bytes([65 + i]) * 500 + b"WARC/1.1\r\n")) for i in range(4)]
    broken = parts[1][: len(parts[1]) // 2] + b"????" + parts[1][len(parts[1]) // 2 + 4 :]
    data = parts[0] + broken + parts[2] + parts[3][:-20]
    found = list(salvage(data))
    assert [type(f[2]) is str for f in found] == [False, True, False, True]
    assert found[1][:2] == (len(parts[0]), len(broken))
    assert sum(length for _, length, _ in found) == len(data)


def test_all_records_of_a_member_are_read():
    one, two, three = (record(f"r{i}", bytes([65 + i]) * 90) for i in range(3))
    member = gzip.compress(one + two.replace(b"BBB", b"BxB", 1) + three)
    found = list(salvage(member + gzip.compress(b"no record") + gzip.compress(two)))
    names = [item if isinstance(item, str) else item.headers["warc-record-id"] for _, _, item in found]
    assert names == ["<r0>", "payload digest differs", "<r2>", "member holds no record", "<r1>"]
    assert {f[:2] for f in found[:3]} == {(0, len(member))}


def test_large_payloads_get_files_of_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", {100: 40, 1000: 3, 1 << 31: 1})
    pages = [(i, "u", "x" * (5000 + i if i % 50 == 0 else 500 + i if i % 10 == 0 else i % 90)) for i in range(200)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    files = [f.stat().st_size for f in (tmp_path / "w").glob("part-*")]
    assert len(files) == 5 + 6 + 4 and max(files) < 40 * 500
    assert read_archives(spark, str(tmp_path / "w")).where("problem is null").count() == 200
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a\r\nb", "é" * 60), (1, None, "é" * 60), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (1, None, "é" * 60)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = read_archives(spark, str(tmp_path / "w")).collect()
    got = sorted((r.record_id, r.record_type, r.payload_bytes, r.refers_to or "", r.problem or "") for r in rows)
    assert got == [
        ("<urn:page:1>", "response", 120, "", ""), ("<urn:page:1>", "response", 120, "", ""),
        ("<urn:page:2>", "response", 5, "", ""), ("<urn:page:3>", "revisit", 120, "<urn:page:1>", ""),
        ("<urn:page:4>", "response", 5, "", ""), ("<urn:page:5>", "response", 0, "", ""),
    ]


def test_visible_text():
    html = (
        "<title>no</title><p>one<p>two &amp; <b>th</b>ree<ul><li>x<li><p>y<ol><li>q</ol></ul><div style='display:none'>no<p>no</div>"
        "<table><tr><td>a<td>bbb<tr><td>cccc<td>d</table>end<script>if (a<b) no()</script><!-- no --><pre> a\n  b</pre>"
    )
    assert visible_text(html) == "one\n\ntwo & three\n\n- x\n- y\n  1. q\n\na     bbb\ncccc  d\n\nend\n\n a\n  b"
    assert visible_text("") == "" and visible_text("a < b") == "a < b"
    assert visible_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p title=it's>Hello</p><p>We don't know</p><p>end</p>", "Hello\n\nWe don't know\n\nend"),
        ("a<!-- x --!>b<!-->c<!--->d<!-- never", "abcd"),
        ("<b title=\"a > b\">x</b><a t='\">'>y</a> < z <a", "xy < z <a"),
    ],
)
def test_broken_markup(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("part", ["<a ", '<a b=">" ', "<div>", "</b>", "<!", '<a b="', "<p><table>"])
def test_time_grows_with_the_page_only(part):
    start = time.perf_counter()
    visible_text(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 20


def test_null_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "u", None, 0), (2, None, "", 0), (2, None, "<p>x", 0)], "page_id long, url string, html string, text int")
    assert sorted((r.page_id, r.text or "", r.text is None) for r in page_texts(pages).collect()) == [(1, "", True), (2, "", False), (2, "x", False)]
    assert page_texts(pages.where("page_id > 2")).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>T</title><p>Hello", "Hello"),
        ("<head><meta charset=utf-8><link rel=x>\n<noscript><img src=x>no</noscript>Hello <b>you</b>", "Hello you"),
        ("<head><title>T</title><style>p {}</style></head><body>Hello", "Hello"),
    ],
)
def test_body_begins_without_its_tag(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(
    ("attributes", "seen"),
    [
        ('title="a hidden gem"', True),
        ('class="wide hidden md:block"', True),
        ("data-x='display:none' aria-hidden=true", True),
        ("style='backface-visibility: hidden'", True),
        ("class=a hidden", False),
        ('id="a"HIDDEN=""', False),
        ('class="a" style="color:red; Display : none"', False),
        ("style=visibility:hidden", False),
    ],
)
def test_hidden_elements(attributes, seen):
    assert visible_text(f"<div {attributes}>text</div>") == "text" * seen


def test_judged_urls(spark):
    urls = [f"http://shop{i}.bad.net/casino/win{i}" for i in range(30)] + [f"http://www.good.com/science/{i}" for i in range(30)]
    urls += ["https://X.ORG/casino/win?q", "http://y.org/science/7#a", None, "", "no address", "http://com", "http://www.good.com/ads/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("com/", "allow"), ("bad.net/casino", "block"), ("good.com/ads/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages, rules).collect()}
    assert got[0] == ("shop0.bad.net", "/casino/win0", "bad.net/casino", "block")
    assert got[60] == ("x.org", "/casino/win", None, "block") and got[61] == ("y.org", "/science/7", None, "allow")
    assert got[62] == got[63] == ("", "", None, "allow") and got[65][:3] == ("com", "", None)
    assert got[66][2:] == ("good.com/ads/", "block") and len(got) == len(urls)
    assert judged_urls(pages.where("page_id < 0"), rules).count() == 0


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[100:300] = vectors[100]  # one vector repeated by half of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5).collect()
    hits = 0
    for query in range(0, 400, 50):
        far = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(400), far)).tolist() if i != query][:5]
        hits += len(set(want) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 38 and len(got) == 40
    assert nearest_neighbours(table.where("vec_id > 900"), table, 5).count() == 0


def test_vectors_in_double_precision(spark):
    # The two nearest differ by less than single precision can tell.
    rows = [(0, [1.0, 1.0]), (1, [1.0, 2.0 + 2e-12]), (2, [1.0, 2.0 + 1e-12]), (3, [5.0, 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id = 0"), 2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 2.0 + 1e-12 - 1), (1, 2.0 + 2e-12 - 1)]

"""Main text of pages, and archives through a round trip."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from tablecraft.llm.main_text import Page, best_path, extract_main_text
from tablecraft.llm.warc import MAGIC, read_archives, write_archives

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div>%s<aside>More</aside><script>var x = "<p>no</p>";</script>
<section id="comments"><article><p>First! What a long comment, longer than the article itself, on and on it goes.</p></article></section>
<footer>&copy; site</footer></body></html>"""
ARTICLE = """<article><h1>Fish &amp; chips</h1><p>One  <b>big</b>\n meal<br>for two.<p>Second<!-- <p>no</p> --> part&nbsp;here.
<div class="ad">Buy</div><form><p>Mail</p></form></article>"""
TEXT = "Fish & chips\nOne big meal for two.\nSecond part here."


def texts(spark, rows):
    df = spark.createDataFrame([(i, u, h, "old") for i, (u, h) in enumerate(rows)], "id int, url string, html string, text string")
    return [r.text for r in extract_main_text(df).orderBy("id").collect()]


def test_article_without_its_surroundings(spark):
    plain = "<p>Only a paragraph"
    assert texts(spark, [("http://a.org/1", PAGE % ARTICLE), (None, PAGE % ARTICLE), ("http://a.org/2", None), ("http://a.org/3", ""),
                         ("http://b.org/", plain), ("http://b.org/", "no markup")]) == [TEXT, TEXT, "", "", "Only a paragraph", "no markup"]


def test_pages_of_a_host_agree_on_the_container(spark):
    page = '<body><div class="post-%d"><h1>Head</h1><p>%s</p></div><div class="box"><p>%s</p></div></body>'
    rows = [("http://c.org/%d" % i, page % (i, "The story of the day. " * 9, "Tips")) for i in range(4)]
    rows.append(("http://c.org/9", page % (9, "Short news.", "A long box of tips that says much more than the news. " * 3)))
    assert texts(spark, rows)[-1] == "Head\nShort news."


def test_a_long_part_does_not_stand_for_the_article(spark):
    part = "Words that somebody else said at length. " * 9
    inner = ["<blockquote><p>%s</p></blockquote>", "<table><tr><td>%s</td></tr></table>", "<section><p>%s</p></section>", "<div><p>%s</p></div>"]
    pages = ["<body><div class='post'><h1>Head</h1><p>%s</p>%s<p>The end.</p></div></body>" % ("A story. " * 20, x % part) for x in inner]
    pages.append("<div class='a'><p>%s</p></div><div class='b'><p>%s</p></div>" % ("A story. " * 20, part))
    whole = ["Head", ("A story. " * 20).strip(), part.strip(), "The end."]
    assert texts(spark, [("http://d%d.org/" % i, x) for i, x in enumerate(pages)]) == ["\n".join(whole)] * 4 + ["\n".join(whole[1:3])]


def test_article_text_survives_forms_headers_and_doubtful_names(spark):
    story = "<p>%s</p>" % ("A long story. " * 9).strip()
    text = ("A long story. " * 9).strip()
    pages = ["<body><form action='/'><input type='hidden'><div><h1>Head</h1>%s</div></form></body>" % story,
             "<body><article><div class='article-header'><h1>Head</h1></div>%s<form>Mail <input></form></article></body>" % story,
             "<body><div class='post-header'><h1>Head</h1></div>%s</body>" % story,
             "<body><main><header><h1>Head</h1></header>%s</main><header>Site</header></body>" % story,
             "<body class='x'><div class='with-sidebar'><h1>Head</h1>%s<div class='sidebar'>Side</div></div></body>" % story]
    assert texts(spark, [("http://e%d.org/" % i, p) for i, p in enumerate(pages)]) == ["Head\n" + text] * 5
    doubtful = "<body><article>%s<p class='social-history'>How people lived.</p><div class='social'><a href='/'>Share this</a></div></article></body>"
    assert texts(spark, [("http://f.org/", doubtful % story)]) == [text + "\nHow people lived."]


@pytest.mark.parametrize("part", ['<a "', "<div>text", "<b><p>x", "<a title='x>", "<ul><li>x", "<", "<!-- ", "<script>", "</x>", "<a class "])
def test_reading_time_grows_with_the_length_of_a_page(part):
    """Broken pages are made up for the test. A time that grows with the square would take minutes."""
    start = time.process_time()
    page = "<div>" * 2000 + part * 60_000
    Page(page).text_at(best_path(page))
    assert time.process_time() - start < 25


def test_pages_without_rows(spark):
    assert texts(spark, []) == []


def test_archives_keep_every_payload(spark, tmp_path):
    long = "x" * 2000
    inner = MAGIC + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = {1: long, 2: long, 3: long, 4: "short", 5: "short", 6: None, 7: inner, 8: "a\r\n\r\nb\r\n\r\n" + inner * 2 + "\r\n",
                9: "\r\n", 10: MAGIC + MAGIC, 11: "é" * 1000, 12: "WARC/1.0", None: "no id"}
    rows = [(k, "http://x.org/%s\r\nWARC-Type: fake" % k if k else None, v) for k, v in payloads.items()]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), str(tmp_path / "w"),
                   "page_id", "url", "html")
    got = {r.record_id: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(payloads)
    for key, payload in payloads.items():
        record, data = got["<urn:page:%s>" % ("" if key is None else key)], (payload or "").encode()
        revisit = key in (1, 2)
        assert (record.record_type, record.refers_to) == (("revisit", "<urn:page:3>") if revisit else ("response", None))
        assert record.payload == ("" if revisit else payload or "")
        assert record.payload_digest == "sha1:" + hashlib.sha1(data).hexdigest() and record.payload_length == len(data)


def test_large_archives_are_split_over_tasks(spark, tmp_path):
    rows = spark.range(400).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 50 + id) as html").coalesce(1)
    write_archives(rows, str(tmp_path / "w"), "page_id", "url", "html")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9973")
    try:
        got = read_archives(spark, str(tmp_path / "w"))
        assert got.selectExpr("sum(content_length)", "count(distinct payload)").first() == \
            rows.selectExpr("sum(length(html))", "count(distinct html)").first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("inner", ["", MAGIC + "Content-Length: 1\r\n\r\na\r\n\r\n"])
def test_records_do_not_depend_on_where_files_are_split(spark, tmp_path, inner):
    rows = spark.range(400).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 50 + id) as html").withColumn(
        "html", F.when(F.col("page_id") % 50 == 7, F.concat("html", F.lit(inner), "html")).otherwise(F.col("html")))
    write_archives(rows.coalesce(2), str(tmp_path / "w"), "page_id", "url", "html")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9973")
    try:
        got = read_archives(spark, str(tmp_path / "w"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "31013")  # as if the cluster had changed before the second read
        assert sorted(r.payload for r in got.collect()) == sorted(r.html for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_no_pages_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"), "page_id", "url", "html")
    assert read_archives(spark, str(tmp_path / "w")).count() == 0


def test_a_damaged_archive_is_refused(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes((MAGIC + "Content-Length: 99\r\n\r\nabc\r\n\r\n").encode())  # made up: the length is wrong
    with pytest.raises(Exception, match="chain of records breaks"):
        read_archives(spark, str(tmp_path)).collect()

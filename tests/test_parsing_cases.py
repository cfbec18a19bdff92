"""Made-up bodies, pages and addresses that are easy to misread."""

import pytest
from pyspark.sql import functions as F

from tidings.functions.text import strip_markup
from tidings.functions.urls import path_and_query, url_host
from tidings.sources import feeds
from tidings.sources.pages import extract_articles

ITEM = "<item><title>{}</title><link>http://a.example/{}</link></item>"


def _payloads(spark, bodies):
    rows = [(i, 1, "world", "http://f.example/rss", 200, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "payload_id long, cycle_id int, category string, feed_url string, status int, body string, fetched_at timestamp"
    )


def _value(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("piece", ["\n", "<b>", " <i>\t"])
def test_long_runs_of_space_and_tags(spark, piece):
    text = F.concat(F.lit("a"), F.repeat(F.lit(piece), 100_000), F.lit("b"))
    assert _value(spark, strip_markup(text)) == "a b"


def test_first_titles_and_every_channel(spark):
    body = f"<rss><channel>{ITEM.format('one</title><title>two', 1)}</channel><channel>{ITEM.format('three', 2)}</channel></rss>"
    rows = feeds.rss_items(_payloads(spark, [body])).orderBy("item_pos").collect()
    assert [(r.item_pos, r.title, r.url) for r in rows] == [(0, "one", "http://a.example/1"), (1, "three", "http://a.example/2")]


def test_only_comments_may_follow_the_root(spark):
    body = f"<?xml version='1.0'?><!-- <x> --><rss><channel>{ITEM.format('t', 1)}</channel></rss>"
    tails = ["", "\n<!-- end -->\n<?done?>", "text", "<rss><channel/></rss>", "<other/>", "</rss>"]
    items, rejects = feeds.ingest_feeds(_payloads(spark, [body + t for t in tails]))
    assert {r.payload_id for r in items.collect()} == {0, 1}
    assert {(r.payload_id, r.reason) for r in rejects.collect()} == {(i, "malformed") for i in range(2, len(tails))}


@pytest.mark.parametrize(
    ("body", "title"),
    [
        ("<rss><!-- <title>no</title> --><channel><title>yes</title></channel></rss>", "yes"),
        ("<rss><channel><title>A <b>x</b> B</title></channel></rss>", "A x B"),
        ("<rss><channel><title><![CDATA[a < b]]></title></channel></rss>", "a < b"),
        ("<rss><channel/></rss>", ""),
    ],
)
def test_feed_title(spark, body, title):
    assert _value(spark, feeds.feed_title(F.lit(body))) == title


def test_odd_elements_among_headlines(spark):
    body = '{"articles": [{"title": "a", "url": "u", "source": {"name": "n"}}, "odd", null, {"title": 5, "source": "s"}]}'
    rows = feeds.headline_json_items(_payloads(spark, [body])).orderBy("item_pos").collect()
    assert [(r.title, r.url, r.source_name) for r in rows] == [("a", "u", "n"), *[(None, None, None)] * 3]


@pytest.mark.parametrize(
    ("url", "host", "rest"),
    [
        ("https://My_Feeds.example/rss", "my_feeds.example", "/rss"),
        ("http://a.example:80/x y|{z}?q=[1]#f", "a.example", "/x y|{z}?q=[1]"),
        ("http://me:pw@a.example?q", "a.example", "/?q"),
        ("no address", None, "/"),
    ],
)
def test_parts_of_loose_urls(spark, url, host, rest):
    assert _value(spark, url_host(F.lit(url))) == host
    assert _value(spark, path_and_query(F.lit(url))) == rest


def test_article_text_in_plain_divs(spark):
    html = """<html><head><title>AT&amp;T &mdash; news</title></head><body><h1>AT&amp;T</h1><div>Text in a div &amp; more.
        <div>Inner <b>bold</b></div>tail</div><p>Short.</p><div><a href=x>Only a link</a></div><nav>no</nav></body></html>"""
    pages = spark.createDataFrame([(1, "u", 200, html), (2, "u", 200, "<rss>feed</rss>")], "page_id long, url string, status int, html string")
    (row,) = extract_articles(pages).collect()
    assert (row.title, row.text) == ("AT&T — news", "Text in a div & more.\nInner bold\ntail\nShort.")

import pytest

from tidings.sources import feeds

# All feed bodies below are made up for the test; TRUNCATED and JSON are deliberately not
# well-formed XML.
SCHEMA = "payload_id long, cycle_id int, category string, feed_url string, status int, content_type string, body string, fetched_at timestamp, landed_at timestamp"

RSS2 = ('<?xml version="1.0"?><rss version="2.0" xmlns:media="http://m.example/"><channel><title>Chan &amp; Co</title>'
        '<item><title> First &amp;amp; one </title><media:title>MT</media:title><link>https://a.example.org/1</link>'
        '<description><![CDATA[<p>Body one</p>]]></description></item>'
        '<item><title>Second</title><link>https://a.example.org/2</link></item></channel></rss>')
RSS1 = ('<?xml version="1.0"?><rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns="http://purl.org/rss/1.0/">'
        '<channel><title>R1</title></channel><item><title>I1</title><link>https://b.example.org/1</link><description>d1</description></item></rdf:RDF>')
ATOM = ('<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><title>F</title><entry><title>E1</title>'
        '<link href="https://c.example.org/1"/><link href="https://c.example.org/alt"/><content type="html">&lt;p&gt;x&lt;/p&gt;</content></entry>'
        '<entry><title>E2</title></entry></feed>')
AGG = ('<rss version="2.0"><channel><title>Agg</title><item><title>Port reopens - Daily Example</title>'
       '<link>https://news.aggregator.example/a/1</link><description>&lt;ol&gt;&lt;li&gt;&lt;a href="https://news.aggregator.example/r/1" target="_blank"&gt;Rel &lt;b&gt;one&lt;/b&gt;&lt;/a&gt;&lt;/li&gt;'
       '&lt;li&gt;&lt;a href="https://news.aggregator.example/r/2"&gt;Rel two&lt;/a&gt;&lt;/li&gt;'
       '&lt;li&gt;&lt;a href="https://news.aggregator.example/r/3"&gt;Rel three&lt;/a&gt;&lt;/li&gt;&lt;/ol&gt;</description></item></channel></rss>')
EMPTY = '<rss><channel><title>Nothing</title></channel></rss>'
TRUNCATED = '<rss><channel><item><title>cut</tit'
JSON = '{"status":"ok","articles":[{"title":"Hello","url":"https://d.example.org/1","source":{"name":"Wire"}},{"title":5,"url":null}]}'


def _payloads(spark):
    rows = [
        (1, 1, "world", "https://a.example.org/rss", 200, "x", RSS2),
        (1, 1, "world", "https://a.example.org/rss", 200, "x", RSS2),
        (2, 1, "world", "https://b.example.org/rdf", 200, "x", RSS1),
        (3, 1, "world", "https://threads.forum.example/r/x", 200, "x", ATOM),
        (4, 1, "world", "https://news.aggregator.example/rss", 200, "x", AGG),
        (5, 1, "world", "https://e.example.org/empty", 200, "x", EMPTY),
        (6, 1, "world", "https://e.example.org/cut", 200, "x", TRUNCATED),
        (7, 1, "world", "https://e.example.org/down", 500, "x", RSS2),
        (8, 1, "world", "https://api.headlines.example/top", 200, "x", JSON),
        (9, 1, None, "https://a.example.org/rss", 200, "x", RSS2),
        (10, 1, "world", "https://wire.quotes.example/rss", 200, "x", RSS2),
        (11, 1, "world", "https://f.example.org/atom-as-rss", 200, "x", ATOM),
    ]
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([r + (t, t) for r in rows], SCHEMA)


def test_rss_items_decode_once_and_skip_prefixed_titles(spark):
    rows = {(r.payload_id, r.item_pos): r for r in feeds.rss_items(_payloads(spark)).collect()}
    first = rows[(1, 0)]
    assert (first.title, first.url, first.body) == ("First &amp; one", "https://a.example.org/1", "<p>Body one</p>")
    assert (rows[(1, 1)].title, rows[(1, 1)].body) == ("Second", "")
    assert rows[(2, 0)].title == "I1"
    assert 6 not in {k[0] for k in rows} and 5 not in {k[0] for k in rows}


def test_atom_items_take_first_link(spark):
    rows = {(r.payload_id, r.item_pos): r for r in feeds.atom_items(_payloads(spark)).collect()}
    assert (rows[(3, 0)].url, rows[(3, 0)].body) == ("https://c.example.org/1", "<p>x</p>")
    assert (rows[(3, 1)].url, rows[(3, 1)].body) == ("", "")


def test_aggregator_items_add_related_stories_but_the_last(spark):
    rows = sorted(feeds.aggregator_items(_payloads(spark)).collect(), key=lambda r: (r.item_pos, r.related_pos))
    assert [(r.related_pos, r.is_related, r.url, r.title) for r in rows] == [
        (0, False, "https://news.aggregator.example/a/1", "Port reopens - Daily Example"),
        (1, True, "https://news.aggregator.example/r/1", "Rel one"),
        (2, True, "https://news.aggregator.example/r/2", "Rel two"),
    ]


def test_ingest_routes_and_rejects(spark):
    items, rejects = feeds.ingest_feeds(_payloads(spark))
    reasons = {r.payload_id: r.reason for r in rejects.collect()}
    assert reasons == {5: "empty", 6: "malformed", 7: "status", 8: "malformed", 9: "no_category"}
    got = {}
    for r in items.collect():
        got.setdefault(r.payload_id, []).append(r)
    assert len(got[1]) == 2
    assert all(r.body == "" for r in got[10])
    assert [r.url for r in got[11]] == ["https://c.example.org/1", ""]
    assert len(got[4]) == 3


def test_headline_json(spark):
    rows = sorted(feeds.headline_json_items(_payloads(spark)).collect(), key=lambda r: r.item_pos)
    assert [(r.payload_id, r.title, r.url, r.source_name) for r in rows] == [
        (8, "Hello", "https://d.example.org/1", "Wire"),
        (8, None, None, None),
    ]


def test_feed_title_is_first_title_anywhere(spark):
    from pyspark.sql import functions as F

    bodies = ["<rss><channel><item><title>Item first</title></item></channel></rss>",
              "<rss><channel><title><![CDATA[A &amp; B]]></title></channel></rss>",
              "<rss><channel><title>A &amp;amp; B</title></channel></rss>",
              "<rss><channel><title/></channel></rss>"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.t for r in df.select(feeds.feed_title(F.col("body")).alias("t")).collect()]
    assert got == ["Item first", "A &amp; B", "A &amp; B", ""]


def test_preset_files_feed_the_catalog(spark, tmp_path):
    from tidings.sources.catalog import load_catalog, preset_catalog

    # preset lists made up for the test
    news = tmp_path / "feeds-news.json"
    news.write_text('{"urls": [" HTTPS://A.example.org/rss ", "https://a.example.org/rss", "https://b.example.org/x"]}')
    empty = tmp_path / "feeds-markets.json"
    empty.write_text('{"urls": []}')
    rows = load_catalog(preset_catalog(spark, {"world": str(news), "markets": str(empty)})).collect()
    assert sorted((r.category, r.url, r.host) for r in rows) == [
        ("world", "https://A.example.org/rss", "a.example.org"),
        ("world", "https://a.example.org/rss", "a.example.org"),
        ("world", "https://b.example.org/x", "b.example.org"),
    ]


def _parse_plain_xml(body):
    """A tree of (name, attributes, children, text) by expat without namespace processing.

    Prefixed names such as ``media:title`` stay distinct from ``title``; entities are
    decoded once and CDATA is kept literally. Returns None when the body is not
    well-formed XML.
    """
    import xml.parsers.expat

    root = {"name": None, "attrs": {}, "children": [], "text": []}
    stack = [root]
    parser = xml.parsers.expat.ParserCreate()

    def start(name, attrs):
        node = {"name": name, "attrs": attrs, "children": [], "text": []}
        stack[-1]["children"].append(node)
        stack.append(node)

    def end(name):
        stack.pop()

    def chars(data):
        stack[-1]["text"].append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(body, True)
    except xml.parsers.expat.ExpatError:
        return None
    return root["children"][0] if root["children"] else None


def _brute_force_items(body, kind):
    doc = _parse_plain_xml(body)
    if doc is None:
        return None

    def kids(node, name):
        return [c for c in node["children"] if c["name"] == name]

    def text(node):
        return "" if node is None else "".join(node["text"]).strip(" \t\r\n\x0b\x0c")

    def first(node, name):
        found = kids(node, name)
        return found[0] if found else None

    out = []
    if kind == "rss":
        entries = [i for c in kids(doc, "channel") for i in kids(c, "item")] + kids(doc, "item")
        for pos, it in enumerate(entries):
            out.append((pos, text(first(it, "link")), text(first(it, "title")), text(first(it, "description"))))
    else:
        for pos, it in enumerate(kids(doc, "entry")):
            link = first(it, "link")
            href = "" if link is None else link["attrs"].get("href", "").strip()
            out.append((pos, href, text(first(it, "title")), text(first(it, "content"))))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parsers_agree_with_a_brute_force_parse(spark, tables_root, scale):
    import os

    payloads = spark.read.parquet(os.path.join(tables_root, scale, "feed_payloads.parquet"))
    rows = payloads.where("status = 200 and body is not null and body != ''").select("payload_id", "body").distinct().collect()
    for kind, parser in (("rss", feeds.rss_items), ("atom", feeds.atom_items)):
        got = {}
        for r in parser(payloads).collect():
            got.setdefault(r.payload_id, []).append((r.item_pos, r.url, r.title, r.body))
        for r in rows:
            expected = _brute_force_items(r.body, kind) or []
            assert sorted(got.get(r.payload_id, [])) == expected, (kind, r.payload_id)


@pytest.mark.parametrize("behind", [" trailing", "]", ',{"articles":[]}', '{"articles":[]}', "}"])
def test_json_body_must_be_one_object_as_a_whole(spark, behind):
    bodies = [(1, 200, JSON + behind), (2, 200, JSON), (3, 200, f" \n{JSON}\n "), (4, 200, f"[{JSON}]")]
    items = feeds.headline_json_items(spark.createDataFrame(bodies, "payload_id long, status int, body string")).collect()
    assert {r.payload_id for r in items} == {2, 3}

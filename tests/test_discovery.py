import datetime as dt

# Sites, pages and robots rules below are made up for the test.
PAGES = "page_id long, url string, status int, html string, fetched_at timestamp"
SITES = "site_id long, site_url string, added_at timestamp"
RULES = "host string, user_agent string, directive string, path string, line_no int"
T = dt.datetime(2026, 3, 1)
FEED = '<?xml version="1.0"?><rss version="2.0"><channel><title>f</title></channel></rss>'


def _home(links="", anchors="", base=""):
    return f"<html><head>{base}{links}<script>var s='<a href=\"/js.rss\">';</script></head><body>{anchors}</body></html>"


def _world(spark):
    pages = [
        (1, "http://tier0.example/", 200, FEED),
        (2, "http://tier1.example/", 200, _home(links='<LINK rel="Alternate" type="application/RSS+xml" href="/f1.xml">')),
        (3, "http://tier1.example/f1.xml", 200, FEED),
        (4, "http://tier2.example/", 200, _home(anchors='<a href="/news/x.atom">x</a><a href="http://else.example/y.rss">y</a>')),
        (5, "http://tier2.example/news/x.atom", 200, FEED),
        (6, "http://else.example/y.rss", 200, FEED),
        (7, "http://tier4.example/", 200, _home(anchors="<a href='http://mirror.example/front.xml'>m</a>")),
        (8, "http://mirror.example/front.xml", 200, FEED),
        (9, "http://tier6.example/", 200, _home(base='<base href="http://tier6.example/sub/">', anchors='<a href=plain>p</a>')),
        (10, "http://tier6.example/index.rss", 200, FEED),
        (11, "http://loop-a.example/", 200, "<redirect><newLocation> http://loop-b.example/ </newLocation></redirect>"),
        (12, "http://loop-b.example/", 200, "<redirect><newLocation>http://loop-a.example/</newLocation></redirect>"),
        (13, "http://hop.example/", 200, "<redirect><newLocation>tier1.example/</newLocation></redirect>"),
        (14, "http://blocked.example/", 200, _home(links='<link rel="alternate" type="text/xml" href="/private/f.xml">')),
        (15, "http://blocked.example/private/f.xml", 200, FEED),
        (16, "http://tier1.example/", 200, "<html>older copy</html>"),
    ]
    pages_df = spark.createDataFrame(
        [(i, u, s, h, T + dt.timedelta(hours=1 if i != 16 else 0)) for i, u, s, h in pages], PAGES)
    sites = spark.createDataFrame(
        [(1, "tier0.example", T), (2, " HTTP://Tier1.example ", T), (3, "feed://tier2.example/", T),
         (4, "http://tier4.example/", T), (5, "http://tier6.example/", T), (6, "http://loop-a.example/", T),
         (7, "http://hop.example/", T), (8, "http://blocked.example/", T), (9, "http://nowhere.example/", T),
         (10, "http://tier1.example", T)], SITES)
    rules = spark.createDataFrame(
        [("BLOCKED.example", "*", "Disallow", "/private/", 1), ("blocked.example", "bot", "Allow", "/", 2),
         ("tier1.example", "*", "Disallow", "", 1)], RULES)
    return pages_df, sites, rules


def test_extract_articles_keeps_prose_and_drops_boilerplate(spark):
    from tidings.sources.pages import extract_articles

    html = ("<html><head><title>The  Headline</title><script>var a='<p>not this text at all, not at all</p>';</script></head>"
            "<body><nav><p>Home | World | Markets | Politics and more links</p></nav>"
            "<article><h1>Big news</h1><p>The first paragraph tells the story in plain words.</p>"
            "<p><a href='/a'>a link heavy paragraph that is mostly anchors</a> x</p>"
            "<p>A second paragraph adds more detail about what happened.</p></article>"
            "<footer><p>Copyright notice and other footer text here</p></footer></body></html>")
    pages = spark.createDataFrame([(1, "http://a.example/x", 200, html, T), (2, "http://a.example/y", 200, "<html></html>", T),
                                   (3, "http://a.example/z", 404, html, T)], PAGES)
    rows = extract_articles(pages).collect()
    assert [r.page_id for r in rows] == [1]
    r = rows[0]
    assert r.title == "The Headline"
    assert r.text == "The first paragraph tells the story in plain words.\nA second paragraph adds more detail about what happened."
    assert r.excerpt == "The first paragraph tells the story in plain words. A second paragraph adds more detail about what happened."

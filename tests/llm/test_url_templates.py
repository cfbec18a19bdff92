import pytest
from pyspark.sql import functions as F

from tidings.llm.url_templates import judge_urls

RULES = [("allow", "com/"), ("block", "shop.com/ads/"), ("allow", "www.shop.com/ads/"), ("block", "news.org/old/")]


def _judge(spark, urls):
    rows = [(i, u, "h", "r") for i, u in enumerate(urls)]
    result = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, page string"), RULES)
    assert result.columns == ["page_id", "url", "host", "page", "path", "rule", "template", "verdict"]
    return [tuple(r) for r in result.orderBy("page_id").select("host", "path", "rule", "verdict").collect()]


def test_rules_and_odd_urls(spark):
    cases = {
        "http://shop.com/ads/1?x=/a": ("shop.com", "/ads/1", "shop.com/ads/", "block"),
        "HTTP://M.Shop.COM/ads/": ("m.shop.com", "/ads/", "shop.com/ads/", "block"),
        "http://www.shop.com/ads/1#top": ("www.shop.com", "/ads/1", "www.shop.com/ads/", "allow"),
        "http://notshop.com/ads/1": ("notshop.com", "/ads/1", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, "allow"),
        "http://é É_x.org?a://b/c": ("é É_x.org", "", None, "allow"),
        "shop.com/ads/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert _judge(spark, [*cases, None]) == [*cases.values(), cases[None]]


def test_labelled_share_of_a_template_decides_for_its_other_urls(spark):
    """Numbers become a wildcard, alike branches merge, and mostly blocked templates are rejected."""
    marked = [("block", "x.net/a/"), ("block", "x.net/b/"), ("allow", "x.net/c/"), ("block", "y.net/n1"), ("block", "y.net/n2")]
    urls = [f"http://x.net/{s}/{i}" for s in "abc" for i in range(40)] + [f"http://y.net/n{i}" for i in range(1, 400)] + ["http://z.net/n3"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = {r.url: r for r in judge_urls(pages, marked).collect()}
    assert len(rows) == len(urls)
    assert rows["http://y.net/n3"].template == "/*" and rows["http://y.net/n3"].verdict == "block"
    assert rows["http://z.net/n3"].verdict == "allow"
    assert judge_urls(pages.filter(F.lit(False)), marked).collect() == []


@pytest.mark.parametrize("depth", [1, 6, 7, 20])
def test_templates_follow_paths_to_their_end(spark, depth):
    start = "".join(f"/s{i}" for i in range(depth - 1))
    urls = [f"http://x.net{start}/{s}/{i}" for s in ("old", "new") for i in range(40)]
    marked = [("block", f"x.net{start}/old/1"), ("block", f"x.net{start}/old/2"), ("block", f"x.net{start}/old/3"), ("allow", f"x.net{start}/new/1")]
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), marked).collect()
    assert {r.url.split("/")[-2] for r in rows if r.verdict == "block"} == {"old"}
    assert {r.verdict for r in rows if "/old/" in r.url} == {"block"}

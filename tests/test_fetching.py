"""Fetching over a transport; the feeds and answers are made up for the test."""

import os
import tempfile

from tidings.sources.catalog import fetch_payloads


def test_feeds_are_fetched_once_however_often_they_are_read(spark, tmp_path):
    def transport(url, timeout):
        tempfile.mkstemp(dir=tmp_path)
        if "down" in url:
            raise TimeoutError
        return 200, "text/xml", f"<rss>{url}</rss>"

    feeds = [("world", f"https://{host}.example/{i}", f"{host}.example") for host in ("a", "b", "down") for i in range(2)]
    payloads = fetch_payloads(spark.createDataFrame(feeds, "category string, url string, host string"), 5, None, transport, pause_seconds=0)
    assert payloads.where("status = 200").count() == 4
    assert {r.body for r in payloads.collect() if r.status is None} == {None}
    assert len(os.listdir(tmp_path)) == len(feeds)

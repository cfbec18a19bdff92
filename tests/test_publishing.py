"""What a run publishes is exactly what it found, also when that is nothing."""

import datetime as dt

from pyspark.sql import functions as F

from tidings.plans import coverage, news, site
from tidings.session import read_table
from tidings.sources import feeds

DAY = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _report(spark, categories):
    return spark.createDataFrame([(c, "Acme", 1) for c in categories], "category string, entity_name string, total_num_texts long")


def test_run_on_one_category_returns_only_that(spark, tiny_tables, tmp_path):
    first = site.analysis_cycle(spark, tiny_tables, root=str(tmp_path))["report"]
    everything = {tuple(map(str, r)) for r in first.collect()}
    second = site.analysis_cycle(spark, tiny_tables, categories=["world"], root=str(tmp_path), as_of=DAY)["report"]
    assert {tuple(map(str, r)) for r in second.collect()} == {r for r in everything if r[0] == "world"}


def test_history_is_each_cycle_analysed_alone(spark, tiny_tables):
    payloads, lexicon = (read_table(spark, tiny_tables, t) for t in ("feed_payloads", "term_lexicon"))
    history = [tuple(map(str, r)) for r in coverage.refresh_report_history_job(spark, tiny_tables).collect()]
    newest = {tuple(map(str, r)) for r in news.entity_report_job(spark, tiny_tables).collect()}
    last = {c: max(int(r[1]) for r in history if r[0] == c) for c in {r[0] for r in history}}
    assert {(r[0], *r[2:]) for r in history if int(r[1]) == last[r[0]]} == newest

    accepted = {r.payload_id for r in feeds.parse_once(payloads).where("reason is null").collect()}
    rows = {r.payload_id: r for r in payloads.drop("body").collect() if r.payload_id in accepted}.values()
    for category, cycle in sorted({(r[0], int(r[1])) for r in history})[::12]:
        own = [r for r in rows if r.category == category]
        end = min((r.landed_at for r in own if r.cycle_id > cycle), default=None)
        ids = [r.payload_id for r in own if r.cycle_id == cycle and (end is None or r.landed_at < end)]
        alone = news.analyse(payloads.where(F.col("payload_id").isin(ids)), lexicon).report.collect()
        assert {tuple(map(str, r)) for r in alone} == {(r[0], *r[2:]) for r in history if (r[0], r[1]) == (category, str(cycle))}

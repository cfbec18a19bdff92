"""Properties of the whole analysis on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from tidings.operators import report as rp
from tidings.plans import news
from tidings.session import read_table


@pytest.fixture(scope="module")
def analysis(spark, small_tables):
    return news.run_analysis(spark, small_tables)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_laws(analysis):
    assert rp.check_report(analysis.report).count() == 0
    assert analysis.report.where(F.col("total_num_texts") < 1).count() == 0


def test_report_ignores_partitioning_and_repeated_payloads(spark, small_tables, analysis):
    lexicon = read_table(spark, small_tables, "term_lexicon")
    payloads = read_table(spark, small_tables, "feed_payloads")
    shuffled = payloads.unionByName(payloads.where(F.col("payload_id") % 3 == 0)).repartition(7, "feed_url")
    other = news.analyse(shuffled, lexicon)
    assert _rows(other.report) == _rows(analysis.report)


def test_one_category_alone_gives_its_rows(spark, small_tables, analysis):
    alone = news.run_analysis(spark, small_tables, ["markets"]).report
    assert _rows(alone) == _rows(analysis.report.where(F.col("category") == "markets"))


def test_mentions_agree_with_report_counts(analysis):
    listed = rp.entity_mentions(analysis.mentions, limit=None).groupBy("category", "entity_name", "side").count()
    counts = {(r.category, r.entity_name, r.side): r["count"] for r in listed.collect()}
    for r in analysis.report.collect():
        assert counts.get((r.category, r.entity_name, "pos"), 0) == r.positive_mentions
        assert counts.get((r.category, r.entity_name, "neg"), 0) == r.negative_mentions


def test_text_ids_do_not_collide(analysis):
    keys = analysis.contents.select("text_id", "url", "text_type", "pos").distinct()
    assert keys.groupBy("text_id").count().where("count > 1").count() == 0


def test_report_plan_has_no_python_stage_and_two_report_shuffles(analysis):
    plan = analysis.report.select("*")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    # after the checkpointed parse: the item deduplication, the per-category current
    # cycle (one row per category, broadcast) and the report grouping; the vote and
    # the entity-to-article step add none
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # the lexicon's few terms are grouped on their own before they are broadcast
    exchanges = [line for line in exchanges if "hashpartitioning(term#" not in line]
    assert len(exchanges) <= 3, plan
    assert any("url" in line for line in exchanges) and any("entity_name" in line for line in exchanges)
    assert "SortMergeJoin" not in plan
    assert plan.count("from_xml") == 0


def test_texts_and_links_line_up(spark, small_tables):
    from tidings.operators import contents as ct

    texts, links = ct.split_links(news.build_contents_job(spark, small_tables))
    missing = texts.join(links, ["category", "link_id"], "left_anti")
    assert missing.count() == 0
    assert links.groupBy("category", "url").count().where("count > 1").count() == 0


def test_batch_run_audit_matches_the_audit_query(spark, small_tables):
    from tidings.plans import audit, site

    out = site.analysis_cycle(spark, small_tables)
    recorded = dict(map(tuple, spark.read.parquet(f"{out['run_dir']}/audit_counts").collect()))
    expected = dict(map(tuple, audit.audit_counts_job(spark, small_tables).collect()))
    assert recorded == expected
    assert recorded["id_collisions"] == 0
    assert recorded["report"] == out["report"].count()
    assert spark.read.parquet(f"{out['run_dir']}/rejects").count() == recorded["rejected"]


def test_current_cycle_parse_equals_full_parse(spark, small_tables):
    from tidings.operators import feeds as fd
    from tidings.sources import feeds

    payloads = read_table(spark, small_tables, "feed_payloads")
    full = fd.current_cycles(feeds.parse_once(payloads))
    part = fd.current_cycles(feeds.parse_current(payloads))
    assert _rows(part) == _rows(full)
    # a category whose newest status-200 cycle holds only malformed payloads falls back
    newest = payloads.where("category = 'world' and status = 200").agg(F.max("cycle_id")).first()[0]
    broken = payloads.withColumn(
        "body", F.when((F.col("category") == "world") & (F.col("cycle_id") == newest), F.lit("<rss><channel>")).otherwise(F.col("body"))
    )
    full = fd.current_cycles(feeds.parse_once(broken))
    part = fd.current_cycles(feeds.parse_current(broken))
    assert _rows(part) == _rows(full)
    assert dict(map(tuple, part.collect()))["world"] < newest


def test_report_is_the_same_with_a_large_lexicon(spark, small_tables, analysis):
    lexicon = news.read_table(spark, small_tables, "term_lexicon")
    unused = spark.range(60_000).select(
        F.concat(F.lit("qx"), "id").alias("term"),
        F.when(F.col("id") % 2 == 0, "entity").otherwise("sentiment").alias("kind"),
        F.when(F.col("id") % 2 == 0, "ORG").otherwise("pos").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    run = news.analyse(news.payloads_of(spark, small_tables), lexicon.unionByName(unused))
    assert _rows(run.report) == _rows(analysis.report)

"""The Spark analysis against the plain-Python version on whole test tables."""

import os

import pytest

from tests import brute_force
from tidings.functions.vocab import NEGATIVE_PHRASES, STOPLISTED_NAMES
from tidings.plans import news
from tidings.session import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_texts_and_report_match_the_plain_version(spark, tables_root, scale):
    tables = os.path.join(tables_root, scale)
    payloads = [r.asDict() for r in read_table(spark, tables, "feed_payloads").collect()]
    lexicon = [r.asDict() for r in read_table(spark, tables, "term_lexicon").collect()]
    expected_report, expected_texts, expected_pages, expected_articles = brute_force.report(payloads, lexicon, set(STOPLISTED_NAMES), NEGATIVE_PHRASES)

    run = news.run_analysis(spark, tables)
    got_texts = {(r.category, r.text_id): (r.url, r.text_type, r.pos, r.text, r.link_id) for r in run.contents.collect()}
    want_texts = {(t["category"], t["text_id"]): (t["url"], t["text_type"], t["pos"], t["text"], t["link_id"]) for t in expected_texts}
    assert got_texts == want_texts

    got = {
        (r.category, r.entity_name): (r.entity_type, list(r.positive_text_ids), list(r.negative_text_ids),
                                      r.total_num_texts, r.positive_mentions, r.negative_mentions)
        for r in run.report.collect()
    }
    assert got == expected_report

    pages = {}
    for r in news.entity_mentions_job(spark, tables).collect():
        pages.setdefault((r.category, r.entity_name, r.side), []).append((r.text_id, r.text, r.url))
    assert {k: sorted(v) for k, v in pages.items()} == expected_pages

    scored = {(r.category, r.text_id): (r.score, r.label) for r in news.score_sentiment_job(spark, tables).collect()}
    expected_scores = brute_force.text_scores(expected_texts, lexicon)
    assert {k: v[1] for k, v in scored.items()} == {k: v[1] for k, v in expected_scores.items()}
    assert all(abs(scored[k][0] - v[0]) < 1e-9 for k, v in expected_scores.items())

    scores, top = brute_force.rankings(expected_report)
    got_scores = {(r.category, r.entity_name): r.positivity_score for r in news.positivity_job(spark, tables).collect()}
    assert got_scores == scores
    got_top = {(r.category, r.rank): (r.entity_name, r.positivity_score)
               for r in news.top_entities_by_category_job(spark, tables).collect()}
    assert got_top == top

    voted = {(r.category, r.text_id): (r.sentiment, r.votes) for r in news.article_sentiment_job(spark, tables).collect()}
    assert voted == {k: (v[0], v[1]) for k, v in expected_articles.items()}
    final = {(r.category, r.text_id): r.sentiment for r in news.override_sentiment_job(spark, tables).collect()}
    assert final == {k: v[2] for k, v in expected_articles.items()}
    titles = {r.text_id: r.link_id for r in run.contents.where("text_type = 'title'").collect()}
    tallies = {(r.category, r.link_id, r.sentiment): r.votes for r in news.sentiment_votes_job(spark, tables).collect()}
    for (category, text_id), (_, _, _, votes) in expected_articles.items():
        for label, n in votes.items():
            assert tallies[(category, titles[text_id], label)] == n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_dedupe_and_stamps_match_the_plain_version(spark, tables_root, scale):
    import datetime as dt

    from tidings.plans import site

    tables = os.path.join(tables_root, scale)
    rows = []
    for r in read_table(spark, tables, "feed_payloads").collect():
        d = r.asDict()
        d["fetched_at"] = d["fetched_at"].replace(tzinfo=dt.timezone.utc)
        rows.append(d)
    got = {(r.category, r.url): (r.payload_id, r.item_pos, r.related_pos) for r in news.dedupe_items_job(spark, tables).collect()}
    assert got == brute_force.survivors(rows)
    from tidings.sources import feeds

    _, rejects = feeds.ingest_feeds(read_table(spark, tables, "feed_payloads"))
    expected = {k: v for k, v in brute_force.reasons(rows).items() if v is not None}
    assert {r.payload_id: r.reason for r in rejects.collect()} == expected
    stamps = dict(map(tuple, site.merge_metadata_job(spark, tables).collect()))
    assert stamps == brute_force.cycle_stamps(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_sources_match_the_plain_version(spark, tables_root, scale):
    import datetime as dt

    from tidings.plans import site

    tables = os.path.join(tables_root, scale)
    rows = []
    for r in read_table(spark, tables, "feed_payloads").collect():
        d = r.asDict()
        d["fetched_at"] = d["fetched_at"].replace(tzinfo=dt.timezone.utc)
        rows.append(d)
    got = {(r.category, r.url): (r.feed_id, r.title, r.last_scraped.replace(tzinfo=dt.timezone.utc))
           for r in site.feed_sources_job(spark, tables).collect()}
    assert got == brute_force.sources(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entity_steps_match_the_plain_version(spark, tables_root, scale):
    tables = os.path.join(tables_root, scale)
    payloads = [r.asDict() for r in read_table(spark, tables, "feed_payloads").collect()]
    lexicon = [r.asDict() for r in read_table(spark, tables, "term_lexicon").collect()]
    texts = brute_force.contents(payloads)
    extracted, filtered, canon = brute_force.title_entities(texts, lexicon, set(STOPLISTED_NAMES))
    for job, expected in ((news.extract_entities_job, extracted), (news.filter_entities_job, filtered),
                          (news.canonical_entities_job, canon)):
        got = {(r.category, r.text_id, r.begin): (r.entity_name, r.entity_type) for r in job(spark, tables).collect()}
        assert got == expected, job.__name__

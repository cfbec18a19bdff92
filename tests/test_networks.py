"""Pretrained networks against hand-labelled sentences and the gazetteer."""

import os

from pyspark.sql import functions as F

from tidings.operators.networks import load_network
from tidings.plans import news, pretrained
from tidings.session import read_table


def test_sentiment_agrees_with_gold_sentences(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.1")
    network = load_network(read_table(spark, tables, "pretrained_models"), "text-sentiment")
    gold = read_table(spark, tables, "gold_sentences").where(F.col("actual").isin("pos", "neg")).collect()
    right = [network.labels[network.classify(r.text).argmax()][:3].lower() == r.actual for r in gold]
    assert sum(right) > 0.95 * len(right)


def test_every_text_is_scored(spark, small_tables):
    rows = pretrained.score_sentiment_pretrained_job(spark, small_tables).collect()
    assert len(rows) == news.build_contents_job(spark, small_tables).count()
    assert {r.label for r in rows} == {"POSITIVE", "NEGATIVE"}
    assert all(abs(sum(r.scores) - 1) < 1e-9 and r.score == max(r.scores) for r in rows)


def test_tagger_finds_most_names_of_the_gazetteer_at_their_place(spark, small_tables):
    kinds = ["PERSON", "ORG", "GPE"]
    keys = lambda df: {(r.category, r.text_id, r.begin, r.entity_name) for r in df.where(F.col("entity_type").isin(kinds)).collect()}
    tagged, listed = keys(pretrained.tag_entities_pretrained_job(spark, small_tables)), keys(news.extract_entities_job(spark, small_tables))
    assert len(tagged & listed) > 0.7 * len(listed)


def test_odd_texts(spark, small_tables):
    models = read_table(spark, small_tables, "pretrained_models")
    tagger, classifier = (load_network(models, n) for n in ("title-tagger", "text-sentiment"))
    assert tagger.tag(None) == tagger.tag("  ") == ([], [], [])
    assert len(tagger.tag("word " * 2000)[0]) == tagger.max_tokens
    assert abs(classifier.classify(None).sum() - 1) < 1e-9


def test_reports_of_both_backends_side_by_side(spark, small_tables):
    rows = {(r.category, r.entity_name): r for r in pretrained.compare_backends_job(spark, small_tables).collect()}
    default = {(r.category, r.entity_name): (r.total_num_texts, r.positivity_score) for r in news.positivity_job(spark, small_tables).collect()}
    assert {k: (r.default_texts, r.default_score) for k, r in rows.items() if r.default_texts} == default
    assert all((r.default_score is None) == (r.default_texts == 0) and (r.pretrained_score is None) == (r.pretrained_texts == 0) for r in rows.values())
    assert all(0 <= r.flipped_texts <= min(r.default_texts, r.pretrained_texts) for r in rows.values())
    assert any(r.flipped_texts for r in rows.values()) and any(r.default_texts == 0 for r in rows.values())

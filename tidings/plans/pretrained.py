"""Jobs that read current texts with pretrained networks in place of the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.backends import score_with_model, tag_with_model
from tidings.operators.entities import chunk_entities
from tidings.operators.networks import load_network, sentiment_backend, tagger_backend
from tidings.operators.report import entity_report, positivity_score
from tidings.plans import news
from tidings.session import materialize, read_table


def _tagged(spark: SparkSession, tables_dir: str, contents: DataFrame, model: str) -> DataFrame:
    """Entity spans of the titles in ``contents``; each is a row with its category and text id."""
    network = load_network(read_table(spark, tables_dir, "pretrained_models"), model)
    titles = contents.where(F.col("text_type") == "title")
    # Categories may share a title's id, so both tell its output from others.
    titles = titles.select(F.struct("category", "text_id").alias("output_id"), "text_id", "text", F.lit("ner").alias("task"))
    spans = chunk_entities(tag_with_model(titles, tagger_backend(network)))
    return spans.select("output_id.category", "text_id", "begin", "entity_name", "entity_type")


def _scored(spark: SparkSession, tables_dir: str, contents: DataFrame, model: str) -> DataFrame:
    return score_with_model(contents, sentiment_backend(load_network(read_table(spark, tables_dir, "pretrained_models"), model)))


def tag_entities_pretrained_job(spark: SparkSession, tables_dir: str, model: str = "title-tagger") -> DataFrame:
    """Named entities and their types in the current titles, by a pretrained tagging network."""
    return _tagged(spark, tables_dir, news.build_contents_job(spark, tables_dir), model)


def score_sentiment_pretrained_job(spark: SparkSession, tables_dir: str, model: str = "text-sentiment") -> DataFrame:
    """Sentiment label and class scores of every current title and sentence, by a pretrained network."""
    scored = _scored(spark, tables_dir, news.build_contents_job(spark, tables_dir), model)
    return scored.select("category", "text_id", "begin", "end", "label", "score", "scores")


def compare_reports(default: DataFrame, other: DataFrame) -> DataFrame:
    """Headlines and positivity of every entity in two entity reports, and the headlines whose side differs."""
    key, none = ["category", "entity_name"], F.array().cast("array<long>")

    def named(report: DataFrame, side: str) -> DataFrame:
        score = positivity_score(F.col("positive_mentions"), F.col("total_num_texts")).alias(f"{side}_score")
        ids = (F.col(f"{sign}_text_ids").alias(f"{side}_{sign}") for sign in ("positive", "negative"))
        return report.select(*key, F.col("total_num_texts").alias(f"{side}_texts"), score, *ids)

    ids = lambda c: F.coalesce(c, none)
    flipped = F.size(F.array_intersect(ids("default_positive"), ids("pretrained_negative"))) + F.size(
        F.array_intersect(ids("default_negative"), ids("pretrained_positive"))
    )
    return named(default, "default").join(named(other, "pretrained"), key, "full").fillna(0, ["default_texts", "pretrained_texts"]).select(
        *key, "default_texts", "pretrained_texts", "default_score", "pretrained_score", flipped.cast("long").alias("flipped_texts")
    )


def compare_backends_job(spark: SparkSession, tables_dir: str, tagger: str = "title-tagger", classifier: str = "text-sentiment") -> DataFrame:
    """What each category's entity report would gain, lose and change with the pretrained networks."""
    run = news.run_analysis(spark, tables_dir)
    contents = materialize(run.contents)
    found = _tagged(spark, tables_dir, contents, tagger).groupBy("category", "text_id").agg(
        F.collect_list(F.struct("begin", "entity_name", "entity_type")).alias("_entities")
    )
    tagged = _scored(spark, tables_dir, contents, classifier).join(found, ["category", "text_id"], "left")
    _, mentions = news.report_inputs(tagged)
    return compare_reports(run.report, entity_report(mentions))

"""The analysis run: feed payloads to the published entity report.

``analyse`` declares the whole run as one plan per category set. Its shape at scale:

* only each category's current cycle is parsed, where it is read (no shuffle);
* items are deduplicated per ``(category, url)``: shuffle 1, partially aggregated;
* texts, entity matching, sentiment scoring and the per-article vote all keep that
  hash partitioning, so the vote and the entity-to-article join add no shuffle;
* the report groups by ``(category, entity_name)``: shuffle 2.

The parsed payload rows are checkpointed once to the shared checkpoint folder,
so the current-cycle lookup and the items read the same parse. Titles are matched
against the gazetteer in the same per-row pass that scores sentiment, and each
title's matches travel with its article's vote, so no join back to the texts is
needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators import contents as ct
from tidings.operators import entities as en
from tidings.operators import feeds as fd
from tidings.operators import report as rp
from tidings.operators import sentiment as st
from tidings.operators.util import broadcast_if_small
from tidings.session import materialize, new_run_dir, read_table
from tidings.sources import feeds


@dataclass
class Analysis:
    """Every stage of one analysis run, as lazily evaluated frames."""

    parsed: DataFrame
    deduped: DataFrame
    contents: DataFrame
    scored: DataFrame
    articles: DataFrame
    mentions: DataFrame
    report: DataFrame
    counts: DataFrame


def payloads_of(spark: SparkSession, tables_dir: str, categories: list[str] | None = None) -> DataFrame:
    payloads = read_table(spark, tables_dir, "feed_payloads")
    if categories is not None:
        payloads = payloads.where(F.col("category").isin(categories))
    return payloads


MENTION_COLUMNS = ["category", "text_id", "begin", "entity_name", "entity_type", "sentiment", "text", "url"]


def analyse(payloads: DataFrame, lexicon: DataFrame) -> Analysis:
    """Declare the analysis of ``payloads`` with the gazetteer and sentiment ``lexicon``.

    Each title's matches ride along with the article vote. With a lexicon that Spark
    broadcasts, the only shuffles are the item deduplication and the report grouping.
    """
    return analyse_parsed(feeds.parse_current(payloads), lexicon)


def analyse_parsed(parsed: DataFrame, lexicon: DataFrame, observation=None) -> Analysis:
    """The analysis from parsed payloads (raw or landed by the batch run).

    ``observation`` (a ``pyspark.sql.Observation``) receives article counts while the
    report is computed.
    """
    deduped = ct.dedupe_items(feeds.items_of(parsed), fd.current_cycles(parsed))
    contents = ct.build_contents(deduped)
    scored = st.score_sentiment(contents, lexicon)
    tagged = en.match_entities(scored, lexicon, F.col("text_type") == "title")
    articles, mentions = report_inputs(tagged, observation)
    report = rp.entity_report(mentions)
    return Analysis(parsed, deduped, contents, scored, articles, mentions, report, rp.mention_counts(mentions))


def report_inputs(tagged: DataFrame, observation=None) -> tuple[DataFrame, DataFrame]:
    """(articles, mentions) from scored texts whose ``_entities`` hold what any backend found in the titles."""
    articles = st.override_sentiment(st.article_sentiment(tagged, carry=("_entities",), observation=observation))
    found = articles.select("category", "text_id", "sentiment", "text", "url", F.inline("_entities"))
    mentions = en.canonical_entities(en.filter_entities(found)).select(*MENTION_COLUMNS)
    return articles.drop("_entities"), mentions


def run_analysis(spark: SparkSession, tables_dir: str, categories: list[str] | None = None) -> Analysis:
    lexicon = read_table(spark, tables_dir, "term_lexicon")
    return analyse(payloads_of(spark, tables_dir, categories), lexicon)


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "term_lexicon")


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of every accepted payload (all cycles), one row per distinct item."""
    parsed = feeds.parse_once(read_table(spark, tables_dir, "feed_payloads"))
    return feeds.items_of(parsed).dropDuplicates(["payload_id", "item_pos", "related_pos"])


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = feeds.parse_current(read_table(spark, tables_dir, "feed_payloads"))
    return ct.dedupe_items(feeds.items_of(parsed), fd.current_cycles(parsed))


def _contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.build_contents(_current(spark, tables_dir))


# -- feed parsing ---------------------------------------------------------------------


def rss_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per RSS 2.0 or 1.0 item of every well-formed status-200 payload."""
    return feeds.rss_items(read_table(spark, tables_dir, "feed_payloads"))


def atom_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Atom entry of every well-formed status-200 payload."""
    return feeds.atom_items(read_table(spark, tables_dir, "feed_payloads"))


def aggregator_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main and related items of aggregator feeds."""
    return feeds.aggregator_items(read_table(spark, tables_dir, "feed_payloads"))


def headline_json_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per headline of headline-API JSON payloads."""
    return feeds.headline_json_items(read_table(spark, tables_dir, "feed_payloads"))


# -- texts --------------------------------------------------------------------------


def strip_markup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item titles and bodies without markup, white space collapsed."""
    return ct.strip_item_markup(_items(spark, tables_dir))


def clean_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped item titles, aggregator headlines without their publisher suffix."""
    return ct.clean_titles(_items(spark, tables_dir))


def description_sentences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of the first 300 characters of each item body."""
    return ct.description_sentences(_items(spark, tables_dir))


def scrub_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and sentences with escapes and web addresses blanked."""
    return ct.scrub_text(_items(spark, tables_dir))


def dedupe_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item per article url in each category's current cycle."""
    return _current(spark, tables_dir)


def build_contents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrubbed titles and sentences of the current articles, with stable ids."""
    return _contents(spark, tables_dir)


def split_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The texts table; the links table is written beside it in the work area."""
    texts, links = ct.split_links(_contents(spark, tables_dir))
    out = new_run_dir(spark, "split_links")
    links.write.mode("errorifexists").partitionBy("category").parquet(f"{out}/links")
    return texts


def stable_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and 60-bit id of every article url and feed url."""
    payloads = read_table(spark, tables_dir, "feed_payloads")
    urls = _items(spark, tables_dir).select(F.col("url").alias("value"))
    feed_urls = payloads.select(F.col("feed_url").alias("value"))
    return ct.stable_ids(urls.unionByName(feed_urls).where(F.col("value").isNotNull()))


# -- entities and sentiment ---------------------------------------------------------------


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _contents(spark, tables_dir).where(F.col("text_type") == "title")


ENTITY_COLUMNS = ["category", "text_id", "begin", "entity_name", "entity_type"]


def extract_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer entities in the current titles."""
    return en.extract_entities(_titles(spark, tables_dir), _lexicon(spark, tables_dir)).select(*ENTITY_COLUMNS)


def filter_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities with edges trimmed, unwanted types and names dropped, title-cased."""
    found = en.extract_entities(_titles(spark, tables_dir), _lexicon(spark, tables_dir))
    return en.filter_entities(found).select(*ENTITY_COLUMNS)


def canonical_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities under their canonical names."""
    found = en.extract_entities(_titles(spark, tables_dir), _lexicon(spark, tables_dir))
    return en.canonical_entities(en.filter_entities(found)).select(*ENTITY_COLUMNS)


def score_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon sentiment of every current title and sentence."""
    scored = st.score_sentiment(_contents(spark, tables_dir), _lexicon(spark, tables_dir))
    return scored.select("category", "text_id", "begin", "end", "label", "score")


def sentiment_votes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted votes per article and label."""
    scored = st.score_sentiment(_contents(spark, tables_dir), _lexicon(spark, tables_dir))
    return st.sentiment_votes(scored)


def article_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning label of each article with a voting title."""
    scored = st.score_sentiment(_contents(spark, tables_dir), _lexicon(spark, tables_dir))
    return st.article_sentiment(scored).select("category", "text_id", "link_id", "sentiment", "votes")


def override_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article sentiment after the negative-phrase override."""
    return run_analysis(spark, tables_dir).articles.select("category", "text_id", "sentiment")


def entity_sentiments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each canonical entity occurrence with its article's final sentiment."""
    return run_analysis(spark, tables_dir).mentions.select(*ENTITY_COLUMNS, "sentiment")


def entity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and entity: id sets by sentiment, their sizes and the headline count."""
    return run_analysis(spark, tables_dir).report


def report_history(payloads: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The entity report of every cycle of each category, as that cycle last published it.

    A cycle's report stands once a newer cycle's first accepted payload lands; what lands
    later never enters. Each category and cycle is analysed as a category of its own, in one
    run over the whole history. A payload that landed again later counts from its first copy,
    as that one stays; so parsed payloads are compared with their cycle's end where they are.
    """
    accepted = feeds.parse_once(payloads, keep=("landed_at",)).where(F.col("reason").isNull())
    first = accepted.groupBy("category", "cycle_id").agg(F.min("landed_at").alias("first"))
    newer = Window.partitionBy("category").orderBy(F.desc("cycle_id")).rowsBetween(Window.unboundedPreceding, -1)
    ends = materialize(first.select("category", "cycle_id", F.min("first").over(newer).alias("end")))
    in_time = accepted.join(broadcast_if_small(ends), ["category", "cycle_id"]).where("end is null or landed_at < end")
    own = F.to_json(F.struct("category", "cycle_id"))
    report = analyse_parsed(in_time.withColumn("category", own).drop("landed_at", "end"), lexicon).report
    return report.withColumn("_of", F.from_json("category", "category string, cycle_id int")).select(
        "_of.category", "_of.cycle_id", *(c for c in report.columns if c != "category")
    )


def positivity_job(spark: SparkSession, tables_dir: str, min_score: int = 0) -> DataFrame:
    """Positivity score of each reported entity at or above ``min_score``."""
    return rp.positivity(run_analysis(spark, tables_dir).counts, min_score)


def mood_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mood character of each entity's positivity score."""
    return rp.mood_bands(positivity_job(spark, tables_dir))


def top_entities_job(
    spark: SparkSession, tables_dir: str, category: str = "world", min_score: int = 0, limit: int = 100, offset: int = 0
) -> DataFrame:
    """One page of a category's most-mentioned entities."""
    counts = run_analysis(spark, tables_dir, [category]).counts
    return rp.top_entities(rp.positivity(counts, min_score), category, limit, offset)


def top_entities_by_category_job(spark: SparkSession, tables_dir: str, k: int = 8, min_score: int = 0) -> DataFrame:
    """The top ``k`` entities of every category."""
    return rp.top_entities_by_category(positivity_job(spark, tables_dir, min_score), k)


def entity_mentions_job(
    spark: SparkSession,
    tables_dir: str,
    name: str | None = None,
    entity_type: str | None = None,
    side: str | None = None,
    limit: int | None = 100,
    offset: int = 0,
) -> DataFrame:
    """Headlines and urls behind each entity's positive and negative counts."""
    run = run_analysis(spark, tables_dir)
    sides = (side,) if side else ("pos", "neg")
    return rp.entity_mentions(run.mentions, run.counts, name, entity_type, sides, limit, offset)


def mentions_by_sentiment_job(
    spark: SparkSession, tables_dir: str, sentiment: str = "negative", limit: int = 100
) -> DataFrame:
    """Mentions for a sentiment prefix: ``pos…`` or ``neg…`` one side, '' both, else none."""
    run = run_analysis(spark, tables_dir)
    return rp.entity_mentions(run.mentions, sides=rp.sides_for(sentiment), limit=limit)


def entity_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how many headlines each pair of entities shares."""
    return rp.entity_cooccurrence(run_analysis(spark, tables_dir).mentions)


def describe_entity_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked entity with a readable description of its type."""
    return rp.describe_entity_types(positivity_job(spark, tables_dir))


def recommend_reading_job(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Up to ``k`` seeded-random reading suggestions per entity and sentiment."""
    return rp.recommend_reading(
        positivity_job(spark, tables_dir), read_table(spark, tables_dir, "reading_pool"), k, seed
    )


def ingest_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every payload to its parser; write the item table and the rejects.

    Rejects carry the payload id and the reason; the returned frame is the written
    item table read back.
    """
    items, rejects = feeds.ingest_feeds(read_table(spark, tables_dir, "feed_payloads"))
    out = new_run_dir(spark, "ingest_feeds")
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    items.write.mode("errorifexists").parquet(f"{out}/items")
    return spark.read.parquet(f"{out}/items")

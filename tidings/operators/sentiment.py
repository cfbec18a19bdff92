"""Sentiment of texts and articles.

The default backend scores each text against a sentiment lexicon (``term_lexicon``
rows of kind ``sentiment``): tokens are maximal runs of Unicode letters,
lower-cased; a ``pos`` term adds its weight and a ``neg`` term subtracts it. Tokens
meet the lexicon in a join, whatever its size.

An article's vote counts its title twice and each description sentence once. All
texts of an article come from one deduplicated item, so when texts are still
hash-partitioned by ``(category, url)`` the per-article grouping needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.labels import normalize_label
from tidings.functions.vocab import NEGATIVE_PHRASES
from tidings.operators.util import with_known_terms

TITLE_WEIGHT = 2
MIN_VOTING_SPAN = 4


def term_weights(lexicon: DataFrame) -> DataFrame:
    """Net weight per lower-cased term: a (term, label) listed twice counts once."""
    strongest = [F.coalesce(F.max(F.when(F.col("label") == side, F.col("weight"))), F.lit(0.0)) for side in ("pos", "neg")]
    terms = lexicon.where(F.col("kind") == "sentiment").select(F.lower("term").alias("term"), "label", "weight")
    return terms.groupBy("term").agg((strongest[0] - strongest[1]).alias("weight"))


def _tokens(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.transform(words, lambda t, i: F.struct(i.alias("at"), F.lower(t).alias("term")))


def score_sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds one annotation per text: ``begin`` 0, ``end`` (inclusive), ``label``, ``score``.

    Weights are summed in the order of their tokens, so a score is the same on every run.
    """
    scored = with_known_terms(texts, _tokens(F.col("text")), term_weights(lexicon), "_weights")
    score = F.aggregate("_weights", F.lit(0.0), lambda total, t: total + t["weight"])
    return scored.withColumn("score", score).drop("_weights").select(
        "*",
        F.lit(0).alias("begin"),
        (F.length("text") - 1).alias("end"),
        F.when(F.col("score") > 0, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")).alias("label"),
    )


def flatten_sentiment(outputs: DataFrame) -> DataFrame:
    """One row per sentiment annotation spanning more than four characters."""
    rows = outputs.where((F.col("task") == "sentiment") & F.col("annotations").isNotNull()).dropDuplicates(
        ["output_id"]
    )
    return (
        rows.select("output_id", "model", "text_id", F.posexplode("annotations").alias("ann_pos", "a"))
        .where(F.col("a")["end"] - F.col("a")["begin"] > MIN_VOTING_SPAN)
        .select(
            "output_id",
            F.col("ann_pos").cast("int").alias("ann_pos"),
            "model",
            "text_id",
            F.col("a")["begin"].alias("begin"),
            F.col("a")["end"].alias("end"),
            F.col("a")["result"].alias("result"),
            F.array_max(F.transform(F.col("a")["scores"], lambda s: s["score"])).alias("confidence"),
        )
    )


def normalize_labels(flat: DataFrame) -> DataFrame:
    return flat.select(
        "output_id", "ann_pos", "model", "text_id", normalize_label(F.col("result")).alias("label"), "confidence"
    )


def _voting(scored: DataFrame) -> DataFrame:
    """Voting annotations with their normalised label and weight."""
    weight = F.when(F.col("text_type") == "title", F.lit(TITLE_WEIGHT)).otherwise(F.lit(1))
    return scored.where(F.col("end") - F.col("begin") > MIN_VOTING_SPAN).select(
        "*", normalize_label(F.col("label")).alias("sentiment"), weight.cast("long").alias("weight")
    )


ARTICLE_KEY = ["category", "url", "link_id"]


def sentiment_votes(scored: DataFrame) -> DataFrame:
    """Votes per (category, link_id, sentiment): title counts twice, sentences once."""
    return (
        _voting(scored)
        .groupBy(*ARTICLE_KEY, "sentiment")
        .agg(F.sum("weight").alias("votes"))
        .select("category", "link_id", "sentiment", "votes")
    )


def article_sentiment(scored: DataFrame, carry: tuple[str, ...] = (), observation=None) -> DataFrame:
    """The winning label of each article whose title votes, stored on the title.

    Ties go to the title's own label, then to the alphabetically first label. The
    result keeps ``url``, the title ``text`` and any ``carry`` columns of the title
    row, so later steps need no join back to the texts. An ``Observation`` collects
    the number of voted articles with and without a voting title as a side effect of
    whatever action computes the result.
    """
    voting = _voting(scored)
    is_title = F.col("text_type") == "title"
    title_only = [F.max_by(c, is_title.cast("int")).alias(c) for c in carry]
    grouped = voting.groupBy(*ARTICLE_KEY).agg(
        F.collect_list(F.struct("sentiment", "weight")).alias("ballots"),
        F.max(F.when(is_title, F.col("text_id"))).alias("text_id"),
        F.max(F.when(is_title, F.col("sentiment"))).alias("title_label"),
        F.max(F.when(is_title, F.col("text"))).alias("text"),
        *title_only,
    )
    if observation is not None:
        grouped = grouped.observe(
            observation,
            F.count_if(F.col("text_id").isNotNull()).alias("articles"),
            F.count_if(F.col("text_id").isNull()).alias("voted_without_title"),
        )
    labels = F.array_distinct(F.transform("ballots", lambda b: b["sentiment"]))
    tallies = F.transform(
        labels,
        lambda lab: F.struct(
            (-F.aggregate(F.filter("ballots", lambda b: b["sentiment"] == lab), F.lit(0).cast("long"),
                          lambda acc, b: acc + b["weight"])).alias("neg_votes"),
            (lab != F.col("title_label")).alias("not_title"),
            lab.alias("sentiment"),
        ),
    )
    best = F.array_min(tallies)
    return grouped.where(F.col("text_id").isNotNull()).select(
        "category",
        "text_id",
        "link_id",
        best["sentiment"].alias("sentiment"),
        (-best["neg_votes"]).alias("votes"),
        "url",
        "text",
        *carry,
    )


def override_sentiment(articles: DataFrame, whole_words: bool = False) -> DataFrame:
    """Force ``neg`` when the lower-cased title contains a negative phrase.

    Phrases match as plain substrings by default (``studies`` holds ``dies``);
    ``whole_words=True`` asks for word boundaries instead.
    """
    lowered = F.lower(F.col("text"))
    if whole_words:
        hit = F.lit(False)
        for p in NEGATIVE_PHRASES:
            hit = hit | lowered.rlike(r"(?<![\p{L}\p{Nd}])" + p + r"(?![\p{L}\p{Nd}])")
    else:
        hit = F.exists(F.array(*[F.lit(p) for p in NEGATIVE_PHRASES]), lambda p: lowered.contains(p))
    return articles.withColumn("sentiment", F.when(hit, F.lit("neg")).otherwise(F.col("sentiment")))

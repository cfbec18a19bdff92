"""Model trial jobs: comparing candidate sentiment models and training our own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import entities as en
from tidings.operators import models as md
from tidings.operators import sentiment as st
from tidings.plans import news
from tidings.session import new_run_dir, read_table


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.normalize_labels(st.flatten_sentiment(read_table(spark, tables_dir, "model_outputs")))


def flatten_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment annotations spanning more than four characters, with confidence."""
    return st.flatten_sentiment(read_table(spark, tables_dir, "model_outputs"))


def normalize_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations with raw labels mapped to pos or neg."""
    return _labelled(spark, tables_dir)


def chunk_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity spans merged from per-token IOB tags."""
    return en.chunk_entities(read_table(spark, tables_dir, "model_outputs"))


def confidence_by_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean confidence per model, gold text and label."""
    return md.confidence_by_label(_labelled(spark, tables_dir))


def compare_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct out of total, and label skew, per candidate model."""
    return md.compare_models(_labelled(spark, tables_dir), read_table(spark, tables_dir, "gold_sentences"))


def model_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate models ranked by accuracy; per-text predictions are written beside."""
    labelled = _labelled(spark, tables_dir)
    out = new_run_dir(spark, "model_selection")
    md.predictions(labelled).write.mode("errorifexists").parquet(f"{out}/predictions")
    return md.model_selection(md.compare_models(labelled, read_table(spark, tables_dir, "gold_sentences")))


def _holdout(col: str, modulus: int):
    return (F.col(col) % modulus) == 0


def classify_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedding classifier trained on four fifths of the rows, labelling the rest."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return md.classify_embeddings(embeddings, ~_holdout("vec_id", 5))


def _gold_targets(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("actual").isNotNull()).withColumn("target", F.split("actual", "/").getItem(0))


def saved_model_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a text classifier, overwrite its saved copy, reload it and score every gold sentence."""
    gold = read_table(spark, tables_dir, "gold_sentences")
    train = _gold_targets(gold).where(~_holdout("text_id", 10))
    _, reloaded, _ = md.fit_save_reload(train)
    scored = md.with_labels(reloaded, reloaded.transform(gold.select("text_id", "text")))
    return scored.select("text_id", F.col("predicted_label").alias("prediction"))


BINARY_TARGETS = {"pos": "pos", "neg": "neg", "neg/neutral": "neg"}


def _binary_training(gold: DataFrame) -> DataFrame:
    mapping = F.create_map(*[F.lit(x) for kv in BINARY_TARGETS.items() for x in kv])
    return gold.withColumn("target", F.try_element_at(mapping, F.col("actual"))).where(F.col("target").isNotNull())


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> dict:
    """Fit the binary classifier on gold sentences and label every current text."""
    gold = read_table(spark, tables_dir, "gold_sentences")
    labelled = _binary_training(gold)
    model = md.text_classifier().fit(labelled.where(~_holdout("text_id", 10)))
    contents = news.build_contents_job(spark, tables_dir)
    scored = md.binary_sentiment(model, contents.select("category", "text_id", "text"))
    held_out = md.binary_sentiment(model, labelled.where(_holdout("text_id", 10)).select("text_id", "text", "target"))
    return {
        "scores": scored.select(
            "category", "text_id", F.col("predicted_label").alias("label"), F.col("label_probability").alias("probability")
        ),
        "held_out": held_out,
    }


def train_sentiment_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trained pos/neg label and its probability for every current title and sentence."""
    return train_sentiment_classifier(spark, tables_dir)["scores"]


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# model-trial queries return; the test suite compares the jobs with it.

FLAT_SENTIMENT_SQL = """
WITH o AS (SELECT DISTINCT ON (output_id) * FROM model_outputs WHERE task = 'sentiment' AND annotations IS NOT NULL ORDER BY output_id),
a AS (SELECT output_id, model, text_id, unnest(annotations) AS a, generate_subscripts(annotations, 1) - 1 AS ann_pos FROM o)
SELECT output_id, CAST(ann_pos AS INTEGER) AS ann_pos, model, text_id, a."begin" AS "begin", a."end" AS "end", a.result AS result,
       list_max(list_transform(a.scores, lambda s: s.score)) AS confidence
FROM a WHERE a."end" - a."begin" > 4
"""

NORMALIZED_LABELS_SQL = f"""
SELECT output_id, ann_pos, model, text_id,
       CASE WHEN lower(result) LIKE 'p%' OR lower(result) LIKE '%_1' OR lower(result) LIKE '%_2' THEN 'pos'
            WHEN lower(result) LIKE 'n%' OR lower(result) LIKE '%_0' THEN 'neg'
            ELSE lower(result) END AS label,
       confidence
FROM ({FLAT_SENTIMENT_SQL})
"""

CONFIDENCE_BY_LABEL_SQL = f"""
SELECT model, text_id, label, count(*) AS annotations, avg(confidence) AS avg_confidence
FROM ({NORMALIZED_LABELS_SQL}) GROUP BY ALL
"""

MODEL_COMPARISON_SQL = f"""
WITH c AS (SELECT model, text_id, label, count(*) AS n FROM ({NORMALIZED_LABELS_SQL}) GROUP BY ALL),
p AS (SELECT model, text_id, arg_min(label, (-n, label)) AS prediction FROM c GROUP BY ALL),
j AS (SELECT p.*, g.actual FROM p LEFT JOIN gold_sentences g ON g.text_id = p.text_id AND g.actual IS NOT NULL)
SELECT model, count(actual) AS texts,
       count(*) FILTER (WHERE list_contains(string_split(actual, '/'), prediction)) AS correct,
       count(*) FILTER (WHERE prediction = 'pos' AND actual IS NOT NULL) AS pos_predictions,
       count(*) FILTER (WHERE prediction = 'neg' AND actual IS NOT NULL) AS neg_predictions,
       count(*) FILTER (WHERE prediction NOT IN ('pos', 'neg') AND actual IS NOT NULL) AS other_predictions
FROM j GROUP BY model
"""

MODEL_RANKING_SQL = f"""
SELECT model, texts, correct, CASE WHEN texts > 0 THEN correct / texts END AS accuracy,
       CAST(row_number() OVER (ORDER BY CASE WHEN texts > 0 THEN correct / texts END DESC NULLS LAST, model) AS INTEGER) AS rank
FROM ({MODEL_COMPARISON_SQL})
"""

ENTITY_SPANS_SQL = """
WITH o AS (SELECT DISTINCT ON (output_id) * FROM model_outputs WHERE task = 'ner' AND annotations IS NOT NULL ORDER BY output_id),
t AS (SELECT output_id, text_id, text, unnest(annotations) AS a, generate_subscripts(annotations, 1) AS i FROM o),
u AS (SELECT output_id, text_id, text, i, a."begin" AS b, a."end" AS e, coalesce(a.result, 'O') AS tag FROM t),
v AS (SELECT *, substr(tag, 3) AS kind, lag(tag) OVER (PARTITION BY output_id ORDER BY i) AS prev_tag FROM u),
x AS (SELECT *,
             starts_with(tag, 'B-') OR (starts_with(tag, 'I-') AND NOT coalesce(
                 regexp_matches(prev_tag, '^[BI]-') AND substr(prev_tag, 3) = kind, false)) AS is_start
      FROM v),
y AS (SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY output_id ORDER BY i) AS span_no FROM x),
z AS (SELECT output_id, text_id, text, span_no, arg_min(b, i) AS b, arg_max(e, i) AS e, arg_min(kind, i) AS kind
      FROM y WHERE span_no > 0 AND (is_start OR starts_with(tag, 'I-')) GROUP BY ALL)
SELECT output_id, CAST(span_no - 1 AS INTEGER) AS span_pos, text_id, b AS "begin", e AS "end", kind AS entity_type,
       substr(text, b + 1, e - b + 1) AS entity_name
FROM z
"""

"""Fitted models: invariants, reload equality and held-out quality on the sf0.1 tables."""

import os

from pyspark.sql import functions as F

from tidings.operators import models as md
from tidings.plans import models
from tidings.session import read_table


def test_embedding_classifier_laws(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    emb = read_table(spark, tables, "embeddings")
    out = models.classify_embeddings_job(spark, tables)
    rows = out.collect()
    labels = {r.label for r in emb.where("vec_id % 5 != 0").select("label").distinct().collect()}
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.predicted in labels for r in rows)
    assert all((r.final_label == "neutral") == (r.probability < 0.7) for r in rows)
    assert {r.vec_id % 5 for r in rows} == {0}
    train = emb.where("vec_id % 5 != 0 and label is not null")
    share = train.groupBy("label").count().agg(F.max("count")).first()[0] / train.count()
    assert md.training_accuracy(emb, F.col("vec_id") % 5 != 0) >= share
    again = models.classify_embeddings_job(spark, tables)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_saved_model_reloads_to_the_same_predictions(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    gold = read_table(spark, tables, "gold_sentences")
    train = gold.where("actual is not null and text_id % 10 != 0").withColumn("target", F.split("actual", "/")[0])
    fitted, reloaded, path = md.fit_save_reload(train)
    texts = gold.select("text_id", "text")
    a = {r.text_id: r.predicted_label for r in md.with_labels(fitted, fitted.transform(texts)).collect()}
    b = {r.text_id: r.predicted_label for r in md.with_labels(reloaded, reloaded.transform(texts)).collect()}
    assert a == b
    # saving again over the same folder replaces it
    fitted.write().overwrite().save(path)


def test_trained_classifier_beats_the_bars(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.1")
    result = models.train_sentiment_classifier(spark, tables)
    held = result["held_out"]
    accuracy = held.agg(F.avg((F.col("predicted_label") == F.col("target")).cast("double"))).first()[0]
    assert accuracy >= 0.70
    probs = result["scores"].agg(F.min("probability"), F.max("probability")).first()
    assert 0.5 <= probs[0] <= probs[1] <= 1.0
    scored = models.saved_model_scores_job(spark, tables).join(read_table(spark, tables, "gold_sentences"), "text_id")
    held_gold = scored.where("text_id % 10 = 0 and actual is not null")
    hits = held_gold.where(F.array_contains(F.split("actual", "/"), F.col("prediction"))).count()
    shares = read_table(spark, tables, "gold_sentences").where("actual is not null and text_id % 10 != 0").withColumn(
        "t", F.split("actual", "/")[0]).groupBy("t").count()
    top_share = shares.agg(F.max("count")).first()[0] / shares.agg(F.sum("count")).first()[0]
    assert hits / held_gold.count() > top_share

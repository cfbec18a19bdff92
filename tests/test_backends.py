import numpy as np
from pyspark.sql import functions as F

from tidings.operators import entities as en
from tidings.operators import sentiment as st
from tidings.operators.backends import score_with_model, tag_with_model


def _fake_sentiment():
    """A made-up stand-in for a pretrained classifier: positive when the text says 'good'."""

    def predict(texts: np.ndarray) -> dict:
        pos = np.array([0.9 if "good" in t.lower() else 0.2 for t in texts])
        return {
            "label": np.array(["POSITIVE" if p > 0.5 else "NEGATIVE" for p in pos]),
            "scores": np.stack([pos, 1 - pos], axis=1),
        }

    return predict


def _fake_tagger():
    """A made-up stand-in for a token tagger: capitalised words are PERSON tokens."""

    def predict(texts: np.ndarray) -> dict:
        begins, ends, tags = [], [], []
        for t in texts:
            b, e, g, pos, prev = [], [], [], 0, False
            for word in t.split(" "):
                cap = word[:1].isupper()
                b.append(pos)
                e.append(pos + len(word) - 1)
                g.append(("I-PERSON" if prev else "B-PERSON") if cap else "O")
                prev = cap
                pos += len(word) + 1
            begins.append(np.array(b, dtype=np.int32))
            ends.append(np.array(e, dtype=np.int32))
            tags.append(np.array(g))
        return {"begins": begins, "ends": ends, "tags": tags}

    return predict


def test_model_sentiment_feeds_the_vote(spark):
    texts = spark.createDataFrame(
        [("world", "u", 1, 1, "title", "A good day for all"), ("world", "u", 1, 2, "description", "Bad news again today")],
        "category string, url string, link_id long, text_id long, text_type string, text string",
    )
    scored = score_with_model(texts, _fake_sentiment, batch_size=2)
    assert {r.text_id: r.label for r in scored.collect()} == {1: "POSITIVE", 2: "NEGATIVE"}
    assert st.article_sentiment(scored).first().sentiment == "pos"


def test_model_tags_chunk_into_spans(spark):
    titles = spark.createDataFrame([(7, "Ann Lee met Bo today")], "text_id long, text string")
    tagged = tag_with_model(titles, _fake_tagger).withColumn("output_id", F.col("text_id")).withColumn("task", F.lit("ner"))
    spans = en.chunk_entities(tagged).orderBy("span_pos").collect()
    assert [(s.entity_name, s.entity_type) for s in spans] == [("Ann Lee", "PERSON"), ("Bo", "PERSON")]

import random

from tests.llm.samples import sentences
from tidings.llm.toxicity import fit_toxicity, score_toxicity

NAMES = "doc_id long, text string, lang string"


def test_held_out_texts_are_told_apart(spark):
    """Made-up insults, some of them inflected, mark the toxic texts."""
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        words = sentences(i, draw.randrange(20, 120), 300).split()
        if toxic := i % 4 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(["Blarg!", "zonkish,", f"grumfle{draw.choice('abcdef')}"]))
        rows.append((i, " ".join(words), "ab"[i % 2]))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, NAMES)
    model = fit_toxicity(docs, spark.createDataFrame(labels[:600] + [(0, 1), (700, None), (None, 1)], "doc_id long, toxic int"))
    assert set(model.thresholds) == {"a", "b"} or set(model.thresholds) == {"a"}
    scored = score_toxicity(docs, model).filter("doc_id >= 600").collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    assert right >= 0.95 * len(scored)
    assert all(0 <= r.score <= 1 for r in scored)


def test_every_labelled_text_is_learnt_from(spark):
    """The made-up insult of each language is learnt, however few texts training begins with."""
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(6000):
        words = sentences(i, 30, 300).split()
        if toxic := i % 4 == 0:
            words.insert(draw.randrange(len(words)), f"blarg{i % 400}x")
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs, marks = spark.createDataFrame(rows, NAMES), spark.createDataFrame(labels, "doc_id long, toxic int")
    few = fit_toxicity(docs, marks, 50)
    # Each insult is in 15 texts, but in few of the first 50 or none.
    assert few.network.known.sum() == fit_toxicity(docs, marks).network.known.sum()
    scored = score_toxicity(docs, few).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 0.95 * len(scored)


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a text", "a"), (2, None, None)], NAMES)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {round(r.score, 6) for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()} == {0.0}
    ones = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert {round(r.score, 6) for r in score_toxicity(docs, fit_toxicity(docs, ones)).collect()} == {1.0}

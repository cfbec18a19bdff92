"""Toxicity scores from a classifier trained on labelled documents."""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.frames import with_results
from tidings.llm.text_cnn import LEAST_TEXTS, ROWS, SIZE, TextCNN, sigmoid, texts_with
from tidings.operators.util import broadcast_if_small
from tidings.session import materialize

#: Labelled texts that training begins with, in one place; it goes on with all others in parallel.
FIRST_TEXTS = 6400
#: Tasks that training goes on in at most. Each sends what it changed, so this bounds what is averaged.
TASKS = 64
#: A language needs so many calibration rows of each label for a threshold of its own.
LEAST_ROWS = 10


@dataclass
class ToxicityModel:
    network: TextCNN
    #: The score from which a text of each language counts as toxic; 0.5 for others.
    thresholds: dict[str, float] = field(default_factory=dict)


def _threshold(scores: np.ndarray, ones: np.ndarray, texts: np.ndarray) -> float:
    """The score between two neighbours that gives the best balance of precision and recall.

    ``texts`` have each of the scores, and ``ones`` of them the label 1.
    """
    order = np.argsort(-scores, kind="stable")
    best = int(np.argmax(2 * np.cumsum(ones[order]) / (np.cumsum(texts[order]) + ones.sum())))
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float(scores[order[best]] + below) / 2


def _known_rows(rows: DataFrame) -> np.ndarray:
    """Which hashed rows enough texts of ``rows`` hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS, np.int64)
        for batch in batches:
            total += texts_with(batch["text"].to_pylist())
        held = np.flatnonzero(total)
        yield pa.record_batch({"row": held, "texts": total[held]})

    counts = rows.select("text").mapInArrow(count, "row long, texts long").groupBy("row").agg(F.sum("texts").alias("texts"))
    known = np.zeros(ROWS, bool)
    known[[r.row for r in counts.filter(F.col("texts") >= LEAST_TEXTS).select("row").collect()]] = True
    return known


def _go_on(network: TextCNN, rows: DataFrame, tasks: int) -> None:
    """Train ``network`` on every text of ``rows`` once.

    Each task goes on from the network by itself, and the network takes the mean of their changes. A word
    that only some tasks met takes the mean of theirs.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(network)
        for batch in batches:
            if batch.num_rows:
                own.fit(batch["text"].to_pylist(), batch["toxic"].to_numpy().astype(np.float32))
        change = own.values() - network.values()
        changed = np.flatnonzero(change.any(axis=1))
        yield pa.record_batch({"row": changed} | {f"c{i}": change[changed, i] for i in range(SIZE)})

    columns = [f"c{i}" for i in range(SIZE)]
    # In the order of a hash, neighbours in the table are no neighbours in training.
    dealt = rows.repartition(tasks, "doc_id").sortWithinPartitions("place", "toxic", "text").select("text", "toxic")
    changes = dealt.mapInArrow(learn, "row long, " + ", ".join(f"{c} float" for c in columns))
    mean = changes.groupBy("row").agg(*(F.avg(c).cast("float").alias(c) for c in columns)).toArrow()
    if mean.num_rows:
        network.add(mean["row"].to_numpy(), np.stack([mean[c].to_numpy() for c in columns], axis=1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, first_texts: int = FIRST_TEXTS) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic``) of ``docs`` (``doc_id``, ``text``, ``lang``).

    All labelled rows take part with their whole texts. A fifth of them, chosen by a hash of their id, only
    calibrates: it maps scores to probabilities, and sets a threshold for each language. Training begins
    with about ``first_texts`` of the others and goes on with the rest in parallel. Rows without a label of 0 or 1 are
    left out; a null text is empty. With training labels of one kind only, every text gets the share of
    label 1 among all rows, and without any 0.
    """
    marked = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).distinct()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
    # Several passes follow, so the labelled texts are brought together once.
    rows = materialize(texts.join(broadcast_if_small(marked), "doc_id").withColumn("place", F.xxhash64("doc_id")))
    apart = F.pmod("place", F.lit(5)) == 4
    sizes = {(r.apart, r.toxic): r["count"] for r in rows.groupBy(apart.alias("apart"), "toxic").count().collect()}
    ones, zeros = sizes.get((False, 1), 0), sizes.get((False, 0), 0)
    model = ToxicityModel(TextCNN())
    network = model.network
    if min(ones, zeros) == 0:
        share = (ones + sizes.get((True, 1), 0)) / max(sum(sizes.values()), 1)
        share = min(max(share, 1e-12), 1 - 1e-12)
        network.scale, network.shift = 0.0, math.log(share / (1 - share))
        return model

    training = rows.filter(~apart)
    network.keep(_known_rows(training))
    last = training.select("place").orderBy("place").limit(first_texts).agg(F.max("place")).first()[0]
    first = training.filter(F.col("place") <= last).select("place", "toxic", "text").collect()
    first.sort()
    network.fit([bytes(r.text) for r in first], np.array([r.toxic for r in first], np.float32), steps=400)
    if rest := ones + zeros - len(first):
        _go_on(network, training.filter(F.col("place") > last), min(TASKS, math.ceil(rest / first_texts)))

    def log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(network.log_odds(batch.to_pylist()), pa.float64())

    # Texts are counted by language and log odds in hundredths, so what is collected does not grow with them.
    found = rows.filter(apart).select("lang", "toxic", F.round(F.arrow_udf(log_odds, "double")("text"), 2).alias("raw"))
    check = found.groupBy("lang", "raw").agg(F.sum("toxic").alias("ones"), F.count("*").alias("texts")).orderBy("lang", "raw").toPandas()
    if len(check):
        raw, ones, texts = (check[c].to_numpy(float) for c in ("raw", "ones", "texts"))
        network.calibrate(raw, ones, texts)
        scores = sigmoid(network.scale * raw + network.shift)
        for language, at in check.groupby("lang").indices.items():
            if min(ones[at].sum(), (texts - ones)[at].sum()) >= LEAST_ROWS:
                model.thresholds[str(language)] = _threshold(scores[at], ones[at], texts[at])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (``text``, ``lang``) from 0 to 1.

    Returns the columns of ``docs`` plus ``score``, which depends on the text alone, and ``toxic``,
    whether the score reaches the threshold of the document's language; they replace columns of
    those names. A null text is scored as an empty one; repeated rows get equal scores.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.network.score(texts.to_pylist()), pa.float64())

    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.withColumn("score", F.arrow_udf(score, "double")(F.col("doc.text").cast("binary")))
    threshold = F.lit(0.5)
    for language, own in sorted(model.thresholds.items()):
        threshold = F.when(F.col("doc.lang") == language, own).otherwise(threshold)
    return with_results(rows, "doc", docs.columns, {"score": F.col("score"), "toxic": F.col("score") >= threshold})

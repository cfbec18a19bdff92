"""Model backends: plug a pretrained classifier or tagger into the analysis.

A backend is a ``make_predict_fn`` in the sense of ``pyspark.ml.functions.
predict_batch_udf``: called once per Python worker to load the model, it returns a
function from a NumPy array of texts to per-text outputs (class scores as a
``(batch, classes)`` array). Spark feeds it Arrow batches, so the model is loaded
once per worker or task and applied to whole batches, never per row.

The sentiment backend's outputs replace the lexicon's annotation: one ``label`` and
a ``scores`` array of class probabilities per text. The tagger backend's outputs
are per-token IOB tags with their character offsets, which ``chunk_entities`` turns
into spans. Texts are cut to the model's input cap by the backend itself (the
production sentiment model reads at most 512 tokens).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

SENTIMENT_OUTPUT = StructType([
    StructField("label", StringType()),
    StructField("scores", ArrayType(DoubleType())),
])


def score_with_model(
    texts: DataFrame, make_predict_fn: Callable[[], Callable[[np.ndarray], dict]], batch_size: int = 64
) -> DataFrame:
    """Annotate each text with a model's label and class scores.

    Adds ``begin`` 0 and ``end`` (inclusive) like the lexicon backend, so the vote,
    label mapping and report apply unchanged.
    """
    predict = predict_batch_udf(make_predict_fn, return_type=SENTIMENT_OUTPUT, batch_size=batch_size)
    return texts.withColumn("_p", predict(F.col("text"))).select(
        "*",
        F.lit(0).alias("begin"),
        (F.length("text") - 1).alias("end"),
        F.col("_p")["label"].alias("label"),
        F.array_max(F.col("_p")["scores"]).alias("score"),
        F.col("_p")["scores"].alias("scores"),
    ).drop("_p")


ANNOTATIONS = ArrayType(StructType([
    StructField("begin", IntegerType()),
    StructField("end", IntegerType()),
    StructField("result", StringType()),
    StructField("scores", ArrayType(StructType([StructField("label", StringType()), StructField("score", DoubleType())]))),
]))


def tag_with_model(titles: DataFrame, make_predict_fn: Callable[[], Callable[[np.ndarray], dict]]) -> DataFrame:
    """Per-token IOB tags of each title, in the annotation layout ``chunk_entities`` reads.

    Token counts differ per title, so this runs as ``mapInPandas``: the model is
    loaded once per task and applied to each Arrow batch of titles.
    """
    schema = StructType(titles.schema.fields + [StructField("annotations", ANNOTATIONS)])

    def run(batches):
        predict = make_predict_fn()
        for batch in batches:
            out = predict(batch["text"].to_numpy())
            batch = batch.copy()
            batch["annotations"] = [
                [{"begin": int(b), "end": int(e), "result": str(t), "scores": None} for b, e, t in zip(bs, es, ts)]
                for bs, es, ts in zip(out["begins"], out["ends"], out["tags"])
            ]
            yield batch

    return titles.mapInPandas(run, schema)

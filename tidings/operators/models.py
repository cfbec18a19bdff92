"""Sentiment model trials and trained classifiers.

Model comparison reads raw outputs of candidate models over hand-labelled
sentences. The trained classifiers are MLlib pipelines fitted on the executors; a
fitted model is applied with ``transform``, so scoring a large table is a map-only
stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window

from tidings.session import new_run_dir
from pyspark.sql import functions as F

NEUTRAL_THRESHOLD = 0.7


def confidence_by_label(labelled: DataFrame) -> DataFrame:
    """Annotation count and mean confidence per (model, text_id, label)."""
    return labelled.groupBy("model", "text_id", "label").agg(
        F.count(F.lit(1)).alias("annotations"), F.avg("confidence").alias("avg_confidence")
    )


def predictions(labelled: DataFrame) -> DataFrame:
    """Each model's prediction per text: its most frequent label, ties alphabetical."""
    counts = labelled.groupBy("model", "text_id", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("model", "text_id").agg(
        F.min_by("label", F.struct((-F.col("n")).alias("neg_n"), F.col("label"))).alias("prediction")
    )


def compare_models(labelled: DataFrame, gold: DataFrame) -> DataFrame:
    """Correct predictions out of the gold texts each model predicted, and label skew.

    A model that predicted no gold text has a row of zeros.
    """
    known = gold.where(F.col("actual").isNotNull()).select("text_id", "actual")
    joined = predictions(labelled).join(known, "text_id", "left")
    known = F.col("actual").isNotNull()
    correct = F.array_contains(F.split(F.col("actual"), "/"), F.col("prediction"))
    return joined.groupBy("model").agg(
        F.count_if(known).alias("texts"),
        F.count_if(known & correct).alias("correct"),
        F.count_if(known & (F.col("prediction") == "pos")).alias("pos_predictions"),
        F.count_if(known & (F.col("prediction") == "neg")).alias("neg_predictions"),
        F.count_if(known & ~F.col("prediction").isin("pos", "neg")).alias("other_predictions"),
    )


def model_selection(compared: DataFrame) -> DataFrame:
    """Models ranked by accuracy (nulls last), then name; one row per model.

    The ranking window covers the per-model summary, whose size is the number of
    candidate models, not the data.
    """
    accuracy = F.when(F.col("texts") > 0, F.col("correct").cast("double") / F.col("texts"))
    scored = compared.select("model", "texts", "correct", accuracy.alias("accuracy"))
    w = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("model").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def classify_embeddings(
    embeddings: DataFrame, is_training, threshold: float = NEUTRAL_THRESHOLD, seed: int = 7
) -> DataFrame:
    """Train a logistic regression on embedding vectors and label the other rows.

    ``is_training`` is a boolean column choosing the training rows. Predictions
    below ``threshold`` probability are called ``neutral``.
    """
    usable = embeddings.where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    feats = usable.select("vec_id", array_to_vector("embedding").alias("features"), F.col("label").cast("double").alias("y"), is_training.alias("_train"))
    train = feats.where("_train")
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=200, regParam=0.01, family="multinomial").fit(train)
    scoring = embeddings.where(~is_training & F.col("embedding").isNotNull()).select(
        "vec_id", array_to_vector("embedding").alias("features")
    )
    scored = model.transform(scoring)
    probability = F.array_max(vector_to_array("probability"))
    return scored.select(
        "vec_id",
        F.col("prediction").cast("int").alias("predicted"),
        probability.alias("probability"),
    ).withColumn(
        "final_label",
        F.when(F.col("probability") < threshold, F.lit("neutral")).otherwise(F.col("predicted").cast("string")),
    )


def training_accuracy(embeddings: DataFrame, is_training) -> float:
    """Accuracy of the embedding classifier on its own training rows (a fit check)."""
    usable = embeddings.where(F.col("embedding").isNotNull() & F.col("label").isNotNull() & is_training)
    feats = usable.select(array_to_vector("embedding").alias("features"), F.col("label").cast("double").alias("y"))
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=200, regParam=0.01, family="multinomial").fit(feats)
    out = model.transform(feats)
    return out.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]


def text_classifier(label_col: str = "target", min_doc_freq: float = 2.0) -> Pipeline:
    """Words seen in at least ``min_doc_freq`` training texts, as binary counts, into naive Bayes.

    Rare words (names, filler) are dropped from the vocabulary, which keeps the model
    from memorising them; the vocabulary is bounded by ``CountVectorizer``'s size cap.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
            CountVectorizer(inputCol="_words", outputCol="features", minDF=min_doc_freq, binary=True),
            StringIndexer(inputCol=label_col, outputCol="_y", stringOrderType="alphabetAsc"),
            NaiveBayes(featuresCol="features", labelCol="_y", smoothing=1.0),
        ]
    )


def with_labels(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Map predicted indices back to the training labels."""
    labels = model.stages[-2].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels).transform(scored)


def fit_save_reload(train: DataFrame, label_col: str = "target") -> tuple[PipelineModel, PipelineModel, str]:
    """Fit the text classifier, save it in a new folder of this run, and load it back.

    The model is saved twice to that folder, the second save replacing the first, so
    replacing a saved copy is exercised on every run; only this run's own copy is
    ever replaced. Returns the fitted model, the reloaded one and the folder.
    """
    fitted = text_classifier(label_col).fit(train)
    path = new_run_dir(train.sparkSession, "text_classifier")
    fitted.write().save(path)
    fitted.write().overwrite().save(path)
    return fitted, PipelineModel.load(path), path


def binary_sentiment(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Label and probability of that label for each text, from a fitted binary model."""
    scored = with_labels(model, model.transform(texts))
    return scored.select(
        "*", F.array_max(vector_to_array("probability")).alias("label_probability")
    ).drop("_words", "features", "rawPrediction", "probability", "prediction")

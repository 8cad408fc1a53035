"""A text classifier over hashed words, trained and applied by Spark's machine-learning library."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def predict_label(rows: DataFrame, label: str, learn: str, n_features: int = 1 << 16) -> DataFrame:
    """Adds ``predicted``: the label that the ``words`` of a row make most likely.

    Only rows where the boolean column ``learn`` is true and the label is not null are learned from. Each
    step of the training is one aggregation over them; what reaches the driver is one number for each
    label and feature, whatever the number of rows. Without rows to learn from, ``predicted`` is null.
    """
    known = rows.where(F.col(learn) & F.col(label).isNotNull())
    labels = [row[0] for row in known.select(label).distinct().orderBy(label).collect()]
    if len(labels) < 2:
        return rows.withColumn("predicted", F.lit(labels[0] if labels else None).cast("string"))
    names = F.array(*map(F.lit, labels))
    hashed = HashingTF(numFeatures=n_features, inputCol="words", outputCol="_features")
    number = (F.array_position(names, F.col(label)) - 1).cast("double").alias("_label")
    learner = LogisticRegression(regParam=0.05, maxIter=50, featuresCol="_features", labelCol="_label", predictionCol="_predicted", probabilityCol="", rawPredictionCol="")
    model = learner.fit(hashed.transform(known.select("words", number)))
    guessed = model.transform(hashed.transform(rows))
    return guessed.withColumn("predicted", F.get(names, F.col("_predicted").cast("int"))).drop("_features", "_predicted")

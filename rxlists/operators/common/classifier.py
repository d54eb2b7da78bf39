"""Naive Bayes classification of count vectors."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, arrays_zip, col, lit

MAX_LABELS = 2000
SMOOTHING = 0.05


def score_labels(examples: DataFrame, label_col: str) -> DataFrame:
    """Fit a model that predicts ``label_col`` from ``features``, then score all rows.

    Trains on the rows whose ``subset`` is ``train``. Adds ``scores``, an array with the
    log-likelihood ``score`` of each ``label`` seen in training. The model has one weight per label
    and feature, regardless of row count. Training only sums integer counts, so it is deterministic.
    ``examples`` is scanned several times.
    """
    is_train = col("subset") == "train"
    label_rows = (
        examples.filter(is_train)
        .select(label_col)
        .distinct()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_rows) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    if not label_rows:
        empty_scores = array().cast("array<struct<score: double, label: string>>")
        return examples.withColumn("scores", empty_scores)

    labels = lit(sorted(row[0] for row in label_rows))
    label_index = (array_position(labels, col(label_col)) - 1).alias("label")
    model = NaiveBayes(smoothing=SMOOTHING, predictionCol="", probabilityCol="").fit(
        examples.filter(is_train).select("features", label_index)
    )
    scores = arrays_zip(
        vector_to_array(col("rawPrediction")).alias("score"), labels.alias("label")
    )
    return model.transform(examples).select(*examples.columns, scores.alias("scores"))

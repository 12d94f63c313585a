"""A quality classifier: an additive model of lookup tables over surface text features.

Spark extracts features from a bounded sample of labelled texts, the model is fitted to the small feature matrix on the
driver, and the lookup tables are shipped with the tasks that score the corpus. Scoring requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from cohortcast.llm.additive_model import AdditiveModel, BoostingConfig
from cohortcast.llm.text_features import FEATURES, extract_features


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    boosting: BoostingConfig = BoostingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> AdditiveModel:
    """Train a binary classifier on the text alone. The model's feature indices refer to `FEATURES`.

    At most `max_examples` labelled documents are used, sampled by key hash. Null keys, labels other than 0 and 1, keys
    with conflicting labels and labels without a document are ignored, and duplicate keys count once. With no training
    examples, every text scores 0.5.
    """
    texts = documents.select(col(key).alias("id"), col(text).alias("text"))
    valid_labels = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("mark")
    ).filter("mark IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(avg("mark").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample = (
        consistent_labels.join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )

    def featurize(column: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_features(column)], pa.binary()
        )

    examples = texts.join(broadcast(sample), "id").withColumn(
        "values", arrow_udf(featurize, "binary")("text")
    )
    rows = sorted(examples.groupBy("id", "label").agg(F.min("values")).collect())
    feature_matrix = np.frombuffer(
        b"".join(row[2] for row in rows), np.float32
    ).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(
        feature_matrix, np.array([row["label"] for row in rows]), boosting
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the predicted probability that the full text has label 1. Null is scored as empty text."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_features(column)))

    return arrow_udf(score, "double")(text)


def score_quality(
    documents: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add or replace the `score` column. Each row's score depends only on its text."""
    return documents.withColumn("score", quality_score(text, model))


def filter_by_quality(
    documents: DataFrame,
    model: AdditiveModel,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the documents that score at least `min_score`, unchanged."""
    return documents.filter(quality_score(text, model) >= min_score)

"""Score document quality with boosted trees over text statistics.

The model is fitted on a bounded sample of labelled documents and is only a few kilobytes, so scoring
takes a single scan with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.boosting import BoostingConfig, Forest, fit_forest
from viewtally.llm.frames import doc_id, text_bytes
from viewtally.llm.tasks import map_texts
from viewtally.llm.text_statistics import STATISTICS, text_statistics

TRAINING_ROWS = 50_000
THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a model that predicts `labels.quality` (0 or 1, by `doc_id`) from `text`, on at most `training_rows` documents.

    Rows are sampled by a hash of the id, so the model does not depend on partitioning. Labels that are
    null or neither 0 nor 1, and rows with a null id, are ignored. Duplicate rows count once, and
    conflicting labels resolve to the lower one. With no training data, every score is 0.5.
    """
    targets = labels.select(doc_id(), F.col("quality").cast("double"))
    targets = targets.filter(F.col("quality").isin(0, 1)).join(
        docs.select(doc_id()), "doc_id", "left_semi"
    )
    targets = targets.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Downsample first so that each partition does not contribute a full-size sample to the global limit.
    id_hash = F.xxhash64("doc_id")
    downsampled = targets.filter(
        F.pmod(id_hash, F.lit(max(1, targets.count() // (2 * training_rows)))) == 0
    )
    sample = downsampled.orderBy(id_hash, "doc_id").limit(training_rows)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            text_statistics(texts).ravel(), len(STATISTICS)
        )

    texts = docs.select(doc_id(), text_bytes().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    statistics = map_texts(
        docs.sparkSession, F.col("text"), extract_features, "array<float>"
    ).alias("statistics")
    examples = texts.select("doc_id", "quality", statistics).distinct()
    table = (
        examples.orderBy(id_hash, "doc_id", "statistics").limit(training_rows).toArrow()
    )
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(
        features.astype(np.float64), table["quality"].to_numpy(), boosting
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add or replace the `score` column: the probability, from 0 to 1, that a row's `text` is high quality.

    The score depends only on the full text, so duplicate texts get the same score. Null text is scored as empty.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose score is at least `threshold`."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: Forest) -> Column:
    def predict(texts: pa.Array) -> np.ndarray:
        return model.probabilities(text_statistics(texts))

    return map_texts(docs.sparkSession, text_bytes(), predict, "double")

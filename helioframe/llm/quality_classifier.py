"""Train an ordinal quality classifier on a rated sample and use it to grade all documents.

A linear model over hashed features (``text_features``) scores each text, and ordered thresholds
(``cumulative_link``) convert the score into a probability for each grade.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.llm.cumulative_link import (
    TrainingExamples,
    fit_cumulative_link,
    sigmoid,
)
from helioframe.llm.frames import (
    limit_arrow_batch_size,
    text_or_empty,
    with_struct_fields,
)
from helioframe.llm.text_features import FEATURE_COUNT, extract_text_features
from helioframe.llm.words import sizes_to_offsets, iter_text_batches

MAX_EXAMPLES = 10_000
MAX_ENTRIES = 4_000_000


@dataclass(frozen=True)
class QualityGradeModel:
    """An ordinal model: the training ``grades`` in ascending order, ``thresholds`` between them, and sparse weights."""

    grades: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per grade."""
        weights = np.zeros(FEATURE_COUNT, np.float32)
        weights[self.features] = self.weights
        doc_indices, features = extract_text_features(texts, wanted=weights != 0)
        scores = np.bincount(doc_indices, weights[features], len(texts))
        return -np.diff(
            sigmoid(scores[:, None] - self.thresholds), axis=1, prepend=1, append=0
        )


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> QualityGradeModel:
    """Fit the model on a sample of ``ratings``, which assigns integer grades to ids in ``docs``.

    The sample is the first ``max_examples`` ratings in hash order, truncated to at most ``max_entries`` features
    in total. Only this sample is collected to the driver. The L1 regularization strength is ``penalty`` times the
    square root of the sample size, matching the growth of spurious correlations, with a minimum of 1.

    Ratings with a null id, a null grade or no matching document are ignored. Rows are deduplicated, and each distinct
    grade for a document is a separate example. Null text is treated as empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labels_df = ratings.select(
        F.col(id_col).alias("doc_id"), F.col(grade_col).cast("int").alias("grade")
    ).dropna()
    sort_keys = (F.xxhash64("doc_id"), "doc_id", "grade")
    sample_df = labels_df.distinct().orderBy(*sort_keys).limit(max_examples)
    texts_df = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    features_df = texts_df.join(F.broadcast(sample_df), "doc_id").select(
        "doc_id", "grade", _feature_lists().alias("features")
    )
    cumulative_entries = F.sum(F.size("features")).over(Window.orderBy(*sort_keys))
    table = (
        features_df.distinct()
        .withColumn("entries", cumulative_entries)
        .where(F.col("entries") <= max_entries)
        .toArrow()
    )

    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityGradeModel(grades, np.zeros(0, int), np.zeros(0), np.zeros(0))
    example_indices = np.repeat(
        np.arange(len(levels), dtype=np.int32),
        pc.list_value_length(table["features"]).to_numpy(),
    )
    examples = TrainingExamples(
        example_indices, pc.list_flatten(table["features"]).to_numpy(), levels
    )
    return QualityGradeModel(
        grades, *fit_cumulative_link(examples, max(penalty * math.sqrt(len(levels)), 1))
    )


def grade_documents(
    docs: DataFrame,
    model: QualityGradeModel,
    min_grade: int,
    min_probability: float = 2 / 3,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``expected_grade``, ``tail_probability`` and ``kept`` columns, without a shuffle.

    ``tail_probability`` is the probability of ``min_grade`` or higher, and ``kept`` is true if it is at least
    ``min_probability``. The default makes keeping a bad text twice as costly as dropping a good one. A model trained
    on a single grade always predicts it. A model with no grades returns null scores and marks every row as kept.

    A null or empty text has no features, so its grade depends only on the thresholds. Long texts are not truncated.
    All rows, including duplicates, retain their other columns, and empty input produces an empty result.
    """

    @F.arrow_udf("expected_grade double, tail_probability double")
    def predict_grades(texts: pa.Array) -> pa.Array:
        if len(model.grades):
            probabilities = np.concatenate(
                [model.chances(batch) for batch in iter_text_batches(texts)]
            )
            fields = [
                pa.array(probabilities @ model.grades),
                pa.array(probabilities @ (model.grades >= min_grade)),
            ]
        else:
            fields = [pa.nulls(len(texts), pa.float64())] * 2
        return pa.StructArray.from_arrays(
            fields, ["expected_grade", "tail_probability"]
        )

    limit_arrow_batch_size(docs.sparkSession)
    graded_df = with_struct_fields(docs, predict_grades(text_or_empty(text_col)))
    return graded_df.withColumn(
        "kept", F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    )


def _feature_lists() -> Column:
    @F.arrow_udf("array<int>")
    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        feature_arrays = []
        for batch in iter_text_batches(texts):
            doc_indices, features = extract_text_features(batch)
            offsets = pa.array(
                sizes_to_offsets(np.bincount(doc_indices, minlength=len(batch))),
                pa.int32(),
            )
            feature_arrays.append(
                pa.ListArray.from_arrays(
                    offsets,
                    features[np.argsort(doc_indices, kind="stable")].astype(np.int32),
                )
            )
        return pa.concat_arrays(feature_arrays)

    return extract_feature_lists("text")

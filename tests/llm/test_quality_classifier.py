import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.llm.cumulative_link import (
    TrainingExamples,
    fit_cumulative_link,
    max_log_count_ratios,
)
from helioframe.llm.quality_classifier import fit_grade_model, grade_documents
from helioframe.llm.queries import (
    CLEAN_GRADE,
    JUNK_GRADE,
    TOXIC_GRADE,
    corpus_grade_model,
    labels_to_grades,
)
from helioframe.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from helioframe.sources.tables import create_small_dataframe
from tests.llm.support import documents, with_clashing_columns


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    feature_matrix = rng.random((20_000, 12)) < 0.3
    weights = np.array([2.0, -1.5, 1.0, *[0.0] * 9])
    thresholds = np.array([-1.0, 0.5, 2.0])
    levels = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    features, fitted_weights, fitted_thresholds = fit_cumulative_link(
        TrainingExamples(*np.nonzero(feature_matrix), levels), penalty=5.0
    )
    assert np.bincount(features, fitted_weights, 12) == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_grades_held_out_documents_accurately(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    grade = F.col("quality") + 1 - F.col("toxic")
    labels_df = read_corpus_table(spark, medium_dir, "labels").withColumn(
        "grade", grade
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_grade_model(docs, labels_df.where(~is_held_out))
    rows = (
        grade_documents(docs, model, min_grade=2)
        .join(labels_df.where(is_held_out), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.grade == 2]) >= 0.97
    assert np.mean([not row.kept for row in rows if row.grade < 2]) >= 0.85
    assert np.mean([abs(row.expected_grade - row.grade) for row in rows]) < 0.2


def test_model_trained_on_few_labels_generalizes_to_larger_corpus(spark, medium_dir):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    train_df = read_corpus_table(spark, medium_dir, "documents")
    test_df = read_corpus_table(spark, large_dir, "documents").join(
        train_df, "text", "left_anti"
    )
    labelled_df = test_df.join(
        labels_to_grades(read_corpus_table(spark, large_dir, "labels")), "doc_id"
    )
    graded_df = grade_documents(
        labelled_df, corpus_grade_model(spark, medium_dir), CLEAN_GRADE
    )
    retention_rates = dict(
        graded_df.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[CLEAN_GRADE] >= 0.99
    assert retention_rates[JUNK_GRADE] <= 0.03
    assert retention_rates[TOXIC_GRADE] <= 0.1


def test_toxic_label_maps_to_lowest_grade_regardless_of_quality(spark):
    labels = [
        (0, 1, 1),
        (1, 0, 1),
        (2, None, 1),
        (3, 0, 0),
        (4, 1, 0),
        (5, None, 0),
        (6, 1, None),
    ]
    grades = dict(
        labels_to_grades(
            create_small_dataframe(spark, labels, CORPUS_SCHEMAS["labels"])
        ).collect()
    )
    assert grades == dict(enumerate([0, 0, 0, 1, 2, None, None]))


def test_feature_shared_by_all_levels_has_zero_log_count_ratio():
    feature_matrix = np.array([[1, 1, 0], [1, 1, 0], [1, 0, 1], [1, 0, 1]])
    log_ratios = max_log_count_ratios(
        TrainingExamples(*np.nonzero(feature_matrix), np.array([0, 0, 1, 1]))
    )
    assert log_ratios == pytest.approx([0, np.log(3), np.log(3)])


def test_fits_only_thresholds_without_features():
    empty_indices = np.zeros(0, np.int32)
    features, weights, thresholds = fit_cumulative_link(
        TrainingExamples(empty_indices, empty_indices, np.array([0, 1, 1, 1])),
        penalty=1.0,
    )
    assert (len(features), len(weights)) == (0, 0)
    assert thresholds == pytest.approx([-np.log(3)])


def test_handles_edge_case_rows(spark):
    texts = [
        f"{'dreadful' if doc_id % 2 else 'fine'} text {doc_id}" for doc_id in range(40)
    ]
    grades = [(doc_id, 1 if doc_id % 2 else 5) for doc_id in range(40)]
    grades += [*grades[:3], (None, 1), (2, None), (99, 1), (40, 5)]
    labels_df = create_small_dataframe(spark, grades, "doc_id long, grade int")
    model = fit_grade_model(
        with_clashing_columns(documents(spark, [*texts, None]), "grade", "features"),
        labels_df,
    )
    assert model.grades.tolist() == [1, 5]

    edge_case_texts = [
        None,
        "",
        "fine",
        "fine",
        " ".join(map(str, range(100, 300_000))) + " Dreadful!",
    ]
    docs = with_clashing_columns(
        documents(spark, edge_case_texts, [None, 1, 2, 2, 3]),
        "kept",
        "record",
        "expected_grade",
    )
    rows = grade_documents(docs, model, min_grade=3).collect()
    assert rows[0].expected_grade == rows[1].expected_grade
    assert [row.kept for row in rows[2:]] == [True, True, False]
    assert all(
        row.expected_grade == pytest.approx(1 + 4 * row.tail_probability)
        for row in rows
    )
    assert {row.record for row in rows} == {"theirs"}
    assert grade_documents(docs.limit(0), model, min_grade=3).collect() == []


@pytest.mark.parametrize(
    ("grades", "expected"), [([], (None, None, True)), ([(0, 1)], (1.0, 0.0, False))]
)
def test_handles_insufficient_labels(spark, grades, expected):
    docs = documents(spark, ["some text"])
    model = fit_grade_model(
        docs, create_small_dataframe(spark, grades, "doc_id long, grade int")
    )
    assert tuple(grade_documents(docs, model, min_grade=2).first()[2:]) == expected

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm.quality import (
    FourierFeatures,
    QualityModel,
    classify,
    fit_isotonic_regression,
    with_statistics,
)
from hourcast.llm.text_statistics import STATISTICS, describe
from tests.llm.corpus import assert_input_rows_preserved, junk, prose, has_shuffle
from tests.support.stopping import fail_first_task_attempt


@pytest.fixture(scope="module")
def examples(spark, stored):
    rng = random.Random(0)
    rows = [
        (n, (junk if n % 4 == 0 else prose)(n, rng.randint(30, 400)), int(n % 4 > 0))
        for n in range(900)
    ]
    return stored(
        with_statistics(
            spark.createDataFrame(rows, "doc_id long, text string, label int")
        )
    )


@pytest.fixture(scope="module")
def model(examples):
    return QualityModel.fit(examples.where("doc_id < 600"))


def test_classifies_held_out_texts_accurately(examples, model):
    scored_pdf = classify(examples.where("doc_id >= 600"), model).toPandas()
    assert (scored_pdf.predicted == scored_pdf.label).mean() >= 0.98
    assert (
        scored_pdf.predicted == (scored_pdf.score >= 0.5)
    ).all() and scored_pdf.score.between(0, 1).all()


def test_scores_are_calibrated_under_noisy_labels(examples):
    should_flip = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    noisy_df = examples.withColumn(
        "label", F.when(should_flip, 1 - F.col("label")).otherwise(F.col("label"))
    )
    scored_pdf = classify(
        examples.where("doc_id >= 600"),
        QualityModel.fit(noisy_df.where("doc_id < 600")),
    ).toPandas()
    assert scored_pdf.groupby("label").score.mean().tolist() == pytest.approx(
        [0.2, 0.8], abs=0.12
    )


def test_aggregated_normal_equations_give_global_ridge_solution(examples, model):
    train_df = examples.where("doc_id < 600")
    train_pdf = train_df.toPandas()
    features = model.features(np.stack(train_pdf.statistics))
    gradient = (
        features.T @ (features @ model.weights - train_pdf.label) + 0.01 * model.weights
    )
    assert np.abs(gradient).max() < 1e-6
    refitted_model = QualityModel.fit(fail_first_task_attempt(train_df.repartition(5)))
    np.testing.assert_allclose(refitted_model.weights, model.weights, atol=1e-6)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3)) * [1, 5, 1]
    features = FourierFeatures.draw(
        np.zeros(3), np.array([1, 5, 1]), 8000, 2.0, seed=1
    )(points)
    squared_distances = np.square((points[:, None] - points) / [1, 5, 1]).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T - 1, np.exp(-squared_distances / 8), atol=0.03
    )


def test_isotonic_regression_matches_max_min_formula():
    labels = (np.random.default_rng(0).random(40) < np.linspace(0, 1, 40)).astype(float)
    scores, levels = fit_isotonic_regression(
        np.column_stack([np.ones(40), np.arange(40), labels])
    )
    expected_levels = {
        max(
            min(labels[start : end + 1].mean() for end in range(i, 40))
            for start in range(i + 1)
        )
        for i in range(40)
    }
    assert (
        levels.tolist() == pytest.approx(sorted(expected_levels))
        and (np.diff(scores) > 0).all()
    )


def test_statistics_match_hand_computed_values():
    actual = dict(zip(STATISTICS, np.square(describe(b"Go go 1#\nGo go 1#"))))
    expected = {
        "upper_case": 2 / 17,
        "symbols": 2 / 17,
        "repeated_words": 4 / 6,
        "repeated_word_triples": 1 / 6,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert actual["repeated_lines"] == pytest.approx(8 / 17) and not any(describe(b""))


def test_edge_case_row_scores_depend_only_on_text(odd_docs, no_docs, model):
    scored_df = classify(with_statistics(odd_docs), model)
    rows = scored_df.collect()
    assert_input_rows_preserved(rows, odd_docs, "statistics", "score", "predicted")
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert not has_shuffle(scored_df)
    assert classify(with_statistics(no_docs), model).collect() == []


@pytest.mark.parametrize(
    ("label", "score"), [(None, 0.5), (7, 0.5), (0, 0.0), (1, 1.0)]
)
def test_handles_missing_invalid_and_single_class_labels(examples, label, score):
    fitted_model = QualityModel.fit(
        examples.withColumn("label", F.lit(label).cast("int"))
    )
    assert classify(examples, fitted_model).select("score").distinct().collect() == [
        (score,)
    ]

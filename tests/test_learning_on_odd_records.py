"""Test the ML jobs on synthetic records with a known signal, missing values and unseen categories."""

import math
import random

import numpy as np
import pytest

from ledgerline.learning import queries

SCHEMA = ", ".join(
    [
        "record_id bigint",
        *(f"{name} string" for name in queries.TEXT_FEATURES),
        *(f"{name} double" for name in queries.NUMERIC_FEATURES),
        "death_event int, care_cost double",
    ]
)
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
LABELLED_COUNT = 400
UNLABELLED_COUNT = len(MISSING_VALUES)


def record(record_id, rng):
    """Generate a synthetic patient record. For labelled records, outcome and cost depend only on age."""
    age = rng.uniform(20, 90)
    numeric_features = {name: rng.random() for name in queries.NUMERIC_FEATURES}
    numeric_features |= {"age": age, "blood_urea": -3 * age, "smoking": 1.0}
    if record_id % 10 == 5:
        numeric_features["platelets"] = rng.choice(MISSING_VALUES)
    text_features = [
        rng.choice(["a", "A", "", "a.b`c"]),
        "only",
        rng.choice(["x", "y"] * 5 + [None]),
    ]
    if record_id < LABELLED_COUNT:
        return (
            record_id,
            *text_features,
            *numeric_features.values(),
            int(age > 70),
            100 * age,
        )
    return (
        record_id,
        "unseen",
        "only",
        "x",
        *numeric_features.values(),
        rng.choice([None, 2]),
        MISSING_VALUES[record_id - LABELLED_COUNT],
    )


@pytest.fixture
def odd_dir(table, folder_of):
    rng = random.Random(3)
    return folder_of(
        patient_records=table(
            SCHEMA,
            *(
                record(record_id, rng)
                for record_id in range(LABELLED_COUNT + UNLABELLED_COUNT)
            ),
        )
    )


def test_automl_classifier_learns_outcome(spark, odd_dir):
    result = queries.automl_classify(spark, odd_dir).toPandas()
    assert len(result) == LABELLED_COUNT
    assert result.holdout_f1[0] > 0.9


def test_automl_regressor_selects_linear_model_for_cost(spark, odd_dir):
    result = queries.automl_regress(spark, odd_dir).toPandas()
    assert np.isfinite(result.predicted).sum() == len(result) == LABELLED_COUNT
    assert (
        result.model_name[0].startswith("linear_regression")
        and result.holdout_r2[0] > 0.999
    )


def test_all_classifiers_exceed_accuracy_threshold(spark, odd_dir):
    result = queries.compare_classifiers(spark, odd_dir).toPandas()
    assert set(result.labelled_records) == {LABELLED_COUNT}
    assert result.accuracy.min() > 0.85


def test_linear_regression_recovers_cost_and_handles_unseen_levels(spark, odd_dir):
    result = queries.linear_regression(spark, odd_dir).toPandas()
    assert result.actual.isna().sum() == UNLABELLED_COUNT
    assert result.predicted.between(2000, 9000).all()
    np.testing.assert_allclose(
        result.dropna().predicted, result.dropna().actual, rtol=1e-6
    )


def test_random_forest_predicts_within_training_label_range(spark, odd_dir):
    result = (
        queries.random_forest(spark, odd_dir)
        .where("label_name = 'care_cost'")
        .toPandas()
    )
    train_labels = result[result.split == "train"].actual
    assert (
        result.predicted.between(train_labels.min(), train_labels.max()).sum()
        == len(result)
        == LABELLED_COUNT
    )


def test_saved_model_scores_records_with_missing_values_and_unseen_levels(
    spark, odd_dir
):
    result = queries.predict_with_saved_model(spark, odd_dir).toPandas()
    assert result.score.between(0, 1).sum() == LABELLED_COUNT + UNLABELLED_COUNT
    assert (result.predicted == result.death_event).mean() > 0.95

import json
import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerline.functions.values import deterministic_uniform
from ledgerline.learning import queries
from ledgerline.learning.halving import (
    count_candidates_per_round,
    expand_param_grid,
    search_hyperparameters,
)
from ledgerline.learning.models import Model
from ledgerline.learning.sampling import SEED, TEST_FRACTION
from tests.support import rows, read_stored_rows, values


@pytest.fixture
def boxed(spark):
    """Return points labelled 1 inside a square. Fitting them requires a depth-4 tree with small leaves."""
    points_df = spark.range(4000, numPartitions=2).selectExpr(
        "id", "id % 20 AS x", "pmod(xxhash64(id), 20) AS y"
    )
    return points_df.withColumn(
        "label", F.expr("int(x BETWEEN 4 AND 15 AND y BETWEEN 4 AND 15)")
    )


def test_halving_finds_best_params_at_lower_cost_than_grid_search(
    spark, boxed, tmp_path
):
    grid = {
        "decision_tree": {
            "maxDepth": [1, 2, 3, 4],
            "minWeightFractionPerNode": [0.4, 0.3, 0.0],
        }
    }
    best_model, trials_df = search_hyperparameters(
        boxed, ["x", "y"], "label", "id", grid
    )
    *search_trials, final_trial = sorted(trials_df.collect())
    assert json.loads(final_trial.settings) == {
        "kind": "decision_tree",
        "maxDepth": 4,
        "minWeightFractionPerNode": 0.0,
    }
    assert (final_trial.f1, final_trial.scored_on) == (1, "test")
    full_train_size = search_trials[-1].fitted_records
    assert sum(trial.fitted_records == full_train_size for trial in search_trials) == 2
    assert (
        sum(trial.fitted_records for trial in search_trials) < 12 * full_train_size / 2
    )
    best_model.save(spark, str(tmp_path))
    assert (
        Model.load(spark, str(tmp_path))
        .predict(boxed)
        .where("predicted != label")
        .isEmpty()
    )


def test_search_has_no_test_set_leakage(boxed):
    grid = {"logistic_regression": {"regParam": [0.0, 0.1], "maxIter": [5]}}
    is_test = deterministic_uniform(F.col("id"), SEED) < TEST_FRACTION
    corrupted_df = boxed.withColumn("x", F.when(is_test, 10**6).otherwise(F.col("x")))
    clean_result, corrupted_result = (
        search_hyperparameters(df, ["x", "y"], "label", "id", grid)
        for df in (boxed, corrupted_df)
    )
    assert rows(clean_result.trials)[:-1] == rows(corrupted_result.trials)[:-1]
    assert (
        clean_result.winner.problem.encoding.ranges
        == corrupted_result.winner.problem.encoding.ranges
    )


def test_models_remain_serializable_after_observation(spark, boxed):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    result = search_hyperparameters(
        boxed.limit(12),
        ["x"],
        "label",
        "id",
        {"logistic_regression": {"maxIter": [1, 2, 3, 4]}},
    )
    assert values(result.trials, "round_no") == [1, 1, 1, 1, 2, 2, 3]


def test_candidate_count_decreases_each_round():
    assert [count_candidates_per_round(size, 3) for size in (1, 3, 4, 12, 28)] == [
        [1],
        [3],
        [4, 2],
        [12, 4, 2],
        [28, 10, 4, 2],
    ]


@pytest.mark.parametrize(
    "grid", [{}, {"oracle": {}}, {"decision_tree": {"height": [1]}}]
)
def test_rejects_invalid_param_grid(spark, grid):
    with pytest.raises(ValueError):
        expand_param_grid(grid)


def test_search_job_promotes_top_third_of_candidates(spark, data_dir, setting):
    setting("spark.sql.codegen.fallback", "false")
    trials_pdf = queries.search_model_settings(spark, data_dir).toPandas()
    rounds = [round_pdf for _, round_pdf in trials_pdf.groupby("round_no")]
    for current_round, next_round in zip(rounds, rounds[1:]):
        top_candidates = current_round.sort_values(
            ["f1", "candidate_no"], ascending=[False, True]
        ).head(math.ceil(len(current_round) / 3))
        assert sorted(
            zip(top_candidates.candidate_no, top_candidates.settings)
        ) == sorted(zip(next_round.candidate_no, next_round.settings))
        assert current_round.fitted_records.max() < next_round.fitted_records.min()
    labelled_count = sum(
        row["death_event"] in (0, 1)
        for row in read_stored_rows(data_dir, "patient_records")
    )
    validation_count, test_count = (
        int(round_pdf[["tp", "fp", "fn", "tn"]].iloc[0].sum())
        for round_pdf in rounds[-2:]
    )
    assert (
        rounds[-2].fitted_records.iloc[0] + validation_count
        == rounds[-1].fitted_records.item()
        == labelled_count - test_count
    )
    assert (
        0.15 <= min(validation_count, test_count) / labelled_count
        and max(validation_count, test_count) / labelled_count <= 0.25
    )
    assert rounds[0].settings.nunique() == 18 and rounds[-1].f1.item() >= 0.6

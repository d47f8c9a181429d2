import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.learning import models, queries, sampling, selection, series
from ledgerline.learning.clusters import quantise
from ledgerline.learning.features import Encoding
from ledgerline.learning.knapsack import solve_knapsack
from ledgerline.learning.models import Problem, ModelSpec
from tests.support import assert_same_rows, rows, read_stored_rows, values


def f1(actual, predicted):
    return (
        2
        * ((actual == 1) & (predicted == 1)).sum()
        / ((actual == 1).sum() + (predicted == 1).sum())
    )


def r2(result):
    return 1 - ((result.actual - result.predicted) ** 2).mean() / result.actual.var(
        ddof=0
    )


def get_test_split(result):
    assert 0.15 < (result.split == "test").mean() < 0.25
    return result[result.split == "test"]


@pytest.fixture(scope="module")
def patients(data_dir):
    return pd.DataFrame(read_stored_rows(data_dir, "patient_records")).sort_values(
        "record_id"
    )


@pytest.fixture
def three_classes(spark):
    label = (
        F.when(F.col("id") < 100, "low")
        .when(F.col("id") < 200, "middle")
        .otherwise("high")
    )
    size = F.when(F.col("id") % 50 > 0, F.col("id") * 1.0).otherwise(float("nan"))
    return spark.range(300, numPartitions=2).withColumns(
        {"size": size, "twice": size * 2, "label": label}
    )


@pytest.fixture
def compiled_only(setting):
    """Disable codegen fallback so compilation errors fail the job instead of triggering interpreted execution."""
    setting("spark.sql.codegen.fallback", "false")


def test_automl_classifier_meets_holdout_f1_threshold(
    spark, data_dir, patients, compiled_only
):
    result = queries.automl_classify(spark, data_dir).toPandas()
    test = get_test_split(result)
    assert len(result) == patients.death_event.count()
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score > 0.5)).all()
    )
    assert list(result.holdout_f1.unique()) == [
        pytest.approx(f1(test.actual, test.predicted))
    ]
    assert result.holdout_f1[0] >= 0.6


def test_automl_regressor_meets_holdout_r2_threshold(
    spark, data_dir, patients, compiled_only
):
    result = queries.automl_regress(spark, data_dir).toPandas()
    test = get_test_split(result)
    assert (len(result), result.model_name.nunique()) == (patients.care_cost.count(), 1)
    assert result.holdout_mse[0] == pytest.approx(
        ((test.actual - test.predicted) ** 2).mean()
    )
    assert result.holdout_r2[0] == pytest.approx(r2(test))
    assert result.holdout_r2[0] >= 0.7


def test_model_selection_handles_multiclass_string_labels(three_classes):
    specs = [
        ModelSpec(kind)
        for kind in ("naive_bayes", "decision_tree", "gradient_boosting")
    ]
    best_model, leaderboard = selection.select_model(
        three_classes, ["size", "twice"], "label", "id", specs
    )
    assert values(best_model.problem.encoding.names(), "name") == ["size"]
    assert values(leaderboard, "model_name") == [
        "blend_of_decision_tree_and_naive_bayes",
        "decision_tree",
        "naive_bayes",
    ]
    assert best_model.predict(three_classes).where("predicted = label").count() > 270


def test_model_selection_drops_duplicate_binary_feature(spark):
    df = spark.range(200, numPartitions=2).selectExpr(
        "id", "id % 2 as flag", "id % 2 as same", "id % 2 as label"
    )
    best_model, _ = selection.select_model(
        df, ["flag", "same"], "label", "id", [ModelSpec("decision_tree")]
    )
    assert values(best_model.problem.encoding.names(), "name") == ["flag=1"]


def test_best_cross_validated_model_is_bagged(spark, data_dir, patients, compiled_only):
    result = queries.tune_and_bag_classifier(spark, data_dir).toPandas()
    test = get_test_split(result)
    train = result[result.split == "train"]
    assert (
        len(result) == patients.death_event.count()
        and test.fold_no.isna().all()
        and test.fold_scores.isna().all()
    )
    f1_by_fold = [
        [
            f1(fold.actual.to_numpy(), scores > 0.5)
            for scores in np.stack(fold.fold_scores).T
        ]
        for _, fold in train.groupby("fold_no")
    ]
    assert np.shape(f1_by_fold) == (3, 6) and set(result.winner_no) == {
        np.mean(f1_by_fold, axis=0).argmax() + 1
    }
    member_scores = np.stack(result.member_scores)
    assert len(np.unique(member_scores, axis=1).T) == 5 and np.allclose(
        member_scores.mean(axis=1), result.score
    )
    assert (result.predicted == (result.score > 0.5)).all() and f1(
        test.actual, test.predicted
    ) >= 0.6


def test_bootstrap_samples_match_input_size(spark):
    counts = np.array(
        values(sampling.with_bootstrap_counts(spark.range(2000), "id", 3), "copies")
    )
    assert counts.sum(axis=0).tolist() == [2000] * 3 and (
        counts == 0
    ).mean() == pytest.approx(1 / np.e, abs=0.03)


def test_classifiers_are_evaluated_on_same_test_split(spark, data_dir, patients):
    result = (
        queries.compare_classifiers(spark, data_dir)
        .toPandas()
        .sort_values("model_rank")
    )
    assert (
        list(result.model_rank) == [1, 2, 3, 4, 5]
        and result.accuracy.is_monotonic_decreasing
    )
    assert (result.tp + result.fn).nunique() == (result.fp + result.tn).nunique() == 1
    assert set(result.labelled_records) == {patients.death_event.count()}
    assert result.accuracy.min() >= 0.7 and result.accuracy.max() >= 0.77


def test_linear_regression_matches_numpy_least_squares(spark, data_dir, patients):
    complete_cases = patients.dropna(subset=queries.FEATURES)
    design_matrix = (
        pd.get_dummies(complete_cases[queries.FEATURES], drop_first=True)
        .assign(one=1)
        .to_numpy(float)
    )
    has_label = complete_cases.care_cost.notna()
    weights = np.linalg.lstsq(
        design_matrix[has_label], complete_cases.care_cost[has_label]
    )[0]
    result = (
        queries.linear_regression(spark, data_dir).toPandas().sort_values("record_id")
    )
    np.testing.assert_allclose(result.predicted, design_matrix @ weights, rtol=1e-8)
    assert result.train_r2.iloc[0] == pytest.approx(r2(result.dropna()))


def test_least_squares_handles_collinear_and_constant_features(spark):
    columns = {
        "twice": F.col("id") * 2,
        "flat": F.lit(1),
        "y": F.col("id") * 3 + F.col("id") % 2,
    }
    df = spark.range(50).withColumns(columns)
    features = ["id", "twice", "flat"]
    (model,) = models.train(
        df,
        Problem(features, "y", None, Encoding.fit(df, features)),
        [queries.LEAST_SQUARES_SPEC],
    )
    x = np.arange(50)
    expected = np.polyval(np.polyfit(x, x * 3 + x % 2, 1), x)
    np.testing.assert_allclose(
        values(model.predict(df), "predicted"), expected, rtol=1e-7
    )


def test_random_forest_infers_task_from_label(spark, data_dir):
    result = queries.random_forest(spark, data_dir).toPandas()
    outcome, cost = (
        get_test_split(result[result.label_name == label])
        for label in ("death_event", "care_cost")
    )
    assert (set(outcome.task), set(cost.task), set(outcome.predicted)) == (
        {"classification"},
        {"regression"},
        {0, 1},
    )
    assert (outcome.actual == outcome.predicted).mean() >= (
        outcome.actual == 0
    ).mean() + 0.03
    assert r2(cost) >= 0.5


def test_saved_model_scores_every_record(spark, data_dir, patients):
    result = queries.predict_with_saved_model(spark, data_dir).toPandas()
    assert result.score.between(0, 1).sum() == len(patients)
    assert f1(result.dropna().death_event, result.dropna().predicted) >= 0.6


def test_saved_blend_is_loaded_without_retraining(spark, three_classes, tmp_path):
    problem = Problem(
        ["size"],
        "label",
        ["high", "low", "middle"],
        Encoding.fit(three_classes, ["size"]),
    )
    specs = [
        ModelSpec("decision_tree"),
        ModelSpec("logistic_regression", {"maxIter": 5}),
    ]
    model_path = models.get_model_path(str(tmp_path), "label", ["size"], specs[0])
    trained = models.load_or_train(
        spark,
        model_path,
        lambda: models.blend(models.train(three_classes, problem, specs)),
    )
    loaded = models.load_or_train(
        spark, model_path, lambda: pytest.fail("trained again")
    )

    passthrough_cols = ["id", "twice", "label"]
    assert_same_rows(
        models.validate_and_predict(loaded, three_classes, passthrough_cols),
        rows(trained.predict(three_classes)),
    )
    with pytest.raises(ValueError, match="twice"):
        models.validate_and_predict(loaded, three_classes, ["id", "label"])
    with pytest.raises(ValueError, match="no records"):
        models.validate_and_predict(loaded, three_classes.limit(0), passthrough_cols)


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, data_dir):
    result = queries.forecast_next_close(spark, data_dir).toPandas()
    examples = queries.supervised_windows(spark, data_dir).toPandas()
    has_enough_history = examples.groupby("symbol").target.transform("size") >= 180 - 60
    assert len(result) == (has_enough_history & (examples.split == "test")).sum()
    mape = (
        result[["predicted", "previous_close"]]
        .sub(result.actual, axis=0)
        .abs()
        .div(result.actual, axis=0)
        .mean()
    )
    assert mape.predicted <= 1.1 * mape.previous_close


def test_saved_forecaster_predicts_alternating_series(spark, tmp_path):
    close = (F.col("id") % 2 + 10.0).alias("close")
    examples = series.build_supervised_windows(
        spark.range(101).select(
            F.lit("A").alias("symbol"), F.col("id").alias("bar_date"), close
        ),
        4,
    )
    assert values(examples.where("split = 'test'"), "bar_date") == list(range(80, 101))
    series.Forecaster.fit(examples.where("split = 'train'"), penalty=0.001).save(
        spark, str(tmp_path)
    )
    forecasts = series.Forecaster.load(spark, str(tmp_path)).predict(
        examples.where("split = 'test'")
    )
    assert (
        forecasts.agg(F.max(F.abs(F.col("predicted") - F.col("target")))).first()[0]
        < 0.05
    )


def assert_converged(result, vectors, num_clusters):
    centroids = {row.cluster_no: row.centre for row in result}
    assert sorted(centroids) == list(range(num_clusters))
    points = np.array([vectors[row[0]] for row in result], float)
    labels = np.array([row.cluster_no for row in result])
    distances = (
        (
            points[:, None]
            - np.array([centroids[cluster] for cluster in range(num_clusters)])
        )
        ** 2
    ).sum(axis=2)
    np.testing.assert_allclose(
        [row.squared_distance for row in result],
        distances[np.arange(len(labels)), labels],
    )
    np.testing.assert_allclose(
        [row.squared_distance for row in result], distances.min(axis=1)
    )
    next_inertia = sum(
        points[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
        for cluster in centroids
    )
    assert next_inertia >= 0.99 * distances.min(axis=1).sum()


def test_kmeans_converges_to_sixteen_clusters_on_stored_embeddings(spark, data_dir):
    vectors = {
        record["vec_id"]: record["embedding"]
        for record in read_stored_rows(data_dir, "embeddings")
    }
    result = queries.kmeans_quantise(spark, data_dir)
    assert_converged(result.collect(), vectors, 16)
    repartitioned_df = spark.read.parquet(f"{data_dir}/embeddings.parquet").repartition(
        3
    )
    assert_same_rows(quantise(repartitioned_df, "vec_id", "embedding"), rows(result))


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (5, 5), (17, 16)])
def test_quantise_handles_duplicate_and_invalid_vectors(table, distinct, clusters):
    valid = [[0.1, 0.1]] * 200 + [[0.1 * 30.0**power, 0.1] for power in range(distinct)]
    invalid = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    result = quantise(
        table("id int, vector array<double>", *enumerate(valid + invalid)),
        "id",
        "vector",
    ).collect()
    assert len(result) == len(valid)
    assert_converged(result, valid, clusters)


def test_knapsack_matches_brute_force(table, many_partitions):
    rng = random.Random(7)
    items = [
        (item_id % 12, item_id, rng.randint(1, 10), rng.randint(1, 9))
        for item_id in range(130)
    ]
    invalid_items = [
        (None, 900, 1, 9),
        (0, 901, 0, 9),
        (0, 902, 11, 99),
        (0, 903, 1, 0),
        (0, 904, None, 9),
        (99, 905, 1, None),
    ]
    df = table("owner int, id int, size int, worth int", *items, *invalid_items)
    result = solve_knapsack(df, "owner", "id", "size", "worth", 10).collect()
    assert len(result) == 12
    for owner, count, value, selected_ids, weight in result:
        owner_items = [item for item in items if item[0] == owner]
        subsets = (
            subset
            for size in range(len(owner_items) + 1)
            for subset in itertools.combinations(owner_items, size)
        )
        assert value == max(
            sum(item[3] for item in subset)
            for subset in subsets
            if sum(item[2] for item in subset) <= 10
        )
        assert (count, selected_ids) == (
            len(owner_items),
            [item[1] for item in owner_items if item[1] in selected_ids],
        )
        assert (
            sum(items[key][2] for key in selected_ids),
            sum(items[key][3] for key in selected_ids),
        ) == (weight, value)
        assert weight <= 10


def test_knapsack_per_rider_is_optimal(spark, data_dir):
    trips = defaultdict(dict)
    for trip in read_stored_rows(data_dir, "trips"):
        if (
            trip["rider_id"] is not None
            and 1 <= (trip["duration_s"] or 0) <= 3600
            and (trip["fare"] or 0) > 0
        ):
            trips[trip["rider_id"]][trip["id"]] = (
                trip["duration_s"],
                int(trip["fare"] * 100),
            )
    result = queries.knapsack_per_rider(spark, data_dir).collect()
    assert len(result) == len(trips)
    for rider, count, fare, selected_ids, duration in result:
        dp = np.zeros(3601, int)
        for seconds, cents in trips[rider].values():
            dp[seconds:] = np.maximum(dp[seconds:], dp[:-seconds] + cents)
        assert (count, fare * 100) == (len(trips[rider]), int(dp[-1]))
        assert (
            np.sum([trips[rider][key] for key in selected_ids], axis=0).tolist()
            == [duration, dp[-1]]
            and duration <= 3600
        )

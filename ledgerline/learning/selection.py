"""Model selection: cross-validate, ensemble and rank candidate models."""

import json
from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerline.functions.names import named
from ledgerline.learning import models, scores
from ledgerline.learning.features import (
    CATEGORY_LIMIT,
    Encoding,
    find_categorical_features,
    check_collinearity,
)
from ledgerline.learning.models import Model, Problem, ModelSpec
from ledgerline.learning.sampling import (
    NUM_FOLDS,
    assign_fold,
    with_oversampling_counts,
    with_bootstrap_counts,
)
from ledgerline.operators.schemas import columns_of_type, union_all
from ledgerline.session import run_concurrently, stored
from ledgerline.sources.tables import create_dataframe

METRICS = {"classification": "F1", "regression": "MSE"}
BLEND_SIZES = (2, 3)
TREE_CANDIDATES = (
    ModelSpec("decision_tree", {"maxDepth": 5, "minInstancesPerNode": 10}),
    ModelSpec("decision_tree", {"maxDepth": 8, "minInstancesPerNode": 10}),
    ModelSpec(
        "random_forest", {"numTrees": 20, "maxDepth": 5, "featureSubsetStrategy": "0.5"}
    ),
    ModelSpec(
        "random_forest", {"numTrees": 20, "maxDepth": 7, "featureSubsetStrategy": "0.5"}
    ),
    ModelSpec("gradient_boosting", {"maxIter": 10, "maxDepth": 2, "stepSize": 0.5}),
    ModelSpec("gradient_boosting", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.4}),
)
CANDIDATES = {
    "classification": (
        *(
            ModelSpec("logistic_regression", {"regParam": penalty})
            for penalty in (0.0001, 0.01)
        ),
        *TREE_CANDIDATES,
    ),
    "regression": (
        *(
            ModelSpec("linear_regression", {"regParam": penalty})
            for penalty in (0.0001, 1.0)
        ),
        *TREE_CANDIDATES,
    ),
}
# Base estimators only: random forests and gradient boosting are already ensembles.
BAGGING_CANDIDATES = (
    *(
        ModelSpec("logistic_regression", {"regParam": penalty})
        for penalty in (0.0001, 0.01, 0.1)
    ),
    *(
        ModelSpec("decision_tree", {"maxDepth": depth, "minInstancesPerNode": 10})
        for depth in (4, 6, 8)
    ),
)
BAGGING_ENSEMBLE_SIZE = 5
RANKING_CANDIDATES = (
    ModelSpec("logistic_regression", {"regParam": 0.001}),
    ModelSpec("decision_tree", {"maxDepth": 6, "minInstancesPerNode": 10}),
    ModelSpec("random_forest", {"numTrees": 20, "maxDepth": 7}),
    ModelSpec("gradient_boosting", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.4}),
    ModelSpec("support_vector", {"regParam": 0.01, "maxIter": 25}),
)
LEADERBOARD_SCHEMA = "model_name string, metric string, score double, model_rank int"
FOLD_SCHEMA = (
    "candidate_no int, kind string, settings string, fold_no int, score double"
)
RANKING_SCHEMA = "model_name string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, model_rank int"


class SelectionResult(NamedTuple):
    winner: Model
    leaderboard: DataFrame


class BaggingResult(NamedTuple):
    """A bagged ensemble, the best spec's 1-based index, and all candidates' fold scores and out-of-fold predictions."""

    ensemble: Model
    members: list[Model]
    winner_no: int
    fold_results: DataFrame
    answers: DataFrame


def select_model(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    specs: Sequence[ModelSpec] | None = None,
) -> SelectionResult:
    """Prepare features, cross-validate all candidates and blends of the top ones, and refit the best on all rows.

    Low-cardinality labels use classification, scored by F1; other labels use regression, scored by MSE.
    ``train_df`` must not contain test records.
    """
    problem = _prepare_problem(train_df, features, label)
    specs = [spec for spec in specs or CANDIDATES[problem.task] if spec.suits(problem)]
    cv = _CrossValidation(train_df, problem, key, specs)
    base_candidates = [[spec] for spec in specs]
    scored_candidates = list(zip(cv.mean_scores(base_candidates), base_candidates))

    best_by_kind = {}
    for _, (spec,) in _sort_by_score(scored_candidates, problem):
        best_by_kind.setdefault(spec.kind, spec)
    blends = [
        list(best_by_kind.values())[:size]
        for size in BLEND_SIZES
        if size <= len(best_by_kind)
    ]
    ranking = _sort_by_score(
        [*scored_candidates, *zip(cv.mean_scores(blends), blends)], problem
    )

    leaderboard = [
        (_ensemble_name(candidate), METRICS[problem.task], score, rank)
        for rank, (score, candidate) in enumerate(ranking, 1)
    ]
    best_model = replace(
        models.blend(models.train(cv.examples, problem, ranking[0][1])),
        name=leaderboard[0][0],
    )
    return SelectionResult(
        best_model,
        create_dataframe(train_df.sparkSession, leaderboard, LEADERBOARD_SCHEMA),
    )


def tune_and_bag(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    specs: Sequence[ModelSpec] = BAGGING_CANDIDATES,
    ensemble_size: int = BAGGING_ENSEMBLE_SIZE,
) -> BaggingResult:
    """Cross-validate classifiers of a 0/1 label, and refit the best on ``ensemble_size`` bootstrap samples of all rows.

    A record drawn several times is passed to the fit once, weighted by its count in the sample.
    """
    spark = train_df.sparkSession
    problem = replace(_prepare_problem(train_df, features, label), classes=[0, 1])
    cv = _CrossValidation(train_df, problem, key, specs)
    cv_predictions = stored(cv.answers([[spec] for spec in specs]), "held-out-answers")
    cv_scores = cv.scores(cv_predictions, len(specs))
    mean_scores = [fmean(fold_scores) for fold_scores in cv_scores]
    best_index = mean_scores.index(max(mean_scores))

    bootstrap_df = stored(
        with_bootstrap_counts(cv.examples, key, ensemble_size), "bootstrap"
    )

    def fit_member(index: int) -> Model:
        sample_df = bootstrap_df.withColumn("copies", F.col("copies")[index]).filter(
            "copies > 0"
        )
        return replace(
            models.train(sample_df, problem, [specs[best_index]], weight="copies")[0],
            name=f"member_{index}",
        )

    members = run_concurrently(spark, fit_member, range(ensemble_size))
    rows = [
        (candidate_no, spec.kind, json.dumps(dict(spec.parameters)), fold, score)
        for candidate_no, (spec, fold_scores) in enumerate(zip(specs, cv_scores), 1)
        for fold, score in enumerate(fold_scores, 1)
    ]
    ensemble = replace(models.blend(members), name=f"bag_of_{specs[best_index].name}")
    return BaggingResult(
        ensemble,
        members,
        best_index + 1,
        create_dataframe(spark, rows, FOLD_SCHEMA),
        cv_predictions,
    )


def rank_classifiers(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    specs: Sequence[ModelSpec] = RANKING_CANDIDATES,
) -> DataFrame:
    """Fit one classifier of each type on class-balanced training data, and rank them by test accuracy.

    The label must be 0 or 1. An oversampled record is passed to the fit once, weighted by its copy count.
    """
    problem = Problem(features, label, [0, 1], Encoding.fit(train_df, features))
    fitted_models = models.train(
        with_oversampling_counts(train_df, label, key), problem, specs, weight="copies"
    )
    metrics = scores.classification_metrics(named(label), F.col("answer.predicted"))
    results = scores.aggregate_metrics(
        models.predict_with_all(fitted_models, test_df), ["model_name"], metrics
    ).collect()
    kind_by_name = {spec.name: spec.kind for spec in specs}
    results.sort(
        key=lambda result: (-result["accuracy"], kind_by_name[result["model_name"]])
    )
    rows = [
        (
            kind_by_name[result["model_name"]],
            *(result[name] for name in ("tp", "fp", "fn", "tn", "accuracy")),
            rank,
        )
        for rank, result in enumerate(results, 1)
    ]
    return create_dataframe(train_df.sparkSession, rows, RANKING_SCHEMA)


def _prepare_problem(df: DataFrame, features: Sequence[str], label: str) -> Problem:
    classes = models.get_label_classes(df, label, CATEGORY_LIMIT - 1)
    categorical_features = find_categorical_features(df, features)
    numeric_features = [
        name for name in features if name in columns_of_type(df, NumericType)
    ]
    numeric_df = df.select(
        *map(named, numeric_features), models.encode_label(label, classes)
    )
    decisions = check_collinearity(numeric_df, numeric_features, "_label")
    dropped_features = {decision.feature for decision in decisions if not decision.kept}
    selected_features = [name for name in features if name not in dropped_features]
    return Problem(
        features,
        label,
        classes,
        Encoding.fit(df, selected_features, categorical_features),
    )


class _CrossValidation:
    """K-fold cross-validation that fits each spec once per held-out fold. A candidate is a list of specs to blend."""

    def __init__(
        self, df: DataFrame, problem: Problem, key: str, specs: Sequence[ModelSpec]
    ):
        self.examples = problem.examples(df, key)
        self.problem = problem
        self.key = key

        def fit_excluding_fold(fold: int) -> dict[str, Model]:
            fitted_models = models.train(
                self.examples.filter(assign_fold(key) != fold), problem, specs
            )
            return {model.name: model for model in fitted_models}

        self.fitted = run_concurrently(
            df.sparkSession, fit_excluding_fold, range(1, NUM_FOLDS + 1)
        )

    def answers(self, candidates: Sequence[Sequence[ModelSpec]]) -> DataFrame:
        """Return each record's ``fold_no``, with every candidate's out-of-fold prediction in ``answers``."""

        def predict_fold(fold: int, models_by_name: dict[str, Model]) -> DataFrame:
            blends = [
                models.blend([models_by_name[spec.name] for spec in candidate])
                for candidate in candidates
            ]
            predictions = models.with_predictions(
                blends, self.examples.filter(assign_fold(self.key) == fold)
            )
            return predictions.select(
                self.key,
                named(self.problem.label),
                F.lit(fold).alias("fold_no"),
                "answers",
            )

        return union_all(predict_fold(*entry) for entry in enumerate(self.fitted, 1))

    def scores(self, predictions: DataFrame, num_candidates: int) -> list[list[float]]:
        """Compute each candidate's score per fold in a single pass. Undefined scores default to 0."""
        exploded_df = predictions.select(
            "*", F.posexplode("answers").alias("_team", "answer")
        )
        score_lookup = {
            row[:2]: row[2]
            for row in exploded_df.groupBy("_team", "fold_no")
            .agg(_selection_metric(self.problem))
            .collect()
        }
        return [
            [score_lookup.get((index, fold)) or 0.0 for fold in range(1, NUM_FOLDS + 1)]
            for index in range(num_candidates)
        ]

    def mean_scores(self, candidates: Sequence[Sequence[ModelSpec]]) -> list[float]:
        return (
            [
                fmean(fold_scores)
                for fold_scores in self.scores(
                    self.answers(candidates), len(candidates)
                )
            ]
            if candidates
            else []
        )


def _ensemble_name(specs: Sequence[ModelSpec]) -> str:
    return "blend_of_" * (len(specs) > 1) + "_and_".join(spec.name for spec in specs)


def _sort_by_score(
    scored_candidates: list[tuple[float, list[ModelSpec]]], problem: Problem
) -> list[tuple[float, list[ModelSpec]]]:
    return sorted(
        scored_candidates,
        key=lambda entry: entry[0],
        reverse=METRICS[problem.task] == "F1",
    )


def _selection_metric(problem: Problem) -> Column:
    actual = named(problem.label)
    predicted = F.col("answer.predicted")
    if problem.classes is None:
        return scores.mean_squared_error(actual, predicted)
    # Binary problems treat the second class as positive; multiclass problems use macro-averaged F1.
    pos_labels = problem.classes[-1:] if len(problem.classes) <= 2 else problem.classes
    per_class_f1 = [
        F.coalesce(scores.f1_score(actual, predicted, pos_label), F.lit(0.0))
        for pos_label in pos_labels
    ]
    return sum(per_class_f1) / len(per_class_f1)

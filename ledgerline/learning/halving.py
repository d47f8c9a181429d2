"""Tune classifiers by successive halving grid search, training fewer candidates on more data in each round."""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import named
from ledgerline.functions.values import deterministic_uniform
from ledgerline.learning import models, scores
from ledgerline.learning.features import Encoding
from ledgerline.learning.models import Model, Problem, ModelSpec
from ledgerline.learning.sampling import SEED, TEST_FRACTION
from ledgerline.sources.tables import create_dataframe

# Maps each classifier type to the candidate values for each of its hyperparameters.
ParamGrid = Mapping[str, Mapping[str, Sequence]]

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
TRIAL_SCHEMA = (
    "round_no int, candidate_no int, settings string, fitted_records bigint, scored_on string, "
    "tp bigint, fp bigint, fn bigint, tn bigint, f1 double"
)


class SearchResult(NamedTuple):
    """The best model, refitted on all non-test records, and a trial log with one row per fit."""

    winner: Model
    trials: DataFrame


class _TrialResult(NamedTuple):
    tp: int = 0
    fp: int = 0
    fn: int = 0
    tn: int = 0

    @property
    def f1(self) -> float:
        return 2 * self.tp / max(2 * self.tp + self.fp + self.fn, 1)


def expand_param_grid(grid: ParamGrid) -> list[ModelSpec]:
    """Return a spec for every parameter combination, rejecting unknown model types and parameters before fitting."""
    specs = []
    for kind, param_values in grid.items():
        if kind not in models.CLASSIFIERS:
            raise ValueError(
                f"the kind of model must be one of {sorted(models.CLASSIFIERS)}, not {kind!r}"
            )
        estimator, builder = models.CLASSIFIERS[kind](), ParamGridBuilder()
        for name, values in param_values.items():
            if not estimator.hasParam(name):
                raise ValueError(f"{kind} has no parameter {name!r}")
            builder.addGrid(estimator.getParam(name), list(dict.fromkeys(values)))
        specs += (
            ModelSpec(kind, {param.name: value for param, value in params.items()})
            for params in builder.build()
        )
    if not specs:
        raise ValueError("the grid is empty")
    return specs


def count_candidates_per_round(n_candidates: int, factor: int) -> list[int]:
    """Return the number of candidates in each round, ending with the round that selects a single one."""
    counts = [n_candidates]
    while counts[-1] > factor:
        counts.append(math.ceil(counts[-1] / factor))
    return counts


def search_hyperparameters(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    key_col: str,
    grid: ParamGrid,
    factor: int = 3,
) -> SearchResult:
    """Find the hyperparameters with the best F1 for a 0/1 label, then refit and evaluate once on the test set.

    One fifth of the records is held out for validation and another for testing. Each round keeps the top
    ``1 / factor`` of candidates, breaking ties by grid order, and multiplies the training sample by ``factor``, so
    all rounds cost about the same. The records are encoded once for all rounds, and once for the refit.
    """
    if factor < 2:
        raise ValueError("the factor must be at least 2")
    candidates = dict(enumerate(expand_param_grid(grid), 1))
    candidate_counts = count_candidates_per_round(len(candidates), factor)
    trials = []

    def run_round(
        problem: Problem, train_df: DataFrame, holdout_df: DataFrame, split_name: str
    ) -> dict[int, Model]:
        """Fit and evaluate the remaining candidates, record their trials and return the models by descending F1."""
        fitted_models = dict(
            zip(candidates, models.train(train_df, problem, list(candidates.values())))
        )
        results = _evaluate_models(fitted_models, holdout_df)
        n_records = train_df.count()
        round_no = trials[-1][0] + 1 if trials else 1
        for candidate_no, result in results.items():
            settings = json.dumps(
                {
                    "kind": candidates[candidate_no].kind,
                    **candidates[candidate_no].parameters,
                }
            )
            trials.append(
                (
                    round_no,
                    candidate_no,
                    settings,
                    n_records,
                    split_name,
                    *result,
                    result.f1,
                )
            )
        return dict(
            sorted(
                fitted_models.items(),
                key=lambda entry: (-results[entry[0]].f1, entry[0]),
            )
        )

    def prepare_examples(
        train_df: DataFrame, input_df: DataFrame
    ) -> tuple[Problem, DataFrame]:
        problem = Problem(features, label_col, [0, 1], Encoding.fit(train_df, features))
        return problem, problem.examples(input_df, key_col)

    split_value = deterministic_uniform(F.col(key_col), SEED)
    is_test = split_value < TEST_FRACTION
    is_training = split_value >= 2 * TEST_FRACTION
    problem, examples_df = prepare_examples(df.filter(is_training), df.filter(~is_test))
    max_split_value = examples_df.agg(F.max(split_value)).first()[0] or 0.0
    for rounds_left, n_candidates in zip(
        reversed(range(len(candidate_counts))), candidate_counts
    ):
        # Each round's sample includes the previous round's and contains at least one record.
        is_sampled = is_training & (
            split_value
            >= min(1 - (1 - 2 * TEST_FRACTION) / factor**rounds_left, max_split_value)
        )
        ranking = run_round(
            problem,
            examples_df.filter(is_sampled),
            examples_df.filter(~is_training),
            "validation",
        )
        candidates = {
            number: candidates[number]
            for number in sorted(list(ranking)[: math.ceil(n_candidates / factor)])
        }

    problem, examples_df = prepare_examples(df.filter(~is_test), df)
    (best_model,) = run_round(
        problem, examples_df.filter(~is_test), examples_df.filter(is_test), "test"
    ).values()
    return SearchResult(
        best_model, create_dataframe(df.sparkSession, trials, TRIAL_SCHEMA)
    )


def _evaluate_models(
    fitted_models: Mapping[int, Model], holdout_df: DataFrame
) -> dict[int, _TrialResult]:
    """Compute confusion matrix counts for all models in a single pass."""
    candidates = list(fitted_models.values())
    metrics = scores.classification_metrics(
        named(candidates[0].problem.label), F.col("answer.predicted")
    )
    predictions_df = models.predict_with_all(candidates, holdout_df)
    counts_df = scores.aggregate_metrics(
        predictions_df,
        ["model_name"],
        {name: metrics[name] for name in CONFUSION_COLUMNS},
    )
    counts_by_model = {name: counts for name, *counts in counts_df.collect()}
    return {
        number: _TrialResult(*counts_by_model.get(model.name, ()))
        for number, model in fitted_models.items()
    }

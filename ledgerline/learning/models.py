"""Spark ML models bundled with their feature preprocessing, so that they accept raw records."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Transformer, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.names import named
from ledgerline.learning.features import Encoding
from ledgerline.learning.sampling import SEED
from ledgerline.session import cached, run_concurrently, stored
from ledgerline.sources import files

CLASSIFIERS = {
    "logistic_regression": classification.LogisticRegression,
    "decision_tree": classification.DecisionTreeClassifier,
    "random_forest": classification.RandomForestClassifier,
    "gradient_boosting": classification.GBTClassifier,
    "support_vector": classification.LinearSVC,
    "naive_bayes": classification.NaiveBayes,
}
REGRESSORS = {
    "linear_regression": regression.LinearRegression,
    "decision_tree": regression.DecisionTreeRegressor,
    "random_forest": regression.RandomForestRegressor,
    "gradient_boosting": regression.GBTRegressor,
}
BINARY_ONLY = ("gradient_boosting", "support_vector")
# Internal estimator columns, prefixed to avoid name collisions with features.
ML_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "_weight",
    "predictionCol": "_prediction",
    "rawPredictionCol": "_margin",
    "probabilityCol": "_probability",
}
MEMBER_OUTPUT_COLUMNS = ("_prediction", "_margin", "_probability")


@dataclass(frozen=True)
class ModelSpec:
    """A model type from :data:`CLASSIFIERS` or :data:`REGRESSORS`, and its Spark ML parameters."""

    kind: str
    parameters: Mapping[str, object] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return "-".join(
            [
                self.kind,
                *(f"{key}_{value}" for key, value in sorted(self.parameters.items())),
            ]
        )

    def suits(self, problem: "Problem") -> bool:
        return self.kind not in BINARY_ONLY or len(problem.classes or ()) <= 2


@dataclass(frozen=True)
class Problem:
    """A supervised learning task. ``classes`` holds the ordered label values, or None for regression."""

    features: Sequence[str]
    label: str
    classes: Sequence | None
    encoding: Encoding

    @property
    def task(self) -> str:
        return "regression" if self.classes is None else "classification"

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add feature vectors to raw records. Already encoded :meth:`examples` are returned unchanged."""
        return (
            df
            if "_features" in df.columns
            else self.encoding.with_model_vector(df, "_features")
        )

    def examples(self, df: DataFrame, *carried: str) -> DataFrame:
        """Materialise the feature vector, label and ``carried`` columns for reuse across fits and predictions."""
        return stored(
            self.with_vectors(df).select(*carried, named(self.label), "_features"),
            "examples",
        )


@dataclass(frozen=True)
class Model:
    """A single fitted model, or an ensemble that averages the class probabilities or predictions of its ``members``."""

    name: str
    problem: Problem
    members: Sequence[Transformer]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column and, for classification, a ``score``.

        The score is the probability of the second class for binary labels, and of the predicted class otherwise.
        """
        predictions_df = predict_with_all([self], df)
        return predictions_df.select("*", "answer.*").drop("answer", "model_name")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a folder with no existing model. Metadata is written last, so a partial save is never loaded."""
        parts_dir = files.new_subfolder(folder, "parts")
        run_concurrently(
            spark,
            lambda entry: entry[1].save(f"{parts_dir}/member-{entry[0]}"),
            enumerate(self.members),
        )
        self.problem.encoding.save(spark, f"{parts_dir}/encoding")
        metadata = {
            "name": self.name,
            "parts": parts_dir.rpartition("/")[2],
            "members": [type(member).__name__ for member in self.members],
            "problem": {
                name: getattr(self.problem, name)
                for name in ("features", "label", "classes")
            },
        }
        files.write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        metadata = files.read_json(spark, f"{folder}/model.json")
        parts_dir = f"{folder}/{metadata['parts']}"
        problem = Problem(
            **metadata["problem"],
            encoding=Encoding.load(spark, f"{parts_dir}/encoding"),
        )
        ml_module = regression if problem.classes is None else classification
        model_classes = [getattr(ml_module, name) for name in metadata["members"]]
        members = [
            model_cls.load(f"{parts_dir}/member-{index}")
            for index, model_cls in enumerate(model_classes)
        ]
        return cls(metadata["name"], problem, members)


def encode_label(label_col: str, classes: Sequence | None) -> Column:
    """Encode the label for Spark ML: its numeric value for regression, or its class index for classification."""
    if classes is None:
        return named(label_col).cast("double").alias("_label")
    index = F.array_position(F.lit(list(classes)), named(label_col)) - 1.0
    return index.alias(
        "_label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}},
    )


def get_label_classes(df: DataFrame, label_col: str, max_classes: int) -> list | None:
    """Return the sorted distinct label values, or None if there are more than ``max_classes``."""
    values = df.select(named(label_col)).dropna().distinct().take(max_classes + 1)
    return sorted(value for (value,) in values) if len(values) <= max_classes else None


def train(
    df: DataFrame,
    problem: Problem,
    specs: Sequence[ModelSpec],
    weight: str | None = None,
) -> list[Model]:
    """Fit one model per spec concurrently, sharing the cached feature vectors. All records must have a label."""
    estimators = REGRESSORS if problem.classes is None else CLASSIFIERS
    label = encode_label(problem.label, problem.classes)
    weights = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    with cached(
        problem.with_vectors(df).select("_features", label, weights.alias("_weight"))
    ) as train_df:
        if train_df.count() == 0:
            raise ValueError(f"there are no records to learn {problem.label} from")

        def fit(spec: ModelSpec) -> Model:
            estimator = estimators[spec.kind]()
            defaults = {
                name: value
                for name, value in {**ML_COLUMN_PARAMS, "seed": SEED}.items()
                if estimator.hasParam(name)
            }
            parameters = {
                estimator.getParam(name): value
                for name, value in {**defaults, **spec.parameters}.items()
            }
            return Model(
                spec.name,
                problem,
                [drop_training_summary(estimator.fit(train_df, parameters))],
            )

        return run_concurrently(df.sparkSession, fit, specs)


def drop_training_summary(model: Transformer) -> Transformer:
    """Drop the training summary that linear models retain.

    The summary references the SparkSession, which would be serialised with every task. That serialisation fails
    once any DataFrame in the session has been observed.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def blend(models: Sequence[Model]) -> Model:
    members = [member for model in models for member in model.members]
    return replace(
        models[0],
        name="blend_of_" + "_and_".join(model.name for model in models),
        members=members,
    )


def predict_with_all(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Return one row per record and model, with ``model_name`` and ``answer``. The models must share a problem."""
    names = F.lit([model.name for model in models]).alias("model_name")
    exploded_predictions = F.inline(
        F.arrays_zip(names, F.col("answers").alias("answer"))
    )
    return (
        with_predictions(models, df).select("*", exploded_predictions).drop("answers")
    )


def with_predictions(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Add ``answers`` with one prediction per model. The models must share a problem; shared members run only once."""
    problem, vote_cols = models[0].problem, {}
    scored_df = problem.with_vectors(df)
    for member in (member for model in models for member in model.members):
        if member.uid not in vote_cols:
            vote_cols[member.uid] = f"_vote_{len(vote_cols)}"
            transformed_df = member.transform(scored_df)
            scored_df = transformed_df.withColumn(
                vote_cols[member.uid], _vote(transformed_df, problem)
            ).drop(*MEMBER_OUTPUT_COLUMNS)
    predictions = (
        _prediction_from_votes(
            problem, [F.col(vote_cols[member.uid]) for member in model.members]
        )
        for model in models
    )
    return scored_df.withColumn("answers", F.array(*predictions)).drop(
        "_features", *vote_cols.values()
    )


def get_model_path(
    root: str, label_col: str, features: Sequence[str], spec: ModelSpec
) -> str:
    """Return the model folder, which is unique to the combination of label, features and spec."""
    features_hash = hashlib.sha256(repr(list(features)).encode()).hexdigest()[:8]
    return f"{root}/{files.sanitise_path_segment(f'{label_col}-{spec.name}-{features_hash}')}"


def load_or_train(
    spark: SparkSession, folder: str, train_model: Callable[[], Model]
) -> Model:
    """Load the model from ``folder``, or train one and save it there if none exists."""
    if files.exists(spark, f"{folder}/model.json"):
        return Model.load(spark, folder)
    model = train_model()
    model.save(spark, folder)
    return model


def validate_and_predict(
    model: Model, df: DataFrame, carried: Sequence[str]
) -> DataFrame:
    """Check that the input is non-empty and its columns, excluding ``carried``, match the features, then predict."""
    mismatched_cols = (set(df.columns) - set(carried)) ^ set(model.problem.features)
    if mismatched_cols:
        raise ValueError(
            f"the records and the model differ in the features {sorted(mismatched_cols)}"
        )
    if df.isEmpty():
        raise ValueError("there are no records to predict")
    return model.predict(df)


def _vote(transformed_df: DataFrame, problem: Problem) -> Column:
    if problem.classes is None:
        return F.col("_prediction")
    if "_probability" in transformed_df.columns:
        return vector_to_array(F.col("_probability"))
    return F.array(1 - F.col("_prediction"), F.col("_prediction"))


def _prediction_from_votes(problem: Problem, votes: Sequence[Column]) -> Column:
    if problem.classes is None:
        return F.struct((sum(votes) / len(votes)).alias("predicted"))
    probabilities = [
        sum(vote[index] for vote in votes) / len(votes)
        for index in range(len(problem.classes))
    ]
    if len(probabilities) == 2:
        score = probabilities[1]
        index = (probabilities[1] > 0.5).cast("int")
    else:
        score = F.array_max(F.array(*probabilities))
        index = F.array_position(F.array(*probabilities), score).cast("int") - 1
    return F.struct(
        F.lit(list(problem.classes))[index].alias("predicted"), score.alias("score")
    )

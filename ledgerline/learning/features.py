"""Infer feature types, impute missing values and encode records as feature vectors.

Nulls count as missing in every column, as do NaN and infinite values in numeric columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from ledgerline.functions.names import named
from ledgerline.functions.numbers import finite
from ledgerline.functions.values import all_of, string_array_literal
from ledgerline.learning.levels import Levels
from ledgerline.operators.schemas import columns_of_type
from ledgerline.profiling.columns import distinct_estimate, exact_profile
from ledgerline.profiling.distributions import correlations
from ledgerline.sources import files
from ledgerline.sources.tables import create_dataframe

# Columns with fewer distinct values than this are categorical, and are scored by F1 when used as the label.
CATEGORY_LIMIT = 7
# Maximum number of distinct labels for which a random forest uses classification rather than regression.
FOREST_CLASS_LIMIT = 20
COLLINEARITY_THRESHOLD = 0.8
# Above this many one-hot indicators, a sparse vector is cheaper to build and store than a dense one.
MAX_DENSE_INDICATORS = 128
FEATURE_DECISION_SCHEMA = "feature string, label_correlation double, collinear_with array<string>, kept boolean"


def feature_roles(df: DataFrame) -> DataFrame:
    """Infer each column's role and ML task from its exact distinct count, counting missing as one value."""
    float_cols = columns_of_type(df, DoubleType | FloatType)
    profile_df = exact_profile(
        df.withColumns({name: F.nanvl(named(name), F.lit(None)) for name in float_cols})
    )
    cardinality = F.col("distinct_count") + (F.col("null_count") > 0).cast("int")
    is_numeric = F.col("column_name").isin(columns_of_type(df, NumericType))
    return profile_df.select(
        "column_name",
        cardinality.alias("distinct_values"),
        (~is_numeric | (cardinality < CATEGORY_LIMIT)).alias("is_categorical"),
        F.when(cardinality < CATEGORY_LIMIT, "F1").otherwise("MSE").alias("metric"),
        F.when(cardinality <= FOREST_CLASS_LIMIT, "classification")
        .otherwise("regression")
        .alias("forest_task"),
    )


def find_categorical_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Find non-numeric or low-cardinality features in one pass, using sketches that are exact for small counts."""
    numeric_cols = columns_of_type(df.select(*map(named, features)), NumericType)
    distinct_counts = (
        df.agg(F.array(*map(distinct_estimate, numeric_cols))).first()[0]
        if numeric_cols
        else []
    )
    continuous_cols = {
        name
        for name, count in zip(numeric_cols, distinct_counts)
        if count >= CATEGORY_LIMIT
    }
    return [name for name in features if name not in continuous_cols]


def is_complete(df: DataFrame, features: Sequence[str]) -> Column:
    numeric_cols = columns_of_type(df, NumericType)
    return all_of(
        (finite(named(name)) if name in numeric_cols else named(name)).isNotNull()
        for name in features
    )


def impute(df: DataFrame, features: Sequence[str], mode: str = "fill") -> DataFrame:
    """Impute missing numeric values with the column mean (``fill``), or remove rows missing any feature (``drop``)."""
    if mode == "drop":
        return df.filter(is_complete(df, features))
    if mode != "fill":
        raise ValueError(f"the mode must be 'fill' or 'drop', not {mode!r}")
    finite_values = {
        name: finite(named(name))
        for name in columns_of_type(df, NumericType)
        if name in features
    }
    means = (
        df.agg(F.array(*map(F.avg, finite_values.values()))).first()[0]
        if finite_values
        else []
    )
    return df.withColumns(
        {
            name: F.coalesce(finite_values[name], F.lit(mean))
            for name, mean in zip(finite_values, means)
        }
    )


@dataclass(frozen=True)
class Encoding:
    """Encode records as vectors: one-hot categorical features, followed by numeric features min-max scaled to 0..1.

    Each feature's first level is dropped, and every other level gets an indicator regardless of cardinality. Null and
    unseen levels are encoded like the first level. ``ranges`` holds each numeric feature's minimum, maximum and mean.
    """

    levels: Levels
    ranges: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        categorical_features: Sequence[str] = (),
    ) -> "Encoding":
        """Fit categorical levels and numeric ranges. Non-numeric features are always treated as categorical."""
        numeric_cols = columns_of_type(df, NumericType)
        numeric_features = [
            name
            for name in features
            if name in numeric_cols and name not in categorical_features
        ]
        range_exprs = [
            F.array(F.min(value), F.max(value), F.avg(value))
            for value in map(finite, map(named, numeric_features))
        ]
        ranges = (
            dict(zip(numeric_features, df.agg(*range_exprs).first()))
            if numeric_features
            else {}
        )
        return cls(
            Levels.fit(df, [name for name in features if name not in numeric_features]),
            ranges,
        )

    @property
    def size(self) -> int:
        return self._starts[-1] + len(self.ranges)

    def names(self) -> DataFrame:
        """Return the ``name`` of each vector ``element``, such as ``city=Lyon``."""
        spark = self.levels.table.sparkSession
        feature_no = F.col("feature_no")
        indicator_names_df = self.levels.table.filter("level_no > 0").select(
            (F.lit(self._starts)[feature_no] + F.col("level_no") - 1).alias("element"),
            F.concat(
                string_array_literal(self.levels.counts)[feature_no],
                F.lit("="),
                "level",
            ).alias("name"),
        )
        numeric_names_df = create_dataframe(
            spark,
            enumerate(self.ranges, self._starts[-1]),
            "element bigint, name string",
        )
        return indicator_names_df.union(numeric_names_df)

    def with_array(
        self, df: DataFrame, output_col: str, fill: bool = False
    ) -> DataFrame:
        """Add the vector as an array of doubles. Missing numeric values are null, or the scaled mean with ``fill``."""
        indices = (
            F.col("_levels")[feature_no] - 1 for feature_no in range(len(self._widths))
        )
        array = F.concat(
            *map(_one_hot_encode, indices, self._widths), self._numbers(fill)
        )
        return (
            self.levels.look_up(df, "_levels")
            .withColumn(output_col, array)
            .drop("_levels")
        )

    def with_ones(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the sorted indices of the non-zero indicators: at most one per feature, regardless of cardinality."""
        return self.levels.look_up(df, output_col).withColumn(
            output_col, self._ones(F.col(output_col))
        )

    def with_model_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the imputed features as a Spark ML vector, which is sparse when there are many levels."""
        if self._starts[-1] <= MAX_DENSE_INDICATORS:
            encoded_df = self.with_array(df, output_col, fill=True)
            vector = array_to_vector(F.col(output_col))
        else:
            encoded_df = self.levels.look_up(df, output_col)
            vector = self._sparse_vector(F.col(output_col))
        metadata = {"ml_attr": {"num_attrs": self.size}}
        return encoded_df.select(
            *map(named, df.columns), vector.alias(output_col, metadata=metadata)
        )

    def restore(self, feature: str, vector: Column) -> Column:
        """Invert the min-max scaling to return a numeric feature in its original units."""
        low, high, _ = (bound or 0.0 for bound in self.ranges[feature])
        return (
            vector[self._starts[-1] + list(self.ranges).index(feature)] * (high - low)
            + low
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write levels and element names as tables. Ranges are written last, so a partial save cannot be loaded."""
        self.levels.save(f"{folder}/levels")
        self.names().write.parquet(f"{folder}/names")
        files.write_json(spark, f"{folder}/ranges.json", self.ranges)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        return cls(
            Levels.load(spark, f"{folder}/levels"),
            files.read_json(spark, f"{folder}/ranges.json"),
        )

    @property
    def _widths(self) -> list[int]:
        return [max(count - 1, 0) for count in self.levels.counts.values()]

    @property
    def _starts(self) -> list[int]:
        """The offset of each categorical feature's indicators, followed by the offset of the numeric features."""
        return list(accumulate(self._widths, initial=0))

    def _ones(self, level_indices: Column) -> Column:
        indices = F.zip_with(
            level_indices,
            F.lit(self._starts),
            lambda level, offset: F.when(level > 0, offset + level - 1),
        )
        return F.array_compact(indices)

    def _sparse_vector(self, level_indices: Column) -> Column:
        """Build a sparse vector via JSON, since Spark has no function to construct one directly."""
        one_hot_indices = self._ones(level_indices)
        numeric_indices = F.lit(list(range(self._starts[-1], self.size))).cast(
            "array<int>"
        )
        fields = {
            "type": F.lit(0),
            "size": F.lit(self.size),
            "indices": F.concat(one_hot_indices, numeric_indices),
            "values": F.concat(
                F.array_repeat(F.lit(1.0), F.size(one_hot_indices)),
                self._numbers(fill=True),
            ),
        }
        vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "vector"
        )
        return F.from_json(
            F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
        )["vector"]

    def _numbers(self, fill: bool) -> Column:
        scaled_values = []
        for name, (low, high, mean) in self.ranges.items():
            value = (
                F.coalesce(finite(named(name)), F.lit(mean or 0.0))
                if fill
                else finite(named(name))
            )
            scaled_values.append(
                F.abs(value) * 0.0 if low == high else (value - low) / (high - low)
            )
        return F.array(*scaled_values).cast("array<double>")


class FeatureDecision(NamedTuple):
    feature: str
    label_correlation: float | None
    collinear_with: list[str]
    kept: bool


def check_collinearity(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    threshold: float = COLLINEARITY_THRESHOLD,
) -> list[FeatureDecision]:
    """From each collinear pair of numeric features, keep the one more correlated with the label (the first on ties)."""
    pairs = correlations(df, [*features, label_col]).collect()
    matrix = {
        (pair["column_a"], pair["column_b"]): pair["correlation"] for pair in pairs
    }
    priority = {
        name: (abs(matrix[name, label_col] or 0), -index)
        for index, name in enumerate(features)
    }
    decisions = []
    for name in features:
        collinear_with = sorted(
            other
            for other in features
            if other != name and abs(matrix[name, other] or 0) > threshold
        )
        is_selected = all(priority[name] > priority[other] for other in collinear_with)
        decisions.append(
            FeatureDecision(name, matrix[name, label_col], collinear_with, is_selected)
        )
    return decisions


def _one_hot_encode(place: Column, count: int) -> Column:
    """Return a one-hot array of length ``count`` set at index ``place``, or all zeros if that is null or negative."""
    zero = F.lit(0.0)
    one_hot = F.concat(
        F.array_repeat(zero, place),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, count - 1 - place),
    )
    return F.when(place >= 0, one_hot).otherwise(F.array_repeat(zero, count))

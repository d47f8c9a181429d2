"""Model evaluation metrics as aggregate expressions that work with any grouping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.statistics import pearson, has_multiple_values

# A forecast is within tolerance if predicted / actual lies strictly between these bounds.
CLOSE_FROM, CLOSE_TO = 0.95, 1.05


def aggregate_metrics(
    predictions: DataFrame, group_cols: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    return predictions.groupBy(*group_cols).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def classification_metrics(
    actual: Column, predicted: Column, pos_label: object = 1
) -> dict[str, Column]:
    """Return confusion matrix counts and derived metrics for one class. A metric is null if its denominator is 0."""
    actual_positive = actual == pos_label
    predicted_positive = predicted == pos_label
    tp = F.count_if(actual_positive & predicted_positive)
    fp = F.count_if(~actual_positive & predicted_positive)
    fn = F.count_if(actual_positive & ~predicted_positive)
    tn = F.count_if(~actual_positive & ~predicted_positive)
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
        "precision_score": F.try_divide(tp, tp + fp),
        "recall_score": F.try_divide(tp, tp + fn),
        "f1": f1_score(actual, predicted, pos_label),
    }


def f1_score(actual: Column, predicted: Column, pos_label: object = 1) -> Column:
    return _f1_from_matches(
        F.when((actual == pos_label) | (predicted == pos_label), actual == predicted)
    )


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    return F.avg((predicted - actual) ** 2)


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the actual values are constant."""
    return F.when(
        has_multiple_values(actual),
        1 - F.try_divide(mean_squared_error(actual, predicted), F.var_pop(actual)),
    )


def regression_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    return {
        "points": F.count("*"),
        "mse": mean_squared_error(actual, predicted),
        "mae": F.avg(F.abs(predicted - actual)),
        "msle": mean_squared_error(F.log1p(actual), F.log1p(predicted)),
        "r2": r_squared(actual, predicted),
        "correlation": pearson(predicted, actual),
    }


def forecast_scores(forecasts: DataFrame, series_col: str, time_col: str) -> DataFrame:
    """Compute direction and 5% tolerance metrics per series. ``actual`` and ``predicted`` must be positive."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    window = Window.partitionBy(series_col).orderBy(time_col)
    same_direction = (actual - F.lag(actual).over(window)) * (
        predicted - F.lag(predicted).over(window)
    ) > 0
    ratio = F.try_divide(predicted, actual)
    metrics = {
        "points": F.count("*"),
        "direction_f1": _f1_from_matches(F.col("same_way")),
        "ratio_f1": _f1_from_matches((ratio > CLOSE_FROM) & (ratio < CLOSE_TO)),
        "share_above": F.count_if(ratio > CLOSE_TO) / F.count("*"),
        "share_below": F.count_if(ratio < CLOSE_FROM) / F.count("*"),
        "correlation": pearson(predicted, actual),
    }
    return aggregate_metrics(
        forecasts.withColumn("same_way", same_direction), [series_col], metrics
    )


def _f1_from_matches(is_match: Column) -> Column:
    """Compute F1 with matches as true positives and mismatches as false positives or negatives. Nulls are ignored."""
    tp = F.count_if(is_match)
    return F.try_divide(2 * tp, tp + F.count(is_match))

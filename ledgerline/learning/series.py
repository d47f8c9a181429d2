"""Sliding-window training examples and forecasting for daily time series.

A series has at most one row per day, so the date range bounds the size of each symbol's window partition.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.learning.models import drop_training_summary
from ledgerline.sources import files

HISTORY_POINTS = 60
# The latest 1 / TEST_DIVISOR of each series is held out for testing.
TEST_DIVISOR = 5
WINDOW_DAYS = 6
# Maps each output array column to its source column and scaling divisor.
WINDOW_SCALES = {
    "opens": ("open_price", 5000),
    "highs": ("high_price", 5000),
    "lows": ("low_price", 5000),
    "closes": ("close_price", 5000),
    "volumes": ("volume", 2_147_483_647),
}


def build_supervised_windows(
    closes: DataFrame, lookback: int = HISTORY_POINTS, min_points: int = 0
) -> DataFrame:
    """Return each close with a full lookback as ``target``, with the preceding closes as ``inputs`` and a ``split``."""
    full_window = _symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_df = closes.withColumns(
        {
            "inputs": F.collect_list("close").over(
                _symbol_date_window().rowsBetween(-lookback, -1)
            ),
            "point_no": F.row_number().over(_symbol_date_window()),
            "points": F.count("*").over(full_window),
        }
    )
    is_test = (F.col("points") - F.col("point_no")) * TEST_DIVISOR < F.col("points")
    examples = windowed_df.filter(
        (F.col("point_no") > lookback) & (F.col("points") >= min_points)
    )
    split = F.when(is_test, "test").otherwise("train")
    return examples.select(
        "symbol",
        "bar_date",
        "inputs",
        F.col("close").alias("target"),
        split.alias("split"),
    )


def build_scaled_windows(bars: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return scaled price and volume arrays for the window starting at each bar, dropping incomplete windows."""
    forward_window = _symbol_date_window().rowsBetween(0, window_days - 1)
    scaled_cols = {
        name: F.col(source_col) / divisor
        for name, (source_col, divisor) in WINDOW_SCALES.items()
    }
    array_cols = (
        F.collect_list(column).over(forward_window).alias(name)
        for name, column in scaled_cols.items()
    )
    return bars.select("symbol", "bar_date", *array_cols).filter(
        F.size("closes") == window_days
    )


@dataclass(frozen=True)
class Forecaster:
    """A ridge regression model that predicts the next log return from lagged log returns.

    Returns are scale-invariant, so one model covers symbols at any price level and training is distributed across the
    cluster. Log returns are clipped to +/- ``largest_move`` to limit outliers such as stock splits and bad quotes.
    """

    regression: LinearRegressionModel
    largest_move: float

    @classmethod
    def fit(
        cls, examples: DataFrame, penalty: float = 0.02, clip_limit: float = 0.2
    ) -> "Forecaster":
        label = _clipped_log_return(
            F.element_at("inputs", -1), F.col("target"), clip_limit
        )
        train_df = examples.select(
            _log_return_vector(clip_limit).alias("features"), label.alias("label")
        )
        return cls(
            drop_training_summary(
                LinearRegression(regParam=penalty, solver="normal").fit(train_df)
            ),
            clip_limit,
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the forecast of the next close after ``inputs``."""
        predictions = self.regression.transform(
            examples.withColumn("features", _log_return_vector(self.largest_move))
        )
        return predictions.select(
            *examples.columns,
            (F.element_at("inputs", -1) * F.exp("prediction")).alias("predicted"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.regression.save(f"{folder}/regression")
        lookback = self.regression.numFeatures + 1
        settings = {
            "scaling": "log_return",
            "largest_move": self.largest_move,
            "history": lookback,
        }
        files.write_json(spark, f"{folder}/settings.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forecaster":
        settings = files.read_json(spark, f"{folder}/settings.json")
        return cls(
            LinearRegressionModel.load(f"{folder}/regression"), settings["largest_move"]
        )


def _symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("bar_date")


def _clipped_log_return(previous: Column, current: Column, clip_limit: float) -> Column:
    return F.greatest(
        F.least(F.log(current / previous), F.lit(clip_limit)), F.lit(-clip_limit)
    )


def _log_return_vector(clip_limit: float) -> Column:
    num_returns = F.size("inputs") - 1
    price_slices = (
        F.slice("inputs", 1, num_returns),
        F.slice("inputs", 2, num_returns),
    )
    return array_to_vector(
        F.zip_with(
            *price_slices,
            lambda previous, current: _clipped_log_return(
                previous, current, clip_limit
            ),
        )
    )

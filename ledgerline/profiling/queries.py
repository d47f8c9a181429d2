"""Data profiling queries for the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerline.operators.schemas import columns_of_type, union_all
from ledgerline.profiling.columns import (
    approximate_profile,
    exact_profile,
    value_counts,
)
from ledgerline.profiling.distributions import correlations, histograms
from ledgerline.sources.tables import load_table


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, exact distinct count, minimum and maximum of each column in the trips table."""
    return exact_profile(load_table(spark, data_dir, "trips"))


def profile_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts for each column of trips and job runs, without shuffling their rows."""
    return union_all(
        approximate_profile(load_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("trips", "job_runs")
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of trip distance, duration and fare, each with 20 equal-width bins."""
    return histograms(
        load_table(spark, data_dir, "trips"), ["distance_m", "duration_s", "fare"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the patient records."""
    records = load_table(spark, data_dir, "patient_records").drop("record_id")
    return correlations(records, columns_of_type(records, NumericType))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient records per outcome to check the training data for class imbalance."""
    return value_counts(load_table(spark, data_dir, "patient_records"), "death_event")

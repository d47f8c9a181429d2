"""Load plans for the standard tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.key_ranges import KeyRanges
from ledgerline.plans.replication_jobs import (
    history_jobs,
    replication_jobs,
    store_replication_jobs,
)
from ledgerline.replication.queries import EXCLUDED_COLUMNS
from ledgerline.sources.tables import load_table, create_scratch_warehouse


def generate_replication_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define a replication job and a warehouse table for each table in the source catalogue."""
    jobs = replication_jobs(
        load_table(spark, data_dir, "column_catalog"), "source", "warehouse"
    )
    return store_replication_jobs(jobs, create_scratch_warehouse(spark)).drop(
        "unmapped_types"
    )


def generate_history_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define one backfill job per id range of ``trips``, so the initial load can be spread over time."""
    trips = load_table(spark, data_dir, "trips")
    return history_jobs(
        trips, "trips", KeyRanges.covering(trips, "id"), EXCLUDED_COLUMNS
    )

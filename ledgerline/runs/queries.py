"""Scheduling and monitoring queries on the standard job tables. Writes go to a scratch copy in the shared directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.arguments import argument_value, unpack_arguments
from ledgerline.functions.values import is_true
from ledgerline.operators.schemas import union_all
from ledgerline.plans.replication_jobs import replication_jobs
from ledgerline.runs import (
    JOBS_TABLE,
    RUN_ID_COLUMN,
    RUNS_TABLE,
    definitions,
    lifecycle,
    monitor,
)
from ledgerline.sources.tables import load_table, copy_to_scratch_warehouse

AS_OF = datetime(2024, 7, 1)
NEW_DEFAULT_ARGUMENTS = {"optimize_level": "0", "exact_match": "1"}


def dispatch_due_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a run for every job that has never run or is due again, and return the new runs."""
    new_runs_df = lifecycle.dispatch(
        copy_to_scratch_warehouse(spark, data_dir, JOBS_TABLE, RUNS_TABLE), AS_OF
    )
    job_columns = [
        "region_code",
        "job_name",
        "priority_value",
        "job_argument",
        "system_parameter",
    ]
    return new_runs_df.select(
        "job_id",
        RUN_ID_COLUMN,
        *job_columns,
        "status",
        "end_time",
        "try_num",
        "reason",
        "last_instance_id"
    )


def claim_ready_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim all ready runs for one worker, and return them with their per-region queue position."""
    claimed_df = lifecycle.claim(
        copy_to_scratch_warehouse(spark, data_dir, JOBS_TABLE, RUNS_TABLE),
        "worker_0",
        AS_OF,
    )
    return claimed_df.select(
        RUN_ID_COLUMN,
        "job_id",
        "region_code",
        "priority",
        "queue_position",
        "status",
        "try_num",
        "worker_name",
    )


def finish_claimed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record worker results, and return every run that was in progress with its job's updated parameters."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, JOBS_TABLE, RUNS_TABLE)
    finished_df = lifecycle.finish(
        warehouse, load_table(spark, data_dir, "run_results")
    )
    runs_df = union_all(
        [finished_df, warehouse.read(RUNS_TABLE).filter(F.col("status") == "RUN")]
    )
    jobs_df = warehouse.read(JOBS_TABLE).select(
        "job_id", F.col("system_parameter").alias("job_parameter")
    )
    run_columns = [
        "result_id",
        "status",
        "end_time",
        "time_updated",
        "affected_row_count",
        "system_parameter",
    ]
    return runs_df.join(jobs_df, "job_id", "left").select(
        RUN_ID_COLUMN, "job_id", *run_columns, "job_parameter"
    )


def run_scheduler_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish, retry, dispatch, claim and archive in one transaction, and return the resulting run history."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, JOBS_TABLE, RUNS_TABLE)
    new_runs_df = lifecycle.run_scheduler_cycle(
        warehouse, load_table(spark, data_dir, "run_results"), "worker_0", AS_OF
    )
    is_new_run = is_true(
        F.col(RUN_ID_COLUMN) >= F.lit(new_runs_df.agg(F.min(RUN_ID_COLUMN)).first()[0])
    )
    origin_id = F.when(is_new_run, F.col("job_id")).otherwise(F.col(RUN_ID_COLUMN))
    return lifecycle.get_run_history(warehouse.snapshot()).select(
        is_new_run.alias("added"),
        origin_id.alias("origin_id"),
        RUN_ID_COLUMN,
        "job_id",
        "status",
        "try_num",
        "stored_in",
    )


def register_generated_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a replication job for each source table without one, and return the new jobs."""
    generated_df = replication_jobs(
        load_table(spark, data_dir, "column_catalog"), "source", "warehouse"
    )
    new_jobs_df = definitions.register_replication_jobs(
        copy_to_scratch_warehouse(spark, data_dir, JOBS_TABLE), generated_df
    )
    scheduling_columns = [
        "region_code",
        "job_name",
        "schedule_id",
        "priority_value",
        "server_node",
        "hold_flag",
    ]
    return new_jobs_df.select(
        "tbl_name",
        "job_id",
        *scheduling_columns,
        "job_type",
        "job_command",
        "job_argument",
        "system_parameter"
    )


def retry_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each failed run, escalate it to a full load or leave it failed, and return its resulting state."""
    failed_df = lifecycle.retry_failed(
        copy_to_scratch_warehouse(spark, data_dir, RUNS_TABLE)
    )
    return failed_df.select(
        RUN_ID_COLUMN,
        "job_id",
        "action",
        "status",
        "try_num",
        "job_argument",
        "system_parameter",
    )


def hold_and_release_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and release a maintenance hold, and return each job's hold flag before, during and after it."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, JOBS_TABLE)
    flags_df = warehouse.read(JOBS_TABLE).select(
        "job_id", "region_code", F.col("hold_flag").alias("flag_before")
    )
    for operation, column_name in (
        (definitions.hold, "flag_held"),
        (definitions.release, "flag_released"),
    ):
        operation(warehouse)
        flags_df = flags_df.join(
            warehouse.read(JOBS_TABLE).select(
                "job_id", F.col("hold_flag").alias(column_name)
            ),
            "job_id",
        )
    return flags_df


def add_job_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing default arguments to every job, and return the updated arguments."""
    jobs_df = definitions.add_default_arguments(
        copy_to_scratch_warehouse(spark, data_dir, JOBS_TABLE), NEW_DEFAULT_ARGUMENTS
    )
    argument_columns = (
        argument_value(F.col("job_argument"), key).alias(key)
        for key in ("etl_mode", "query_condition")
    )
    return jobs_df.select("job_id", "job_argument", "added_keys", *argument_columns)


def list_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every job's arguments into one row per setting, so that the configuration can be queried."""
    settings = F.explode(unpack_arguments(F.col("job_argument"))).alias(
        "setting", "setting_value"
    )
    return load_table(spark, data_dir, JOBS_TABLE).select(
        "job_id", "job_name", settings
    )


def store_job_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each job's watermark from its latest successful run, and return the resulting watermarks."""
    jobs_df = definitions.update_job_watermarks(
        copy_to_scratch_warehouse(spark, data_dir, JOBS_TABLE, RUNS_TABLE)
    )
    return definitions.with_high_watermark(
        jobs_df.select("job_id", "from_instance_id", "system_parameter")
    )


def monitor_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed runs across all regions."""
    return monitor.report(load_table(spark, data_dir, RUNS_TABLE), "job_failure")


def monitor_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each job's latest successful run."""
    return monitor.report(load_table(spark, data_dir, RUNS_TABLE), "run_time")


def monitor_oldest_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's count of open runs and the age of the oldest."""
    return monitor.report(load_table(spark, data_dir, RUNS_TABLE), "longest_job", AS_OF)

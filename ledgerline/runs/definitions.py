"""Bulk operations on job definitions: registration, holds, default arguments and watermarks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.arguments import has_argument
from ledgerline.functions.documents import text_at
from ledgerline.functions.text import null_if_empty
from ledgerline.operators.cleaning import first_failure_reason
from ledgerline.operators.latest import latest_row
from ledgerline.operators.ordering import with_position
from ledgerline.operators.reshape import with_document
from ledgerline.operators.schemas import conform_to_schema
from ledgerline.replication.jobs import NO_WATERMARK
from ledgerline.runs import (
    NO_HOLD,
    JOBS_TABLE,
    MAINTENANCE_HOLD,
    RECURRING_SCHEDULE_ID,
    RUN_ID_COLUMN,
)
from ledgerline.runs.lifecycle import RESET_PARAMETERS, TableStore, get_run_history
from ledgerline.session import stored
from ledgerline.sources.warehouse import Warehouse

INITIAL_WATERMARK = "0001-01-01 00:00:00"
SKIPPED_TABLES = "skipped_tables"
# Replication jobs are named <prefix><table>. New jobs get the first prefix; existing jobs may use either.
REPLICATION_PREFIXES = ("data_replication_", "replicate_")
REPLICATION_JOB_DEFAULTS = {
    "region_code": "na",
    "schedule_id": RECURRING_SCHEDULE_ID,
    "priority_value": "20",
    "server_node": "127.0.0.1",
    "hold_flag": NO_HOLD,
    "job_type": "Package",
    "job_command": "data_mover",
    "system_parameter": RESET_PARAMETERS,
}


def add_jobs(
    warehouse: TableStore, jobs_df: DataFrame, defaults: Mapping[str, str]
) -> DataFrame:
    """Insert the jobs whose ``job_name`` does not exist yet, and return them with their newly assigned IDs.

    ``defaults`` supplies values for columns missing from ``jobs_df``, such as the region and the schedule.
    """
    with warehouse.transaction() as txn:
        next_id = (txn.read(JOBS_TABLE).agg(F.max("job_id")).first()[0] or 0) + 1
        numbered_df = with_position(
            txn.unseen(JOBS_TABLE, jobs_df, ["job_name"]), ["job_name"], "job_id"
        )
        default_columns = {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in jobs_df.columns
        }
        new_jobs_df = numbered_df.withColumns(
            {"job_id": F.col("job_id") + next_id, **default_columns}
        )
        return txn.append(
            JOBS_TABLE, conform_to_schema(new_jobs_df, txn.schema(JOBS_TABLE))
        )


def register_replication_jobs(
    warehouse: Warehouse,
    generated_df: DataFrame,
    defaults: Mapping[str, str] = REPLICATION_JOB_DEFAULTS,
) -> DataFrame:
    """Register generated replication jobs, and return the inserted jobs with their ``tbl_name``.

    Tables that already have a job or have unmapped column types are recorded in ``skipped_tables`` with the reason.
    """
    job_names = F.array(
        *(F.concat(F.lit(prefix), "tbl_name") for prefix in REPLICATION_PREFIXES)
    )
    skip_conditions = {
        "has_a_job": F.col("has_a_job"),
        "unmapped_types": F.size("unmapped_types") > 0,
    }
    generated_df = stored(
        generated_df.select("tbl_name", "job_argument", "unmapped_types"),
        "generated-jobs",
    )
    with warehouse.transaction() as txn:
        job_names_df = generated_df.select(
            "tbl_name", F.explode(job_names).alias("job_name")
        )
        existing_df = (
            job_names_df.join(txn.read(JOBS_TABLE), "job_name", "left_semi")
            .select("tbl_name")
            .distinct()
        )
        flagged_df = generated_df.join(
            existing_df.withColumn("has_a_job", F.lit(True)), "tbl_name", "left"
        )
        skipped_df = txn.replace(
            SKIPPED_TABLES,
            flagged_df.select(
                "tbl_name", first_failure_reason(skip_conditions).alias("reason")
            ).dropna(),
        )
        eligible_df = generated_df.join(skipped_df, "tbl_name", "left_anti").select(
            job_names[0].alias("job_name"), "job_argument"
        )
        new_jobs_df = add_jobs(txn, eligible_df, defaults)
    return new_jobs_df.withColumn(
        "tbl_name", F.substr("job_name", F.lit(len(REPLICATION_PREFIXES[0]) + 1))
    )


def hold(warehouse: Warehouse, region: str | None = None) -> None:
    """Set a maintenance hold on jobs that are not already held, optionally limited to one region."""
    _update_hold_flag(warehouse, NO_HOLD, MAINTENANCE_HOLD, region)


def release(warehouse: Warehouse, region: str | None = None) -> None:
    """Release jobs from maintenance hold. Manual holds use a different flag value and are unaffected."""
    _update_hold_flag(warehouse, MAINTENANCE_HOLD, NO_HOLD, region)


def add_default_arguments(
    warehouse: Warehouse, defaults: Mapping[str, str]
) -> DataFrame:
    """Append missing default arguments to each job, and return all jobs with their ``added_keys``."""
    job_argument = F.col("job_argument")
    is_missing = {key: ~has_argument(job_argument, key) for key in defaults}
    added_keys = F.array_compact(
        F.array(*(F.when(is_missing[key], key) for key in defaults))
    )
    new_arguments = (
        F.when(is_missing[key], f"{key}:{value}") for key, value in defaults.items()
    )
    updates = {
        "job_argument": F.concat_ws(";", null_if_empty(job_argument), *new_arguments)
    }
    with warehouse.transaction() as txn:
        jobs_df = txn.read(JOBS_TABLE)
        txn.update(JOBS_TABLE, F.size(added_keys) > 0, updates)
    return jobs_df.withColumns({"added_keys": added_keys, **updates})


def update_job_watermarks(warehouse: Warehouse) -> DataFrame:
    """Update each job's parameters from its latest successful run, live or archived, so the next run resumes there.

    Returns all jobs with ``from_instance_id``, the ID of the run that supplied the parameters.
    """
    with warehouse.transaction() as txn:
        successful_df = get_run_history(txn).filter(F.col("status") == "DONE")
        run_params_df = successful_df.select(
            "job_id", RUN_ID_COLUMN, "system_parameter"
        ).toDF("job_id", "from_instance_id", "_new")
        joined_df = txn.read(JOBS_TABLE).join(
            latest_row(run_params_df, ["job_id"], ["from_instance_id"]),
            "job_id",
            "left",
        )
        parameters = F.when(
            F.col("from_instance_id").isNull(), F.col("system_parameter")
        ).otherwise(F.col("_new"))
        jobs_df = txn.replace(
            "last_marks",
            joined_df.withColumn("system_parameter", parameters).drop("_new"),
        )
        txn.replace(JOBS_TABLE, jobs_df.select(*txn.schema(JOBS_TABLE).names))
    return jobs_df


def with_high_watermark(jobs_df: DataFrame) -> DataFrame:
    """Add ``high_water_mark`` from ``system_parameter``, replacing ``NO_WATERMARK`` with ``INITIAL_WATERMARK``."""
    watermark = null_if_empty(text_at(F.col("document"), "$.highwatermark"))
    parsed_df = with_document(jobs_df, F.col("system_parameter"))
    return parsed_df.withColumn(
        "high_water_mark",
        F.when(watermark == NO_WATERMARK, INITIAL_WATERMARK).otherwise(watermark),
    ).drop("document")


def _update_hold_flag(
    warehouse: Warehouse, old_flag: str, new_flag: str, region: str | None
) -> None:
    condition: Column = F.col("hold_flag") == old_flag
    if region is not None:
        condition &= F.col("region_code") == region
    with warehouse.transaction() as txn:
        txn.update(JOBS_TABLE, condition, {"hold_flag": F.lit(new_flag)})

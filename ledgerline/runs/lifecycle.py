"""Run lifecycle transitions: dispatch, claim, finish, retry and archive.

Each step is atomic and idempotent. When passed a transaction, a step joins it instead of committing separately.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import parse_count
from ledgerline.operators.ordering import with_group_position, with_position
from ledgerline.operators.schemas import conform_to_schema, union_all
from ledgerline.runs import (
    ARCHIVE_TABLE,
    NO_HOLD,
    JOBS_TABLE,
    LOCKS_TABLE,
    RECURRING_SCHEDULE_ID,
    RUN_ID_COLUMN,
    RUNS_TABLE,
)
from ledgerline.sources.warehouse import Snapshot, Transaction, Warehouse

TableStore = Warehouse | Transaction

MAX_TRIES = 3
# Stored parameters with no watermark, which force a full extract on the next load.
RESET_PARAMETERS = '{"datafile_loc": ""}'


def get_run_history(snapshot: Snapshot) -> DataFrame:
    """Return the union of live and archived runs, with each row's source in ``stored_in``."""
    table_labels = (
        {RUNS_TABLE: "live", ARCHIVE_TABLE: "archive"}
        if snapshot.has(ARCHIVE_TABLE)
        else {RUNS_TABLE: "live"}
    )
    return union_all(
        snapshot.read(table).withColumn("stored_in", F.lit(label))
        for table, label in table_labels.items()
    )


def get_due_jobs(jobs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return jobs that have never run and recurring jobs whose last run succeeded, excluding jobs on hold.

    Adds the ``reason`` and ``last_instance_id`` columns.
    """
    last_runs_df = runs_df.groupBy("job_id").agg(
        F.max(RUN_ID_COLUMN).alias("last_instance_id"),
        F.max(F.when(F.col("status") == "DONE", F.col(RUN_ID_COLUMN))).alias(
            "_last_done"
        ),
    )
    is_recurring_due = (F.col("schedule_id") == RECURRING_SCHEDULE_ID) & (
        F.col("last_instance_id") == F.col("_last_done")
    )
    reason = F.when(F.col("last_instance_id").isNull(), "never_run").when(
        is_recurring_due, "recurring"
    )
    active_jobs_df = jobs_df.filter(F.col("hold_flag") == NO_HOLD).join(
        last_runs_df, "job_id", "left"
    )
    return (
        active_jobs_df.withColumn("reason", reason)
        .dropna(subset="reason")
        .drop("_last_done")
    )


def dispatch(warehouse: TableStore, now: datetime) -> DataFrame:
    """Create a pending run for each due job, and return the new runs. Archived runs count as run history."""
    with warehouse.transaction() as txn:
        history_df = get_run_history(txn)
        next_id = (history_df.agg(F.max(RUN_ID_COLUMN)).first()[0] or 0) + 1
        new_runs_df = with_position(
            get_due_jobs(txn.read(JOBS_TABLE), history_df), ["job_id"], RUN_ID_COLUMN
        ).withColumns(
            {
                RUN_ID_COLUMN: F.col(RUN_ID_COLUMN) + next_id,
                "status": F.lit("NEW"),
                "try_num": F.lit(0),
                "ignore_flag": F.lit(NO_HOLD),
                "affected_row_count": F.lit("0"),
                **dict.fromkeys(["end_time", "job_comment"], F.lit("NONE")),
                **dict.fromkeys(
                    ["start_time", "time_created", "time_updated"], F.lit(str(now))
                ),
            }
        )
        txn.append(RUNS_TABLE, conform_to_schema(new_runs_df, txn.schema(RUNS_TABLE)))
    return new_runs_df


def get_ready_runs(jobs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return pending runs that are not held or ignored, with their ``priority`` and per-region ``queue_position``."""
    pending_df = runs_df.filter(
        (F.col("status") == "NEW")
        & (F.col("hold_flag") == NO_HOLD)
        & (F.col("ignore_flag") == NO_HOLD)
    )
    ready_df = pending_df.join(
        jobs_df.filter(F.col("hold_flag") == NO_HOLD), "job_id", "left_semi"
    )
    prioritised_df = ready_df.withColumn(
        "priority", parse_count(F.col("priority_value"))
    )
    return with_group_position(
        prioritised_df,
        ["region_code"],
        [F.asc_nulls_last("priority"), RUN_ID_COLUMN],
        "queue_position",
    )


def claim(warehouse: TableStore, worker_name: str, now: datetime) -> DataFrame:
    """Lock all ready runs for a worker, mark them as running, and return the updated runs.

    If two workers claim concurrently, only one can commit, so a run is never claimed twice.
    """
    with warehouse.transaction() as txn:
        claimed_df = txn.replace(
            "last_claim",
            get_ready_runs(txn.read(JOBS_TABLE), txn.read(RUNS_TABLE)).withColumns(
                {
                    "status": F.lit("RUN"),
                    "try_num": F.coalesce("try_num", F.lit(0)) + 1,
                    **dict.fromkeys(["worker_name", "job_comment"], F.lit(worker_name)),
                    **dict.fromkeys(["end_time", "time_updated"], F.lit(str(now))),
                }
            ),
        )
        txn.upsert(
            LOCKS_TABLE,
            claimed_df.select(RUN_ID_COLUMN, "worker_name"),
            [RUN_ID_COLUMN],
        )
        txn.upsert(
            RUNS_TABLE,
            conform_to_schema(claimed_df, txn.schema(RUNS_TABLE)),
            [RUN_ID_COLUMN],
        )
    return claimed_df


def finish(warehouse: TableStore, results_df: DataFrame) -> DataFrame:
    """Record run results, update each job's watermark from its latest success, and return the finished runs.

    ``results_df`` has ``result_id`` (arrival order), ``job_instance_id``, ``try_num``, ``outcome``, ``row_count``,
    ``system_parameter`` and ``reported_at``. Only the first DONE or FAIL for an in-progress run's current attempt is
    applied, so late, duplicate and conflicting results are ignored. A failed run keeps its parameters and watermark.
    """
    terminal_results_df = results_df.filter(F.col("outcome").isin("DONE", "FAIL"))
    payload = F.struct(
        "result_id", "outcome", "row_count", "system_parameter", "reported_at"
    )
    first_results_df = terminal_results_df.groupBy(RUN_ID_COLUMN, "try_num").agg(
        F.min_by(payload, "result_id").alias("report")
    )

    result = F.col("report")
    succeeded = result["outcome"] == "DONE"
    new_parameter = F.when(succeeded, result["system_parameter"])
    row_count = F.coalesce(result["row_count"], F.lit(0)).cast("string")
    updates = {
        "result_id": result["result_id"],
        "new_parameter": new_parameter,
        "status": result["outcome"],
        "time_updated": result["reported_at"],
        "end_time": F.when(succeeded, result["reported_at"]).otherwise(
            F.col("end_time")
        ),
        "affected_row_count": F.when(succeeded, row_count).otherwise(
            F.col("affected_row_count")
        ),
        "system_parameter": F.coalesce(new_parameter, "system_parameter"),
    }
    with warehouse.transaction() as txn:
        matched_df = (
            txn.read(RUNS_TABLE)
            .filter(F.col("status") == "RUN")
            .join(first_results_df, [RUN_ID_COLUMN, "try_num"])
        )
        finished_df = txn.replace(
            "last_finish", matched_df.withColumns(updates).drop("report")
        )
        txn.upsert(
            RUNS_TABLE,
            conform_to_schema(finished_df, txn.schema(RUNS_TABLE)),
            [RUN_ID_COLUMN],
        )
        runs_by_job = finished_df.dropna(subset="new_parameter").groupBy("job_id")
        watermarks_df = runs_by_job.agg(
            F.max_by("new_parameter", "result_id").alias("system_parameter")
        )
        txn.upsert(
            JOBS_TABLE,
            txn.read(JOBS_TABLE).drop("system_parameter").join(watermarks_df, "job_id"),
            ["job_id"],
        )
    return finished_df.drop("new_parameter")


def retry_failed(warehouse: TableStore, max_tries: int = MAX_TRIES) -> DataFrame:
    """Requeue retryable runs and release their locks. Return all failed runs with the ``action`` taken.

    After ``max_tries`` attempts the incremental load itself may be the cause, so the run is retried once as a full
    load unless the table is large.
    """
    is_small_table = ~F.col("job_argument").contains("table_size:large")
    action = (
        F.when(F.col("try_num") < max_tries, "retry")
        .when((F.col("try_num") == max_tries) & is_small_table, "retry_full")
        .otherwise("give_up")
    )
    full_load_args = F.replace(
        "job_argument", F.lit("etl_mode:incr"), F.lit("etl_mode:full")
    )
    updates = {
        "status": F.when(action == "give_up", "FAIL").otherwise("NEW"),
        "job_argument": F.when(action == "retry_full", full_load_args).otherwise(
            F.col("job_argument")
        ),
        "system_parameter": F.when(action == "retry_full", RESET_PARAMETERS).otherwise(
            F.col("system_parameter")
        ),
    }
    has_failed = F.col("status") == "FAIL"
    with warehouse.transaction() as txn:
        failed_df = txn.read(RUNS_TABLE).filter(has_failed)
        txn.update(RUNS_TABLE, has_failed & (action != "give_up"), updates)
        if txn.has(LOCKS_TABLE):
            txn.delete_keys(
                LOCKS_TABLE, failed_df.filter(action != "give_up"), [RUN_ID_COLUMN]
            )
    return failed_df.withColumns({"action": action, **updates})


def archive_completed_runs(warehouse: TableStore) -> None:
    """Move successful runs to the archive table and release their locks."""
    is_done = F.col("status") == "DONE"
    with warehouse.transaction() as txn:
        archived_df = txn.append(ARCHIVE_TABLE, txn.read(RUNS_TABLE).filter(is_done))
        txn.delete(RUNS_TABLE, is_done)
        if txn.has(LOCKS_TABLE):
            txn.delete_keys(LOCKS_TABLE, archived_df, [RUN_ID_COLUMN])


def run_scheduler_cycle(
    warehouse: Warehouse, results_df: DataFrame, worker_name: str, now: datetime
) -> DataFrame:
    """Run the finish, retry, dispatch, claim and archive steps in order, and return the new runs.

    Each step sees the previous step's writes. All five commit atomically, so an interruption leaves no partial state.
    """
    with warehouse.transaction() as txn:
        finish(txn, results_df)
        retry_failed(txn)
        new_runs_df = dispatch(txn, now)
        claim(txn, worker_name, now)
        archive_completed_runs(txn)
    return new_runs_df


def get_runs_with_lock_status(warehouse: Warehouse) -> DataFrame:
    """Return :func:`get_run_history` with a ``has_lock`` flag for each run, read from a single snapshot."""
    snapshot = warehouse.snapshot()
    runs_df = get_run_history(snapshot)
    if not snapshot.has(LOCKS_TABLE):
        return runs_df.withColumn("has_lock", F.lit(False))
    locks_df = snapshot.read(LOCKS_TABLE).select(
        RUN_ID_COLUMN, F.lit(True).alias("has_lock")
    )
    return runs_df.join(locks_df, RUN_ID_COLUMN, "left").fillna({"has_lock": False})

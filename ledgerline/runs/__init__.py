"""Job and run state tracking, implemented as table operations for an orchestrator to call."""

JOBS_TABLE = "job_defs"
RUNS_TABLE = "job_runs"
LOCKS_TABLE = "job_locks"
ARCHIVE_TABLE = "job_runs_archive"

RUN_ID_COLUMN = "job_instance_id"

# Values for the hold_flag and ignore_flag columns, followed by schedule_id.
NO_HOLD = "0"
MAINTENANCE_HOLD = "1000"
RECURRING_SCHEDULE_ID = "0"

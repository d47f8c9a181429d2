"""Monitoring reports for on-call engineers, selected by tag."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import log_time, seconds_between, time_literal
from ledgerline.operators.latest import latest_row
from ledgerline.operators.schemas import union_all
from ledgerline.runs import RUN_ID_COLUMN
from ledgerline.sources.tables import create_dataframe

REGIONS = ("na", "sa", "eu")
TAGS = (
    "job_failure",
    "longest_job",
    "run_time",
    *(f"run_time_{region}" for region in REGIONS),
)


def report(runs_df: DataFrame, tag: str, now: datetime | None = None) -> DataFrame:
    """Build the report for one of :data:`TAGS`. ``now`` is the report time in UTC and defaults to the current time."""
    if tag not in TAGS:
        raise ValueError(f"the tag must be one of {TAGS}, not {tag!r}")
    if tag == "job_failure":
        return get_failed_runs(runs_df)
    if tag == "longest_job":
        return summarise_open_runs(
            runs_df, now or datetime.now(UTC).replace(tzinfo=None)
        )
    if tag != "run_time":
        runs_df = runs_df.filter(F.col("region_code") == tag.removeprefix("run_time_"))
    return get_run_durations(runs_df)


def get_failed_runs(runs_df: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    label = F.concat(
        F.lit("Failed "), F.upper("region_code"), F.lit(" jobs: "), "job_name"
    )
    failed_df = runs_df.filter(
        (F.col("status") == "FAIL") & F.col("region_code").isin(*regions)
    )
    return failed_df.select(
        RUN_ID_COLUMN, label.alias("job_label"), "try_num", "start_time"
    )


def get_run_durations(runs_df: DataFrame) -> DataFrame:
    """Return the duration of each job's latest successful run, ordered by region and job name."""
    successful_df = runs_df.filter(
        (F.col("status") == "DONE") & F.col("job_id").isNotNull()
    )
    output_columns = [
        "region_code",
        "job_id",
        RUN_ID_COLUMN,
        "job_name",
        "priority_value",
    ]
    latest_df = latest_row(
        successful_df.select(*output_columns, "start_time", "end_time"),
        ["region_code", "job_id"],
        [RUN_ID_COLUMN],
    )
    parsed_df = latest_df.select(
        *output_columns,
        log_time(F.col("start_time")).alias("started_at"),
        log_time(F.col("end_time")).alias("ended_at"),
    )
    durations_df = parsed_df.withColumn(
        "duration_s", seconds_between(F.col("started_at"), F.col("ended_at"))
    )
    return durations_df.orderBy("region_code", "job_name", "job_id")


def summarise_open_runs(
    runs_df: DataFrame, now: datetime, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Return each region's count of pending and in-progress runs and the age of the oldest, including idle regions."""
    is_open = F.col("status").isin("NEW", "RUN") & F.col("region_code").isin(*regions)
    open_runs_df = runs_df.filter(is_open).select(
        "region_code", "status", log_time(F.col("start_time")).alias("started_at")
    )
    regions_df = create_dataframe(
        runs_df.sparkSession, [(region,) for region in regions], "region_code string"
    )
    oldest_start = F.min("started_at")
    return (
        union_all([open_runs_df, regions_df])
        .groupBy("region_code")
        .agg(
            F.count("status").alias("open_runs"),
            oldest_start.alias("oldest_start"),
            seconds_between(oldest_start, time_literal(now)).alias("open_for_s"),
        )
    )

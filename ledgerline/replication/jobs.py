"""Run replication jobs configured entirely by an argument string and stored parameters."""

import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.arguments import parse_arguments
from ledgerline.replication.replicate import replicate_from_watermark
from ledgerline.replication.settings import ReplicationSettings
from ledgerline.session import run_concurrently
from ledgerline.sources.systems import System
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Sentinel stored for a job that has no watermark yet.
NO_WATERMARK = "not available"
RESULT_SCHEMA = "job_name string, status string, source_rows bigint, checked_rows bigint, system_parameter string, error string"


@dataclass(frozen=True)
class Job:
    """A replication job definition.

    ``arguments`` has the form ``key:value;key:value``. ``parameters`` is JSON containing the ``highwatermark``, if any.
    """

    name: str
    arguments: str
    parameters: str | None = None

    @property
    def target(self) -> tuple[str, str | None]:
        """The job's target system and table."""
        arguments = parse_arguments(self.arguments)
        table = arguments.get("target_object") or arguments.get("source_object")
        return arguments.get("target_system", "warehouse"), table


@dataclass(frozen=True)
class JobResult:
    """The result of a job run. ``parameters`` holds the parameters for the next run."""

    name: str
    status: str
    source_rows: int | None
    checked_rows: int | None
    parameters: str | None
    error: str | None = None


def run_job(job: Job, systems: Mapping[str, System]) -> JobResult:
    """Run a job, logging any exception and returning it as a result with status ``FAIL``."""
    try:
        return _execute_job(job, systems)
    except Exception as error:
        log.warning("job %s failed: %s", job.name, error)
        return JobResult(
            job.name,
            "FAIL",
            None,
            None,
            job.parameters,
            f"{type(error).__name__}: {error}",
        )


def run_jobs(
    jobs: Sequence[Job], systems: Mapping[str, System], journal: Warehouse
) -> DataFrame:
    """Run jobs, append their results to ``job_results`` in ``journal``, and return the results.

    Jobs with different targets run concurrently. Jobs with the same target run sequentially in the order given.
    """
    jobs_by_target = defaultdict(list)
    for job in jobs:
        jobs_by_target[job.target].append(job)
    results = run_concurrently(
        journal.spark,
        lambda queue: [run_job(job, systems) for job in queue],
        jobs_by_target.values(),
    )
    results_df = create_dataframe(
        journal.spark, map(astuple, chain.from_iterable(results)), RESULT_SCHEMA
    )
    with journal.transaction() as txn:
        return txn.append("job_results", results_df)


def _execute_job(job: Job, systems: Mapping[str, System]) -> JobResult:
    arguments = parse_arguments(job.arguments)
    parameters = json.loads(job.parameters or "{}")
    settings = ReplicationSettings.from_arguments(arguments)
    source = systems[arguments.get("source_system", "source")].read(
        arguments["source_object"]
    )
    target = systems[job.target[0]]
    if not isinstance(target, Warehouse):
        raise TypeError("the target system must be a warehouse")

    watermark = parameters.get("highwatermark")
    if settings.mode == "hist":
        source = source.filter(
            F.col(settings.key_columns[0]).between(
                int(parameters["lowwatermark"]), int(watermark)
            )
        )
    result = replicate_from_watermark(
        source, target, settings, None if watermark == NO_WATERMARK else watermark
    )

    next_params = (
        json.dumps({**parameters, "highwatermark": result.mark})
        if result.mark
        else job.parameters
    )
    return JobResult(
        job.name,
        "DONE" if result.passed else "FAIL",
        result.source_rows,
        result.checked_rows,
        next_params,
    )

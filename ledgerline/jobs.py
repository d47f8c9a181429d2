"""Discover the built-in jobs: every public ``(spark, data_dir)`` function in a package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

JobFunction = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "replication",
    "plans",
    "validation",
    "profiling",
    "runs",
    "streaming",
    "ingest",
    "cleansing",
    "markets",
    "feeds",
    "pages",
    "text",
    "learning",
)


def discover_jobs() -> dict[str, JobFunction]:
    jobs = {}
    for package in PACKAGES:
        module = importlib.import_module(f"{__package__}.{package}.queries")
        for name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = job
    return jobs


def read_expected_sql(job: JobFunction) -> str | None:
    """Return the job's equivalent DuckDB query from the adjacent ``sql`` directory, or ``None`` if there is none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None

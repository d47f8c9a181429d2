"""Command-line interface: run ``python -m ledgerline <command>``, or pass ``__main__.py`` to spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.names import named
from ledgerline.ingest.huge_json import load_huge_file
from ledgerline.ingest.json_files import JsonIngest
from ledgerline.ingest.mixed_files import MixedFileLoader
from ledgerline.jobs import discover_jobs
from ledgerline.learning.clusters import DEFAULT_NUM_CLUSTERS, select_valid_vectors
from ledgerline.learning.halving import search_hyperparameters
from ledgerline.learning.levels import Levels
from ledgerline.learning.running_clusters import OnlineKMeans
from ledgerline.operators.cleaning import stamp
from ledgerline.operators.schemas import normalise_column_names
from ledgerline.plans.replication_jobs import replication_jobs
from ledgerline.profiling.columns import approximate_profile, exact_profile
from ledgerline.replication.backfill import Backfill
from ledgerline.replication.drop_box import DropFolderLoader
from ledgerline.replication.extract import VerifiedExtract
from ledgerline.replication.jobs import Job, run_jobs
from ledgerline.replication.provision import provision
from ledgerline.replication.repair import repair_ranges
from ledgerline.replication.replicate import get_watermark
from ledgerline.runs import RUNS_TABLE, definitions, lifecycle, monitor
from ledgerline.session import build_session, materialise
from ledgerline.sources.systems import (
    CatalogDatabase,
    System,
    open_systems,
    read_settings,
)
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.changes import MESSAGE_SCHEMA
from ledgerline.streaming.mirror import CdcMirror
from ledgerline.streaming.monitor import FeedMonitor
from ledgerline.streaming.topics import read_folder_stream
from ledgerline.streaming.updates import UpdateFeed
from ledgerline.text.exports import export_model_entities, export_model_sentiment
from ledgerline.validation import compare, counts, gates, table_tests
from ledgerline.validation.hash_tree import filter_to_mismatched_ranges
from ledgerline.validation.stored_gates import run_stored_gates

ANNOTATORS = {"entities": export_model_entities, "sentiment": export_model_sentiment}
COMPARERS = {"cells": compare.differing_cells, "rows": compare.differing_rows}


class CommandResult(NamedTuple):
    """A command's output rows and pass/fail status."""

    rows: DataFrame | None = None
    passed: bool = True


class Commands:
    """CLI command handlers. Each method's docstring is its help text, and its parameters are the command's options."""

    def __init__(self, spark: SparkSession, systems: dict[str, System]):
        self.spark = spark
        self.systems = systems

    def run(self, job: str, data: str) -> CommandResult:
        """Run a built-in job on a folder of Parquet tables."""
        jobs = discover_jobs()
        if job not in jobs:
            raise LookupError(f"there is no job {job!r}; the command 'jobs' lists them")
        return CommandResult(jobs[job](self.spark, data))

    def show(self, table: str) -> CommandResult:
        """Show a table."""
        return CommandResult(self._table(table))

    def adopt(self, name: str, path: str) -> CommandResult:
        """Register existing Parquet data as a warehouse table without copying it."""
        self._warehouse().adopt(**{name: path})
        return CommandResult()

    def append(self, table: str, target: str) -> CommandResult:
        """Append a table to a warehouse table, normalising column names and adding a load timestamp."""
        with self._warehouse().transaction() as txn:
            return CommandResult(
                txn.append(
                    target,
                    stamp(normalise_column_names(self._table(table)), _utc_now()),
                )
            )

    def compact(self, name: str, key: str) -> CommandResult:
        """Compact a warehouse table, sorting by key, and list the folders that no table references."""
        with self._warehouse().transaction() as txn:
            txn.compact(name, key)
        unused_folders = [(folder,) for folder in self._warehouse().unused_folders()]
        return CommandResult(
            create_dataframe(self.spark, unused_folders, "unused_folder string")
        )

    def replicate(self, jobs_file: str) -> CommandResult:
        """Run the replication jobs in a file (name: packed arguments), each from its target's stored watermark."""
        jobs = []
        for name, packed_args in read_settings(jobs_file).items():
            system, target = Job(name, packed_args).target
            watermark = get_watermark(self._warehouse(system), target)
            jobs.append(
                Job(name, packed_args, json.dumps({"highwatermark": watermark}))
            )
        results = run_jobs(jobs, self.systems, self._warehouse())
        return CommandResult(
            results, results.filter(F.col("status") != "DONE").isEmpty()
        )

    def backfill(self, table: str, target: str, key: str) -> CommandResult:
        """Start or resume a backfill of a table into the warehouse by key range."""
        job = Backfill(self._table(table), self._warehouse(), target, key)
        job.run()
        return CommandResult(self._warehouse().read(job.finished))

    def extract(self, table: str, folder: str, key: str) -> CommandResult:
        """Export a table by key range into a new subfolder, and verify the files."""
        source = self._table(table)
        ledger = VerifiedExtract(
            source, VerifiedExtract.start(source, folder, table.partition(".")[2], key)
        ).run()
        return CommandResult(
            ledger, ledger.filter(F.col("verdict") != "match").isEmpty()
        )

    def mirror(self, feed: str, target: str, key: str) -> CommandResult:
        """Ingest a folder's new CDC messages for the warehouse table of the same name; show quarantined messages."""
        mirror = CdcMirror(self._warehouse(), target, target, key)
        mirror.consumer().catch_up(read_folder_stream(self.spark, feed, MESSAGE_SCHEMA))
        return CommandResult(self._warehouse().read(mirror.quarantine))

    def fold(self, target: str, key: str) -> CommandResult:
        """Merge a CDC mirror's pending changes into its target table."""
        CdcMirror(self._warehouse(), target, target, key).fold()
        return CommandResult()

    def ingest(self, folder: str, target: str) -> CommandResult:
        """Load new JSON files under a folder into a warehouse table."""
        job = JsonIngest(self._warehouse(), target)
        job.load_folder(folder)
        return CommandResult(self._warehouse().read(job.ledger))

    def widen(self, target: str) -> CommandResult:
        """Show the records that 'ingest' has loaded into a table, with one column per JSON key."""
        return CommandResult(JsonIngest(self._warehouse(), target).read())

    def load_files(self, folder: str, target: str, columns: str) -> CommandResult:
        """Load a folder's new files, detecting formats from content rather than file names; show failed files."""
        job = MixedFileLoader(self._warehouse(), target, columns)
        job.load(folder)
        exceptions = self._warehouse().read(job.exceptions)
        return CommandResult(exceptions, exceptions.isEmpty())

    def load_json(self, file: str, target: str, columns: str) -> CommandResult:
        """Load an arbitrarily large file of JSON arrays, numbering its records."""
        load_huge_file(self._warehouse(), target, file, columns)
        return CommandResult(self._warehouse().read(f"{target}_ledger"))

    def drop_box(self, folder: str) -> CommandResult:
        """Append each pending manifest's data file to the warehouse table it specifies."""
        results = DropFolderLoader(self._warehouse(), folder).run()
        return CommandResult(results, results.filter("outcome != 'loaded'").isEmpty())

    def offer(
        self, table: str, target: str, tests_file: str, delivery: str
    ) -> CommandResult:
        """Append a table to a warehouse table only if it passes the data quality tests in a file (name: settings)."""
        gated_load = table_tests.GatedLoad(self._warehouse(), target)
        for name, settings in read_settings(tests_file).items():
            gated_load.register(name, table_tests.from_settings(settings))
        committed, test_results = gated_load.offer(delivery, self._table(table))
        return CommandResult(test_results, committed)

    def repair(
        self, table: str, target: str, key: str, ignore: list[str]
    ) -> CommandResult:
        """Reload the key ranges in which a warehouse table differs from its source, and show them."""
        return CommandResult(
            repair_ranges(
                self._table(table).drop(*ignore), self._warehouse(), target, key
            ).ranges
        )

    def poll(self, table: str, target: str, stamp: str, key: str) -> CommandResult:
        """Upsert rows changed since the last poll into a warehouse table; show rows with no timestamp."""
        feed = UpdateFeed(self._warehouse(), target, stamp, key)
        feed.poll(self._table(table))
        feed.mirror(target).catch_up(feed.stream())
        return CommandResult(self._warehouse().read(f"{target}_unstamped"))

    def traffic(self, feed: str, target: str, delay_hours: float) -> CommandResult:
        """Count a folder's new CDC messages by hour, separating out late-arriving messages."""
        feed_monitor = FeedMonitor(
            self._warehouse(), target, timedelta(hours=delay_hours)
        )
        feed_monitor.catch_up(read_folder_stream(self.spark, feed, MESSAGE_SCHEMA))
        return CommandResult(feed_monitor.report())

    def provision(self, source: str, catalog: str) -> CommandResult:
        """Create and describe a populated target and an empty staging table in a catalogue for each source table."""
        source_system = self._system(source)
        database = self._system(catalog)
        if not isinstance(database, CatalogDatabase):
            raise ValueError(f"the system {catalog!r} must be of kind catalog")
        results = provision(
            database,
            {name: source_system.read(name) for name in source_system.table_names()},
        )
        return CommandResult(
            database.describe(), all(result.passed for result in results)
        )

    def levels(
        self, table: str, folder: str, features: list[str], extend: str | None
    ) -> CommandResult:
        """Index a table's categorical feature levels, or extend a saved index, and save the result to a new folder."""
        if bool(features) == bool(extend):
            raise ValueError("give either --features or --extend")
        saved_index = Levels.load(self.spark, extend) if extend else None
        index = (
            saved_index.extended(self._table(table))
            if saved_index
            else Levels.fit(self._table(table), features)
        )
        index.save(folder)
        return CommandResult(index.listed(since=saved_index))

    def search(
        self,
        table: str,
        label: str,
        grid_file: str,
        folder: str,
        key: str,
        ignore: list[str],
    ) -> CommandResult:
        """Search a hyperparameter grid file (kind: parameter: values) and save the best classifier to a new folder."""
        labelled = self._table(table).filter(named(label).isin(0, 1))
        features = labelled.drop(label, key, *ignore).columns
        search_result = search_hyperparameters(
            labelled, features, label, key, read_settings(grid_file)
        )
        search_result.winner.save(self.spark, folder)
        return CommandResult(search_result.trials)

    def cluster(
        self, table: str, column: str, name: str, batch_no: int, key: str, clusters: int
    ) -> CommandResult:
        """Update a named k-means model's centroids with one numbered batch of vectors, and show the loss per batch."""
        model = OnlineKMeans(self._warehouse(), name, key, clusters)
        model.take_in(select_valid_vectors(self._table(table), key, column), batch_no)
        return CommandResult(model.losses())

    def compare(
        self, table: str, copy: str, key: str, by: str, hashes: bool, ignore: list[str]
    ) -> CommandResult:
        """List the differences between a table and its copy."""
        dfs = [self._table(name).drop(*ignore) for name in (table, copy)]
        if by == "window":
            diff_df = compare.compare_by_key(
                *compare.sample_key_window(*dfs, key), key
            ).filter(F.col("verdict") != "equal")
        else:
            diff_df = COMPARERS[by](
                *(filter_to_mismatched_ranges(*dfs, key) if hashes else dfs), key
            )
        differences = materialise(diff_df)
        return CommandResult(differences, differences.isEmpty())

    def reconcile(self, source: str, target: str) -> CommandResult:
        """Record row counts for all tables in two systems and compare the tables present in both."""
        source_counts, target_counts = (
            counts.count_system_rows(self.spark, name, self._system(name))
            for name in (source, target)
        )
        report = counts.reconcile(
            source_counts.unionByName(target_counts), self._warehouse(), source, target
        )
        return CommandResult(report, report.filter(F.col("difference") != 0).isEmpty())

    def gates(self, system: str, gates_file: str) -> CommandResult:
        """Run the threshold checks in a file (a list of name, query, comparison, threshold) against a system."""
        checks = [gates.ThresholdGate(**entry) for entry in read_settings(gates_file)]
        results = gates.run_threshold_gates(self.spark, self._system(system), checks)
        return CommandResult(results, results.filter(~F.col("passed")).isEmpty())

    def stored_gates(self, system: str) -> CommandResult:
        """Run the quality gates stored as warehouse jobs against a system, and record the results."""
        results = run_stored_gates(self._warehouse(), self._system(system))
        return CommandResult(results, results.filter("passed IS NOT TRUE").isEmpty())

    def annotate(
        self, task: str, table: str, column: str, model: str, folder: str
    ) -> CommandResult:
        """Run a pretrained model on a text column, and export the rows with predictions to a new subfolder."""
        return CommandResult(
            ANNOTATORS[task](self._table(table), named(column), model, folder)
        )

    def register(self, catalog: str, source: str, target: str) -> CommandResult:
        """Register a replication job for each source table in a column catalogue, skipping tables that have one."""
        jobs = replication_jobs(self._table(catalog), source, target)
        return CommandResult(
            definitions.register_replication_jobs(self._warehouse(), jobs)
        )

    def profile(self, table: str, approximate: bool) -> CommandResult:
        """Profile every column of a table."""
        return CommandResult(
            (approximate_profile if approximate else exact_profile)(self._table(table))
        )

    def monitor(self, tag: str) -> CommandResult:
        """Report on the warehouse's job runs."""
        return CommandResult(monitor.report(self._warehouse().read(RUNS_TABLE), tag))

    def runs(
        self, step: str, region: str | None, worker: str, reports: str | None
    ) -> CommandResult:
        """Run one scheduler step on the warehouse's jobs and runs, or the full cycle from finish to archive."""
        if step in ("all", "finish") and not reports:
            raise ValueError(f"the step {step!r} needs --reports")
        warehouse, now = self._warehouse(), _utc_now()
        steps = {
            "all": lambda: lifecycle.run_scheduler_cycle(
                warehouse, self._table(reports), worker, now
            ),
            "finish": lambda: lifecycle.finish(warehouse, self._table(reports)),
            "dispatch": lambda: lifecycle.dispatch(warehouse, now),
            "claim": lambda: lifecycle.claim(warehouse, worker, now),
            "retry": lambda: lifecycle.retry_failed(warehouse),
            "store-marks": lambda: definitions.update_job_watermarks(warehouse),
            "archive": lambda: lifecycle.archive_completed_runs(warehouse),
            "hold": lambda: definitions.hold(warehouse, region),
            "release": lambda: definitions.release(warehouse, region),
        }
        return CommandResult(steps[step]())

    def _system(self, name: str) -> System:
        if name not in self.systems:
            raise LookupError(
                f"the file given as --systems must name a system {name!r}"
            )
        return self.systems[name]

    def _warehouse(self, name: str = "warehouse") -> Warehouse:
        system = self._system(name)
        if not isinstance(system, Warehouse):
            raise ValueError(f"the system {name!r} must be of kind warehouse")
        return system

    def _table(self, qualified_name: str) -> DataFrame:
        system, _, name = qualified_name.partition(".")
        return self._system(system).read(name)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


TABLE = {"metavar": "SYSTEM.TABLE"}
KEY_OPTION = {"default": "id", "help": "the key column (default: id)"}
COLUMN_LIST_OPTION = {"nargs": "*", "default": [], "metavar": "COLUMN"}
SCHEMA_OPTION = {
    "required": True,
    "help": "names and types, as in 'id bigint, note string'",
}
OPTIONS = {
    "run": {
        "job": {},
        "--data": {"required": True, "help": "the folder that holds <table>.parquet"},
    },
    "show": {"table": TABLE},
    "adopt": {"name": {}, "path": {}},
    "append": {"table": TABLE, "target": {}},
    "compact": {"name": {}, "--key": KEY_OPTION},
    "replicate": {"jobs_file": {}},
    "backfill": {"table": TABLE, "target": {}, "--key": KEY_OPTION},
    "extract": {"table": TABLE, "folder": {}, "--key": KEY_OPTION},
    "mirror": {"feed": {}, "target": {}, "--key": KEY_OPTION},
    "fold": {"target": {}, "--key": KEY_OPTION},
    "ingest": {"folder": {}, "target": {}},
    "widen": {"target": {}},
    "load_files": {"folder": {}, "target": {}, "--columns": SCHEMA_OPTION},
    "load_json": {"file": {}, "target": {}, "--columns": SCHEMA_OPTION},
    "drop_box": {"folder": {}},
    "offer": {
        "table": TABLE,
        "target": {},
        "tests_file": {},
        "--delivery": {"required": True, "help": "its name"},
    },
    "repair": {
        "table": TABLE,
        "target": {},
        "--key": KEY_OPTION,
        "--ignore": COLUMN_LIST_OPTION,
    },
    "poll": {
        "table": TABLE,
        "target": {},
        "--stamp": {"default": "updated_at"},
        "--key": KEY_OPTION,
    },
    "traffic": {
        "feed": {},
        "target": {},
        "--delay-hours": {"type": float, "default": 24},
    },
    "provision": {"source": {}, "catalog": {}},
    "levels": {
        "table": TABLE,
        "folder": {},
        "--features": COLUMN_LIST_OPTION,
        "--extend": {"metavar": "FOLDER"},
    },
    "search": {
        "table": TABLE,
        "label": {},
        "grid_file": {},
        "folder": {},
        "--key": KEY_OPTION,
        "--ignore": COLUMN_LIST_OPTION,
    },
    "cluster": {
        "table": TABLE,
        "column": {},
        "name": {},
        "batch_no": {"type": int},
        "--key": KEY_OPTION,
        "--clusters": {"type": int, "default": DEFAULT_NUM_CLUSTERS},
    },
    "compare": {
        "table": TABLE,
        "copy": TABLE,
        "--key": KEY_OPTION,
        "--by": {"choices": [*COMPARERS, "window"], "default": "rows"},
        "--hashes": {
            "action": "store_true",
            "help": "join only the key ranges whose hashes differ",
        },
        "--ignore": COLUMN_LIST_OPTION,
    },
    "reconcile": {"source": {}, "target": {}},
    "gates": {"system": {}, "gates_file": {}},
    "stored_gates": {"system": {}},
    "annotate": {
        "task": {"choices": list(ANNOTATORS)},
        "table": TABLE,
        "column": {},
        "model": {"help": "a folder with model.onnx, tokenizer.json and config.json"},
        "folder": {},
    },
    "register": {
        "catalog": TABLE,
        "--source": {"default": "source"},
        "--target": {"default": "warehouse"},
    },
    "profile": {"table": TABLE, "--approximate": {"action": "store_true"}},
    "monitor": {"tag": {"choices": monitor.TAGS}},
    "runs": {
        "step": {
            "choices": "finish retry dispatch claim archive all store-marks hold release".split()
        },
        "--reports": TABLE | {"help": "what the workers reported"},
        "--region": {"help": "hold or release only this region"},
        "--worker": {"default": "worker_0", "help": "who claims"},
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerline", description="Data operations on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    for name, options in OPTIONS.items():
        help_text = inspect.getdoc(getattr(Commands, name))
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=help_text, description=help_text
        )
        for option, kwargs in options.items():
            subparser.add_argument(option, **kwargs)
        subparser.add_argument(
            "--systems", help="a YAML file that describes the systems by name"
        )
        subparser.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 if a job or check failed, and 2 for usage errors."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    systems_file = options.pop("systems")
    output_path = options.pop("output")
    try:
        settings = read_settings(systems_file) if systems_file else {}
        spark = build_session(settings={"spark.ui.showConsoleProgress": "false"})
        result = getattr(
            Commands(spark, open_systems(spark, settings)), command.replace("-", "_")
        )(**options)
    except (AnalysisException, FileNotFoundError, LookupError, ValueError) as error:
        parser.exit(2, f"ledgerline {command}: {error}\n")
    if result.rows is not None and output_path:
        result.rows.write.parquet(output_path)
    elif result.rows is not None:
        result.rows.show(50, truncate=60)
    return 0 if result.passed else 1

"""Copy-on-write Parquet tables with atomic multi-table commits.

Spark writes every change as new Parquet files. A commit is a small JSON manifest that lists each table's folders
and stores the matching job state (watermarks, batch IDs). A job that fails before committing has no visible
effect. Files are never modified or deleted, so concurrent readers are unaffected.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from ledgerline.functions.values import any_of, is_true
from ledgerline.operators.schemas import conform_to_schema, union_all, wider_schema
from ledgerline.session import run_concurrently
from ledgerline.sources import files

FILE_COLUMN = "_file"
# When more files than this are rewritten, the join output is re-sorted so each file keeps a narrow key range.
UNSORTED_FILES = 16
# Small folders are compacted when a table would exceed this many, to keep commits small and reads fast.
MAX_FOLDERS = 32
# Maximum retired (tombstoned) files per table. A change that would exceed it rewrites whole folders instead.
MAX_RETIRED_FILES = 1024
# Maximum number of key ranges used to prune an integer key lookup. Finer ranges would not skip any more data.
KEY_SPANS = 32
MIN_SPAN_KEYS = 4096
MAX_COMMIT_ATTEMPTS = 20
COMMIT_LOCK = threading.Lock()


class CommitConflictError(RuntimeError):
    """A concurrent commit conflicted with this transaction. Nothing was committed; retry the transaction."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema, adopted (external) paths, managed folders and retired (tombstoned) files."""

    schema: dict
    adopted: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)

    def without(self, folders: list[str]) -> "StoredTable":
        folder_names = {folder.rpartition("/")[2] for folder in folders}
        return replace(
            self,
            folders=[folder for folder in self.folders if folder not in folders],
            retired=[
                path for path in self.retired if _folder_name(path) not in folder_names
            ],
        )


class _Retired(NamedTuple):
    rows: DataFrame
    are_few: bool


class Snapshot:
    """The tables and the job state of a warehouse as of one commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, StoredTable],
        state: dict,
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = dict(tables)
        self.state = dict(state)
        self.used: set[str] = set()

    def has(self, name: str) -> bool:
        self.used.add(name)
        return name in self.tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name).schema)

    def read(self, name: str) -> DataFrame:
        return self.read_with_files(name).drop(FILE_COLUMN)

    def read_with_files(self, name: str) -> DataFrame:
        """Read a table with each row's source file path in the ``_file`` column."""
        return self._rows(self._table(name))

    def unseen(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, which may not exist. Evaluates ``df`` more than once."""
        if not self.has(name):
            return df
        return df.join(
            self.near(name, df, keys[0]).select(*keys), list(keys), "left_anti"
        )

    def near(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Read a table pruned to the key ranges of ``df``, returning a superset of the rows with matching keys."""
        return _prune_by_key_ranges(self.read(name), df, key)

    def _table(self, name: str) -> StoredTable:
        if not self.has(name):
            raise LookupError(f"no table {name!r} in {self.root}")
        return self.tables[name]

    def _rows(self, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        path_groups = [paths for paths in (table.adopted, table.folders) if paths]
        if not path_groups:
            return (
                conform_to_schema(self.spark.range(0), schema)
                .withColumn(FILE_COLUMN, F.lit(""))
                .limit(0)
            )
        reader = self.spark.read.schema(schema)
        df = union_all(
            reader.parquet(*paths).withColumn(FILE_COLUMN, F.col("_metadata.file_path"))
            for paths in path_groups
        )
        return df.filter(~_is_in_files(table.retired)) if table.retired else df


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after the commit."""

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield this transaction, so jobs that normally commit separately can share a single commit."""
        yield self

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        self.tables[name] = StoredTable(schema.toNullable().jsonValue())

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a table. The source files are never copied or modified."""
        schema = self.spark.read.parquet(path).schema
        self.tables[name] = StoredTable(
            schema.jsonValue(), adopted=[files.qualify_path(self.spark, path)]
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        self.create(name, df.schema)
        return self.append(name, df)

    def append(self, name: str, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Append ``df`` to a table and return the written rows.

        The table is created if needed, and its schema evolves to include new columns, which are null for existing
        rows. Schema evolution rewrites existing rows only when a column type must be widened.
        """
        if not self.has(name):
            self.create(name, df.schema)
        current_schema = self.schema(name)
        schema = wider_schema(current_schema, df.schema)
        if any(
            old.dataType != new.dataType for old, new in zip(current_schema, schema)
        ):
            self.replace(name, conform_to_schema(self.read(name), schema))
        folder = self._write(name, conform_to_schema(df, schema), rows_per_file)
        self._make_room(name, rows_per_file)
        table = self.tables[name]
        self.tables[name] = replace(
            table, schema=schema.jsonValue(), folders=[*table.folders, folder]
        )
        return self.spark.read.schema(schema).parquet(folder)

    def append_each(self, outputs: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Append to several tables concurrently and return the rows written to each."""
        return run_concurrently(
            self.spark, lambda name: self.append(name, outputs[name]), outputs
        )

    def append_table(self, name: str, source_name: str) -> None:
        """Append all rows of another table. Newly written files with the same schema are referenced, not copied."""
        if not self.has(name):
            self.create(name, self.schema(source_name))
        self._make_room(name)
        target = self.tables[name]
        source = self.tables[source_name]
        is_shareable = not (
            source.adopted
            or source.retired
            or set(source.folders) & set(target.folders)
        )
        if is_shareable and target.schema == source.schema:
            self.tables[name] = replace(target, folders=target.folders + source.folders)
        else:
            self.append(name, self.read(source_name))

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with a matching key, and return the written rows."""
        staging_name = f"{name}.incoming"
        staged_df = self.replace(staging_name, df)
        if self.has(name):
            self.delete_keys(name, staged_df, keys)
        self.append_table(name, staging_name)
        del self.tables[staging_name]
        return staged_df

    def delete_keys(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete all rows whose key appears in ``df``. Evaluates ``df`` more than once."""
        keys_df, keys = df.select(*keys), list(keys)
        candidates_df = _prune_by_key_ranges(
            self.read_with_files(name), keys_df, keys[0]
        )
        if retired := self._retire(
            name, candidates_df.join(keys_df, keys, "left_semi")
        ):
            retained_df = retired.rows.join(keys_df, keys, "left_anti")
            self.append(
                name,
                (
                    retained_df.drop(FILE_COLUMN)
                    if retired.are_few
                    else _cluster_by_key(retained_df, keys[0])
                ),
            )

    def delete(self, name: str, condition: Column) -> None:
        if retired := self._retire(name, self.read_with_files(name).filter(condition)):
            self.append(
                name, retired.rows.filter(~is_true(condition)).drop(FILE_COLUMN)
            )

    def update(
        self, name: str, condition: Column, assignments: Mapping[str, Column]
    ) -> None:
        """Update the rows that match a condition. All expressions are evaluated against the pre-update row."""
        updates = {
            column: F.when(condition, value).otherwise(F.col(column))
            for column, value in assignments.items()
        }
        if retired := self._retire(name, self.read_with_files(name).filter(condition)):
            self.append(name, retired.rows.withColumns(updates).drop(FILE_COLUMN))

    def compact(self, name: str, key: str) -> None:
        """Compact a table fragmented by many small writes into one folder, clustered by ``key``."""
        self.replace(name, _cluster_by_key(self.read_with_files(name), key))

    def _write(self, name: str, df: DataFrame, rows_per_file: int) -> str:
        folder = files.new_subfolder(f"{self.root}/tables", name)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        return folder

    def _retire(self, name: str, matched_df: DataFrame) -> _Retired | None:
        """Logically remove the files containing the matched rows and return all their rows for rewriting."""
        capacity = max(MAX_RETIRED_FILES - len(self.tables[name].retired), 0)
        paths = [
            path
            for (path,) in matched_df.select(FILE_COLUMN)
            .distinct()
            .limit(capacity + 1)
            .collect()
        ]
        if len(paths) > capacity:
            return _Retired(self._retire_folders(name, matched_df), are_few=False)
        return (
            _Retired(self._retire_files(name, paths), len(paths) <= UNSORTED_FILES)
            if paths
            else None
        )

    def _retire_folders(self, name: str, matched_df: DataFrame) -> DataFrame:
        """Logically remove folders with matched rows and return all their rows. Adopted data counts as one folder."""
        table = self.tables[name]
        managed = {folder.rpartition("/")[2]: folder for folder in table.folders}
        folder_name = F.element_at(F.split(FILE_COLUMN, "/"), -2)
        affected = {
            row[0]
            for row in matched_df.select(
                F.when(folder_name.isin(list(managed)), folder_name)
            )
            .distinct()
            .collect()
        }
        removed = replace(
            table,
            adopted=[],
            folders=[
                folder
                for folder_name, folder in managed.items()
                if folder_name in affected
            ],
        )
        remaining = table.without(removed.folders)
        if None in affected:
            removed = replace(removed, adopted=table.adopted)
            remaining = replace(
                remaining,
                adopted=[],
                retired=[
                    path for path in remaining.retired if _folder_name(path) in managed
                ],
            )
        self.tables[name] = remaining
        return self._rows(removed)

    def _retire_files(self, name: str, paths: list[str]) -> DataFrame:
        retired_df = self.read_with_files(name).filter(_is_in_files(paths))
        table = replace(self.tables[name], retired=self.tables[name].retired + paths)
        affected = set(map(_folder_name, paths))
        retired_counts = Counter(map(_folder_name, table.retired))
        fully_retired_folders = [
            folder
            for folder in table.folders
            if (folder_name := folder.rpartition("/")[2]) in affected
            and retired_counts[folder_name]
            == files.count_matching(self.spark, f"{folder}/*.parquet")
        ]
        self.tables[name] = table.without(fully_retired_folders)
        return retired_df

    def _make_room(self, name: str, rows_per_file: int = 0) -> None:
        """Compact a table's smallest folders once it reaches ``MAX_FOLDERS``.

        To limit write amplification, compaction stops at the largest folder no bigger than all smaller ones combined.
        """
        table = self.tables[name]
        if len(table.folders) < MAX_FOLDERS:
            return
        sizes, folders = zip(
            *sorted(
                (files.size_in_bytes(self.spark, folder), folder)
                for folder in table.folders
            )
        )
        eligible_indices = (
            index
            for index, total in enumerate(accumulate(sizes))
            if total >= 2 * sizes[index]
        )
        small_folders = list(folders[: max(eligible_indices, default=1) + 1])
        df = self._rows(replace(table, adopted=[], folders=small_folders)).drop(
            FILE_COLUMN
        )
        remaining = table.without(small_folders)
        self.tables[name] = replace(
            remaining,
            folders=[*remaining.folders, self._write(name, df, rows_per_file)],
        )


class Warehouse:
    """A set of transactional tables under one root folder.

    Multiple processes can write concurrently if renames never overwrite, as on HDFS. On an object store
    without that guarantee, use a single writer process at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._version_seen = 0

    def snapshot(self) -> Snapshot:
        version = self._latest_version()
        manifest = (
            files.read_json(self.spark, self._commit_path(version)) if version else {}
        )
        tables = {
            name: StoredTable(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        return Snapshot(
            self.spark, self.root, version, tables, manifest.get("state", {})
        )

    def table_names(self) -> list[str]:
        return sorted(self.snapshot().tables)

    def has(self, name: str) -> bool:
        return self.snapshot().has(name)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def adopt(self, **paths: str) -> "Warehouse":
        """Register existing Parquet data as tables, given as ``name=path``."""
        with self.transaction() as txn:
            for name, path in paths.items():
                txn.adopt(name, path)
        return self

    def unused_folders(self) -> list[str]:
        """List the data folders no table references. They are safe to delete once all jobs started earlier have ended."""
        referenced = {
            folder
            for table in self.snapshot().tables.values()
            for folder in table.folders
        }
        existing = (
            f"{self.root}/tables/{name}"
            for name in files.list_matching_names(self.spark, f"{self.root}/tables/*")
        )
        return [folder for folder in existing if folder not in referenced]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it when the block exits without an exception."""
        base = self.snapshot()
        txn = Transaction(self.spark, self.root, base.version, base.tables, base.state)
        yield txn
        tables = _changed_entries(txn.tables, base.tables)
        state = _changed_entries(txn.state, base.state)
        if not tables and not state:
            return
        latest = base
        with COMMIT_LOCK:
            for _ in range(MAX_COMMIT_ATTEMPTS):
                if self._try_commit(latest, tables, state):
                    return
                latest = self.snapshot()
                conflicts = _changed_entries(latest.tables, base.tables).keys() & (
                    txn.used | tables.keys()
                )
                conflicts |= (
                    _changed_entries(latest.state, base.state).keys() & state.keys()
                )
                if conflicts:
                    raise CommitConflictError(
                        f"changed by another job: {sorted(conflicts)}"
                    )
        raise CommitConflictError(
            f"other jobs committed first {MAX_COMMIT_ATTEMPTS} times"
        )

    def _latest_version(self) -> int:
        """Return the latest commit version, probing forward from the cached version to avoid relisting the commit log."""
        version = self._version_seen
        if not files.exists(self.spark, self._commit_path(version)):
            latest_commit_file = files.get_last_matching_name(
                self.spark, f"{self.root}/commits/*.json"
            )
            version = (
                int(latest_commit_file.removesuffix(".json"))
                if latest_commit_file
                else 0
            )
        while files.exists(self.spark, self._commit_path(version + 1)):
            version += 1
        self._version_seen = version
        return version

    def _try_commit(self, latest: Snapshot, tables: dict, state: dict) -> bool:
        entries = {
            name: asdict(table) for name, table in (latest.tables | tables).items()
        }
        manifest = {"tables": entries, "state": latest.state | state}
        try:
            files.write_json(
                self.spark, self._commit_path(latest.version + 1), manifest
            )
        except FileExistsError:
            return False
        return True

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"


def _changed_entries(new: dict, old: dict) -> dict:
    return {name: value for name, value in new.items() if old.get(name) != value}


def _folder_name(file: str) -> str:
    return file.split("/")[-2]


def _is_in_files(paths: Sequence[str]) -> Column:
    # Build one SQL expression to avoid a JVM call per path. Paths are URL-encoded and contain no backslashes.
    return F.expr(
        f"{FILE_COLUMN} in ("
        + ",".join("'" + path.replace("'", "\\'") + "'" for path in paths)
        + ")"
    )


def _cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by ``key``. The source file breaks ties, so a skewed key can span several partitions."""
    return (
        df.repartitionByRange(key, FILE_COLUMN)
        .sortWithinPartitions(key)
        .drop(FILE_COLUMN)
    )


def _prune_by_key_ranges(
    table_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter a table to the key ranges of ``keys_df``, enabling data skipping with Parquet min/max statistics.

    Integer keys are bucketed into several ranges, so a single old key does not force a scan of every later file.
    """
    key_type = keys_df.schema[key].dataType
    bounds = F.min(key).cast("string"), F.max(key).cast("string")
    ranges = keys_df.agg(*bounds).dropna().collect()
    if (
        ranges
        and isinstance(key_type, IntegralType)
        and (total_width := int(ranges[0][1]) - int(ranges[0][0])) > MIN_SPAN_KEYS
    ):
        bucket_width = max(total_width // (KEY_SPANS - 1) + 1, MIN_SPAN_KEYS)
        buckets_df = (
            keys_df.groupBy(F.call_function("div", F.col(key), F.lit(bucket_width)))
            .agg(*bounds)
            .dropna()
        )
        ranges = [(low, high) for _, low, high in buckets_df.collect()]
    return table_df.filter(
        any_of(
            F.col(key).between(*(F.lit(bound).cast(key_type) for bound in key_range))
            for key_range in ranges
        )
    )

"""Connectors for systems that store tables, looked up by name to keep connection details out of jobs."""

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path
from typing import Protocol

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.names import named, quote_identifier
from ledgerline.operators.schemas import conform_to_schema
from ledgerline.session import run_concurrently, get_parallelism
from ledgerline.sources import files
from ledgerline.sources.tables import create_dataframe, load_table, table_path
from ledgerline.sources.warehouse import Warehouse

JDBC_BATCH_ROWS = 10_000
COLUMN_METADATA_SCHEMA = (
    "table_name string, column_name string, ordinal_position int, data_type string, is_partition boolean, "
    "partition_count bigint, row_count bigint, filled_values bigint"
)
FILE_READERS = {
    "parquet": {"format": "parquet", "mergeSchema": True},
    "orc": {"format": "orc"},
    "csv": {
        "format": "csv",
        "header": True,
        "multiLine": True,
        "escape": '"',
        "enforceSchema": False,
    },
    "json": {"format": "json", "multiLine": True},
    "jsonl": {"format": "json"},
}


class System(Protocol):
    """A data source that can list and read tables."""

    def table_names(self) -> list[str]: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder of ``<name>.parquet`` tables."""

    spark: SparkSession
    root: str

    def table_names(self) -> list[str]:
        file_names = files.list_matching_names(self.spark, table_path(self.root, "*"))
        return [name.removesuffix(".parquet") for name in file_names]

    def read(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)


@dataclass(frozen=True)
class FileFolder:
    """A folder of files or subfolders whose format is inferred from the extension: ``sales.csv.gz``, ``events.json``."""

    spark: SparkSession
    root: str

    def table_names(self) -> list[str]:
        return [
            name
            for name in files.list_matching_names(self.spark, f"{self.root}/*")
            if self._reading(name)
        ]

    def read(self, name: str) -> DataFrame:
        if not self._reading(name):
            raise LookupError(
                f"{name!r} has none of the suffixes {sorted(FILE_READERS)}"
            )
        return self.spark.read.load(
            f"{self.root}/{name}", recursiveFileLookup=True, **self._reading(name)
        )

    @staticmethod
    def _reading(name: str) -> dict | None:
        suffixes = reversed(name.lower().split(".")[1:])
        return next(
            (FILE_READERS[suffix] for suffix in suffixes if suffix in FILE_READERS),
            None,
        )


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the Spark session catalog. ``location`` sets its storage path only if it has to be created."""

    spark: SparkSession
    database: str
    location: str | None = None

    def table_names(self) -> list[str]:
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(self.database)
            if not table.isTemporary
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._full_name(name))

    def create(self) -> None:
        """Create the database if it does not exist."""
        location_clause = " LOCATION :location" if self.location else ""
        params = {"name": self.database} | (
            {"location": self.location} if self.location else {}
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}", params
        )

    def create_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty Parquet table unless it exists. One that exists with other columns is refused."""
        if not self.spark.catalog.tableExists(self._full_name(name)):
            empty_df = conform_to_schema(self.spark.range(0), schema)
            empty_df.write.saveAsTable(
                self._full_name(name), format="parquet", partitionBy=list(partition_by)
            )
        if dict(self.read(name).dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{self.database}.{name} exists with other columns: {self.read(name).schema.toDDL()}"
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Insert rows, matching their columns by name."""
        conform_to_schema(df, self.read(name).schema).write.insertInto(
            self._full_name(name)
        )

    def describe(self) -> DataFrame:
        """Return catalog metadata for every column of every table, with partition, row and non-null counts."""
        table_metadata = run_concurrently(
            self.spark, self._describe, self.table_names()
        )
        return create_dataframe(
            self.spark, chain.from_iterable(table_metadata), COLUMN_METADATA_SCHEMA
        )

    def _describe(self, name: str) -> list[tuple]:
        columns, n_partitions = self.spark.catalog.listColumns(self._full_name(name)), 0
        if any(column.isPartition for column in columns):
            n_partitions = self.spark.sql(
                "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self._full_name(name)}
            ).count()
        n_rows, *non_null_counts = (
            self.read(name)
            .agg(F.count("*"), *(F.count(named(column.name)) for column in columns))
            .first()
        )
        return [
            (
                name,
                column.name,
                position,
                column.dataType,
                column.isPartition,
                n_partitions,
                n_rows,
                n_non_null,
            )
            for position, (column, n_non_null) in enumerate(
                zip(columns, non_null_counts), 1
            )
        ]

    def _full_name(self, name: str) -> str:
        return f"{self.database}.{quote_identifier(name)}"


@dataclass(frozen=True)
class JdbcDatabase:
    """One schema of a relational database, such as PostgreSQL, MySQL or Redshift.

    ``options`` are Spark's JDBC options. ``split_keys`` maps each large table to an integer partition column, used to
    read key ranges over parallel connections. Filters and projections are pushed down to the database.
    """

    spark: SparkSession
    schema: str
    options: Mapping[str, str] = field(repr=False)
    split_keys: Mapping[str, str] = field(default_factory=dict)
    max_connections: int | None = None

    def table_names(self) -> list[str]:
        return sorted(
            row[0] for row in self._listing("tables").select("table_name").collect()
        )

    def read(self, name: str) -> DataFrame:
        table = f"{self.schema}.{name}"
        split_key = self.split_keys.get(name)
        if split_key is None:
            return self._load(dbtable=table)
        low, high = self._load(
            query=f"select min({split_key}) as low, max({split_key}) as high from {table}"
        ).first()
        n_partitions = self.max_connections or get_parallelism(self.spark)
        bounds = {"lowerBound": int(low or 0), "upperBound": int(high or 0)}
        return self._load(
            dbtable=table,
            partitionColumn=split_key,
            numPartitions=n_partitions,
            **bounds,
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Insert rows, creating the table if needed. Tasks commit independently, so a retry can insert duplicates."""
        n_connections = self.max_connections or get_parallelism(self.spark)
        options = {
            "batchsize": JDBC_BATCH_ROWS,
            "numPartitions": n_connections,
            **self.options,
        }
        df.write.format("jdbc").options(
            **options, dbtable=f"{self.schema}.{name}"
        ).mode("append").save()

    def column_listing(self, system_name: str) -> DataFrame:
        """Return the schema's column metadata in the format expected by the catalog checks and the job generator."""
        return self._listing("columns").select(
            F.lit(system_name).alias("system_name"),
            F.col("table_name").alias("tbl_name"),
            F.col("column_name").alias("col_name"),
            "ordinal_position",
            "data_type",
            F.col("character_maximum_length").alias("max_chars"),
            "numeric_precision",
            "numeric_scale",
        )

    def _listing(self, view: str) -> DataFrame:
        return self._load(dbtable=f"information_schema.{view}").filter(
            F.col("table_schema") == self.schema
        )

    def _load(self, **options) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", **{"fetchsize": JDBC_BATCH_ROWS, **self.options, **options}
        )


SYSTEM_KINDS = {
    "parquet": ParquetFolder,
    "files": FileFolder,
    "catalog": CatalogDatabase,
    "jdbc": JdbcDatabase,
    "warehouse": Warehouse,
}


def open_systems(
    spark: SparkSession, settings: Mapping[str, Mapping]
) -> dict[str, System]:
    """Build connectors from ``{name: {"kind": ..., ...}}``, expanding ``${NAME}`` environment variables in values."""
    systems = {}
    for name, raw_config in settings.items():
        config = _expand_env_vars(raw_config)
        kind = config.pop("kind", None)
        if kind not in SYSTEM_KINDS:
            raise ValueError(
                f"system {name!r} needs a kind out of {sorted(SYSTEM_KINDS)}"
            )
        systems[name] = SYSTEM_KINDS[kind](spark, **config)
    return systems


def read_settings(path: str):
    """Parse a YAML or JSON settings file."""
    return yaml.safe_load(Path(path).read_text(encoding="utf-8"))


def _expand_env_vars(value):
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(entry) for key, entry in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(placeholder: re.Match) -> str:
    if placeholder[1] not in os.environ:
        raise LookupError(f"the environment variable {placeholder[1]} is not set")
    return os.environ[placeholder[1]]

"""Load a folder of Parquet, ORC, JSON and CSV files, optionally gzipped, detecting formats by content, not file name."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ledgerline.functions.documents import UNLIMITED_LENGTH_OPTIONS, elements
from ledgerline.functions.names import deduplicate_names, named
from ledgerline.functions.values import any_of
from ledgerline.ingest import signatures
from ledgerline.ingest.huge_json import split_arrays, with_parsed_row
from ledgerline.operators.reshape import with_computed, with_document
from ledgerline.session import (
    run_concurrently,
    stored,
    get_parallelism,
    new_work_folder,
)
from ledgerline.sources import files
from ledgerline.sources.delimited import DelimitedFormat
from ledgerline.sources.listing import list_files
from ledgerline.sources.record_ranges import (
    PART_BYTES,
    cut_into_parts,
    strip_part_suffix,
)
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Transaction, Warehouse

# Lineage column holding each row's source file path.
SOURCE_PATH_COLUMN = "file-path"
FILES_PER_WAVE = 10_000
LEDGER_SCHEMA = "file_path string, file_format string, gzipped boolean"
EXCEPTIONS_SCHEMA = f"{LEDGER_SCHEMA}, reason string"
# Spark error conditions that indicate a bad file rather than a cluster failure.
FILE_READ_ERRORS = ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")


class _StagingResult(NamedTuple):
    """The staging ``table`` for a group of files (``None`` if the read failed) and the reason for each ``refused`` file."""

    table: str | None
    refused: dict[str, str]


class MixedFileLoader:
    """Loads each file into ``table`` once and atomically, recording its detected format in ``<table>_ledger``.

    Columns are matched by name, case-insensitively: missing columns are null and undeclared columns are dropped.
    A file that fails to load is recorded in ``<table>_exceptions`` and retried on the next run. The failure reason
    is ``empty_file``, ``unknown_format``, ``damaged_file``, ``wrong_columns`` or ``bad_record``.

    Files are validated while their rows are staged. If all files with a given layout are valid, the staged data is
    committed without a rewrite, so each file is parsed and written once. CSV files larger than ``part_bytes`` are first
    split at record boundaries so they can be read in parallel.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        columns: StructType | str,
        part_bytes: int = PART_BYTES,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.part_bytes = part_bytes
        self.columns = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self.table = table
        self.ledger = f"{table}_ledger"
        self.exceptions = f"{table}_exceptions"

    def load(self, root: str) -> None:
        """List and inspect new files on the executors, then load them with Spark's readers, one commit per batch."""
        with self.warehouse.transaction() as change:
            if not change.has(self.table):
                change.create(
                    self.table,
                    StructType(
                        [*self.columns, StructField(SOURCE_PATH_COLUMN, StringType())]
                    ),
                )
            if not change.has(self.ledger):
                change.create(self.ledger, StructType.fromDDL(LEDGER_SCHEMA))
            new_files_df = list_files(self.spark, root).join(
                change.read(self.ledger), "file_path", "left_anti"
            )
            inspected_df = self._with_large_files_cut(self._inspected(new_files_df))
            change.replace(
                self.exceptions,
                inspected_df.dropna(subset="reason").drop("layout", "readable_path"),
            )
        pending_files = (
            inspected_df.where("reason IS NULL")
            .orderBy("file_format", "layout", "file_path")
            .toLocalIterator()
        )
        while batch := list(islice(pending_files, FILES_PER_WAVE)):
            with self.warehouse.transaction() as change:
                self._load_wave(change, batch)

    def _inspected(self, files_df: DataFrame) -> DataFrame:
        scratch_dir = files.qualify_path(
            self.spark, new_work_folder(self.spark, "unpacked")
        )
        files.make_folder(self.spark, scratch_dir)
        column_names = {name.lower() for name in self.columns.names}
        inspect_file = partial(
            signatures.inspect,
            columns=column_names,
            scratch=scratch_dir,
            part_bytes=self.part_bytes,
        )
        signature_type = to_arrow_type(
            DataType.fromDDL(signatures.FILE_SIGNATURE_SCHEMA)
        )

        @F.arrow_udf(signatures.FILE_SIGNATURE_SCHEMA)
        def inspect_files(paths: pa.Array) -> pa.Array:
            return pa.array(
                [inspect_file(path) for path in paths.to_pylist()], signature_type
            )

        repartitioned_df = files_df.repartition(get_parallelism(self.spark))
        inspected_df = repartitioned_df.select(
            "file_path", inspect_files("path").alias("finding")
        )
        return stored(inspected_df.select("file_path", "finding.*"), "findings")

    def _with_large_files_cut(self, inspected_df: DataFrame) -> DataFrame:
        """Split each large CSV file and point its ``readable_path`` at the directory of part files."""
        csv_files_df = inspected_df.where(
            "file_format = 'csv' AND reason IS NULL"
        ).select(
            F.col("readable_path").alias("path"),
            F.col("readable_bytes").alias("size_bytes"),
            F.get_json_object("layout", "$[0]").alias("delimiter"),
            F.get_json_object("layout", "$[1]").alias("line_end"),
        )
        parts_df = cut_into_parts(csv_files_df, self.part_bytes).withColumnRenamed(
            "path", "readable_path"
        )
        joined_df = inspected_df.join(parts_df, "readable_path", "left")
        return joined_df.withColumn(
            "readable_path", F.coalesce("parts", "readable_path")
        ).drop("parts", "readable_bytes")

    def _load_wave(self, change: Transaction, wave: Sequence[Row]) -> None:
        reasons_by_path = {}
        for staging_table, rejected_files in chain(
            *run_concurrently(
                self.spark, partial(self._stage, change), _group_by_layout(wave)
            )
        ):
            reasons_by_path |= rejected_files
            if staging_table and rejected_files:
                rejected_paths_df = F.broadcast(
                    create_dataframe(
                        self.spark,
                        zip(rejected_files),
                        f"`{SOURCE_PATH_COLUMN}` string",
                    )
                )
                change.append(
                    self.table,
                    change.read(staging_table).join(
                        rejected_paths_df, SOURCE_PATH_COLUMN, "left_anti"
                    ),
                )
            elif staging_table:
                change.append_table(self.table, staging_table)
            change.tables.pop(staging_table, None)
        outcomes = [
            (
                file.file_path,
                file.file_format,
                file.gzipped,
                reasons_by_path.get(file.file_path),
            )
            for file in wave
        ]
        outcomes_df = create_dataframe(
            self.spark, outcomes, EXCEPTIONS_SCHEMA
        ).coalesce(1)
        loaded_df = outcomes_df.where("reason IS NULL").drop("reason")
        rejected_df = outcomes_df.dropna(subset="reason")
        change.append_each({self.ledger: loaded_df, self.exceptions: rejected_df})

    def _stage(
        self, change: Transaction, file_group: Sequence[Row]
    ) -> list[_StagingResult]:
        """Write a group of files to a staging table. On a read error, bisect the group to isolate the corrupt file."""
        staging_table = f"{self.table}.{uuid.uuid4().hex}"
        observation = Observation()
        validation_metric = F.collect_set(
            F.struct(named(SOURCE_PATH_COLUMN), "_unfit")
        ).alias("verdicts")
        try:
            change.replace(
                staging_table,
                self._rows(file_group)
                .observe(observation, validation_metric)
                .drop("_unfit"),
            )
        except (Py4JJavaError, PySparkException) as error:
            change.tables.pop(staging_table, None)
            if any(condition in str(error) for condition in FILE_READ_ERRORS):
                if len(file_group) == 1:
                    return [
                        _StagingResult(None, {file_group[0].file_path: "damaged_file"})
                    ]
                return self._stage(change, file_group[::2]) + self._stage(
                    change, file_group[1::2]
                )
            if isinstance(error, AnalysisException):
                return [
                    _StagingResult(
                        None, {file.file_path: "wrong_columns" for file in file_group}
                    )
                ]
            raise
        results = set(map(tuple, observation.get["verdicts"]))
        return [
            _StagingResult(
                staging_table,
                {
                    path: "bad_record"
                    for path, is_invalid in results
                    if is_invalid or (path, False) not in results
                },
            )
        ]

    def _rows(self, file_group: Sequence[Row]) -> DataFrame:
        """Read files that share a layout into the declared columns, a source path and an ``_unfit`` (invalid) flag.

        The flag is null for a JSON object whose declared columns are all null. Such an object is loaded only if another
        record in the same file has a non-null declared column.
        """
        paths = [file.readable_path for file in file_group]
        file_format = file_group[0].file_format
        layout = file_group[0].layout
        if file_format == "json":
            rows_df = self._json_rows(paths, layout)
        elif file_format == "csv":
            delimiter, line_end, header = json.loads(layout)
            column_names = deduplicate_names(header, taken=["_unfit", "_metadata"])
            raw_df = DelimitedFormat(delimiter, line_end=line_end).read_fields(
                self.spark, paths, column_names
            )
            rows_df = self._converted(raw_df, F.isnotnull("_unfit"))
        else:
            rows_df = self._converted(
                self.spark.read.load(paths, file_format), F.lit(False)
            )
        path_pairs = [(file.readable_path, file.file_path) for file in file_group]
        path_lookup_df = F.broadcast(
            create_dataframe(
                self.spark, path_pairs, f"_path string, `{SOURCE_PATH_COLUMN}` string"
            )
        )
        return rows_df.join(path_lookup_df, "_path", "left").drop("_path")

    def _converted(self, source_df: DataFrame, is_invalid: Column) -> DataFrame:
        """Cast to the declared schema, flagging a record as invalid if a cast fails or no declared column is present."""
        source_columns = {name.lower(): named(name) for name in source_df.columns}
        raw_values = {
            column.name: source_columns.get(column.name.lower(), F.lit(None))
            for column in self.columns
        }
        cast_values = {
            column.name: raw_values[column.name].try_cast(column.dataType)
            for column in self.columns
        }
        has_cast_failure = any_of(
            raw_values[name].isNotNull() & cast_values[name].isNull()
            for name in cast_values
        )
        has_no_declared_columns = F.lit(
            not any(name.lower() in source_columns for name in cast_values)
        )
        columns = (value.alias(name) for name, value in cast_values.items())
        return source_df.select(
            *columns,
            _source_file_path(),
            (is_invalid | has_cast_failure | has_no_declared_columns).alias("_unfit"),
        )

    def _json_rows(self, paths: list[str], layout: str) -> DataFrame:
        schema = StructType([*self.columns, StructField("_unfit", StringType())])
        options = UNLIMITED_LENGTH_OPTIONS | {"columnNameOfCorruptRecord": "_unfit"}
        if layout == signatures.JSON_LINES:
            rows_df = (
                self.spark.read.options(**options)
                .json(paths, schema)
                .select("*", _source_file_path())
            )
        elif layout == signatures.JSON_LARGE_ARRAY:
            rows_df = self._large_array_rows(paths)
        else:
            text_df = self.spark.read.text(paths, wholetext=True).select(
                "value", _source_file_path()
            )
            exploded = F.explode(
                F.coalesce(elements(F.col("document")), F.array("document"))
            )
            records_df = with_document(
                text_df, F.ltrim("value", F.lit("\ufeff"))
            ).select("_path", exploded.alias("record"))
            parsed_df = with_computed(
                records_df, "row", F.from_json(F.to_json("record"), schema, options)
            )
            rows_df = parsed_df.select("row.*", "_path")
        has_value = any_of(named(name).isNotNull() for name in self.columns.names)
        return rows_df.withColumn(
            "_unfit", F.when(F.isnotnull("_unfit"), True).when(has_value, False)
        )

    def _large_array_rows(self, paths: list[str]) -> DataFrame:
        """Read large JSON arrays in parallel. A truncated file yields a single invalid record."""
        elements_df, malformed_ids = split_arrays(
            self.spark, paths, F.xxhash64(_source_file_path()), appended=False
        )
        malformed_df = create_dataframe(
            self.spark, zip(malformed_ids), "file_no bigint"
        )
        records_df = with_parsed_row(
            elements_df.unionByName(malformed_df, allowMissingColumns=True),
            self.columns,
        )
        path_lookup_df = create_dataframe(
            self.spark, zip(paths), "_path string"
        ).withColumn("file_no", F.xxhash64("_path"))
        is_invalid = F.when(F.isnull("row"), True).alias("_unfit")
        return records_df.join(F.broadcast(path_lookup_df), "file_no").select(
            "row.*", is_invalid, "_path"
        )


def _group_by_layout(wave: Sequence[Row]) -> Iterator[list[Row]]:
    groups = defaultdict(list)
    for file in wave:
        groups[file.file_format, file.layout].append(file)
    return iter(groups.values())


def _source_file_path() -> Column:
    """Decode Spark's file URL for each row into the listed path, or the parts directory if the file was split."""
    decoded = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return strip_part_suffix(F.regexp_replace(decoded, r"\Afile:/+", "file:/")).alias(
        "_path"
    )

"""Read and write delimited files with lossless round trips."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ledgerline.functions.documents import MICROSECOND_JSON_OPTIONS
from ledgerline.functions.names import named
from ledgerline.operators.schemas import columns_of_type
from ledgerline.operators.totals import with_group_total
from ledgerline.session import materialise

NESTED_TYPES = ArrayType | MapType | StructType


@dataclass(frozen=True)
class DelimitedFormat:
    """Format options for reading and writing delimited files.

    Nulls are written as empty fields and empty strings as a pair of quotes. Leading and trailing whitespace, line
    breaks, backslashes and microseconds are preserved. Nested values are encoded as JSON and binary values as hex.
    Blank lines are skipped, so a single-column table loses its null rows. With CRLF line endings, Spark's reader
    drops NUL characters.
    """

    delimiter: str = ","
    quote: str = '"'
    line_end: str = "\n"
    header_lines: int = 1
    time_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    compression: str = "none"
    # Limit file size because multiline files are not splittable: each is read by a single task.
    rows_per_file: int = 1_000_000

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> "DelimitedFormat":
        """Build a format from a job's settings, ignoring unrelated keys."""
        option_names = ("delimiter", "quote", "line_end", "time_format")
        string_options = {
            name: settings[name] for name in option_names if name in settings
        }
        return cls(**string_options, header_lines=int(settings.get("header_lines", 1)))

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to a directory, which must not already exist."""
        if self.header_lines > 1:
            raise ValueError("files are written with one header line or none")
        encoded_columns = {
            name: F.to_json(named(name), MICROSECOND_JSON_OPTIONS)
            for name in columns_of_type(df, NESTED_TYPES)
        }
        encoded_columns |= {
            name: F.hex(named(name)) for name in columns_of_type(df, BinaryType)
        }
        df.withColumns(encoded_columns).write.partitionBy(*partition_by).options(
            **self._shared_options(),
            emptyValue=self.quote * 2,
            compression=self.compression,
            maxRecordsPerFile=self.rows_per_file,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(path)

    def read(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: StructType | str,
        strict: bool = True,
    ) -> DataFrame:
        """Read delimited files, mapping fields to the given schema by position.

        Malformed records fail the job if ``strict`` is set, and are dropped otherwise.
        """
        file_schema, decoded_columns = StructType(), {}
        for field in StructType.fromDDL(schema) if isinstance(schema, str) else schema:
            if isinstance(field.dataType, NESTED_TYPES):
                json_options = {
                    **MICROSECOND_JSON_OPTIONS,
                    "mode": "FAILFAST" if strict else "PERMISSIVE",
                }
                decoded_columns[field.name] = F.from_json(
                    named(field.name), field.dataType, json_options
                )
            elif isinstance(field.dataType, BinaryType):
                decoded_columns[field.name] = (
                    F.to_binary if strict else F.try_to_binary
                )(named(field.name))
            file_schema.add(
                field.name,
                StringType() if field.name in decoded_columns else field.dataType,
            )

        reader = self._reader(spark)
        if self.header_lines > 1:
            return self._below_long_header(
                reader, path, file_schema, strict
            ).withColumns(decoded_columns)
        return reader.csv(
            path, file_schema, mode="FAILFAST" if strict else "DROPMALFORMED"
        ).withColumns(decoded_columns)

    def read_fields(
        self, spark: SparkSession, paths: list[str], column_names: Sequence[str]
    ) -> DataFrame:
        """Read all fields as strings. Records with the wrong field count also keep their raw text in ``_unfit``."""
        schema = StructType(
            [StructField(name, StringType()) for name in (*column_names, "_unfit")]
        )
        return self._reader(spark).csv(
            paths, schema, columnNameOfCorruptRecord="_unfit"
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        # Spark reads every empty field as nullValue, so use a sentinel that cannot collide with real data.
        return spark.read.options(
            **self._shared_options(), multiLine=True, nullValue=uuid.uuid4().hex
        )

    def _below_long_header(
        self,
        reader: DataFrameReader,
        path: str | list[str],
        schema: StructType,
        strict: bool,
    ) -> DataFrame:
        """Read the records that follow a multiline header.

        Spark skips at most one header line, so the header is read as possibly malformed records and then dropped.
        """
        read_schema = StructType([*schema, StructField("_unfit", StringType())])
        raw_df = reader.csv(path, read_schema, columnNameOfCorruptRecord="_unfit")
        indexed_df = raw_df.withColumns(
            {
                "_file": F.col("_metadata.file_path"),
                "_place": F.monotonically_increasing_id(),
            }
        )
        with_offset_df = with_group_total(
            materialise(indexed_df),
            ["_file"],
            "_first",
            F.min,
            F.col("_place"),
            spread_by="_place",
        )
        numbered_df = with_offset_df.withColumn(
            "_place", F.col("_place") - F.col("_first") + 1
        ).drop("_first")
        on_malformed = (
            F.raise_error(F.format_string("unfit record in %s: %s", "_file", "_unfit"))
            if strict
            else False
        )
        is_valid_row = (
            F.when(F.col("_place") <= self.header_lines, False)
            .when(F.isnull("_unfit"), True)
            .otherwise(on_malformed)
        )
        return numbered_df.filter(is_valid_row).drop("_unfit", "_file", "_place")

    def _shared_options(self) -> dict:
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "lineSep": self.line_end,
            "header": self.header_lines == 1,
            "timestampNTZFormat": self.time_format,
            "timestampFormat": self.time_format + "[XXX]",
        }

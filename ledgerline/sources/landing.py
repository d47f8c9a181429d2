"""Read a landing folder as a DataFrame with one row per non-empty file: ``file_path``, ``modified_at``, ``file_text``."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerline.session import get_parallelism
from ledgerline.sources import files
from ledgerline.sources.listing import list_files, open_stream

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# The file stream source ignores files this much older than the newest one. Spark's default is one week.
MAX_FILE_AGE = "36500d"
# Matches relative paths with a segment that Spark's built-in readers skip as hidden.
HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z))"


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files under ``root``, with paths relative to it."""
    visible_df = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    return _decode_files(visible_df, root).union(
        read_listed(list_hidden_files(spark, root))
    )


def watch_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream each file once, regardless of its age on arrival. Skips hidden files (see :func:`list_hidden_files`)."""
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    return _decode_files(reader.schema(BINARY_FILE_SCHEMA).load(root), root)


def list_hidden_files(spark: SparkSession, root: str) -> DataFrame:
    """List the non-empty files that Spark skips because a path segment starts with a dot or an underscore."""
    return list_files(spark, root).filter(
        F.col("file_path").rlike(HIDDEN_PATH_PATTERN) & (F.col("size_bytes") > 0)
    )


def read_listed(listing: DataFrame) -> DataFrame:
    """Read the files in a listing. Unlike a UDF, ``mapInArrow`` is not duplicated into downstream filters."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with open_stream(path) as stream:
                    yield batch[index : index + 1].append_column(
                        "content", pa.array([stream.read()], pa.binary())
                    )

    schema = StructType([*listing.schema, StructField("content", BinaryType())])
    binary_df = listing.repartition(get_parallelism(listing.sparkSession)).mapInArrow(
        read_files, schema
    )
    return binary_df.select("file_path", "modified_at", _file_text())


def filter_by_subfolder(landing_df: DataFrame, subfolder: str) -> DataFrame:
    """Filter to the files under a subfolder of the landing folder, at any depth."""
    return landing_df.filter(F.col("file_path").startswith(f"{subfolder}/"))


def _file_text() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string")).alias("file_text")


def _decode_files(binary_df: DataFrame, root: str) -> DataFrame:
    prefix = files.qualify_path(binary_df.sparkSession, root).rstrip("/") + "/"
    return binary_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        _file_text(),
    )

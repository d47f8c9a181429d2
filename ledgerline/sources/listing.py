"""Distributed recursive file listing. It runs on executors, so the paths never have to fit in driver memory."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.operators.schemas import union_all
from ledgerline.session import stored, get_parallelism
from ledgerline.sources import files
from ledgerline.sources.tables import create_dataframe

LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_file": pa.bool_(),
        "size_bytes": pa.int64(),
        "nanos": pa.int64(),
    }
)
# Hadoop writes checksum files next to local files and omits them from its own listings.
CHECKSUM_FILE_PATTERN = re.compile(r"\..*\.crc", re.DOTALL)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root``, including empty and hidden ones. Folders at the same depth are listed in parallel.

    Returns ``file_path`` (relative to the root), ``path`` (fully qualified), ``modified_at`` and ``size_bytes``.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(root)
    root_uri = files.qualify_path(spark, root).rstrip("/")

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, arrow_path = files.resolve_arrow_path(root_uri)
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            entries = [
                (folder + entry.base_name, entry.is_file, entry.size, entry.mtime_ns)
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{arrow_path}/{folder}", allow_not_found=True)
                )
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
                and not CHECKSUM_FILE_PATTERN.fullmatch(entry.base_name)
            ]
            if entries:
                yield pa.record_batch(list(zip(*entries)), LISTING_SCHEMA)

    level_dfs = []
    folders_df = create_dataframe(spark, [("",)], "folder string")
    n_folders = 1
    while n_folders:
        partitioned_df = (
            folders_df.repartition(min(n_folders, get_parallelism(spark)))
            if n_folders > 1
            else folders_df
        )
        level_dfs.append(
            stored(
                partitioned_df.mapInArrow(
                    list_folders, from_arrow_schema(LISTING_SCHEMA)
                ),
                "listing",
            )
        )
        folders_df = (
            level_dfs[-1].where("NOT is_file").selectExpr("file_path || '/' AS folder")
        )
        n_folders = folders_df.count()
    return (
        union_all(level_dfs)
        .where("is_file")
        .select(
            "file_path",
            F.concat(F.lit(f"{root_uri}/"), "file_path").alias("path"),
            F.timestamp_millis(F.expr("nanos div 1000000"))
            .cast("timestamp_ntz")
            .alias("modified_at"),
            "size_bytes",
        )
    )


def open_stream(path: str, compression: str | None = None) -> pa.NativeFile:
    """Open a listed file as a byte stream, for use on executors. Compression is never inferred from the extension."""
    filesystem, arrow_path = files.resolve_arrow_path(path)
    return filesystem.open_input_stream(arrow_path, compression)

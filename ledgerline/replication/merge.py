"""Merge verified extract files, handling schema drift between their headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.delimited import fields, first_record, records
from ledgerline.functions.names import deduplicate_names
from ledgerline.functions.text import null_if_empty
from ledgerline.operators.reshape import (
    explode_numbered,
    collect_distinct_names,
    with_computed,
)
from ledgerline.sources import files

VERIFIED_SUFFIX = ".match"


def parse_records_by_header(
    landing_df: DataFrame, first: Sequence[str] = (), separator: str = ","
) -> DataFrame:
    """Parse records into string columns using the union of all headers. Columns in ``first`` are always included.

    Fields that are empty, missing or absent from their file's header become null. Extra trailing fields are dropped.
    """
    text = F.col("file_text")
    with_header = with_computed(
        landing_df, "header", fields(first_record(text, separator), separator)
    )
    header_names = collect_distinct_names(with_header, F.col("header"), first)
    rows = explode_numbered(
        with_header, records(text, separator), "record_no", "record"
    ).filter(F.col("record_no") > 1)
    parsed = with_computed(rows, "fields", fields(F.col("record"), separator))
    columns = (
        null_if_empty(
            F.get("fields", F.array_position("header", name).cast("int") - 1)
        ).alias(output_name)
        for name, output_name in zip(
            header_names, deduplicate_names(header_names, taken=["file_path"])
        )
    )
    return parsed.select("file_path", *columns)


def merge_verified_files(
    landing_df: DataFrame, folder: str, first: Sequence[str] = ()
) -> DataFrame:
    """Merge all verified files into a new Parquet table under ``folder`` and return it."""
    merged = parse_records_by_header(
        landing_df.filter(F.col("file_path").endswith(VERIFIED_SUFFIX)), first
    )
    path = files.new_subfolder(folder, "merge")
    merged.write.parquet(path)
    return landing_df.sparkSession.read.schema(merged.schema).parquet(path)

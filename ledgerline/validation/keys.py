"""Check for duplicate keys and for gaps in staged key ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import with_previous
from ledgerline.operators.schemas import union_all
from ledgerline.operators.totals import with_group_total
from ledgerline.sources.systems import System
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Warehouse

# File name format of a verified extract: TAG_TABLE_LO_HI_.csv.match
VERIFIED_FILE_PATTERN = r"[^_]+_(.+)_(\d{1,18})_(\d{1,18})_\.csv\.match"


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys as ``key_value`` (the key columns joined with ``|``) and ``row_count``."""
    duplicates_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    key_parts = F.array(*(F.col(key).cast("string") for key in keys))
    return duplicates_df.select(
        F.array_join(key_parts, "|", "NULL").alias("key_value"), "row_count"
    )


def audit_duplicate_keys(
    system: System, keys_by_table: Mapping[str, Sequence[str]], warehouse: Warehouse
) -> DataFrame:
    """Find duplicate keys in multiple tables, given as ``{table: key columns}``.

    Write the duplicates to ``repeated_keys`` and return them. Also write one summary row per table to ``key_audit``,
    including tables with no duplicates.
    """
    duplicates_df = union_all(
        repeated_keys(system.read(name), columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, columns in keys_by_table.items()
    )
    tables_df = create_dataframe(
        warehouse.spark, [(name,) for name in keys_by_table], "table_name string"
    )
    with warehouse.transaction() as txn:
        saved_df = txn.replace("repeated_keys", duplicates_df)
        counts = (
            union_all([saved_df, tables_df])
            .groupBy("table_name")
            .agg(F.count("row_count").alias("repeated_keys"))
        )
        txn.replace(
            "key_audit", counts.withColumn("has_repeats", F.col("repeated_keys") > 0)
        )
    return saved_df


def parse_staged_ranges(files_df: DataFrame, folder: str) -> DataFrame:
    """Parse the table name and key range from the name of each verified extract file in a folder."""
    file_name = F.substr("file_path", F.lit(len(folder) + 2))
    pattern = rf"(?s)\A{VERIFIED_FILE_PATTERN}\z"
    return files_df.filter(
        F.col("file_path").startswith(f"{folder}/") & file_name.rlike(pattern)
    ).select(
        "file_path",
        F.regexp_extract(file_name, pattern, 1).alias("table_name"),
        F.regexp_extract(file_name, pattern, 2).try_cast("bigint").alias("range_lo"),
        F.regexp_extract(file_name, pattern, 3).try_cast("bigint").alias("range_hi"),
    )


def check_range_continuity(ranges: DataFrame) -> DataFrame:
    """Flag gaps and overlaps between consecutive ranges, and report whether each table's ranges are contiguous."""
    lagged_df = with_previous(
        ranges,
        ["table_name"],
        ["range_lo", "range_hi", "file_path"],
        "range_hi",
        "previous_hi",
    )
    gap_size = F.col("range_lo") - F.col("previous_hi") - 1
    status = (
        F.when(gap_size.isNull(), "first")
        .when(gap_size == 0, "ok")
        .when(gap_size > 0, "gap")
        .otherwise("overlap")
    )
    flagged_df = lagged_df.withColumns(
        {"finding": status, "missing_ids": F.greatest(gap_size, F.lit(0))}
    )
    is_contiguous = F.col("finding").isin("first", "ok")
    return with_group_total(
        flagged_df,
        ["table_name"],
        "table_continuous",
        F.bool_and,
        is_contiguous,
        spread_by="file_path",
    )

"""Collect table row counts and reconcile them between two systems."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.totals import with_totals
from ledgerline.session import run_concurrently
from ledgerline.sources.systems import System
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Warehouse
from ledgerline.validation.catalogs import find_unmatched_tables

INVENTORY_SCHEMA = (
    "table_name string, table_exists boolean, row_count bigint, "
    "column_names array<string>, column_types array<string>, size_rank int"
)


def build_inventory(
    spark: SparkSession,
    system: System,
    tables: Sequence[str] | None = None,
    excluded: Collection[str] = (),
) -> DataFrame:
    """Report the existence, row count and schema of the given tables (default: all tables).

    ``size_rank`` is 1 for the smallest table. Tables are counted concurrently, and a missing table is not an error.
    """
    existing = system.table_names()
    requested = [
        name
        for name in dict.fromkeys(existing if tables is None else tables)
        if name not in excluded
    ]

    def profile_table(name: str) -> tuple:
        df = system.read(name)
        return df.count(), name, df.columns, [data_type for _, data_type in df.dtypes]

    profiles = sorted(
        run_concurrently(
            spark, profile_table, [name for name in requested if name in existing]
        )
    )
    rows = [
        (name, True, count, *columns, rank)
        for rank, (count, name, *columns) in enumerate(profiles, 1)
    ]
    rows += [
        (name, False, None, None, None, None)
        for name in requested
        if name not in existing
    ]
    return create_dataframe(spark, rows, INVENTORY_SCHEMA)


def count_system_rows(
    spark: SparkSession,
    system_name: str,
    system: System,
    excluded: Collection[str] = (),
) -> DataFrame:
    """Return the row count of every table in a system, in the format expected by :func:`reconcile`."""
    inventory_df = build_inventory(spark, system, excluded=excluded)
    return inventory_df.select(
        F.lit(system_name).alias("system_name"), "table_name", "row_count"
    )


def count_shard_rows(system_name: str, shards: DataFrame) -> DataFrame:
    """Like :func:`count_system_rows`, but for shards read as one DataFrame and identified by ``table_name``."""
    counts = shards.groupBy("table_name").agg(F.count("*").alias("row_count"))
    return counts.select(F.lit(system_name).alias("system_name"), "*")


def count_orphan_table_rows(
    catalog: DataFrame, counts: DataFrame, source: str, target: str
) -> DataFrame:
    """Return the ``row_count`` of each target-only table in the catalog, or 0 if it is missing from ``counts``."""
    orphans_df = (
        find_unmatched_tables(catalog, source, target)
        .filter(F.col("only_in") == target)
        .select("tbl_name")
    )
    target_df = counts.filter(F.col("system_name") == target).select(
        F.col("table_name").alias("tbl_name"), "row_count"
    )
    return orphans_df.join(target_df, "tbl_name", "left").fillna({"row_count": 0})


def count_report(counts: DataFrame, source: str, target: str) -> DataFrame:
    """Report the row count difference for each table present in both systems, with summary totals on every row."""
    pivoted_df = counts.groupBy("table_name").agg(
        *(
            F.max(F.when(F.col("system_name") == system, F.col("row_count"))).alias(
                f"{system}_rows"
            )
            for system in (source, target)
        )
    )
    report_df = pivoted_df.dropna().withColumn(
        "difference", F.col(f"{source}_rows") - F.col(f"{target}_rows")
    )
    return with_totals(
        report_df,
        tables_total=F.count("*"),
        tables_matching=F.count_if(F.col("difference") == 0),
        tables_mismatching=F.count_if(F.col("difference") != 0),
    )


def reconcile(
    counts: DataFrame, warehouse: Warehouse, source: str, target: str
) -> DataFrame:
    """Write the counts to ``table_counts`` and the report, sorted by source row count, to ``count_report``."""
    with warehouse.transaction() as txn:
        report_df = count_report(txn.replace("table_counts", counts), source, target)
        return txn.replace(
            "count_report", report_df.orderBy(f"{source}_rows", "table_name")
        )

"""Shard rows across daily tables, clients and batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import with_position


def with_daily_table_name(df: DataFrame, prefix: str, timestamp_col: str) -> DataFrame:
    """Add ``table_name`` as ``<prefix>_<yyyyMMdd>``, or ``<prefix>_undated`` if ``timestamp_col`` is null."""
    day = F.replace(F.col(timestamp_col).cast("date").cast("string"), F.lit("-"))
    return df.withColumn(
        "table_name", F.concat(F.lit(f"{prefix}_"), F.coalesce(day, F.lit("undated")))
    )


def assign_round_robin(df: DataFrame, key: str, num_clients: int) -> DataFrame:
    """Assign rows to clients round-robin in key order, so row counts per client differ by at most one."""
    if num_clients < 1:
        raise ValueError("there must be at least one client")
    indexed_df = with_position(df, [key], "list_index")
    return indexed_df.withColumn(
        "client_no", F.pmod("list_index", F.lit(num_clients)).cast("int")
    )


def batch_distinct_values(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Batch sorted, distinct non-null keys into ``batch_no`` and ``members``. Only the last batch may be partial."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one value")
    indexed_df = with_position(df.select(key).dropna().distinct(), [key], "_position")
    batches = indexed_df.groupBy(
        F.expr(f"_position div {batch_size} + 1").alias("batch_no")
    )
    return batches.agg(F.sort_array(F.collect_list(key)).alias("members"))

"""Column-level profiling statistics."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import named
from ledgerline.functions.values import display_text
from ledgerline.operators.schemas import union_all
from ledgerline.operators.totals import aggregate_per_column, with_totals
from ledgerline.sources.tables import create_dataframe

# The theta sketch keeps the 2**14 smallest hashes: exact up to that cardinality, with a 0.8% standard error beyond.
SKETCH_BITS = 14


def exact_profile(table: DataFrame) -> DataFrame:
    """Return the position, type, null count, exact distinct count and min/max of every column.

    Columns of the same type are unpivoted and aggregated together. Each column is still read only once, and wide
    tables avoid the per-column row expansion caused by multiple ``count(distinct)`` aggregates in one query.
    """
    columns_by_type = defaultdict(list)
    for field in table.schema:
        columns_by_type[field.dataType].append(named(field.name))
    stats_dfs = [
        table.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            display_text(F.min("value"), data_type).alias("min_value"),
            display_text(F.max("value"), data_type).alias("max_value"),
        )
        for data_type, columns in columns_by_type.items()
    ]
    metadata = [
        (name, position, data_type)
        for position, (name, data_type) in enumerate(table.dtypes, 1)
    ]
    metadata_df = create_dataframe(
        table.sparkSession,
        metadata,
        "column_name string, column_no int, data_type string",
    )
    return metadata_df.join(union_all(stats_dfs), "column_name", "left").fillna(0)


def approximate_profile(table: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column, in one pass that shuffles only sketches.

    A sketch of the smallest hashes does not depend on row order or file layout, so estimates are deterministic.
    """
    return aggregate_per_column(
        table,
        lambda field: {
            "row_count": F.count("*"),
            "null_count": F.count_if(named(field.name).isNull()),
            "distinct_estimate": distinct_estimate(field.name),
        },
    )


def distinct_estimate(name: str) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values in a column of any type."""
    hashed = F.when(named(name).isNotNull(), F.xxhash64(named(name)))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, SKETCH_BITS))


def value_counts(table: DataFrame, column: str) -> DataFrame:
    """Return the row count and share of all rows for each value of a column, including null."""
    counts_df = with_totals(
        table.groupBy(column).agg(F.count("*").alias("row_count")),
        share=F.sum("row_count"),
    )
    return counts_df.withColumn("share", F.col("row_count") / F.col("share"))

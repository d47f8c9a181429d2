"""Compute per-column aggregates, and add totals to rows without a window over the input rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ledgerline.functions.values import all_of
from ledgerline.session import get_parallelism


def aggregate_per_column(
    df: DataFrame, build_aggs: Callable[[StructField], Mapping[str, Column]]
) -> DataFrame:
    """Compute the same aggregates for every column in one pass, as one row per ``column_name``."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            *(expr.alias(name) for name, expr in build_aggs(field).items()),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def with_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates as columns. Scans the input twice."""
    totals = df.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()
    return df.withColumn("_totals", totals).select("*", "_totals.*").drop("_totals")


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    spread_by: str,
) -> DataFrame:
    """Add ``agg_func(value)`` over each group as a column; null keys form their own group.

    Groups are salted by ``spread_by``, a high-cardinality column. The partial aggregates for each salt are then
    merged, so ``agg_func`` must be able to re-aggregate its own results, as sum, min, max and bool_and can.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_parallelism(df.sparkSession)))
    )
    key_aliases = {key: f"_of_{key}" for key in [*keys, "_salt"]}
    totals_df = (
        salted_df.groupBy(*key_aliases)
        .agg(agg_func(value).alias(output_col))
        .withColumn(
            output_col, agg_func(F.col(output_col)).over(Window.partitionBy(*keys))
        )
        .withColumnsRenamed(key_aliases)
    )
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return salted_df.join(totals_df, join_condition).drop(
        "_salt", *key_aliases.values()
    )

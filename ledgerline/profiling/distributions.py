"""Histograms and correlations for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField

from ledgerline.functions.names import named
from ledgerline.functions.numbers import finite
from ledgerline.functions.statistics import pearson
from ledgerline.sources.tables import create_dataframe

BIN_SCHEMA = "column_name string, bin_no int, bin_low double, bin_high double"
LARGEST_BIGINT = 2**63 - 1


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram between each column's minimum and maximum, including empty bins.

    Integers and decimals of up to 18 digits are binned with exact arithmetic. The maximum falls in the last bin,
    and all values of a constant column in the first. Takes two passes regardless of the number of columns.
    """
    unscaled = [_to_unscaled_integer(field) for field in df.select(*columns).schema]
    bounds = df.agg(
        *(F.array(F.min(value), F.max(value)) for value, _ in unscaled)
    ).first()
    bin_numbers, bin_rows = [], []
    for name, (value, scale_factor), (low, high) in zip(columns, unscaled, bounds):
        bin_numbers.append(_bin_number(value, low, high, bins).alias(name))
        if low is not None:
            edges = [
                float(low + i * (high - low) / bins) / scale_factor
                for i in range(bins + 1)
            ]
            bin_rows += [(name, i + 1, edges[i], edges[i + 1]) for i in range(bins)]

    binned_df = df.select(*bin_numbers).unpivot([], None, "column_name", "bin_no")
    counts_df = binned_df.groupBy("column_name", "bin_no").agg(
        F.count("*").alias("row_count")
    )
    all_bins_df = create_dataframe(df.sparkSession, bin_rows, BIN_SCHEMA)
    return all_bins_df.join(counts_df, ["column_name", "bin_no"], "left").fillna(
        {"row_count": 0}
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are finite.

    The upper triangle is computed in one pass with partial aggregation, so only a few values per pair are shuffled.
    """
    values_df = df.select(
        F.array(*(finite(named(name)) for name in columns)).alias("values")
    )
    index_pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    pair_structs = F.expr(
        "array("
        + ",".join(f"named_struct('a',{a},'b',{b})" for a, b in index_pairs)
        + ")"
    )
    pairs_df = values_df.select("values", F.inline(pair_structs)).select(
        "a", "b", F.get("values", "a").alias("x"), F.get("values", "b").alias("y")
    )
    stats_df = (
        pairs_df.dropna()
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pair_rows"),
            pearson(F.col("x"), F.col("y")).alias("correlation"),
        )
    )
    matrix_rows = {
        (a, b, columns[i], columns[j])
        for a, b in index_pairs
        for i, j in ((a, b), (b, a))
    }
    matrix_df = create_dataframe(
        df.sparkSession,
        sorted(matrix_rows),
        "a int, b int, column_a string, column_b string",
    )
    return (
        matrix_df.join(stats_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"pair_rows": 0})
    )


def _to_unscaled_integer(field: StructField) -> tuple[Column, int]:
    """Return an integer or decimal column as an unscaled bigint, along with its scale factor.

    Other types, and decimals with more than 18 digits, fall back to their finite values with a scale factor of 1.
    """
    if isinstance(field.dataType, IntegralType):
        return named(field.name).cast("bigint"), 1
    if isinstance(field.dataType, DecimalType) and field.dataType.precision <= 18:
        scale_factor = 10**field.dataType.scale
        return (named(field.name) * scale_factor).cast("bigint"), scale_factor
    return finite(named(field.name)), 1


def _bin_number(
    value: Column, low: int | float | None, high: int | float | None, bins: int
) -> Column:
    if low == high:
        return F.when(value.isNotNull(), 1)
    if isinstance(low, float):
        bin_index = F.floor((value - low) * bins / (high - low))
    else:
        cast_type = (
            "bigint" if (high - low) * bins <= LARGEST_BIGINT else "decimal(24,0)"
        )
        bin_index = F.call_function(
            "div",
            (value.cast(cast_type) - low) * bins,
            F.lit(str(high - low)).cast(cast_type),
        )
    return F.when(value == high, bins).otherwise(bin_index + 1).cast("int")

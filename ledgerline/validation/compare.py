"""Compare the data in a source table and a target table.

Comparisons are null-safe. Numbers are compared by value regardless of type width, and strings must match exactly.
Tables with different column names are rejected. The source key should be unique; the target may have duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import named, quote_identifier
from ledgerline.functions.values import display_text
from ledgerline.operators.schemas import with_common_types

WINDOW_KEYS = 200
# The window starts at the maximum key divided by this: old enough to be stable, but past the initial load.
WINDOW_START_DIVISOR = 5


def differing_cells(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return one row per key, column and mismatched value pair. Keys found in only one table are ignored."""
    source, target = with_common_types(source, target)
    cell_diffs = []
    for field in source.drop(key).schema:
        source_col, target_col = (
            F.col(f"{side}.{quote_identifier(field.name)}")
            for side in ("source", "target")
        )
        cell = F.struct(
            key,
            F.lit(field.name).alias("column_name"),
            display_text(source_col, field.dataType).alias("source_value"),
            display_text(target_col, field.dataType).alias("target_value"),
        )
        cell_diffs.append(F.when(~source_col.eqNullSafe(target_col), cell))
    # Deduplicate the target before the join. Adaptive query execution can split a skewed join key, because the
    # key is only output inside the cell structs, so no downstream step depends on the join's partitioning.
    joined_df = source.alias("source").join(target.distinct().alias("target"), key)
    diff_df = joined_df.select(F.explode(F.array(*cell_diffs)).alias("cell")).filter(
        F.col("cell").isNotNull()
    )
    return diff_df.select("cell.*").distinct()


def symmetric_difference(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one table, labelled with their ``side``, using a single shuffle."""
    source, target = with_common_types(source, target)
    union_df = source.withColumn("_in_source", F.lit(True)).unionByName(
        target.withColumn("_in_source", F.lit(False))
    )
    columns = [named(name) for name in source.columns]
    grouped_df = union_df.groupBy(*columns).agg(
        F.min("_in_source").alias("_all"), F.max("_in_source").alias("_any")
    )
    side = F.when(F.col("_all"), "source_only").otherwise("target_only")
    return grouped_df.filter(F.col("_all") == F.col("_any")).select(
        side.alias("side"), *columns
    )


def differing_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the :func:`symmetric_difference`, with ``<key>_missing`` distinguishing missing from modified rows."""
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct("side", key).alias("_sided_key")
    key_diff_df = symmetric_difference(source.select(key), target.select(key)).select(
        join_key, F.lit(True).alias("_lone")
    )
    row_diff_df = symmetric_difference(source, target)
    flagged_df = row_diff_df.select("*", join_key).join(
        key_diff_df, "_sided_key", "left"
    )
    return flagged_df.select(
        *map(named, row_diff_df.columns),
        F.col("_lone").isNotNull().alias(f"{key}_missing"),
    )


def sample_key_window(
    source: DataFrame, target: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the same small key range, using a predicate that can be pushed down."""
    min_key, max_key = target.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return source.limit(0), target.limit(0)
    if max_key - min_key < WINDOW_KEYS:
        return source, target
    start = max(min_key, max_key // WINDOW_START_DIVISOR)
    in_window = F.col(key).between(start, start + WINDOW_KEYS)
    return source.filter(in_window), target.filter(in_window)


def compare_by_key(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each key's ``target_rows`` count and whether its rows match, differ or exist in only one table."""
    source, target = with_common_types(source, target)
    content = F.struct(*map(named, source.columns)).alias("content")
    union_df = source.select(key, content, F.lit(False).alias("is_copy")).union(
        target.select(key, content, F.lit(True))
    )
    target_count = F.count_if("is_copy")
    status = (
        F.when(target_count == 0, "source_only")
        .when(F.bool_and("is_copy"), "target_only")
        .when(F.min("content") == F.max("content"), "equal")
        .otherwise("differs")
    )
    return union_df.groupBy(key).agg(
        target_count.alias("target_rows"), status.alias("verdict")
    )

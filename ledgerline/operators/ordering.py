"""Distributed equivalents of ``row_number`` and ``lag`` for groups of any size.

A window function sorts each group in a single task. These operators use a range-partitioned sort instead, so one
group can span the whole cluster.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.totals import with_group_total
from ledgerline.session import materialise

# monotonically_increasing_id() stores the row's index within its partition in the lower 33 bits.
ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based global row number in the given order. Only one count per partition is collected to the driver."""
    indexed = materialise(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = F.expr("array(" + ",".join(f"{offset}L" for offset in offsets) + ")")[
        partition_id
    ]
    return indexed.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**ROW_BITS - 1)
    )


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    indexed = with_position(df, [*keys, *order_by], output_col)
    with_group_start = with_group_total(
        indexed, keys, "_first", F.min, F.col(output_col), spread_by=output_col
    )
    return with_group_start.withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    ).drop("_first")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group, like ``lag``; null for a group's first row."""
    indexed = with_position(df, [*keys, *order_by], "_position")

    def build_join_key(offset: int) -> Column:
        return F.struct((F.col("_position") + offset).alias("_position"), *keys).alias(
            "_slot"
        )

    previous = indexed.select(build_join_key(1), F.col(value_col).alias(output_col))
    return (
        indexed.select("*", build_join_key(0))
        .join(previous, "_slot", "left")
        .drop("_position", "_slot")
    )

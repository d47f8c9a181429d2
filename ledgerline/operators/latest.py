"""Deduplication and latest-row selection. Map-side aggregation avoids shuffling every row of a hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import named
from ledgerline.operators.reshape import repeat_rows
from ledgerline.session import materialise


def latest_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorting first."""
    value_struct = F.struct(*(named(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order_by)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*map(named, df.columns))


def latest_with_ties(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_break: str
) -> DataFrame:
    """Return all rows with the latest ``time_col`` for their key, excluding rows with a null key or time.

    ``tied_rows`` is the number of result rows per key, and ``is_last`` flags those with the largest ``tie_break``.
    Duplicate rows are collapsed before the joins and restored afterwards.
    """
    # Materialize the aggregates first: Spark's skew join optimization needs a plain shuffle on both sides.
    max_times = materialise(df.groupBy(*keys).agg(F.max(time_col).alias(time_col)))
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    latest = materialise(deduplicated.join(max_times, [*keys, time_col], "left_semi"))
    tie_stats = materialise(
        latest.groupBy(*keys).agg(
            F.sum("_copies").alias("tied_rows"), F.max(tie_break).alias("_last")
        )
    )
    is_last = F.col(tie_break).eqNullSafe(F.col("_last")).alias("is_last")
    return repeat_rows(latest.join(tie_stats, list(keys)), "_copies").select(
        *df.columns, "tied_rows", is_last
    )


def deduplicate_keep_first(df: DataFrame, sequence_col: str) -> DataFrame:
    """Deduplicate on all columns except ``sequence_col``, keeping the first row and adding a ``copies`` count."""
    dedup_cols = [named(name) for name in df.columns if name != sequence_col]
    deduplicated = df.groupBy(*dedup_cols).agg(
        F.min(sequence_col).alias(sequence_col), F.count("*").alias("copies")
    )
    return deduplicated.select(*map(named, df.columns), "copies")


def newer_than(
    incoming: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows that are newer, by ``order_by``, than every ``existing`` row with the same key."""
    existing_versions = existing.select(
        F.col(key).alias("_known_key"), F.struct(*order_by).alias("_known_order")
    )
    is_stale = (F.col(key) == F.col("_known_key")) & (
        F.struct(*order_by) <= F.col("_known_order")
    )
    return incoming.join(existing_versions, is_stale, "left_anti")

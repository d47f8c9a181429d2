"""High watermarks for selecting new rows in incremental loads. Watermarks are stored as strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.values import any_of, display_text
from ledgerline.operators.totals import aggregate_per_column
from ledgerline.replication.settings import ReplicationSettings


def filter_by_watermark(
    source: DataFrame, settings: ReplicationSettings, watermark: str | None
) -> DataFrame:
    """Return the rows to extract. Filtering requires incremental mode, a watermark and a watermark column.

    The watermark is cast to each column's type to allow predicate pushdown to the database or Parquet scan.
    """
    if settings.mode != "incr" or not watermark or not settings.mark_columns:
        return source
    types = {
        column.name.lower(): column.dataType
        for column in source.select(*settings.mark_columns).schema
    }
    column_bounds = [
        (F.col(name), F.lit(watermark).cast(types[name.lower()]))
        for name in settings.mark_columns
    ]
    is_key_based = settings.mark_kind == "primary_key"
    return source.filter(
        any_of(
            value > bound if is_key_based else value >= bound
            for value, bound in column_bounds
        )
    )


def next_mark(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the next watermark.

    Taking the minimum of the per-column maximums may reread some rows but never skips any.
    """
    if not columns:
        return F.lit(None).cast("string")
    return F.array_min(F.array(*map(F.max, columns))).cast("string")


def profile_watermark_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, non-null count, minimum and maximum of each candidate watermark column in one pass."""
    return aggregate_per_column(
        df.select(*columns),
        lambda column: {
            "row_count": F.count("*"),
            "filled_rows": F.count(column.name),
            "lowest": display_text(F.min(column.name), column.dataType),
            "highest": display_text(F.max(column.name), column.dataType),
        },
    )

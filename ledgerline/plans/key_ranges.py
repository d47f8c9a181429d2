"""Partition a table into inclusive ranges of its integer key."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

RANGE_WIDTH = 200_000
RANGES_PER_WAVE = 50_000
RANGE_COLUMNS = ["range_lo", "range_hi"]


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive ranges of ``width`` keys starting at ``low``, with the last range capped at ``high``.

    A row's range is computed from its key, so the ranges never need to be materialised or joined.
    """

    key: str
    low: int
    high: int
    width: int = RANGE_WIDTH

    @classmethod
    def covering(cls, df: DataFrame, key: str, width: int = RANGE_WIDTH) -> "KeyRanges":
        """Build ranges that cover every row of ``df`` exactly once."""
        if width < 1:
            raise ValueError("a range holds at least one key")
        if not isinstance(df.select(key).schema[0].dataType, IntegralType):
            raise ValueError(f"ranges need an integer key, and {key} is none")
        low, high, null_count = df.agg(
            F.min(key), F.max(key), F.count_if(F.col(key).isNull())
        ).first()
        if null_count:
            raise ValueError(
                f"{null_count} rows have no {key} and would lie in no range"
            )
        return cls(key, low or 0, high or 0, width)

    def assign(self, df: DataFrame) -> DataFrame:
        """Filter to keys between ``low`` and ``high``, and add ``range_lo`` and ``range_hi``."""
        key = F.col(self.key).cast("bigint")
        # Use modular arithmetic because key - low could overflow.
        start = key - F.pmod(
            F.pmod(key, F.lit(self.width)) - self.low % self.width, F.lit(self.width)
        )
        end = F.least(F.try_add(start, F.lit(self.width - 1)), F.lit(self.high))
        in_range_df = df.filter(F.col(self.key).between(self.low, self.high))
        return in_range_df.withColumns({"range_lo": start, "range_hi": end})

    def measures(self) -> list[Column]:
        """Return the aggregates used to reconcile a copied range with its source."""
        return [
            F.min(self.key).alias("first_key"),
            F.max(self.key).alias("last_key"),
            F.count("*").alias("row_count"),
        ]

    def plan(self, df: DataFrame) -> DataFrame:
        """Return one row per non-empty range, with its :meth:`measures`."""
        return self.assign(df).groupBy(*RANGE_COLUMNS).agg(*self.measures())


def wave_spans(
    ranges_df: DataFrame, batch_size: int = RANGES_PER_WAVE
) -> Iterator[tuple[int, int]]:
    """Batch the ranges in key order and yield the inclusive key bounds of each batch."""
    while True:
        batch_df = ranges_df.orderBy("range_lo").limit(batch_size)
        count, low, high = batch_df.agg(
            F.count("*"), F.min("range_lo"), F.max("range_hi")
        ).first()
        if count:
            yield low, high
        if count < batch_size:
            return
        ranges_df = ranges_df.filter(F.col("range_lo") > high)

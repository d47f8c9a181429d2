"""Backfill a table by key range, so that an interruption loses only the ranges in progress."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.key_ranges import (
    RANGE_COLUMNS,
    RANGE_WIDTH,
    RANGES_PER_WAVE,
    KeyRanges,
    wave_spans,
)
from ledgerline.sources.warehouse import Snapshot, Warehouse


class RangeMismatch(RuntimeError):
    """Raised when a loaded range does not match the plan. The wave containing it is not committed."""


class Backfill:
    """A resumable, insert-only load of ``source`` into ``target``, driven by a stored plan.

    Ranges are loaded in batches called waves. Each wave scans its key span once and loads its ranges in parallel.
    Its rows and its checkpoint entries in ``<target>_finished`` are committed atomically.
    """

    def __init__(
        self,
        source: DataFrame,
        warehouse: Warehouse,
        target: str,
        key: str,
        width: int = RANGE_WIDTH,
    ):
        """Load the target's stored plan, creating it if it does not exist."""
        self.source = source
        self.warehouse = warehouse
        self.target = target
        self.plan = f"{target}_plan"
        self.finished = f"{target}_finished"
        with warehouse.transaction() as txn:
            if not txn.has(self.plan):
                ranges = KeyRanges.covering(source, key, width)
                txn.state[self.plan] = asdict(ranges)
                txn.create(
                    self.finished, txn.replace(self.plan, ranges.plan(source)).schema
                )
                if not txn.has(target):
                    txn.create(target, ranges.assign(source).schema)
            self.ranges = KeyRanges(**txn.state[self.plan])

    def replan(self) -> None:
        """Recompute the plan's range statistics after the source has changed. Completed ranges are not reloaded."""
        with self.warehouse.transaction() as txn:
            txn.replace(self.plan, self.ranges.plan(self.source))

    def run(
        self, ranges_per_wave: int = RANGES_PER_WAVE, stop_at_key: int | None = None
    ) -> int:
        """Load the pending ranges, skipping any that start above ``stop_at_key``, and return the number of waves."""
        pending = self._pending(self.warehouse.snapshot())
        if stop_at_key is not None:
            pending = pending.filter(F.col("range_lo") <= stop_at_key)
        spans = list(wave_spans(pending, ranges_per_wave))
        for low, high in spans:
            self._load_wave(low, high)
        return len(spans)

    def _pending(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.plan).join(
            snapshot.read(self.finished), RANGE_COLUMNS, "left_anti"
        )

    def _load_wave(self, low: int, high: int) -> None:
        with self.warehouse.transaction() as txn:
            planned = txn.append(
                self.finished,
                self._pending(txn).filter(F.col("range_lo").between(low, high)),
            )
            span_rows = self.ranges.assign(
                self.source.filter(F.col(self.ranges.key).between(low, high))
            )
            loaded = txn.append(
                self.target, span_rows.join(planned, RANGE_COLUMNS, "left_semi")
            )
            actual = loaded.groupBy(*RANGE_COLUMNS).agg(*self.ranges.measures())
            # A range whose actual statistics match the plan appears exactly twice in the union.
            mismatch = (
                actual.unionByName(planned)
                .groupBy(*planned.columns)
                .count()
                .filter(F.col("count") != 2)
                .first()
            )
            if mismatch:
                raise RangeMismatch(
                    f"keys {mismatch['range_lo']} to {mismatch['range_hi']} differ from the plan"
                )

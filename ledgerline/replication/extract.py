"""Export a table to delimited files by key range, then read the files back to verify each range's row count."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_row
from ledgerline.plans.key_ranges import (
    RANGE_COLUMNS,
    RANGE_WIDTH,
    RANGES_PER_WAVE,
    KeyRanges,
    wave_spans,
)
from ledgerline.session import get_parallelism
from ledgerline.sources import files
from ledgerline.sources.delimited import DelimitedFormat
from ledgerline.sources.warehouse import Transaction, Warehouse

PLAN = "plan"
CHECKS = "checks"
PARTITION_COLUMN = "key_range"


class VerifiedExtract:
    """A resumable table export in a dedicated folder.

    Unverified ranges are written in batches (waves) to ``wave-<id>/key_range=<table>_<lo>_<hi>/``. An interruption
    loses at most one wave. The ledger records which wave holds each range's valid copy, so nothing is overwritten.
    """

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        measures: Mapping[str, Column] | None = None,
        layout: DelimitedFormat | None = None,
    ):
        """Open an export created by :meth:`start`. ``measures`` are additional aggregates over each range's files."""
        self.source = source
        self.folder = folder
        self.layout = layout or DelimitedFormat()
        self.measures = {"file_rows": F.count("*"), **(measures or {})}
        self.warehouse = Warehouse(source.sparkSession, folder)
        state = self.warehouse.snapshot().state
        self.ranges = KeyRanges(**state["ranges"])
        self.part = F.concat_ws(
            "_", F.lit(files.sanitise_path_segment(state["table"])), *RANGE_COLUMNS
        )

    @staticmethod
    def start(
        source: DataFrame, root: str, table: str, key: str, width: int = RANGE_WIDTH
    ) -> str:
        """Create an export plan in a new subfolder of ``root`` and return the subfolder's path."""
        folder = files.new_subfolder(root, table)
        ranges = KeyRanges.covering(source, key, width)
        with Warehouse(source.sparkSession, folder).transaction() as txn:
            txn.replace(PLAN, ranges.plan(source))
            txn.state.update(table=table, ranges=asdict(ranges))
        return folder

    def ledger(self) -> DataFrame:
        """Return the latest check for each written range, with its counts, measures, ``verdict`` and ``wave``."""
        return latest_row(
            self.warehouse.read(CHECKS), RANGE_COLUMNS, ["check_no"]
        ).drop("check_no")

    def pending(self) -> DataFrame:
        """Return the planned ranges that have not been exported or that failed verification."""
        plan = self.warehouse.read(PLAN)
        if not self.warehouse.has(CHECKS):
            return plan
        return plan.join(
            self.ledger().filter(F.col("verdict") == "match"),
            RANGE_COLUMNS,
            "left_anti",
        )

    def run(
        self, attempts: int = 3, ranges_per_wave: int = RANGES_PER_WAVE
    ) -> DataFrame:
        """Export each pending range until it passes verification or exhausts ``attempts``, and return the ledger.

        The first attempt of a new export is verified against the planned row counts. Later attempts recount the
        source rows, which may have changed since planning.
        """
        for _ in range(attempts):
            is_new_export = not self.warehouse.has(CHECKS)
            pending = self.pending()
            spans = list(wave_spans(pending, ranges_per_wave))
            if not spans and not is_new_export:
                break
            # Write one empty wave for an empty table so that the ledger is still created.
            for low, high in spans or [(0, 0)]:
                wave_df = self.ranges.assign(
                    self.source.filter(F.col(self.ranges.key).between(low, high))
                )
                wave_ranges = pending.filter(F.col("range_lo").between(low, high))
                if not is_new_export:
                    wave_df = wave_df.join(wave_ranges, RANGE_COLUMNS, "left_semi")
                    wave_ranges = wave_df.groupBy(*RANGE_COLUMNS).agg(
                        *self.ranges.measures()
                    )
                self._write_wave(
                    wave_df,
                    wave_ranges.select(
                        *RANGE_COLUMNS, F.col("row_count").alias("table_rows")
                    ),
                )
        return self.ledger()

    def recheck(self) -> DataFrame:
        """Recount the rows in the exported files so that the next :meth:`run` rewrites corrupt or missing ranges."""
        ledger = self.ledger()
        with self.warehouse.transaction() as txn:
            for (wave,) in ledger.select("wave").distinct().toLocalIterator():
                files.make_folder(txn.spark, f"{self.folder}/{wave}")
                self._check(
                    txn,
                    wave,
                    ledger.filter(F.col("wave") == wave).select(
                        *RANGE_COLUMNS, "table_rows"
                    ),
                )
        return self.ledger()

    def _write_wave(self, df: DataFrame, expected: DataFrame) -> None:
        folder = files.new_subfolder(self.folder, "wave")
        wave = folder.rpartition("/")[2]
        # The range width limits the rows per range, so one task and one file per range is safe.
        partitioned = (
            df.repartition(get_parallelism(df.sparkSession), *RANGE_COLUMNS)
            .withColumn(PARTITION_COLUMN, self.part)
            .drop(*RANGE_COLUMNS)
        )
        self.layout.write(partitioned, folder, partition_by=[PARTITION_COLUMN])
        with self.warehouse.transaction() as txn:
            self._check(txn, wave, expected)

    def _check(self, txn: Transaction, wave: str, expected: DataFrame) -> None:
        schema = self.source.withColumn(PARTITION_COLUMN, F.lit("")).schema
        records = self.layout.read(
            txn.spark, f"{self.folder}/{wave}", schema, strict=False
        )
        actual = records.groupBy(PARTITION_COLUMN).agg(
            *(measure.alias(name) for name, measure in self.measures.items())
        )
        joined = (
            expected.withColumn(PARTITION_COLUMN, self.part)
            .join(actual, PARTITION_COLUMN, "left")
            .drop(PARTITION_COLUMN)
            .fillna({"file_rows": 0})
        )
        status = F.when(F.col("file_rows") == F.col("table_rows"), "match").otherwise(
            "notmatch"
        )
        results = joined.withColumns(
            {"verdict": status, "wave": F.lit(wave), "check_no": F.lit(txn.version)}
        )
        txn.append(CHECKS, results)

"""Load deliveries gated by table-level data quality tests, whose metrics are collected during the write."""

from collections.abc import Callable
from dataclasses import dataclass
from numbers import Real
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Warehouse

VERDICT_SCHEMA = (
    "delivery string, attempt int, test_name string, delivered_rows bigint, measured double, "
    "passed boolean, committed boolean"
)


class TableTest(NamedTuple):
    """A numeric aggregate (without ``distinct``) and a ``passes`` predicate over its value and the row count.

    The test fails if the aggregate is null.
    """

    measure: Column
    passes: Callable[[Real, int], bool]


def has_rows(min_rows: int = 1) -> TableTest:
    return TableTest(F.count("*"), lambda value, _: value >= min_rows)


def expect_row_percentage(condition: Column, percent: float = 90) -> TableTest:
    """Require at least ``percent`` percent of rows to satisfy ``condition``. An empty table fails."""
    return TableTest(
        F.count_if(condition),
        lambda matched, total: total > 0 and 100 * matched >= percent * total,
    )


def expect_between(
    measure: Column, low: float = -float("inf"), high: float = float("inf")
) -> TableTest:
    return TableTest(measure, lambda value, _: low <= value <= high)


def from_settings(settings: dict) -> TableTest:
    """Build a test from ``{rows_where, percent}`` or ``{measure, low, high}``.

    ``rows_where`` and ``measure`` are SQL expressions.
    """
    options = dict(settings)
    if "rows_where" in options and options.keys() <= {"rows_where", "percent"}:
        return expect_row_percentage(F.expr(options.pop("rows_where")), **options)
    if "measure" in options and options.keys() <= {"measure", "low", "high"}:
        return expect_between(F.expr(options.pop("measure")), **options)
    raise ValueError(
        f"a test has rows_where and percent, or measure, low and high, not {sorted(options)}"
    )


class GatedLoadResult(NamedTuple):
    """Whether the delivery was committed, and one :data:`VERDICT_SCHEMA` row per test."""

    committed: bool
    verdicts: DataFrame


@dataclass
class GatedLoad:
    """Append a delivery to ``table`` only if it passes every registered test (write-audit-publish).

    Each delivery is read once: metrics are collected while it is written to staging files that readers cannot see.
    If it passes, the commit adds those files to the table without rewriting them. Otherwise its rows are quarantined
    in ``<table>_refused``, with a ``refusal`` column identifying the delivery and its failed tests. Test results are
    appended to ``<table>_verdicts`` in the same commit.
    """

    warehouse: Warehouse
    table: str

    def __post_init__(self):
        self.tests: dict[str, TableTest] = {}
        self.verdicts, self.refused = f"{self.table}_verdicts", f"{self.table}_refused"

    def register(self, name: str, test: TableTest) -> "GatedLoad":
        if name in self.tests:
            raise ValueError(f"there already is a test {name!r}")
        self.tests[name] = test
        return self

    def offer(self, delivery: str, df: DataFrame) -> GatedLoadResult:
        """Validate and load a named delivery. Committed deliveries are skipped; rejected ones can be retried."""
        if not self.tests:
            raise ValueError("register at least one test first")
        with self.warehouse.transaction() as txn:
            attempt = 1
            if txn.has(self.verdicts):
                history_df = txn.read(self.verdicts).filter(
                    F.col("delivery") == delivery
                )
                last_attempt, was_committed = history_df.agg(
                    F.max("attempt"), F.max("committed")
                ).first()
                if was_committed:
                    return GatedLoadResult(True, history_df.filter("committed"))
                attempt += last_attempt or 0

            staging_table = f"{self.table}.offered"
            observation = Observation()
            metric_cols = (
                test.measure.alias(f"test_{i}")
                for i, test in enumerate(self.tests.values())
            )
            staged_df = txn.replace(
                staging_table,
                df.observe(observation, F.count("*").alias("rows"), *metric_cols),
            )
            n_rows, *values = observation.get.values()
            metrics = dict(zip(self.tests, values))
            failed_tests = [
                name
                for name, value in metrics.items()
                if not _passes(self.tests[name], value, n_rows)
            ]

            if not txn.has(self.table):
                txn.create(self.table, df.schema)
            if failed_tests:
                reason = F.struct(
                    F.lit(delivery).alias("delivery"),
                    F.lit(failed_tests).alias("failed_tests"),
                )
                txn.append(
                    self.refused,
                    staged_df.withColumn(
                        "refusal", reason.withField("attempt", F.lit(attempt))
                    ),
                )
            else:
                txn.append_table(self.table, staging_table)
            del txn.tables[staging_table]
            verdicts = [
                (
                    delivery,
                    attempt,
                    name,
                    n_rows,
                    _as_double(value),
                    name not in failed_tests,
                    not failed_tests,
                )
                for name, value in metrics.items()
            ]
            verdicts_df = txn.append(
                self.verdicts,
                create_dataframe(txn.spark, verdicts, VERDICT_SCHEMA).coalesce(1),
            )
        return GatedLoadResult(not failed_tests, verdicts_df)


def _passes(test: TableTest, value: Real | None, n_rows: int) -> bool:
    return value is not None and test.passes(value, n_rows)


def _as_double(value: Real | None) -> float | None:
    return None if value is None else float(value)

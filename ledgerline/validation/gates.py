"""Data quality gates: metric threshold checks and match rate tests."""

import logging
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import is_full_match, null_if_empty
from ledgerline.session import run_concurrently
from ledgerline.sources.systems import System
from ledgerline.sources.tables import create_dataframe

log = logging.getLogger(__name__)

COMPARISONS = {"greater": operator.gt, "less": operator.lt, "equal": operator.eq}


@dataclass(frozen=True)
class ThresholdGate:
    """A SQL query returning one number, checked against a threshold. Reference tables in braces: ``{trips}``."""

    name: str
    query: str
    comparison: str
    threshold: int | float

    def __post_init__(self):
        if self.comparison.lower() not in COMPARISONS:
            raise ValueError(
                f"the comparison must be one of {sorted(COMPARISONS)}, not {self.comparison!r}"
            )

    def measure(self, spark: SparkSession, system: System) -> int | float | None:
        """Run the query against a system's tables and return the metric, or None if the result is empty."""
        tables = {
            name: system.read(name)
            for _, name, _, _ in Formatter().parse(self.query)
            if name
        }
        row = spark.sql(self.query, **tables).first()
        value = row[0] if row else None
        return value if value is None or isinstance(value, int) else float(value)

    def accepts(self, observed: int | float | None) -> bool:
        return observed is not None and COMPARISONS[self.comparison.lower()](
            observed, self.threshold
        )


def run_threshold_gates(
    spark: SparkSession, system: System, gates: Sequence[ThresholdGate]
) -> DataFrame:
    """Run gates concurrently. If a query fails, its gate fails with a null metric and the others still run.

    Metrics and thresholds are reported as bigint if all are integers, and as double otherwise.
    """

    def try_measure(gate: ThresholdGate):
        try:
            return gate.measure(spark, system)
        except (PySparkException, LookupError) as error:
            log.warning("gate %s could not be measured: %s", gate.name, error)
            return None

    metrics = run_concurrently(spark, try_measure, gates)
    rows = [
        (
            gate.name,
            observed,
            gate.comparison.lower(),
            gate.threshold,
            gate.accepts(observed),
        )
        for gate, observed in zip(gates, metrics)
    ]
    metric_type = (
        "double"
        if any(isinstance(value, float) for row in rows for value in row)
        else "bigint"
    )
    schema = f"check_name string, observed {metric_type}, comparison string, threshold {metric_type}, passed boolean"
    return create_dataframe(spark, rows, schema)


@dataclass(frozen=True)
class MatchRateTest:
    """A test that at least ``percent`` of a column's trimmed values satisfy a predicate. Empty values are skipped."""

    name: str
    column: str
    looks_right: Callable[[Column], Column]
    percent: float = 90


def is_person_name(text: Column) -> Column:
    """Check that the text is two or more words made up of letters, apostrophes, hyphens and full stops."""
    return is_full_match(text, r"[\p{L}'.-]++(?: [\p{L}'.-]++)++")


def is_dollar_price(text: Column) -> Column:
    return text.rlike(r"\A\$ ?\d")


def run_match_rate_tests(
    df: DataFrame,
    batch_col: str,
    tests: Sequence[MatchRateTest],
    suite_percent: float = 100,
) -> DataFrame:
    """Run all tests on each batch in a single pass. A batch passes if at least ``suite_percent`` of its tests pass.

    A test with no values to evaluate fails. Rows with a null batch key are ignored.
    """
    results = []
    for test in tests:
        value = null_if_empty(F.trim(test.column))
        n_tested = F.count(value)
        n_matching = F.count_if(value.isNotNull() & test.looks_right(value))
        passed = (n_tested > 0) & (n_matching * 100 >= n_tested * test.percent)
        results.append(
            F.struct(
                F.lit(test.name).alias("test_name"),
                n_tested.alias("tested_rows"),
                n_matching.alias("matching_rows"),
                passed.alias("passed"),
            )
        )
    batches_df = (
        df.dropna(subset=batch_col)
        .groupBy(batch_col)
        .agg(F.array(*results).alias("results"))
    )
    n_passed = F.size(F.array_remove("results.passed", False))
    suite_passed = n_passed * 100 >= len(tests) * suite_percent
    return batches_df.select(
        batch_col, F.inline("results"), suite_passed.alias("suite_passed")
    )

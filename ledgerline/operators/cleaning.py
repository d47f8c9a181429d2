"""Table-wide column cleaning, and validation helpers for separating valid from invalid rows."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.names import named
from ledgerline.functions.text import lower_case, upper_case
from ledgerline.functions.times import time_literal
from ledgerline.operators.schemas import columns_of_type

CASES = {"lower": lower_case, "upper": upper_case}


def map_text_columns(
    frame: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to every string column."""
    return frame.withColumns(
        {name: transform(named(name)) for name in columns_of_type(frame, StringType)}
    )


def replace_value(frame: DataFrame, old: str, new: str | None) -> DataFrame:
    """Replace values that exactly match ``old`` with ``new`` in every string column."""
    return map_text_columns(
        frame, lambda text: F.when(text == old, new).otherwise(text)
    )


def fold_case(frame: DataFrame, case: str = "lower") -> DataFrame:
    """Convert every string column to ``lower`` or ``upper`` case."""
    if case not in CASES:
        raise ValueError(f"case must be one of {sorted(CASES)}, not {case!r}")
    return map_text_columns(frame, CASES[case])


def fill_null_text(frame: DataFrame, default: str) -> DataFrame:
    return map_text_columns(frame, lambda text: F.coalesce(text, F.lit(default)))


def remove_text(frame: DataFrame, substring: str) -> DataFrame:
    """Remove all occurrences of ``substring``, such as an export delimiter, from every string column."""
    return map_text_columns(frame, lambda text: F.replace(text, F.lit(substring)))


def stamp(
    frame: DataFrame, load_time: datetime, name: str = "time_created"
) -> DataFrame:
    """Add a load timestamp column. The caller supplies the time so that reruns write identical rows."""
    return frame.withColumn(name, time_literal(load_time))


def first_failure_reason(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(cond, reason) for reason, cond in failure_conditions.items()),
        F.lit(None).cast("string"),
    )

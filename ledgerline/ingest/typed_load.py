"""Load text into a table with a declared schema. Invalid rows are quarantined with a reason instead of failing the load."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.delimited import fields, lines
from ledgerline.operators.cleaning import first_failure_reason
from ledgerline.operators.reshape import explode_numbered, with_computed
from ledgerline.session import cached
from ledgerline.sources.warehouse import Warehouse

REJECT_REASON_COLUMN = "reject_reason"


class RejectedRowError(ValueError):
    """Raised when a strict load encounters an invalid row. No rows are loaded."""


class LoadResult(NamedTuple):
    """The rows that a single load appended to the target table and to its rejects table."""

    loaded: DataFrame
    rejected: DataFrame


def load_with_rejects(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    columns: Mapping[str, Column],
    faults: Mapping[str, Column],
    strict: bool = False,
) -> LoadResult:
    """Append valid rows to ``table`` as ``columns``, and invalid rows unchanged to ``<table>_rejects``.

    ``faults`` maps each reject reason to its condition, which can reference the converted values as ``typed.<column>``.
    The first matching reason is recorded.
    """
    typed_df = df.withColumn(
        "typed", F.struct(*(value.alias(name) for name, value in columns.items()))
    )
    with cached(
        typed_df.withColumn(REJECT_REASON_COLUMN, first_failure_reason(faults))
    ) as validated_df, warehouse.transaction() as txn:
        rejected_df = validated_df.dropna(subset=REJECT_REASON_COLUMN).drop("typed")
        if strict and (rejected_row := rejected_df.first()):
            raise RejectedRowError(str(rejected_row))
        valid_df = validated_df.filter(F.col(REJECT_REASON_COLUMN).isNull()).select(
            "typed.*"
        )
        return LoadResult(
            *txn.append_each({table: valid_df, f"{table}_rejects": rejected_df})
        )


def load_declared_fields(
    landing_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    column_names: Sequence[str],
    delimiter: str,
) -> LoadResult:
    """Load delimited files into string columns by position, rejecting lines with the wrong number of fields.

    Each file's first line is its header and is skipped, as are empty lines.
    """
    lines_df = explode_numbered(
        landing_df, lines(F.col("file_text")), "line_no", "line"
    )
    records_df = lines_df.select("file_path", "line_no", "line").filter(
        (F.col("line_no") > 1) & (F.col("line") != "")
    )
    return load_with_rejects(
        with_computed(records_df, "fields", fields(F.col("line"), delimiter)),
        warehouse,
        table,
        columns={
            "file_path": F.col("file_path"),
            **{name: F.get("fields", index) for index, name in enumerate(column_names)},
        },
        faults={
            "too_few_fields": F.size("fields") < len(column_names),
            "too_many_fields": F.size("fields") > len(column_names),
        },
    )

"""Provision a target and a staging table for each source in the Spark catalog, so they can be queried by name."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from ledgerline.functions.names import named
from ledgerline.session import run_concurrently
from ledgerline.sources.systems import CatalogDatabase

WIDE_DECIMAL = DecimalType(38, 6)
TYPE_MAPPINGS = (
    (IntegralType, LongType()),
    (DateType | TimestampType | TimestampNTZType, TimestampNTZType()),
    (DoubleType, DoubleType()),
    (StringType, StringType()),
)


class ProvisionResult(NamedTuple):
    """The result for one table: whether this run loaded it, and the source and target row counts."""

    table_name: str
    loaded: bool
    source_rows: int
    target_rows: int

    @property
    def passed(self) -> bool:
        return self.source_rows == self.target_rows


def to_warehouse_type(column: StructField) -> DataType:
    """Return a column's warehouse type. Raise ValueError for unsupported types or decimals that would lose digits."""
    data_type = column.dataType
    if isinstance(data_type, DecimalType):
        scale_increase = WIDE_DECIMAL.scale - data_type.scale
        if 0 <= scale_increase <= WIDE_DECIMAL.precision - data_type.precision:
            return WIDE_DECIMAL
    for source_type, target_type in TYPE_MAPPINGS:
        if isinstance(data_type, source_type):
            return target_type
    raise ValueError(
        f"the warehouse has no type for {column.name}, which is {data_type.simpleString()}"
    )


def month_partition(timestamp: Column) -> Column:
    """Return the monthly partition value as ``yyyy-MM``, or ``undated`` for a null timestamp."""
    return F.coalesce(
        F.date_format(timestamp.cast("date"), "yyyy-MM"), F.lit("undated")
    )


def provision(
    catalog: CatalogDatabase,
    sources: Mapping[str, DataFrame],
    partitions: Mapping[str, Mapping[str, Column]] | None = None,
) -> list[ProvisionResult]:
    """Create ``<name>`` and an empty ``stage_<name>`` if missing, load empty targets, and return row counts.

    ``partitions`` maps target names to derived partition columns. All source types are mapped before anything
    is created. Runs are idempotent: a non-empty target is counted but never overwritten.
    """
    typed_dfs = {
        name: source.select(
            *(
                named(column.name).cast(to_warehouse_type(column))
                for column in source.schema
            )
        )
        for name, source in sources.items()
    }

    def provision_table(name: str) -> ProvisionResult:
        partition_columns = dict((partitions or {}).get(name, {}))
        df = typed_dfs[name].withColumns(partition_columns)
        catalog.create_table(f"stage_{name}", typed_dfs[name].schema)
        catalog.create_table(name, df.schema, list(partition_columns))
        is_empty = catalog.read(name).isEmpty()
        if is_empty:
            # Rebalance to limit the files per partition while still splitting large partitions across tasks.
            catalog.append(
                name,
                df.hint("rebalance", *partition_columns) if partition_columns else df,
            )
        return ProvisionResult(
            name, is_empty, sources[name].count(), catalog.read(name).count()
        )

    catalog.create()
    return run_concurrently(catalog.spark, provision_table, sources)

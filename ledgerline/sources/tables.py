"""Helpers for tables stored as ``<name>.parquet`` in a single folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.session import new_work_folder
from ledgerline.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or results via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared work folder."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def copy_to_scratch_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a warehouse with shallow clones of the named tables. Writes to it do not affect ``data_dir``."""
    return create_scratch_warehouse(spark).adopt(
        **{name: table_path(data_dir, name) for name in names}
    )

"""Shared helpers for the corpus operators.

A corpus is any DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns are never read, regardless of
their names.
"""

import pickle
from collections.abc import Sequence
from itertools import accumulate
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import broadcast_if_small, stored
from ledgerline.sources.tables import create_dataframe

Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """A broadcast variable serialised with its class definitions, since this package is not installed on executors.

    Each Python worker deserialises ``value`` once and caches it across tasks.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self.broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self.broadcast.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache["packed"])
        return cache["unpacked"]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def documents(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns`` for every row."""
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": text_or_empty(),
    } | extra_columns
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def documents_with_ids(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return :func:`documents` deduplicated by id. Rows with a null id are dropped, as results cannot refer to them."""
    return deduplicate_by_id(documents(docs, **extra_columns)).filter(
        "doc_id IS NOT NULL"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping a row whose text sorts last. Only rows with duplicate ids are shuffled."""
    duplicates = (
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("copies"))
        .filter("copies > 1")
        .select("doc_id")
    )
    if duplicates.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(stored(duplicates, "repeated-ids"))
    candidates = docs.select(
        "doc_id", text_or_empty().alias("text"), F.struct("*").alias("row")
    ).join(duplicate_ids, "doc_id")
    deduplicated = (
        candidates.groupBy("doc_id")
        .agg(F.max_by("row", "text").alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``.

    Rows are range-partitioned, and only one total per partition is collected to the driver.
    """
    partitioned = stored(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    totals = dict(sorted(partitioned.groupBy("_range").agg(F.sum(value)).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    with_offsets = partitioned.join(
        F.broadcast(
            create_dataframe(df.sparkSession, offsets, "_range int, _base long")
        ),
        "_range",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_offsets.select(
        *df.columns,
        (F.col("_base") + F.sum(value).over(window) - F.col(value)).alias(output_column)
    )

"""Refresh a sharded table, loading only the shards whose extract changed since the last run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.values import row_hashes
from ledgerline.sources import files
from ledgerline.sources.warehouse import Warehouse

TABLE = "table_name"


def digests(df: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``row_count`` and a 128-bit ``digest`` that ignores row order and duplicates.

    Only 16 bytes per distinct row are shuffled, by hash rather than by group, so a large table causes no skew.
    """
    first_hash, second_hash = row_hashes(df.drop(*group_columns).schema)
    hash_counts_df = df.groupBy(
        *group_columns, first_hash.alias("first"), second_hash.alias("second")
    ).count()
    digest = F.concat_ws(
        "-", F.count("*"), F.hex(F.bit_xor("first")), F.hex(F.bit_xor("second"))
    )
    return hash_counts_df.groupBy(*group_columns).agg(
        F.sum("count").alias("row_count"), digest.alias("digest")
    )


class ShardedTable:
    """A set of tables with the same columns, such as daily shards, that are read as one.

    ``with_table_name`` casts rows to the shared schema and adds the ``table_name`` of each row's shard.
    A registry table stores each shard's digest and the directory of its last load. A refresh runs the same few
    Spark jobs regardless of the number of shards, and never rereads the previous extract.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        with_table_name: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.warehouse = warehouse
        self.name = name
        self.with_table_name = with_table_name
        self.register = f"{name}_register"
        self.taken_over = f"{name}_taken_over"

    def take_over(self, path: str) -> None:
        """Register externally loaded Parquet shards. They are read in place until they change."""
        with self.warehouse.transaction() as txn:
            txn.adopt(self.taken_over, path)
            digests_df = digests(
                self.with_table_name(txn.read(self.taken_over)), [TABLE]
            )
            txn.replace(
                self.register,
                digests_df.withColumn("folder", F.lit(None).cast("string")),
            )

    def refresh(self, extract_df: DataFrame) -> DataFrame:
        """Overwrite shards that changed since the last extract, and return every shard's row counts and action.

        A shard that is missing from the extract is truncated. Column types must match those of earlier runs.
        """
        output_dir = files.new_subfolder(f"{self.warehouse.root}/families", self.name)
        extract_df = self.with_table_name(extract_df)
        current_digests_df = digests(extract_df, [TABLE])
        with self.warehouse.transaction() as txn:
            if not txn.has(self.register):
                txn.create(
                    self.register,
                    current_digests_df.withColumn("folder", F.lit(output_dir)).schema,
                )
            is_unchanged = F.col("before.digest").eqNullSafe(F.col("now.digest"))
            previous_digests_df = txn.read(self.register).filter(
                F.col("digest").isNotNull()
            )
            registry_df = txn.replace(
                self.register,
                previous_digests_df.alias("before")
                .join(current_digests_df.alias("now"), TABLE, "full")
                .select(
                    TABLE,
                    F.coalesce("before.row_count", F.lit(0)).alias("previous_rows"),
                    F.coalesce("now.row_count", F.lit(0)).alias("row_count"),
                    "now.digest",
                    F.when(is_unchanged, F.col("before.folder"))
                    .otherwise(output_dir)
                    .alias("folder"),
                    F.when(is_unchanged, "skipped").otherwise("loaded").alias("action"),
                ),
            )
            changed_df = extract_df.join(
                registry_df.filter(F.col("action") == "loaded"), TABLE, "left_semi"
            )
            changed_df.sortWithinPartitions(TABLE).write.parquet(output_dir)
        return registry_df.select(
            TABLE, "previous_rows", F.col("row_count").alias("current_rows"), "action"
        )

    def read(self, table_name: str) -> DataFrame:
        """Return the current rows of one shard."""
        entry = (
            self.warehouse.read(self.register)
            .filter(F.col(TABLE) == table_name)
            .first()
        )
        if entry is None:
            raise LookupError(f"{table_name!r} has not been loaded into {self.name!r}")
        if entry["folder"] is None:
            df = self.with_table_name(self.warehouse.read(self.taken_over))
        else:
            df = self.warehouse.spark.read.parquet(entry["folder"])
        return df.filter(F.col(TABLE) == table_name).drop(TABLE)

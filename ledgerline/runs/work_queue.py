"""A lookup work queue that marks an entry as done only once its result is persisted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.warehouse import Warehouse

WAITING = "None"
IN_PROGRESS = "WIP"
DONE = "DONE"


class WorkQueue:
    """A queue backed by two tables: ``<name>`` for keys and their ``status``, and ``<name>_details`` for results."""

    def __init__(self, warehouse: Warehouse, name: str, key: str):
        self.warehouse = warehouse
        self.name = name
        self.key = key
        self.details = f"{name}_details"

    def add(self, requests_df: DataFrame) -> None:
        """Enqueue the distinct non-null keys that are not already in the queue."""
        with self.warehouse.transaction() as txn:
            new_keys_df = txn.unseen(
                self.name, requests_df.select(self.key).dropna().distinct(), [self.key]
            )
            txn.append(self.name, new_keys_df.withColumn("status", F.lit(WAITING)))

    def drain(self, results_df: DataFrame) -> None:
        """Claim all pending entries, and complete those that have a row in ``results_df`` (one per key).

        Entries with no result, or left by an interrupted run, stay in progress and are retried on the next call.
        A result and its entry's status update are committed atomically.
        """
        with self.warehouse.transaction() as txn:
            txn.update(
                self.name, F.col("status") == WAITING, {"status": F.lit(IN_PROGRESS)}
            )
        with self.warehouse.transaction() as txn:
            in_progress_df = txn.read(self.name).filter(F.col("status") == IN_PROGRESS)
            inserted_df = txn.append(
                self.details, results_df.join(in_progress_df, self.key, "left_semi")
            )
            txn.upsert(
                self.name,
                inserted_df.select(self.key, F.lit(DONE).alias("status")),
                [self.key],
            )

    def entries(self) -> DataFrame:
        """Return every entry with its status and, once the queue has been drained, its stored result."""
        snapshot = self.warehouse.snapshot()
        entries_df = snapshot.read(self.name)
        return (
            entries_df.join(snapshot.read(self.details), self.key, "left")
            if snapshot.has(self.details)
            else entries_df
        )

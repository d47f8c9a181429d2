"""Keep a warehouse table in sync with its source's CDC feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.latest import latest_row
from ledgerline.session import broadcast_if_small, stored
from ledgerline.sources.warehouse import Snapshot, Transaction, Warehouse
from ledgerline.streaming.changes import (
    ENTRY_FIELDS,
    ROW_CHANGE_KINDS,
    changed_key,
    decode,
    deduplicate_messages,
    new_value,
)
from ledgerline.streaming.consumer import Consumer

LOG_POSITION_COLUMNS = ["lsn", "change_no"]


class CdcMirror:
    """Apply changes from ``source_table`` to an existing ``table`` in log order, regardless of arrival order.

    A batch's cost scales with its number of changes: they are appended to ``<table>_applied``, and malformed ones also
    to ``<table>_quarantine``. :meth:`read` merges them on read, and periodic calls to :meth:`fold` compact them into the
    table. Compacted changes stay in the log, so a stale change cannot overwrite a newer one or restore a deleted row.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, source_table: str, key: str = "id"
    ):
        self.warehouse = warehouse
        self.table = table
        self.source_table = source_table
        self.key = key
        self.schema = warehouse.snapshot().schema(table)
        self.applied = f"{table}_applied"
        self.unfolded = f"{table}_unfolded"
        self.quarantine = f"{table}_quarantine"

    def consumer(self) -> Consumer:
        return Consumer(self.warehouse, f"mirror_{self.table}", self._apply)

    def read(self) -> DataFrame:
        """Return the current rows from one snapshot. The table is shuffled only if too many keys are pending to broadcast."""
        snapshot = self.warehouse.snapshot()
        base_rows = snapshot.read(self.table)
        if not snapshot.has(self.unfolded):
            return base_rows
        changed_keys = broadcast_if_small(snapshot.read(self.unfolded).select("key"))
        unchanged_rows = base_rows.join(
            changed_keys, base_rows[self.key] == changed_keys["key"], "left_anti"
        )
        return unchanged_rows.unionByName(
            self._newest(snapshot).dropna(subset="row").select("row.*")
        )

    def fold(self) -> None:
        """Compact pending changes into the base table, rewriting the files that contain a changed key."""
        with self.warehouse.transaction() as txn:
            if txn.has(self.unfolded) and not txn.read(self.unfolded).isEmpty():
                latest_changes = stored(self._newest(txn), "newest-changes")
                txn.delete_keys(
                    self.table,
                    latest_changes.select(F.col("key").alias(self.key)),
                    [self.key],
                )
                txn.append(
                    self.table, latest_changes.dropna(subset="row").select("row.*")
                )
                txn.create(self.unfolded, txn.schema(self.unfolded))

    def _apply(self, txn: Transaction, batch: DataFrame) -> None:
        messages = deduplicate_messages(txn, self.applied, batch)
        staging_table = f"{self.table}_last_batch"
        changes = txn.replace(
            staging_table,
            _parse_typed_changes(messages, self.source_table, self.schema, self.key),
        )
        txn.append(
            self.quarantine,
            changes.filter(F.col("key").isNull()).select(
                *LOG_POSITION_COLUMNS, "unreadable"
            ),
        )
        for log_table in (self.applied, self.unfolded):
            txn.append_table(log_table, staging_table)

    def _newest(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest change, compacted or not, for each key with a pending change."""
        pending = snapshot.read(self.unfolded).dropna(subset="key")
        recent_changes = snapshot.read(self.applied).filter(
            F.col("lsn") >= F.lit(pending.agg(F.min("lsn")).first()[0])
        )
        return latest_row(
            recent_changes.drop("unreadable").join(pending, "key", "left_semi"),
            ["key"],
            LOG_POSITION_COLUMNS,
        )


def _parse_typed_changes(
    messages: DataFrame, source_table: str, schema: StructType, key: str
) -> DataFrame:
    """Parse each change's ``key`` and new ``row`` (null for deletes). If the key is null, ``unreadable`` holds the input."""
    is_source_row_change = (F.col("table_name") == source_table) & F.col("kind").isin(
        *ROW_CHANGE_KINDS
    )
    typed_key = changed_key(key).try_cast(schema[key].dataType)
    row = F.struct(
        *(
            new_value(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
    raw_record = F.coalesce("unreadable_payload", F.to_json(F.struct(*ENTRY_FIELDS)))
    return (
        decode(messages)
        .filter(is_source_row_change | F.col("unreadable_payload").isNotNull())
        .select(
            *LOG_POSITION_COLUMNS,
            typed_key.alias("key"),
            F.when(F.col("kind") != "delete", row).alias("row"),
            F.when(typed_key.isNull(), raw_record).alias("unreadable"),
        )
    )

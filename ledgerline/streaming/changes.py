"""Consumers for a change data capture (CDC) feed: one JSON message per transaction, ordered by log position ``lsn``.

Messages can be duplicated or arrive arbitrarily late, so these consumers deduplicate against a persisted table
instead of watermarked state. Log positions increase over time, so the lookup reads only the few files around
the batch's ``lsn`` range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.documents import elements
from ledgerline.operators.reshape import explode_numbered, with_document
from ledgerline.operators.schemas import union_all
from ledgerline.session import materialise
from ledgerline.sources.warehouse import Transaction, Warehouse
from ledgerline.streaming.consumer import Consumer

MESSAGE_SCHEMA = "lsn bigint, committed_at timestamp_ntz, payload string"
ROW_CHANGE_KINDS = ("insert", "update", "delete")
MESSAGES_PER_LOG_FILE = 100_000
# JSON path and data type of each column in a message's change entry.
ENTRY_FIELDS = {
    "kind": ("$.kind", "string"),
    "schema_name": ("$.schema", "string"),
    "table_name": ("$.table", "string"),
    "column_names": ("$.columnnames", "array<string>"),
    "column_values": ("$.columnvalues", "array<string>"),
    "old_key_names": ("$.oldkeys.keynames", "array<string>"),
    "old_key_values": ("$.oldkeys.keyvalues", "array<string>"),
}


def decode(messages: DataFrame) -> DataFrame:
    """Parse messages into one row per change, numbered within each message by ``change_no``.

    A message with no changes produces one row with a null ``change_no``. If it is malformed JSON, the raw payload
    is preserved in ``unreadable_payload``.
    """
    malformed_payload = F.when(F.col("document").isNull(), F.col("payload"))
    parsed = with_document(messages, F.col("payload")).withColumn(
        "unreadable_payload", malformed_payload
    )
    entries = explode_numbered(
        parsed,
        elements(F.col("document"), "$.change"),
        "change_no",
        "entry",
        keep_empty=True,
    )
    columns = (
        F.try_variant_get("entry", *field_spec).alias(name)
        for name, field_spec in ENTRY_FIELDS.items()
    )
    return entries.select(
        "lsn", "change_no", "committed_at", *columns, "unreadable_payload"
    )


def new_value(column: str) -> Column:
    """Return a column's new value in a decoded change, as a string."""
    return _lookup_by_name("column_names", "column_values", column)


def changed_key(key: str) -> Column:
    """Return the key of the row affected by a decoded change, as a string."""
    return F.when(
        F.col("kind") == "delete",
        _lookup_by_name("old_key_names", "old_key_values", key),
    ).otherwise(new_value(key))


def build_raw_log_consumer(
    warehouse: Warehouse, table: str, messages_per_file: int = MESSAGES_PER_LOG_FILE
) -> Consumer:
    """Build a consumer that appends deduplicated raw messages to rolling log files."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(
            table,
            deduplicate_messages(txn, table, batch).sortWithinPartitions("lsn"),
            messages_per_file,
        )

    return Consumer(warehouse, table, apply_batch)


def build_change_decoder(warehouse: Warehouse, table: str, key: str = "id") -> Consumer:
    """Build a deduplicating consumer that appends changes to ``table`` and malformed messages to ``<table>_quarantine``."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        decoded = materialise(decode(deduplicate_messages(txn, f"{table}_seen", batch)))
        changes = (
            decoded.dropna(subset="change_no")
            .withColumn("row_id", changed_key(key))
            .drop("unreadable_payload")
        )
        malformed = decoded.select("lsn", "committed_at", "unreadable_payload").dropna(
            subset="unreadable_payload"
        )
        seen_lsns = decoded.filter(F.coalesce("change_no", F.lit(1)) == 1).select("lsn")
        txn.append_each(
            {
                table: changes,
                f"{table}_quarantine": malformed,
                f"{table}_seen": seen_lsns,
            }
        )

    return Consumer(warehouse, table, apply_batch)


def build_change_counter(warehouse: Warehouse, table: str) -> Consumer:
    """Build a consumer that maintains running change and message counts in ``table``, by source table and change kind."""
    group_columns = ["table_name", "kind"]

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        decoded = decode(deduplicate_messages(txn, f"{table}_by_message", batch))
        message_counts = decoded.groupBy("lsn", *group_columns).agg(
            F.count("*").alias("changes")
        )
        appended_counts = txn.append(f"{table}_by_message", message_counts)
        row_change_counts = appended_counts.filter(
            F.col("kind").isin(*ROW_CHANGE_KINDS) & F.col("table_name").isNotNull()
        )
        partial_counts = [
            row_change_counts.withColumnRenamed("lsn", "last_lsn").withColumn(
                "messages", F.lit(1)
            )
        ]
        if txn.has(table):
            partial_counts.append(txn.read(table))
        sums = (F.sum(name).alias(name) for name in ("changes", "messages"))
        txn.replace(
            table,
            union_all(partial_counts)
            .groupBy(*group_columns)
            .agg(*sums, F.max("last_lsn").alias("last_lsn")),
        )

    return Consumer(warehouse, table, apply_batch)


def deduplicate_messages(
    txn: Transaction, seen_table: str, batch: DataFrame
) -> DataFrame:
    """Deduplicate a batch by ``lsn``, excluding messages already recorded in ``seen_table``."""
    return txn.unseen(seen_table, batch, ["lsn"]).dropDuplicates(["lsn"])


def _lookup_by_name(names_column: str, values_column: str, name: str) -> Column:
    return F.get(values_column, F.array_position(names_column, name).cast("int") - 1)

"""Publish an append-only table as messages by polling its incrementing key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.topics import Topic, to_messages


def poll(
    source: DataFrame, key: str, topic: Topic, offset_store: Warehouse, name: str
) -> int | None:
    """Publish rows with keys above the committed offset, and return the new offset.

    The key range is persisted before publishing, so an interrupted poll retries exactly the same delivery even if
    the source has grown since. This lets the topic detect the duplicate.
    """
    state_key = f"poll:{name}"
    committed_offset, pending_offset = offset_store.snapshot().state.get(
        state_key, (None, None)
    )
    new_rows = (
        source
        if committed_offset is None
        else source.filter(F.col(key) > committed_offset)
    )
    if pending_offset is None:
        pending_offset = new_rows.agg(F.max(key)).first()[0]
        if pending_offset is None:
            return committed_offset
        with offset_store.transaction() as txn:
            txn.state[state_key] = [committed_offset, pending_offset]
    topic.publish(
        to_messages(new_rows.filter(F.col(key) <= pending_offset)),
        delivery=f"{name}-up-to-{pending_offset}",
    )
    with offset_store.transaction() as txn:
        txn.state[state_key] = [pending_offset, None]
    return pending_offset

"""Test that mid-task failures and lost cache blocks do not affect results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerline.ingest.typed_load import load_with_rejects
from ledgerline.operators.ordering import with_position
from ledgerline.replication.replicate import replicate
from ledgerline.replication.settings import ReplicationSettings
from ledgerline.sources.warehouse import Transaction
from ledgerline.streaming.consumer import build_append_consumer
from ledgerline.streaming.topics import FolderTopic, from_messages, to_messages
from tests.support import rows, values

IDS = list(range(40_000))


@pytest.fixture
def flaky(spark, setting):
    """Return a DataFrame whose tasks each fail on their first attempt, after emitting some rows."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 8 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")
            yield batch

    return spark.range(len(IDS), numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_replication_copies_rows_exactly_once_after_task_retry(warehouse, flaky):
    assert replicate(flaky, warehouse, ReplicationSettings("copy", mode="full")).passed
    assert values(warehouse.read("copy"), "id") == IDS


def test_positions_are_contiguous_after_task_retry(flaky, many_partitions):
    assert rows(with_position(flaky, [F.desc("id")], "place")) == list(
        zip(IDS, reversed(IDS))
    )


def test_messages_are_published_exactly_once_after_task_retry(
    spark, warehouse, flaky, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(to_messages(flaky))
    build_append_consumer(warehouse, "copy", create=True).catch_up(
        from_messages(topic.subscribe(spark), flaky.schema)
    )
    assert values(warehouse.read("copy"), "id") == IDS


def test_outputs_are_consistent_when_cache_is_cleared_between_writes(
    spark, warehouse, flaky, monkeypatch
):
    def append_and_clear_cache(transaction, outputs):
        written = []
        for name, output_df in outputs.items():
            written.append(transaction.append(name, output_df))
            spark.catalog.clearCache()
        return written

    monkeypatch.setattr(Transaction, "append_each", append_and_clear_cache)
    result = load_with_rejects(
        flaky, warehouse, "numbers", {"id": F.col("id")}, {"odd": F.col("id") % 2 == 1}
    )
    assert (values(result.loaded, "id"), values(result.rejected, "id")) == (
        IDS[::2],
        IDS[1::2],
    )

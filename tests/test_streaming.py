import json
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from ledgerline.streaming import queries
from ledgerline.streaming.changes import (
    MESSAGE_SCHEMA,
    build_change_decoder,
    build_change_counter,
    build_raw_log_consumer,
)
from ledgerline.streaming.consumer import build_append_consumer
from ledgerline.streaming.mirror import CdcMirror
from ledgerline.streaming.polling import poll
from ledgerline.streaming.prices import build_price_alert_consumer
from ledgerline.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    from_messages,
    open_topic,
    replay,
    to_messages,
)
from tests.support import (
    EDGE_CASE_STRINGS,
    RESPONSE_SCHEMA,
    SimulatedCrash,
    assert_same_rows,
    day,
    rows,
    crash_before_commit,
    read_stored_rows,
    values,
)


def make_upsert_event(key, note, kind="update", table="trips", size="1"):
    return {
        "kind": kind,
        "table": table,
        "columnnames": ["note", "id", "size"],
        "columnvalues": [note, str(key), size],
    }


def drop(key):
    return {
        "kind": "delete",
        "table": "trips",
        "oldkeys": {"keynames": ["id"], "keyvalues": [str(key)]},
    }


def message(lsn, *changes):
    return lsn, day(1), json.dumps({"change": changes}, indent=1)


# The truncated message and the unparseable values are synthetic test data.
CDC_MESSAGES = [
    message(1, make_upsert_event(1, "first"), make_upsert_event(3, "born", "insert")),
    message(
        2, make_upsert_event(1, "second"), make_upsert_event(1, "third\n", size="big")
    ),
    message(3, drop(3), drop(2), drop(77)),
    message(
        4,
        make_upsert_event(2, "", "insert"),
        make_upsert_event("x", "no id"),
        make_upsert_event(1, "other table", table="zones"),
        {"kind": "message"},
    ),
    (5, day(1), '{"change": [{"kind": "del'),
    message(6),
]


def deliver_with_duplicates(consumer, table, seed):
    """Shuffle two copies of every message into three batches and process each batch twice."""
    shuffled = random.Random(seed).sample(CDC_MESSAGES * 2, len(CDC_MESSAGES) * 2)
    for batch_id in (0, 0, 1, 1, 2, 2):
        consumer.process(table(MESSAGE_SCHEMA, *shuffled[batch_id::3]), batch_id)


@pytest.fixture
def mirror(warehouse, table):
    with warehouse.transaction() as txn:
        txn.replace(
            "trips",
            table(
                "id bigint, note string, size int",
                (1, "old", 0),
                (2, "old", 0),
                (4, "old", 0),
            ),
        )
    return CdcMirror(warehouse, "trips", "trips")


@pytest.mark.parametrize("seed", [1, 2])
def test_mirror_converges_regardless_of_delivery_order(warehouse, table, mirror, seed):
    deliver_with_duplicates(mirror.consumer(), table, seed)
    expected = [(1, "third\n", None), (2, "", 1), (4, "old", 0)]
    assert rows(mirror.read()) == expected
    mirror.fold()
    assert rows(warehouse.read("trips")) == rows(mirror.read()) == expected
    assert rows(warehouse.read("trips_quarantine"), "lsn", "change_no") == [
        (4, 2),
        (5, None),
    ]


def test_late_insert_does_not_restore_deleted_row(table, mirror):
    mirror.consumer().process(
        table(MESSAGE_SCHEMA, message(9, drop(3), make_upsert_event(1, "newer"))), 0
    )
    mirror.fold()
    mirror.consumer().process(table(MESSAGE_SCHEMA, CDC_MESSAGES[0]), 1)
    assert rows(mirror.read(), "id", "note") == [(1, "newer"), (2, "old"), (4, "old")]


def test_sparse_updates_write_only_changed_rows(spark, warehouse, table):
    def count_written_rows():
        return (
            spark.read.schema("id bigint").parquet(f"{warehouse.root}/tables/*").count()
        )

    with warehouse.transaction() as txn:
        txn.replace(
            "trips",
            spark.range(10_000, numPartitions=10).selectExpr("id", "'old' as note"),
        )
    mirror = CdcMirror(warehouse, "trips", "trips")
    sparse_updates = [
        message(key, make_upsert_event(key, "new")) for key in range(5, 10_000, 1000)
    ]
    mirror.consumer().process(table(MESSAGE_SCHEMA, *sparse_updates), 0)
    assert count_written_rows() == 10_010
    rows_before_compaction = rows(mirror.read())
    mirror.fold()
    assert (
        rows(warehouse.read("trips"))
        == rows_before_compaction
        == [(n, "new" if n % 1000 == 5 else "old") for n in range(10_000)]
    )


def test_compaction_between_deliveries_does_not_change_mirror(spark, data_dir):
    assert rows(queries.mirror_with_compaction(spark, data_dir)) == rows(
        queries.mirror_change_feed(spark, data_dir)
    )


def test_raw_log_deduplicates_and_limits_messages_per_file(warehouse, table):
    deliver_with_duplicates(
        build_raw_log_consumer(warehouse, "log", messages_per_file=2), table, seed=3
    )
    assert rows(warehouse.read("log")) == CDC_MESSAGES
    assert (
        max(
            values(
                warehouse.snapshot().read_with_files("log").groupBy("_file").count(),
                "count",
            )
        )
        <= 2
    )


def test_raw_log_captures_entire_stored_feed(spark, data_dir):
    expected = {
        tuple(record.values()) for record in read_stored_rows(data_dir, "change_feed")
    }
    assert_same_rows(
        queries.capture_change_log(spark, data_dir).drop("log_file"), expected
    )


def test_each_change_is_decoded_once(warehouse, table):
    deliver_with_duplicates(build_change_decoder(warehouse, "changes"), table, seed=4)
    decoded = rows(warehouse.read("changes"), "lsn", "change_no", "row_id")
    assert [row_id for *_, row_id in decoded] == [
        "1",
        "3",
        "1",
        "1",
        "3",
        "2",
        "77",
        "2",
        "x",
        "1",
        None,
    ]
    assert rows(warehouse.read("changes_quarantine")) == [CDC_MESSAGES[4]]


def test_change_counter_ignores_duplicates(warehouse, table):
    deliver_with_duplicates(build_change_counter(warehouse, "counts"), table, seed=5)
    assert rows(warehouse.read("counts")) == [
        ("trips", "delete", 3, 1, 3),
        ("trips", "insert", 2, 2, 4),
        ("trips", "update", 4, 3, 4),
        ("zones", "update", 1, 1, 4),
    ]


def test_late_quotes_are_ordered_by_event_time(warehouse, table):
    polls = [
        [
            (5, day(3), '{"A": 5, "B": 0, "C": 1}'),
            (1, day(1), '{"A": 1, "B": -1, "C": "2"}'),
        ],
        [
            (6, day(2), '{"A": 4, "D": 0}'),
            (4, day(3), '{"A": 99, "D": 1e-3}'),
            (7, day(4), "[1]"),
        ],
    ]
    consumer = build_price_alert_consumer(warehouse, "prices")
    for batch_id, batch in enumerate(polls):
        consumer.process(
            table(
                RESPONSE_SCHEMA,
                *(
                    (key, "coin_price", "", timestamp, body)
                    for key, timestamp, body in batch
                ),
            ),
            batch_id,
        )
    actual = rows(
        warehouse.read("prices"), "ticker", "price", "previous_price", "alert"
    )
    assert actual == [
        ("A", 5, 4, False),
        ("B", 0, -1, False),
        ("C", 1, None, False),
        ("D", 0.001, 0, True),
    ]


def test_rows_round_trip_through_topic_despite_consumer_crash(
    spark, warehouse, table, tmp_path, monkeypatch
):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    numbers = [0.1, float("nan"), float("-inf"), None]
    source_rows = [
        (text, numbers[index % 4], timestamp)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ] + [(None, None, None)]
    source_df = table("text string, value double, at timestamp_ntz", *source_rows)
    topic = FolderTopic(str(tmp_path / "topic"))

    def consume():
        build_append_consumer(warehouse, "rows", create=True).catch_up(
            from_messages(topic.subscribe(spark), source_df.schema)
        )

    topic.publish(to_messages(source_df))
    consume()
    topic.publish(to_messages(source_df))
    crash_before_commit(monkeypatch)
    with pytest.raises(StreamingQueryException):
        consume()
    consume()
    assert_same_rows(warehouse.read("rows"), source_rows * 2)


def test_interrupted_poll_does_not_publish_duplicates(
    spark, warehouse, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"))
    with pytest.raises(LookupError, match="no table"):
        build_append_consumer(warehouse, "copy")
    crash_before_commit(monkeypatch, 2)
    with pytest.raises(SimulatedCrash):
        poll(spark.range(5), "id", topic, warehouse, "numbers")
    assert [
        poll(spark.range(9), "id", topic, warehouse, "numbers") for _ in range(3)
    ] == [4, 8, 8]
    build_append_consumer(warehouse, "copy", create=True).catch_up(
        from_messages(topic.subscribe(spark), "id bigint")
    )
    assert values(warehouse.read("copy"), "id") == list(range(9))


def test_running_consumer_processes_new_messages(spark, warehouse, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    query = build_append_consumer(warehouse, "copy", create=True).follow(
        topic.subscribe(spark), "100 milliseconds"
    )
    try:
        topic.publish(to_messages(spark.range(3)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read("copy").count() == 3


def test_empty_feed_produces_empty_tables(warehouse, table):
    for stream in replay(table(MESSAGE_SCHEMA), deliveries=2):
        build_change_counter(warehouse, "counts").catch_up(stream)
    assert rows(warehouse.read("counts")) == []


def test_open_topic_selects_type_from_settings():
    assert open_topic(
        {"servers": "broker.example:9092", "name": "trips"}
    ) == KafkaTopic("broker.example:9092", "trips")
    assert open_topic({"path": "topics/trips"}) == FolderTopic("topics/trips")

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgerline.streaming.changes import MESSAGE_SCHEMA
from ledgerline.streaming.consumer import Consumer
from ledgerline.streaming.monitor import FeedMonitor
from ledgerline.streaming.topics import read_folder_stream
from tests.support import SimulatedCrash, day, rows, crash_before_commit, values

TICK = timedelta(microseconds=1)
CHANGE_PAYLOAD = json.dumps(
    {
        "change": [
            {"kind": kind} for kind in ("insert", "insert", "delete", "Update", None)
        ]
        + [7]
    }
)


@pytest.fixture
def send(spark, warehouse, table, tmp_path, setting):
    """Return a function that writes messages as one batch and runs a new monitor from persisted state only."""
    setting("spark.sql.shuffle.partitions", "2")

    def send_batch(*messages, delay=timedelta(hours=24)):
        if messages:
            table(MESSAGE_SCHEMA, *messages).write.mode("append").parquet(
                str(tmp_path / "feed")
            )
        return FeedMonitor(warehouse, "t", delay).catch_up(
            read_folder_stream(spark, str(tmp_path / "feed"), MESSAGE_SCHEMA)
        )

    return send_batch


def test_late_messages_are_detected_with_microsecond_precision_across_restarts(
    send, warehouse
):
    first = (1, day(1), CHANGE_PAYLOAD)
    at_watermark = (4, day(4) + TICK, "[]")
    late = (5, day(4), CHANGE_PAYLOAD)
    send(
        first,
        first,
        (2, day(5) + TICK, CHANGE_PAYLOAD[:-1]),
        (3, day(5), CHANGE_PAYLOAD),
    )
    send(first, (3, day(5), CHANGE_PAYLOAD), at_watermark, late, late, (6, None, ""))
    send(at_watermark)
    assert rows(FeedMonitor(warehouse, "t").report()) == [
        (None, 0, 0, 0, 0, 1),
        (day(1), 1, 2, 0, 1, 1),
        (day(4), 1, 0, 0, 0, 1),
        (day(5), 2, 2, 0, 1, 0),
    ]
    assert rows(warehouse.read("t_late")) == [first, late, late, (6, None, "")]


def test_state_store_size_is_bounded(send, warehouse):
    state_sizes = []
    for hours in (range(0, 48), range(48, 96), range(96, 144)):
        query = send(
            *((hour, day(1) + timedelta(hours=hour), "") for hour in hours),
            delay=timedelta(hours=10)
        )
        state_sizes.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert (
        state_sizes == [11] * 3 and sum(values(warehouse.read("t"), "messages")) == 144
    )
    with pytest.raises(ValueError, match="grow"):
        send(delay=timedelta(hours=11))


def test_processing_is_exactly_once_on_crash_before_or_after_commit(
    send, warehouse, monkeypatch
):
    message = (1, day(1), CHANGE_PAYLOAD)
    original_process = Consumer.process
    crash_before_commit(monkeypatch)
    with pytest.raises(StreamingQueryException):
        send(message)

    def process_then_crash(*args):
        original_process(*args)
        raise SimulatedCrash

    monkeypatch.setattr(Consumer, "process", process_then_crash)
    with pytest.raises(StreamingQueryException):
        send()
    monkeypatch.setattr(Consumer, "process", original_process)
    send()
    send(message, (2, day(1), ""))
    assert rows(warehouse.read("t")) == [(day(1), 2, 2, 0, 1)]


def test_hourly_windows_are_independent_of_session_time_zone(send, warehouse, setting):
    setting("spark.sql.session.timeZone", "Europe/Berlin")
    send()
    assert rows(FeedMonitor(warehouse, "t").report()) == []
    send((1, datetime(2024, 3, 31, 2, 30), ""))
    assert values(warehouse.read("t"), "hour_start") == [datetime(2024, 3, 31, 2)]

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import files
from ledgerline.streaming.updates import UpdateFeed
from tests.support import SimulatedCrash, day, get_query_plan, rows, crash_before_commit

SCHEMA = "id long, updated_at timestamp_ntz, note string"
EARLY = day(1) + timedelta(microseconds=1)
LATER = day(1) + timedelta(microseconds=2)
SAME_TIMESTAMP_ROWS = [(key, EARLY, "first") for key in (-5, 2, 10, 2**40, 2**62 + 1)]


@pytest.fixture
def feed(warehouse):
    return UpdateFeed(warehouse, "f", batch_rows=2)


def test_timestamp_ties_and_updates_are_delivered_once_across_restarts(
    feed, warehouse, table
):
    assert not feed.poll(table(SCHEMA, *SAME_TIMESTAMP_ROWS), max_batches=1)
    assert feed.offset == {"updated_at": "2024-01-01T00:00:00.000001", "id": "2"}
    updated_rows = [
        (-5, LATER, None),
        SAME_TIMESTAMP_ROWS[1],
        (10, LATER, "second"),
        *SAME_TIMESTAMP_ROWS[3:],
    ]
    source_df = table(
        SCHEMA, *updated_rows, (7, None, "no stamp"), (None, LATER, "no key")
    )
    assert feed.poll(source_df) and feed.poll(source_df)
    assert feed.poll(
        table(SCHEMA, *updated_rows, (11, LATER, "late tie"), (7, None, "no stamp"))
    )

    query = feed.mirror("t").catch_up(feed.stream(batches_per_trigger=1))
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [
        1,
        2,
        2,
        2,
    ]
    assert rows(warehouse.read("t")) == sorted([*updated_rows, (11, LATER, "late tie")])
    deliveries = rows(warehouse.read("t_deliveries"), "id", "poll_no")
    assert deliveries == [
        (-5, 1),
        (-5, 1),
        (2, 1),
        (10, 1),
        (11, 3),
        (2**40, 1),
        (2**62 + 1, 1),
    ]
    assert rows(warehouse.read("f_unstamped")) == [(7, None, "no stamp")]


def test_poll_crashing_before_or_after_commit_delivers_exactly_once(
    feed, warehouse, table, monkeypatch
):
    source_df = table(SCHEMA, *SAME_TIMESTAMP_ROWS)
    original_move = files.move_new
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        feed.poll(source_df)
    assert feed.offset is None

    def crash_before_publish(spark, source_path, target_path):
        if "/delivered/" in target_path:
            raise SimulatedCrash
        original_move(spark, source_path, target_path)

    monkeypatch.setattr(files, "move_new", crash_before_publish)
    with pytest.raises(SimulatedCrash):
        feed.poll(source_df, max_batches=2)
    monkeypatch.setattr(files, "move_new", original_move)
    feed.poll(source_df)
    feed.mirror("t").catch_up(feed.stream())
    assert rows(warehouse.read("t_deliveries").drop("poll_no")) == SAME_TIMESTAMP_ROWS


def test_replayed_and_stale_batches_do_not_change_mirror(feed, warehouse, table):
    old_df, new_df = (
        table(SCHEMA, (1, timestamp, "")).withColumn("poll_no", F.lit(1))
        for timestamp in (EARLY, LATER)
    )
    for batch_df, batch_id in ((new_df, 0), (new_df, 0), (old_df, 1)):
        feed.mirror("t").process(batch_df, batch_id)
    assert (
        rows(warehouse.read("t")) == [(1, LATER, "")]
        and warehouse.read("t_deliveries").count() == 2
    )


def test_offset_filter_is_pushed_down_to_scan(spark, feed, table, folder_of, capsys):
    source_df = spark.read.parquet(
        f"{folder_of(t=table(SCHEMA, *SAME_TIMESTAMP_ROWS))}/t.parquet"
    )
    filtered_df = source_df.filter(
        feed._is_beyond(
            {"updated_at": "2024-01-01T00:00:00.000001", "id": "2"}, source_df.schema
        )
    )
    assert (
        "GreaterThanOrEqual(updated_at,2024-01-01T00:00:00.000001)"
        in get_query_plan(filtered_df, capsys)
    )


def test_empty_source_produces_empty_mirror(feed, warehouse, table):
    with pytest.raises(LookupError):
        feed.stream()
    assert feed.poll(table(SCHEMA))
    feed.mirror("t").catch_up(feed.stream())
    assert rows(warehouse.read("t")) == [] and warehouse.read("t").columns == [
        "id",
        "updated_at",
        "note",
    ]

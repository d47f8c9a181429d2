"""Streaming jobs over the stored feeds.

Each feed is replayed in several deliveries. The job stops after each one and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds.responses import load_responses
from ledgerline.functions.values import deterministic_uniform
from ledgerline.session import new_work_folder
from ledgerline.sources.tables import (
    load_table,
    copy_to_scratch_warehouse,
    create_scratch_warehouse,
)
from ledgerline.sources.warehouse import FILE_COLUMN
from ledgerline.streaming.changes import (
    build_change_decoder,
    build_change_counter,
    build_raw_log_consumer,
)
from ledgerline.streaming.consumer import Consumer, build_append_consumer
from ledgerline.streaming.mirror import CdcMirror
from ledgerline.streaming.prices import build_price_alert_consumer
from ledgerline.streaming.topics import from_messages, open_topic, replay, to_messages

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def mirror_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC feed to a copy of the trips table, and return the updated copy."""
    mirror = CdcMirror(
        copy_to_scratch_warehouse(spark, data_dir, "trips"), "trips", "trips"
    )
    _replay_to_consumer(
        load_table(spark, data_dir, "change_feed"), mirror.consumer(), deliveries=3
    )
    return mirror.read()


def mirror_with_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the trips table, compacting after every delivery, and return the base table as other readers see it."""
    mirror = CdcMirror(
        copy_to_scratch_warehouse(spark, data_dir, "trips"), "trips", "trips"
    )
    for stream in replay(load_table(spark, data_dir, "change_feed"), deliveries=2):
        mirror.consumer().catch_up(stream)
        mirror.fold()
    return mirror.warehouse.read("trips")


def capture_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw CDC feed to rolling log files, and return each message with its log file."""
    warehouse = create_scratch_warehouse(spark)
    _replay_to_consumer(
        load_table(spark, data_dir, "change_feed"),
        build_raw_log_consumer(warehouse, "change_log"),
    )
    return (
        warehouse.snapshot()
        .read_with_files("change_log")
        .withColumnRenamed(FILE_COLUMN, "log_file")
    )


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the CDC feed into a table with one row per change, across all source tables."""
    warehouse = create_scratch_warehouse(spark)
    _replay_to_consumer(
        load_table(spark, data_dir, "change_feed"),
        build_change_decoder(warehouse, "changes"),
    )
    metadata_columns = [
        "lsn",
        "change_no",
        "committed_at",
        "kind",
        "schema_name",
        "table_name",
        "row_id",
    ]
    return warehouse.read("changes").select(
        *metadata_columns, "column_names", "column_values", "old_key_values"
    )


def count_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count the CDC feed's inserts, updates and deletes per source table."""
    warehouse = create_scratch_warehouse(spark)
    _replay_to_consumer(
        load_table(spark, data_dir, "change_feed"),
        build_change_counter(warehouse, "change_counts"),
    )
    return warehouse.read("change_counts")


def topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events to a topic as JSON messages in two batches, and return the rows its consumer wrote."""
    events = load_table(spark, data_dir, "events")
    warehouse = create_scratch_warehouse(spark)
    topic = open_topic({"path": new_work_folder(spark, "topic")})
    in_first_batch = deterministic_uniform(F.col("event_id"), seed=0) < 0.5
    for batch in (events.filter(in_first_batch), events.filter(~in_first_batch)):
        topic.publish(to_messages(batch))
        build_append_consumer(warehouse, "events", create=True).catch_up(
            from_messages(topic.subscribe(spark), EVENT_SCHEMA)
        )
    return warehouse.read("events")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the coin price responses, and return each ticker's two latest prices with a price jump alert."""
    warehouse = create_scratch_warehouse(spark)
    _replay_to_consumer(
        load_responses(spark, data_dir, "coin_price"),
        build_price_alert_consumer(warehouse, "current_prices"),
    )
    current_prices = warehouse.read("current_prices")
    return current_prices.select(
        "ticker", "price", "priced_at", "previous_price", "previous_at", "alert"
    )


def _replay_to_consumer(
    messages: DataFrame, consumer: Consumer, deliveries: int = 2
) -> None:
    for stream in replay(messages, deliveries):
        consumer.catch_up(stream)

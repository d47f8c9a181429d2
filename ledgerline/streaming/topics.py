"""Kafka and folder-backed topics of text messages, and JSON serialisation of rows."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.documents import MICROSECOND_JSON_OPTIONS
from ledgerline.session import new_work_folder
from ledgerline.sources import files
from ledgerline.sources.landing import MAX_FILE_AGE

# A backlog is processed in micro-batches of about this size, each committed separately.
BYTES_PER_BATCH = 256 * 2**30


class Topic(Protocol):
    """A publish/subscribe interface whose messages are rows with a single string column, ``value``."""

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish messages. ``delivery`` is an idempotency key that a topic can use to detect duplicates."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of all messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic that publishes each delivery atomically. Republishing a named delivery is a no-op."""

    path: str

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        target_path = f"{self.path}/delivered/{files.sanitise_path_segment(delivery or uuid.uuid4().hex)}"
        if not files.exists(messages.sparkSession, target_path):
            staging_path = files.new_subfolder(f"{self.path}/drafts", "delivery")
            messages.select("value").write.parquet(staging_path)
            files.move_new(messages.sparkSession, staging_path, target_path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return read_folder_stream(spark, f"{self.path}/delivered", "value string")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Publishing is at-least-once: task retries can send duplicates."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        messages.select("value").write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        return (
            spark.readStream.format("kafka")
            .options(**options)
            .load()
            .select(F.col("value").cast("string"))
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(config: Mapping) -> Topic:
    """Build a topic from its config: ``servers`` and ``name`` for Kafka, or ``path`` for a folder."""
    return KafkaTopic(**config) if "servers" in config else FolderTopic(**config)


def to_messages(df: DataFrame) -> DataFrame:
    """Serialise each row as a JSON message."""
    return df.select(F.to_json(F.struct("*"), MICROSECOND_JSON_OPTIONS).alias("value"))


def from_messages(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialise messages produced by :func:`to_messages`. A message that does not match the schema fails the job."""
    row = F.from_json("value", schema, {**MICROSECOND_JSON_OPTIONS, "mode": "FAILFAST"})
    return messages.select(row.alias("row")).select("row.*")


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its subfolders."""
    files.make_folder(spark, folder)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE, **rate_limit)
        .parquet(folder)
    )


def replay(messages: DataFrame, deliveries: int) -> Iterator[DataFrame]:
    """Replay stored messages in separate deliveries, yielding the stream after each one arrives.

    Messages are hash-partitioned into deliveries, so consumers must not depend on the original order.
    """
    return replay_in_order(
        messages.withColumn("delivery", F.pmod(F.xxhash64("*"), F.lit(deliveries)))
    )


def replay_in_order(messages: DataFrame) -> Iterator[DataFrame]:
    """Replay messages like :func:`replay`, ordered by their existing ``delivery`` number."""
    spark = messages.sparkSession
    folder = new_work_folder(spark, "replay")
    messages.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    stream = read_folder_stream(
        spark, f"{folder}/delivered", messages.drop("delivery").schema
    )
    pending_partitions = files.list_matching_names(
        spark, f"{folder}/waiting/delivery=*"
    )
    for name in sorted(
        pending_partitions, key=lambda name: int(name.partition("=")[2])
    ):
        files.move_new(spark, f"{folder}/waiting/{name}", f"{folder}/delivered/{name}")
        yield stream
    if not pending_partitions:
        yield stream

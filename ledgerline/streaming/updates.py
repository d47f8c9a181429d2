"""Stream a mutable table by polling on a composite offset of update timestamp and key.

A key alone misses updates, and a timestamp alone skips or duplicates rows when a batch boundary falls within a tie.
Together they give a total order, so delivery can stop and resume at any row. The source must timestamp every change and
never write a (timestamp, key) pair below one already polled. Deletes leave no timestamp; ``repair_ranges`` detects them.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.documents import MICROSECOND_JSON_OPTIONS
from ledgerline.functions.names import named
from ledgerline.operators.latest import latest_row, newer_than
from ledgerline.operators.ordering import with_position
from ledgerline.session import stored
from ledgerline.sources import files
from ledgerline.sources.warehouse import Transaction, Warehouse
from ledgerline.streaming.consumer import Consumer
from ledgerline.streaming.topics import read_folder_stream

POLL_COLUMN = "poll_no"
BATCH_ROWS = 1_000_000


@dataclass(frozen=True)
class UpdateFeed:
    """An incremental feed that delivers each row version of a source table once, in batches of ``batch_rows``.

    The offset is stored in the warehouse. Rows with a null timestamp or key cannot be delivered; those from the latest
    poll are stored in the table ``<name>_unstamped``.
    """

    warehouse: Warehouse
    name: str
    stamp: str = "updated_at"
    key: str = "id"
    batch_rows: int = BATCH_ROWS

    @property
    def offset(self) -> dict | None:
        """The timestamp and key of the last row delivered."""
        return self.warehouse.snapshot().state.get(self._state, {}).get("offset")

    def poll(self, source: DataFrame, max_batches: int | None = None) -> bool:
        """Publish rows after the offset, and return whether the feed has caught up. If not, the next call resumes.

        The source is read once, with a filter that supports predicate pushdown. Batches are staged, the new offset is
        committed with the staging location, and only then are they published. A poll interrupted before that commit
        has no effect, and one interrupted after it is completed by the next poll.
        """
        if self.batch_rows < 1 or (max_batches is not None and max_batches < 1):
            raise ValueError("a poll delivers at least one batch of at least one row")
        self._publish()
        has_null_offset = named(self.stamp).isNull() | named(self.key).isNull()
        with self.warehouse.transaction() as txn:
            state = txn.state.get(self._state, {"offset": None, POLL_COLUMN: 1})
            polled_rows = stored(
                source.filter(
                    has_null_offset | self._is_beyond(state["offset"], source.schema)
                ),
                "polled",
            )
            txn.replace(f"{self.name}_unstamped", polled_rows.filter(has_null_offset))
            ordered_rows = with_position(
                polled_rows.filter(~has_null_offset),
                [named(self.stamp), named(self.key)],
                "_place",
            )
            n_pending = ordered_rows.count()
            n_to_publish = (
                min(n_pending, max_batches * self.batch_rows)
                if max_batches
                else n_pending
            )
            rows_to_publish = ordered_rows.filter(
                F.col("_place") < n_to_publish
            ).withColumn(POLL_COLUMN, F.lit(state[POLL_COLUMN]))
            progress = {
                POLL_COLUMN: state[POLL_COLUMN] + (n_to_publish == n_pending),
                "schema": rows_to_publish.drop("_place").schema.jsonValue(),
            }
            txn.state[self._state] = (
                state
                | progress
                | (self._write(rows_to_publish, n_to_publish) if n_to_publish else {})
            )
        self._publish()
        return n_to_publish == n_pending

    def stream(self, batches_per_trigger: int | None = None) -> DataFrame:
        """Stream all delivered rows with their ``poll_no``. By default, a micro-batch reads many batches in parallel."""
        state = self.warehouse.snapshot().state.get(self._state)
        if state is None:
            raise LookupError(f"{self.name!r} has never been polled")
        schema = StructType.fromJson(state["schema"])
        return read_folder_stream(
            self.warehouse.spark,
            f"{self._folder}/delivered",
            schema,
            batches_per_trigger,
        )

    def mirror(self, table: str) -> Consumer:
        """Build a consumer that appends to ``<table>_deliveries`` and upserts the latest row per key into ``table``."""

        def apply_batch(txn: Transaction, batch: DataFrame) -> None:
            appended_rows = txn.append(f"{table}_deliveries", batch)
            latest_versions = latest_row(
                appended_rows.drop(POLL_COLUMN), [self.key], [self.stamp]
            )
            if txn.has(table):
                latest_versions = newer_than(
                    latest_versions,
                    txn.near(table, appended_rows, self.key),
                    self.key,
                    [self.stamp],
                )
            txn.upsert(table, latest_versions, [self.key])

        return Consumer(self.warehouse, f"updates_{table}", apply_batch)

    @property
    def _state(self) -> str:
        return f"updates:{self.name}"

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.root}/feeds/{files.sanitise_path_segment(self.name)}"

    def _is_beyond(self, offset: dict | None, schema: StructType) -> Column:
        if offset is None:
            return F.lit(True)
        last_timestamp, last_key = (
            F.lit(offset[name]).cast(schema[name].dataType)
            for name in (self.stamp, self.key)
        )
        return (named(self.stamp) >= last_timestamp) & (
            (named(self.stamp) > last_timestamp) | (named(self.key) > last_key)
        )

    def _write(self, df: DataFrame, n_rows: int) -> dict:
        """Stage one file per batch, and return the end offset and the staging folder's name."""
        staging_path = files.new_subfolder(f"{self._folder}/drafts", "batches")
        batch_no = F.expr(f"int(_place div {self.batch_rows})")
        batches = df.repartitionById((n_rows - 1) // self.batch_rows + 1, batch_no)
        batches.sortWithinPartitions("_place").drop("_place").write.parquet(
            staging_path
        )
        last_row = df.filter(F.col("_place") == n_rows - 1)
        (offset_row,) = last_row.select(
            F.to_json(
                F.struct(named(self.stamp), named(self.key)), MICROSECOND_JSON_OPTIONS
            )
        ).collect()
        return {
            "offset": json.loads(offset_row[0], parse_float=str, parse_int=str),
            "draft": staging_path.rpartition("/")[2],
        }

    def _publish(self) -> None:
        spark = self.warehouse.spark
        staging_name = self.warehouse.snapshot().state.get(self._state, {}).get("draft")
        if staging_name and files.exists(
            spark, f"{self._folder}/drafts/{staging_name}"
        ):
            files.move_new(
                spark,
                f"{self._folder}/drafts/{staging_name}",
                f"{self._folder}/delivered/{staging_name}",
            )

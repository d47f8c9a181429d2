"""Apply each micro-batch of a stream to the warehouse exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerline.sources import files
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class Consumer:
    """A named, idempotent consumer of one stream. ``apply`` writes the changes for one micro-batch.

    The batch number is committed atomically with those changes, before Spark commits its offsets. If the job stops
    between the two commits, the replayed batch is detected by its number and skipped. When ``is_stateful`` is set,
    a replayed batch is still evaluated, because Spark's state store would not advance otherwise.
    """

    warehouse: Warehouse
    name: str
    apply: Callable[[Transaction, DataFrame], object]
    is_stateful: bool = False

    def catch_up(self, stream: DataFrame) -> StreamingQuery:
        """Process everything that has arrived since the last run, then stop."""
        query = self._writer(stream).trigger(availableNow=True).start()
        query.awaitTermination()
        if self._progress not in self.warehouse.snapshot().state:
            # No data has arrived yet. Process an empty batch so the tables exist for downstream readers.
            self.process(create_dataframe(self.warehouse.spark, [], stream.schema), -1)
        return query

    def follow(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process the stream in the background until the returned query is stopped."""
        return self._writer(stream).trigger(processingTime=interval).start()

    def process(self, batch: DataFrame, batch_no: int) -> None:
        with self.warehouse.transaction() as txn:
            last_batch_no = txn.state.get(self._progress)
            if last_batch_no is None or batch_no > last_batch_no:
                self.apply(txn, batch)
                txn.state[self._progress] = batch_no
            elif self.is_stateful:
                batch.write.format("noop").mode("append").save()

    @property
    def _progress(self) -> str:
        return f"batch:{self.name}"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        checkpoint = (
            f"{self.warehouse.root}/streams/{files.sanitise_path_segment(self.name)}"
        )
        has_batches = self.warehouse.snapshot().state.get(self._progress, -1) >= 0
        if has_batches and not files.exists(self.warehouse.spark, checkpoint):
            raise RuntimeError(
                f"{checkpoint} is gone, so new batches could not be told from replayed ones"
            )
        return stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint
        )


def build_append_consumer(
    warehouse: Warehouse, table: str, create: bool = False
) -> Consumer:
    """Build an append-only consumer. A missing table raises an error unless ``create`` is set."""
    if not create:
        warehouse.snapshot().schema(table)
    return Consumer(
        warehouse, f"append_{table}", lambda txn, batch: txn.append(table, batch)
    )

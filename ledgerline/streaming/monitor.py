"""Hourly traffic metrics for an unbounded CDC feed, using bounded state.

The feed's other consumers track every message indefinitely. This one retains a message in Spark's state store only
while a duplicate could still arrive on time, and routes later arrivals to a separate table.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.documents import elements
from ledgerline.functions.times import time_literal
from ledgerline.operators.reshape import with_computed, with_document
from ledgerline.operators.schemas import union_all
from ledgerline.session import stored
from ledgerline.sources.warehouse import Transaction, Warehouse
from ledgerline.streaming.changes import ROW_CHANGE_KINDS
from ledgerline.streaming.consumer import Consumer

ALLOWED_LATENESS = timedelta(hours=24)
# Spark rounds the watermark to milliseconds and also drops rows exactly at it, so it needs a small extra delay.
WATERMARK_MARGIN = timedelta(seconds=1)
COUNT_COLUMNS = ["messages", *(f"{kind}s" for kind in ROW_CHANGE_KINDS)]


@dataclass(frozen=True)
class FeedMonitor:
    """Count deduplicated messages in the table ``name``, and store late arrivals unchanged in ``<name>_late``.

    A message is late if its ``committed_at`` is null or more than ``allowed_delay`` behind the maximum event time of
    earlier batches. Spark would silently drop such rows, so each batch includes all raw messages alongside the
    deduplicated ones, and the maximum event time is committed atomically with the counts.
    """

    warehouse: Warehouse
    name: str
    allowed_delay: timedelta = ALLOWED_LATENESS

    def catch_up(self, messages: DataFrame) -> StreamingQuery:
        """Process messages received since the last run. The finished query's progress reports the state size."""
        return self._consumer().catch_up(self._arrivals(messages))

    def follow(self, messages: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        return self._consumer().follow(self._arrivals(messages), interval)

    def report(self) -> DataFrame:
        """Return counts of messages, changes by kind and distinct ``late_messages`` per ``hour_start``."""
        snapshot = self.warehouse.snapshot()
        late_counts = (
            snapshot.read(f"{self.name}_late")
            .groupBy(_truncate_to_hour())
            .agg(F.count_distinct("lsn").alias("late_messages"))
        )
        return _sum_by_hour(
            union_all([snapshot.read(self.name), late_counts]),
            [*COUNT_COLUMNS, "late_messages"],
        )

    def _consumer(self) -> Consumer:
        previous_delay_micros = self.warehouse.snapshot().state.get(
            f"delay:{self.name}", self._delay_micros
        )
        if not 0 <= self._delay_micros <= previous_delay_micros:
            raise ValueError(
                "the delay can neither be negative nor grow, as forgotten messages would count again"
            )
        return Consumer(
            self.warehouse, f"monitor_{self.name}", self._apply, is_stateful=True
        )

    @property
    def _delay_micros(self) -> int:
        return self.allowed_delay // timedelta(microseconds=1)

    def _arrivals(self, messages: DataFrame) -> DataFrame:
        """Union every raw ``message`` with the deduplicated per-message counts. Payloads are not shuffled."""
        event_micros = F.timestamp_diff(
            "MICROSECOND", time_literal("1970-01-01 00:00:00"), F.col("committed_at")
        )
        parsed = with_document(messages.dropna(subset="committed_at"), F.col("payload"))
        entries = F.coalesce(elements(F.col("document"), "$.change"), F.array())
        kinds = F.transform(
            entries, lambda entry: F.try_variant_get(entry, "$.kind", "string")
        )
        message_counts = with_computed(parsed, "kinds", kinds).select(
            "lsn",
            F.timestamp_micros(event_micros).alias("event_time"),
            event_micros.alias("micros"),
            _truncate_to_hour(),
            F.lit(1).alias("messages"),
            *(
                (F.size("kinds") - F.size(F.array_remove("kinds", kind))).alias(
                    f"{kind}s"
                )
                for kind in ROW_CHANGE_KINDS
            ),
        )
        watermark_delay = f"{(self.allowed_delay + WATERMARK_MARGIN) // timedelta(milliseconds=1)} milliseconds"
        # Duplicates share an event time. Including it in the key lets Spark evict state once the watermark passes.
        deduplicated = message_counts.withWatermark(
            "event_time", watermark_delay
        ).dropDuplicates(["lsn", "event_time"])
        raw_messages = messages.select(
            F.struct("*").alias("message"), event_micros.alias("micros")
        )
        return union_all([deduplicated.drop("lsn", "event_time"), raw_messages])

    def _apply(self, txn: Transaction, batch: DataFrame) -> None:
        previous_max_micros = txn.state.get(f"latest:{self.name}")
        is_late = F.isnull("micros")
        if previous_max_micros is not None:
            is_late |= F.col("micros") < previous_max_micros - self._delay_micros
        output_rows = stored(
            batch.filter(F.isnotnull("message") == is_late), "arrivals"
        )
        n_late, n_on_time, batch_max_micros = output_rows.agg(
            F.count("message"), F.count("messages"), F.max("micros")
        ).first()
        is_first_batch = not txn.has(self.name)
        if n_late or is_first_batch:
            txn.append(
                f"{self.name}_late",
                output_rows.dropna(subset="message").select("message.*"),
            )
        if n_on_time or is_first_batch:
            counts = output_rows.dropna(subset="messages").select(
                "hour_start", *COUNT_COLUMNS
            )
            txn.replace(
                self.name,
                _sum_by_hour(
                    counts if is_first_batch else counts.union(txn.read(self.name)),
                    COUNT_COLUMNS,
                ),
            )
        txn.state[f"latest:{self.name}"] = max(
            (ts for ts in (previous_max_micros, batch_max_micros) if ts is not None),
            default=None,
        )
        txn.state[f"delay:{self.name}"] = self._delay_micros


def _truncate_to_hour() -> Column:
    """Truncate ``committed_at`` to the hour without using the session time zone, which may have DST gaps."""
    committed_at = F.col("committed_at")
    return F.timestamp_add(
        "HOUR", F.hour(committed_at), committed_at.cast("date").cast("timestamp_ntz")
    ).alias("hour_start")


def _sum_by_hour(df: DataFrame, count_columns: list[str]) -> DataFrame:
    return df.groupBy("hour_start").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    )

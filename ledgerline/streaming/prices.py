"""Track each ticker's two latest prices from a stream of poll responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.markets.coins import ALERT_RATIO, is_jump, quoted_prices
from ledgerline.sources.warehouse import Transaction, Warehouse
from ledgerline.streaming.consumer import Consumer

# Column names for the latest and previous quotes: timestamp, response ID, price.
SLOTS = (
    ("priced_at", "response_id", "price"),
    ("previous_at", "previous_response_id", "previous_price"),
)
QUOTE_COLUMNS = ("fetched_at", "response_id", "price")


def build_price_alert_consumer(
    warehouse: Warehouse, table: str, alert_ratio: float = ALERT_RATIO
) -> Consumer:
    """Build a consumer that maintains one row per ticker in ``table``, setting ``alert`` if the latest price jumped.

    The table doubles as state: the two stored quotes are ranked with each batch's quotes, so late responses are
    ordered correctly. The table is fully overwritten, since every poll updates every ticker anyway.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        quotes = quoted_prices(batch).select("ticker", *QUOTE_COLUMNS)
        if txn.has(table):
            for slot_columns in SLOTS:
                quotes = quotes.union(
                    txn.read(table)
                    .select("ticker", *slot_columns)
                    .dropna(subset=slot_columns[0])
                )
        latest_quotes = _get_latest_two_quotes(quotes)
        txn.replace(
            table,
            latest_quotes.withColumn(
                "alert", is_jump(F.col("price"), F.col("previous_price"), alert_ratio)
            ),
        )

    return Consumer(warehouse, table, apply_batch)


def _get_latest_two_quotes(quotes: DataFrame) -> DataFrame:
    # Spark applies the rank limit in each task before the shuffle, which limits skew from frequently quoted tickers.
    recency_rank = F.dense_rank().over(
        Window.partitionBy("ticker").orderBy(F.desc("fetched_at"))
    )
    deduplicated = quotes.groupBy("ticker", "fetched_at").agg(
        F.max("response_id").alias("response_id"),
        F.max_by("price", "response_id").alias("price"),
    )
    latest_quotes = deduplicated.withColumn("age", recency_rank).filter(
        F.col("age") <= len(SLOTS)
    )
    return latest_quotes.groupBy("ticker").agg(
        *(
            F.max(F.when(F.col("age") == rank, F.col(source_column))).alias(
                target_column
            )
            for rank, slot_columns in enumerate(SLOTS, 1)
            for target_column, source_column in zip(slot_columns, QUOTE_COLUMNS)
        )
    )

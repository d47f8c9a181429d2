"""Coin price tracking. All responses from one poll share ``fetched_at``, and their prices form a snapshot."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.documents import (
    members,
    number_at,
    quote_numbers,
    raw_number_at,
)
from ledgerline.functions.numbers import fixed_decimals
from ledgerline.functions.times import time_literal
from ledgerline.functions.values import is_true
from ledgerline.operators.latest import latest_row
from ledgerline.operators.ordering import with_previous
from ledgerline.operators.reshape import with_document
from ledgerline.session import broadcast_if_small, stored
from ledgerline.sources.warehouse import Transaction, Warehouse

ALERT_RATIO = 1.25
HISTORY_TABLE = "coin_history"
SNAPSHOT_TIMES_TABLE = "coin_snapshot_times"
ALERTS_TABLE = "coin_alerts"
UNPRICED_REQUESTS_TABLE = "coin_requests_without_price"
SNAPSHOT_KEY = ["snapshot_at", "ticker"]
# Maps each output column to its source field in a detailed quote.
QUOTE_FIELDS = {
    "price": "PRICE",
    "day_volume": "VOLUME24HOURTO",
    "day_high": "HIGHDAY",
    "day_low": "LOWDAY",
}


def quoted_prices(responses: DataFrame) -> DataFrame:
    """Parse each response into one row per ``ticker`` whose ``price`` is a JSON number."""
    return _explode_prices(_with_prices(responses))


def is_jump(
    price: Column, previous_price: Column, ratio: float = ALERT_RATIO
) -> Column:
    """Check whether a price exceeds ``ratio`` times the previous price. A price of 0 means there is no quote."""
    return is_true((price != 0) & (price > previous_price * ratio))


def price_moves(
    prices: DataFrame, snapshots: DataFrame, ratio: float = ALERT_RATIO
) -> DataFrame:
    """Compare each price in the stored ``snapshots`` with the same ticker's price at the snapshot's ``previous_at``.

    Prices are self-joined on time and ticker. They are shuffled by time alone only if there are millions of snapshots.
    """
    previous = prices.select(
        F.col("snapshot_at").alias("previous_at"),
        "ticker",
        F.col("price").alias("previous_price"),
    )
    joined = prices.join(broadcast_if_small(snapshots), "snapshot_at").join(
        previous, ["previous_at", "ticker"], "left"
    )
    alert = is_jump(F.col("price"), F.col("previous_price"), ratio)
    return joined.select(*SNAPSHOT_KEY, "price", "previous_price", alert.alias("alert"))


def track_prices(
    responses: DataFrame, warehouse: Warehouse, ratio: float = ALERT_RATIO
) -> DataFrame:
    """Upsert prices into the history table, and record alerts and requests that returned no price.

    For a retried request the later response takes precedence, regardless of which run loads it. Alerts are recomputed
    from the earliest input poll onwards, and the :func:`price_moves` for that period are returned. Older history is
    read only as far back as the snapshot preceding that poll.
    """
    parsed = stored(_with_prices(responses), "coin-answers")
    unpriced = parsed.filter(~is_true(F.size("prices") > 0)).drop("prices")
    with warehouse.transaction() as txn:
        since = time_literal(parsed.agg(F.min("fetched_at")).first()[0] or datetime.max)
        is_recent = F.col("snapshot_at") >= since
        snapshots = _update_snapshot_times(
            txn, _upsert_prices(txn, parsed, is_recent)
        ).filter(is_recent)
        lookback_start = (
            snapshots.agg(F.min(F.coalesce("previous_at", "snapshot_at"))).first()[0]
            or datetime.max
        )
        prices = txn.read(HISTORY_TABLE).filter(
            F.col("snapshot_at") >= time_literal(lookback_start)
        )
        moves = stored(price_moves(prices, snapshots, ratio), "coin-moves")
        if txn.has(ALERTS_TABLE):
            txn.delete(ALERTS_TABLE, is_recent)
        unpriced = txn.unseen(UNPRICED_REQUESTS_TABLE, unpriced, ["response_id"])
        txn.append_each(
            {
                ALERTS_TABLE: moves.filter("alert").drop("alert"),
                UNPRICED_REQUESTS_TABLE: unpriced,
            }
        )
    return moves


def latest_risers(responses: DataFrame, ratio: float = 1.0) -> DataFrame:
    """Return the tickers whose price in the latest snapshot exceeds ``ratio`` times their price in the previous one."""
    times = _newest_snapshot_times(responses, 2)
    latest_at, previous_at = map(
        time_literal, times if len(times) == 2 else (datetime.max, datetime.min)
    )

    def get_price_at(timestamp: Column) -> Column:
        return F.max_by(
            "price", F.when(F.col("fetched_at") == timestamp, F.col("response_id"))
        )

    price_pairs = (
        quoted_prices(
            responses.filter(F.col("fetched_at").isin(latest_at, previous_at))
        )
        .groupBy("ticker")
        .agg(
            latest_at.alias("snapshot_at"),
            get_price_at(latest_at).alias("price"),
            previous_at.alias("previous_at"),
            get_price_at(previous_at).alias("previous_price"),
        )
    )
    return price_pairs.filter(F.col("price") > F.col("previous_price") * ratio)


def dollar_quotes(responses: DataFrame) -> DataFrame:
    """Flatten ``{"RAW": {ticker: {"USD": {...}}}}`` to one row per ticker, formatting values to ten decimal places."""
    quotes = with_document(responses, quote_numbers(F.col("body"))).select(
        "response_id",
        F.explode(members(F.col("document"), "$.RAW")).alias("ticker", "quote"),
        "fetched_at",
    )
    raw_values = quotes.select(
        "response_id",
        "ticker",
        F.col("fetched_at").alias("time_created"),
        *(
            raw_number_at(F.col("quote"), f"$.USD.{source}").alias(name)
            for name, source in QUOTE_FIELDS.items()
        ),
    )
    return raw_values.withColumns(
        {name: fixed_decimals(F.col(name)) for name in QUOTE_FIELDS}
    )


def store_quotes(
    responses: DataFrame,
    warehouse: Warehouse,
    table: str,
    formatter: Callable[[DataFrame], DataFrame] = dollar_quotes,
) -> DataFrame:
    """Append quotes from responses not yet in ``table``, and return the appended rows.

    ``formatter`` converts a service's response schema into rows, and must preserve ``response_id``.
    """
    with warehouse.transaction() as txn:
        return txn.append(
            table, formatter(txn.unseen(table, responses, ["response_id"]))
        )


def _with_prices(responses: DataFrame) -> DataFrame:
    numbers = F.transform_values(
        members(F.col("document")), lambda _, value: number_at(value)
    )
    prices = F.map_filter(numbers, lambda _, price: price.isNotNull()).alias("prices")
    return with_document(responses, F.col("body")).select(
        "response_id", "fetched_at", "request", prices
    )


def _explode_prices(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id", "fetched_at", F.explode_outer("prices").alias("ticker", "price")
    ).dropna()


def _upsert_prices(
    txn: Transaction, responses: DataFrame, is_recent: Column
) -> DataFrame:
    """Upsert and return the prices that are new or supersede a stored price."""
    quotes = _explode_prices(responses).withColumnRenamed("fetched_at", "snapshot_at")
    prices = latest_row(quotes, SNAPSHOT_KEY, ["response_id"]).select(
        *SNAPSHOT_KEY, "price", "response_id"
    )
    if txn.has(HISTORY_TABLE):
        existing = (
            txn.read(HISTORY_TABLE)
            .filter(is_recent)
            .select(*SNAPSHOT_KEY, F.col("response_id").alias("known_id"))
        )
        is_stale = is_true(F.col("response_id") <= F.col("known_id"))
        prices = (
            prices.join(existing, SNAPSHOT_KEY, "left")
            .filter(~is_stale)
            .drop("known_id")
        )
    price_text = fixed_decimals(F.col("price").cast("string"))
    return txn.upsert(
        HISTORY_TABLE, prices.withColumn("price_text", price_text), SNAPSHOT_KEY
    )


def _update_snapshot_times(txn: Transaction, prices: DataFrame) -> DataFrame:
    """Recompute and store ``previous_at`` for every ``snapshot_at``, since a late-arriving snapshot can change it."""
    times = prices.select("snapshot_at")
    if txn.has(SNAPSHOT_TIMES_TABLE):
        times = times.union(txn.read(SNAPSHOT_TIMES_TABLE).select("snapshot_at"))
    return txn.replace(
        SNAPSHOT_TIMES_TABLE,
        with_previous(
            times.distinct(), [], ["snapshot_at"], "snapshot_at", "previous_at"
        ),
    )


def _newest_snapshot_times(responses: DataFrame, limit: int) -> list[datetime]:
    """Return the times of the latest polls with a price. Older bodies are parsed only if the latest yield too few."""

    def get_latest_times(df: DataFrame, count: int) -> list[datetime]:
        return [
            row[0]
            for row in df.select("fetched_at")
            .distinct()
            .orderBy(F.desc("fetched_at"))
            .take(count)
        ]

    times = get_latest_times(responses, limit)
    if len(times) == limit:
        priced_times = get_latest_times(
            quoted_prices(
                responses.filter(F.col("fetched_at") >= time_literal(times[-1]))
            ),
            limit,
        )
        if priced_times == times:
            return priced_times
    return get_latest_times(quoted_prices(responses), limit)

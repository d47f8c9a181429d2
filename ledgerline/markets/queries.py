"""Price tracking queries on the standard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds.responses import load_responses
from ledgerline.markets import cards, chains, coins, stocks
from ledgerline.operators.shards import batch_distinct_values
from ledgerline.sources.landing import filter_by_subfolder
from ledgerline.sources.tables import load_table, create_scratch_warehouse

SYMBOLS_PER_REQUEST = 20
CARD_KEY = ["athlete", "card_set", "serial_no"]
SALE_PAYLOAD_COLUMNS = ["seller_name", "buyer_name", "price", "date_time"]


def track_coin_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all coin polls into a price history, and return each price with its previous price and a jump alert flag."""
    return coins.track_prices(
        load_responses(spark, data_dir, "coin_price"), create_scratch_warehouse(spark)
    )


def latest_snapshot_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins whose price increased between the last two snapshots."""
    return coins.latest_risers(load_responses(spark, data_dir, "coin_price"))


def coin_quote_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the USD price, volume, high and low of every detailed coin quote, and return the stored rows."""
    return coins.store_quotes(
        load_responses(spark, data_dir, "coin_full"),
        create_scratch_warehouse(spark),
        "coin_quotes",
    )


def track_stock_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the last day of each quote download as one row per symbol, and return the stored rows."""
    downloads = filter_by_subfolder(
        load_table(spark, data_dir, "landing_files"), "quotes"
    )
    return stocks.ingest_downloads(
        downloads, create_scratch_warehouse(spark), "stock_quotes"
    )


def closing_price_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each symbol's closing price between consecutive quoted days."""
    return stocks.closing_price_changes(load_table(spark, data_dir, "stock_bars"))


def symbol_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch all distinct symbols into as few quote requests as the service's 20-symbol limit allows."""
    batches = batch_distinct_values(
        load_table(spark, data_dir, "stock_bars"), "symbol", SYMBOLS_PER_REQUEST
    )
    return batches.select(
        "batch_no",
        F.size("members").alias("symbol_count"),
        F.col("members").alias("symbols"),
        F.array_join("members", " ").alias("request"),
    )


def card_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean price per athlete and card set, with a 95% confidence interval where there are enough sales."""
    return cards.athlete_price_ranges(load_table(spark, data_dir, "card_trades"))


def card_hash_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each card's sales as a hash chain, verify the stored blocks, and return their numbers and hashes."""
    entries = (
        load_table(spark, data_dir, "card_trades")
        .dropna(subset=CARD_KEY)
        .select(
            F.to_json(F.array(*CARD_KEY)).alias("chain"),
            F.col("scrape_seq").alias("sequence"),
            _sale_payload().alias("payload"),
        )
    )
    warehouse = create_scratch_warehouse(spark)
    blocks = chains.store_chains(entries, warehouse, "card_chains")
    with warehouse.transaction() as txn:
        txn.replace(
            "broken_blocks",
            chains.broken_blocks(blocks, txn.read("card_chains_register")),
        )
    return blocks.select(
        F.col("sequence").alias("scrape_seq"), "block_no", "previous_hash", "block_hash"
    )


def verify_card_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the stored hash chains against their block hashes and register, and return all integrity findings."""
    blocks, register = (
        load_table(spark, data_dir, name).withColumnRenamed("chain_id", "chain")
        for name in ("card_blocks", "card_chains")
    )
    findings = chains.broken_blocks(
        blocks.withColumn("payload", _sale_payload()), register
    )
    return findings.withColumnRenamed("chain", "chain_id")


def _sale_payload() -> Column:
    return F.array_join(F.array(*SALE_PAYLOAD_COLUMNS), "|", "")

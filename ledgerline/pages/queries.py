"""Extraction queries over the standard tables of fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.markets.cards import set_totals
from ledgerline.pages import overview, records
from ledgerline.pages.blocks import DensestMatch
from ledgerline.sources.tables import load_table, create_scratch_warehouse

PRICE_LIST_PATTERNS = {overview.PRICE_PATTERN: overview.MIN_LIST_PRICES}
# Fields of sale and auction lot records, in the order they appear on the card market's pages.
ACTIVITY_LAYOUT = records.PageLayout(
    "activity",
    PRICE_LIST_PATTERNS,
    (
        "image_url",
        "player_name",
        "serial_number",
        "price",
        "card_set",
        "buyer_name",
        "seller_name",
        "date_time",
    ),
)
AUCTION_LAYOUT = records.PageLayout(
    "auction",
    PRICE_LIST_PATTERNS,
    (
        "link",
        "end_in",
        "days_left",
        "hours_left",
        "minutes_left",
        "seconds_left",
        "icon",
        "image_url",
        "player_name",
        "serial_number",
        "card_set",
        "current_bid_text",
        "current_bid",
        "buy_now_text",
        "buy_now",
        "crypto_icon",
        "rarity",
    ),
)


def scrape_activity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the sales listed on the activity pages."""
    return records.scrape(
        _load_market_pages(spark, data_dir),
        ACTIVITY_LAYOUT,
        create_scratch_warehouse(spark),
    )


def scrape_auction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the lots listed on the auction pages."""
    return records.scrape(
        _load_market_pages(spark, data_dir),
        AUCTION_LAYOUT,
        create_scratch_warehouse(spark),
    )


def scrape_to_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales across the activity pages and aggregate them by card set."""
    return set_totals(
        records.distinct_records(_load_market_pages(spark, data_dir), ACTIVITY_LAYOUT)
    )


def page_labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each market page's price list, labelling cells from their markup instead of a predefined header."""
    return records.labelled_cells(
        _load_market_pages(spark, data_dir), DensestMatch(PRICE_LIST_PATTERNS)
    )


def page_price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each market page's largest list, classifying its text cells as prices or plain text."""
    return records.price_cells(_load_market_pages(spark, data_dir))


def page_links_and_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the link and image URLs on the market pages."""
    return overview.links_and_images(_load_market_pages(spark, data_dir))


def page_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listings on the market pages by counting tags and prices in the raw HTML."""
    return overview.screen_pages(load_table(spark, data_dir, "market_pages"))


def page_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements of the crawled pages by nesting depth and tag."""
    return overview.depth_profile(load_table(spark, data_dir, "pages"))


def _load_market_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "market_pages")

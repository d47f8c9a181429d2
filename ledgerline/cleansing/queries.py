"""Cleansing jobs for the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import numbers, text
from ledgerline.functions.values import is_true
from ledgerline.operators.cleaning import fill_null_text, fold_case, replace_value
from ledgerline.operators.latest import deduplicate_keep_first, latest_with_ties
from ledgerline.sources.tables import load_table, create_scratch_warehouse


def clean_table_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise unknown values, lowercase text and fill null strings in the scraped sales, then save the result."""
    cleaned = (
        load_table(spark, data_dir, "card_trades")
        .transform(replace_value, "N/A", "unknown")
        .transform(fold_case, "lower")
        .transform(fill_null_text, "NONE1")
    )
    with create_scratch_warehouse(spark).transaction() as txn:
        return txn.replace("card_trades_clean", cleaned)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scraped sales, keeping the first occurrence of each and adding an occurrence count."""
    return deduplicate_keep_first(
        load_table(spark, data_dir, "card_trades"), "scrape_seq"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's most recently changed replica rows, including ties, with ``id`` as a tiebreaker."""
    changed_at = F.coalesce("updated_at", "created_at").alias("changed_at")
    trips = load_table(spark, data_dir, "trips_replica").select(
        "rider_id", "id", "status", "fare", changed_at
    )
    return latest_with_ties(trips, ["rider_id"], "changed_at", tie_break="id")


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's free-form serial number into digits, signs, first number and remainder."""
    serial = F.col("serial_no")
    return load_table(spark, data_dir, "card_trades").select(
        "scrape_seq",
        numbers.digits(serial).alias("digits"),
        numbers.digits_and_signs(serial).alias("digits_and_signs"),
        numbers.first_number(serial).alias("first_number"),
        numbers.after_first_number(serial).alias("remainder"),
        numbers.split_at_numbers(serial).alias("pieces"),
    )


def escape_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search term for each athlete and card set, escaped for regexes, web search and URLs."""
    pairs = (
        load_table(spark, data_dir, "card_trades")
        .select("athlete", "card_set")
        .dropna()
        .distinct()
    )
    term = F.concat_ws(" ", "athlete", "card_set")
    return pairs.withColumns(
        {
            "pattern_term": text.escape(term, text.REGEX_SPECIAL_CHARS),
            "web_term": text.escape(term, text.WEB_SPECIAL_CHARS),
            "url_term": text.encode_spaces(term),
        }
    )


def normalise_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each trip's contact number to digits and flag whether the result is dialable."""
    phone = numbers.dialable_phone(F.col("contact_phone"))
    phones = load_table(spark, data_dir, "trips").select("id", phone.alias("phone"))
    return phones.withColumn(
        "dialable", is_true(text.is_full_match(F.col("phone"), r"1\d{10}"))
    )

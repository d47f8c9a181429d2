"""Queries over the standard table of stored API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds import addresses, forum, news, properties
from ledgerline.feeds.responses import load_responses
from ledgerline.session import new_work_folder
from ledgerline.sources.landing import filter_by_subfolder
from ledgerline.sources.tables import load_table, create_scratch_warehouse

GRADES = ("preschool_to_5", "k_to_5", "k_to_8", "6_to_8", "9_to_12")


def property_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the property documents into four tables and return the transactions joined to their houses."""
    warehouse = create_scratch_warehouse(spark)
    properties.upsert_property_tables(
        load_responses(spark, data_dir, "property"), warehouse
    )
    snapshot = warehouse.snapshot()
    houses = snapshot.read("houses").select("property_id", "address")
    return houses.join(snapshot.read("property_transactions"), "property_id")


def property_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of address and public-record attributes per property."""
    return properties.attributes(load_responses(spark, data_dir, "property"))


def property_school_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each property's school ratings by grade range and return those for the five standard ranges."""
    responses = load_responses(spark, data_dir, "property")
    ratings = properties.store_school_ratings(
        responses, create_scratch_warehouse(spark), GRADES
    )
    return ratings.select(
        "property_id", *(prefix + grade for grade in GRADES for prefix in "gp")
    )


def property_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the properties from all search result pages as one table and return them with typed columns."""
    responses = load_responses(spark, data_dir, "property_search")
    return properties.export_search_results(
        responses, new_work_folder(spark, "exports")
    )


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid of coordinates to search next, covering ten miles around each listed property."""
    return properties.build_search_grid(
        properties.get_listed_locations(
            load_responses(spark, data_dir, "property_search")
        )
    )


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the city and state from each line of the address lists in the landing zone."""
    return addresses.with_city_and_state(
        addresses.read_address_lines(_load_address_lists(spark, data_dir))
    )


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each line of the address lists to a property lookup and quarantine unmatched lines."""
    return addresses.resolve_and_store_addresses(
        _load_address_lists(spark, data_dir),
        _load_property_lookups(spark, data_dir),
        create_scratch_warehouse(spark),
    )


def address_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched lines per address list and overall."""
    lines = addresses.read_address_lines(_load_address_lists(spark, data_dir))
    return addresses.build_match_report(
        addresses.match_addresses(lines, _load_property_lookups(spark, data_dir))
    )


def export_forum_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all forum threads as pipe-delimited files and return the rows read back from them."""
    return forum.export_threads(
        load_responses(spark, data_dir, "forum"), new_work_folder(spark, "exports")
    )


def collect_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all news feed responses into one table, keeping the latest version of each article."""
    return news.upsert_articles(
        load_responses(spark, data_dir, "news"), create_scratch_warehouse(spark)
    )


def _load_address_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_subfolder(
        load_table(spark, data_dir, "landing_files"), "addresses"
    )


def _load_property_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "api_responses").filter(
        F.col("endpoint") == "property"
    )

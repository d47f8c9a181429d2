"""Merge repeated news feed fetches into a deduplicated article table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.feeds.responses import ARRIVAL_ORDER, entries
from ledgerline.functions.documents import elements, number_at
from ledgerline.functions.text import text_between
from ledgerline.functions.times import epoch_time
from ledgerline.operators.latest import latest_row
from ledgerline.operators.reshape import with_computed
from ledgerline.sources.warehouse import Warehouse

WRITE_ORDER = [*ARRIVAL_ORDER, "entry_no"]
MISSING_VALUE = "na"


def extract_article_versions(responses: DataFrame) -> DataFrame:
    """Return one row per fetched entry. A missing ID falls back to the title hash; entries with neither are dropped."""

    def get_string(path: str, variant: Column = F.col("entry")) -> Column:
        return F.try_variant_get(variant, path, "string")

    def get_string_array(array_path: str, item_path: str) -> Column:
        values = F.transform(
            elements(F.col("entry"), array_path),
            lambda item: get_string(item_path, item),
        )
        return F.coalesce(F.array_compact(values), F.array())

    article_id = F.coalesce(get_string("$.id"), F.sha2(get_string("$.title"), 256))
    valid_entries = with_computed(
        entries(responses, "$.articles"), "article_id", article_id
    ).dropna(subset="article_id")
    versions = valid_entries.select(
        "article_id",
        get_string("$.title").alias("title"),
        epoch_time(number_at(F.col("entry"), "$.published")).alias("published_at"),
        F.sort_array(F.array_distinct(get_string_array("$.tags", "$.term"))).alias(
            "tags"
        ),
        get_string_array("$.authors", "$.name").alias("authors"),
        text_between(get_string("$.summary"), "<p>", "</p>").alias("summary"),
        get_string("$.link").alias("link"),
        *WRITE_ORDER,
    )
    return versions.fillna(MISSING_VALUE, ["title", "summary", "link"])


def upsert_articles(
    responses: DataFrame, warehouse: Warehouse, table: str = "articles"
) -> DataFrame:
    """Upsert articles and return the table. The latest version is kept even if responses are loaded out of order."""
    with warehouse.transaction() as txn:
        versions = extract_article_versions(responses)
        if txn.has(table):
            existing = txn.read(table).join(
                versions.select("article_id").distinct(), "article_id", "left_semi"
            )
            versions = versions.unionByName(existing)
        txn.upsert(
            table, latest_row(versions, ["article_id"], WRITE_ORDER), ["article_id"]
        )
        return txn.read(table).drop(*WRITE_ORDER)

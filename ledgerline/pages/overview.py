"""Profile crawled pages before writing an extractor for them."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import count_matches, text_between
from ledgerline.operators.reshape import explode_numbered
from ledgerline.pages.blocks import extract_from_page
from ledgerline.pages.markup import Page

PRICE_PATTERN = r"\$ [0-9]"
# Minimum number of both prices and headings for a page to count as a listing.
MIN_LIST_PRICES = 6
COUNTED_PATTERNS = {
    "div_count": "<div",
    "heading_count": "<h6",
    "image_count": "<img",
    "price_count": PRICE_PATTERN,
}
TARGET_KINDS = {("a", "href"): "link", ("img", "src"): "image"}


def screen_pages(pages: DataFrame) -> DataFrame:
    """Count tags and prices in the raw HTML and extract the title. This is cheap because nothing is parsed."""
    html = F.col("html")
    counts = (
        count_matches(html, pattern).alias(name)
        for name, pattern in COUNTED_PATTERNS.items()
    )
    counts_df = pages.select(
        "page_id", *counts, text_between(html, "<title>", "</title>").alias("title")
    )
    has_listing = F.least("heading_count", "price_count") >= MIN_LIST_PRICES
    return counts_df.select(
        "page_id", *COUNTED_PATTERNS, has_listing.alias("has_listing"), "title"
    )


def links_and_images(pages: DataFrame) -> DataFrame:
    """Extract link and image URLs in document order, without resolving or normalising them."""

    def extract_urls(page: Page) -> list[tuple[str, str]]:
        return [
            (TARGET_KINDS[element.tag.name, attribute], url)
            for element in page.elements
            for attribute, _, url in element.tag.cells
            if (element.tag.name, attribute) in TARGET_KINDS
        ]

    items = extract_from_page(
        F.col("html"), extract_urls, "array<struct<kind: string, target: string>>"
    )
    return explode_numbered(pages, items, "item_no", "item").select(
        "page_id", "item_no", "item.*"
    )


def depth_profile(pages: DataFrame) -> DataFrame:
    """Count elements, and the pages containing them, by nesting depth and tag."""

    def count_tags(page: Page) -> list[tuple[int, str, int]]:
        counts = Counter((element.depth, element.tag.name) for element in page.elements)
        return [(depth, tag, count) for (depth, tag), count in counts.items()]

    tag_counts = extract_from_page(
        F.col("html"),
        count_tags,
        "array<struct<depth: int, tag_name: string, elements: bigint>>",
    )
    return (
        pages.select(F.inline(tag_counts))
        .groupBy("depth", "tag_name")
        .agg(F.sum("elements").alias("element_count"), F.count("*").alias("page_count"))
    )

"""Extract tabular records from fetched pages (``page_id``, ``url``, ``page_kind``, ``html``)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import is_mostly_money
from ledgerline.operators.reshape import explode_numbered
from ledgerline.pages import blocks
from ledgerline.session import cached
from ledgerline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PageLayout:
    """Extraction config for a page kind: the minimum pattern counts that identify its list, and its column names."""

    page_kind: str
    minimum_matches: Mapping[str, int]
    header: Sequence[str]


def extract_records(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Extract the records for one page kind, mapping cells to header columns by position.

    Extra cells are ignored and missing cells are null. A page with no matching block yields one row with a null
    ``record_no``.
    """
    matching_pages = pages.filter(F.col("page_kind") == layout.page_kind)
    rule = blocks.DensestMatch(layout.minimum_matches)
    record_array = blocks.block_records(
        F.col("html"), rule, blocks.all_values, "string"
    )
    records = explode_numbered(
        matching_pages, record_array, "record_no", "cells", keep_empty=True
    )
    cells = (
        F.get("cells", index).alias(name) for index, name in enumerate(layout.header)
    )
    return records.select("page_id", "url", "record_no", *cells)


def scrape(pages: DataFrame, layout: PageLayout, warehouse: Warehouse) -> DataFrame:
    """Append records from unprocessed pages to ``<kind>_records`` and return them.

    Pages with no matching block are recorded in ``<kind>_failures``.
    """
    records_table = f"{layout.page_kind}_records"
    failures_table = f"{layout.page_kind}_failures"
    with warehouse.transaction() as txn:
        pending = txn.unseen(
            failures_table, txn.unseen(records_table, pages, ["page_id"]), ["page_id"]
        )
        with cached(extract_records(pending, layout)) as records:
            txn.append(
                failures_table,
                records.filter(F.col("record_no").isNull()).select("page_id", "url"),
            )
            return txn.append(
                records_table, records.dropna(subset="record_no").drop("url")
            )


def distinct_records(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Return the complete records for one page kind, deduplicated across pages."""
    return (
        extract_records(pages, layout)
        .select(*layout.header)
        .dropna(subset=layout.header[-1])
        .distinct()
    )


def labelled_cells(pages: DataFrame, rule: blocks.BlockRule) -> DataFrame:
    """Return one row per cell, labelled from its markup, for pages with no known header."""
    cell_type = "struct<label: string, cell_value: string>"
    record_array = blocks.block_records(
        F.col("html"), rule, blocks.labelled_values, cell_type
    )
    records = explode_numbered(pages, record_array, "record_no", "cells")
    cells = explode_numbered(records, F.col("cells"), "cell_no", "cell")
    return cells.select("page_id", "record_no", "cell_no", "cell.*")


def price_cells(pages: DataFrame) -> DataFrame:
    """Return the distinct text values per record of a page's largest list, labelled ``price_<n>`` or ``text_<n>``."""
    cell_type = "struct<cell_value: string, cell_no: int>"
    record_array = blocks.block_records(
        F.col("html"), blocks.most_children, blocks.distinct_texts, cell_type
    )
    cells = explode_numbered(pages, record_array, "record_no", "cells").select(
        "page_id", "record_no", F.inline("cells")
    )
    label = F.concat(
        F.when(is_mostly_money(F.col("cell_value")), "price_").otherwise("text_"),
        "cell_no",
    )
    return cells.select(
        "page_id", "record_no", "cell_no", label.alias("label"), "cell_value"
    )

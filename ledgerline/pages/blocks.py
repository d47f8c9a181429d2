"""Locate the HTML element that contains a page's records, and extract its cells into Spark columns."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerline.pages.markup import Cell, Element, Page, PageReader

BlockRule = Callable[[Page], Element | None]
# Characters of HTML per chunk. Parsed tags and results take several times as much memory as the raw HTML.
CHUNK_CHARS = 1 << 19


@dataclass(frozen=True)
class DensestMatch:
    """Select the div with the least text per child among those meeting every pattern's minimum match count.

    This rules out wrapper divs, which contain the same matches as the list but have fewer children.
    """

    minimum_matches: Mapping[str, int]

    def __call__(self, page: Page) -> Element | None:
        divs = [
            element
            for element in page.elements
            if element.tag.name == "div" and element.children
        ]
        for pattern, minimum in self.minimum_matches.items():
            matches = list(re.finditer(pattern, page.text, re.A))
            starts = [match.start() for match in matches]
            ends = [match.end() for match in matches]
            divs = [
                div
                for div in divs
                if bisect_right(ends, div.text_end)
                - bisect_left(starts, div.text_start)
                >= minimum
            ]
        return min(
            divs,
            key=lambda div: (div.text_end - div.text_start) / len(div.children),
            default=None,
        )


def most_children(page: Page) -> Element | None:
    """Return the div with the most child elements, a heuristic for pages with an unknown layout."""
    divs = (element for element in page.elements if element.tag.name == "div")
    return max(divs, key=lambda element: len(element.children), default=None)


def extract_from_page(
    html: Column, extract: Callable[[Page], object], data_type: str
) -> Column:
    """Parse pages in chunks and apply ``extract`` to each page. Null pages are treated as empty."""
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for pages in _chunk_pages(batch):
                reader = PageReader()
                yield pa.array(
                    [extract(reader.read(page)) for page in pages], arrow_type
                )

    return read_pages(html)


def _chunk_pages(pages: pa.Array) -> Iterator[list[str]]:
    """Yield chunks of pages in order, flushing each once it reaches ``CHUNK_CHARS``. Pages are never split."""
    chunk, size = [], 0
    for page in pages:
        chunk.append(page.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def block_records(
    html: Column,
    rule: BlockRule,
    parse_cells: Callable[[list[Cell]], list],
    cell_type: str,
) -> Column:
    """Apply ``parse_cells`` to the cells of each child of the block selected by ``rule``; null if none matches."""

    def extract(page: Page) -> list[list] | None:
        block = rule(page)
        return block and [
            parse_cells(page.cells[child.cell_start : child.cell_end])
            for child in block.children
        ]

    return extract_from_page(html, extract, f"array<array<{cell_type}>>")


def all_values(cells: list[Cell]) -> list[str]:
    return [value for _, _, value in cells]


def distinct_texts(cells: list[Cell]) -> list[tuple[str, int]]:
    """Return each distinct text value with the index of its first occurrence among the text cells."""
    first_indices = {}
    for index, text in enumerate(value for kind, _, value in cells if kind == "text"):
        first_indices.setdefault(text, index)
    return list(first_indices.items())


def labelled_values(cells: list[Cell]) -> list[tuple[str, str]]:
    """Return (label, value) pairs, suffixing duplicate labels from a single counter per record."""
    values_by_label, suffixes = {}, count(1)
    for _, base_label, value in cells:
        label = base_label
        while label in values_by_label:
            label = f"{base_label}_{next(suffixes)}"
        values_by_label[label] = value
    return list(values_by_label.items())

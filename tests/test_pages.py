import re
import weakref
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from decimal import Decimal
from html.parser import HTMLParser

import pytest

from ledgerline.pages import blocks, queries, records
from ledgerline.pages.markup import VOID_ELEMENTS, PageReader
from tests.support import assert_same_rows, rows, read_stored_rows

PAGES_SCHEMA = "page_id bigint, url string, page_kind string, html string"
SALE_HTML_TEMPLATE = (
    "<p><IMG ALT='a b' SRC=x/><b class=' u v'>N&amp;N</b><b class=u_1>1/2</i>$ {0}.50</b><b class=u>set {0}</b>"
    "<a href>b</a><br>b<!-- $ 9 --> \n c&nbsp;</p>"
)
# Synthetic malformed HTML pages.
MALFORMED_PAGES = (
    "<div><div>loose $ 1"
    + "".join(map(SALE_HTML_TEMPLATE.format, (1, 1, 2, 3, 4, 5)))
    + "<i/><p>short",
    "<div>"
    + "<span>$<b> 1</b></span>" * 6
    + "<script>'<div>$ 1</div>'</SCRIPT ></div>",
    "<div>"
    + "<!-- $ 1 --><style>$ 1</style>" * 6
    + "<a href='a>b' HREF=c>a < b</a></div>",
    *("", None, "rate limit, try later", "</div><div></div>"),
)


@dataclass
class HtmlNode:
    tag: str
    attributes: dict
    content: list = field(default_factory=list)

    @property
    def children(self):
        return [item for item in self.content if isinstance(item, HtmlNode)]

    @property
    def text(self):
        return "".join(
            item if isinstance(item, str) else item.text for item in self.content
        )

    def walk(self, depth=0):
        for child in self.children:
            yield depth, child
            yield from child.walk(depth + 1)

    def cells(self):
        for name, value in self.attributes.items():
            if name == "href":
                yield name, "links", value
            elif name == "src":
                yield name, self.attributes.get("alt", "image_url").replace(
                    " ", "_"
                ), value
        for item in self.content:
            if isinstance(item, HtmlNode):
                yield from item.cells()
            elif item.strip(" \t\r\n"):
                yield "text", self.attributes.get("class", "generic").split()[
                    0
                ], item.strip(" \t\r\n")


class ReferenceHtmlParser(HTMLParser):
    """Reference implementation that parses a page with the standard library's HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.open = [HtmlNode("", {})]
        # Escape a bare "<": it is literal text, but HTMLParser would split the text node there.
        self.feed(re.sub(r"<(?![A-Za-z/!?])", "&lt;", html or ""))
        self.close()
        self.nodes = list(self.open[0].walk())

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(self.open[-1].content[-1])

    def handle_startendtag(self, tag, attrs):
        self.open[-1].content.append(
            HtmlNode(
                tag, {name: dict(reversed(attrs))[name] or "" for name, _ in attrs}
            )
        )

    def handle_endtag(self, tag):
        while any(node.tag == tag for node in self.open) and self.open.pop().tag != tag:
            pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].content.append(data)

    def price_list(self):
        divs = [node for _, node in self.nodes if node.tag == "div" and node.children]
        price_divs = [
            node for node in divs if len(re.findall(r"\$ [0-9]", node.text)) >= 6
        ]
        return (
            min(
                price_divs, key=lambda node: len(node.text) / len(node.children)
            ).children
            if price_divs
            else []
        )


def parse_stored_pages(data_dir, table_name="market_pages", kind=None):
    return {
        page["page_id"]: ReferenceHtmlParser(page["html"])
        for page in read_stored_rows(data_dir, table_name)
        if kind in (None, page.get("page_kind"))
    }


def extract_positional_records(data_dir, layout):
    num_columns = len(layout.header)
    return [
        (
            page_id,
            record_no,
            *([value for *_, value in record.cells()] + [None] * num_columns)[
                :num_columns
            ],
        )
        for page_id, tree in parse_stored_pages(data_dir, kind=layout.page_kind).items()
        for record_no, record in enumerate(tree.price_list(), 1)
    ]


@pytest.fixture(params=["stored", "odd"])
def any_dir(request, data_dir, table, folder_of):
    if request.param == "stored":
        return data_dir
    pages = table(
        PAGES_SCHEMA,
        *(
            (page_id, "", "activity", html)
            for page_id, html in enumerate(MALFORMED_PAGES)
        ),
    )
    return folder_of(market_pages=pages, pages=pages)


def test_activity_records(spark, any_dir):
    assert_same_rows(
        queries.scrape_activity_records(spark, any_dir),
        extract_positional_records(any_dir, queries.ACTIVITY_LAYOUT),
    )


def test_auction_records(spark, data_dir):
    assert_same_rows(
        queries.scrape_auction_records(spark, data_dir),
        extract_positional_records(data_dir, queries.AUCTION_LAYOUT),
    )


def test_price_summary_deduplicates_sales_across_pages(spark, any_dir):
    prices_by_set = defaultdict(list)
    for sale in {
        record[2:]
        for record in extract_positional_records(any_dir, queries.ACTIVITY_LAYOUT)
        if record[-1] is not None
    }:
        if price_match := re.fullmatch(
            r"\$ ?(\d{1,10}(\.\d\d?)?)", sale[3].replace(",", "")
        ):
            prices_by_set[sale[4]].append(Decimal(price_match[1]))
    expected = [
        (card_set, len(prices), sum(prices), min(prices), max(prices))
        for card_set, prices in prices_by_set.items()
    ]
    assert expected
    assert_same_rows(queries.scrape_to_price_summary(spark, any_dir), expected)


def test_labelled_cells(spark, any_dir):
    expected = []
    for page_id, tree in parse_stored_pages(any_dir).items():
        for record_no, record in enumerate(tree.price_list(), 1):
            labels, suffix = [], 0
            for _, name, value in record.cells():
                label = name
                while label in labels:
                    suffix += 1
                    label = f"{name}_{suffix}"
                labels.append(label)
                expected.append((page_id, record_no, len(labels), label, value))
    assert_same_rows(queries.page_labelled_cells(spark, any_dir), expected)


def test_price_cells(spark, any_dir):
    expected = []
    for page_id, tree in parse_stored_pages(any_dir).items():
        div_children = [node.children for _, node in tree.nodes if node.tag == "div"]
        for record_no, record in enumerate(max(div_children, key=len, default=[]), 1):
            texts = [value for kind, _, value in record.cells() if kind == "text"]
            for text in set(texts):
                price_length = sum(map(len, re.findall(r"[$€£¥] ?[0-9][0-9,.]*", text)))
                label = f"{'price' if 2 * price_length > len(text) else 'text'}_{texts.index(text)}"
                expected.append((page_id, record_no, texts.index(text), label, text))
    assert_same_rows(queries.page_price_cells(spark, any_dir), expected)


def test_links_and_images(spark, any_dir):
    expected = []
    for page_id, tree in parse_stored_pages(any_dir).items():
        targets = [
            (kind, node.attributes[attribute])
            for _, node in tree.nodes
            for tag, attribute, kind in (("a", "href", "link"), ("img", "src", "image"))
            if node.tag == tag and attribute in node.attributes
        ]
        expected += [
            (page_id, position, *target) for position, target in enumerate(targets, 1)
        ]
    assert_same_rows(queries.page_links_and_images(spark, any_dir), expected)


def test_depth_profile(spark, any_dir):
    page_counts = [
        Counter((depth, node.tag) for depth, node in tree.nodes)
        for tree in parse_stored_pages(any_dir, "pages").values()
    ]
    expected = [
        (*key, count, sum(key in counts for counts in page_counts))
        for key, count in sum(page_counts, Counter()).items()
    ]
    assert_same_rows(queries.page_depth_profile(spark, any_dir), expected)


@pytest.mark.parametrize(
    ("html", "cells"),
    [
        ("a < b <3", ["a < b <3"]),
        ("a<img src='cut", ["a"]),
        ("a<!-- <b>never closed", ["a"]),
        ("a<script>b</scripts><b>c", ["a"]),
        ("<a href=/x/>a</a><a href=/y />b", ["/x/", "a", "/y", "b"]),
        pytest.param("<b>" * 50_000 + "</i>" * 50_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_page_reader_handles_malformed_html(html, cells):
    assert [value for *_, value in PageReader().read(html).cells] == cells


def test_scrape_skips_processed_pages_and_records_failures(warehouse, table):
    pages = table(
        PAGES_SCHEMA,
        *(
            (page_id, f"page {page_id}", "activity", html)
            for page_id, html in enumerate(MALFORMED_PAGES)
        ),
    )
    assert [
        records.scrape(pages, queries.ACTIVITY_LAYOUT, warehouse).count()
        for _ in range(2)
    ] == [15, 0]
    assert rows(warehouse.read("activity_failures")) == [
        (page_id, f"page {page_id}") for page_id in range(2, 7)
    ]


def test_link_character_references_follow_attribute_decoding_rules(
    spark, table, folder_of
):
    links = {
        "/lot?id=1&region=eu&currency=usd": "/lot?id=1&region=eu&currency=usd",
        "?a&copy=2&notify;": "?a&copy=2&notify;",
        "?a=1&amp;b=&copy;&copy &#38;&#0000000000065;": "?a=1&b=©© &A",
        "&#" + "9" * 5000: "\ufffd",
    }
    html = "".join(f'<a href="{link}">' for link in links)
    result = rows(
        queries.page_links_and_images(
            spark,
            folder_of(market_pages=table(PAGES_SCHEMA, (1, "", "activity", html))),
        )
    )
    assert [row[-1] for row in result] == list(links.values())


def test_labelled_cells_handle_empty_alt_and_oversized_character_reference(
    spark, table, folder_of
):
    html = f"<div><p><img alt='' src=a><img src=b>&#{'1' * 5000};{' $ 1' * 6}</p></div>"
    cells = queries.page_labelled_cells(
        spark, folder_of(market_pages=table(PAGES_SCHEMA, (1, "", "activity", html)))
    )
    assert rows(cells, "label", "cell_value") == [
        ("", "a"),
        ("generic", "\ufffd" + " $ 1" * 6),
        ("image_url", "b"),
    ]


def test_extract_from_page_limits_results_in_memory_for_large_batches(table):
    class Result(list):
        pass

    result_refs = []

    def count_live_results(page):
        result = Result(
            [int(page.text.split()[0]), sum(ref() is not None for ref in result_refs)]
        )
        result_refs.append(weakref.ref(result))
        return result

    pages = table(
        "page_id int, html string",
        *((page_id, f"<p>{page_id} {'x' * 20_000}") for page_id in range(400)),
    )
    actual = pages.select(
        "page_id",
        blocks.extract_from_page(pages.html, count_live_results, "array<int>"),
    ).collect()
    assert [(page_id, parsed_id) for page_id, (parsed_id, _) in actual] == [
        (page_id, page_id) for page_id in range(400)
    ]
    assert max(live_count for _, (_, live_count) in actual) < 40

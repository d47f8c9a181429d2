"""Parse HTML into an element tree. This runs in Python on the executors because tracking nesting requires a stack.

The parser accepts any input. An end tag closes the nearest matching open element and its descendants, and is ignored
if there is none. Unclosed elements end with the input, and no implicit elements are inserted. Comments, scripts and
styles are excluded from the text, and truncated tags are dropped.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from typing import NamedTuple

# Void elements have no content; the content of raw text elements is not parsed as markup.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = ("script", "style")
# Default labels for links, images without alt text, and text without a CSS class.
LINK_LABEL = "links"
IMAGE_LABEL = "image_url"
TEXT_LABEL = "generic"

ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
RAW_TEXT = "|".join(
    rf"{name}(?=[\s/>]){ATTRIBUTES}(?<!/)>.*?(?=</{name}[\s/>]|\Z)"
    for name in RAW_TEXT_ELEMENTS
)
MARKUP = re.compile(
    rf"(<(?:{RAW_TEXT}|/?[a-z]{ATTRIBUTES}>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?))",
    re.S | re.A | re.I,
)
TAG = re.compile(rf"<(/?)([A-Za-z][^\s/>]*+)({ATTRIBUTES})>", re.A)
ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.A
)
NAMED_REFERENCE = re.compile(r"&([A-Za-z0-9]++[;=]?)")
# Eight significant digits already exceed the Unicode range, so longer references can safely be truncated.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")

# (kind, label, value), where kind is href, src or text and the label is derived from the markup.
Cell = tuple[str, str, str]


class Tag(NamedTuple):
    """A parsed markup token. Void elements set both ``opens`` and ``closes``; comments set neither."""

    name: str
    opens: bool
    closes: bool
    cells: list[Cell]
    text_label: str


@dataclass(slots=True)
class Element:
    """An HTML element with its start and end offsets into the page's text and cells."""

    tag: Tag
    depth: int
    children: list["Element"]
    text_start: int
    cell_start: int
    text_end: int = 0
    cell_end: int = 0


class Page(NamedTuple):
    elements: list[Element]
    cells: list[Cell]
    text: str


class PageReader:
    """Single-pass HTML parser. Parsed tags are cached because they repeat across the pages of a site."""

    def __init__(self):
        self.tags: dict[str, Tag] = {}

    def read(self, html: str) -> Page:
        elements = []
        cells = []
        text_parts = []
        text_offset = 0
        stack = [Element(_parse_tag(""), -1, [], 0, 0)]
        open_count = defaultdict(int)
        tokens = [*MARKUP.split(html), ""]
        for text, markup in zip(tokens[::2], tokens[1::2]):
            if text:
                text_parts.append(text := _decode_text(text))
                text_offset += len(text)
                if trimmed := text.strip(" \t\r\n"):
                    cells.append(("text", stack[-1].tag.text_label, trimmed))
            tag = self.tags.get(markup) or self.tags.setdefault(
                markup, _parse_tag(markup)
            )
            name, opens, closes, tag_cells, _ = tag
            if opens:
                element = Element(tag, len(stack) - 1, [], text_offset, len(cells))
                elements.append(element)
                stack[-1].children.append(element)
                stack.append(element)
                open_count[name] += 1
                cells += tag_cells
            while closes and open_count[name]:
                closed = stack.pop()
                closed.text_end = text_offset
                closed.cell_end = len(cells)
                open_count[closed.tag.name] -= 1
                closes = closed.tag.name != name
        for unclosed in stack:
            unclosed.text_end = text_offset
            unclosed.cell_end = len(cells)
        return Page(elements, cells, "".join(text_parts))


def _parse_tag(markup: str) -> Tag:
    match = TAG.match(markup)
    if not match:
        return Tag("", False, False, [], TEXT_LABEL)
    is_end_tag = bool(match[1])
    name = match[2].lower()
    attr_text = match[3]
    attributes: dict[str, str] = {}
    for key, *value_groups in ATTRIBUTE.findall(attr_text):
        attributes.setdefault(key.lower(), _decode_attribute("".join(value_groups)))
    labels = {
        "href": LINK_LABEL,
        "src": attributes.get("alt", IMAGE_LABEL).replace(" ", "_"),
    }
    cells = [
        (key, labels[key], value) for key, value in attributes.items() if key in labels
    ]
    # A trailing slash makes the tag self-closing, unless it is part of an unquoted attribute value.
    is_self_closing = attr_text.endswith("/") and all(
        m.end() < len(attr_text) for m in ATTRIBUTE.finditer(attr_text)
    )
    closes = is_end_tag or is_self_closing or name in VOID_ELEMENTS
    return Tag(
        name,
        not is_end_tag,
        closes,
        cells,
        next(iter(attributes.get("class", "").split()), TEXT_LABEL),
    )


def _decode_text(text: str) -> str:
    return unescape(LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute(value: str) -> str:
    """Decode HTML entities in an attribute value.

    A named entity without a semicolon is left as is when followed by ``=``, a letter or a digit, as in a query string.
    """
    return _decode_text(
        NAMED_REFERENCE.sub(
            lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", value
        )
    )

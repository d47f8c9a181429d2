"""Fallback parsing for valid JSON that exceeds the limits of Spark's parser.

Spark treats nesting beyond 1,000 levels, keys over 50,000 characters and documents too large for a variant
the same way as syntax errors. The few inputs that it may have rejected for their size are revalidated here,
token by token and without any limits.
"""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.documents import NUMBER_TOKEN

# Input below both thresholds is within the parser's limits.
SAFE_CHARS = 50_000
SAFE_BRACKETS = 990

STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
KEY_PATTERN = re.compile(f"{STRING_PATTERN}{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}")
LEAF_VALUE_PATTERN = re.compile(
    rf"(?:{STRING_PATTERN}|{NUMBER_TOKEN}|true|false|null|\[{WHITESPACE_PATTERN}]|{{{WHITESPACE_PATTERN}}})",
    re.ASCII,
)
PUNCTUATION_PATTERN = re.compile(
    rf"{WHITESPACE_PATTERN}([][{{}},]){WHITESPACE_PATTERN}"
)
CLOSING_BRACKETS = {"[": "]", "{": "}"}


def parse_oversized_array(rejected_text: Column) -> Column:
    """Return the raw elements of a JSON array that Spark rejected only for its size, or null otherwise."""

    @F.arrow_udf("array<string>")
    def split_arrays(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_json_array(text) if text else None for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    return split_arrays(F.when(_exceeds_safe_limits(rejected_text), rejected_text))


def is_oversized_document(rejected_text: Column) -> Column:
    """Check whether text that Spark rejected is a single valid but oversized JSON value."""
    return F.size(
        parse_oversized_array(F.concat(F.lit("["), rejected_text, F.lit("]")))
    ).eqNullSafe(1)


def split_json_array(text: str) -> list[str] | None:
    """Return the raw text of each array element, or None if the input is not a valid JSON array."""
    if re.fullmatch(
        rf"{WHITESPACE_PATTERN}\[{WHITESPACE_PATTERN}]{WHITESPACE_PATTERN}", text
    ):
        return []
    delimiter = PUNCTUATION_PATTERN.match(text)
    if not delimiter or delimiter[1] != "[":
        return None
    elements, bracket_stack = [], ["]"]
    start = pos = delimiter.end()
    while True:
        if bracket_stack[-1] == "}":
            if not (key := KEY_PATTERN.match(text, pos)):
                return None
            pos = key.end()
        if not (value := LEAF_VALUE_PATTERN.match(text, pos)):
            if (
                not (delimiter := PUNCTUATION_PATTERN.match(text, pos))
                or delimiter[1] not in CLOSING_BRACKETS
            ):
                return None
            bracket_stack.append(CLOSING_BRACKETS[delimiter[1]])
            pos = delimiter.end()
            continue
        pos = value.end()
        while (
            (delimiter := PUNCTUATION_PATTERN.match(text, pos))
            and delimiter[1] == bracket_stack[-1]
            and len(bracket_stack) > 1
        ):
            bracket_stack.pop()
            pos = delimiter.end(1)
        if delimiter and len(bracket_stack) == 1:
            elements.append(text[start:pos])
            start = delimiter.end()
            if delimiter[1] == "]" and start == len(text):
                return elements
        if not delimiter or delimiter[1] != ",":
            return None
        pos = delimiter.end()


def _exceeds_safe_limits(text: Column) -> Column:
    return (F.octet_length(text) > SAFE_CHARS) | (
        F.regexp_count(text, F.lit(r"[\[{]")) > SAFE_BRACKETS
    )

"""Parse delimited text stored in a column, for files whose headers vary.

A field that starts with a double quote extends to its closing quote, and embedded quotes are escaped by doubling.
Backslash is not an escape character.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import find_all, strip_byte_order_mark

LINE_END_PATTERN = r"\r?\n|\r\z"
QUOTED_PART_PATTERN = r'"(?:[^"]++|"")*+"?'


def lines(text: Column) -> Column:
    """Split file content into lines, including empty ones."""
    return F.split(strip_byte_order_mark(text), LINE_END_PATTERN)


def records(text: Column, separator: str = ",") -> Column:
    """Split file content into records, skipping empty lines. Quoted fields may span multiple lines."""
    return find_all(strip_byte_order_mark(text), _record_pattern(separator))


def first_record(text: Column, separator: str = ",") -> Column:
    """Return the first of a file's :func:`records` without parsing the rest, or null if there are none."""
    return F.regexp_substr(
        strip_byte_order_mark(text), F.lit(_record_pattern(separator))
    )


def fields(record: Column, separator: str = ",") -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    separator_pattern = re.escape(separator)
    raw_fields = find_all(
        F.concat(F.lit(separator), record),
        f"{separator_pattern}({_field_pattern(separator)})",
        1,
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, separator_pattern)
    )


def _record_pattern(separator: str) -> str:
    field_pattern = _field_pattern(separator)
    return rf"(?!{LINE_END_PATTERN}|\z){field_pattern}(?:{re.escape(separator)}{field_pattern})*+"


def _field_pattern(separator: str) -> str:
    return (
        rf"(?:{QUOTED_PART_PATTERN})?+(?:[^{re.escape(separator)}\r\n]++|\r(?!\n|\z))*+"
    )


def _unquote(written: Column) -> Column:
    unquoted = F.regexp_replace(written, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return F.when(
        written.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(written)

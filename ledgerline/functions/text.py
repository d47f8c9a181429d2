"""Expressions for extracting, escaping and cleaning text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to escape in regex patterns and web search terms, respectively.
REGEX_SPECIAL_CHARS = "-]\\^$*."
WEB_SPECIAL_CHARS = "&"


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def lower_case(text: Column) -> Column:
    """Convert text to lowercase using Unicode rules. Spark's built-in ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: Column) -> Column:
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    """Count non-overlapping matches, returning 0 for null input."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))


def text_between(text: Column, opening: str, closing: str) -> Column:
    """Return the substring between the first ``opening`` and the last ``closing`` after it, or the full text if not found."""
    start = F.nullif(F.instr(text, opening), F.lit(0)) + len(opening)
    end = (
        F.length(text)
        - F.length(F.substring_index(text, closing, -1))
        - len(closing)
        + 1
    )
    return F.when(end >= start, text.substr(start, end - start)).otherwise(text)


def escape(text: Column, characters: str) -> Column:
    """Escape each of the given characters with a backslash."""
    return F.regexp_replace(text, f"[{re.escape(characters)}]", r"\\$0")


def encode_spaces(text: Column) -> Column:
    """URL-encode spaces as ``%20``."""
    return F.replace(text, F.lit(" "), F.lit("%20"))


def normalise_placeholders(text: Column) -> Column:
    """Replace the placeholders ``none`` and ``[]`` with ``NONE`` and remove slashes."""
    return F.replace(F.regexp_replace(text, r"none|\[\]", "NONE"), F.lit("/"))


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)

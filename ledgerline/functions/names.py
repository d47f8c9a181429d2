"""Helpers for column names that are derived from data and may contain any character."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_NAME_CHARS_PATTERN = "[^A-Za-z0-9_]+"


def quote_identifier(name: str) -> str:
    """Quote a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as struct field access."""
    return F.col(quote_identifier(name))


def column_name(key: Column) -> Column:
    """Convert a free-form key to a lowercase column name, keeping only ASCII letters, digits and underscores."""
    return F.lower(F.regexp_replace(key, INVALID_NAME_CHARS_PATTERN, ""))


def sanitise_name(name: str) -> str:
    """Apply the :func:`column_name` rules to a name that is already in a schema."""
    return re.sub(INVALID_NAME_CHARS_PATTERN, "", name).lower()


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make names unique by adding a numeric suffix to any that are empty or already used (case-insensitive)."""
    used = {"", *(name.lower() for name in taken)}
    result = []
    for name in names:
        candidate, suffix = name, 0
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        result.append(candidate)
    return result

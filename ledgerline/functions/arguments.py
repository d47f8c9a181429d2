"""Parse and serialise job arguments packed as ``key:value;key:value``.

Values may contain colons, entries without a colon are ignored, and the last value wins for duplicate keys.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import find_all
from ledgerline.functions.values import is_true, last_wins_map


def parse_arguments(packed: str) -> dict[str, str]:
    """Parse one job's packed arguments into a dict."""
    return dict(entry.split(":", 1) for entry in packed.split(";") if ":" in entry)


def split_list(value: str) -> tuple[str, ...]:
    """Split a comma-separated value into trimmed, non-empty entries."""
    return tuple(entry.strip() for entry in value.split(",") if entry.strip())


def has_argument(packed: Column, key: str) -> Column:
    return is_true(F.concat(F.lit(";"), packed).contains(f";{key}:"))


def argument_value(packed: Column, key: str) -> Column:
    """Return the value for ``key``, or null if the key is missing."""
    return F.try_element_at(
        find_all(packed, rf"(?:\A|;){re.escape(key)}:([^;]*)", 1), F.lit(-1)
    )


def unpack_arguments(packed: Column) -> Column:
    """Parse packed arguments into a map column."""
    entry_pattern = r"(?<![^;])([^:;]*+):([^;]*+)"
    return last_wins_map(
        find_all(packed, entry_pattern, 1), find_all(packed, entry_pattern, 2)
    )


def pack_arguments(settings: Mapping[str, Column]) -> Column:
    """Serialise settings in the given order, omitting null values."""
    return F.concat_ws(
        ";", *(F.concat(F.lit(f"{key}:"), value) for key, value in settings.items())
    )

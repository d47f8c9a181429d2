"""Expressions for parsing and formatting wall-clock timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import is_full_match

# Epoch seconds at the start of year 1 and the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def time_literal(moment: datetime | str) -> Column:
    return F.lit(str(moment)).cast("timestamp_ntz")


def log_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, dropping any fractional seconds. Return null if invalid."""
    matches_format = is_full_match(
        text, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?"
    )
    return F.when(matches_format, F.substring(text, 1, 19)).try_cast("timestamp_ntz")


def twelve_hour_time(text: Column) -> Column:
    """Parse a timestamp such as ``06/14/2024 at 01:03:59 PM``. Return null if invalid."""
    pattern = r"(\d\d)/(\d\d)/(?!0000)(\d{4}) at (0[1-9]|1[0-2])(:\d\d:\d\d) [AP]M"
    iso_text = F.when(
        is_full_match(text, pattern), F.regexp_replace(text, pattern, "$3-$1-$2 $4$5")
    )
    am_timestamp = F.replace(iso_text, F.lit(" 12:"), F.lit(" 00:")).try_cast(
        "timestamp_ntz"
    )
    return am_timestamp + F.make_dt_interval(
        hours=F.when(text.endswith("PM"), 12).otherwise(0)
    )


def epoch_time(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC. Return null outside the years 1 to 9999."""
    valid_seconds = F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds
    )
    return time_literal("1970-01-01") + F.make_dt_interval(
        secs=valid_seconds.cast("decimal(18,6)")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds, ignoring daylight saving time."""
    return (end - start).cast("bigint")


def microsecond_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return F.rpad(
        F.substring_index(F.concat(time.cast("string"), F.lit(".")), ".", 2), 26, "0"
    )

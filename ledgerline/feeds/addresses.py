"""Parse lists of single-line addresses and match them to property lookup responses."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import find_all, null_if_empty
from ledgerline.operators.reshape import explode_numbered
from ledgerline.session import materialise
from ledgerline.sources.warehouse import Warehouse

Rewrite = Callable[[Column], Column]
TRAILING_ZIP_PATTERN = r" \d{5}\z"


def read_address_lines(landing_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``line_no`` and the trimmed ``address`` for each non-blank line."""
    lines = explode_numbered(landing_df, F.split("file_text", "\n"), "line_no", "line")
    trimmed = lines.select(
        "file_path", "line_no", F.btrim("line", F.lit(" \t\r")).alias("address")
    )
    return trimmed.filter(F.col("address") != "")


def with_city_and_state(addresses: DataFrame) -> DataFrame:
    """Parse city and state from ``street, city state zip`` or ``street, city, state zip``; otherwise both are null."""
    parts = F.col("_parts")
    words = F.col("_words")
    with_parts = addresses.withColumn("_parts", F.split("address", ","))
    with_words = with_parts.withColumn(
        "_words", find_all(F.get(parts, 1), r"(?<![^ ])\p{L}++(?![^ ])")
    )
    has_one_comma = F.size(parts) == 2
    has_two_commas = F.size(parts) == 3
    leading_words = F.array_join(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), " "
    )
    city = F.when(has_one_comma, leading_words).when(
        has_two_commas, F.trim(F.get(parts, 1))
    )
    state_token = F.substring_index(F.trim(F.get(parts, 2)), " ", 1)
    state = F.when(has_one_comma, F.try_element_at(words, F.lit(-1))).when(
        has_two_commas, state_token
    )
    return with_words.withColumns(
        {"city": null_if_empty(city), "state": null_if_empty(state)}
    ).drop("_parts", "_words")


def street_and_zip(address: Column) -> Column:
    shortened = F.concat_ws(
        ", ", F.substring_index(address, ",", 1), F.substring_index(address, " ", -1)
    )
    return F.when(address.contains(","), shortened)


def without_zip(address: Column) -> Column:
    return F.when(
        address.rlike(TRAILING_ZIP_PATTERN),
        F.regexp_replace(address, TRAILING_ZIP_PATTERN, ""),
    )


def unit_as_number_sign(address: Column) -> Column:
    return F.replace(address, F.lit("Unit "), F.lit("#"))


REWRITES = (street_and_zip, without_zip, unit_as_number_sign)


def match_addresses(
    lines: DataFrame, responses: DataFrame, rewrites: Sequence[Rewrite] = REWRITES
) -> DataFrame:
    """Add each address's first rewrite that matches a stored request, along with that request's latest response ID.

    A rewrite returns null when it does not apply. All candidates are matched in a single join.
    """
    # Materialise first so both sides of the join are plain shuffles and Spark can split skewed address keys.
    request_lookup = materialise(
        responses.groupBy(F.col("request").alias("matched_request")).agg(
            F.max("response_id").alias("response_id")
        )
    )
    candidates = F.array(*(rewrite(F.col("address")) for rewrite in rewrites))
    matches = explode_numbered(lines, candidates, "method_no", "matched_request").join(
        request_lookup, "matched_request"
    )
    best_match = F.min(F.struct("method_no", "matched_request", "response_id")).alias(
        "match"
    )
    best_per_line = matches.groupBy("file_path", "line_no").agg(best_match)
    return lines.join(best_per_line, ["file_path", "line_no"], "left").select(
        *lines.columns, "match.*"
    )


def build_match_report(match_results: DataFrame) -> DataFrame:
    """Count matched and unmatched lines per file, with a grand total row whose ``file_path`` is null."""
    return match_results.rollup("file_path").agg(
        F.count("method_no").alias("matched_lines"),
        F.count_if(F.col("method_no").isNull()).alias("unmatched_lines"),
    )


def resolve_and_store_addresses(
    landing_df: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return ``address_matches``. Also write ``unmatched_addresses`` and ``address_report``."""
    with warehouse.transaction() as txn:
        match_results = txn.replace(
            "address_matches",
            match_addresses(read_address_lines(landing_df), responses),
        )
        unmatched = match_results.filter(F.col("method_no").isNull()).select(
            "file_path", "line_no", "address"
        )
        txn.replace("unmatched_addresses", unmatched)
        txn.replace("address_report", build_match_report(match_results))
    return match_results

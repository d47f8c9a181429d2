"""Detect a file's format from its content, regardless of its extension, and parse it accordingly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import delimited
from ledgerline.functions.documents import (
    UNLIMITED_LENGTH_OPTIONS,
    as_written,
    merge_concatenated_arrays,
    is_json_container,
    quote_numbers,
)
from ledgerline.functions.oversized import parse_oversized_array
from ledgerline.functions.text import find_all, lower_case
from ledgerline.functions.values import last_wins_map, evaluate_once
from ledgerline.operators.reshape import (
    explode_numbered,
    is_valid_json,
    with_computed,
    with_document,
)

# A file is rejected as padding if non-whitespace content is less than 1 / CONTENT_DIVISOR of its size in bytes.
CONTENT_DIVISOR = 10


def detect_formats(landing_files: DataFrame) -> DataFrame:
    """Return each file's ``suffix``, detected ``file_format`` (json, yaml, csv or null), sizes and ``accepted`` flag."""
    return _inspect_files(landing_files).select(
        "file_path", "suffix", "file_format", "size_bytes", "content_chars", "accepted"
    )


def read_detected(landing_files: DataFrame) -> DataFrame:
    """Parse each accepted file in its detected format and return its records, with ``cells`` as a map of strings.

    JSON yields one record per object, YAML one per file, and CSV one per row after the header. Numbers keep their
    original formatting. A non-object JSON element becomes a single ``value`` cell, and CSV fields beyond the header
    get positional names such as ``field4``. An object that exceeds the limits of Spark's parser, such as one nested
    1,000 levels deep, is stored unparsed in a single ``beyond_parser_limits`` cell; other records are unaffected.
    """
    text = F.col("file_text")
    file_format = F.col("file_format")
    first_line = F.substring_index(text, "\n", 1)
    uses_commas = F.regexp_count(first_line, F.lit(",")) >= F.regexp_count(
        first_line, F.lit(";")
    )
    csv_rows = F.when(
        file_format == "csv",
        F.when(uses_commas, _parse_csv_rows(text, ",")).otherwise(
            _parse_csv_rows(text, ";")
        ),
    )
    accepted_files = with_computed(
        _inspect_files(landing_files).filter("accepted"), "rows", csv_rows
    )

    as_array = F.when(
        text.rlike(r"\A\s*\{"), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    merged_json = F.when(file_format == "json", merge_concatenated_arrays(as_array))
    parsed_files = with_computed(
        accepted_files,
        "elements",
        F.from_json(
            quote_numbers(merged_json), "array<string>", UNLIMITED_LENGTH_OPTIONS
        ),
    )
    parsed_files = parsed_files.withColumn(
        "oversized", parse_oversized_array(F.when(F.isnull("elements"), merged_json))
    )
    elements = F.coalesce("elements", F.transform("oversized", quote_numbers))
    records = (
        F.when(file_format == "json", F.transform(elements, _parse_json_cells))
        .when(file_format == "yaml", F.array(_parse_yaml_settings(text)))
        .otherwise(
            F.transform(
                F.slice("rows", 2, F.size("rows")),
                lambda row: _map_csv_cells(F.col("rows")[0], row),
            )
        )
    )
    exploded = explode_numbered(parsed_files, records, "record_no", "cells")
    return exploded.select("file_path", "file_format", "record_no", "cells")


def _inspect_files(landing_files: DataFrame) -> DataFrame:
    text = F.col("file_text")
    file_name = F.substring_index("file_path", "/", -1)
    as_json = F.when(is_json_container(text), merge_concatenated_arrays(text))
    file_format = (
        F.when(is_valid_json(as_json), "json")
        .when(text.rlike(r"[^\n]") & ~text.rlike(r"(?:\A|\n)(?!\w+: )[^\n]"), "yaml")
        .when(text.rlike(r"\A(?![\[{])[^\n,;]*+[,;]"), "csv")
    )
    inspected_files = with_document(landing_files, as_json, prune=False).withColumns(
        {
            "suffix": F.when(
                file_name.contains("."),
                lower_case(F.substring_index(file_name, ".", -1)),
            ),
            "file_format": file_format,
            "size_bytes": F.octet_length(text).cast("bigint"),
            "content_chars": F.length(F.regexp_replace(text, r"[ \t\r\n]+", "")).cast(
                "bigint"
            ),
        }
    )
    has_content = F.col("content_chars") * CONTENT_DIVISOR >= F.col("size_bytes")
    return inspected_files.withColumn(
        "accepted", F.col("file_format").isNotNull() & has_content
    )


def _parse_json_cells(element: Column) -> Column:
    def build_cells(parsed_map: Column) -> Column:
        members = last_wins_map(
            F.map_keys(parsed_map), F.transform(F.map_values(parsed_map), as_written)
        )
        fallback_key = F.when(
            element.startswith("{"), "beyond_parser_limits"
        ).otherwise("value")
        return F.when(
            parsed_map.isNull(), F.create_map(fallback_key, as_written(element))
        ).otherwise(members)

    return evaluate_once(
        F.when(
            element.startswith("{"),
            F.from_json(element, "map<string,string>", UNLIMITED_LENGTH_OPTIONS),
        ),
        build_cells,
    )


def _map_csv_cells(header: Column, row: Column) -> Column:
    default_names = F.transform(
        row, lambda _, index: F.concat(F.lit("field"), (index + 1).cast("string"))
    )
    return last_wins_map(
        F.zip_with(
            header,
            default_names,
            lambda name, default_name: F.coalesce(name, default_name),
        ),
        row,
    )


def _parse_yaml_settings(text: Column) -> Column:
    line_pattern = r"(?dm)^(\w++): (.*)"
    values = F.transform(
        find_all(text, line_pattern, 2), lambda value: F.btrim(value, F.lit(" \r"))
    )
    return last_wins_map(find_all(text, line_pattern, 1), values)


def _parse_csv_rows(text: Column, separator: str) -> Column:
    return F.transform(
        delimited.records(text, separator),
        lambda record: delimited.fields(record, separator),
    )

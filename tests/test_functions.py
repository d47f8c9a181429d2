import csv
import io
import itertools
import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    arguments,
    delimited,
    documents,
    names,
    numbers,
    statistics,
    text,
    times,
)
from ledgerline.functions.values import deterministic_uniform, row_hashes
from ledgerline.operators.reshape import with_document
from tests.support import assert_maps


def test_parses_dollar_amounts(table):
    valid = {
        "$ 1,250.00": "1250",
        " $5 ": "5",
        "$ 0.5": "0.5",
        "$9999999999.99": "9999999999.99",
    }
    invalid = [
        "€ 5.00",
        "-$ 5",
        "$  5",
        "$ 5.",
        "$ 5.123",
        "$ 12345678901",
        "$ ٥",
        "$ 5\n",
        "\t$ 5",
        "",
        None,
    ]
    cases = {raw: Decimal(amount) for raw, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(table, numbers.dollar_amount, cases)


def test_extracts_numbers_from_text(table):
    assert_maps(
        table,
        numbers.first_number,
        {"#007/99": 7, "9" * 18: 10**18 - 1, "1" * 19 + "/2": None, "٧": None},
    )
    assert_maps(
        table,
        numbers.after_first_number,
        {"#007/99": "/99", "a\n7\nb": "\nb", "7": "", "proof": None},
    )
    assert_maps(
        table,
        numbers.digits_and_signs,
        {"#-1+2*3/4,.": "-1+2*3/4", "x": "", None: None},
    )
    assert_maps(
        table,
        numbers.split_at_numbers,
        {"#007/99": ["#", "007", "/", "99"], "": [], None: None},
    )


def test_only_ten_digit_phones_get_a_country_code(table):
    # Synthetic phone numbers.
    cases = {
        "(901) 555-0118": "19015550118",
        "19015550118": "19015550118",
        "555-0118": "5550118",
        "n/a": None,
    }
    assert_maps(table, numbers.dialable_phone, cases)


def test_is_mostly_money_requires_strict_majority(table):
    assert_maps(
        table,
        numbers.is_mostly_money,
        {"€ 1,200.50": True, "$1ab": False, "$1a": True, "£1 ¥2": True, "12": False},
    )


def test_fixed_decimals_rounds_without_floating_point_error(table):
    cases = {
        "2.5e-06": "0.0000025000",
        "-0.00000000005": "-0.0000000001",
        "0.12345678904999999999999": "0.1234567890",
        "-1e-20": "0.0000000000",
        "12345678901234567890.5": "12345678901234567890.5000000000",
        "1e30": "1" + "0" * 30 + ".0000000000",
        "12345678901234567890123456789.5": "12345678901234567890123456789.5000000000",
        "-" + "9" * 40 + ".99999999995": "-1" + "0" * 40 + ".0000000000",
        "0.0" + "1" * 40 + "25E+32": "1" * 31 + ".1111111113",
        "7e400": "7" + "0" * 400 + ".0000000000",
        "0e99": "0.0000000000",
        None: None,
    }
    assert_maps(table, numbers.fixed_decimals, cases)


def test_text_between_uses_first_opening_and_last_closing_delimiter(table):
    cases = {
        "a<p>b</p>\n<p>c</p>d": "b</p>\n<p>c",
        "<p></p>": "",
        "</p>a<p>": "</p>a<p>",
        "$1 \\": "$1 \\",
        None: None,
    }
    assert_maps(table, lambda col: text.text_between(col, "<p>", "</p>"), cases)


def test_escapes_special_chars_and_normalises_placeholders(table):
    assert_maps(
        table,
        lambda col: text.escape(col, text.REGEX_SPECIAL_CHARS),
        {r"[a-b]\^$*.+": r"[a\-b\]\\\^\$\*\.+"},
    )
    assert_maps(
        table,
        text.normalise_placeholders,
        {"none/[]": "NONENONE", "no/ne": "none", "[/]": "[]", "None": "None"},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_independent_of_session_time_zone(table, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    invalid = [
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
        "2024-01-01 00:00:00\n",
    ]
    assert_maps(
        table,
        times.log_time,
        {"2024-03-10 02:30:00.999": dst_gap_time} | dict.fromkeys(invalid),
    )
    twelve_hour_cases = {
        "03/10/2024 at 02:30:00 AM": dst_gap_time,
        "12/12/2024 at 12:12:12 AM": datetime(2024, 12, 12, 0, 12, 12),
        "03/10/2024 at 12:00:00 PM": datetime(2024, 3, 10, 12),
        "03/10/2024 at 00:30:00 AM": None,
        "03/10/2024 at 01:30:00 pm": None,
    }
    assert_maps(table, times.twelve_hour_time, twelve_hour_cases)
    assert_maps(
        table,
        times.epoch_time,
        {1710037800: dst_gap_time, 10**15: None, None: None},
        "bigint",
    )
    assert_maps(
        table,
        times.microsecond_text,
        {dst_gap_time: "2024-03-10 02:30:00.000000", None: None},
        "timestamp_ntz",
    )
    seconds_since_midnight = {
        datetime(2024, 3, 10, 4): 14_400,
        datetime(2024, 3, 9, 23): -3600,
    }
    assert_maps(
        table,
        lambda end: times.seconds_between(times.time_literal("2024-03-10"), end),
        seconds_since_midnight,
        "timestamp_ntz",
    )


def test_packed_arguments_parse_identically_in_python_and_spark(table):
    packed = ["a:1;b;a:2:3;c:;", "", "x y: z;xa:9;:0", "a:line\nbreak"]
    assert_maps(
        table,
        arguments.unpack_arguments,
        {raw: arguments.parse_arguments(raw) for raw in packed},
    )
    last_a = {raw: arguments.parse_arguments(raw).get("a") for raw in packed}
    assert_maps(table, lambda col: arguments.argument_value(col, "a"), last_a)


def test_unpacks_very_long_argument_string(table):
    packed = ";".join(f"k{i % 30_000}:{i}" for i in range(40_000))
    assert_maps(
        table, arguments.unpack_arguments, {packed: arguments.parse_arguments(packed)}
    )


def test_deduplicate_names_is_case_insensitive():
    assert names.deduplicate_names(["a", "A", "a_1", "", "id"], taken=["ID"]) == [
        "a",
        "A_1",
        "a_1_1",
        "_1",
        "id_1",
    ]


@pytest.mark.parametrize("prepare", [lambda col: col, documents.quote_numbers])
def test_json_validation_is_strict(table, prepare):
    # Generate every short sequence of these tokens as synthetic input; most are malformed JSON.
    tokens = ["{", "}", "[", "]", ",", ":", '"a"', "1", "0", "-", ".5", " "]
    texts = {
        "".join(parts)
        for size in range(5)
        for parts in itertools.product(tokens, repeat=size)
    }
    texts |= {
        '{"a":1,"a":2}',
        '{"a":1} x',
        "{'a':1}",
        "{1:2}",
        '["\t"]',
        '1],"seal":0}',
        '{"a":[1e5,-0.0]}',
        "\ufeff[]",
    }

    def is_valid_json(raw):
        try:
            json.loads(raw)
        except ValueError:
            return False
        return True

    parsed_df = with_document(
        table("given string", *texts).repartition(4), prepare(F.col("given"))
    )
    assert {
        row[0] for row in parsed_df.dropna(subset="document").select("given").collect()
    } == set(filter(is_valid_json, texts))


def test_json_extractors_return_null_on_type_mismatch(table):
    def make_parser(extractor):
        return lambda col: extractor(documents.parse_document(col))

    assert_maps(
        table,
        make_parser(documents.integer_at),
        {"7": 7, '"7"': None, "7.5": None, "true": None, "9" * 30: None},
    )
    assert_maps(
        table,
        make_parser(documents.number_at),
        {"7": 7.0, "1e-3": 0.001, '"7"': None, "null": None, "[7]": None},
    )
    assert_maps(
        table,
        make_parser(documents.text_at),
        {'"007"': "007", '""': "", "7": None, "{}": None},
    )


def test_delimited_parsing_matches_csv_module(table):
    tokens = ["a", ",", '"', "\n", "\r\n", " "]
    texts = {
        "".join(parts)
        for size in range(5)
        for parts in itertools.product(tokens, repeat=size)
    }
    texts |= {
        'id,note\r\n1,"x,""y""\r\nz",\\\n\n2',
        "x" * 50_000 + ',"' + '""y' * 50_000 + '"',
    }
    cases = {
        raw: [record for record in csv.reader(io.StringIO(raw, newline="")) if record]
        for raw in texts
    }
    assert_maps(
        table,
        lambda col: F.transform(
            delimited.records(col), lambda record: delimited.fields(record)
        ),
        cases,
    )


def test_t_quantiles_match_published_tables(table):
    published = {
        1: 12.706204736,
        9: 2.262157163,
        30: 2.042272456,
        200: 1.971896224,
        500: 1.964719837,
        10**9: 1.959963987,
    }
    quantiles_df = table("degrees bigint", *published).select(
        "degrees", statistics.t_critical(F.col("degrees"))
    )
    assert dict(quantiles_df.collect()) == pytest.approx(published, abs=2e-9)


def test_row_hashes_distinguish_null_positions(table):
    df = table(
        "a string, b string",
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("x", ""),
        (None, None),
        ("", ""),
    )
    assert df.select(*row_hashes(df.schema)).distinct().count() == 6


def test_uniform_samples_with_different_seeds_are_uncorrelated(spark):
    samples_df = spark.range(20_000).select(
        *(
            deterministic_uniform(F.col("id"), seed).alias(f"s{seed}")
            for seed in (42, 43)
        )
    )
    mean, correlation = samples_df.agg(F.avg("s42"), F.corr("s42", "s43")).first()
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


def test_json_validation_is_strict_for_long_values(table):
    long_number = "7" * 2000
    # Synthetic suffixes that make the JSON malformed.
    malformed = [
        f"[{long_number}{suffix}"
        for suffix in (
            "",
            ",]",
            "] 1",
            "],[1]",
            ", 'a']",
            ", NaN]",
            ", 01]",
            ", tru, 1]",
        )
    ]
    input_df = table(
        "given string",
        f'{{"a": "{"x" * 21_000_000}", "b": 1}}',
        f'{{"a": {long_number}, "b": 2}}',
        *malformed,
    )
    parsed_df = with_document(input_df, F.col("given")).filter("document IS NOT NULL")
    assert sorted(
        row[0]
        for row in parsed_df.select(
            documents.integer_at(F.col("document"), "$.b")
        ).collect()
    ) == [1, 2]

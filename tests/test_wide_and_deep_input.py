"""Test that wide inputs keep all columns and a deeply nested JSON field does not affect sibling fields."""

import csv
import json

import pyarrow.parquet as pq

from ledgerline.feeds import properties
from ledgerline.feeds.queries import property_search_table
from ledgerline.markets.queries import track_coin_prices
from ledgerline.replication.merge import merge_verified_files
from tests.support import LANDING_SCHEMA, RESPONSE_SCHEMA, day, rows

# Synthetic inputs sized to exceed 1,000 field names and 1,000 nesting levels.
NAMES = [f"name{index:04}" for index in range(1101)]
DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100


def test_search_export_header_includes_every_key(table, tmp_path):
    body = json.dumps({"properties": [{name: "x"} for name in NAMES]})
    properties.export_search_results(
        table(RESPONSE_SCHEMA, (1, "property_search", "", day(1), body)), str(tmp_path)
    )
    (path,) = tmp_path.glob("*/*.csv")
    exported_rows = list(csv.DictReader(path.read_text().splitlines()))
    assert list(exported_rows[0]) == ["response_id", "entry_no", *NAMES]
    assert [name for record in exported_rows for name in NAMES if record[name]] == NAMES


def test_school_ratings_have_two_columns_per_grade(table, warehouse):
    grades = NAMES[:551]
    schools = [
        {"gradeRanges": grade, "greatSchoolsRating": 7, "parentRating": 4}
        for grade in grades
    ]
    body = json.dumps(
        {
            "payload": {
                "propertyId": 1,
                "schoolsAndDistrictsInfo": {"servingThisHomeSchools": schools},
            }
        }
    )
    properties.store_school_ratings(
        table(RESPONSE_SCHEMA, (1, "property", "", day(1), body)), warehouse
    )
    expected = {
        prefix + grade: rating
        for grade in grades
        for prefix, rating in (("g", 7), ("p", 4))
    }
    assert (
        warehouse.read("school_ratings").first().asDict()
        == {"property_id": 1} | expected
    )


def test_merged_table_includes_columns_from_all_headers(table, tmp_path):
    files = (
        (f"{start}.match", day(1), "\n".join([",".join(NAMES[start::2])] * 2))
        for start in (0, 1)
    )
    merge_verified_files(table(LANDING_SCHEMA, *files), str(tmp_path))
    (folder,) = tmp_path.iterdir()
    merged = pq.read_table(folder).sort_by("file_path").drop_columns("file_path")
    assert merged.column_names == NAMES
    assert [list(filter(None, record.values())) for record in merged.to_pylist()] == [
        NAMES[::2],
        NAMES[1::2],
    ]


def test_parses_prices_and_properties_with_deeply_nested_sibling_field(
    spark, table, folder_of
):
    folder = folder_of(
        api_responses=table(
            RESPONSE_SCHEMA,
            (
                1,
                "coin_price",
                "",
                day(1),
                f'{{"AAA": 1.5, "trace": {DEEPLY_NESTED_JSON}, "BBB": 2}}',
            ),
            (
                2,
                "property_search",
                "",
                day(1),
                f'{{"properties": [{{"id": 8}}, {{"id": 9}}], "trace": {DEEPLY_NESTED_JSON}}}',
            ),
        )
    )
    assert rows(track_coin_prices(spark, folder), "ticker", "price") == [
        ("AAA", 1.5),
        ("BBB", 2),
    ]
    assert rows(property_search_table(spark, folder), "entry_no", "property_id") == [
        (1, 8),
        (2, 9),
    ]

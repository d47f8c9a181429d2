import json
from collections import Counter
from hashlib import sha256

from ledgerline.feeds import addresses, forum, news, properties, queries
from tests.support import (
    EDGE_CASE_STRINGS,
    LANDING_SCHEMA,
    RESPONSE_SCHEMA,
    assert_same_rows,
    day,
    rows,
    read_stored_rows,
    values,
)


def make_responses(table, *bodies, first_id=1):
    texts = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return table(
        RESPONSE_SCHEMA,
        *(
            (key, "", f"request {key}", day(1), text)
            for key, text in enumerate(texts, first_id)
        ),
    )


def make_property_response(property_id, **sections):
    return {"payload": {"propertyId": property_id, **sections}}


def schools(*entries):
    return {
        "servingThisHomeSchools": [
            dict(zip(("gradeRanges", "greatSchoolsRating", "parentRating"), entry))
            for entry in entries
        ]
    }


def test_basic_info_overrides_address_info_even_when_null(table):
    public_records = {
        "addressInfo": {
            "street": "1 Way",
            "zip": "00101",
            "origin": "postal",
            "beds": 2,
            "city": 7,
        },
        "basicInfo": {
            "zip": None,
            "origin": "county",
            "baths": 2,
            "yearBuilt": "1944",
            "totalSqFt": 2**31,
        },
    }
    bodies = [
        make_property_response(1),
        make_property_response(1, publicRecordsInfo=public_records),
        make_property_response(2, publicRecordsInfo=None),
        make_property_response("3"),
        make_property_response(4.5),
    ]
    expected = [
        (1, "1 Way", None, None, None, "county", 2, 2.0, None, None),
        (2, *[None] * 9),
    ]
    assert rows(properties.attributes(make_responses(table, *bodies))) == expected


def test_refetched_property_replaces_all_child_rows(warehouse, table):
    events = '[{"price": 1.50e3, "mlsDescription": ""}, null]'
    history = (
        '{"payload": {"propertyId": 1, "propertyHistoryInfo": {"events": '
        + events
        + "}}}"
    )
    properties.upsert_property_tables(
        make_responses(table, history, make_property_response(2), "<html>"), warehouse
    )
    actual = rows(
        warehouse.read("property_transactions"),
        "property_id",
        "event_no",
        "price",
        "mls_description",
    )
    assert actual == [(1, 1, "1.50e3", ""), (1, 2, "NA", "NA"), (2, 0, None, None)]
    assert rows(warehouse.read("property_failures")) == [(3, "request 3")]

    properties.upsert_property_tables(
        make_responses(
            table,
            make_property_response(1, schoolsAndDistrictsInfo=schools(("K", 5, 4))),
            first_id=9,
        ),
        warehouse,
    )
    properties.upsert_property_tables(make_responses(table, history), warehouse)
    assert rows(warehouse.read("houses"), "property_id", "address") == [
        (1, "request 9"),
        (2, "request 2"),
    ]
    assert rows(warehouse.read("property_transactions"), "property_id", "event_no") == [
        (1, 0),
        (2, 0),
    ]
    assert rows(warehouse.read("property_schools")) == [(1, 5, 4), (2, None, None)]


def test_school_ratings_keep_last_school_per_grade_range(warehouse, table):
    school_info = schools(
        ("K to 5", 9, 9), (" k \t TO 5", 3), (None, 1, 1), ("7.5 only", 2, "high")
    )
    ratings_df = properties.store_school_ratings(
        make_responses(
            table, make_property_response(1, schoolsAndDistrictsInfo=school_info)
        ),
        warehouse,
    )
    assert ratings_df.first().asDict() == {
        "property_id": 1,
        "g7.5_only": 2,
        "gk_to_5": 3,
        "p7.5_only": None,
        "pk_to_5": None,
    }


def test_stored_school_ratings_match_json_module(spark, data_dir):
    expected = {}
    for response in sorted(
        read_stored_rows(data_dir, "api_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    ):
        try:
            payload = json.loads(response["body"] or "").get("payload", {})
        except ValueError:
            continue
        serving_schools = (payload.get("schoolsAndDistrictsInfo") or {}).get(
            "servingThisHomeSchools", []
        )
        by_grade = {
            "_".join((school.get("gradeRanges") or "").lower().split()): school
            for school in serving_schools
        }
        ratings = [
            by_grade.get(grade, {}).get(key)
            for grade in queries.GRADES
            for key in ("greatSchoolsRating", "parentRating")
        ]
        expected[payload.get("propertyId")] = (payload.get("propertyId"), *ratings)
    del expected[None]
    assert_same_rows(
        queries.property_school_ratings(spark, data_dir), expected.values()
    )


def test_search_export_has_one_column_per_json_key(table, tmp_path):
    pages = [
        {
            "properties": [
                {"beds": "two", "id": 1},
                None,
                {"pool": True, "latitude": 1, "longitude": 2.5},
            ]
        },
        {"properties": {}},
    ]
    results_df = properties.export_search_results(
        make_responses(table, *pages), str(tmp_path)
    )
    assert rows(results_df, "entry_no", "property_id", "beds") == [
        (1, 1, None),
        (2, None, None),
        (3, None, None),
    ]
    (export_path,) = tmp_path.glob("search-*/*.csv")
    assert export_path.read_text().splitlines()[:2] == [
        "response_id,entry_no,beds,id,latitude,longitude,pool",
        "1,1,two,1,,,",
    ]
    assert (
        properties.build_search_grid(
            properties.get_listed_locations(make_responses(table, *pages, *pages))
        ).count()
        == 81
    )


def test_parses_city_and_state(table):
    cases = {
        "1 Way, São  Tomé Falls QX 00101": ("São Tomé Falls", "QX"),
        "1 Way,QX": (None, "QX"),
        "1 Way, 00101 St.": (None, None),
        "1 Way,  Big  City , QX 00101": ("Big  City", "QX"),
        "1 Way, ,": (None, None),
        "1 Way, Rear, City, QX": (None, None),
        "1 Way": (None, None),
    }
    parsed = addresses.with_city_and_state(table("address string", *cases)).collect()
    assert {address: (city, state) for address, city, state in parsed} == cases


def test_address_resolution_uses_first_matching_rewrite(warehouse, table):
    requests = ["1 Way, 00101", "1 Way, City", "1 Way, 00101", "2 Way QX", "3 Way #4"]
    lookups_df = table("response_id bigint, request string", *enumerate(requests))
    landing_df = table(
        LANDING_SCHEMA,
        (
            "f",
            day(1),
            "1 Way, City 00101\r\n \t\n 2 Way QX 00101\n3 Way Unit 4\nNowhere",
        ),
    )
    matches = rows(
        addresses.resolve_and_store_addresses(landing_df, lookups_df, warehouse),
        "line_no",
        "method_no",
        "response_id",
    )
    assert matches == [(1, 1, 2), (3, 2, 3), (4, 3, 4), (5, None, None)]
    assert rows(warehouse.read("unmatched_addresses")) == [("f", 5, "Nowhere")]
    assert rows(warehouse.read("address_report")) == [(None, 3, 1), ("f", 3, 1)]


def test_match_report_counts_matched_and_unmatched_addresses(spark, data_dir):
    lines = rows(queries.resolve_addresses(spark, data_dir), "file_path", "method_no")
    counts = Counter(
        (file, method is None) for path, method in lines for file in (path, None)
    )
    expected = {(file, counts[file, False], counts[file, True]) for file, _ in counts}
    assert_same_rows(queries.address_match_report(spark, data_dir), expected)


def test_forum_export_resumes_and_preserves_text(table, tmp_path):
    def make_listing(*threads):
        return {"data": {"children": [{"data": thread} for thread in threads]}}

    first_page = make_listing(
        *(
            {"selftext": text, "created_utc": 17.9, "ups": 1.5, "title": 7}
            for text in EDGE_CASE_STRINGS
        )
    )
    exported_df = forum.export_threads(make_responses(table, first_page), str(tmp_path))
    expected = [
        (child_no, text and text.replace("|", ""), 17, None, None)
        for child_no, text in enumerate(EDGE_CASE_STRINGS, 1)
    ]
    assert (
        rows(exported_df, "child_no", "selftext", "created_utc", "ups", "title")
        == expected
    )

    exported_df = forum.export_threads(
        make_responses(table, first_page, make_listing(*[{}] * 1001)), str(tmp_path)
    )
    assert Counter(values(exported_df, "response_id")) == {
        1: len(EDGE_CASE_STRINGS),
        2: 1001,
    }
    assert len(list(tmp_path.glob("threads-*/*.csv"))) == 3


def test_article_upsert_keeps_latest_version_across_loads(warehouse, table):
    full_article = {
        "id": "a",
        "published": 86_400 * 19_723,
        "tags": [{"term": "b"}, {"term": "B"}, {}, {"term": "b"}],
        "authors": [{"name": "Z"}, None, {"name": "A"}, {"name": "Z"}],
        "summary": "x<p>one</p>\n<p>two</p>y",
    }
    newer_body = {
        "articles": [
            {"id": "a", "title": "overwritten"},
            full_article,
            {"id": None, "title": "é"},
            {"link": "dropped"},
        ]
    }
    news.upsert_articles(make_responses(table, newer_body, first_id=5), warehouse)
    articles_df = news.upsert_articles(
        make_responses(table, {"articles": [{"id": "a", "title": "older"}]}), warehouse
    )
    assert rows(articles_df) == [
        (sha256("é".encode()).hexdigest(), "é", None, [], [], "na", "na"),
        ("a", "na", day(1), ["B", "b"], ["Z", "A", "Z"], "one</p>\n<p>two", "na"),
    ]

import csv
import json
import os
import re
import time
from collections import defaultdict

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.oversized import split_json_array
from ledgerline.ingest import formats, json_files, queries
from ledgerline.ingest.json_files import JsonIngest, text_width
from ledgerline.ingest.typed_load import (
    RejectedRowError,
    load_declared_fields,
    load_with_rejects,
)
from ledgerline.operators import reshape
from ledgerline.sources.landing import read_folder, watch_folder
from tests.support import (
    LANDING_SCHEMA,
    RESPONSE_SCHEMA,
    SimulatedCrash,
    assert_maps,
    assert_same_rows,
    day,
    rows,
    crash_before_commit,
    read_stored_rows,
)

# Synthetic malformed and edge-case JSON.
EDGE_CASE_DOCUMENTS = (
    '[{"Price ($)": 1.50, "big": 1E+400, "on": true, "b": 1, "PRICE": -0.0, "B": null}][{"a/b": "none/[]{\\"\\u00e9"}]',
    '[{"a": 1, "a": 2}, "{\\"a\\": 1}", null, 7, [], {}, {"a": {}}, {"a": [1], "A": 1}, {"é": 1}, {"file_path": "x"}]',
    ' [ {"12" : "12", "\\u212a1": "x", "record_no": ""} ]\n',
    '{"z": [[], {"y": "a:", "x" : ":"}], "a": null, "z": false}',
    *(
        "",
        " ",
        "[]",
        "[][]",
        "[] []",
        '[{"a": 1}',
        '[{"a": 01}]',
        "[{'a': 1}]",
        '"text"',
        "7",
    ),
)
JSON_FRAGMENTS = (
    *"[[]]{},, ",
    '"a":',
    '"\\""',
    '"\\x"',
    "1",
    "01",
    "null",
    '{"b": [2]}',
)


class OrderedJsonObject(list):
    """A JSON object stored as key-value pairs in source order."""


class JsonNumber(str):
    """A JSON number preserved as its source text."""


def parsed(text):
    try:
        return json.loads(
            text or "",
            object_pairs_hook=OrderedJsonObject,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
        )
    except ValueError:
        return None


def record_cells(element):
    if (
        not isinstance(element, OrderedJsonObject)
        or not element
        or any(isinstance(value, list) for _, value in element)
    ):
        return None
    cells = {
        re.sub(r"\W", "", key, flags=re.A).lower(): value for key, value in element
    }
    return (
        None
        if "" in cells
        else {
            name: json.dumps(v) if isinstance(v, bool) else v
            for name, v in cells.items()
        }
    )


def dropped(data_dir, path_prefix):
    files = read_stored_rows(data_dir, "landing_files")
    return {
        file["file_path"]: file["file_text"]
        for file in files
        if file["file_path"].startswith(path_prefix)
    }


def parse_trade_files(data_dir):
    """Map each trade file to its records' cells (None for a rejected record), or to None if it is not a JSON array."""
    arrays = {
        path: parsed(text.replace("][", ","))
        for path, text in dropped(data_dir, "trades/").items()
    }
    return {
        path: list(map(record_cells, array)) if type(array) is list else None
        for path, array in arrays.items()
    }


@pytest.fixture(params=["stored", "odd"])
def any_dir(request, data_dir, table, folder_of):
    if request.param == "stored":
        return data_dir
    return folder_of(
        landing_files=table(
            LANDING_SCHEMA,
            *(
                (f"trades/{n} .json", day(1), text)
                for n, text in enumerate(EDGE_CASE_DOCUMENTS)
            ),
        ),
        api_responses=table(
            RESPONSE_SCHEMA,
            *(
                (n, "", "", day(1), text)
                for n, text in enumerate([*EDGE_CASE_DOCUMENTS, None])
            ),
        ),
    )


def test_ingested_cells_match_json_module(spark, any_dir):
    expected = [
        (
            path,
            record_no,
            name,
            re.sub(
                r"none|\[\]|/", lambda match: "" if match[0] == "/" else "NONE", value
            ),
        )
        for path, records in parse_trade_files(any_dir).items()
        for record_no, cells in enumerate(records or (), 1)
        for name, value in (cells or {}).items()
        if value is not None
    ]
    assert_same_rows(queries.ingest_json_folder(spark, any_dir), expected)


def test_file_report_matches_json_module(spark, any_dir):
    texts, report = dropped(any_dir, "trades/"), []
    for path, records in parse_trade_files(any_dir).items():
        outcome = (
            "processed"
            if records is not None
            else "unreadable" if texts[path] else "empty"
        )
        report.append(
            (path, outcome, sum(map(bool, records or ())), (records or []).count(None))
        )
    totals = [sum(row[index] for row in report) for index in (2, 3)]
    assert_same_rows(
        queries.ingest_file_report(spark, any_dir), [(*row, *totals) for row in report]
    )


def test_column_lengths_match_json_module(spark, any_dir):
    lengths_by_column = defaultdict(list)
    for cells in (
        cells
        for records in parse_trade_files(any_dir).values()
        for cells in records or ()
        if cells
    ):
        for name, value in cells.items():
            lengths_by_column[name] += [] if value is None else [len(value)]
    expected = [
        (name, len(lengths), max(lengths, default=None))
        for name, lengths in lengths_by_column.items()
    ]
    assert_same_rows(
        queries.infer_column_widths(spark, any_dir).drop("width"), expected
    )


def test_text_width_adds_headroom(table):
    widths = {
        None: 20,
        0: 40,
        20: 40,
        21: 45,
        30: 45,
        99: 150,
        100: 150,
        130: 300,
        1999: 3000,
        2000: 4000,
    }
    assert_maps(table, text_width, widths, "int")


def test_flattened_documents_match_recursive_traversal(spark, any_dir):
    def flatten(value):
        if isinstance(value, OrderedJsonObject):
            return [
                token
                for key, child in value
                for token in [("key", key, None), *flatten(child)]
            ]
        if isinstance(value, list):
            return [token for child in value for token in flatten(child)]
        if isinstance(value, str):
            return [
                (
                    ("number", None, float(value))
                    if isinstance(value, JsonNumber)
                    else ("string", value, None)
                )
            ]
        return [
            (
                ("null", None, None)
                if value is None
                else ("boolean", json.dumps(value), None)
            )
        ]

    documents = {
        record["response_id"]: parsed(record["body"])
        for record in read_stored_rows(any_dir, "api_responses")
    }
    expected = [
        (response_id, token_no, *token)
        for response_id, document in documents.items()
        if isinstance(document, list)
        for token_no, token in enumerate(flatten(document), 1)
    ]
    assert_same_rows(queries.flatten_json_documents(spark, any_dir), expected)


def test_load_is_idempotent_and_retries_repaired_files(warehouse, table, monkeypatch):
    ingest = JsonIngest(warehouse, "t")
    valid_file = ("a", day(1), '[{"x": 1}, 1.5]')
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        ingest.load(table(LANDING_SCHEMA, valid_file))
    for _ in range(2):
        ingest.load(
            table(LANDING_SCHEMA, valid_file, ("b", day(1), '[{"y"'), ("c", day(1), ""))
        )
    assert rows(warehouse.read("t_ledger")) == [("a", 1, 1)]
    ingest.load(table(LANDING_SCHEMA, valid_file, ("b", day(2), '[{"y": 2}]')))
    assert rows(ingest.read()) == [("a", 1, "1", None), ("b", 1, None, "2")]
    rejects = rows(warehouse.read("t_rejects"), "file_path", "reason", "rejected")
    assert rejects == [("a", "not_an_object", "1.5"), ("b", "unreadable_file", None)]


def test_landing_folder_is_ingested_incrementally(spark, warehouse, tmp_path):
    ingest = JsonIngest(warehouse, "t")
    root = tmp_path / "drop"
    for month in ("01", "02"):
        (root / month).mkdir(parents=True)
        (root / month / "batch 1.json").write_text(json.dumps([{"Month": month}]))
        ingest.consumer().catch_up(watch_folder(spark, str(root)))
    ingest.load(read_folder(spark, str(root)))
    assert rows(ingest.cells()) == [
        ("01/batch 1.json", 1, "month", "01"),
        ("02/batch 1.json", 1, "month", "02"),
    ]


def test_late_and_hidden_files_are_loaded_once(spark, warehouse, tmp_path, monkeypatch):
    ingest = JsonIngest(warehouse, "t")
    root = tmp_path / "drop"
    (root / ".staging" / "a b").mkdir(parents=True)
    names = [
        "first.json",
        "month old.json",
        "_under.json",
        "_a=1.json",
        ".staging/a b/deep.json",
    ]
    for name in names:
        (root / name).write_text('[{"k": 1}]')
        if name == "first.json":
            ingest.load_folder(str(root))
    os.utime(root / "month old.json", (time.time() - 30 * 86_400,) * 2)
    ingest.load_folder(str(root))
    monkeypatch.setattr(
        json_files,
        "read_listed",
        lambda _: pytest.fail("a loaded file was opened again"),
    )
    ingest.load_folder(str(root))
    expected = [(name,) for name in sorted(names)]
    assert (
        rows(ingest.cells(), "file_path")
        == rows(read_folder(spark, str(root)), "file_path")
        == expected
    )


def test_loads_valid_json_exceeding_parser_limits(warehouse, table):
    long_string = "x" * 21_000_000
    nested_array = "[" * 1100 + "1" + "]" * 1100
    texts = {
        "long": f'[{{"a": "\\n{long_string}"}}, {{"a": 1.50}}]',
        "deep": f'[{{"a": {nested_array}}}, {nested_array}, {{"a": {"7" * 2000}}}, {{"{"k" * 60_000}": 1}}]',
        "cut": f'[{{"a": {nested_array}}}',
    }
    landing_df = table(
        LANDING_SCHEMA, *((name, day(1), text) for name, text in texts.items())
    )
    ingest = JsonIngest(warehouse, "t")
    ingest.load(landing_df)
    lengths_df = ingest.cells().select("file_path", "record_no", F.length("cell_value"))
    assert rows(lengths_df) == [
        ("deep", 3, 2000),
        ("long", 1, 21_000_001),
        ("long", 2, 4),
    ]
    expected_reasons = [
        "unreadable_file",
        "nested_value",
        "not_an_object",
        "key_too_long",
    ]
    assert [
        row[-1]
        for row in rows(warehouse.read("t_rejects"), "file_path", "record_no", "reason")
    ] == expected_reasons

    tokens_by_file = reshape.flatten_json(landing_df, "file_text").groupBy("file_path")
    assert rows(tokens_by_file.agg(F.count("*"), F.max(F.length("text_value")))) == [
        ("deep", 7, 60_000),
        ("long", 4, 21_000_001),
    ]
    assert rows(formats.detect_formats(landing_df), "file_format") == [
        (None,),
        ("json",),
        ("json",),
    ]
    records_df = formats.read_detected(landing_df.filter("file_path = 'deep'")).select(
        "record_no", F.map_keys("cells")
    )
    assert [name for _, (name,) in rows(records_df)] == [
        "beyond_parser_limits",
        "value",
        "a",
        "beyond_parser_limits",
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS)).map("".join))
def test_split_json_array_matches_json_module(array_body):
    elements = split_json_array(f"[{array_body}]")
    assert (None if elements is None else list(map(parsed, elements))) == parsed(
        f"[{array_body}]"
    )


def test_wide_schema_file_loads_alongside_other_files(warehouse, table):
    ingest = JsonIngest(warehouse, "t")
    wide_record = {f"id{i}": str(i) for i in range(10_001)}
    ingest.load(
        table(
            LANDING_SCHEMA,
            ("a", day(1), '[{"x": 1}, {"x": 2}]'),
            ("wide", day(1), json.dumps([wide_record])),
        )
    )
    ingest.load(table(LANDING_SCHEMA, ("b", day(1), '[{"x": 3, "y": 4}]')))
    other_cells = [
        ("a", 1, "x", "1"),
        ("a", 2, "x", "2"),
        ("b", 1, "x", "3"),
        ("b", 1, "y", "4"),
    ]
    assert_same_rows(
        ingest.cells(),
        [*other_cells, *(("wide", 1, *cell) for cell in wide_record.items())],
    )
    wide_df = ingest.read()
    assert wide_df.columns == ["file-path", "record-no", *sorted(wide_record), "x", "y"]
    assert rows(wide_df, "id10000", "y") == [
        (None, None),
        (None, None),
        (None, "4"),
        ("10000", None),
    ]


def test_read_detected_preserves_raw_values(table):
    texts = [
        f'{{"price": 1.50, "id": {"9" * 41}, "in": [1.0]}}',
        "[[1,2.0],3,null]",
        "a,b\n1,2,3\n4",
    ]
    records_df = formats.read_detected(
        table(LANDING_SCHEMA, *((str(i), day(1), text) for i, text in enumerate(texts)))
    )
    assert [row[-1] for row in rows(records_df)] == [
        {"price": "1.50", "id": "9" * 41, "in": "[1.0]"},
        *({"value": "[1,2.0]"}, {"value": "3"}, {"value": None}),
        *({"a": "1", "b": "2", "field3": "3"}, {"a": "4", "b": None}),
    ]


def test_detects_file_format_from_content(table):
    files = {
        "a.CSV": (' [{"k": 1}][{"k": "x"}]', "csv", "json", True),
        "b.d/plain": ("k: a, b\r\n\nn_1: 2", None, "yaml", True),
        "c.json": ('k;n\n"a;b";2\n', "json", "csv", True),
        "d.": ('[{"k": 1},', "", None, False),
        "e.yaml": ("k: 1\n\r\n", "yaml", None, False),
        "f.json": ("{}" + " " * 19, "json", "json", False),
        "g.txt": ("", "txt", None, False),
    }
    landing_df = table(
        LANDING_SCHEMA, *((path, day(1), text) for path, (text, *_) in files.items())
    )
    actual = rows(
        formats.detect_formats(landing_df),
        "file_path",
        "suffix",
        "file_format",
        "accepted",
    )
    assert actual == [(path, *expected) for path, (_, *expected) in files.items()]
    expected_records = [
        {"k": "1"},
        {"k": "x"},
        {"k": "a, b", "n_1": "2"},
        {"k": "a;b", "n": "2"},
    ]
    assert [
        row[-1] for row in rows(formats.read_detected(landing_df))
    ] == expected_records


def test_inbox_records_match_reference_parsers(spark, data_dir):
    readers = {
        "json": lambda text: json.loads(
            text.replace("][", ",") if text.startswith("[") else f"[{text}]"
        ),
        "yaml": lambda text: [yaml.load(text, yaml.BaseLoader)],
        "csv": lambda text: csv.DictReader(text.splitlines()),
    }
    texts = dropped(data_dir, "inbox/")
    detected_df = queries.detect_file_formats(spark, data_dir).filter("accepted")
    expected = [
        (path, file_format, record_no, *cell)
        for path, file_format in rows(detected_df, "file_path", "file_format")
        if path in texts
        for record_no, record in enumerate(readers[file_format](texts[path]), 1)
        for cell in record.items()
    ]
    assert_same_rows(queries.read_inbox_records(spark, data_dir), expected)


def test_declared_fields_are_mapped_by_position(warehouse, table):
    landing_df = table(
        LANDING_SCHEMA,
        ("f", day(1), '\ufeffa;b\r\n 1.624 ;"x;""y"""\r\n\r\n;\nshort\n1;2;3'),
        ("g", day(1), "\n1;2"),
    )
    result = load_declared_fields(landing_df, warehouse, "t", ["a", "b"], ";")
    assert rows(result.loaded) == [
        ("f", "", ""),
        ("f", " 1.624 ", 'x;"y"'),
        ("g", "1", "2"),
    ]
    rejects = rows(warehouse.read("t_rejects"), "line_no", "line", "reject_reason")
    assert rejects == [(5, "short", "too_few_fields"), (6, "1;2;3", "too_many_fields")]


def test_forecast_records_match_csv_module(spark, data_dir):
    expected = [
        (path, *record)
        for path, text in dropped(data_dir, "forecast/").items()
        for record in csv.reader(text.splitlines()[1:], delimiter=";")
        if len(record) == 12
    ]
    assert_same_rows(queries.load_forecast_files(spark, data_dir), expected)


def test_strict_load_raises_on_rejected_row(warehouse, table):
    rules = (
        {"number": F.col("text").try_cast("int")},
        {"not_a_number": F.col("typed.number").isNull()},
    )
    with pytest.raises(RejectedRowError, match="not_a_number"):
        load_with_rejects(
            table("text string", "1", " x "), warehouse, "t", *rules, strict=True
        )
    assert warehouse.table_names() == []
    load_with_rejects(table("text string", "1", " x "), warehouse, "t", *rules)
    assert (rows(warehouse.read("t")), rows(warehouse.read("t_rejects"))) == (
        [(1,)],
        [(" x ", "not_a_number")],
    )

import csv
import gzip
import io
import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.key_ranges import KeyRanges
from ledgerline.plans.replication_jobs import (
    history_jobs,
    replication_jobs,
    store_replication_jobs,
)
from ledgerline.replication import queries
from ledgerline.replication.backfill import Backfill, RangeMismatch
from ledgerline.replication.bulk_load import bulk_load
from ledgerline.replication.extract import VerifiedExtract
from ledgerline.replication.jobs import Job, run_job, run_jobs
from ledgerline.replication.marks import filter_by_watermark
from ledgerline.replication.merge import merge_verified_files
from ledgerline.replication.replicate import replicate, set_watermark, get_watermark
from ledgerline.replication.settings import ReplicationSettings
from ledgerline.replication.unchanged import ShardedTable
from ledgerline.sources.systems import ParquetFolder
from ledgerline.sources.tables import load_table
from tests.support import (
    EDGE_CASE_STRINGS,
    LANDING_SCHEMA,
    SimulatedCrash,
    assert_same_rows,
    day,
    get_query_plan,
    rows,
    crash_before_commit,
    read_stored_rows,
    values,
)

TRIPS_SCHEMA = (
    "id bigint, note string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
TIMESTAMP_WATERMARK_SETTINGS = ReplicationSettings(
    "copy", mark_columns=("created_at", "updated_at")
)
PRIMARY_KEY_WATERMARK_SETTINGS = ReplicationSettings(
    "copy", mark_columns=("id",), mark_kind="primary_key", large=True
)


@pytest.fixture
def loaded(warehouse, table):
    """Return a warehouse whose target has a day 3 watermark, a duplicate id and an id deleted from the source."""
    existing_rows = [
        (1, "old", day(1), None),
        (2, "old", day(1), None),
        (2, "older", day(1), None),
        (9, "gone", day(1), None),
    ]
    with warehouse.transaction() as txn:
        txn.replace("copy", table(TRIPS_SCHEMA, *existing_rows))
    set_watermark(warehouse, "copy", str(day(3)))
    return warehouse


@pytest.fixture
def source(table):
    return table(
        TRIPS_SCHEMA,
        (1, "unnoticed", day(1), day(2)),
        (2, "new", None, day(3)),
        (3, "new", day(5), day(7)),
    )


def test_initial_load_copies_all_rows_unchanged(warehouse, table):
    source_df = table(
        TRIPS_SCHEMA,
        *((i, text, day(1), None) for i, text in enumerate(EDGE_CASE_STRINGS))
    )
    result = replicate(
        source_df.withColumn("phone", F.lit("x")),
        warehouse,
        replace(TIMESTAMP_WATERMARK_SETTINGS, denied_columns=("phone",)),
    )
    assert rows(warehouse.read("copy")) == rows(source_df)
    assert (result.passed, get_watermark(warehouse, "copy")) == (True, str(day(1)))


def test_timestamp_watermark_is_inclusive_and_advances_to_lowest_column_max(
    loaded, source
):
    result = replicate(
        source, loaded, replace(TIMESTAMP_WATERMARK_SETTINGS, exact_match=False)
    )
    assert rows(loaded.read("copy"), "id", "note") == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (9, "gone"),
    ]
    assert (result.source_rows, result.checked_rows, get_watermark(loaded, "copy")) == (
        3,
        4,
        str(day(5)),
    )


def test_failed_validation_keeps_watermark_and_rerun_is_idempotent(loaded, source):
    for _ in range(2):
        assert not replicate(source, loaded, TIMESTAMP_WATERMARK_SETTINGS).passed
        assert (values(loaded.read("copy"), "id"), get_watermark(loaded, "copy")) == (
            [1, 2, 3, 9],
            str(day(3)),
        )


def test_interrupted_full_load_leaves_target_unchanged(loaded, source, monkeypatch):
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        replicate(source, loaded, replace(TIMESTAMP_WATERMARK_SETTINGS, mode="full"))
    assert values(loaded.read("copy"), "id") == [1, 2, 2, 9]
    assert replicate(
        source, loaded, replace(TIMESTAMP_WATERMARK_SETTINGS, mode="full")
    ).passed
    assert (rows(loaded.read("copy")), get_watermark(loaded, "copy")) == (
        rows(source),
        str(day(3)),
    )


def test_full_load_of_empty_source_truncates_target(loaded, table):
    assert replicate(
        table(TRIPS_SCHEMA), loaded, replace(TIMESTAMP_WATERMARK_SETTINGS, mode="full")
    ).passed
    assert loaded.read("copy").count() == 0


def test_primary_key_watermark_is_exclusive(loaded, table):
    set_watermark(loaded, "copy", "9")
    source_df = table(TRIPS_SCHEMA, (9, "changed", None, None), (10, "new", None, None))
    assert [
        replicate(source_df, loaded, PRIMARY_KEY_WATERMARK_SETTINGS).checked_rows
        for _ in range(2)
    ] == [1, 0]
    assert rows(loaded.read("copy"), "id", "note")[-2:] == [(9, "gone"), (10, "new")]
    assert get_watermark(loaded, "copy") == "10"


def test_primary_key_watermark_rejects_multiple_columns():
    with pytest.raises(ValueError, match="only one column"):
        replace(PRIMARY_KEY_WATERMARK_SETTINGS, mark_columns=("id", "rider_id"))


def test_watermark_filter_is_pushed_down(spark, data_dir, capsys):
    extract_df = filter_by_watermark(
        load_table(spark, data_dir, "trips"),
        PRIMARY_KEY_WATERMARK_SETTINGS,
        "5000000100",
    )
    assert "GreaterThan(id,5000000100)" in get_query_plan(extract_df, capsys)


def test_unchanged_extract_is_skipped(warehouse, source):
    settings = replace(TIMESTAMP_WATERMARK_SETTINGS, mode="full", skip_unchanged=True)
    extracts = [source, source.orderBy(F.desc("id")), source.filter("id > 1")]
    assert [
        replicate(extract_df, warehouse, settings).applied for extract_df in extracts
    ] == [True, False, True]
    assert values(warehouse.read("copy"), "id") == [2, 3]


def test_only_changed_shards_are_loaded(warehouse, table):
    def make_extract(*records):
        return table("table_name string, note string", *records)

    sharded_table = ShardedTable(warehouse, "days")
    sharded_table.refresh(
        make_extract(("same", "x"), ("same", "x"), ("altered", None), ("dropped", "x"))
    )
    original_files = sharded_table.read("same").inputFiles()
    current_df = make_extract(("same", "x"), ("altered", ""), ("new", "x"))
    expected_report = [
        ("altered", 1, 1, "loaded"),
        ("dropped", 1, 0, "loaded"),
        ("new", 0, 1, "loaded"),
        ("same", 2, 1, "skipped"),
    ]
    assert rows(sharded_table.refresh(current_df)) == expected_report
    assert set(values(sharded_table.refresh(current_df), "action")) == {"skipped"}
    assert (
        rows(sharded_table.read("altered")),
        sharded_table.read("same").inputFiles(),
    ) == ([("",)], original_files)


def test_failed_job_does_not_block_other_jobs(spark, warehouse, source, folder_of):
    systems = {
        "source": ParquetFolder(spark, folder_of(trips=source)),
        "warehouse": warehouse,
    }
    jobs = [
        Job("missing", "source_object:nowhere"),
        Job("denied", "source_object:trips;target_object:never;blacklist_cols:id"),
        Job(
            "fine",
            "source_object:trips;timestamp_col:created_at, updated_at",
            '{"highwatermark": "not available"}',
        ),
    ]
    results = rows(
        run_jobs(jobs, systems, warehouse),
        "job_name",
        "status",
        "checked_rows",
        "system_parameter",
    )
    watermark_json = json.dumps({"highwatermark": str(day(5))})
    assert results == [
        ("denied", "FAIL", None, None),
        ("fine", "DONE", 3, watermark_json),
        ("missing", "FAIL", None, None),
    ]
    assert warehouse.table_names() == ["job_results", "stage_trips", "trips"]


def test_generated_jobs_can_be_run(spark, warehouse, table, source, folder_of):
    catalog_df = table(
        "system_name string, tbl_name string, col_name string, ordinal_position int, data_type string",
        ("source", "trips", "updated_at", 2, "date"),
        ("source", "trips", "id", 1, "integer"),
        ("source", "tokens", "token", 1, "uuid"),
    )
    jobs_df = store_replication_jobs(
        replication_jobs(catalog_df, "source", "warehouse"), warehouse
    )
    assert rows(jobs_df, "tbl_name", "target_columns") == [
        ("tokens", None),
        ("trips", ["id bigint", "updated_at timestamp"]),
    ]
    assert rows(warehouse.read("unmapped_tables")) == [("tokens", ["uuid"])]
    tokens_df = table("token string", "a", None, "")
    systems = {
        "source": ParquetFolder(spark, folder_of(trips=source, tokens=tokens_df)),
        "warehouse": warehouse,
    }
    assert [
        run_job(Job(*job), systems).status
        for job in rows(jobs_df, "tbl_name", "job_argument")
    ] == ["DONE", "DONE"]
    assert rows(warehouse.read("tokens")) == rows(tokens_df)


def test_history_jobs_cover_entire_table(spark, warehouse, source, folder_of):
    systems = {
        "source": ParquetFolder(spark, folder_of(trips=source)),
        "warehouse": warehouse,
    }
    jobs_df = history_jobs(
        source, "trips", KeyRanges.covering(source, "id", width=2), denied=()
    )
    jobs = [
        Job(*job)
        for job in rows(jobs_df, "job_name", "job_argument", "system_parameter")
    ]
    assert rows(run_jobs(jobs, systems, warehouse), "status", "checked_rows") == [
        ("DONE", 1),
        ("DONE", 2),
    ]
    assert rows(warehouse.read("trips")) == rows(source)


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([7], [(7, 7, 1)]),
        ([-3, 6, 7, 27], [(-3, 6, 2), (7, 16, 1), (27, 27, 1)]),
        (
            [-(2**63), 2**63 - 1],
            [(-(2**63), -(2**63) + 9, 1), (2**63 - 6, 2**63 - 1, 1)],
        ),
        ([], []),
    ],
)
def test_each_key_belongs_to_exactly_one_range(table, keys, expected):
    df = table("id bigint", *keys)
    assert (
        rows(
            KeyRanges.covering(df, "id", width=10).plan(df),
            "range_lo",
            "range_hi",
            "row_count",
        )
        == expected
    )


def test_backfill_resumes_after_crash(spark, warehouse, monkeypatch):
    source_df = spark.range(0, 100, 3)
    initial_backfill = Backfill(source_df, warehouse, "history", "id", width=20)
    crash_before_commit(monkeypatch, 2)
    with pytest.raises(SimulatedCrash):
        initial_backfill.run(ranges_per_wave=2)
    assert values(warehouse.read("history"), "id") == list(range(0, 40, 3))
    assert [
        Backfill(source_df, warehouse, "history", "id").run(ranges_per_wave=1)
        for _ in range(2)
    ] == [3, 0]
    assert values(warehouse.read("history"), "id") == list(range(0, 100, 3))


def test_backfill_rejects_range_when_row_count_differs_from_plan(spark, warehouse):
    Backfill(spark.range(30), warehouse, "history", "id", width=10)
    backfill = Backfill(spark.range(30).filter("id <> 15"), warehouse, "history", "id")
    with pytest.raises(RangeMismatch, match="10 to 19"):
        backfill.run()
    assert warehouse.read("history").count() == 0
    backfill.replan()
    backfill.run()
    assert (
        warehouse.read("history_finished").count(),
        warehouse.read("history").count(),
    ) == (3, 29)


def test_extract_rewrites_only_corrupted_range(table, tmp_path):
    source_df = table("id bigint, note string", *enumerate(EDGE_CASE_STRINGS))
    folder = VerifiedExtract.start(source_df, str(tmp_path), "trips", "id", width=10)
    assert values(
        VerifiedExtract(source_df, folder).run(ranges_per_wave=2), "file_rows"
    ) == [2, 10, 10]

    (corrupted_file,) = Path(folder).glob("wave-*/key_range=trips_10_19/*.csv")
    corrupted_file.write_text("")
    extract = VerifiedExtract(source_df, folder)
    assert rows(extract.recheck(), "range_lo", "verdict") == [
        (0, "match"),
        (10, "notmatch"),
        (20, "match"),
    ]
    assert values(extract.run(), "verdict") == ["match"] * 3
    extract.run()
    written_ranges = sorted(
        path.name.removeprefix("key_range=")
        for path in Path(folder).glob("wave-*/key_range=*")
    )
    assert written_ranges == ["trips_0_9", "trips_10_19", "trips_10_19", "trips_20_21"]
    assert VerifiedExtract.start(source_df, str(tmp_path), "trips", "id") != folder


def test_interrupted_extract_keeps_completed_batches(spark, tmp_path, monkeypatch):
    source_df = spark.range(30).withColumn("note", F.lit("x"))
    extract = VerifiedExtract(
        source_df,
        VerifiedExtract.start(source_df, str(tmp_path), "trips", "id", width=10),
    )
    crash_before_commit(monkeypatch, 2)
    with pytest.raises(SimulatedCrash):
        extract.run(ranges_per_wave=2)
    assert values(extract.pending(), "range_lo") == [20]
    assert values(extract.run(), "file_rows") == [10, 10, 10]


def test_extract_recounts_range_changed_since_planning(spark, tmp_path):
    original_df = spark.range(20).withColumn("note", F.lit("x"))
    folder = VerifiedExtract.start(original_df, str(tmp_path), "trips", "id", width=10)
    extract = VerifiedExtract(original_df.filter("id != 15"), folder)
    report_columns = ("range_lo", "table_rows", "file_rows", "verdict")
    assert rows(extract.run(attempts=1), *report_columns) == [
        (0, 10, 10, "match"),
        (10, 10, 9, "notmatch"),
    ]
    assert rows(extract.run(attempts=1), *report_columns) == [
        (0, 10, 10, "match"),
        (10, 9, 9, "match"),
    ]


def test_empty_table_produces_empty_extract(table, tmp_path):
    source_df = table(TRIPS_SCHEMA)
    assert (
        rows(
            VerifiedExtract(
                source_df,
                VerifiedExtract.start(source_df, str(tmp_path), "trips", "id"),
            ).run()
        )
        == []
    )


def test_merged_extracts_contain_union_of_columns(table, tmp_path):
    landing_df = table(
        LANDING_SCHEMA,
        ("a.match", day(1), '\ufeffid,note\r\n1,"x\r\n""y"""\r\n\r\n2\r\n3,NULL,extra'),
        ("b.match", day(1), "\nNote,id,file_path\n a ,,p\n"),
        ("c.match", day(1), ""),
        ("d.notmatch", day(1), "other\n1"),
    )
    merged_df = merge_verified_files(landing_df, str(tmp_path), first=["id", "note"])
    assert merged_df.columns == ["file_path", "id", "note", "Note_1", "file_path_1"]
    assert [row[1:] for row in rows(merged_df)] == [
        ("1", 'x\r\n"y"', None, None),
        ("2", None, None, None),
        ("3", "NULL", None, None),
        (None, None, " a ", "p"),
    ]
    merge_verified_files(landing_df, str(tmp_path))
    assert len(list(tmp_path.glob("merge-*"))) == 2


def test_merged_extracts_match_csv_module(spark, data_dir):
    expected = [
        (
            file["file_path"],
            *(record.get(name) or None for name in queries.EXTRACT_COLUMNS),
        )
        for file in read_stored_rows(data_dir, "landing_files")
        if file["file_path"].startswith("extracts/")
        and file["file_path"].endswith(".match")
        for record in csv.DictReader(io.StringIO(file["file_text"], newline=""))
    ]
    assert_same_rows(queries.merge_extract_files(spark, data_dir), expected)


def test_bulk_load_replaces_staging_table_atomically(warehouse, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "a.csv.gz").write_bytes(
        gzip.compress(b"n;t;at\n1;' a;''b''';31/12/2023 23:59\n2;'';\n")
    )
    format_options = {"delimiter": ";", "quote": "'", "time_format": "dd/MM/yyyy HH:mm"}
    settings = {
        "folder": str(folder),
        "stage_object": "stage",
        "columns": "id int, note string, at timestamp_ntz",
        **format_options,
    }
    expected = [(1, " a;'b'", datetime(2023, 12, 31, 23, 59)), (2, "", None)]
    assert [rows(bulk_load(warehouse, settings)) for _ in range(2)] == [
        expected,
        expected,
    ]

    (folder / "b.csv.gz").write_bytes(gzip.compress(b"n;t;at\nthree;;\n"))
    with pytest.raises(Exception, match="b.csv.gz"):
        bulk_load(warehouse, settings)
    assert rows(warehouse.read("stage")) == expected

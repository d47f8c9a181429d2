import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.sources import files, landing
from ledgerline.sources.delimited import DelimitedFormat
from ledgerline.sources.systems import FileFolder, JdbcDatabase, open_systems
from ledgerline.sources.warehouse import (
    CommitConflictError,
    Warehouse,
    _prune_by_key_ranges,
)
from tests.support import (
    EDGE_CASE_STRINGS,
    SimulatedCrash,
    assert_same_rows,
    get_query_plan,
    rows,
    values,
)

ID_NOTE_SCHEMA = "id int, note string"


def list_commit_files(warehouse):
    return sorted(Path(warehouse.root.removeprefix("file:"), "commits").glob("*.json"))


def test_work_folder_uses_cluster_checkpoint_dir():
    def make_fake_session(folder):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: folder and f"{folder}run-7"
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": folder}
        )

    assert session.new_work_folder(
        make_fake_session("hdfs://shared/"), "job"
    ).startswith("hdfs://shared/run-7/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_work_folder(make_fake_session(None), "job")


def test_stored_dataframes_are_written_under_checkpoint_dir(spark):
    (file,) = session.stored(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert (
        file.split("/")[-3] == spark.sparkContext.getCheckpointDir().rpartition("/")[2]
    )


@pytest.mark.parametrize(
    "layout",
    [DelimitedFormat(), DelimitedFormat("|", "'", header_lines=0, compression="gzip")],
)
def test_delimited_files_round_trip_edge_case_strings(spark, table, tmp_path, layout):
    records = [
        (text, i, text) for i, text in enumerate([*EDGE_CASE_STRINGS, "x" * 100_000])
    ] + [(None, None, None)]
    df = table("first string, number int, last string", *records)
    layout.write(df, str(tmp_path / "out"))
    assert_same_rows(layout.read(spark, str(tmp_path / "out"), df.schema), records)


def test_delimited_files_round_trip_typed_values(spark, table, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    records = [
        (number, Decimal("-0.10"), timestamp, date(1, 1, 1))
        for number in (0.1, 1e300, float("nan"), float("-inf"))
    ]
    df = table(
        "number double, fare decimal(10,2), at timestamp_ntz, day date", *records
    )
    DelimitedFormat().write(df, str(tmp_path / "out"))
    assert_same_rows(
        DelimitedFormat().read(spark, str(tmp_path / "out"), df.schema), records
    )


def test_delimited_files_round_trip_timestamps_in_dst_overlap(spark, tmp_path, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    df = spark.range(2).select(
        "id", F.timestamp_seconds(F.col("id") * 3600 + 1_730_611_800).alias("at")
    )
    DelimitedFormat().write(df, str(tmp_path / "out"))
    assert df.exceptAll(
        DelimitedFormat().read(spark, str(tmp_path / "out"), df.schema)
    ).isEmpty()


def test_delimited_files_round_trip_nested_and_binary_values(spark, table, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    records = [
        (['"a",\n', None], [("k", None)], {"at": timestamp}, b"\x00\xff"),
        ([], [], {}, b""),
        (None,) * 4,
    ]
    df = table(
        "list array<string>, pairs map<string,int>, part struct<at: timestamp_ntz>, raw binary",
        *records,
    )
    DelimitedFormat().write(df, str(tmp_path / "out"))
    assert rows(
        DelimitedFormat().read(spark, str(tmp_path / "out"), df.schema)
    ) == rows(df)


def test_multiline_header_is_skipped_in_each_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            f'Nightly export\nid,note\n1,"{name}\n"\n'
        )
    layout = DelimitedFormat(header_lines=2)
    assert rows(layout.read(spark, str(tmp_path), ID_NOTE_SCHEMA)) == [
        (1, "a\n"),
        (1, "b\n"),
    ]
    (tmp_path / "c.csv").write_text("Nightly export\nid,note\none,c\n")
    assert (
        len(rows(layout.read(spark, str(tmp_path), ID_NOTE_SCHEMA, strict=False))) == 2
    )
    with pytest.raises(Exception, match="c.csv: one,c"):
        layout.read(spark, str(tmp_path), ID_NOTE_SCHEMA).collect()


def test_file_format_is_inferred_from_extension(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"id\n1\n"))
    (tmp_path / "b.JSON").write_text('[{"id": "1"}]')
    (tmp_path / "notes.txt").write_text("no table")
    spark.range(1, 2).selectExpr("string(id) as id").write.orc(
        str(tmp_path / "c.orc" / "nested")
    )
    system = FileFolder(spark, str(tmp_path))
    assert system.table_names() == ["a.csv.gz", "b.JSON", "c.orc"]
    assert [rows(system.read(name)) for name in system.table_names()] == [[("1",)]] * 3


def test_transaction_is_atomic(warehouse, table):
    with warehouse.transaction() as txn:
        txn.replace("a", table(ID_NOTE_SCHEMA, (1, "old")))
    with pytest.raises(SimulatedCrash), warehouse.transaction() as txn:
        txn.replace("a", table(ID_NOTE_SCHEMA, (1, "new")))
        txn.append("b", table(ID_NOTE_SCHEMA, (2, "new")))
        txn.state["mark"] = 2
        assert rows(txn.read("a")) == [(1, "new")]
        assert rows(warehouse.read("a")) == [(1, "old")]
        raise SimulatedCrash
    assert (warehouse.table_names(), warehouse.snapshot().state) == (["a"], {})
    assert rows(warehouse.read("a")) == [(1, "old")]


def test_reads_use_snapshot_isolation(warehouse, table):
    with warehouse.transaction() as txn:
        txn.replace("a", table(ID_NOTE_SCHEMA, (1, "old")))
    snapshot_df = warehouse.read("a")
    with warehouse.transaction() as txn:
        txn.delete("a", F.lit(True))
    assert (rows(snapshot_df), rows(warehouse.read("a"))) == ([(1, "old")], [])


def test_upsert_rewrites_only_files_with_matching_keys(
    spark, warehouse, table, tmp_path
):
    spark.range(0, 400, numPartitions=4).withColumn("note", F.lit("old")).write.parquet(
        str(tmp_path / "base")
    )
    warehouse.adopt(a=str(tmp_path / "base"))
    with warehouse.transaction() as txn:
        txn.upsert(
            "a", table(ID_NOTE_SCHEMA, (150, "new"), (150, "new"), (900, "new")), ["id"]
        )
    result_df = warehouse.snapshot().read_with_files("a")
    assert rows(result_df.filter("id in (150, 900)"), "id", "note") == [
        (150, "new"),
        (150, "new"),
        (900, "new"),
    ]
    assert (
        result_df.count(),
        result_df.filter(F.col("_file").contains("/base/")).count(),
    ) == (402, 300)
    assert spark.read.parquet(str(tmp_path / "base")).count() == 400


def test_rewritten_files_keep_narrow_key_ranges(spark, warehouse, many_partitions):
    with warehouse.transaction() as txn:
        txn.replace("a", spark.range(0, 4000, numPartitions=20))
        txn.delete_keys("a", spark.range(0, 4000, 100), ["id"])
    spans_df = (
        warehouse.snapshot()
        .read_with_files("a")
        .groupBy("_file")
        .agg((F.max("id") - F.min("id")).alias("span"))
    )
    assert (warehouse.read("a").count(), max(values(spans_df, "span")) < 1000) == (
        3960,
        True,
    )


def test_compaction_leaves_old_folders_unreferenced(warehouse, table):
    with warehouse.transaction() as txn:
        for i in range(3):
            txn.upsert("a", table(ID_NOTE_SCHEMA, (i, "new"), (9, str(i))), ["id"])
    original_rows = rows(warehouse.read("a"))
    assert len(warehouse.unused_folders()) == 2
    with warehouse.transaction() as txn:
        txn.compact("a", "id")
    assert (rows(warehouse.read("a")), len(warehouse.unused_folders())) == (
        original_rows,
        5,
    )


def test_update_and_delete_skip_rows_where_predicate_is_null(warehouse, table):
    with warehouse.transaction() as txn:
        txn.replace("a", table(ID_NOTE_SCHEMA, (1, "x"), (2, None), (3, "y")))
        txn.update(
            "a",
            F.col("note") == "y",
            {"id": F.col("id") * 10, "note": F.col("id").cast("string")},
        )
        txn.delete("a", F.col("note") == "x")
    assert rows(warehouse.read("a")) == [(2, None), (30, "3")]


def test_schema_evolution_adds_columns_and_widens_types(warehouse, table):
    with warehouse.transaction() as txn:
        txn.append(
            "a",
            table("id int, size int", (1, 5)).withMetadata(
                "id", {"comment": "the key"}
            ),
        )
        txn.append("a", table("extra string, ID int", ("x", 2)))
        txn.append("a", table("id bigint, size string", (2**40, "large")))
    assert warehouse.read("a").dtypes == [
        ("id", "bigint"),
        ("size", "string"),
        ("extra", "string"),
    ]
    assert rows(warehouse.read("a")) == [
        (1, "5", None),
        (2, None, "x"),
        (2**40, "large", None),
    ]


def test_concurrent_transactions_conflict_only_on_shared_tables(warehouse, table):
    with warehouse.transaction() as first_txn, warehouse.transaction() as second_txn:
        first_txn.append("a", table(ID_NOTE_SCHEMA, (1, "")))
        second_txn.append("b", table(ID_NOTE_SCHEMA, (2, "")))
    assert warehouse.table_names() == ["a", "b"]
    with pytest.raises(
        CommitConflictError
    ), warehouse.transaction() as first_txn, warehouse.transaction() as second_txn:
        first_txn.append("c", first_txn.read("a"))
        second_txn.append("a", table(ID_NOTE_SCHEMA, (3, "")))
    assert (warehouse.table_names(), values(warehouse.read("a"), "id")) == (
        ["a", "b"],
        [1, 3],
    )


def test_key_lookup_pushes_down_range_filter(warehouse, table, capsys):
    with warehouse.transaction() as txn:
        txn.replace("a", table("id int", 1, 5, 9))
    new_keys_df = warehouse.snapshot().unseen("a", table("id int", 5, 6), ["id"])
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,6)" in get_query_plan(
        new_keys_df, capsys
    )
    assert rows(new_keys_df) == [(6,)]


def test_key_range_pruning_skips_gap_after_outlier_key(spark, warehouse, table):
    with warehouse.transaction() as txn:
        txn.replace("a", spark.range(100_000))
    lookup_keys_df = table("id bigint", 7, 99_998, 99_999, 100_000, None)
    assert values(
        _prune_by_key_ranges(warehouse.read("a"), lookup_keys_df, "id"), "id"
    ) == [7, 99_998, 99_999]
    assert values(warehouse.snapshot().unseen("a", lookup_keys_df, ["id"]), "id") == [
        None,
        100_000,
    ]


def test_reads_and_writes_succeed_after_oldest_commit_is_deleted(
    spark, warehouse, table
):
    def append_row(target_warehouse, row_id):
        with target_warehouse.transaction() as txn:
            txn.append("a", table("id int", row_id))

    for row_id in range(3):
        append_row(warehouse, row_id)
    min(list_commit_files(warehouse)).unlink()
    append_row(Warehouse(spark, warehouse.root), 3)
    assert values(warehouse.read("a"), "id") == [0, 1, 2, 3]


def test_commit_fails_after_max_retries(warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "_try_commit", lambda *_: False)
    with pytest.raises(
        CommitConflictError, match="times"
    ), warehouse.transaction() as txn:
        txn.state["mark"] = 1


def test_commit_file_size_is_bounded(warehouse, table, monkeypatch):
    monkeypatch.setattr("ledgerline.sources.warehouse.MAX_FOLDERS", 4)
    for i in range(12):
        with warehouse.transaction() as txn:
            txn.upsert("a", table(ID_NOTE_SCHEMA, (i, "new"), (-1, str(i))), ["id"])
    sizes = [path.stat().st_size for path in list_commit_files(warehouse)]
    assert max(sizes[6:]) <= max(sizes[:6])
    assert rows(warehouse.read("a")) == [(-1, "11"), *((i, "new") for i in range(12))]


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/a.json", {"é": 1})
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{tmp_path}/a.json", {})
    assert files.read_json(spark, f"{tmp_path}/a.json") == {"é": 1}


def test_read_folder_returns_relative_paths_and_decoded_text(spark, tmp_path):
    root = tmp_path / "drop box"
    (root / "a=1" / "b").mkdir(parents=True)
    (root / "top 100%.txt").write_text("é\r\n", newline="")
    (root / "a=1" / "b" / "deep.json").write_bytes(b"\xff[]")
    actual = rows(landing.read_folder(spark, str(root)), "file_path", "file_text")
    assert actual == [("a=1/b/deep.json", "\ufffd[]"), ("top 100%.txt", "é\r\n")]


def test_open_systems_resolves_secrets_from_environment(spark, monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("SOURCE_PASSWORD", "made-up")
    systems = open_systems(
        spark,
        {
            "source": {
                "kind": "jdbc",
                "schema": "app",
                "options": {"password": "${SOURCE_PASSWORD}"},
            }
        },
    )
    assert systems["source"].options == {"password": "made-up"}
    assert "made-up" not in repr(systems)
    with pytest.raises(LookupError, match="UNSET_ROOT"):
        open_systems(spark, {"source": {"kind": "parquet", "root": "${UNSET_ROOT}"}})
    with pytest.raises(ValueError, match="needs a kind"):
        open_systems(spark, {"source": {"kind": "abacus"}})


def test_jdbc_read_is_partitioned_by_split_key(spark, table, monkeypatch):
    load_calls = []
    monkeypatch.setattr(
        JdbcDatabase,
        "_load",
        lambda _, **options: load_calls.append(options)
        or table("a int, b int", (3, 90)),
    )
    database = JdbcDatabase(
        spark, "app", {}, split_keys={"trips": "id"}, max_connections=16
    )
    database.read("zones")
    database.read("trips")
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 16,
    }
    assert (load_calls[0], load_calls[-1]) == (
        {"dbtable": "app.zones"},
        {"dbtable": "app.trips", **partition_options},
    )


def test_upsert_across_many_files_keeps_commit_size_bounded(
    spark, warehouse, folder_of, monkeypatch
):
    monkeypatch.setattr("ledgerline.sources.warehouse.MAX_RETIRED_FILES", 3)
    warehouse.adopt(
        t=f"{folder_of(t=spark.range(100, numPartitions=10).selectExpr('id', '0 AS version'))}/t.parquet"
    )
    with warehouse.transaction() as txn:
        txn.append(
            "t",
            spark.range(100, 200, numPartitions=10).selectExpr("id", "0 AS version"),
        )
    expected = dict.fromkeys(range(200), 0)
    for version, key_range in enumerate([(5, 200, 100), (1, 100, 9), (101, 200, 9)], 1):
        with warehouse.transaction() as txn:
            txn.upsert(
                "t",
                spark.range(*key_range).selectExpr("id", f"{version} AS version"),
                ["id"],
            )
        expected |= dict.fromkeys(range(*key_range), version)
        assert rows(warehouse.read("t")) == list(expected.items())
        assert len(warehouse.snapshot().tables["t"].retired) == 3 - version

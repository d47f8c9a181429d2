import csv
import gzip
import io
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc

from ledgerline.ingest import mixed_files, signatures
from ledgerline.ingest.mixed_files import MixedFileLoader
from ledgerline.sources.listing import list_files
from tests.support import (
    EDGE_CASE_STRINGS,
    SimulatedCrash,
    assert_same_rows,
    rows,
    crash_before_commit,
    values,
)


def serialize_columns(format_module, **columns):
    sink = io.BytesIO()
    format_module.write_table(pa.table(columns), sink)
    return sink.getvalue()


@pytest.fixture
def folder(tmp_path):
    def write_files(contents):
        for name, content in contents.items():
            (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in box" / name).write_bytes(content)
        return str(tmp_path / "in box")

    return write_files


def test_files_are_loaded_by_detected_format(warehouse, folder):
    contents = {
        "1.csv": serialize_columns(
            pq, note=["x"], ID=pa.array([1], pa.int8()), extra=[0]
        ),
        "2 100%+.json": serialize_columns(orc, id=["2"]),
        "3.orc": gzip.compress(b'{"id": 3, "note": ""}\n\n'),
        "4.csv.gz": gzip.compress(serialize_columns(pq, id=[4])),
        "5.gz": '\ufeffnote;id\r\n"a;""é\n";5\r\n'.encode(),
        "a=b/_6[x].parquet": b'[\n {"id": 6},\n {"id": 7, "note": "]["}\n]',
        "a=b/c/8": b'{\n "id": 8\n}',
        "d.gz": gzip.compress(b'id,note\n9,""\n10,\n'),
        "e.txt": b"ORCHARD,id\nx,11",
    }
    MixedFileLoader(warehouse, "t", "id int, note string").load(folder(contents))
    expected_notes = {1: "x", 3: "", 5: 'a;"é\n', 7: "][", 9: ""}
    assert rows(warehouse.read("t"), "id", "note") == [
        (key, expected_notes.get(key)) for key in range(1, 12)
    ]
    assert (
        set(values(warehouse.read("t"), "file-path")) == set(contents)
        and rows(warehouse.read("t_exceptions")) == []
    )
    expected_formats = [
        "parquet",
        "orc",
        "json",
        "parquet",
        "csv",
        "json",
        "json",
        "csv",
        "csv",
    ]
    gzip_flags = (content.startswith(b"\x1f\x8b") for content in contents.values())
    assert rows(warehouse.read("t_ledger")) == list(
        zip(contents, expected_formats, gzip_flags)
    )


def test_invalid_files_are_rejected_without_blocking_valid_files(warehouse, folder):
    # Deliberately corrupted for the test.
    parquet_bytes = serialize_columns(pq, id=list(range(1000)))
    rng = random.Random(1)
    gzipped_csv = gzip.compress(
        b"id,note\n" + "".join(f"1,{rng.random()}\n" for _ in range(150_000)).encode()
    )
    invalid_files = {
        "empty": (b"", "empty_file"),
        "prose": (b"Dear all, nothing today.\n", "unknown_format"),
        "half": (parquet_bytes[: len(parquet_bytes) // 2], "damaged_file"),
        "pages": (
            parquet_bytes[:4] + b"\xff" * 60 + parquet_bytes[64:],
            "damaged_file",
        ),
        "cut": (gzipped_csv[:-50], "damaged_file"),
        "cut.gz": (gzipped_csv[:-50], "damaged_file"),
        "nested": (serialize_columns(pq, id=[[1]]), "wrong_columns"),
        "foreign": (serialize_columns(orc, other=[1]), "bad_record"),
        "long": (b"id,note\n1,a\n2,b,c\n", "bad_record"),
        "text": (b"id,note\n1,a\nx,b\n", "bad_record"),
        "lines": (b'{"id": 1}\n{"id": 2', "bad_record"),
        "arrays": (b'[{"id": 1}][{"id": 2}]', "bad_record"),
    }
    valid_files = {
        "sound": serialize_columns(pq, id=[-1]),
        "text too": b"id,note\n-2,\n",
    }
    MixedFileLoader(warehouse, "t", "id int, note string").load(
        folder({k: v for k, (v, _) in invalid_files.items()} | valid_files)
    )
    assert dict(rows(warehouse.read("t_exceptions"), "file_path", "reason")) == {
        k: v for k, (_, v) in invalid_files.items()
    }
    assert values(warehouse.read("t"), "id") == [-2, -1]


@pytest.mark.parametrize("in_splits", [False, True])
def test_json_arrays_load_identically_with_and_without_splitting(
    warehouse, folder, monkeypatch, setting, in_splits
):
    split_paths = []
    original_split = mixed_files.split_arrays

    def spy_split_arrays(spark, paths, *args, **kwargs):
        split_paths.extend(paths)
        return original_split(spark, paths, *args, **kwargs)

    monkeypatch.setattr(mixed_files, "split_arrays", spy_split_arrays)
    monkeypatch.setattr(signatures, "HEAD_BYTES", 500)
    if in_splits:
        monkeypatch.setattr(signatures, "WHOLE_ARRAY_BYTES", 1000)
        setting("spark.sql.files.maxPartitionBytes", "4001")
        setting("spark.sql.files.openCostInBytes", "0")
    # These values mimic record and array boundaries; the invalid files are deliberately corrupted.
    records = [
        *enumerate([*EDGE_CASE_STRINGS, "][", '}][{"', '"},{"'] * 12),
        (None, None),
    ]
    json_bytes = json.dumps(
        [{"id": key, "note": note} for key, note in records], ensure_ascii=False
    ).encode()
    valid_files = {
        "a 1%.csv": json_bytes,
        "b.gz": gzip.compress(b"\xef\xbb\xbf\n" + json_bytes),
    }
    invalid_files = {
        "cut": json_bytes[:-40],
        "twice": json_bytes + json_bytes,
        "number": json_bytes[:-1] + b", 7]",
        "trailing": json_bytes + b" x",
    }
    MixedFileLoader(warehouse, "t", "id int, note string").load(
        folder(valid_files | invalid_files)
    )
    assert set(rows(warehouse.read("t"))) == {
        (*record, name) for record in records for name in valid_files
    }
    assert (
        warehouse.read("t").count() == 2 * len(records)
        and len(split_paths) == 6 * in_splits
    )
    assert dict(
        rows(warehouse.read("t_exceptions"), "file_path", "reason")
    ) == dict.fromkeys(invalid_files, "bad_record")


def test_large_delimited_files_are_split_and_loaded_atomically(
    warehouse, folder, monkeypatch
):
    split_results = []
    original_split = mixed_files.cut_into_parts
    monkeypatch.setattr(
        mixed_files,
        "cut_into_parts",
        lambda *args: split_results.append(original_split(*args)) or split_results[-1],
    )
    # Lines inside the multiline values mimic records; the "broken" file is deliberately corrupted.
    records = list(enumerate([*EDGE_CASE_STRINGS, '\n7,"x"\n' * 60] * 6))

    def serialize_csv(delimiter, line_terminator):
        sink = io.StringIO()
        writer = csv.writer(
            sink,
            delimiter=delimiter,
            lineterminator=line_terminator,
            quoting=csv.QUOTE_STRINGS,
        )
        writer.writerows([("id", "note"), *records])
        return sink.getvalue().encode()

    valid_files = {
        "a": serialize_csv(",", "\n"),
        "b 1%": b"\xef\xbb\xbf" + serialize_csv("\t", "\r\n"),
    }
    valid_files["c.gz"] = gzip.compress(serialize_csv(",", "\n"))
    other_files = {"small": b"id,note\n-1,x", "broken": valid_files["a"] + b"1,2,3\n"}
    MixedFileLoader(warehouse, "t", "id int, note string", part_bytes=200).load(
        folder(valid_files | other_files)
    )
    expected = [
        (-1, "x", "small"),
        *((*record, name) for record in records for name in valid_files),
    ]
    # Spark's reader drops NUL characters from files with CRLF line endings, whether or not they are split.
    expected = [
        (key, "" if (note, name) == ("\x00", "b 1%") else note, name)
        for key, note, name in expected
    ]
    assert_same_rows(warehouse.read("t"), expected)
    assert split_results[0].count() == 4
    assert rows(warehouse.read("t_exceptions")) == [
        ("broken", "csv", False, "bad_record")
    ]


def test_all_null_objects_load_unless_whole_file_mismatches_schema(warehouse, folder):
    contents = {
        "ours": b'{}\n{"id": 1}\n{"id": null}\n',
        "foreign": b'{"other": 1}\n{"other": 2}\n',
    }
    MixedFileLoader(warehouse, "t", "id int").load(
        folder(contents | {"no object": b'[{"id": 2}, null]'})
    )
    assert rows(warehouse.read("t")) == [(None, "ours"), (None, "ours"), (1, "ours")]
    assert values(warehouse.read("t_exceptions"), "file_path") == [
        "foreign",
        "no object",
    ]


def test_valid_files_are_parsed_and_written_once(warehouse, folder, monkeypatch):
    group_sizes = []
    original_read = MixedFileLoader._rows
    monkeypatch.setattr(
        MixedFileLoader,
        "_rows",
        lambda loader, group: group_sizes.append(len(group))
        or original_read(loader, group),
    )
    MixedFileLoader(warehouse, "t", "id int").load(
        folder({"a": b"id\n1", "b": b"id\n2", "c": serialize_columns(pq, id=[3])})
    )
    assert sorted(group_sizes) == [1, 2] and values(warehouse.read("t"), "id") == [
        1,
        2,
        3,
    ]
    assert warehouse.unused_folders() == [] and warehouse.table_names() == [
        "t",
        "t_exceptions",
        "t_ledger",
    ]


def test_load_resumes_after_crash_and_ingests_repaired_file(
    warehouse, folder, monkeypatch
):
    monkeypatch.setattr(mixed_files, "FILES_PER_WAVE", 2)
    loader = MixedFileLoader(warehouse, "t", "id int")
    root = folder({"a": b"id\n1", "b": b"id\n2", "c": b"id\n3", "d": b""})
    crash_before_commit(monkeypatch, 3)
    with pytest.raises(SimulatedCrash):
        loader.load(root)
    assert values(warehouse.read("t"), "id") == [1, 2]
    loader.load(folder({"d": b'{"id": 4}'}))
    assert (
        values(warehouse.read("t"), "id") == [1, 2, 3, 4]
        and rows(warehouse.read("t_exceptions")) == []
    )


def test_list_files_excludes_only_checksum_files(spark, folder, tmp_path):
    root = folder({"a/b/_c": b"12", ".d/e": b"", "f": b"1", ".f.crc": b""})
    assert rows(list_files(spark, root), "file_path", "size_bytes") == [
        (".d/e", 0),
        ("a/b/_c", 2),
        ("f", 1),
    ]
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "nowhere"))

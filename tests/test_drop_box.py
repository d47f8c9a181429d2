import gzip
from dataclasses import replace

import pytest
import yaml
from pyspark.sql.types import StructType

from ledgerline.replication import drop_box
from ledgerline.replication.drop_box import DropFolderLoader
from tests.support import SimulatedCrash, rows, crash_before_commit


@pytest.fixture
def box(warehouse, tmp_path):
    (tmp_path / "box" / "day 2").mkdir(parents=True)
    with warehouse.transaction() as txn:
        txn.create("notes", StructType.fromDDL("id bigint, note string"))
        txn.create(
            "sizes", StructType.fromDDL("size double, delivered_by string, id int")
        )
    return DropFolderLoader(
        warehouse, str(tmp_path / "box"), patterns={"bigint": "[0-9]+"}
    )


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(name, data, **manifest_overrides):
        path = tmp_path / "box" / name
        path.with_suffix(".yaml").write_text(
            yaml.safe_dump(
                {"file": path.name, "table_name": "notes"} | manifest_overrides
            )
        )
        if data is not None:
            path.write_bytes(data)

    return write_delivery


@pytest.mark.parametrize("block_bytes", [1 << 20, 3])
def test_each_delivery_loads_atomically_or_reports_failure_reason(
    box, deliver, monkeypatch, block_bytes
):
    monkeypatch.setattr(drop_box, "BLOCK_BYTES", block_bytes)
    deliver("plain.gz", '1,"a,""\n\n""é"\r\n\n2, 5" \\\n2,""\n,x'.encode())
    deliver(
        "day 2/packed",
        gzip.compress(b"1.5,-3\n"),
        compression="GZIP",
        table_name="sizes",
    )
    deliver("empty", b"")
    # The remaining deliveries are intentionally invalid.
    deliver("short", b"7,a\n8\n")
    deliver("signed", b"7,a\n-8,b\n")
    deliver("cut", gzip.compress(b"7,a\n" * 500)[:-9], compression="gzip")
    deliver("latin", b"7,\xe9\n")
    deliver("absent", None)
    deliver("outside", None, file="../box/plain.gz")
    deliver("elsewhere", b"7,a\n", table_name="nowhere")
    deliver("zipped", b"7,a\n", compression="zip")
    assert dict(rows(box.run(), "manifest", "outcome")) == {
        **dict.fromkeys(["plain.yaml", "day 2/packed.yaml", "empty.yaml"], "loaded"),
        **dict.fromkeys(["short.yaml", "signed.yaml"], "bad_record"),
        **dict.fromkeys(["cut.yaml", "latin.yaml"], "unreadable_file"),
        **dict.fromkeys(["absent.yaml", "outside.yaml"], "missing_file"),
        "elsewhere.yaml": "unknown_table",
        "zipped.yaml": "bad_manifest",
    }
    assert rows(box.warehouse.read("notes")) == [
        (None, "x"),
        (1, 'a,"\n\n"é'),
        (2, None),
        (2, ' 5" \\'),
    ]
    assert rows(box.warehouse.read("sizes")) == [(1.5, "day 2/packed.yaml", -3)]


def test_large_file_is_split_across_tasks_and_loaded_atomically(
    box, deliver, monkeypatch
):
    range_dfs = []
    original_record_ranges = drop_box.record_ranges
    monkeypatch.setattr(
        drop_box,
        "record_ranges",
        lambda *args: range_dfs.append(original_record_ranges(*args)) or range_dfs[-1],
    )
    data = "".join(
        f'{key},"a\n7,""b""\n"\r\n{key},5" é\n' for key in range(50)
    ).encode()
    deliver("sound", data)
    # The last record is intentionally invalid.
    deliver("flawed", data + b"x,y\n")
    outcomes = rows(replace(box, part_bytes=101).run(), "manifest", "outcome")
    assert (
        outcomes == [("flawed.yaml", "bad_record"), ("sound.yaml", "loaded")]
        and range_dfs[0].count() > 20
    )
    assert rows(box.warehouse.read("notes")) == [
        (key, note) for key in range(50) for note in ('5" é', 'a\n7,"b"\n')
    ]


def test_load_is_idempotent_and_picks_up_late_arriving_files(box, deliver, monkeypatch):
    deliver("first", b"1,a\n")
    deliver("second", None)
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        box.run()
    box.run()
    deliver("second", b"2,b\n")
    assert (
        rows(box.run(), "manifest", "outcome") == [("second.yaml", "loaded")]
        and rows(box.run()) == []
    )
    assert rows(box.warehouse.read("notes")) == [(1, "a"), (2, "b")]
    assert rows(box.warehouse.read(box.ledger), "outcome") == [("loaded",)] * 2

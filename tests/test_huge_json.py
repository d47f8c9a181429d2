import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.ingest import huge_json
from ledgerline.ingest.huge_json import Stretch, load_huge_file, read_elements
from tests.support import EDGE_CASE_STRINGS, rows

# Synthetic values that mimic JSON string, record and array boundaries.
ADVERSARIAL_STRINGS = (
    *EDGE_CASE_STRINGS,
    "][",
    '}][{"',
    '"},{"',
    "{{{",
    "\\\\",
    '\\\\"{',
    "]",
    "[",
    "{" * 300 + "x" * 3000,
)


def make_concatenated_arrays(seed):
    rng = random.Random(seed)

    def make_element(depth):
        nested = (
            [make_element(depth - 1) for _ in range(rng.randrange(3))] if depth else []
        )
        adversarial_text = rng.choice(ADVERSARIAL_STRINGS)
        return rng.choice(
            [
                {"id": rng.random(), str(adversarial_text): nested},
                adversarial_text,
                nested,
                7,
                {},
            ]
        )

    arrays = [[make_element(3) for _ in range(size)] for size in (1, 300, 2, 1, 120, 1)]
    return "".join(
        json.dumps(array, ensure_ascii=False, indent=rng.choice([None, 1]))
        for array in arrays
    )


@pytest.mark.parametrize("split_bytes, batch_rows", [(997, 10_000), (5003, 7)])
def test_record_numbering_across_partitions_matches_sequential_parse(
    spark, tmp_path, setting, split_bytes, batch_rows
):
    text = make_concatenated_arrays(997)
    path = tmp_path / "arrays.json"
    path.write_text("\ufeff" + text, encoding="utf-8")
    setting("spark.sql.files.maxPartitionBytes", str(split_bytes))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    assert spark.read.text(str(path), lineSep="{").rdd.getNumPartitions() > 5
    actual = [
        (record_no, json.loads(element))
        for record_no, element in rows(read_elements(spark, str(path)))
    ]
    assert actual == list(enumerate(json.loads(text.replace("][", ",")), 1))


@settings(deadline=None, database=None)
@given(
    *[
        st.lists(
            st.sampled_from([b'"', b"[", b"]", b"{", b"}", b",", b'\\"', b"\\\\", b"x"])
        ).map(b"".join)
    ]
    * 2
)
def test_chained_scans_match_scan_of_concatenated_input(first, second):
    for in_string in (0, 1):
        prefix_state = Stretch(in_string).then(
            huge_json._Marks.of(first, in_string).stretch()
        )
        chained_state = prefix_state.then(
            huge_json._Marks.of(second, prefix_state.in_string).stretch()
        )
        assert chained_state == huge_json._Marks.of(first + second, in_string).stretch()


def test_input_batches_are_fully_consumed_before_yielding_output():
    texts = [b"[", b'"n": 1},', b'"n": 2}]']
    input_batches = iter(
        [pa.record_batch(dict(file_no=[0], split=[0], value=[text])) for text in texts]
    )
    blocks = huge_json._reassemble_blocks(input_batches, appended=True)
    first_batch = next(blocks)
    assert list(input_batches) == []

    blocks_with_origin = iter(
        [
            block.append_column("origin", pa.array([Stretch()]))
            for block in (first_batch, *blocks)
        ]
    )
    fragments = huge_json._split_into_fragments(blocks_with_origin, appended=True)
    first_batch = next(fragments)
    assert list(blocks_with_origin) == []
    assert (
        b"".join(pa.Table.from_batches([first_batch, *fragments])["text"].to_pylist())
        == b' {"n": 1} {"n": 2} '
    )


def test_load_is_idempotent_and_quarantines_invalid_elements(warehouse, tmp_path):
    path = tmp_path / "arrays.json"
    path.write_text(
        '[{"n": 1, "s": "a][b"}, null][{"n": "x"}, {"n": 4} {"n": 5}]\n[{"s": ""}, 6, {}]'
    )
    for _ in range(2):
        load_huge_file(warehouse, "t", str(path), "n int, s string")
    assert rows(warehouse.read("t")) == [(1, 1, "a,b"), (5, None, ""), (7, None, None)]
    assert rows(warehouse.read("t_rejects"), "record_no") == [(2,), (3,), (4,), (6,)]
    assert rows(warehouse.read("t_ledger"), "records", "rejected") == [(7, 4)]


@pytest.mark.parametrize("text", ["", " [ ]\n"])
def test_empty_file_loads_no_rows(warehouse, tmp_path, text):
    (tmp_path / "arrays.json").write_text(text)
    load_huge_file(warehouse, "t", str(tmp_path / "arrays.json"), "n int")
    assert rows(warehouse.read("t")) == rows(warehouse.read("t_rejects")) == []


@pytest.mark.parametrize(
    "text", ['[{"n": 1}', '[{"n": "1}]', '[{"n": 1},{', '[{"n": 1}], [2]']
)
def test_malformed_file_raises_and_creates_no_tables(warehouse, tmp_path, text):
    (tmp_path / "arrays.json").write_text(text)
    with pytest.raises(ValueError, match="cut off"):
        load_huge_file(warehouse, "t", str(tmp_path / "arrays.json"), "n int")
    assert warehouse.table_names() == []

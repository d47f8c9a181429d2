import csv
import io
import random
from itertools import pairwise

import pytest

from ledgerline.sources.record_ranges import cut_into_parts, record_ranges
from tests.support import rows

FILE_LISTING_SCHEMA = "path string, size_bytes long, delimiter string, line_end string"


def get_record_offsets(text):
    """Return each record's start offset according to Python's CSV reader, followed by the end offset of the text."""
    source = io.StringIO(text, newline="")
    return [
        0,
        *(source.tell() for _ in csv.reader(iter(source.readline, ""), delimiter="|")),
    ]


@pytest.fixture
def listing(table, tmp_path):
    def write_files(contents):
        for name, text in contents.items():
            (tmp_path / name).write_text(text)
        return table(
            FILE_LISTING_SCHEMA,
            *(
                (f"file:{tmp_path / name}", len(text), "|", "\n")
                for name, text in contents.items()
            ),
        )

    return write_files


@pytest.mark.parametrize("part_bytes", [1, 17])
def test_files_are_split_at_first_record_boundary_of_each_byte_range(
    listing, tmp_path, part_bytes
):
    # Generate random content to cover arbitrary orderings of quotes, delimiters and line breaks.
    rng = random.Random(part_bytes)
    contents = {
        str(size): "".join(rng.choices('a|""\n\n', k=size)) for size in range(200)
    }
    expected = []
    for name, text in contents.items():
        offsets = get_record_offsets(text)
        split_points = {
            min(offset for offset in offsets if offset >= start)
            for start in range(0, len(text), part_bytes)
        } | {len(text)}
        if len(split_points) > 2:
            expected += [
                (f"file:{tmp_path / name}", *bounds)
                for bounds in pairwise(sorted(split_points))
            ]
    assert len(expected) > 500 and rows(
        record_ranges(listing(contents), part_bytes)
    ) == sorted(expected)


def test_parts_include_header_and_duplicate_paths_are_split_once(spark, listing):
    files_df = listing(
        {"large": 'id|note\n1|"a\n2|b\n3|c"\n4|5" disk\n5|e', "small": "id\n1\n"}
    )
    ((_, parts_dir),) = rows(cut_into_parts(files_df.union(files_df), 10))
    parts = [text for (text,) in rows(spark.read.text(parts_dir, wholetext=True))]
    assert parts == [
        'id|note\n1|"a\n2|b\n3|c"\n',
        'id|note\n4|5" disk\n',
        "id|note\n5|e",
    ]


def test_record_ranges_skips_missing_file(table, tmp_path):
    assert (
        rows(
            record_ranges(
                table(FILE_LISTING_SCHEMA, (f"file:{tmp_path}/gone", 100, ",", "\n")),
                10,
            )
        )
        == []
    )

"""Split large delimited files on record boundaries for parallel reads, even when values contain line breaks.

Spark reads a multiline file in a single task, because a line may either start a record or continue a quoted value.
Here each task speculatively parses one split under both assumptions, producing a few numbers per split. Propagating
the quote state from the start of the file then selects the correct parse of each split, giving the record boundaries.

A quote opens a value only at the start of a field. Anywhere else, as in ``5" disk``, it is a literal character.
"""

import codecs
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.session import stored, get_parallelism, new_work_folder
from ledgerline.sources import files
from ledgerline.sources.tables import create_dataframe

PART_BYTES = 1 << 26
READ_BYTES = 1 << 20
# The lists hold a split's final quote state and first record offset, indexed by whether it starts inside a quoted value.
SPLIT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "low": pa.int64(),
        "ends_quoted": pa.list_(pa.bool_()),
        "first_record": pa.list_(pa.int64()),
    }
)
RANGE_SCHEMA = pa.schema({"path": pa.string(), "low": pa.int64(), "high": pa.int64()})
PART_SUFFIX_PATTERN = r"(?<=/[0-9a-f]{64}\.parts)/[0-9]+\z"


@dataclass(frozen=True)
class Dialect:
    """A file's field delimiter and line terminator. The quote character is ``"``, escaped by doubling."""

    delimiter: bytes
    line_end: bytes

    @classmethod
    def of(cls, file_info: dict) -> "Dialect":
        return cls(file_info["delimiter"].encode(), file_info["line_end"].encode()[-1:])

    def ends_quoted(self, lines: bytes) -> bool:
        return re.match(rb'(?:[^"]++|%b)*+' % self._quote, lines).end() < len(lines)

    def first_record_end(self, lines: bytes) -> int | None:
        match = re.match(
            rb'(?:[^"%b]++|%b)*+%b' % (self.line_end, self._quote, self.line_end), lines
        )
        return match and match.end()

    @property
    def _quote(self) -> bytes:
        """Regex matching a literal mid-field quote or a complete quoted value."""
        return rb'(?<=[^%b\n])"|"(?:[^"]++|"")*+"' % re.escape(
            self.delimiter + self.line_end
        )


def record_ranges(listing: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Divide large files into contiguous, record-aligned ranges (``path``, ``low``, ``high``) of about ``part_bytes``.

    ``listing`` has the ``path``, ``size_bytes``, single-byte ``delimiter`` and ``line_end`` of uncompressed files. Small,
    unsplittable or unreadable files produce no rows and are left for the caller to read whole.
    """
    if part_bytes < 1:
        raise ValueError("a part has at least one byte")
    large_files_df = listing.where(F.col("size_bytes") > part_bytes).select(
        "path", "size_bytes", "delimiter", "line_end"
    )
    if large_files_df.isEmpty():
        return create_dataframe(
            listing.sparkSession, [], from_arrow_schema(RANGE_SCHEMA)
        )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | _scan_split(row, part_bytes) for row in batch.to_pylist()],
                SPLIT_SCHEMA,
            )

    offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(part_bytes))
    )
    splits_df = (
        large_files_df.distinct()
        .withColumn("low", offsets)
        .repartition(get_parallelism(listing.sparkSession))
    )
    scanned_df = splits_df.mapInArrow(scan_splits, from_arrow_schema(SPLIT_SCHEMA))
    return stored(
        scanned_df.groupBy("path").applyInArrow(
            _resolve_record_ranges, from_arrow_schema(RANGE_SCHEMA)
        ),
        "record-ranges",
    )


def cut_into_parts(listing: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Write the :func:`record_ranges` of each file as part files in the shared work folder, repeating its header line.

    Returns each file's ``path`` and its ``parts`` folder, which Spark reads the same way as the original file.
    """
    spark = listing.sparkSession
    ranges_df = record_ranges(listing, part_bytes)
    root = files.qualify_path(spark, new_work_folder(spark, "parts"))
    targets_df = ranges_df.withColumn(
        "parts", F.concat(F.lit(f"{root}/"), F.sha2("path", 256), F.lit(".parts"))
    )
    if ranges_df.isEmpty():
        return targets_df.select("path", "parts")
    parts_df = targets_df.join(
        listing.select("path", "line_end").distinct(), "path"
    ).repartition(get_parallelism(spark))
    return stored(
        parts_df.mapInArrow(_write_parts, "path string, parts string").distinct(),
        "cut-files",
    )


def strip_part_suffix(path: Column) -> Column:
    """Map a part file's path to its ``parts`` folder, leaving other paths unchanged."""
    return F.regexp_replace(path, PART_SUFFIX_PATTERN, "")


def open_range(path: str, start: int, end: int) -> pa.NativeFile:
    """Return a reader over a byte range of a file, for use on executors."""
    with _open(path) as file:
        return pa.BufferReader(file.read_at(end - start, start))


def _open(path: str) -> pa.NativeFile:
    filesystem, arrow_path = files.resolve_arrow_path(path)
    return filesystem.open_input_file(arrow_path)


def _find_line_start(file: pa.NativeFile, offset: int, line_end: bytes) -> int:
    """Return the offset of the first line starting at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for chunk_start in range(offset - 1, file.size(), READ_BYTES):
        if (index := file.read_at(READ_BYTES, chunk_start).find(line_end)) >= 0:
            return chunk_start + index + 1
    return file.size()


def _scan_split(split: dict, part_bytes: int) -> dict:
    """Parse the lines that start in a split from both initial states: at a record boundary and inside a quoted value."""
    dialect = Dialect.of(split)
    try:
        with _open(split["path"]) as file:
            start, end = (
                _find_line_start(file, split["low"] + offset, dialect.line_end)
                for offset in (0, part_bytes)
            )
            lines = file.read_at(end - start, start)
    except OSError:
        return {}
    candidates = lines if start else lines.removeprefix(codecs.BOM_UTF8), b'"' + lines
    continuation_end = dialect.first_record_end(candidates[1])
    return {
        "ends_quoted": [dialect.ends_quoted(candidate) for candidate in candidates],
        "first_record": [start, continuation_end and start + continuation_end - 1],
    }


def _resolve_record_ranges(stretches: pa.Table) -> pa.Table:
    """Compute one file's record-aligned byte ranges by propagating the quote state through its splits."""
    if stretches["ends_quoted"].null_count:
        return RANGE_SCHEMA.empty_table()
    boundaries = {stretches["size_bytes"][0].as_py()}
    is_quoted = False
    for split in stretches.sort_by("low").to_pylist():
        boundaries.add(split["first_record"][is_quoted])
        is_quoted = split["ends_quoted"][is_quoted]
    path = stretches["path"][0].as_py()
    ranges = [
        {"path": path, "low": start, "high": end}
        for start, end in pairwise(sorted(boundaries - {None}))
    ]
    return pa.Table.from_pylist(ranges if len(ranges) > 1 else [], RANGE_SCHEMA)


def _write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each part to a temp file and rename it, so failed or retried tasks leave no partial or duplicate parts."""
    for batch in batches:
        for part in batch.to_pylist():
            filesystem, folder = files.resolve_arrow_path(part["parts"])
            filesystem.create_dir(folder)
            temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
            with _open(part["path"]) as source, filesystem.open_output_stream(
                temp_path, None
            ) as target:
                if part["low"]:
                    target.write(
                        source.read_at(
                            _find_line_start(source, 1, part["line_end"].encode()[-1:]),
                            0,
                        )
                    )
                target.write(source.read_at(part["high"] - part["low"], part["low"]))
            filesystem.move(temp_path, f"{folder}/{part['low']}")
        yield batch.select(["path", "parts"])

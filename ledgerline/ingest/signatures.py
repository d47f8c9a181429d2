"""Detect a file's format and layout from its leading bytes and footer. Runs on the executors."""

import csv
import json
import re
import shutil
import uuid
from collections.abc import Collection
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import orc

from ledgerline.sources import files
from ledgerline.sources.listing import open_stream

# Magic bytes for each file format.
GZIP, PARQUET, ORC = b"\x1f\x8b", b"PAR1", b"ORC"
DELIMITERS = ",;|\t"
HEAD_BYTES = 1 << 18
# Spark infers a codec from these suffixes, treats these characters as glob syntax, and skips these file names.
CODEC_SUFFIX = re.compile(
    r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\Z", re.IGNORECASE
)
UNUSABLE_PATH = re.compile(r"[][{}*?\\]|/[._][^/]*\Z|:[^/]*\Z|\._COPYING_\Z")
JSON_LINES = "lines"
JSON_DOCUMENT = "document"
JSON_LARGE_ARRAY = "large array"
# JSON arrays larger than this are read in splits rather than by a single task.
WHOLE_ARRAY_BYTES = 1 << 24


class FileSignature(NamedTuple):
    """Files with the same format and ``layout`` can be read together, each from its ``readable_path``.

    The layout is a schema (Parquet, ORC), a delimiter, line terminator and header (CSV), or one of the JSON layouts.
    """

    file_format: str | None = None
    gzipped: bool = False
    layout: str | None = None
    readable_path: str | None = None
    readable_bytes: int | None = None
    reason: str | None = None


FILE_SIGNATURE_SCHEMA = (
    "struct<file_format: string, gzipped: boolean, layout: string,"
    " readable_path: string, readable_bytes: bigint, reason: string>"
)


def inspect(
    path: str, columns: Collection[str], scratch: str, part_bytes: int
) -> FileSignature:
    """Return the signature of a file that is expected to contain some of ``columns`` (given in lowercase).

    If Spark's readers would misinterpret its name, or it is compressed and may need splitting, an uncompressed copy is
    written to the ``scratch`` directory. Text files need splitting when they are larger than ``part_bytes``.
    """
    signature = FileSignature()
    try:
        signature = FileSignature(gzipped=_read_head(path).startswith(GZIP))
        compression = "gzip" if signature.gzipped else None
        head = _read_head(path, compression)
        if not head.strip() and len(head) < HEAD_BYTES:
            return signature._replace(reason="empty_file")
        file_format, layout = _detect_text_layout(head, columns)
        if file_format is None and head.startswith((PARQUET, ORC)):
            file_format = "parquet" if head.startswith(PARQUET) else "orc"
        signature = signature._replace(file_format=file_format)
        if file_format is None:
            return signature._replace(reason="unknown_format")
        if layout in (None, JSON_LARGE_ARRAY) or (
            signature.gzipped and _get_file_size(path) > part_bytes
        ):
            can_read_in_place = not signature.gzipped
        else:
            can_read_in_place = (
                path.endswith(".gz")
                if signature.gzipped
                else not CODEC_SUFFIX.search(path)
            )
        readable_path = (
            path
            if can_read_in_place and not UNUSABLE_PATH.search(path)
            else _write_uncompressed_copy(path, compression, scratch)
        )
        signature = signature._replace(
            readable_path=readable_path, readable_bytes=_get_file_size(readable_path)
        )
        if layout == JSON_LARGE_ARRAY and signature.readable_bytes <= WHOLE_ARRAY_BYTES:
            layout = JSON_DOCUMENT
        return signature._replace(
            layout=layout or _read_footer_schema(readable_path, file_format)
        )
    except (OSError, pa.ArrowException):
        return signature._replace(reason="damaged_file")


def _read_head(path: str, compression: str | None = None) -> bytes:
    with open_stream(path, compression) as stream:
        return stream.read(HEAD_BYTES)


def _get_file_size(path: str) -> int:
    fs, fs_path = files.resolve_arrow_path(path)
    return fs.get_file_info(fs_path).size


def _detect_text_layout(
    head: bytes, columns: Collection[str]
) -> tuple[str | None, str | None]:
    text = head.decode("utf-8-sig", "replace")
    if text.lstrip().startswith("[") and len(head) == HEAD_BYTES:
        return "json", JSON_LARGE_ARRAY
    if text.lstrip().startswith(("[", "{")):
        first_line, line_end, _ = text.lstrip().partition("\n")
        is_json_lines = first_line.startswith("{") and (
            first_line.rstrip().endswith("}") or not line_end
        )
        return "json", JSON_LINES if is_json_lines else JSON_DOCUMENT
    first_line, line_end = re.match(r"([^\r\n]*)(\r?\n|\r)?", text).groups("\n")
    try:
        headers = {
            delimiter: next(csv.reader([first_line], delimiter=delimiter))
            for delimiter in DELIMITERS
        }
    except csv.Error:
        return None, None
    match_counts = {
        delimiter: sum(name.lower() in columns for name in names)
        for delimiter, names in headers.items()
    }
    delimiter = max(match_counts, key=match_counts.get)
    return (
        ("csv", json.dumps([delimiter, line_end, headers[delimiter]]))
        if match_counts[delimiter]
        else (None, None)
    )


def _read_footer_schema(path: str, file_format: str) -> str:
    fs, fs_path = files.resolve_arrow_path(path)
    with fs.open_input_file(fs_path) as file:
        schema = (
            pq.read_schema(file)
            if file_format == "parquet"
            else orc.ORCFile(file).schema
        )
    return schema.to_string(truncate_metadata=False, show_schema_metadata=False)


def _write_uncompressed_copy(path: str, compression: str | None, scratch: str) -> str:
    """Write an uncompressed copy to ``scratch``, using a unique name per attempt so that task retries cannot collide."""
    copy_path = f"{scratch}/{uuid.uuid4().hex}"
    fs, fs_path = files.resolve_arrow_path(copy_path)
    with open_stream(path, compression) as source, fs.open_output_stream(
        fs_path, None
    ) as target:
        shutil.copyfileobj(source, target, HEAD_BYTES)
    return copy_path

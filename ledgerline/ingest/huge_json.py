"""Read JSON array files, including concatenated arrays, that are too large for a single task.

Spark's text reader splits a file at opening braces. A task does not know its split's starting nesting depth or whether
it starts inside a string, so it computes a relative summary for both string states. A prefix scan over the per-split
summaries gives each block its actual parser state and first record number, so it can be split into records within its
partition. Only records that cross a block boundary are shuffled.
"""

import tempfile
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerline.functions.documents import UNLIMITED_LENGTH_OPTIONS
from ledgerline.operators.reshape import with_computed
from ledgerline.session import broadcast_if_small, stored
from ledgerline.sources import files
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Warehouse

# Sentinel depth, greater than any real nesting depth.
NO_START = 1 << 60
SPLIT_SCHEMA = "file_no bigint, split bigint"
# `before` and `after` summarise the split up to each end of the block, assuming it starts outside or inside a string.
BLOCK_SCHEMA = f"{SPLIT_SCHEMA}, block_no int, text binary, before array<array<bigint>>, after array<array<bigint>>"
FRAGMENT_SCHEMA = (
    f"record_no bigint, text binary, is_whole boolean, {SPLIT_SCHEMA}, block_no int"
)


class Stretch(NamedTuple):
    """The parser state transition caused by a span of text.

    ``in_string`` is the final string state and ``depth`` is the net change in nesting depth. Elements start after
    opening brackets and commas: ``outermost`` is the minimum depth at which one starts, and ``starts`` counts those.
    """

    in_string: int = 0
    depth: int = 0
    outermost: int = NO_START
    starts: int = 0

    def then(self, other: "Stretch") -> "Stretch":
        counts = [
            (self.outermost, self.starts),
            (self.depth + other.outermost, other.starts),
        ]
        outermost = min((depth for depth, count in counts if count), default=NO_START)
        starts = sum(count for depth, count in counts if depth == outermost)
        return Stretch(other.in_string, self.depth + other.depth, outermost, starts)


class _Marks(NamedTuple):
    """A block's structural tokens (brackets and commas outside strings), with the nesting depth after each."""

    places: np.ndarray
    closes: np.ndarray
    depths: np.ndarray
    in_string: int

    @classmethod
    def of(cls, text: bytes, in_string: int) -> "_Marks":
        masked = np.frombuffer(
            text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
        )
        offsets = np.flatnonzero(_is_one_of(masked, b'"[]{},'))
        is_quote = masked[offsets] == ord('"')
        offsets = offsets[~is_quote & (np.cumsum(is_quote) % 2 == in_string)]
        opens = _is_one_of(masked[offsets], b"[{")
        closes = _is_one_of(masked[offsets], b"]}")
        return cls(
            offsets,
            closes,
            np.cumsum(opens.astype(np.int64) - closes),
            (in_string + int(is_quote.sum())) % 2,
        )

    def stretch(self) -> Stretch:
        start_depths = self.depths[~self.closes]
        outermost = int(start_depths.min(initial=NO_START))
        return Stretch(
            self.in_string,
            int(self.depths[-1:].sum()),
            outermost,
            int((start_depths == outermost).sum()),
        )


class SplitArrays(NamedTuple):
    """Array ``elements`` (``file_no``, ``record_no``, ``text``) and the IDs of ``broken`` files, which yield no rows."""

    elements: DataFrame
    broken: set[int]


def split_arrays(
    spark: SparkSession, paths: Sequence[str], file_no: Column, appended: bool
) -> SplitArrays:
    """Split any number of files into their array elements, using a fixed number of Spark jobs.

    ``file_no`` must derive a unique ID from each file's ``_metadata``. A file is broken if it is truncated or is not an
    array. If ``appended`` is true, every ``][`` is treated as a comma. Otherwise the text is unchanged, and any
    subsequent array begins with an element that is not valid JSON.
    """
    split_columns = file_no.cast("bigint").alias("file_no"), F.col(
        "_metadata.file_block_start"
    ).alias("split")
    chunks_df = spark.read.text(list(paths), lineSep="{").select(
        *split_columns, F.col("value").cast("binary")
    )
    blocks_df = stored(
        chunks_df.mapInArrow(
            partial(_reassemble_blocks, appended=appended), BLOCK_SCHEMA
        ),
        "json-blocks",
    )

    file_states = defaultdict(Stretch)
    split_states = []
    for file_id, split, summaries in sorted(
        blocks_df.groupBy("file_no", "split")
        .agg(F.max_by("after", "block_no"))
        .collect()
    ):
        split_states.append((file_id, split, file_states[file_id]))
        file_states[file_id] = file_states[file_id].then(
            Stretch(*summaries[file_states[file_id].in_string])
        )
    malformed_ids = {
        file_id
        for file_id, state in file_states.items()
        if state.in_string or state.depth or state.outermost < 1
    }

    valid_splits_df = create_dataframe(
        spark,
        (row for row in split_states if row[0] not in malformed_ids),
        f"{SPLIT_SCHEMA}, origin array<bigint>",
    )
    valid_blocks_df = blocks_df.drop("after").join(
        broadcast_if_small(valid_splits_df), ["file_no", "split"]
    )
    fragments_df = valid_blocks_df.mapInArrow(
        partial(_split_into_fragments, appended=appended), FRAGMENT_SCHEMA
    )
    record_keys = ["file_no", "record_no"]
    text = F.col("text").cast("string").alias("text")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "block_no", text)))
    reassembled_df = (
        fragments_df.filter("NOT is_whole")
        .groupBy(*record_keys)
        .agg(F.array_join(sorted_fragments["text"], ""))
    )
    elements_df = (
        fragments_df.filter("is_whole").select(*record_keys, text).union(reassembled_df)
    )
    # Drop blank records: record 0 is the text before the first bracket, and an empty array yields one blank element.
    return SplitArrays(elements_df.filter(F.col("text").rlike(r"\S")), malformed_ids)


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``record_no`` (1-based, in file order) and ``text`` of every array element in a file.

    As in the other JSON loaders, every ``][`` is treated as a comma, even inside a string. Arrays may also be separated
    by whitespace. An empty file yields no elements, and a truncated file raises ``ValueError``.
    """
    if len(spark.read.text(path).inputFiles()) > 1:
        raise ValueError(f"{path} is not a single file")
    elements_df, malformed_ids = split_arrays(spark, [path], F.lit(0), appended=True)
    if malformed_ids:
        raise ValueError(f"{path} is cut off, or is not made of JSON arrays")
    return elements_df.drop("file_no")


def with_parsed_row(elements_df: DataFrame, columns: StructType) -> DataFrame:
    """Parse each element's ``text`` into a ``row`` column, which is null unless it is an object matching the schema."""
    # Wrapping the element in an object makes the parser also reject trailing content after its first value.
    wrapped = F.concat(F.lit('{"row":'), F.make_valid_utf8("text"), F.lit("}"))
    schema = StructType().add("row", columns).add("fault", StringType())
    parsed = F.from_json(
        wrapped,
        schema,
        UNLIMITED_LENGTH_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
    )
    return with_computed(elements_df, "row", parsed).withColumn(
        "row", F.when(F.isnull("row.fault"), F.col("row.row"))
    )


def load_huge_file(
    warehouse: Warehouse, table: str, path: str, columns: StructType | str
) -> None:
    """Append a file's objects to a table with their ``record_no``, unless the file is already in ``<table>_ledger``.

    Elements that are not objects or do not match the schema are written to ``<table>_rejects`` in the same commit.
    """
    spark = warehouse.spark
    full_path = files.qualify_path(warehouse.spark, path)
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    with warehouse.transaction() as txn:
        ledger = f"{table}_ledger"
        if (
            txn.has(ledger)
            and not txn.read(ledger).filter(F.col("file_path") == full_path).isEmpty()
        ):
            return
        parsed_df = with_parsed_row(read_elements(spark, path), schema)
        rejected_text = F.when(F.isnull("row"), F.col("text")).alias("rejected")
        records_df = stored(
            parsed_df.select("record_no", "row", rejected_text), "json-records"
        )
        source_path = F.lit(full_path).alias("file_path")
        txn.append_each(
            {
                table: records_df.filter("rejected IS NULL").select(
                    "record_no", "row.*"
                ),
                f"{table}_rejects": records_df.dropna(subset="rejected").select(
                    source_path, "record_no", "rejected"
                ),
                ledger: records_df.agg(
                    source_path,
                    F.count("*").alias("records"),
                    F.count("rejected").alias("rejected"),
                ),
            }
        )


def spool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spool all of a task's input batches to a temporary file, then yield them one at a time to bound memory use.

    A worker that writes large output while still receiving input can fill both socket buffers and stall the task.
    """
    if (first_batch := next(batches, None)) is None:
        return
    with tempfile.TemporaryFile() as file:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with pa.ipc.new_stream(file, first_batch.schema, options=options) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        file.seek(0)
        yield from pa.ipc.open_stream(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _reassemble_blocks(
    batches: Iterator[pa.RecordBatch], appended: bool
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's chunks into blocks, one batch at a time."""
    current_split = None
    for batch in filter(len, spool_batches(batches)):
        split_keys = np.column_stack(
            [batch["file_no"].to_numpy(), batch["split"].to_numpy()]
        )
        boundaries = np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            file_no, split = split_keys[start].tolist()
            if (file_no, split) != current_split:
                current_split, block_no, before = (
                    (file_no, split),
                    0,
                    [Stretch(0), Stretch(1)],
                )
            chunks = batch["value"][start:end].to_pylist()
            text = b"{".join([b"", *chunks] if split or block_no else chunks)
            if appended:
                text = text.replace(b"][", b",")
            after = [
                state.then(_Marks.of(text, state.in_string).stretch())
                for state in before
            ]
            block_key = dict(
                file_no=[file_no],
                split=[split],
                block_no=pa.array([block_no], pa.int32()),
            )
            yield pa.record_batch(
                dict(block_key, text=[text], before=[before], after=[after])
            )
            block_no, before = block_no + 1, after


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], appended: bool
) -> Iterator[pa.RecordBatch]:
    """Split blocks at element boundaries. The first and last fragments of a block may be partial elements."""
    for block in (
        block for batch in spool_batches(batches) for block in batch.to_pylist()
    ):
        split_state = Stretch(*block["origin"])
        block_state = split_state.then(Stretch(*block["before"][split_state.in_string]))
        tokens = _Marks.of(block["text"], block_state.in_string)
        is_top_level = block_state.depth + tokens.depths + tokens.closes == 1
        text = np.frombuffer(block["text"], np.uint8).copy()
        element_starts = tokens.places[is_top_level & ~tokens.closes]
        subsequent_starts = element_starts if block_state.starts else element_starts[1:]
        preserved_brackets = (
            [] if appended else subsequent_starts[text[subsequent_starts] == ord("[")]
        )
        text[
            np.setdiff1d(
                tokens.places[is_top_level], preserved_brackets, assume_unique=True
            )
        ] = ord(" ")
        offsets = np.concatenate(([0], element_starts, [len(text)])).astype(np.int32)
        indices = np.arange(len(offsets) - 1)
        yield pa.record_batch(
            {
                "record_no": block_state.starts + indices,
                "text": pa.Array.from_buffers(
                    pa.binary(),
                    len(indices),
                    [None, pa.py_buffer(offsets), pa.py_buffer(text)],
                ),
                "is_whole": (indices > 0) & (indices < indices[-1]),
                "file_no": np.full(len(indices), block["file_no"]),
                "split": np.full(len(indices), block["split"]),
                "block_no": np.full(len(indices), block["block_no"], np.int32),
            }
        )


def _is_one_of(values: np.ndarray, chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))[values]

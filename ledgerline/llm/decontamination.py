"""Detect benchmark contamination using approximate substring matching.

Documents and benchmark items are case-folded, and each run of non-alphanumeric characters is collapsed to one space.
Any sufficiently long substring of an item can match, regardless of its offset.

Documents are scanned once and never shuffled, whatever the benchmark's size. A small benchmark is broadcast. A large
one is written to the shared folder in bounded-size blocks, which each task matches against its documents one at a time.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.corpus import documents, text_or_empty
from ledgerline.llm.qgrams import MAX_WINDOW, QGramIndex, usable_q
from ledgerline.session import broadcast_if_small, stored, new_work_folder
from ledgerline.sources import files

SPACE = ord(" ")
CHUNK_BYTES = 1 << 21
# Amount of document text a task buffers for each pass over the benchmark blocks.
MAX_BUFFER_BYTES = 1 << 26
# Per-item overhead added to the text size when sizing blocks.
ITEM_BYTES = 16
MATCH_SCHEMA = "doc_id long, content long, item_id long, coverage double, edits int, start long, end long"


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a document against a benchmark item.

    A document matches if it contains any ``passage_chars`` consecutive characters of the item, with an edit rate of at
    most ``error_percent``. Shorter items must match in full. There is no minimum item length, so exclude items that
    could match by chance. ``q`` and ``block_bytes`` (the amount of benchmark indexed at once) affect only performance.
    """

    passage_chars: int = 96
    error_percent: int = 10
    q: int = 8
    block_bytes: int = 1 << 21

    def __post_init__(self):
        if not (
            1 <= self.passage_chars <= MAX_WINDOW
            and 0 <= self.error_percent < 100
            and self.q >= 1
        ):
            raise ValueError(
                f"passage_chars must lie in 1..{MAX_WINDOW} and error_percent in 0..99, and q be positive"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per document and matched item. ``benchmark`` has an integer ``item_id`` and a ``text`` column.

    ``coverage`` is the fraction of the item's passages found, and ``edits`` is the edit distance of the closest one.
    ``start`` and ``end`` are code point offsets spanning the best match of each passage, accurate to within its edit
    distance. ``content`` is a hash of the text that distinguishes rows with the same id.

    On either side, texts with no alphanumeric characters (including null and empty ones) never match, and long texts
    are searched in full. Duplicate rows count once, null is treated as a regular id, and other columns are ignored.
    The result is empty if either input is empty.
    """
    block_reader = _benchmark_block_reader(benchmark, tolerance.block_bytes)
    fold_table = docs.sparkSession.sparkContext.broadcast(_case_folding_table())

    def search_benchmark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _buffer_batches(
            arrays.rechunk_batches(batches, "text", CHUNK_BYTES)
        ):
            for searcher in (
                s
                for block in block_reader()
                for s in _build_searchers(block, fold_table.value, tolerance)
            ):
                yield from map(searcher.quotes, chunks)

    raw_matches = documents(docs, content=_content_hash()).mapInArrow(
        search_benchmark, MATCH_SCHEMA
    )
    agg_funcs = {"coverage": F.max, "edits": F.min, "start": F.min, "end": F.max}
    matches = raw_matches.groupBy("doc_id", "content", "item_id").agg(
        *(fn(name).alias(name) for name, fn in agg_funcs.items())
    )
    return stored(matches, "quotes")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, number of matched items (``n_items``) and maximum ``coverage``."""
    by_doc = find_benchmark_matches(docs, benchmark, tolerance).groupBy(
        F.struct("doc_id", "content").alias("quoting")
    )
    summary = by_doc.agg(
        F.count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    rows = docs.select("doc_id", _document_key().alias("quoting")).join(
        broadcast_if_small(summary), "quoting", "left"
    )
    flagged = rows.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "coverage",
    )
    return flagged.fillna(0, ["n_items", "coverage"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns. An empty benchmark drops nothing."""
    matched_keys = find_benchmark_matches(docs, benchmark, tolerance).select(
        F.struct("doc_id", "content").alias("quoting")
    )
    rows = docs.select(F.struct("*").alias("row"), _document_key().alias("quoting"))
    return rows.join(broadcast_if_small(matched_keys), "quoting", "left_anti").select(
        "row.*"
    )


def _content_hash() -> Column:
    return F.xxhash64("text")


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _content_hash().alias("content")
    )


def _benchmark_block_reader(
    benchmark: DataFrame, block_bytes: int
) -> Callable[[], Iterable[pa.Table]]:
    """Return a function that tasks call to iterate over the benchmark blocks."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + ITEM_BYTES)).first()[0] or 0)
        / block_bytes
    )
    if n_blocks <= 1:
        broadcast_items = spark.sparkContext.broadcast(items.toArrow())
        return lambda: [broadcast_items.value]

    folder = files.qualify_path(spark, new_work_folder(spark, "benchmark"))
    items.repartition(n_blocks, "item_id", "text").write.parquet(folder)
    file_names = files.list_matching_names(spark, f"{folder}/*.parquet")

    def read_blocks() -> Iterator[pa.Table]:
        filesystem, path = files.resolve_arrow_path(folder)
        return (
            pq.read_table(f"{path}/{name}", filesystem=filesystem, use_threads=False)
            for name in file_names
        )

    return read_blocks


def _buffer_batches(chunks: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_bytes += chunk.nbytes
        if n_bytes >= MAX_BUFFER_BYTES:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _build_searchers(
    items: pa.Table, fold_table: np.ndarray, tolerance: MatchTolerance
) -> Iterator["_Searcher"]:
    """Yield one searcher per q-gram length. Short items need shorter q-grams to keep their full edit budget."""
    normalised = [
        _normalise_text(text, fold_table)[0] for text in items["text"].to_pylist()
    ]
    rows_by_q = defaultdict(list)
    for row, item in enumerate(normalised):
        if width := min(len(item), tolerance.passage_chars):
            rows_by_q[usable_q(width, tolerance.error_percent, tolerance.q)].append(row)
    for q, rows in rows_by_q.items():
        ids = items["item_id"].combine_chunks().take(rows)
        yield _Searcher(
            ids, [normalised[row] for row in rows], fold_table, tolerance, q
        )


class _Searcher:
    def __init__(
        self,
        ids: pa.Array,
        items: list[np.ndarray],
        fold_table: np.ndarray,
        tolerance: MatchTolerance,
        q: int,
    ):
        self.ids, self.folding = ids, fold_table
        self.index = QGramIndex(
            items, tolerance.passage_chars, tolerance.error_percent, q
        )
        self.lengths = np.array(list(map(len, items)))
        self.widths = np.minimum(self.lengths, tolerance.passage_chars)

    def quotes(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        normalised, source_positions = zip(
            *(_normalise_text(text, self.folding) for text in chunk["text"].to_pylist())
        )
        padding = np.zeros(self.index.margin, np.uint32)
        concatenated = np.concatenate(
            [padding, *(part for text in normalised for part in (text, padding))]
        )
        offsets = len(padding) + arrays.sizes_to_offsets(
            [len(text) + len(padding) for text in normalised]
        )

        # Track the edit distance and end offset of the best match per (document, item, passage).
        best = np.empty((5, 0), np.int64)
        for items, passages, ends, edits in self.index.search(concatenated):
            best = np.hstack(
                (
                    best,
                    (
                        np.searchsorted(offsets, ends - 1, "right") - 1,
                        items,
                        passages,
                        edits,
                        ends,
                    ),
                )
            )
            best = best[:, np.lexsort(best[::-1])]
            best = best[:, arrays.changes(*best[:3])]
        runs = arrays.run_offsets(*best[:2])
        (rows, items), (edits, first_ends) = best[:2, runs[:-1]], np.minimum.reduceat(
            best[3:], runs[:-1], axis=1
        )
        spans = zip(
            first_ends - self.widths[items], np.maximum.reduceat(best[4], runs[:-1]) - 1
        )
        source_spans = [
            source_positions[row].take(np.subtract(span, offsets[row]), mode="clip")
            for row, span in zip(rows, spans)
        ]
        first_positions, last_positions = (
            np.array(source_spans, np.int64).reshape(-1, 2).T
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "content": chunk["content"].take(rows),
                "item_id": self.ids.take(items),
                "coverage": np.diff(runs) / (self.lengths - self.widths + 1)[items],
                "edits": edits.astype(np.int32),
                "start": first_positions,
                "end": last_positions + 1,
            }
        )


def _normalise_text(text: str, fold_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and their positions in the original text."""
    code_points = fold_table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    source_positions = np.flatnonzero(keep_mask)
    if len(source_positions) and code_points[source_positions[-1]] == SPACE:
        source_positions = source_positions[:-1]
    return code_points[source_positions], source_positions


def _case_folding_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(char.casefold()[0]) if char.isalnum() else SPACE for char in characters],
        np.uint32,
    )

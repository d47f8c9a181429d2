"""Exact substring deduplication: remove every long byte string that occurred earlier in the corpus.

A single suffix index does not scale to a large corpus, so equal strings are co-located first. A *window* is a string
of the minimum length. Its *anchor* (minimizer) is its rarest short substring, with ties broken by smallest hash, so
equal windows have equal anchors. A *segment* is a run of windows with the same anchor; its window count is about a
third of the window length. Preferring rare substrings anchors a window where it differs from heavily duplicated text
or boilerplate. Otherwise all variants of that text would share a few anchors and cause skew.

Exact duplicate documents are handled first. For all other text, hashes only determine shard assignment, and
duplicates are identified by interval expansion on each shard's Burrows-Wheeler transform.

1. Segment metadata, without the text, is partitioned by anchor and sorted by digest. Segments with a very common
   anchor are partitioned by document instead to balance tasks. A segment with a unique anchor has no duplicate.
2. Segments with the same digest as an earlier one (*followers*) are sharded with that segment (their *leader*).
   Adjacent segments are merged into one *passage*, and a passage with many followers is replicated across shards.
3. The remaining segments are sharded by anchor. If an anchor has too much data for one shard, its segments go through
   a second pass with whole windows as anchors. These have few distinct segments each, so no further pass is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import arrays, burrows_wheeler
from ledgerline.llm.arrays import Texts
from ledgerline.llm.corpus import PortableBroadcast, documents_with_ids
from ledgerline.operators.schemas import union_all
from ledgerline.session import broadcast_if_small, stored, get_parallelism

MAX_LENGTH = 1000
MAX_SEGMENT_WINDOWS = 256
SHARD_BYTES = 1 << 17
# A passage merges segments whose leaders start within PASSAGE_BYTES; about FOLLOWERS_PER_SHARD passages share a shard.
PASSAGE_BYTES = 1024
FOLLOWERS_PER_SHARD = 32
# Anchors are computed one stride at a time so that a position fits in the low bits of a hash.
STRIDE = 1 << 17
POSITION_MASK = np.uint64(2 * STRIDE - 1)
# Document sampling ratio (1 in N) and broadcast limit for common anchors. Neither affects the result.
PROBE_RATIO = 32
MAX_COMMON_ANCHORS = 100_000
# Short substrings sampled at least this often get a grade that increases with their count. All others count as rare.
MIN_GRADED_COUNT = 4
MAX_GRADED = 1 << 20
SLOTS_PER_GRADED = 16
GRADE_BITS = 4

SEGMENT_SCHEMA = (
    "anchor long, digest long, doc_id long, start int, end int, periodic boolean"
)
SPAN_SCHEMA = "doc_id long, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, crowded_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings and return each document's ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-long string that also starts earlier: in a document with a
    smaller id, or earlier in the same document, including overlaps. Matches are evaluated on the original input and
    never cross documents. Spans are maximal UTF-8 byte ranges with an exclusive end. A span may split a character, so
    ``kept`` may not be valid UTF-8.

    Null text is treated as empty, and long text is searched in full. For duplicate ids the greatest text is used.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= min_bytes <= MAX_LENGTH or crowded_bytes > burrows_wheeler.MAX_BYTES:
        raise ValueError(
            f"min_bytes must lie between 1 and {MAX_LENGTH}, and crowded_bytes must fit into a shard"
        )
    texts = documents_with_ids(docs).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )
    duplicate_docs = _duplicate_document_spans(texts, min_bytes)
    originals = texts.join(broadcast_if_small(duplicate_docs), "doc_id", "left_anti")
    fragments = originals.withColumn("start", F.lit(0))
    anchor_bytes = max(1, min_bytes // 3)
    candidates = _candidate_spans(fragments, texts, min_bytes, anchor_bytes)
    leaders = candidates.filter("is_passage IS NULL")
    passages = candidates.filter("is_passage")
    anchor_sizes = leaders.groupBy("anchor").agg(
        F.sum(F.col("end") - F.col("start")).alias("load")
    )
    skewed_anchors = broadcast_if_small(
        stored(anchor_sizes.filter(F.col("load") > crowded_bytes), "crowded")
    )
    if not skewed_anchors.isEmpty():
        reanchored = _candidate_spans(
            leaders.join(skewed_anchors, "anchor", "left_semi"),
            texts,
            min_bytes,
            min_bytes,
        )
        candidates = union_all(
            [leaders.join(skewed_anchors, "anchor", "left_anti"), passages, reanchored]
        )
    return _remove_spans(
        texts, duplicate_docs.unionByName(_shared_windows(candidates, min_bytes))
    )


def _duplicate_document_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the full span of each document that has at least ``min_bytes`` and duplicates an earlier document."""
    span_cols = F.lit(0).alias("start"), F.length("bytes").alias("end")
    spans = texts.select(
        "doc_id", *span_cols, F.unhex(F.sha2("bytes", 256)).alias("digest")
    )
    digests = stored(spans.filter(F.col("end") >= min_bytes), "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members")
    )
    members = digests.join(
        broadcast_if_small(stored(groups.filter("members > 1"), "copied")), "digest"
    )
    return stored(
        members.filter("doc_id > first_id").select("doc_id", "start", "end"),
        "whole-copies",
    )


def _candidate_spans(
    fragments: DataFrame, texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the spans of ``fragments`` that may contain duplicates, with their bytes and ``anchor`` shard key."""
    spark = fragments.sparkSession
    # Anchors are biased toward substrings that are rare in the grading sample, so count them in a second sample too.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(PROBE_RATIO))
    samples = stored(fragments.filter(bucket < 2), "probes")
    grades = _estimate_frequency_grades(
        samples.filter(bucket == 1), window, anchor_bytes
    )
    # An anchor is common if either sample suggests enough segments to give every task a full shard of followers.
    min_count = get_parallelism(spark) * FOLLOWERS_PER_SHARD // PROBE_RATIO + 1
    sampled = (
        _split_into_segments(samples.filter(bucket == i), window, anchor_bytes, grades)
        for i in range(2)
    )
    common = union_all(
        [_common_anchors(segments, min_count) for segments in sampled]
    ).distinct()
    linked = _link_followers(
        _split_into_segments(fragments, window, anchor_bytes, grades), common
    )
    segments = _link_leaders(stored(linked, "segments"))
    leaders = segments.filter("leader_id IS NULL").drop("leader_id", "leader_start")
    return stored(
        _with_bytes(union_all([leaders, _passages(segments.dropna())]), texts), "rivals"
    )


def _split_into_segments(
    fragments: DataFrame,
    window: int,
    anchor_bytes: int,
    grades: PortableBroadcast[np.ndarray],
) -> DataFrame:
    """Split text fragments into segments. A segment is ``periodic`` if it contains its anchor more than once."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = Texts.of(batch["bytes"])
            doc_ids = batch["doc_id"].to_numpy()
            shifts = batch["start"].to_numpy() - offsets[:-1]
            for pos in range(0, len(data) - window + 1, STRIDE):
                part = data[pos : pos + STRIDE + window - 1]
                anchors, starts, ends, periodic = _anchored_runs(
                    part, offsets - pos, window, anchor_bytes, grades.value
                )
                row_idx = np.searchsorted(offsets, pos + starts, "right") - 1
                yield pa.record_batch(
                    {
                        "anchor": anchors.view(np.int64),
                        "digest": arrays.span_hashes(part, starts, ends).view(np.int64),
                        "doc_id": doc_ids[row_idx],
                        "start": (pos + starts + shifts[row_idx]).astype(np.int32),
                        "end": (pos + ends + shifts[row_idx]).astype(np.int32),
                        "periodic": periodic,
                    }
                )

    return fragments.select("doc_id", "start", "bytes").mapInArrow(
        segment_batches, SEGMENT_SCHEMA
    )


def _anchored_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    anchor_bytes: int,
    grades: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start, end and periodic flag of each run of same-anchor windows within a single text."""
    hashes = arrays.window_hashes(data, anchor_bytes)
    graded = (
        grades.take(_hash_slots(hashes, grades)).astype(np.uint64) << 64 - GRADE_BITS
        | hashes >> GRADE_BITS
    )
    sort_keys = graded & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minima = arrays.window_minima(sort_keys, window - anchor_bytes + 1)
    inner_offsets = offsets[(offsets > 0) & (offsets < len(data))]
    is_split = arrays.changes(minima)
    is_split[
        np.concatenate((inner_offsets, inner_offsets - window + 1)).clip(
            0, len(minima) - 1
        )
    ] = True
    splits = np.flatnonzero(is_split)
    end_idx = np.searchsorted(offsets, splits, "right")
    in_bounds = splits + window <= offsets[end_idx]
    runs = arrays.run_offsets(
        hashes[minima[splits] & POSITION_MASK], end_idx, in_bounds
    )[:-1]
    run_starts = splits[runs][in_bounds[runs]]
    run_ends = np.append(splits[runs][1:], len(minima))[in_bounds[runs]]

    counts = (run_ends - run_starts - 1) // MAX_SEGMENT_WINDOWS + 1
    starts = np.repeat(run_starts, counts) + MAX_SEGMENT_WINDOWS * arrays.ranges(
        np.zeros_like(counts), counts
    )
    lasts = np.minimum(starts + MAX_SEGMENT_WINDOWS, np.repeat(run_ends, counts)) - 1
    return (
        arrays.mix64(hashes[minima[starts] & POSITION_MASK]),
        starts,
        lasts + window,
        minima[starts] != minima[lasts],
    )


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map hashes to slots in ``table`` using their high bits."""
    return ((hashes >> 32) * len(table) >> 32).view(np.int64)


def _estimate_frequency_grades(
    sample: DataFrame, window: int, anchor_bytes: int
) -> PortableBroadcast[np.ndarray]:
    """Estimate frequency grades of short substrings, indexed by hash slot; 0 means rare.

    An inaccurate grade only affects performance. Common text has common anchors, so only the substrings around those
    anchors are counted.
    """

    def count_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = Texts.of(batch["bytes"])
            for pos in range(0, len(data) - window + 1, STRIDE):
                part = data[pos : pos + STRIDE + window - 1]
                anchors, starts, ends, _ = _anchored_runs(
                    part, offsets - pos, window, anchor_bytes, zero_grades.value
                )
                is_common = (
                    common_bc.value.take(
                        np.searchsorted(common_bc.value, anchors), mode="clip"
                    )
                    == anchors
                )
                positions = arrays.ranges(
                    starts[is_common], (ends - starts)[is_common] - anchor_bytes + 1
                )
                hashes = arrays.window_hashes(part, anchor_bytes)[
                    np.flatnonzero(np.bincount(positions))
                ]
                hashes, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    zero_grades = PortableBroadcast(sample.sparkSession, np.zeros(1, np.uint8))
    if anchor_bytes == window:
        return zero_grades
    common = _common_anchors(
        _split_into_segments(sample, window, anchor_bytes, zero_grades),
        MIN_GRADED_COUNT,
    ).toArrow()
    if not len(common):
        return zero_grades
    common_bc = PortableBroadcast(
        sample.sparkSession, np.sort(common["anchor"].to_numpy().view(np.uint64))
    )
    subtotals = sample.select("bytes").mapInArrow(
        count_substrings, "hash long, count long"
    )
    totals = (
        subtotals.groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= MIN_GRADED_COUNT)
    )
    most_common = stored(
        totals.orderBy(F.desc("count"), "hash").limit(MAX_GRADED), "common-substrings"
    ).toArrow()
    grades = np.zeros(len(most_common) * SLOTS_PER_GRADED + 1, np.uint8)
    log4_counts = (
        (np.log2(most_common["count"].to_numpy()) // 2)
        .clip(1, (1 << GRADE_BITS) - 1)
        .astype(np.uint8)
    )
    np.maximum.at(
        grades,
        _hash_slots(most_common["hash"].to_numpy().view(np.uint64), grades),
        log4_counts,
    )
    return PortableBroadcast(sample.sparkSession, grades)


def _common_anchors(segments: DataFrame, min_count: int) -> DataFrame:
    """Return the most frequent anchors with at least ``min_count`` segments, up to ``MAX_COMMON_ANCHORS``."""
    common = segments.groupBy("anchor").count().filter(F.col("count") >= min_count)
    most_common = common.orderBy(F.desc("count"), "anchor").limit(MAX_COMMON_ANCHORS)
    return stored(
        most_common.select("anchor", F.lit(True).alias("is_common")), "common-anchors"
    )


def _link_followers(segments: DataFrame, common: DataFrame) -> DataFrame:
    """Add the position of each segment's *leader*, the first in its batch with the same digest; null for leaders.

    Segments that cannot share a window with another are dropped. A ``common`` anchor, or one at a batch boundary, may
    continue in another batch, so its segments are retained. Only the leaders of such anchors keep their ``digest``.
    """

    def find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            is_leader = arrays.changes(anchors, batch["digest"].to_numpy())
            runs = arrays.run_offsets(anchors)
            may_continue = (
                batch["is_common"].is_valid().to_numpy(zero_copy_only=False)[runs[:-1]]
            )
            may_continue[[0, -1]] = True
            may_match = (arrays.segment_sums(is_leader, runs) > 1) | may_continue
            keep = (
                ~is_leader
                | np.repeat(may_match, np.diff(runs))
                | batch["periodic"].to_numpy(zero_copy_only=False)
            )
            leader_idx = pa.array(
                np.maximum.accumulate(np.arange(len(is_leader)) * is_leader),
                mask=is_leader,
            )
            digests = pa.array(
                batch["digest"].to_numpy(),
                mask=~(is_leader & np.repeat(may_continue, np.diff(runs))),
            )
            linked = batch.drop_columns(
                ["digest", "periodic", "is_common"]
            ).append_column("digest", digests)
            linked = linked.append_column("leader_id", batch["doc_id"].take(leader_idx))
            linked = linked.append_column(
                "leader_start", batch["start"].take(leader_idx)
            )
            yield linked.filter(keep)

    shuffled = segments.join(F.broadcast(common), "anchor", "left").repartition(
        F.expr("if(is_common, doc_id, anchor)")
    )
    ordered = shuffled.sortWithinPartitions("anchor", "digest", "doc_id", "start")
    return ordered.mapInArrow(
        find_leaders,
        f"anchor long, {SPAN_SCHEMA}, digest long, leader_id long, leader_start int",
    )


def _link_leaders(segments: DataFrame) -> DataFrame:
    """Deduplicate leaders across batches by linking later ones to the first with the same anchor and digest."""
    by_digest = Window.partitionBy("anchor", "digest").orderBy("doc_id", "start")
    is_duplicate = F.row_number().over(by_digest) > 1
    source_cols = {"leader_id": "doc_id", "leader_start": "start"}
    links = {
        name: F.when(is_duplicate, F.first(source).over(by_digest))
        for name, source in source_cols.items()
    }
    relinked = stored(
        segments.filter("digest IS NOT NULL").withColumns(links), "leaders"
    )
    return segments.filter("digest IS NULL").unionByName(relinked).drop("digest")


def _passages(followers: DataFrame) -> DataFrame:
    """Merge followers into passages, each sharing a new ``anchor`` with a span that covers its leaders.

    Followers of a heavily duplicated passage are salted across shards so that they do not all land in one task.
    """
    source_keys = ["leader_id", "stretch"]
    aligned = followers.selectExpr(
        "*",
        f"leader_start div {PASSAGE_BYTES} AS stretch",
        "start - leader_start AS shift",
    )
    grouped = aligned.groupBy(*source_keys, "doc_id", "shift")
    passages = stored(
        grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")),
        "passages",
    )
    shard_counts = passages.groupBy(*source_keys).agg(
        F.ceil(F.count("*") / FOLLOWERS_PER_SHARD).alias("shards")
    )
    hot_keys = broadcast_if_small(
        stored(shard_counts.filter("shards > 1"), "much-copied")
    )
    salt = F.pmod(F.xxhash64("doc_id", "shift"), "shards")
    follower_spans = passages.join(hot_keys, source_keys, "left").withColumn(
        "anchor", F.xxhash64(*source_keys, salt)
    )
    leader_spans = follower_spans.groupBy(
        "anchor", F.col("leader_id").alias("doc_id")
    ).agg(F.expr("min(start - shift) AS start"), F.expr("max(end - shift) AS end"))
    return leader_spans.union(follower_spans.select(*leader_spans.columns)).withColumn(
        "is_passage", F.lit(True)
    )


def _with_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "bytes"):
            row_idx, spans = (
                chunk["wanted"].value_parent_indices(),
                chunk["wanted"].flatten(),
            )
            starts, ends = spans.field("start"), spans.field("end")
            doc_bytes = chunk["bytes"].to_pylist()
            positions = zip(
                *(column.to_numpy().tolist() for column in (row_idx, starts, ends))
            )
            span_bytes = pa.array(
                [doc_bytes[row][start:end] for row, start, end in positions],
                pa.binary(),
            )
            columns = [chunk["doc_id"].take(row_idx), *spans.flatten(), span_bytes]
            yield pa.record_batch(columns, ["doc_id", *span_cols, "bytes"])

    span_cols = ["start", "end", "anchor", "is_passage"]
    doc_spans = stored(
        segments.groupBy("doc_id").agg(
            F.collect_list(F.struct(*span_cols)).alias("wanted")
        ),
        "wanted",
    )
    matched_docs = texts.join(
        broadcast_if_small(doc_spans.select("doc_id")), "doc_id", "left_semi"
    )
    schema = f"{SPAN_SCHEMA}, anchor long, is_passage boolean, bytes binary"
    return matched_docs.join(doc_spans.hint("merge"), "doc_id").mapInArrow(
        extract_bytes, schema
    )


def _documents_with_spans(spans: DataFrame) -> DataFrame:
    """Return the distinct document ids in ``spans``, so that other documents need not be shuffled for the join."""
    return broadcast_if_small(stored(spans.select("doc_id").distinct(), "owners"))


def _shared_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return the spans of windows that also occur in an earlier segment or earlier in the same segment."""

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        runs = arrays.run_offsets(shard["anchor"].to_numpy())
        sizes = arrays.segment_sums(
            shard["end"].to_numpy() - shard["start"].to_numpy(), runs
        )
        parts = (
            shard[runs[anchors.start] : runs[anchors.stop]]
            for anchors in arrays.slice_by_size(sizes, SHARD_BYTES)
        )
        return pa.concat_tables(_duplicate_spans(part, window) for part in parts)

    total_bytes = segments.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    n_shards = max(
        get_parallelism(segments.sparkSession), total_bytes // (4 * SHARD_BYTES)
    )
    sharded = segments.withColumn("shard", F.pmod("anchor", F.lit(n_shards))).groupBy(
        "shard"
    )
    return stored(
        sharded.applyInArrow(find_shard_duplicates, SPAN_SCHEMA), "shared-windows"
    )


def _duplicate_spans(segments: pa.Table, window: int) -> pa.Table:
    data, offsets = Texts.of(segments["bytes"].combine_chunks())
    n_windows = np.diff(offsets) - window + 1
    doc_ranks = np.unique(segments["doc_id"].to_numpy(), return_inverse=True)[1]
    positions = np.full(len(data), burrows_wheeler.NO_POSITION)
    corpus_starts = doc_ranks << 32 | segments["start"].to_numpy()
    positions[arrays.ranges(offsets[:-1], n_windows)] = arrays.ranges(
        corpus_starts, n_windows
    )
    duplicates = burrows_wheeler.find_repeat_occurrences(data, positions, window)
    row_idx = np.searchsorted(offsets, duplicates, "right") - 1
    starts = (
        duplicates - offsets[row_idx] + segments["start"].to_numpy()[row_idx]
    ).astype(np.int32)
    runs = arrays.run_offsets(row_idx, duplicates - np.arange(len(duplicates)))
    doc_ids = segments["doc_id"].take(row_idx[runs[:-1]])
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts[runs[:-1]],
            "end": starts[runs[1:] - 1] + window,
        }
    )


def _remove_spans(texts: DataFrame, spans_to_remove: DataFrame) -> DataFrame:
    def remove_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "bytes"):
            data, offsets = Texts.of(chunk["bytes"])
            row_idx, starts, ends = _merge_spans(chunk["removed"], offsets)
            list_offsets = np.searchsorted(row_idx, np.arange(len(offsets))).astype(
                np.int32
            )
            spans = pa.StructArray.from_arrays(
                [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
            )
            gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
            retained = np.concatenate([data[start:end] for start, end in gaps])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": pa.ListArray.from_arrays(list_offsets, spans),
                    "kept": Texts(
                        retained,
                        offsets - arrays.sizes_to_offsets(ends - starts)[list_offsets],
                    ).to_binary(),
                }
            )

    doc_spans = spans_to_remove.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("removed")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    matched_ids = _documents_with_spans(spans_to_remove)
    matched_docs = texts.join(matched_ids, "doc_id", "left_semi").join(
        doc_spans, "doc_id"
    )
    all_docs = matched_docs.unionByName(
        texts.join(matched_ids, "doc_id", "left_anti"), allowMissingColumns=True
    )
    return all_docs.mapInArrow(remove_batch_spans, schema)


def _merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Return their row indices, and starts and ends in the concatenated text."""
    row_idx = spans.value_parent_indices().to_numpy()
    starts, ends = (
        np.sort(column.to_numpy() + offsets[row_idx])
        for column in spans.flatten().flatten()
    )
    is_run_start = arrays.changes(row_idx) | (starts > np.roll(ends, 1))
    return row_idx[is_run_start], starts[is_run_start], ends[np.roll(is_run_start, -1)]

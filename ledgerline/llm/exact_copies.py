"""Sort-based exact deduplication.

The corpus is range-partitioned on boundaries sampled from the normalised bytes. Spark's external sort makes equal texts
adjacent within each partition, and each text is compared in full with the previous one, so hash collisions cannot
affect the result.

The partition key has a bounded size: a text prefix, plus a hash and an id used only as tie-breakers. A group of
duplicates, or of texts with a common prefix, can therefore span any number of partitions. The runs at both ends of each
partition are sorted again recursively, one text per run, until the remainder fits in a single partition.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import lower_case
from ledgerline.llm import arrays
from ledgerline.llm.corpus import deduplicate_by_id
from ledgerline.session import broadcast_if_small, stored

Normaliser = Callable[[Column], Column]

SPLITTER_BYTES = 64
RANGES_PER_SPLIT = 2
ROWS_PER_RANGE = 1_000_000
# Number of partitions whose open runs are merged into one partition in the next sort pass.
FAN_IN = 256
KEEP_ORDERINGS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
# A run of equal texts. Its content is retained only while the run is open, i.e. may continue in another partition.
RUN_SCHEMA = "content binary, tie long, keep_id long, text_sha256 binary, members array<long>, group_size long"


def unchanged(text: Column) -> Column:
    return text


def without_case_and_spacing(text: Column) -> Column:
    """Lowercase and trim the text, collapsing each run of whitespace to one space."""
    return F.trim(F.regexp_replace(lower_case(text), r"(?U)\s+", " "))


def find_duplicate_groups(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Return each row's ``doc_id``, ``kept`` and ``text_sha256``, with its group's ``keep_id`` and ``group_size``.

    ``keep`` selects the ``smallest`` or ``largest`` id among equal texts. Null text is treated as empty, and long texts
    are compared in full. Identical rows are each counted and get the same result. A null id is kept only if its group
    has no other id. Other columns are ignored, and empty input returns no rows.
    """
    if keep not in KEEP_ORDERINGS:
        raise ValueError(f"keep must be one of {sorted(KEEP_ORDERINGS)}, not {keep!r}")
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(
        normalise(F.coalesce("text", F.lit(""))).cast("binary").alias("content"),
        doc_id.alias("keep_id"),
        F.array(doc_id).alias("members"),
        F.lit(1).cast("long").alias("group_size"),
    )
    groups = _group_duplicates(
        rows, _range_count(docs), KEEP_ORDERINGS[keep]("keep_id")
    )
    return groups.withColumn("doc_id", F.explode("members")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Keep one row per distinct text, preserving all columns and the original text.

    Rows are first deduplicated by id, keeping the text that sorts last. Rows with a null id are always kept.
    """
    unique_docs = deduplicate_by_id(docs)
    drop_ids = (
        find_duplicate_groups(unique_docs, normalise, keep)
        .filter("NOT kept")
        .select("doc_id")
    )
    rows = unique_docs.select(F.struct("*").alias("row"), "doc_id")
    return rows.join(
        broadcast_if_small(stored(drop_ids, "copies")), "doc_id", "left_anti"
    ).select("row.*")


def _range_count(docs: DataFrame) -> int:
    """Derive the partition count from the row count and input splits (whose size Spark bounds) without reading text."""
    n_rows, last_split = (
        docs.select(F.spark_partition_id().alias("split"))
        .agg(F.count("*"), F.max("split"))
        .first()
    )
    return max(RANGES_PER_SPLIT * ((last_split or 0) + 1), n_rows // ROWS_PER_RANGE)


def _tie_break() -> Column:
    return F.xxhash64("content")


def _group_duplicates(
    rows: DataFrame, n_partitions: int, keep_order: Column
) -> DataFrame:
    """Return ``members`` lists with the id, size and digest of their full group. Each list covers at most one partition."""
    keyed = rows.withColumns(
        {"head": F.substring("content", 1, SPLITTER_BYTES), "tie": _tie_break()}
    )
    # The input split id breaks ties between rows with the same text and id.
    partitioned = keyed.withColumn("split", F.spark_partition_id())
    partitioned = partitioned.repartitionByRange(
        n_partitions, "head", "tie", "keep_id", "split"
    )
    ordered = partitioned.sortWithinPartitions(
        "head", "tie", "content", keep_order
    ).select(
        "content",
        "tie",
        "keep_id",
        F.unhex(F.sha2("content", 256)).alias("text_sha256"),
        "members",
        "group_size",
    )
    runs = stored(
        ordered.mapInArrow(_runs_of_range, RUN_SCHEMA).withColumn(
            "run", F.monotonically_increasing_id()
        ),
        "runs",
    )
    if n_partitions == 1:
        return runs

    open_runs = runs.dropna(subset="content").selectExpr(
        "content", "keep_id", "array(run) AS members", "group_size"
    )
    merged_runs = _group_duplicates(
        open_runs, math.ceil(n_partitions / FAN_IN), keep_order
    )
    run_groups = merged_runs.select(
        F.explode("members").alias("run"),
        F.struct("keep_id", "group_size").alias("whole"),
    )
    group_columns = {
        name: F.coalesce(f"whole.{name}", name) for name in ("keep_id", "group_size")
    }
    return (
        runs.drop("content")
        .join(broadcast_if_small(run_groups), "run", "left")
        .withColumns(group_columns)
    )


def _runs_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the runs in a sorted partition. Runs with the same tie-break hash as its first or last text are open."""
    pending, first_hash = [], None
    for batch in filter(len, batches):
        runs = _merge_neighbours(pa.concat_batches([*pending, batch]))
        hashes = runs["tie"].to_numpy()
        first_hash = hashes[0] if first_hash is None else first_hash
        tail_start = arrays.run_offsets(hashes)[-2]
        pending = [runs[tail_start:]]
        yield _mark_open_runs(
            runs[:tail_start], is_open=hashes[:tail_start] == first_hash
        )
    yield from (_mark_open_runs(runs, is_open=True) for runs in pending)


def _mark_open_runs(runs: pa.RecordBatch, is_open: np.ndarray | bool) -> pa.RecordBatch:
    return runs.set_column(0, "content", pc.if_else(is_open, runs["content"], None))


def _merge_neighbours(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse each run of equal ``content`` into its first row, concatenating members and summing group sizes."""
    content = rows["content"]
    members = rows["members"]
    is_boundary = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    runs = np.flatnonzero(np.concatenate(([True], is_boundary, [True])))
    merged_columns = [
        pa.ListArray.from_arrays(
            members.offsets.take(runs), members.values, members.type
        ),
        arrays.segment_sums(rows["group_size"].to_numpy(), runs),
    ]
    first_rows = rows.drop_columns(["members", "group_size"]).take(runs[:-1])
    return pa.record_batch([*first_rows.columns, *merged_columns], rows.schema)

"""Count keys extracted from texts, such as words or byte n-grams, and sum per-key weights for each document."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.arrays import Texts
from ledgerline.session import stored

# Maps each text's bytes to a sequence of keys, which are signed 64-bit integers between 0 and 2**63.
KeyExtractor = Callable[[Texts], Texts]

# A task buffers KEYS_PER_SORT keys per sort, and flushes its partial counts at KEYS_PER_TASK distinct keys.
KEYS_PER_SORT = 1 << 22
KEYS_PER_TASK = 1 << 21
BROADCAST_KEYS = 2_000_000


def count_keys(corpus: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` in the whole corpus (``seen``) and in the training rows flagged ``learn`` (``learnt``)."""

    def iter_flagged_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for chunk in arrays.rechunk_batches(batches, "text"):
            keys, offsets = extract_keys(Texts.of(chunk["text"]))
            buffer.append(
                keys << 1
                | np.repeat(
                    chunk["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
                )
            )
            if sum(map(len, buffer)) >= KEYS_PER_SORT:
                keys, buffer = np.concatenate(buffer), []
                yield keys
        if buffer:
            yield np.concatenate(buffer)

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for new_keys in iter_flagged_keys(batches):
            keys, counts = _merge_counts(keys, counts, new_keys)
            if len(keys) >= KEYS_PER_TASK:
                yield pa.record_batch({"flagged": keys, "n": counts})
                keys = counts = np.empty(0, np.int64)
        yield pa.record_batch({"flagged": keys, "n": counts})

    by_key = corpus.mapInArrow(count_partition_keys, "flagged long, n long").groupBy(
        F.expr("flagged >>> 1").alias("key")
    )
    return stored(
        by_key.agg(
            F.sum("n").alias("seen"), F.expr("sum(n * (flagged & 1))").alias("learnt")
        ),
        "counts",
    )


def sum_weights(
    corpus: DataFrame,
    extract_keys: KeyExtractor,
    weights: DataFrame,
    broadcast_keys: int,
) -> DataFrame:
    """Return each document's ``n_keys`` and the sum over its keys of every ``weights`` column except key and seen.

    Up to ``broadcast_keys`` of the most frequent keys are broadcast for a map-side lookup. The remaining keys are
    joined, and are too rare to skew that join.
    """
    weight_cols = [name for name in weights.columns if name not in ("key", "seen")]
    freq_bucket = F.floor(F.log2("seen"))
    sizes = dict(sorted(weights.groupBy(freq_bucket).count().collect(), reverse=True))
    top_buckets = [
        bucket
        for bucket, total in zip(sizes, accumulate(sizes.values()))
        if total <= broadcast_keys
    ]
    is_frequent = freq_bucket >= min(top_buckets, default=64)
    head = weights.where(is_frequent).toArrow().sort_by([("seen", "descending")])
    weight_arrays = {
        name: np.append(head[name].to_numpy(), 0.0) for name in weight_cols
    }
    broadcast_weights = corpus.sparkSession.sparkContext.broadcast(
        (pd.Index(head["key"].to_numpy()), weight_arrays)
    )

    def sum_broadcast_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, values = broadcast_weights.value
        for chunk in arrays.rechunk_batches(batches, "text"):
            keys, offsets = extract_keys(Texts.of(chunk["text"]))
            positions = index.get_indexer(keys)
            missing = np.flatnonzero(positions < 0)
            tail_keys = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets).astype(np.int32), keys[missing]
            )
            totals = {
                name: arrays.segment_sums(values[name][positions], offsets, np.float64)
                for name in weight_cols
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_keys": np.diff(offsets),
                    "rest": tail_keys,
                }
                | totals
            )

    schema = "doc_id long, n_keys long, rest array<long>" + "".join(
        f", {name} double" for name in weight_cols
    )
    partial_sums = stored(
        corpus.select("doc_id", "text").mapInArrow(sum_broadcast_weights, schema),
        "partial-sums",
    )
    tail = partial_sums.select("doc_id", F.explode("rest").alias("key")).join(
        weights.where(~is_frequent), "key"
    )
    combined = partial_sums.drop("rest").unionByName(
        tail.select("doc_id", *weight_cols), allowMissingColumns=True
    )
    return combined.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ["n_keys", *weight_cols])
    )


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    new_keys.sort()
    runs = arrays.run_offsets(new_keys)
    keys = np.concatenate((keys, new_keys[runs[:-1]]))
    counts = np.concatenate((counts, np.diff(runs)))
    order = np.argsort(keys, kind="stable")
    runs = arrays.run_offsets(keys[order])
    return keys[order[runs[:-1]]], arrays.segment_sums(counts[order], runs)

"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is modelled as eight binary decisions, most significant bit first. Each decision has a context tree over the
preceding bytes. A node averages its Krichevsky-Trofimov (KT) estimate with the product of its children. KT estimates
depend only on counts, so the trees can be built in any order: first the subtrees below three bytes of context, in
shards; then the nodes with two bytes of context, from their children; finally the top two levels (at most 255 * 257 nodes).

An n-gram is a little-endian integer: the highest byte is the prediction target, and lower bytes are progressively older
context. A node id is its decision (a leading 1, then the bits already decided) followed by its context, so its parent
is ``node >> 8``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.arrays import Texts
from ledgerline.session import stored, get_parallelism

DEPTHS = range(3, 7)
# Sentinel byte that never occurs in UTF-8. It terminates each text and left-pads the initial context.
BOUNDARY = 0xFF
NGRAMS_PER_SHARD = 100_000
NODE_SCHEMA = "node long, zeros long, ones long, log_p double"


class _Subtrees(NamedTuple):
    """Results for one bit position: the depth-3 nodes, and each n-gram's node index, bit and bit probability."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    places: np.ndarray
    bits: np.ndarray
    probabilities: np.ndarray


def byte_ngrams(texts: Texts, depth: int) -> Texts:
    """Return an n-gram with ``depth`` bytes of context for every byte of each text and for its terminator."""
    n_texts = len(texts.offsets) - 1
    pad_positions = np.concatenate(
        (np.repeat(texts.offsets[:-1], depth), texts.offsets[1:])
    )
    windows = arrays.sliding_uint64(np.insert(texts.data, pad_positions, BOUNDARY))
    starts = (texts.offsets + (depth + 1) * np.arange(n_texts + 1)).tolist()
    ngrams = np.concatenate(
        [windows[start : end - depth] for start, end in zip(starts, starts[1:])]
    )
    return Texts(
        ngrams.view(np.int64) & (1 << 8 * (depth + 1)) - 1,
        texts.offsets + np.arange(n_texts + 1),
    )


def ngram_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Fit on the ``learnt`` counts and return ``key``, ``seen`` and ``score`` (log10 probability of the last byte)."""
    spark = ngrams.sparkSession
    n_shards = max(get_parallelism(spark), ngrams.count() // NGRAMS_PER_SHARD)
    shard_key = F.shiftright("key", 8 * (depth - 3)).bitwiseAND(0xFFFFFF)
    sharded = ngrams.withColumn(
        "shard", F.pmod(F.xxhash64(shard_key), F.lit(n_shards))
    ).groupBy("shard")

    def compute_subtree_roots(shard: pa.Table) -> pa.Table:
        nodes, counts, log_weighted = map(
            np.concatenate, zip(*(trees[:3] for trees in _weigh_subtrees(shard, depth)))
        )
        root_table = pa.table(
            {
                "node": nodes,
                "zeros": counts[:, 0],
                "ones": counts[:, 1],
                "log_p": log_weighted,
            }
        )
        return root_table.append_column(
            "shard", pa.repeat(shard["shard"][0], len(root_table))
        )

    def weigh_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_weighted, weights = map(
                pa.array, _weigh_nodes(_bit_counts(batch), batch["log_p"].to_numpy())
            )
            yield batch.drop_columns("log_p").append_column(
                "log_p", log_weighted
            ).append_column("trust", weights)

    roots = stored(
        sharded.applyInArrow(compute_subtree_roots, f"{NODE_SCHEMA}, shard long"),
        "subtree-roots",
    )
    parents = stored(
        _sum_by_parent(roots).mapInArrow(weigh_parents, f"{NODE_SCHEMA}, trust double"),
        "subtree-parents",
    )
    top_levels = spark.sparkContext.broadcast(
        _weigh_top_levels(_sum_by_parent(parents).toArrow())
    )

    def score_shard(shard: pa.Table, parent_table: pa.Table) -> pa.Table:
        (top_probs, residual_weights), parent_table = (
            top_levels.value,
            parent_table.sort_by("node"),
        )
        nodes = parent_table["node"].to_numpy()
        weights = parent_table["trust"].to_numpy()
        bit_probs = _next_bit_probabilities(_bit_counts(parent_table))
        scores = np.zeros(len(shard))
        for trees in _weigh_subtrees(shard, depth):
            parent = np.searchsorted(nodes, trees.nodes >> 8)[trees.places]
            mixture = trees.probabilities + weights[parent] * (
                bit_probs[parent, trees.bits] - trees.probabilities
            )
            scores += np.log10(
                top_probs[nodes[parent] >> 8, trees.bits]
                + residual_weights[nodes[parent] >> 8] * mixture
            )
        return pa.table({"key": shard["key"], "seen": shard["seen"], "score": scores})

    shard_parents = (
        roots.select("shard", F.shiftright("node", 8).alias("node"))
        .distinct()
        .join(parents, "node")
    )
    with_parents = sharded.cogroup(shard_parents.groupBy("shard"))
    return stored(
        with_parents.applyInArrow(score_shard, "key long, seen long, score double"),
        "byte-model",
    )


def _sum_by_parent(nodes: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("zeros", "ones", "log_p"))
    return nodes.groupBy(F.shiftright("node", 8).alias("node")).agg(*totals)


def _bit_counts(nodes: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack((nodes["zeros"].to_numpy(), nodes["ones"].to_numpy()), axis=1)


def _weigh_subtrees(shard: pa.Table, depth: int) -> Iterator[_Subtrees]:
    keys = shard["key"].to_numpy()
    train_counts = shard["learnt"].to_numpy()
    symbols = keys >> 8 * depth
    contexts = keys & (1 << 8 * depth) - 1
    for remaining_bits in range(8, 0, -1):
        bits = symbols >> remaining_bits - 1 & 1
        nodes, node_indices = np.unique(
            (256 + symbols) >> remaining_bits << 8 * depth | contexts,
            return_inverse=True,
        )
        counts = (
            np.bincount(2 * node_indices + bits, train_counts, 2 * len(nodes))
            .astype(np.int64)
            .reshape(-1, 2)
        )
        log_weighted = _log_kt(counts)
        probs = _next_bit_probabilities(counts)[node_indices, bits]
        for _ in range(depth - 3):
            sibling_offsets = arrays.run_offsets(nodes >> 8)
            nodes = nodes[sibling_offsets[:-1]] >> 8
            node_indices = arrays.owners(sibling_offsets)[node_indices]
            counts = np.add.reduceat(counts, sibling_offsets[:-1])
            log_weighted, weights = _weigh_nodes(
                counts, np.add.reduceat(log_weighted, sibling_offsets[:-1])
            )
            probs += weights[node_indices] * (
                _next_bit_probabilities(counts)[node_indices, bits] - probs
            )
        yield _Subtrees(nodes, counts, log_weighted, node_indices, bits, probs)


def _weigh_top_levels(node_totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return, per depth-1 node, its and the root's contribution to each bit probability, and the residual weight."""
    nodes = node_totals["node"].to_numpy()
    counts = np.zeros((256 * 256, 2), np.int64)
    log_children = np.zeros(256 * 256)
    counts[nodes], log_children[nodes] = (
        _bit_counts(node_totals),
        node_totals["log_p"].to_numpy(),
    )
    log_weighted, weights = _weigh_nodes(counts, log_children)
    root_counts = counts.reshape(256, 256, 2).sum(axis=1)
    _, root_weights = _weigh_nodes(
        root_counts, log_weighted.reshape(256, 256).sum(axis=1)
    )
    residual = np.repeat(1 - root_weights, 256)
    root_probs = np.repeat(
        root_weights[:, None] * _next_bit_probabilities(root_counts), 256, axis=0
    )
    return root_probs + (residual * weights)[:, None] * _next_bit_probabilities(
        counts
    ), residual * (1 - weights)


def _weigh_nodes(
    counts: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log of each node's weighted probability, and the posterior weight of its KT estimate."""
    log_estimate = _log_kt(counts)
    log_total = np.logaddexp(log_estimate, log_children)
    return log_total - math.log(2), np.exp(log_estimate - log_total)


def _next_bit_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts[:, :1] + counts[:, 1:] + 1)


def _log_kt(counts: np.ndarray) -> np.ndarray:
    """Return the natural log of the KT probability for the given counts of zeros and ones."""
    zeros, ones = counts.T
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - 2 * math.lgamma(0.5)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_pylist()])[
        encoded.indices.to_numpy()
    ]

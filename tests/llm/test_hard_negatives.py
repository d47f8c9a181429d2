import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives
from ledgerline.llm.bit_planes import BitPlaneLayout, inner_products
from ledgerline.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.support import assert_same_rows, rows, read_stored_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label string"


def reference_hard_negatives(vectors, anchor_step, config):
    quantized = {}
    for vec_id, vector, label in vectors:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [math.floor(config.scale * x) for x in vector]
            quantized[vec_id] = max(row, quantized.get(vec_id, row))
    for anchor, (label, anchor_vector) in quantized.items():
        if anchor % anchor_step == 0:
            scores = {
                other: sum(x * y for x, y in zip(anchor_vector, row[1]))
                for other, row in quantized.items()
            }
            ranking = sorted(
                set(quantized) - {anchor}, key=lambda other: (-scores[other], other)
            )
            for positive in [
                other for other in ranking if quantized[other][0] == label
            ][: config.positives]:
                low, high = (
                    config.min_percent * scores[positive],
                    config.max_percent * scores[positive],
                )
                negatives = [
                    other
                    for other in ranking
                    if quantized[other][0] != label
                    and low <= 100 * scores[other] <= high
                ]
                for rank, negative in enumerate(negatives[: config.negatives], 1):
                    yield anchor, positive, rank, negative, scores[positive], scores[
                        negative
                    ]


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    records = [
        (i - 40, [rng.uniform(-1, 1) for _ in range(11)], rng.choice("aaabcd"))
        for i in range(260)
    ]
    duplicates = [(1000 + i, records[0][1], "ab"[i % 2]) for i in range(100)]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 11,
        [0.5],
        [1.0, None],
        [math.nan] * 11,
        [math.inf],
        [-math.inf],
        [-1.0] * 19,
        [-1e-9],
    ]
    records += [
        (5_000_000_000 + 5 * i, vector, "a")
        for i, vector in enumerate(edge_case_vectors)
    ]
    edge_case_rows = [
        (None, [1.0], "a"),
        (2000, [1.0] * 11, None),
        (2005, [1.0], "alone"),
        (records[5][0], [0.25] * 11, "d"),
    ]
    return [
        *records,
        *duplicates,
        *edge_case_rows,
        records[0],
        (2010, [1.0], "apart"),
        (2011, [-1.0], "apart"),
    ]


@pytest.mark.parametrize(
    "planes, score_type", [(1, np.int32), (9, np.int32), (30, np.int64)]
)
def test_lookup_tables_compute_exact_inner_products(planes, score_type):
    limit = 1 << planes - 1
    anchors, candidates = np.split(
        np.random.default_rng(planes).integers(-limit, limit, (2500, 21)), [7]
    )
    candidates[0], candidates[1] = -limit, limit - 1
    layout = BitPlaneLayout(planes, 3, score_type)
    tables = layout.subset_sums(pa.array(list(anchors)))
    codes = layout.codes(layout.pack(pa.array(list(candidates))))
    assert np.array_equal(inner_products(tables, codes), anchors @ candidates.T)


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 4, 0, 100, scale=2), MiningConfig(scale=1 << 28)],
)
def test_triplets_match_brute_force_reference(
    cluttered, vectors, monkeypatch, nothing_broadcast, mining
):
    for name, limit in {
        "BLOCK_ROWS": 100,
        "BLOCK_ANCHORS": 30,
        "ANCHORS_PER_TABLE": 7,
    }.items():
        monkeypatch.setattr(hard_negatives, name, limit)
    expected = list(reference_hard_negatives(vectors, 5, mining))
    assert len(expected) > 500
    vectors_df = cluttered(VECTOR_SCHEMA, vectors).withColumns(
        dict.fromkeys(["id", "score", "rank", "tile"], F.lit(1))
    )
    assert_same_rows(
        mine_hard_negatives(vectors_df, F.col("vec_id") % 5 == 0, mining), expected
    )


def test_triplets_from_stored_embeddings_match_reference(spark, data_dir):
    records = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_stored_rows(data_dir, "embeddings")
    ]
    triplets_df = mine_hard_negatives(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0
    )
    assert_same_rows(triplets_df, reference_hard_negatives(records, 50, MiningConfig()))


@pytest.mark.parametrize(
    "vectors",
    [[], [(0, None, "a")], [(1, [1.0], "a"), (2, [1.0], "a")], [(0, [], "a")]],
)
def test_input_without_anchor_positive_pairs_returns_no_rows(table, vectors):
    assert (
        rows(mine_hard_negatives(table(VECTOR_SCHEMA, *vectors), F.col("vec_id") == 0))
        == []
    )


def test_rejects_scores_that_overflow_64_bits(table):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(table(VECTOR_SCHEMA, (0, [1e30], "a")), F.lit(True))

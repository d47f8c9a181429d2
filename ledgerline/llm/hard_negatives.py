"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Every anchor is scored exactly against every row, using lookup tables over bit planes. Anchors and rows are
hash-partitioned into blocks by id, so frequent labels or vectors cause no skew, and nothing is broadcast. Each task
scores one anchor block against one row block and emits only the top-k rows per anchor. The first pass finds the
positives and the second finds the negatives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.values import is_true
from ledgerline.llm.bit_planes import GROUP_SIZE, BitPlaneLayout, inner_products
from ledgerline.session import stored

# Upper bounds on the average number of rows, anchors and vector components per block.
BLOCK_ROWS = 1 << 16
BLOCK_ANCHORS = 1 << 14
BLOCK_COMPONENTS = 1 << 22
# Minimum block size when shrinking blocks to use all cores.
MIN_BLOCK_ROWS = 1 << 12
ANCHORS_PER_TABLE = 64
MATCH_COLUMNS = ("anchor_id", "positive_id", "positive_score", "id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining: up to ``positives`` per anchor and up to ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. Lower scores give little
    training signal, and higher ones are likely mislabelled positives. Each component ``x`` is quantised to
    ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "counts and scale must be at least 1, and the percentages must ascend from 0 to 100"
            )


class _ScoreMatrix(NamedTuple):
    """Scores of a batch of anchors against candidate rows, which are sorted by ``ids``."""

    anchors: pa.RecordBatch
    ids: np.ndarray
    values: np.ndarray
    same_label: np.ndarray


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the positive and negative scores.

    ``embeddings`` has an integer ``vec_id``, an array ``embedding`` and a ``label`` of any primitive type.
    A score is the integer inner product with the anchor. Rows are ranked by descending score, then ascending id.
    An anchor's positives are the top-ranked other rows with its label; pairs without a negative are omitted.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the maximum by label and vector. Other columns are ignored, and
    empty input returns no rows. Raises ``ValueError`` if the vector norms are so large that a score might overflow
    64 bits.
    """
    vectors = stored(_quantise(embeddings, is_anchor, config.scale), "quantised")
    scanner = _BlockScanner(vectors)
    anchors = vectors.filter("is_anchor").select("id", "label", "components")

    matches = scanner.run(
        anchors, partial(_select_positives, count=config.positives), same_label=True
    )
    top_positives = _first(matches, ["anchor_id"], config.positives)
    one_percent = F.col("score").cast("decimal(20,0)") / 100
    bounds = F.ceil(one_percent * config.min_percent).alias("low"), F.floor(
        one_percent * config.max_percent
    ).alias("high")
    positive = F.struct("id", "score", *bounds).cast(
        "struct<id: long, score: long, low: long, high: long>"
    )
    positives = top_positives.groupBy("anchor_id").agg(
        F.collect_list(positive).alias("positives")
    )

    with_positives = anchors.join(positives.withColumnRenamed("anchor_id", "id"), "id")
    matches = scanner.run(
        with_positives,
        partial(_select_negatives, count=config.negatives),
        same_label=False,
    )
    return _first(matches, ["anchor_id", "positive_id"], config.negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


class _BlockScanner:
    """Scores anchors against all rows, block by block. The rows are materialised once as bit planes."""

    def __init__(self, vectors: DataFrame):
        norm = F.sqrt(
            F.aggregate("components", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        stats = vectors.withColumn("norm", norm).agg(
            F.count("*"),
            F.count_if("is_anchor"),
            F.max(F.size("components")),
            F.max(
                F.greatest(
                    F.array_max("components"), F.bitwise_not(F.array_min("components"))
                )
            ),
            F.max("norm") * F.max(F.when(F.col("is_anchor"), F.col("norm"))),
        )
        n_rows, n_anchors, dimensions, max_magnitude, score_bound = (
            stat or 1 for stat in stats.first()
        )
        self.layout = layout = BitPlaneLayout(
            max_magnitude.bit_length() + 1,
            math.ceil(dimensions / GROUP_SIZE),
            _score_type(score_bound),
        )

        block_capacity = max(BLOCK_COMPONENTS // dimensions, 1)
        target_parallelism = min(
            vectors.sparkSession.sparkContext.defaultParallelism,
            n_rows // MIN_BLOCK_ROWS,
        )
        self.row_blocks = max(
            math.ceil(n_rows / min(BLOCK_ROWS, block_capacity)), target_parallelism
        )
        self.anchor_blocks = math.ceil(n_anchors / min(BLOCK_ANCHORS, block_capacity))

        @F.arrow_udf("binary")
        def pack_bit_planes(components: pa.Array) -> pa.Array:
            return layout.pack(components)

        self.rows = stored(
            vectors.select(
                "id", "label", pack_bit_planes("components").alias("planes")
            ),
            "bit-planes",
        )

    def run(
        self,
        anchors: DataFrame,
        selector: Callable[[_ScoreMatrix], Iterator[tuple]],
        same_label: bool,
    ) -> DataFrame:
        """Score each pair of blocks and return the matches chosen by ``selector`` as :data:`MATCH_COLUMNS`.

        If ``same_label`` is set, rows whose label matches no anchor in the current batch are not scored.
        """
        layout = self.layout

        def score_blocks(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            matrices = _compute_scores(anchor_block, row_block, layout, same_label)
            selected = [
                np.stack(columns, dtype=np.int64)
                for scores in matrices
                for columns in selector(scores)
            ]
            return pa.table(
                list(
                    np.hstack([np.empty((len(MATCH_COLUMNS), 0), np.int64), *selected])
                ),
                names=MATCH_COLUMNS,
            )

        def group_by_tile(
            df: DataFrame,
            block_column: str,
            n_blocks: int,
            other_column: str,
            n_other_blocks: int,
        ):
            bucketed = df.withColumn(
                block_column, F.pmod(F.xxhash64("id"), F.lit(n_blocks))
            )
            replicated = bucketed.withColumn(
                other_column,
                F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1).cast("long"))),
            )
            tile = (F.col("anchor_block") * self.row_blocks + F.col("row_block")).cast(
                "int"
            )
            tiled = replicated.select(*df.columns, tile.alias("tile"))
            return tiled.repartitionById(n_blocks * n_other_blocks, "tile").groupBy(
                "tile"
            )

        anchor_axis = ("anchor_block", self.anchor_blocks)
        row_axis = ("row_block", self.row_blocks)
        tiles = group_by_tile(anchors, *anchor_axis, *row_axis).cogroup(
            group_by_tile(self.rows, *row_axis, *anchor_axis)
        )
        return tiles.applyInArrow(
            score_blocks, ", ".join(f"{name} long" for name in MATCH_COLUMNS)
        )


def _quantise(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: is_true(F.abs(x) < math.inf))
    row = F.struct(
        "label",
        F.transform(vector, lambda x: F.floor(x * scale)).alias("components"),
        is_true(is_anchor).alias("is_anchor"),
    )
    valid_rows = embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    )
    keyed = valid_rows.select(
        F.col("vec_id").cast("long").alias("id"), row.alias("row")
    )
    return keyed.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def _score_type(bound: float) -> type:
    """Return the narrowest integer type for scores up to ``bound``, with a margin for rounding error."""
    for score_type in (np.int32, np.int64):
        if bound * 1.000001 < np.iinfo(score_type).max:
            return score_type
    raise ValueError("the scores might not fit 64 bits; use a smaller scale")


def _compute_scores(
    anchors: pa.Table, rows: pa.Table, layout: BitPlaneLayout, same_label: bool
) -> Iterator[_ScoreMatrix]:
    rows = rows.sort_by("id")
    labels = pc.unique(anchors["label"])
    ids = rows["id"].to_numpy()
    codes = layout.codes(rows["planes"].combine_chunks())
    row_labels = pc.index_in(rows["label"], labels).fill_null(-1).to_numpy()
    for batch in (
        anchors.sort_by("label").combine_chunks().to_batches(ANCHORS_PER_TABLE)
    ):
        anchor_labels = pc.index_in(batch["label"], labels).to_numpy()
        row_filter = np.isin(row_labels, anchor_labels) if same_label else slice(None)
        if len(batch) and len(ids[row_filter]):
            values = inner_products(
                layout.subset_sums(batch["components"]), codes[:, :, row_filter]
            )
            yield _ScoreMatrix(
                batch,
                ids[row_filter],
                values,
                anchor_labels[:, None] == row_labels[row_filter],
            )


def _select_positives(scores: _ScoreMatrix, count: int) -> Iterator[tuple]:
    anchor_ids = scores.anchors["id"].to_numpy()
    for anchors, rows in _best(
        scores.values, scores.same_label & (anchor_ids[:, None] != scores.ids), count
    ):
        ids_and_scores = scores.ids[rows], scores.values[anchors, rows]
        yield anchor_ids[anchors], *ids_and_scores, *ids_and_scores


def _select_negatives(scores: _ScoreMatrix, count: int) -> Iterator[tuple]:
    positives = scores.anchors["positives"]
    lengths = positives.value_lengths().to_numpy()
    offsets = positives.offsets.to_numpy()
    for i in range(lengths.max()):
        anchors = np.flatnonzero(lengths > i)
        positive_ids, positive_scores, low, high = (
            field.to_numpy()
            for field in positives.values.take(offsets[anchors] + i).flatten()
        )
        anchor_ids = scores.anchors["id"].to_numpy()[anchors]
        values = scores.values[anchors]
        in_range = (values >= low.astype(values.dtype)[:, None]) & (
            values <= high.astype(values.dtype)[:, None]
        )
        for pairs, rows in _best(values, in_range & ~scores.same_label[anchors], count):
            yield anchor_ids[pairs], positive_ids[pairs], positive_scores[
                pairs
            ], scores.ids[rows], values[pairs, rows]


def _best(
    values: np.ndarray, is_eligible: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of each row's top ``count`` eligible values, highest first. Ties go to the lowest column."""
    sentinel = np.iinfo(values.dtype).min
    remaining = np.where(is_eligible, values, sentinel)
    rows = np.arange(len(values))
    for _ in range(count):
        columns = remaining.argmax(axis=1)
        has_match = remaining[rows, columns] != sentinel
        yield rows[has_match], columns[has_match]
        remaining[rows, columns] = sentinel


def _first(matches: DataFrame, partition_by: list[str], count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(F.desc("score"), "id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= count)

"""Find the key ranges in which two tables differ, without joining their rows.

Each leaf stores the row count and a 128-bit digest for one key range. The digest is order-independent but sensitive
to duplicates. Each parent node aggregates its children. Tasks partially aggregate their rows into leaves, so no input
row is shuffled and hot keys cause no skew. Trees are compared top-down, descending only into mismatched nodes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerline.functions.names import named
from ledgerline.functions.values import any_of, row_hashes
from ledgerline.operators.schemas import union_all, with_common_types
from ledgerline.session import broadcast_if_small, stored
from ledgerline.validation.compare import differing_rows

RANGE_KEYS = 200
FAN_OUT = 256
# Maximum number of key spans in a scan filter, which can be pushed down to Parquet or a database.
SCAN_SPANS = 64
# Maximum number of hash buckets in the first pass, so each task emits far fewer leaves than the rows it reads.
HASHED_RANGES = 1 << 16
# Mismatched ranges are subdivided if they exceed their expected row count by more than this factor.
CROWDED = 8
SMALLEST_KEY, LARGEST_KEY = -(2**63), 2**63 - 1
DIGESTS = ("first", "second")


@dataclass(frozen=True)
class HashTree:
    """Hash tree with leaves-first ``levels`` of ``node``, ``row_count`` and digest. Leaf n starts at key n * width.

    Two trees are comparable if their tables have the same columns and types and their ranges have the same width.
    """

    levels: Sequence[DataFrame]
    width: int

    @classmethod
    def of(cls, table: DataFrame, key: str, width: int = RANGE_KEYS) -> "HashTree":
        """Build a tree in one table scan. The key must be a non-null integer but need not be unique."""
        if width < 1 or not isinstance(table.schema[key].dataType, IntegralType):
            raise ValueError(
                f"ranges need a width of at least 1 and an integer key, not {width} and {key}"
            )
        # Sum the hashes, since duplicate rows would cancel out under XOR.
        leaf_digests = (
            F.xxhash64(F.sum(row_hash.cast("decimal(28,0)")))
            for row_hash in row_hashes(table.schema)
        )
        by_range = table.groupBy(_floor_divide(named(key), width).alias("node"))
        levels = [
            stored(
                by_range.agg(F.count("*"), *leaf_digests).toDF(
                    "node", "row_count", *DIGESTS
                ),
                "hash-tree",
            )
        ]
        n_nodes, n_non_null = levels[0].agg(F.count("*"), F.count("node")).first()
        if n_non_null < n_nodes:
            raise ValueError(f"some rows have no {key} and would lie in no range")
        while n_nodes > FAN_OUT:
            digests = (
                F.bit_xor(F.xxhash64("node", "row_count", name)).alias(name)
                for name in DIGESTS
            )
            by_parent = levels[-1].groupBy(
                _floor_divide(F.col("node"), FAN_OUT).alias("node")
            )
            levels.append(
                stored(
                    by_parent.agg(F.sum("row_count").alias("row_count"), *digests),
                    "hash-tree",
                )
            )
            n_nodes = levels[-1].count()
        return cls(levels, width)

    @classmethod
    def from_nodes(cls, nodes: DataFrame, width: int) -> "HashTree":
        """Rebuild a tree from the saved output of :meth:`nodes`."""
        max_level = nodes.agg(F.max("level")).first()[0] or 0
        return cls(
            [
                nodes.filter(F.col("level") == index).drop("level")
                for index in range(max_level + 1)
            ],
            width,
        )

    def nodes(self) -> DataFrame:
        return union_all(
            level.withColumn("level", F.lit(index))
            for index, level in enumerate(self.levels)
        )

    def ranges(self) -> DataFrame:
        """Return ``range_lo`` and ``row_count`` for each non-empty range."""
        return self.levels[0].select(
            _first_key(F.col("node"), self.width).alias("range_lo"), "row_count"
        )


@dataclass(frozen=True)
class Drift:
    """Mismatched ``nodes`` at one tree level, with ``source_rows`` and ``target_rows``. Each spans ``width`` keys."""

    nodes: DataFrame
    width: int

    @classmethod
    def between(cls, source: HashTree, target: HashTree) -> "Drift":
        """Find the ranges whose rows or duplicate counts differ between the two tables."""
        if source.width != target.width:
            raise ValueError("the ranges of the two trees differ in width")
        drift = None
        for level_pair in reversed(list(zip(source.levels, target.levels))):
            sides = zip(level_pair, (True, False))
            nodes = union_all(
                level.withColumn("in_source", F.lit(in_source))
                for level, in_source in sides
            )
            drift = cls(
                stored(
                    _find_mismatched_nodes(
                        drift.within(nodes, "node") if drift else nodes
                    ),
                    "drift",
                ),
                FAN_OUT,
            )
        return cls(drift.nodes, source.width)

    def ranges(self) -> DataFrame:
        return self.nodes.select(
            _first_key(F.col("node"), self.width).alias("range_lo"),
            "source_rows",
            "target_rows",
        )

    def within(self, table: DataFrame, key: str) -> DataFrame:
        """Filter a table to these ranges, using coarse key predicates to prune the scan."""
        return self.holding(
            table.filter(any_of(named(key).between(*span) for span in self._spans())),
            named(key),
        )

    def holding(self, table: DataFrame, range_key: Column) -> DataFrame:
        """Keep rows whose ``range_key`` falls in these ranges. Small range sets are broadcast to avoid a shuffle."""
        mismatched_nodes = broadcast_if_small(
            self.nodes.select(F.col("node").alias("_node"))
        )
        return table.join(
            mismatched_nodes,
            _floor_divide(range_key, self.width) == F.col("_node"),
            "left_semi",
        )

    def _spans(self) -> list[tuple[int, int]]:
        bounds = F.min("node"), F.max("node")
        low, high = self.nodes.agg(*bounds).first()
        if low is None:
            return []
        spans = self.nodes.groupBy(
            _floor_divide(F.col("node"), (high - low) // (SCAN_SPANS - 1) + 1)
        ).agg(*bounds)
        return [
            (
                max(first * self.width, SMALLEST_KEY),
                min((last + 1) * self.width - 1, LARGEST_KEY),
            )
            for _, first, last in sorted(spans.collect())
        ]


@dataclass(frozen=True)
class _Suspects:
    """Candidate rows still to be compared: ``n_rows`` across both tables, from ``n_ranges`` mismatched ranges."""

    sides: Sequence[DataFrame]
    n_rows: int
    n_ranges: int = 1

    def by_key(self, key: str, width: int) -> "_Suspects":
        drift = Drift.between(*(HashTree.of(side, key, width) for side in self.sides))
        return self._cut_to(drift, [drift.within(side, key) for side in self.sides])

    def by_hash(self, key: str, n_ranges: int, seed: int) -> "_Suspects":
        bucket = F.pmod(F.xxhash64(F.lit(seed), named(key)), F.lit(n_ranges))
        drift = Drift.between(
            *(
                HashTree.of(side.withColumn("_place", bucket), "_place", 1)
                for side in self.sides
            )
        )
        return self._cut_to(drift, [drift.holding(side, bucket) for side in self.sides])

    def _cut_to(self, drift: Drift, parts: list[DataFrame]) -> "_Suspects":
        """Narrow the candidates to ``parts``, materializing small subsets to avoid rescanning the full tables."""
        n_ranges, n_rows = drift.nodes.agg(
            F.count("*"), F.expr("coalesce(sum(source_rows + target_rows), 0)")
        ).first()
        if CROWDED * n_rows <= self.n_rows:
            parts = [stored(part, "drifted-rows") for part in parts]
        return _Suspects(parts, n_rows, n_ranges)


def range_start(key: Column, width: int = RANGE_KEYS) -> Column:
    """Return a key's ``range_lo``: the key rounded down to a multiple of ``width``."""
    return _first_key(_floor_divide(key, width), width)


def filter_to_mismatched_ranges(
    source: DataFrame, target: DataFrame, key: str, width: int = RANGE_KEYS
) -> list[DataFrame]:
    """Filter both tables to their mismatched ranges, keeping all rows of every key that has a difference.

    Ranges are sized to hold about ``width`` rows, however sparse the keys are. If keys are non-integer or include
    nulls, they are hashed into buckets; this reduces the shuffle just as much but cannot prune the scans. If the
    mismatched ranges are oversized, as with clustered keys, only their rows are rehashed into smaller buckets.
    """
    if width < 1:
        raise ValueError(f"ranges need a width of at least 1, not {width}")
    sides = with_common_types(source, target)
    rows_per_range = 2 * width
    int_key = (
        named(key)
        if isinstance(sides[0].schema[key].dataType, IntegralType)
        else F.lit(None)
    )
    key_stats = union_all(sides).agg(
        F.count("*"), F.count(int_key), F.min(int_key), F.max(int_key)
    )
    n_rows, n_int_keys, low, high = key_stats.first()
    candidates = _Suspects(sides, n_rows)
    n_ranges = n_rows // rows_per_range + 1
    if 0 < n_int_keys == n_rows:
        candidates = candidates.by_key(
            key, min((high - low) // n_ranges + 1, LARGEST_KEY)
        )
    else:
        candidates = candidates.by_hash(key, min(n_ranges, HASHED_RANGES), seed=1)
    if candidates.n_rows > CROWDED * rows_per_range * candidates.n_ranges:
        candidates = candidates.by_hash(
            key, candidates.n_rows // rows_per_range, seed=2
        )
    return list(candidates.sides)


def differing_rows_by_hash(
    source: DataFrame, target: DataFrame, key: str, width: int = RANGE_KEYS
) -> DataFrame:
    """Return the same result as ``differing_rows``, using an extra scan to shuffle only rows in mismatched ranges."""
    return differing_rows(*filter_to_mismatched_ranges(source, target, key, width), key)


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    fingerprint = F.struct("row_count", *DIGESTS)
    source, target = (
        F.max(F.when(F.col("in_source") == side, fingerprint)) for side in (True, False)
    )
    paired = nodes.groupBy("node").agg(source.alias("source"), target.alias("target"))
    counts = (
        F.coalesce(f"{side}.row_count", F.lit(0)).alias(f"{side}_rows")
        for side in ("source", "target")
    )
    return paired.filter(~F.col("source").eqNullSafe(F.col("target"))).select(
        "node", *counts
    )


def _floor_divide(number: Column, divisor: int) -> Column:
    """Divide and round down. The result is exact for all 64-bit integers."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "bigint"
    )


def _first_key(node: Column, width: int) -> Column:
    return F.coalesce(F.try_multiply(node, F.lit(width)), F.lit(SMALLEST_KEY))

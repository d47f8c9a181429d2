"""Solve the 0/1 knapsack problem exactly for each group."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import get_parallelism


def solve_knapsack(
    df: DataFrame,
    group_col: str,
    item_col: str,
    cost_col: str,
    value_col: str,
    capacity: int,
) -> DataFrame:
    """Return each group's ``item_count`` and optimal selection: ``best_value``, ``chosen`` items and ``used`` capacity.

    Item IDs, costs and values must be integers; convert monetary amounts to cents first. Rows without a group,
    without a positive value, or with a cost outside 1 to ``capacity`` are ignored.

    Dominated items are pruned, first within salted partitions of a group and then across the whole group. This
    preserves the optimum and limits each group to about ``capacity * ln(capacity)`` items, regardless of input size.
    """
    n_partitions = get_parallelism(df.sparkSession)
    valid_df = df.filter(
        F.col(group_col).isNotNull()
        & F.col(cost_col).between(1, capacity)
        & (F.col(value_col) > 0)
    ).select(
        group_col,
        F.col(item_col).cast("bigint").alias("item"),
        F.col(cost_col).cast("bigint").alias("cost"),
        F.col(value_col).cast("bigint").alias("value"),
        F.lit(1).alias("stands_for"),
    )
    salt = F.pmod(F.xxhash64("item"), F.lit(n_partitions))
    candidates_df = _prune_items(
        _prune_items(valid_df, [group_col, salt], capacity), [group_col], capacity
    )

    # Use a fixed partition count: the data is small but compute-heavy, which AQE coalescing cannot account for.
    sorted_items = F.sort_array(F.collect_list(F.struct("item", "cost", "value")))
    grouped = candidates_df.repartition(n_partitions, group_col).groupBy(group_col)
    solutions_df = grouped.agg(
        F.sum("stands_for").alias("item_count"),
        _select_optimal_items(sorted_items, capacity).alias("best"),
    )
    return solutions_df.select(group_col, "item_count", "best.*")


def _prune_items(
    df: DataFrame, partition_cols: list[Column | str], capacity: int
) -> DataFrame:
    """Keep the ``capacity // c`` highest-value items of each cost ``c``, since no more than that can fit.

    The top item of each cost is always retained and carries the pre-pruning count for that cost in ``stands_for``.
    """
    rank_window = Window.partitionBy(*partition_cols, "cost").orderBy(
        F.desc("value"), "item"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.row_number().over(rank_window)
    item_count = F.when(
        rank == 1, F.sum("stands_for").over(unbounded_window)
    ).otherwise(0)
    ranked_df = df.withColumns({"rank": rank, "stands_for": item_count})
    return ranked_df.filter(F.col("rank") * F.col("cost") <= capacity).drop("rank")


def _select_optimal_items(items: Column, capacity: int) -> Column:
    @F.arrow_udf("struct<best_value: bigint, chosen: array<bigint>, used: bigint>")
    def solve_batch(item_lists: pa.Array) -> pa.Array:
        ids, costs, values = (
            column.to_numpy() for column in item_lists.flatten().flatten()
        )
        offsets = item_lists.offsets.to_numpy() - item_lists.offsets[0].as_py()
        selections = [
            start + _solve(costs[start:end], values[start:end], capacity)
            for start, end in pairwise(offsets)
        ]
        columns = [
            pa.array([values[indices].sum() for indices in selections], pa.int64()),
            pa.array([ids[indices] for indices in selections], pa.list_(pa.int64())),
            pa.array([costs[indices].sum() for indices in selections], pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["best_value", "chosen", "used"])

    return solve_batch(items)


def _solve(costs: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Return the sorted indices of an optimal selection. ``dp[c]`` is the best value so far within cost ``c``."""
    if costs.sum() <= capacity:
        return np.arange(len(costs))
    dp = np.zeros(capacity + 1, np.int64)
    decision_bits = []
    for cost, value in zip(costs.tolist(), values.tolist()):
        values_with_item = dp[:-cost] + value
        decision_bits.append(
            np.packbits(values_with_item > dp[cost:], bitorder="little")
        )
        np.maximum(dp[cost:], values_with_item, out=dp[cost:])
    selected_indices = []
    remaining_capacity = capacity
    for index in reversed(range(len(costs))):
        capacity_after = remaining_capacity - int(costs[index])
        if (
            capacity_after >= 0
            and decision_bits[index][capacity_after // 8] >> capacity_after % 8 & 1
        ):
            selected_indices.append(index)
            remaining_capacity = capacity_after
    return np.array(selected_indices[::-1], np.int64)

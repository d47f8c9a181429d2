"""Reconcile a warehouse table with its source by reloading only the key ranges that differ."""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerline.operators.schemas import conform_to_schema, with_common_types
from ledgerline.session import stored
from ledgerline.sources.warehouse import Transaction, Warehouse
from ledgerline.validation.hash_tree import RANGE_KEYS, Drift, HashTree


class SourceChangedError(RuntimeError):
    """Raised when the reloaded rows do not match the source hashes. Nothing is committed; retry the repair."""


class RepairResult(NamedTuple):
    """The reloaded ``ranges`` with source and target row counts, and the target's hash tree ``before`` the repair."""

    ranges: DataFrame
    before: HashTree


def repair_ranges(
    source: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: str,
    width: int = RANGE_KEYS,
) -> RepairResult:
    """Reload and verify every key range that differs from the source, in a single transaction.

    This also detects changes that a watermark misses: deletes, duplicates and updates without a new timestamp.
    The ranges are saved in ``<table>_repaired_ranges`` and the new hash tree in ``<table>_hash_tree``. Until another
    job modifies the table, later repairs reuse the cached tree and scan only the source.
    """
    with warehouse.transaction() as txn:
        target, source = with_common_types(txn.read(table), source)
        tree_table = f"{table}_hash_tree"

        def compute_cache_key() -> str:
            return hashlib.sha256(
                repr((txn.tables[table], source.dtypes, key, width)).encode()
            ).hexdigest()

        source_tree = HashTree.of(source, key, width)
        if txn.state.get(tree_table) == compute_cache_key():
            target_tree = HashTree.from_nodes(txn.read(tree_table), width)
        else:
            target_tree = HashTree.of(target, key, width)
        drift = Drift.between(source_tree, target_tree)
        ranges = txn.replace(f"{table}_repaired_ranges", drift.ranges())
        if not ranges.isEmpty():
            txn.delete_keys(
                table,
                stored(drift.within(target.select(key), key).distinct(), "stale-keys"),
                [key],
            )
            txn.append(table, drift.within(source, key))
            _check(txn, table, source, key, drift, source_tree)
        if txn.state.get(tree_table) != compute_cache_key():
            txn.replace(tree_table, source_tree.nodes())
            txn.state[tree_table] = compute_cache_key()
    return RepairResult(ranges, target_tree)


def _check(
    txn: Transaction,
    table: str,
    source: DataFrame,
    key: str,
    drift: Drift,
    source_tree: HashTree,
) -> None:
    actual = HashTree.of(
        drift.within(conform_to_schema(txn.read(table), source.schema), key),
        key,
        drift.width,
    )
    expected = HashTree(
        [source_tree.levels[0].join(drift.nodes, "node", "left_semi")], drift.width
    )
    if mismatch_count := Drift.between(expected, actual).nodes.count():
        raise SourceChangedError(
            f"{mismatch_count} ranges of {table} still differ from the source"
        )

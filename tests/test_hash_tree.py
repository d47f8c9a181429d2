import pytest
from pyspark.sql import functions as F

from ledgerline.functions.values import row_hashes
from ledgerline.replication import repair
from ledgerline.replication.repair import SourceChangedError, repair_ranges
from ledgerline.validation import hash_tree
from ledgerline.validation.compare import differing_cells, differing_rows
from ledgerline.validation.hash_tree import (
    LARGEST_KEY,
    SMALLEST_KEY,
    Drift,
    HashTree,
    differing_rows_by_hash,
    filter_to_mismatched_ranges,
)
from tests.support import SimulatedCrash, get_query_plan, rows, crash_before_commit

ROW_SCHEMA = "id long, a string, b string"
SOURCE_ROWS = [
    (SMALLEST_KEY, "x", ""),
    (-1, None, "x"),
    (0, "x", ""),
    (199, "x", ""),
    (200, "x", ""),
    (600, "ab", "c"),
]
TARGET_ROWS = [
    (-1, "x", None),
    (199, "x", ""),
    (0, "x", ""),
    *[(200, "x", "")] * 3,
    (600, "a", "bc"),
    (LARGEST_KEY, "", ""),
]


@pytest.fixture
def drifted(warehouse, table):
    with warehouse.transaction() as txn:
        txn.replace("t", table(ROW_SCHEMA, *TARGET_ROWS))
    return warehouse


def test_drift_filters_to_changed_ranges_without_shuffle(
    spark, folder_of, many_partitions, capsys
):
    source_df = spark.range(400_000).withColumn("value", F.col("id") * 3)
    changed_df = source_df.withColumn(
        "value", F.col("value") + (F.col("id") % 40_000 == 17).cast("int")
    )
    folder = folder_of(source=source_df, target=changed_df)
    source_df, target_df = (
        spark.read.parquet(f"{folder}/{name}.parquet") for name in ("source", "target")
    )
    trees = [HashTree.of(df, "id", width=5) for df in (source_df, target_df)]
    assert [level.count() for level in trees[0].levels] == [80_000, 313, 2]
    filtered_df = Drift.between(
        HashTree.from_nodes(trees[0].nodes(), 5), trees[1]
    ).within(source_df, "id")
    plan = get_query_plan(filtered_df, capsys)
    assert (
        filtered_df.count() == 50
        and "hashpartitioning" not in plan
        and "GreaterThanOrEqual(id,40015)" in plan
    )


def test_hash_diff_matches_full_comparison(table):
    source_df = table(ROW_SCHEMA, *SOURCE_ROWS)
    target_df = table(ROW_SCHEMA, *TARGET_ROWS).select("b", "id", "a")
    assert (
        rows(differing_rows_by_hash(source_df, target_df, "id"))
        == rows(differing_rows(source_df, target_df, "id"))
        != []
    )
    assert (
        rows(
            differing_rows_by_hash(table("id int", 1, 2), table("id long", 2, 1), "id")
        )
        == []
    )


@pytest.mark.parametrize(
    "key",
    ["concat('key ', id)", "nullif(id, 5017)", "date_from_unix_date(int(id))", "id"],
)
def test_range_filter_preserves_all_differences_for_any_key_type(spark, key):
    source_df = spark.range(20_000).selectExpr(f"{key} AS key", "id * 3 AS value")
    target_df = spark.range(1, 20_000).selectExpr(
        f"{key} AS key", "id * 3 + int(id % 5000 = 17) AS value"
    )
    filtered_dfs = filter_to_mismatched_ranges(source_df, target_df, "key", width=10)
    assert filtered_dfs[0].count() < 120
    for compare in (differing_rows, differing_cells):
        assert (
            rows(compare(*filtered_dfs, "key"))
            == rows(compare(source_df, target_df, "key"))
            != []
        )


@pytest.mark.parametrize(
    "key, passes",
    [
        ("xxhash64(id)", 1),
        (f"if(id = 3, {LARGEST_KEY}, id)", 2),
        ("concat('key ', id)", 2),
    ],
    ids=["far apart", "bunched", "hashed into few ranges"],
)
def test_tree_size_and_filtered_rows_are_bounded_for_any_key_distribution(
    spark, monkeypatch, key, passes
):
    trees, build_tree = [], HashTree.of
    monkeypatch.setattr(
        HashTree, "of", lambda *args: trees.append(build_tree(*args)) or trees[-1]
    )
    monkeypatch.setattr(hash_tree, "HASHED_RANGES", 64)
    source_df = spark.range(20_000).selectExpr(f"{key} AS key", "id AS value")
    target_df = source_df.withColumn(
        "value", F.expr("if(value % 5000 = 17, -value, value)")
    )
    filtered_dfs = filter_to_mismatched_ranges(source_df, target_df, "key", width=20)
    assert (
        len(trees) == 2 * passes
        and max(tree.levels[0].count() for tree in trees) <= 1002
    )
    assert filtered_dfs[0].count() < 160
    assert (
        rows(differing_rows(*filtered_dfs, "key"))
        == rows(differing_rows(source_df, target_df, "key"))
        != []
    )


def test_hash_diff_handles_null_keys_and_empty_tables(table):
    source_df = table("id long, a string", (None, "x"), (1, "x"))
    empty_df = table("id long, a string")
    actual = rows(differing_rows_by_hash(source_df, source_df.dropna(), "id"))
    assert (
        actual == [("source_only", None, "x", True)]
        and rows(differing_rows_by_hash(empty_df, empty_df, "id")) == []
    )


@pytest.mark.parametrize(
    "first, second, are_equal",
    [
        ("array(null, 'a')", "array('a', null)", False),
        ("array(array(1, 2), array(3))", "array(array(1), array(2, 3))", False),
        (
            "named_struct('a', int(null), 'b', 1)",
            "named_struct('a', 1, 'b', int(null))",
            False,
        ),
        (
            "array(named_struct('a', int(null)))",
            "array(cast(null AS struct<a: int>))",
            False,
        ),
        ("map('a', array(1), 'b', null)", "map('a', array(1), 'b', array())", False),
        ("map('a', map(1, 2), 'b', null)", "map('b', null, 'a', map(1, 2))", True),
    ],
)
def test_row_hashes_reflect_nested_structure(spark, first, second, are_equal):
    df = spark.range(2).selectExpr(f"if(id = 0, {first}, {second}) AS value")
    first_hashes, second_hashes = df.select(*row_hashes(df.schema)).collect()
    assert (
        first_hashes[0] == second_hashes[0],
        first_hashes[1] == second_hashes[1],
    ) == (are_equal, are_equal)


def test_trees_of_different_heights_can_be_compared(spark):
    tall_tree, empty_tree = (
        HashTree.of(spark.range(size), "id", width=1) for size in (1000, 0)
    )
    assert rows(Drift.between(tall_tree, empty_tree).ranges()) == [
        (key, 1, 0) for key in range(1000)
    ]


@pytest.mark.parametrize("schema, key", [("id long", None), ("id string", "1")])
def test_hash_tree_rejects_null_and_non_integer_keys(table, schema, key):
    with pytest.raises(ValueError):
        HashTree.of(table(schema, key), "id")


def test_repair_is_atomic_and_rerun_scans_only_source(drifted, table, monkeypatch):
    source_df = table(ROW_SCHEMA, *SOURCE_ROWS)
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        repair_ranges(source_df, drifted, "t", "id")
    assert rows(drifted.read("t")) == sorted(TARGET_ROWS)

    ranges = rows(repair_ranges(source_df, drifted, "t", "id").ranges)
    assert ranges == [
        (SMALLEST_KEY, 1, 0),
        (-200, 1, 1),
        (200, 1, 3),
        (600, 1, 1),
        (LARGEST_KEY - 7, 0, 1),
    ]
    assert rows(drifted.read("t")) == SOURCE_ROWS

    build_calls, build_tree = [], HashTree.of
    monkeypatch.setattr(
        HashTree, "of", lambda *args: build_calls.append(args) or build_tree(*args)
    )
    assert (
        rows(repair_ranges(source_df, drifted, "t", "id").ranges) == []
        and len(build_calls) == 1
    )
    with drifted.transaction() as txn:
        txn.delete("t", F.col("id") == 199)
    assert rows(repair_ranges(source_df, drifted, "t", "id").ranges) == [(0, 2, 1)]


def test_nothing_is_committed_if_source_changes_during_repair(
    drifted, table, monkeypatch
):
    stale_snapshots = [table(ROW_SCHEMA, *SOURCE_ROWS[1:], (1, "gone", ""))]
    build_tree = HashTree.of
    monkeypatch.setattr(
        repair.HashTree,
        "of",
        lambda df, *args: build_tree(
            stale_snapshots.pop() if stale_snapshots else df, *args
        ),
    )
    with pytest.raises(SourceChangedError):
        repair_ranges(table(ROW_SCHEMA, *SOURCE_ROWS), drifted, "t", "id")
    assert drifted.table_names() == ["t"] and rows(drifted.read("t")) == sorted(
        TARGET_ROWS
    )

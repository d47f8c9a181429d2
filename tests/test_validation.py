from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.systems import ParquetFolder
from ledgerline.validation import catalogs, compare, counts, gates, keys, queries
from tests.support import day, get_query_plan, rows, read_stored_rows, values


@pytest.fixture
def pair(table):
    source_df = table(
        "id int, note string, fare decimal(10,2), at timestamp_ntz",
        (1, None, Decimal(1), None),
        (2, None, Decimal(2), day(1)),
        (3, "lost", None, None),
    )
    target_df = table(
        "at timestamp_ntz, id bigint, note string, fare decimal(12,2)",
        (None, 1, None, Decimal(1)),
        (None, 1, None, Decimal(1)),
        (day(1), 2, None, Decimal(2)),
        (None, 2, "", Decimal("2.5")),
        (None, 2, "", Decimal("2.5")),
        (None, 4, "extra", None),
    )
    return source_df, target_df


def test_differing_cells(pair):
    expected = [
        (2, "at", "2024-01-01 00:00:00.000000", None),
        (2, "fare", "2.00", "2.50"),
        (2, "note", None, ""),
    ]
    assert rows(compare.differing_cells(*pair, "id")) == expected
    assert rows(compare.differing_cells(pair[0], pair[0], "id")) == []


def test_differing_rows_distinguishes_missing_from_modified(pair):
    actual = rows(compare.differing_rows(*pair, "id"), "side", "id", "id_missing")
    assert actual == [
        ("source_only", 3, True),
        ("target_only", 2, False),
        ("target_only", 4, True),
    ]
    assert rows(compare.differing_rows(pair[1], pair[1].distinct(), "id")) == []


def test_key_is_equal_only_if_all_duplicates_match(pair):
    results_df = compare.compare_by_key(*compare.sample_key_window(*pair, "id"), "id")
    assert rows(results_df) == [
        (1, 2, "equal"),
        (2, 3, "differs"),
        (3, 0, "source_only"),
        (4, 1, "target_only"),
    ]


def test_rejects_tables_with_mismatched_columns(pair):
    with pytest.raises(ValueError, match="note"):
        compare.differing_cells(pair[0], pair[1].drop("note"), "id")


@pytest.mark.parametrize(
    ("low", "high", "window"),
    [(0, 2004, (400, 600)), (900, 2004, (900, 1100)), (900, 1099, (0, 2999))],
)
def test_sample_window_is_derived_from_target_key_range(spark, low, high, window):
    sampled_df, _ = compare.sample_key_window(
        spark.range(3000), spark.range(low, high + 1), "id"
    )
    assert tuple(sampled_df.agg(F.min("id"), F.max("id")).first()) == window


def test_sample_window_filter_is_pushed_down_to_both_scans(spark, data_dir, capsys):
    assert (
        get_query_plan(queries.compare_sample_window(spark, data_dir), capsys).count(
            "LessThanOrEqual(id,"
        )
        == 2
    )


def test_inventory_counts_rows_of_existing_tables(spark, data_dir):
    inventory = {
        row.table_name: row
        for row in queries.build_table_inventory(spark, data_dir).collect()
    }
    assert tuple(inventory.pop("retired_trips")) == (
        "retired_trips",
        False,
        None,
        None,
        None,
        None,
    )
    rows_by_table = {name: read_stored_rows(data_dir, name) for name in inventory}
    assert set(inventory) == set(queries.INVENTORY_TABLES) - {
        "job_defs",
        "retired_trips",
    }
    for rank, name in enumerate(
        sorted(rows_by_table, key=lambda name: (len(rows_by_table[name]), name)), 1
    ):
        assert (inventory[name].row_count, inventory[name].column_names) == (
            len(rows_by_table[name]),
            list(rows_by_table[name][0]),
        )
        assert inventory[name].size_rank == rank


def test_counts_are_reconciled_for_shared_tables(spark, warehouse, table, folder_of):
    source = ParquetFolder(
        spark, folder_of(a=spark.range(5), b=spark.range(2), only_here=spark.range(1))
    )
    target_counts_df = table(
        "system_name string, table_name string, row_count bigint",
        ("copy", "a", 5),
        ("copy", "b", 3),
    )
    report_df = counts.reconcile(
        counts.count_system_rows(spark, "source", source).union(target_counts_df),
        warehouse,
        "source",
        "copy",
    )
    assert list(map(tuple, report_df.collect())) == [
        ("b", 2, 3, -1, 2, 1, 1),
        ("a", 5, 5, 0, 2, 1, 1),
    ]
    assert warehouse.read("table_counts").count() == 5


def test_key_audit_includes_tables_without_duplicates(
    spark, warehouse, table, folder_of
):
    dirty_df = table(
        "a string, b int", ("x", 1), ("x", 1), ("X", 1), (None, 2), (None, 2)
    )
    system = ParquetFolder(spark, folder_of(clean=spark.range(3), dirty=dirty_df))
    duplicate_keys_df = keys.audit_duplicate_keys(
        system, {"clean": ["id"], "dirty": ["a", "b"]}, warehouse
    )
    assert rows(duplicate_keys_df) == [("dirty", "NULL|2", 2), ("dirty", "x|1", 2)]
    assert rows(warehouse.read("key_audit")) == [
        ("clean", 0, False),
        ("dirty", 2, True),
    ]


def test_detects_gaps_and_overlaps_between_ranges(table, many_partitions):
    names = [
        "t_a_b_1_9",
        "t_a_b_10_19",
        "u_a_b_10_19",
        "t_a_b_25_30",
        "t_c_1_2_3",
        "t_c_1_4_5",
        "t_d_-1_5",
        "t_1_2",
    ]
    listing_df = table(
        "file_path string",
        *(f"in/{name}_.csv.match" for name in names),
        "in/t_c_1_6_9_.csv.notmatch",
    )
    findings_df = keys.check_range_continuity(
        keys.parse_staged_ranges(listing_df, "in")
    )
    assert rows(
        findings_df,
        "table_name",
        "range_lo",
        "finding",
        "missing_ids",
        "table_continuous",
    ) == [
        ("a_b", 1, "first", 0, False),
        ("a_b", 10, "ok", 0, False),
        ("a_b", 10, "overlap", 0, False),
        ("a_b", 25, "gap", 5, False),
        ("c_1", 2, "first", 0, True),
        ("c_1", 4, "ok", 0, True),
    ]


def test_check_columns_classifies_schema_differences(table, warehouse):
    catalog_df = table(
        "system_name string, col_name string, data_type string, "
        "max_chars int, numeric_precision int, numeric_scale int",
        ("a", "same", "character varying", 40, None, None),
        ("b", "same", " CHARACTER VARYING ( 40 )", None, None, None),
        ("a", "scale", "numeric", None, 10, 2),
        ("b", "scale", "numeric(38, 6)", None, None, None),
        ("a", "type", "integer", None, 32, 0),
        ("b", "type", "varchar()", None, None, None),
        ("b", "Type", "varchar(max)", None, None, None),
        ("b", "x_sdc_y", "bigint", None, None, None),
    ).withColumn("tbl_name", F.lit("t"))
    results_df = catalogs.check_columns(catalog_df, warehouse, "a", "b")
    assert rows(results_df, "col_name", "a_length", "b_length", "verdict") == [
        ("Type", None, "max", "b_only"),
        ("same", "40", "40", "same"),
        ("scale", None, "38", "size_differs"),
        ("type", "32", None, "type_differs"),
    ]


def test_threshold_gates_are_strict_and_independent(spark, folder_of):
    checks = [
        gates.ThresholdGate("broken", "select nothing from {t}", "equal", 0),
        gates.ThresholdGate("at_the_limit", "select count(*) from {t}", "GREATER", 4),
        gates.ThresholdGate(
            "no_value", "select max(id) from {t} where id < 0", "less", 4
        ),
        gates.ThresholdGate("fraction", "select avg(id) from {t}", "Less", 1.6),
    ]
    results_df = gates.run_threshold_gates(
        spark, ParquetFolder(spark, folder_of(t=spark.range(4))), checks
    )
    expected = [
        ("at_the_limit", 4, False),
        ("broken", None, False),
        ("fraction", 1.5, True),
        ("no_value", None, False),
    ]
    assert rows(results_df, "check_name", "observed", "passed") == expected
    with pytest.raises(ValueError, match="comparison"):
        gates.ThresholdGate("odd", "select 1", "about", 1)


def test_match_rate_threshold_defaults_to_ninety_percent(table):
    names = [("nine", "Zoë O'Neil Jr.")] * 9 + [
        ("nine", "Solo"),
        ("nine", " "),
        ("eight", "A  B"),
        ("none", None),
    ]
    batches_df = table(
        "batch string, name string", *names, *[("eight", " A B ")] * 8, (None, "A B")
    )
    tests = [gates.MatchRateTest("name", "name", gates.is_person_name)]
    results = rows(
        gates.run_match_rate_tests(batches_df, "batch", tests),
        "batch",
        "tested_rows",
        "matching_rows",
        "suite_passed",
    )
    assert results == [
        ("eight", 9, 8, False),
        ("nine", 10, 9, True),
        ("none", 0, 0, False),
    ]

    tests.append(
        gates.MatchRateTest(
            "short", "name", lambda name: F.length(name) < 4, percent=50
        )
    )
    lenient_results_df = gates.run_match_rate_tests(
        batches_df, "batch", tests, suite_percent=50
    )
    assert set(values(lenient_results_df.filter("suite_passed"), "batch")) == {
        "eight",
        "nine",
    }

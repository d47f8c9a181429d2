from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.profiling import columns, distributions, queries
from tests.support import assert_same_rows, rows, read_stored_rows

NAN, INFINITY = float("nan"), float("inf")


def test_exact_profile_computes_min_max_using_column_type(table):
    df = table(
        "n int, `a.b` string, nothing string",
        (10, "", None),
        (9, "é", None),
        (9, "z", None),
        (None, None, None),
    )
    assert rows(columns.exact_profile(df)) == [
        ("a.b", 2, "string", 4, 1, 3, "", "é"),
        ("n", 1, "int", 4, 1, 2, "9", "10"),
        ("nothing", 3, "string", 4, 4, 0, None, None),
    ]
    assert rows(columns.exact_profile(table("n int"))) == [
        ("n", 1, "int", 0, 0, 0, None, None)
    ]


def test_approximate_profile_is_accurate_and_independent_of_partitioning(spark):
    df = spark.range(200_000).withColumns(
        {"blank": F.lit(""), "nothing": F.lit(None).cast("int")}
    )
    original, repartitioned = (
        rows(columns.approximate_profile(input_df))
        for input_df in (df, df.repartition(3))
    )
    assert original == repartitioned
    assert [row[-1] for row in original] == [1, pytest.approx(200_000, rel=0.03), 0]


def test_approximate_profile_matches_stored_tables(spark, data_dir):
    rows_by_table = {
        table_name: read_stored_rows(data_dir, table_name)
        for table_name in ("trips", "job_runs")
    }
    result = queries.profile_table_approx(spark, data_dir).collect()
    assert len(result) == sum(len(records[0]) for records in rows_by_table.values())
    for table_name, column, row_count, null_count, approx_distinct in result:
        column_values = [record[column] for record in rows_by_table[table_name]]
        assert (row_count, null_count) == (
            len(column_values),
            column_values.count(None),
        )
        assert approx_distinct == pytest.approx(
            len(set(column_values) - {None}), rel=0.05, abs=2
        )


def test_histogram_edges_are_exact(table):
    df = table(
        "fare decimal(10,2), huge bigint, flat int, real double, nothing int",
        (Decimal("0.10"), -(2**63), 5, 0.0, None),
        (Decimal("0.30"), -1, 5, NAN, None),
        (Decimal("0.29"), 0, None, 0.5, None),
        (Decimal("0.50"), 2**63 - 1, 5, 1.0, None),
    )
    bins = distributions.histograms(df, df.columns, bins=2)
    counts = {"fare": (2, 2), "flat": (3, 0), "huge": (2, 2), "real": (1, 2)}
    expected = [
        (name, index + 1, count)
        for name, bin_counts in counts.items()
        for index, count in enumerate(bin_counts)
    ]
    assert rows(bins, "column_name", "bin_no", "row_count") == expected
    assert_same_rows(
        bins.filter("column_name = 'fare'").select("bin_low", "bin_high"),
        [(0.1, 0.3), (0.3, 0.5)],
    )


def test_correlations_use_pairwise_complete_rows(table):
    df = table(
        "a double, b double, flat double, nothing double",
        (1.0, 6.0, 0.1, None),
        (2.0, 4.0, 0.1, NAN),
        (3.0, 2.0, 0.1, None),
        (INFINITY, 9.0, NAN, None),
        (None, None, 7.0, None),
    )
    result = distributions.correlations(df.repartition(3), df.columns).filter(
        "column_a = 'a' or column_b = 'a'"
    )
    pairs = [("b", 3, -1.0), ("flat", 3, None), ("nothing", 0, None)]
    symmetric_pairs = [
        row
        for column, *stats in pairs
        for row in (("a", column, *stats), (column, "a", *stats))
    ]
    assert_same_rows(result, [("a", "a", 3, 1.0), *symmetric_pairs])

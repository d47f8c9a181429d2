import pytest
from pyspark.sql import functions as F

from ledgerline.validation.table_tests import (
    GatedLoad,
    TableTest,
    from_settings,
    has_rows,
    expect_between,
    expect_row_percentage,
)
from tests.support import SimulatedCrash, rows, crash_before_commit, values


@pytest.fixture
def load(warehouse):
    return (
        GatedLoad(warehouse, "t")
        .register("has_rows", has_rows())
        .register("signs", expect_row_percentage(F.col("id") >= 0))
    )


def test_batch_is_scanned_once_and_committed_without_rewrite(spark, load):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    for name, start_id in (("good", -1), ("bad", -2), ("good", -1)):
        result = load.offer(
            name, spark.range(start_id, start_id + 10).mapInArrow(count_rows, "id long")
        )
        assert result.committed == (name == "good")
    assert rows_scanned.value == 20 and values(load.warehouse.read("t"), "id") == list(
        range(-1, 9)
    )
    assert all(
        "t.offered" in folder
        for folder in load.warehouse.snapshot().tables["t"].folders
    )


def test_rejected_batch_is_quarantined_and_can_be_retried(load, table):
    load.register("mean", expect_between(F.avg("id"), high=5))
    load.register("odd", TableTest(F.sum("id"), lambda total, _: total % 2 == 1))
    results_df = load.offer("monday", table("id int", -1, None, 20)).verdicts
    expected = [
        ("has_rows", 3, True),
        ("mean", 9.5, False),
        ("odd", 19, True),
        ("signs", 1, False),
    ]
    assert rows(results_df, "test_name", "measured", "passed") == expected
    assert rows(load.warehouse.read("t")) == []
    rejected_rows = rows(load.warehouse.read("t_refused"), "id", "refusal.*")
    assert rejected_rows == [
        (key, "monday", ["signs", "mean"], 1) for key in (None, -1, 20)
    ]
    assert set(
        rows(load.offer("monday", table("id int", 1)).verdicts, "attempt", "committed")
    ) == {(2, True)}


def test_empty_batch_fails_every_test(spark, load):
    load.register("mean", expect_between(F.avg("id")))
    for batch_id, empty_df in enumerate(
        [
            spark.range(0),
            spark.range(5).filter("false"),
            spark.range(5).filter("id > 9"),
        ]
    ):
        assert (
            values(load.offer(str(batch_id), empty_df.distinct()).verdicts, "passed")
            == [False] * 3
        )


def test_crash_before_commit_persists_no_rows_or_results(spark, load, monkeypatch):
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        load.offer("monday", spark.range(3))
    assert load.warehouse.table_names() == []


def test_invalid_usage_raises_value_error(spark, load):
    for invalid_call in (
        lambda: load.register("has_rows", has_rows()),
        lambda: from_settings({"rows_where": "true", "low": 1}),
        lambda: GatedLoad(load.warehouse, "t").offer("untested", spark.range(1)),
    ):
        with pytest.raises(ValueError):
            invalid_call()

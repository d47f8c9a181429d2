"""Test job boundary conditions on small inputs against manually computed results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from ledgerline.jobs import discover_jobs
from ledgerline.learning import features, sampling
from ledgerline.replication.jobs import Job, run_jobs
from ledgerline.replication.unchanged import ShardedTable
from ledgerline.sources.systems import ParquetFolder
from ledgerline.validation.counts import count_orphan_table_rows
from tests.support import assert_same_rows, rows, values

JOBS = discover_jobs()
TRIP_SCHEMA = "id bigint, contact_phone string, created_at timestamp_ntz, updated_at timestamp_ntz"
WATERMARK = datetime(2024, 5, 1)
APRIL, MAY, JUNE = (datetime(2024, month, 9) for month in (4, 5, 6))


def trips_and_replica(table, folder_of):
    """Write a trips table and an out-of-sync replica, and return their folder.

    In the replica, trip 1 is duplicated, trip 2 is stale, trip 3 is missing and trip 7 no longer exists in the source.
    """
    trips_df = table(
        TRIP_SCHEMA,
        (1, "made up", APRIL, None),
        (2, None, APRIL, JUNE),
        (3, None, MAY, None),
    )
    replica_df = table(
        TRIP_SCHEMA, *((trip_id, None, APRIL, None) for trip_id in (1, 1, 2, 7))
    ).drop("contact_phone")
    return folder_of(trips=trips_df, trips_replica=replica_df)


def test_each_job_argument_affects_replication_result(spark, table, folder_of):
    assert rows(
        JOBS["run_jobs_from_arguments"](spark, trips_and_replica(table, folder_of))
    ) == [
        ("denied_key", "FAIL", None, None, WATERMARK),
        ("full", "DONE", 3, 3, WATERMARK),
        ("large", "DONE", 2, 2, MAY),
        ("loose", "DONE", 3, 5, MAY),
        ("strict", "FAIL", 3, 5, WATERMARK),
    ]


def test_watermark_candidates_show_replica_lag(spark, table, folder_of):
    april, may, june = (f"{timestamp}.000000" for timestamp in (APRIL, MAY, JUNE))
    assert rows(
        JOBS["mark_candidates"](spark, trips_and_replica(table, folder_of))
    ) == [
        ("trips", "created_at", 3, 3, april, may),
        ("trips", "id", 3, 3, "1", "3"),
        ("trips", "updated_at", 3, 1, june, june),
        ("trips_replica", "created_at", 4, 4, april, april),
        ("trips_replica", "id", 4, 4, "1", "7"),
        ("trips_replica", "updated_at", 4, 0, None, None),
    ]


def test_generated_history_jobs_exclude_phone_column(
    spark, table, folder_of, warehouse
):
    folder = trips_and_replica(table, folder_of)
    job_specs = rows(
        JOBS["generate_history_jobs"](spark, folder),
        "job_name",
        "job_argument",
        "system_parameter",
    )
    systems = {"source": ParquetFolder(spark, folder), "warehouse": warehouse}
    run_jobs([Job(*spec) for spec in job_specs], systems, warehouse)
    assert rows(warehouse.read("trips")) == [
        (1, APRIL, None),
        (2, APRIL, JUNE),
        (3, MAY, None),
    ]


def test_adopted_table_is_read_in_place(table, folder_of, warehouse):
    def make_shards(second_note):
        return table(
            "table_name string, note string", ("first", "x"), ("second", second_note)
        )

    sharded_table = ShardedTable(warehouse, "days")
    sharded_table.take_over(f"{folder_of(old=make_shards('x'))}/old.parquet")
    assert values(sharded_table.refresh(make_shards("y")), "action") == [
        "loaded",
        "skipped",
    ]
    assert [rows(sharded_table.read(name)) for name in ("first", "second")] == [
        [("x",)],
        [("y",)],
    ]


def test_reports_tables_missing_from_source_or_warehouse(spark, table, folder_of):
    catalog_rows = [
        ("source", "a"),
        ("warehouse", "a"),
        ("source", "B"),
        ("source", "B"),
        ("warehouse", "b"),
    ]
    catalog_rows += [
        ("warehouse", "_sdc_rejected"),
        ("warehouse", "_sdc_other"),
        ("lake", "b"),
        ("lake", "c"),
    ]
    catalog_df = table("system_name string, tbl_name string", *catalog_rows)
    actual = rows(
        JOBS["schema_table_diff"](spark, folder_of(column_catalog=catalog_df))
    )
    assert actual == [
        ("B", "source", 2),
        ("_sdc_other", "warehouse", 1),
        ("b", "warehouse", 1),
    ]
    counts_df = table(
        "system_name string, table_name string, row_count bigint",
        ("warehouse", "b", 5),
        ("lake", "b", 9),
    )
    assert rows(
        count_orphan_table_rows(catalog_df, counts_df, "source", "warehouse")
    ) == [("_sdc_other", 0), ("b", 5)]


def test_ohlc_frame_requires_six_complete_bars(spark, table, folder_of):
    bar_rows = [
        (symbol, date(2024, 1, day), 500.0 * day, 0)
        for symbol in ("five", "six")
        for day in range(1, 7)
    ]
    bar_rows[2] = (*bar_rows[2][:3], -1)
    bars_df = table(
        "symbol string, bar_date date, close_price double, volume bigint", *bar_rows
    )
    constant_cols = dict.fromkeys(
        ["open_price", "high_price", "low_price", "loaded_at"], F.lit(10_000.0)
    )
    frames_df = JOBS["ohlc_frames"](
        spark, folder_of(stock_bars=bars_df.withColumns(constant_cols))
    )
    assert_same_rows(
        frames_df,
        [
            (
                "six",
                date(2024, 1, 1),
                *[[2.0] * 6] * 3,
                [0.1, 0.2, 0.3, 0.4, 0.5, 0.6],
                [0.0] * 6,
            )
        ],
    )


def test_feature_roles_change_at_7_and_21_distinct_values(spark, folder_of):
    column_exprs = [
        f"id % {cardinality} as of_{cardinality:02}" for cardinality in (6, 7, 20, 21)
    ]
    missing_values_expr = (
        "case id when 0 then null when 1 then double('nan') else id % 5 end as gaps"
    )
    df = spark.range(42).selectExpr(
        "id as record_id", "string(id) as text", missing_values_expr, *column_exprs
    )
    assert rows(JOBS["infer_feature_roles"](spark, folder_of(patient_records=df))) == [
        ("gaps", 6, True, "F1", "classification"),
        ("of_06", 6, True, "F1", "classification"),
        ("of_07", 7, False, "MSE", "classification"),
        ("of_20", 20, False, "MSE", "classification"),
        ("of_21", 21, False, "MSE", "regression"),
        ("text", 42, True, "MSE", "regression"),
    ]


def test_class_balance_counts_null_labels_as_separate_class(spark, table, folder_of):
    folder = folder_of(patient_records=table("death_event int", 0, 0, 1, None))
    assert rows(JOBS["class_balance"](spark, folder)) == [
        (None, 1, 0.25),
        (0, 2, 0.5),
        (1, 1, 0.25),
    ]


def test_oversampling_balances_thousands_of_classes(spark):
    df = spark.range(4005).selectExpr("id", "if(id < 4000, id div 2, -1) as label")
    totals_df = (
        sampling.with_oversampling_counts(df, "label", "id")
        .groupBy("label")
        .agg(F.sum("copies").alias("total"))
    )
    assert values(totals_df, "total") == [5] * 2001


def test_one_hot_encoding_keeps_rarest_category(table):
    df = table("city string", "a", "a", "b", "b", "rare", None)
    vectors = dict(
        features.Encoding.fit(df, ["city"]).with_array(df, "vector").collect()
    )
    assert vectors == {"a": [0, 0], "b": [1, 0], "rare": [0, 1], None: [0, 0]}

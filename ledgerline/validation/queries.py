"""Validation queries for the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.schemas import union_all
from ledgerline.operators.shards import with_daily_table_name
from ledgerline.sources.systems import ParquetFolder
from ledgerline.sources.tables import load_table, create_scratch_warehouse
from ledgerline.validation import catalogs, compare, counts, gates, hash_tree, keys
from ledgerline.validation.table_tests import GatedLoad, has_rows, expect_row_percentage

INVENTORY_TABLES = (
    "trips",
    "trips_replica",
    "job_defs",
    "job_runs",
    "card_trades",
    "stock_bars",
    "retired_trips",
)
INVENTORY_EXCLUDED_TABLES = ("job_defs",)
DECLARED_KEYS = {
    "trips": ["id"],
    "trips_replica": ["id"],
    "job_runs": ["job_instance_id"],
    "change_feed": ["lsn"],
    "stock_bars": ["symbol", "bar_date"],
}
THRESHOLD_GATES = (
    gates.ThresholdGate(
        "enough_trips", "select count(*) from {trips}", "greater", 10_000
    ),
    gates.ThresholdGate(
        "ids_filled", "select count(*) from {trips} where id is null", "equal", 0
    ),
    gates.ThresholdGate(
        "all_dated", "select count(*) from {trips} where created_at is null", "equal", 0
    ),
    gates.ThresholdGate(
        "longest_trip", "select max(duration_s) from {trips}", "less", 86_400
    ),
    gates.ThresholdGate(
        "replica_keys",
        "select count(*) from (select id from {trips_replica} group by id having count(*) > 1)",
        "equal",
        0,
    ),
    gates.ThresholdGate(
        "few_failures",
        "select count(*) from {job_runs} where status = 'FAIL'",
        "less",
        100,
    ),
)
DELIVERED_STATUSES = ("ended", "refunded", "open")
SCRAPE_TESTS = (
    gates.MatchRateTest("person_name", "athlete", gates.is_person_name),
    gates.MatchRateTest("dollar_price", "price", gates.is_dollar_price),
)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily trip counts between the source and the replica, and report the differences."""
    source, replica = (
        counts.count_shard_rows(
            system, with_daily_table_name(df, "trips", "created_at")
        )
        for system, df in zip(
            ("source", "warehouse"), _load_trips_and_replica(spark, data_dir)
        )
    )
    return counts.reconcile(
        source.unionByName(replica),
        create_scratch_warehouse(spark),
        "source",
        "warehouse",
    )


def build_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the existence, row count and schema of each expected table."""
    return counts.build_inventory(
        spark,
        ParquetFolder(spark, data_dir),
        INVENTORY_TABLES,
        INVENTORY_EXCLUDED_TABLES,
    )


def compare_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the replica values that differ from the source values for the same trip."""
    return compare.differing_cells(*_load_trips_and_replica(spark, data_dir), "id")


def compare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source-only and replica-only rows, flagging those whose id is missing from the other table."""
    return compare.differing_rows(*_load_trips_and_replica(spark, data_dir), "id")


def compare_rows_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source-only and replica-only rows, joining only the id ranges whose hashes differ."""
    return hash_tree.differing_rows_by_hash(
        *_load_trips_and_replica(spark, data_dir), "id"
    )


def compare_column_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns with no name and position match in the other system, joining only tables whose hashes differ."""
    catalog = load_table(spark, data_dir, "column_catalog")
    source, warehouse = (
        catalog.filter(F.col("system_name") == system).select(
            "tbl_name", "col_name", "ordinal_position"
        )
        for system in ("source", "warehouse")
    )
    return hash_tree.differing_rows_by_hash(source, warehouse, "tbl_name")


def compare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source-only and replica-only ids. This check is cheap because it reads only one column."""
    source, replica = _load_trips_and_replica(spark, data_dir)
    return compare.symmetric_difference(source.select("id"), replica.select("id"))


def compare_sample_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check the replica on a range of 200 ids and return the comparison result for each."""
    return compare.compare_by_key(
        *compare.sample_key_window(*_load_trips_and_replica(spark, data_dir), "id"),
        "id",
    )


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate values of each table's declared key."""
    return keys.audit_duplicate_keys(
        ParquetFolder(spark, data_dir), DECLARED_KEYS, create_scratch_warehouse(spark)
    )


def find_staged_range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between the id ranges of each table's verified extract files."""
    return keys.check_range_continuity(
        keys.parse_staged_ranges(
            load_table(spark, data_dir, "landing_files"), "extracts"
        )
    )


def check_column_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's type and size between the source and the warehouse."""
    catalog = load_table(spark, data_dir, "column_catalog")
    return catalogs.check_columns(
        catalog, create_scratch_warehouse(spark), "source", "warehouse"
    )


def schema_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that exist only in the source or only in the warehouse."""
    return catalogs.find_unmatched_tables(
        load_table(spark, data_dir, "column_catalog"), "source", "warehouse"
    )


def check_threshold_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predefined threshold gates on trips, the replica and job runs."""
    return gates.run_threshold_gates(
        spark, ParquetFolder(spark, data_dir), THRESHOLD_GATES
    )


def check_scrape_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the percentage of well-formed names and prices in each scraped card set."""
    return gates.run_match_rate_tests(
        load_table(spark, data_dir, "card_trades"), "card_set", SCRAPE_TESTS
    )


def load_with_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one batch per trip status, gated by three tests. Report the test results and target totals after each."""
    trips = load_table(spark, data_dir, "trips")
    loader = GatedLoad(create_scratch_warehouse(spark), "trips")
    loader.register("has_rows", has_rows())
    loader.register("fare_usable", expect_row_percentage(F.col("fare") >= 0))
    loader.register("duration_filled", expect_row_percentage(F.isnotnull("duration_s")))
    batch_key = F.when(
        F.col("status").isin(*DELIVERED_STATUSES), F.col("status")
    ).otherwise("other")
    fare_sum = F.coalesce(F.sum("fare"), F.lit(0))
    reports = []
    for batch_name in (*DELIVERED_STATUSES, "other"):
        results_df = loader.offer(
            batch_name, trips.filter(batch_key == batch_name)
        ).verdicts
        n_rows, total = (
            loader.warehouse.read("trips").agg(F.count("*"), fare_sum).first()
        )
        target_stats = {
            "target_rows": F.lit(n_rows).cast("bigint"),
            "target_fare": F.lit(total).cast("decimal(20,2)"),
        }
        reports.append(results_df.withColumns(target_stats))
    return (
        union_all(reports)
        .withColumn("measured", F.col("measured").cast("bigint"))
        .drop("attempt")
    )


def _load_trips_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "trips").drop("contact_phone"), load_table(
        spark, data_dir, "trips_replica"
    )

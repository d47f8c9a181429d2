"""Replication queries for the standard tables. Each job uses a new copy of the target in the shared folder."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerline.operators.schemas import (
    columns_of_type,
    conform_to_schema,
    wider_schema,
    drop_denied_columns,
)
from ledgerline.operators.shards import with_daily_table_name
from ledgerline.replication.backfill import Backfill
from ledgerline.replication.extract import VerifiedExtract
from ledgerline.replication.jobs import Job, run_jobs
from ledgerline.replication.marks import profile_watermark_columns
from ledgerline.replication.merge import merge_verified_files
from ledgerline.replication.provision import month_partition, provision
from ledgerline.replication.repair import repair_ranges
from ledgerline.replication.replicate import replicate, set_watermark
from ledgerline.replication.settings import ReplicationSettings
from ledgerline.replication.unchanged import ShardedTable
from ledgerline.session import new_work_folder
from ledgerline.sources.landing import filter_by_subfolder
from ledgerline.sources.systems import CatalogDatabase, ParquetFolder
from ledgerline.sources.tables import (
    load_table,
    table_path,
    copy_to_scratch_warehouse,
    create_scratch_warehouse,
)
from ledgerline.validation.hash_tree import range_start

SOURCE_TABLE = "trips"
TARGET_TABLE = "trips_replica"
LAST_LOAD_TIME = "2024-05-01 00:00:00"
WATERMARK_COLUMNS = ("created_at", "updated_at")
EXCLUDED_COLUMNS = ("contact_phone",)
CATALOG_TABLES = ("trips", "job_runs", "stock_bars")
EXTRACT_COLUMNS = ("id", "state", "charge_pct", "remark", "firmware")

JOB_ARGUMENTS = (
    "source_system:source;source_object:trips;target_system:warehouse;key_col:id;"
    "timestamp_col:created_at,updated_at;blacklist_cols:contact_phone;etl_mode:incr;table_size:normal;exact_match:1"
)
# Per-job overrides of JOB_ARGUMENTS.
JOB_OVERRIDES = {
    "strict": "",
    "loose": "exact_match:0",
    "large": "table_size:large",
    "full": "etl_mode:full",
    "denied_key": "blacklist_cols:id",
}


def replicate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trips created or updated since the last load into the replica, and return the replica."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, TARGET_TABLE)
    set_watermark(warehouse, TARGET_TABLE, LAST_LOAD_TIME)
    settings = ReplicationSettings(
        TARGET_TABLE,
        mark_columns=WATERMARK_COLUMNS,
        denied_columns=EXCLUDED_COLUMNS,
        exact_match=False,
    )
    replicate(load_table(spark, data_dir, SOURCE_TABLE), warehouse, settings)
    return warehouse.read(TARGET_TABLE)


def replicate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trips with an id above the replica's maximum, and return the replica with the new rows flagged."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, TARGET_TABLE)
    max_id = warehouse.read(TARGET_TABLE).agg(F.max("id")).first()[0]
    set_watermark(warehouse, TARGET_TABLE, None if max_id is None else str(max_id))
    settings = ReplicationSettings(
        TARGET_TABLE,
        mark_columns=("id",),
        denied_columns=EXCLUDED_COLUMNS,
        mark_kind="primary_key",
        large=True,
    )
    replicate(load_table(spark, data_dir, SOURCE_TABLE), warehouse, settings)
    return warehouse.read(TARGET_TABLE).withColumn(
        "is_new", F.lit(True) if max_id is None else F.col("id") > max_id
    )


def replicate_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the replica with a full extract of the trips table, and return the replica."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, TARGET_TABLE)
    settings = ReplicationSettings(
        TARGET_TABLE, denied_columns=EXCLUDED_COLUMNS, mode="full"
    )
    replicate(load_table(spark, data_dir, SOURCE_TABLE), warehouse, settings)
    return warehouse.read(TARGET_TABLE)


def replicate_skip_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard trips by day, reload the shards that differ from the replica, and report on every shard."""
    source = drop_denied_columns(
        load_table(spark, data_dir, SOURCE_TABLE), EXCLUDED_COLUMNS, ["id"]
    )
    common_schema = wider_schema(
        source.schema, load_table(spark, data_dir, TARGET_TABLE).schema
    )

    def shard_by_day(df: DataFrame) -> DataFrame:
        return with_daily_table_name(
            conform_to_schema(df, common_schema), SOURCE_TABLE, "created_at"
        )

    sharded_table = ShardedTable(
        create_scratch_warehouse(spark), "daily_trips", shard_by_day
    )
    sharded_table.take_over(table_path(data_dir, TARGET_TABLE))
    return sharded_table.refresh(source)


def run_jobs_from_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate trips with five job configurations, and report each job's status, row counts and next watermark."""
    warehouse = create_scratch_warehouse(spark).adopt(
        **dict.fromkeys(JOB_OVERRIDES, table_path(data_dir, TARGET_TABLE))
    )
    jobs = [
        Job(
            name,
            f"{JOB_ARGUMENTS};target_object:{name};{override}",
            json.dumps({"highwatermark": LAST_LOAD_TIME}),
        )
        for name, override in JOB_OVERRIDES.items()
    ]
    results = run_jobs(
        jobs,
        {"source": ParquetFolder(spark, data_dir), "warehouse": warehouse},
        journal=warehouse,
    )
    watermark = F.get_json_object("system_parameter", "$.highwatermark").cast(
        "timestamp_ntz"
    )
    return results.select(
        "job_name",
        "status",
        "source_rows",
        "checked_rows",
        watermark.alias("next_mark"),
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all trips into an empty table in two runs, the second resuming the first, and return the table."""
    trips = drop_denied_columns(
        load_table(spark, data_dir, SOURCE_TABLE), EXCLUDED_COLUMNS, ["id"]
    )
    source = trips.withColumns(
        {
            name: F.col(name).cast("bigint")
            for name in columns_of_type(trips, IntegerType)
        }
    )
    warehouse = create_scratch_warehouse(spark)
    initial_backfill = Backfill(source, warehouse, "trips_history", "id")
    initial_backfill.run(
        stop_at_key=(initial_backfill.ranges.low + initial_backfill.ranges.high) // 2
    )
    Backfill(source, warehouse, "trips_history", "id").run()
    return warehouse.read("trips_history")


def verified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips by id range, and return each range's verification result and file metrics."""
    trips = load_table(spark, data_dir, SOURCE_TABLE)
    measures = {
        "file_fare": F.coalesce(F.sum("fare"), F.lit(0)).cast("decimal(20,2)"),
        "file_note_chars": F.coalesce(F.sum(F.length("note")), F.lit(0)),
    }
    folder = VerifiedExtract.start(
        trips, new_work_folder(spark, "exports"), SOURCE_TABLE, "id"
    )
    return VerifiedExtract(trips, folder, measures).run().drop("wave")


def merge_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the verified extracts in the landing folder into one table, and return its known columns."""
    extracts = filter_by_subfolder(
        load_table(spark, data_dir, "landing_files"), "extracts"
    )
    merged = merge_verified_files(
        extracts, new_work_folder(spark, "merges"), first=EXTRACT_COLUMNS
    )
    return merged.select("file_path", *EXTRACT_COLUMNS)


def mark_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile candidate watermark columns in the source and replica, to measure lag and choose a watermark."""
    source_profile, replica_profile = (
        profile_watermark_columns(
            load_table(spark, data_dir, name), ["id", *WATERMARK_COLUMNS]
        ).select(F.lit(name).alias("table_name"), "*")
        for name in (SOURCE_TABLE, TARGET_TABLE)
    )
    return source_profile.unionByName(replica_profile)


def repair_replica_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the 200-id ranges that differ from the source, and return the replica with each range's repair status."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, TARGET_TABLE)
    result = repair_ranges(
        load_table(spark, data_dir, SOURCE_TABLE).drop(*EXCLUDED_COLUMNS),
        warehouse,
        TARGET_TABLE,
        "id",
    )
    range_status = (
        result.before.ranges()
        .join(result.ranges, "range_lo", "full")
        .select(
            "range_lo",
            F.coalesce("row_count", F.lit(0)).alias("rows_before"),
            F.isnotnull("source_rows").alias("reloaded"),
        )
    )
    replica = warehouse.read(TARGET_TABLE).withColumn(
        "range_lo", range_start(F.col("id"))
    )
    return replica.join(range_status, "range_lo").select(
        *replica.columns, "rows_before", "reloaded"
    )


def provision_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load catalog tables for trips, job runs and stock bars in a new schema, and describe the tables."""
    catalog = CatalogDatabase(
        spark, f"warehouse_{uuid.uuid4().hex}", new_work_folder(spark, "catalogue")
    )
    sources = {name: load_table(spark, data_dir, name) for name in CATALOG_TABLES}
    results = provision(
        catalog,
        sources,
        {SOURCE_TABLE: {"created_month": month_partition(F.col("created_at"))}},
    )
    if mismatches := [result for result in results if not result.passed]:
        raise RuntimeError(f"the counts of source and target differ: {mismatches}")
    return catalog.describe()

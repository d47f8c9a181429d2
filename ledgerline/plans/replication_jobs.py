"""Generate replication and backfill job definitions for a source database."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.arguments import pack_arguments
from ledgerline.plans.key_ranges import KeyRanges
from ledgerline.sources.warehouse import Warehouse

# Mapping from source types to warehouse types.
WAREHOUSE_TYPES = {
    "integer": "bigint",
    "bigint": "bigint",
    "date": "timestamp",
    "timestamp without time zone": "timestamp",
    "jsonb": "varchar(max)",
    "polygon": "varchar(max)",
    "text": "varchar(4000)",
    "character varying": "varchar(4000)",
    "numrange": "varchar(4000)",
    "varchar": "varchar",
    "ARRAY": "varchar",
    "numeric": "numeric(38, 6)",
    "boolean": "boolean",
    "double precision": "double precision",
}
# Column names used to detect a table's primary key and CDC timestamps.
KEY_COLUMN = "id"
NO_KEY = "default_key"
TIME_COLUMNS = ("created_at", "updated_at")

JOB_SETTINGS = ("key_col", "timestamp_col", "cdc_type", "etl_mode")


def replication_jobs(
    catalog: DataFrame,
    source_system: str,
    target_system: str,
    type_mapping: Mapping[str, str] = WAREHOUSE_TYPES,
) -> DataFrame:
    """Build a job and a target table definition for each table in the source system.

    Tables with a CDC timestamp are loaded incrementally; the rest use a full load. ``target_columns`` is null for
    tables with ``unmapped_types``.
    """
    type_lookup = F.create_map(
        *(F.lit(type_name) for pair in type_mapping.items() for type_name in pair)
    )
    target_type = F.try_element_at(type_lookup, "data_type")
    name = F.col("col_name")
    column_def = F.struct(
        "ordinal_position",
        name,
        F.concat_ws(" ", name, target_type).alias("definition"),
    )
    tables = (
        catalog.filter(F.col("system_name") == source_system)
        .groupBy("tbl_name")
        .agg(
            # The list size is bounded by the source database's limit on columns per table.
            F.sort_array(F.collect_list(column_def)).alias("entries"),
            F.sort_array(
                F.collect_set(F.when(target_type.isNull(), F.col("data_type")))
            ).alias("unmapped_types"),
        )
    )
    cdc_cols = F.concat_ws(
        ", ",
        *(
            F.when(F.array_contains("entries.col_name", col), col)
            for col in TIME_COLUMNS
        )
    )
    jobs = tables.select(
        "tbl_name",
        F.when(F.array_contains("entries.col_name", KEY_COLUMN), KEY_COLUMN)
        .otherwise(NO_KEY)
        .alias("key_col"),
        cdc_cols.alias("timestamp_col"),
        F.when(cdc_cols != "", "timestamp").otherwise("primary_key").alias("cdc_type"),
        F.when(cdc_cols != "", "incr").otherwise("full").alias("etl_mode"),
        F.when(F.size("unmapped_types") == 0, F.col("entries.definition")).alias(
            "target_columns"
        ),
        "unmapped_types",
    )
    settings = {
        "source_system": F.lit(source_system),
        "source_object": F.col("tbl_name"),
        "target_system": F.lit(target_system),
        "target_object": F.col("tbl_name"),
        **{setting: F.col(setting) for setting in JOB_SETTINGS},
    }
    return jobs.withColumn("job_argument", pack_arguments(settings))


def store_replication_jobs(jobs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``replication_jobs`` with all jobs, and ``unmapped_tables`` with those that need manual review."""
    with warehouse.transaction() as txn:
        stored_df = txn.replace("replication_jobs", jobs)
        unmapped_df = stored_df.filter(F.col("target_columns").isNull())
        txn.replace("unmapped_tables", unmapped_df.select("tbl_name", "unmapped_types"))
    return stored_df


def history_jobs(
    source_df: DataFrame, table: str, ranges: KeyRanges, denied: Sequence[str]
) -> DataFrame:
    """Build one backfill job definition per key range, with the metrics used to reconcile its load.

    The jobs exclude the ``denied`` columns.
    """
    watermarks = F.struct(
        F.col("range_lo").cast("string").alias("lowwatermark"),
        F.col("range_hi").cast("string").alias("highwatermark"),
    )
    settings = {
        "source_object": table,
        "target_object": table,
        "key_col": ranges.key,
        "etl_mode": "hist",
    }
    settings["blacklist_cols"] = ",".join(denied)
    return ranges.plan(source_df).select(
        F.concat_ws("_", F.lit("backfill"), F.lit(table), "range_lo", "range_hi").alias(
            "job_name"
        ),
        "*",
        pack_arguments({key: F.lit(value) for key, value in settings.items()}).alias(
            "job_argument"
        ),
        F.to_json(watermarks).alias("system_parameter"),
    )

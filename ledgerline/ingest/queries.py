"""Ingestion jobs for the standard landing folder and scraped tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import dollar_amount
from ledgerline.functions.text import null_if_empty
from ledgerline.functions.times import time_literal, twelve_hour_time
from ledgerline.ingest.formats import detect_formats, read_detected
from ledgerline.ingest.json_files import (
    JsonIngest,
    compute_column_widths,
    build_file_report,
)
from ledgerline.ingest.typed_load import (
    REJECT_REASON_COLUMN,
    load_declared_fields,
    load_with_rejects,
)
from ledgerline.operators.reshape import flatten_json
from ledgerline.operators.schemas import union_all
from ledgerline.operators.shards import assign_round_robin
from ledgerline.sources.landing import filter_by_subfolder
from ledgerline.sources.tables import load_table, create_scratch_warehouse

FIRST_LOAD_AT = "2024-04-01 00:00:00"
FORECAST_FIELDS = [f"field{number}" for number in range(1, 13)]
NUM_CLIENTS = 8


def ingest_json_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and then an incremental load of the trade files, and return all loaded cells."""
    landing_df = _load_landing_files(spark, data_dir, "trades")
    loader = JsonIngest(create_scratch_warehouse(spark), "trades")
    loader.load(landing_df.filter(F.col("modified_at") < time_literal(FIRST_LOAD_AT)))
    loader.load(landing_df)
    return loader.cells()


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be loaded and rejected for each trade file."""
    return build_file_report(_load_landing_files(spark, data_dir, "trades"))


def infer_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the text column widths a database table needs to store all trade files."""
    return compute_column_widths(_load_landing_files(spark, data_dir, "trades"))


def detect_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format of each landing file and whether it has enough content to be accepted."""
    return detect_formats(load_table(spark, data_dir, "landing_files"))


def read_inbox_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accepted upload in its detected format, returning one row per field of each record."""
    records_df = read_detected(_load_landing_files(spark, data_dir, "inbox"))
    fields = F.explode_outer("cells").alias("field_name", "field_value")
    return records_df.select("file_path", "file_format", "record_no", fields)


def load_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecast files using their twelve-field schema, and return the accepted records."""
    landing_df = _load_landing_files(spark, data_dir, "forecast")
    return load_declared_fields(
        landing_df, create_scratch_warehouse(spark), "forecast", FORECAST_FIELDS, ";"
    ).loaded


def load_trades_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scraped sales into a typed table, and return each row with its outcome and any reject reason."""
    columns = {
        "scrape_seq": F.col("scrape_seq"),
        "athlete": null_if_empty(F.trim("athlete")),
        "amount": dollar_amount(F.col("price")),
        "sold_at": twelve_hour_time(F.col("date_time")),
    }
    required_columns = {
        "no_athlete": "athlete",
        "bad_price": "amount",
        "bad_time": "sold_at",
    }
    reject_conditions = {
        reason: F.col(f"typed.{name}").isNull()
        for reason, name in required_columns.items()
    }
    trades_df = load_table(spark, data_dir, "card_trades")
    result = load_with_rejects(
        trades_df, create_scratch_warehouse(spark), "sales", columns, reject_conditions
    )
    rejected_df = result.rejected.withColumns(columns).select(
        *columns, F.lit("rejected").alias("outcome"), REJECT_REASON_COLUMN
    )
    return union_all(
        [result.loaded.withColumn("outcome", F.lit("loaded")), rejected_df]
    )


def shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the landing files to eight clients round-robin, in listing order."""
    return assign_round_robin(
        load_table(spark, data_dir, "landing_files").select("file_path"),
        "file_path",
        NUM_CLIENTS,
    )


def flatten_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored JSON response into key-value rows in document order, regardless of its schema."""
    return flatten_json(
        load_table(spark, data_dir, "api_responses").select("response_id", "body"),
        "body",
    )


def _load_landing_files(
    spark: SparkSession, data_dir: str, subfolder: str
) -> DataFrame:
    return filter_by_subfolder(load_table(spark, data_dir, "landing_files"), subfolder)

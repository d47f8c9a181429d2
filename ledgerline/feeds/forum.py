"""Flatten paginated forum listings into a thread table and export it as pipe-delimited files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.feeds.responses import entries
from ledgerline.functions.documents import integer_at, number_at, text_at
from ledgerline.operators.cleaning import remove_text
from ledgerline.sources import files
from ledgerline.sources.delimited import DelimitedFormat
from ledgerline.sources.warehouse import Warehouse

THREAD_KEY = ["response_id", "child_no", "thread_id"]
EXPORT_FORMAT = DelimitedFormat(delimiter="|", rows_per_file=1_000)
EXPORTED_LISTINGS = "exported_listings"


def threads(responses: DataFrame) -> DataFrame:
    """Return one row per thread in each listing. Fields that are missing or have the wrong type are null."""
    entry = F.col("entry")
    return entries(responses, "$.data.children").select(
        "response_id",
        F.col("entry_no").alias("child_no"),
        text_at(entry, "$.data.name").alias("thread_id"),
        number_at(entry, "$.data.created_utc", "bigint").alias("created_utc"),
        *(
            text_at(entry, f"$.data.{name}").alias(name)
            for name in ("subreddit", "title", "selftext")
        ),
        number_at(entry, "$.data.upvote_ratio").alias("upvote_ratio"),
        *(
            integer_at(entry, f"$.data.{name}").alias(name)
            for name in ("ups", "downs", "score")
        ),
    )


def export_threads(responses: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally export new listings to ``output_dir``, then read back and return all exported threads.

    Each export goes to a new subfolder and is committed once recorded in the directory's ledger. Pipes are stripped
    from text values to support readers that ignore quoting when splitting lines.
    """
    spark = responses.sparkSession
    with Warehouse(spark, f"{output_dir}/ledger").transaction() as txn:
        pending = txn.unseen(EXPORTED_LISTINGS, responses, ["response_id"])
        threads_df = remove_text(threads(pending), EXPORT_FORMAT.delimiter)
        batch_dir = files.new_subfolder(output_dir, "threads")
        EXPORT_FORMAT.write(threads_df, batch_dir)
        txn.append(
            EXPORTED_LISTINGS,
            pending.select("response_id", F.lit(batch_dir).alias("folder")),
        )
        export_dirs = [
            path
            for (path,) in txn.read(EXPORTED_LISTINGS)
            .select("folder")
            .distinct()
            .collect()
        ] or [batch_dir]
    return EXPORT_FORMAT.read(spark, export_dirs, threads_df.schema)

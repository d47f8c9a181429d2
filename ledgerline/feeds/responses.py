"""The API response table: ``response_id``, ``endpoint``, ``request``, ``fetched_at`` and a JSON ``body``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.documents import elements
from ledgerline.operators.reshape import explode_numbered, with_document
from ledgerline.sources.tables import load_table

ARRIVAL_ORDER = ["fetched_at", "response_id"]


def load_responses(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return load_table(spark, data_dir, "api_responses").filter(
        F.col("endpoint") == endpoint
    )


def entries(responses: DataFrame, path: str) -> DataFrame:
    """Explode the JSON array at ``path`` into ``entry_no`` and ``entry``. Responses without one produce no rows."""
    parsed = with_document(responses, F.col("body"))
    exploded = explode_numbered(
        parsed, elements(F.col("document"), path), "entry_no", "entry"
    )
    return exploded.select(*ARRIVAL_ORDER, "entry_no", "entry")

"""Text annotation jobs over the stored forum listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.feeds.forum import THREAD_KEY, threads
from ledgerline.feeds.responses import load_responses
from ledgerline.session import new_work_folder
from ledgerline.text.exports import export_posts
from ledgerline.text.rules import capitalised_names, with_lexicon_sentiment


def extract_entities_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forum threads with candidate organisation names from their text, and return those entities per thread."""
    posts = threads(load_responses(spark, data_dir, "forum"))
    annotated_posts = posts.withColumn("entities", capitalised_names(F.col("selftext")))
    return export_posts(annotated_posts, new_work_folder(spark, "exports")).select(
        *THREAD_KEY, "entities"
    )


def score_sentiment_by_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each forum thread's sentiment, scored with the default lexicon."""
    posts = threads(load_responses(spark, data_dir, "forum")).select(
        *THREAD_KEY, "selftext"
    )
    return export_posts(
        with_lexicon_sentiment(posts, "selftext").drop("selftext"),
        new_work_folder(spark, "exports"),
    )

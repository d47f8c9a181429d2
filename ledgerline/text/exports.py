"""Export annotated posts as pipe-delimited files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources import files
from ledgerline.sources.delimited import DelimitedFormat
from ledgerline.text.models import classify, load_model, extract_named_entities

EXPORT_FORMAT = DelimitedFormat(delimiter="|", rows_per_file=10_000)


def export_posts(posts: DataFrame, folder: str) -> DataFrame:
    """Write posts to a new subfolder, with arrays as JSON. Return them read back from it to avoid rerunning inference."""
    output_path = files.new_subfolder(folder, "posts")
    EXPORT_FORMAT.write(posts, output_path)
    return EXPORT_FORMAT.read(posts.sparkSession, output_path, posts.schema)


def export_model_entities(
    posts: DataFrame, text: Column, model_folder: str, folder: str
) -> DataFrame:
    """Export the posts with an ``entities`` column of organisations extracted by a pretrained NER model."""
    model = load_model(posts.sparkSession, model_folder)
    return export_posts(
        posts.withColumn("entities", extract_named_entities(text, model)), folder
    )


def export_model_sentiment(
    posts: DataFrame, text: Column, model_folder: str, folder: str
) -> DataFrame:
    """Export the posts with a pretrained classifier's ``sentiment`` and its ``score`` to four decimal places."""
    predictions = posts.withColumn(
        "verdict", classify(text, load_model(posts.sparkSession, model_folder))
    )
    columns = {
        "sentiment": F.col("verdict.label"),
        "score": F.col("verdict.score").cast("decimal(5,4)"),
    }
    return export_posts(predictions.withColumns(columns).drop("verdict"), folder)

"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and processes every text in full. All stages except the last preserve
the input columns, regardless of column names or nulls. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.jaccard import drop_near_duplicates
from ledgerline.llm.packing import assemble_sequences, pack_documents
from ledgerline.llm.quality import filter_by_quality
from ledgerline.llm.queries import PACKING_END_ID, RANKS, TOKENIZER
from ledgerline.llm.secret_scan import SecretScanner, mask_secrets
from ledgerline.llm.shingles import SimilarityConfig
from ledgerline.llm.tokens import vocabulary_path
from ledgerline.session import build_session, stored
from ledgerline.sources.tables import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short or repetitive documents.

    Null and empty texts count as too short. IDs are ignored, so duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest ID in each group.

    When rows share an ID, the one whose text sorts last is used. Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    Each row is checked independently, even if its ID is null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` if present. No rows are dropped, and null texts remain null."""
    masked = mask_secrets(docs, SecretScanner(vocabulary_path(RANKS)))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenised documents into chunks that fill 4,096-token sequences, grouping similar documents together.

    Every row is packed, even if its ID is null or duplicated. A null or empty text becomes a single end token.
    """
    return pack_documents(docs, vocabulary_path(TOKENIZER), PACKING_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus-pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

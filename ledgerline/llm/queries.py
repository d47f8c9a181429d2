"""Predefined corpus jobs over the ``documents``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.collocations import top_collocations
from ledgerline.llm.decontamination import flag_contamination
from ledgerline.llm.exact_copies import find_duplicate_groups
from ledgerline.llm.jaccard import similar_groups
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import evaluate_quality
from ledgerline.llm.scoring import score_documents
from ledgerline.llm.secret_scan import PATTERNS, SecretScanner, find_secrets
from ledgerline.llm.shingles import SimilarityConfig
from ledgerline.llm.substrings import remove_duplicate_substrings
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.tokens import vocabulary_path
from ledgerline.llm.url_filter import classify_urls
from ledgerline.session import new_work_folder
from ledgerline.sources.tables import create_dataframe, load_table

TOKENIZER = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"
PACKING_END_ID = 2
FILE_END_ID = 1
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 90% over three-word shingles."""
    return similar_groups(
        load_table(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=90)
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level language model trained on 90% of the documents."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return score_documents(load_table(spark, data_dir, "documents"), is_train)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document removal counts and a digest of the remainder."""
    return remove_duplicate_substrings(
        load_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        load_table(spark, data_dir, "documents"), SecretScanner(vocabulary_path(RANKS))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        load_table(spark, data_dir, "documents"),
        vocabulary_path(TOKENIZER),
        PACKING_END_ID,
    )
    return _with_checksum(pieces)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_quality(load_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = create_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(load_table(spark, data_dir, "pages"), rules)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text."""
    return flag_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files, read them back, and return each document's location and checksum."""
    output_dir = new_work_folder(spark, "token-files")
    write_token_files(
        load_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_path(TOKENIZER),
        FILE_END_ID,
    )
    return _with_checksum(read_token_files(spark, output_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return top_collocations(load_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in the group as the one to keep."""
    return find_duplicate_groups(
        load_table(spark, data_dir, "documents"), keep="largest"
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

"""Deterministic sampling based only on record keys and a seed, so results are stable across retries and reordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import named
from ledgerline.functions.values import deterministic_uniform
from ledgerline.operators.ordering import with_group_position, with_position
from ledgerline.operators.reshape import repeat_rows
from ledgerline.session import stored

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 3


def with_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column that is ``test`` with probability ``test_fraction`` and ``train`` otherwise."""
    is_test = deterministic_uniform(F.col(key), seed) < test_fraction
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def assign_fold(key: str, num_folds: int = NUM_FOLDS, seed: int = SEED + 1) -> Column:
    """Return each record's 1-based cross-validation fold number."""
    return (F.floor(deterministic_uniform(F.col(key), seed) * num_folds) + 1).cast(
        "int"
    )


def with_bootstrap_counts(
    df: DataFrame, key: str, num_samples: int, seed: int = SEED
) -> DataFrame:
    """Add a ``copies`` array with the record's count in each full-size bootstrap sample (drawn with replacement)."""
    indexed_df = with_position(df, [key], "_position")
    sample_no = F.explode(F.sequence(F.lit(0), F.lit(num_samples - 1))).alias("sample")
    sampled_position = F.pmod(
        F.xxhash64(F.lit(seed), "sample", "_position"), F.lit(indexed_df.count())
    ).alias("_position")
    copies = F.array(*(F.count_if(F.col("sample") == i) for i in range(num_samples)))
    counts_df = (
        indexed_df.select("_position", sample_no)
        .groupBy(sampled_position)
        .agg(copies.alias("copies"))
    )
    zero_counts = F.array_repeat(F.lit(0), num_samples)
    return (
        indexed_df.join(counts_df, "_position", "left")
        .withColumn("copies", F.coalesce("copies", zero_counts))
        .drop("_position")
    )


def with_oversampling_counts(
    df: DataFrame, label: str, key: str, seed: int = SEED
) -> DataFrame:
    """Add the number of ``copies`` of each labelled record needed for every class to match the majority class size.

    Copies are spread evenly within each class, and randomly chosen records get one extra to cover the remainder.
    ``class_records`` and ``class_rows`` hold the class size before and after oversampling.
    """
    labelled_df = df.dropna(subset=label)
    class_sizes = stored(
        labelled_df.groupBy(label).agg(F.count("*").alias("class_records")),
        "class-sizes",
    )
    target_size = F.lit(class_sizes.agg(F.max("class_records")).first()[0]).cast(
        "bigint"
    )
    input_cols = map(named, labelled_df.columns)
    sized_df = labelled_df.join(class_sizes, label).select(
        *input_cols, "class_records", target_size.alias("class_rows")
    )

    # Only the minority classes need a random ordering.
    is_minority = F.col("class_records") < target_size
    minority_df = with_group_position(
        sized_df.filter(is_minority),
        [label],
        [deterministic_uniform(F.col(key), seed), key],
        "_place",
    )
    copies = F.expr(
        "class_rows div class_records + int(_place <= class_rows % class_records)"
    )
    majority_df = sized_df.filter(~is_minority).withColumn("copies", F.lit(1))
    return (
        minority_df.withColumn("copies", copies).drop("_place").unionByName(majority_df)
    )


def balanced_records(counts_df: DataFrame) -> DataFrame:
    """Build a class-balanced dataset by repeating rows using the counts from :func:`with_oversampling_counts`."""
    return repeat_rows(counts_df.drop("class_records", "class_rows"), "copies")

"""Rule-based predictors that do not require a model."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import find_all
from ledgerline.operators.reshape import with_computed

# Default sentiment lexicons.
POSITIVE_WORDS = ("good", "great", "strong", "gain", "love", "win")
NEGATIVE_WORDS = ("bad", "poor", "weak", "loss", "hate", "crash")


def capitalised_names(text: Column) -> Column:
    """Extract the sorted, distinct sequences of two or more capitalised words. Null input returns an empty array."""
    matches = find_all(F.coalesce(text, F.lit("")), "[A-Z][a-z]++(?: [A-Z][a-z]++)++")
    return F.sort_array(F.array_distinct(matches))


def with_lexicon_sentiment(
    df: DataFrame,
    text: str,
    positive: Collection[str] = POSITIVE_WORDS,
    negative: Collection[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Add positive and negative word counts, the majority ``sentiment``, and its share of matches as ``score``."""
    words = F.split(
        F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[^A-Za-z]+", " ")), " "
    )

    def count_matches(lexicon: Collection[str]) -> Column:
        return F.size(
            F.filter(
                "_words",
                lambda word: word.isin([entry.lower() for entry in lexicon if entry]),
            )
        )

    counts = {
        "positive_words": count_matches(positive),
        "negative_words": count_matches(negative),
    }
    counts_df = with_computed(df, "_words", words).withColumns(counts).drop("_words")
    n_pos, n_neg = map(F.col, counts)
    score = F.try_divide(
        F.greatest(n_pos, n_neg).cast("decimal(10,0)"),
        (n_pos + n_neg).cast("decimal(20,0)"),
    )
    return counts_df.withColumns(
        {
            "sentiment": F.when(n_pos > n_neg, "POSITIVE")
            .when(n_pos < n_neg, "NEGATIVE")
            .otherwise("NEUTRAL"),
            "score": score.cast("decimal(5,4)"),
        }
    )

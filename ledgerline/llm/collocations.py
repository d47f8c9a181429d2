"""Extract collocations per language: phrases whose constituent parts rarely occur separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import documents
from ledgerline.llm.frequent_phrases import frequent_phrases
from ledgerline.operators.ordering import with_group_position
from ledgerline.session import broadcast_if_small, stored

UNKNOWN_LANGUAGE = "und"
# Maximum score, reached when a phrase's parts occur only within that phrase.
FULL_SCORE = 1_000_000


@dataclass(frozen=True)
class PhraseRules:
    """Phrase mining settings. Phrases have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A phrase is a fragment if a longer phrase containing it accounts for at least ``absorbed_percent`` of its count.
    ``shards`` only affects performance: more shards lower the per-shard support, so more candidates are counted.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    shards: int = 3

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.shards < 1:
            raise ValueError(
                "max_words must be at least 2, and min_count and shards at least 1"
            )


def score_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang`` with its count ``a`` and its ``score``, excluding fragments.

    ASCII letters are lowercased, and phrases never span a line break or any of ``.,;:!?``. The score is
    ``floor(1e6 * a * a / (l * r))`` at the lowest-scoring split point (the first on ties), where ``l`` and ``r`` are
    the counts of the left and right parts. ``n`` is the total word count for the language.

    A null language becomes ``und``. Null and empty texts have no words, and long texts are not truncated. All rows are
    counted, including duplicates and rows without an id. Extra columns are ignored, and empty input produces no rows.
    """
    corpus = documents(
        docs, lang=F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    )
    counts = frequent_phrases(corpus, rules.min_count, rules.max_words, rules.shards)
    ngrams = counts.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    phrases = ngrams.filter(F.size("words") > 1)
    candidates = _drop_fragments(phrases, rules.absorbed_percent)
    scored = _min_split_scores(
        candidates, parts=ngrams.filter(F.size("words") < rules.max_words)
    )
    # Hash the join key so that the totals have fixed-width rows, however long the language names are.
    lang_key = F.sha2("lang", 256).alias("language")
    totals = broadcast_if_small(
        counts.filter(F.col("phrase") == "").select(lang_key, F.col("count").alias("n"))
    )
    return (
        scored.select("*", lang_key)
        .join(totals, "language")
        .select("lang", "phrase", "a", "l", "r", "n", "score")
    )


def top_collocations(
    docs: DataFrame, top_n: int = 2000, rules: PhraseRules = PhraseRules()
) -> DataFrame:
    """Return the ``top_n`` rows of :func:`score_phrases` per language, with a ``rank`` by score, count and byte order.

    Ranking uses a range-partitioned sort, so no single task has to hold an entire language.
    """
    scored = stored(score_phrases(docs, rules), "scored-phrases")
    ranked = with_group_position(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "rank"
    )
    return ranked.filter(F.col("rank") <= top_n).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_fragments(phrases: DataFrame, absorbed_percent: int) -> DataFrame:
    """Drop fragments of longer phrases. Only one-word extensions are checked; longer ones are never more frequent."""
    sub_length = F.size("words") - 1
    subphrase = F.explode(
        F.array(_subphrase(F.lit(1), sub_length), _subphrase(F.lit(2), sub_length))
    ).alias("phrase")
    extension_counts = (
        phrases.filter(sub_length > 1)
        .select("lang", subphrase, "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("b"))
    )
    joined = phrases.join(extension_counts, ["lang", "phrase"], "left")
    return joined.filter(
        F.isnull("b")
        | (100 * _as_wide_decimal("b") < absorbed_percent * _as_wide_decimal("a"))
    ).drop("b")


def _min_split_scores(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Return each phrase's lowest-scoring split. One join looks up both sides, and Spark can split its skewed keys."""
    split_point = F.col("cut")
    sides = F.array(
        _subphrase(F.lit(1), split_point), _subphrase(split_point + 1, F.size("words"))
    )
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    split_parts = splits.select(
        "lang", "phrase", "a", "cut", F.posexplode(sides).alias("side", "part")
    )
    with_counts = split_parts.join(
        parts.selectExpr("lang", "phrase AS part", "a AS count"), ["lang", "part"]
    )
    by_split = with_counts.repartition("lang", "phrase").groupBy(
        "lang", "phrase", "a", "cut"
    )
    split_counts = by_split.agg(
        F.expr("max(if(side = 0, count, 0)) AS l"),
        F.expr("max(if(side = 1, count, 0)) AS r"),
    )
    scored = split_counts.withColumn("score", split_score("a", "l", "r"))
    split_rank = F.row_number().over(
        Window.partitionBy("lang", "phrase").orderBy("score", "cut")
    )
    return scored.withColumn("place", split_rank).filter("place = 1")


def split_score(count: str, left: str, right: str) -> Column:
    """Compute the association score of a split. Exact for counts below 10**16."""
    return F.call_function(
        "div",
        FULL_SCORE * _as_wide_decimal(count) * _as_wide_decimal(count),
        _as_wide_decimal(left) * _as_wide_decimal(right),
    )


def _subphrase(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _as_wide_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(38,0)")

"""Build short candidate lists for documents with no rare shingle, such as pages generated from one template.

Each shingle of such a document occurs in a fixed fraction of its family, so comparing all documents that contain it is
quadratic. But two similar sets also share their first two common shingles, their first three, and so on, and each set
can skip only a few shingles in between. A list's key is therefore extended by one common shingle at a time, for as long
as that reduces the cost. Every pair that could match still shares at least one list.

Shingles that occur in exactly the same documents, such as those around one substituted word, are redundant as keys.
They are merged into one *token*, weighted by the number of shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.shingles import SimilarityConfig, shingle_sets
from ledgerline.operators.schemas import union_all
from ledgerline.session import broadcast_if_small, stored

# Approximate cost of moving an entry to a longer key, measured in pairwise comparisons.
PAIRS_PER_ENTRY = 4
# Final token of every set, shared when no other common token is left. It cannot be skipped and is never consumed.
SENTINEL_TOKEN = "named_struct('holders', 0L, 'token', 0L, 'weight', size)"


def short_lists(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign members to candidate lists so that any two similar members of different families share a ``list``.

    Both ``members`` and the result have ``doc_id``, ``size`` and ``family`` columns; ``members`` also has ``text``.
    """
    tokens = _ordered_tokens(members, similarity)
    initial_state = {
        "list": F.lit(0).cast("long"),
        "next": F.lit(0),
        "passed": F.lit(0).cast("long"),
    }
    # Materialise the entries, or Spark would constant-fold the join key and join without one.
    entries = stored(tokens.drop("tokens").withColumns(initial_state), "entries")
    lists = stored(
        _list_pair_counts(entries.withColumn("parent", F.col("list"))), "lists"
    )
    finalised = []
    while True:
        is_long = F.col("pairs") > 2 * PAIRS_PER_ENTRY * F.col("entries")
        if lists.filter(is_long).isEmpty():
            finalised.append(entries.join(lists, "list", "left_semi"))
            return union_all(finalised).select("list", "doc_id", "size", "family")
        to_expand = entries.join(
            broadcast_if_small(lists.filter(is_long).select("list", "smallest")), "list"
        )
        children = stored(
            _expand_entries(
                to_expand.join(tokens.select("doc_id", "tokens"), "doc_id"), similarity
            ),
            "entries",
        )
        child_lists = stored(_list_pair_counts(children), "lists")
        cost = F.sum(F.col("pairs") + PAIRS_PER_ENTRY * F.col("entries")).alias("work")
        split_costs = child_lists.groupBy(F.col("parent").alias("list")).agg(cost)
        with_costs = lists.filter(is_long).join(split_costs, "list", "left")
        to_split = broadcast_if_small(
            stored(
                with_costs.filter("coalesce(work, 0) < pairs").select("list"),
                "split-lists",
            )
        )
        finalised.append(
            entries.join(lists.join(to_split, "list", "left_anti"), "list", "left_semi")
        )
        entries = children.drop("parent")
        lists = stored(
            child_lists.join(to_split.toDF("parent"), "parent", "left_semi"), "lists"
        )


def _ordered_tokens(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each member's ``tokens`` in a global order of ascending document frequency."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text"):
            sets = list(shingle_sets(chunk["text"], similarity.words))
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), list(map(len, sets)))
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": np.concatenate(sets).view(np.int64)}
            )

    shingles = stored(
        members.select("doc_id", "text").mapInArrow(
            explode_shingles, "doc_id long, shingle long"
        ),
        "shingles",
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.expr("bit_xor(xxhash64(doc_id)) token")
    )
    shared = broadcast_if_small(
        stored(doc_freqs.filter("holders > 1"), "shared-shingles")
    )
    with_tokens = shingles.join(shared, "shingle", "left").withColumn(
        "token", F.coalesce("token", F.xxhash64("doc_id"))
    )
    weighted = with_tokens.groupBy("doc_id", "holders", "token").agg(
        F.count("*").alias("weight")
    )
    token_arrays = weighted.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(holders, token, weight))) tokens")
    )
    member_tokens = members.select("doc_id", "size", "family").join(
        token_arrays, "doc_id"
    )
    return stored(
        member_tokens.withColumn(
            "tokens", F.array_append("tokens", F.expr(SENTINEL_TOKEN))
        ),
        "tokens",
    )


def _expand_entries(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Emit a child entry for each token that could be the next one a member shares with another in its list.

    ``passed`` is the weight of the skipped tokens, which the other member must lack. It is bounded by the overlap
    required with the list's ``smallest`` set.
    """
    percent, size = similarity.percent, F.col("size")
    min_overlap = F.greatest(
        (size + F.col("smallest")) * percent / (100 + percent), size * percent / 100
    )
    with_slack = entries.withColumn("spare", size - F.ceil(min_overlap))
    lookahead = with_slack.withColumn(
        "tokens",
        F.slice("tokens", F.col("next") + 1, F.expr("greatest(spare - passed + 1, 0)")),
    )
    cumulative_weights = F.aggregate(
        "tokens.weight",
        F.array("passed"),
        lambda acc, weight: F.array_append(acc, F.element_at(acc, -1) + weight),
    )
    candidates = lookahead.select(
        "*", F.posexplode(cumulative_weights).alias("step", "total")
    ).filter("total <= spare")
    return candidates.withColumn("chosen", F.get("tokens", "step")).select(
        "doc_id",
        "size",
        "family",
        F.xxhash64("list", "chosen.token").alias("list"),
        F.expr("next + step + int(chosen.token != 0)").alias("next"),
        F.col("total").alias("passed"),
        F.col("list").alias("parent"),
    )


def _list_pair_counts(entries: DataFrame) -> DataFrame:
    """Count entries and pairs for lists that span several families, excluding pairs within the largest family."""
    by_family = entries.groupBy("parent", "list", "family").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    pairs = (F.sum("n") - F.max("n")).cast("double") * (F.sum("n") + F.max("n")) / 2
    aggregates = (
        F.sum("n").alias("entries"),
        pairs.alias("pairs"),
        F.min("size").alias("smallest"),
    )
    return by_family.groupBy("parent", "list").agg(*aggregates).filter("pairs > 0")

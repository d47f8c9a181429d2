"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Texts are lowercased (A-Z only) and split on ASCII whitespace. Documents with identical shingle sets are deduplicated
before the join and represented by the smallest id, their ``original_id``. Two sets are a candidate pair if their
prefixes share the number of shingles required by the larger set (see ``shingles``). Candidates are then verified
against the full sets; a verified pair is a link, i.e. an edge in the similarity graph.

Null, empty and blank texts have empty sets and never match. Long texts are not truncated. The similarity threshold is
inclusive. For duplicate ids the greatest text is used, and rows with a null id never match and are omitted from the
output. Other columns are ignored regardless of name, and empty input produces no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.corpus import documents_with_ids, deduplicate_by_id
from ledgerline.llm.crowded_lists import short_lists
from ledgerline.llm.shingles import (
    PARITY_WORDS,
    SimilarityConfig,
    adaptive_prefixes,
    shingle_sets,
)
from ledgerline.session import broadcast_if_small, stored

# Each shingle's posting list is split into tiles to limit skew: a task compares about this many pairs per key at most.
PAIRS_PER_TILE = 250_000
# Above this many pairs per entry, a posting list is "crowded" and its entries carry parity bitmaps for pruning.
CROWDED_PAIRS_PER_ENTRY = 4
# Above this many, the list is "packed" and its documents are paired through shorter lists instead.
PACKED_PAIRS_PER_ENTRY = 64


def similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (smallest id in the component) and ``original_id`` for each document.

    To avoid all-pairs comparison within a cluster of near duplicates, documents are first compared with the most
    representative document for each prefix shingle. Only candidates from different components are verified after that.
    """
    join = _PrefixJoin(docs, similarity)
    clusters = connected_components(
        join.links_with_leaders().select("doc_id", "other_id")
    )
    cross_edges = join.links_across(clusters).select("doc_id", "other_id")
    roots = (
        clusters
        if cross_edges.isEmpty()
        else connected_components(clusters.union(cross_edges))
    )
    joined = join.members().join(
        broadcast_if_small(roots), F.col("original_id") == F.col("node"), "left"
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "original_id").alias("component_id"),
        "original_id",
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the member documents of each set.

    Pairs have ``doc_id`` < ``other_id`` (both original ids), ``n_shared`` and ``n_union``. Members have ``doc_id``,
    ``n_shingles`` and ``original_id``. Unlike groups, the number of pairs can be quadratic in the cluster size.
    """
    join = _PrefixJoin(docs, similarity)
    empty_clusters = docs.sparkSession.range(0).select(
        F.col("id").alias("node"), F.col("id").alias("root")
    )
    return join.links_across(empty_clusters), join.members()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, preserving all columns. Rows with a null id are always kept."""
    dupes = stored(
        similar_groups(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id"),
        "duplicates",
    )
    deduped = deduplicate_by_id(docs)
    return deduped.join(
        broadcast_if_small(dupes), deduped["doc_id"] == dupes["doc_id"], "left_anti"
    )


class _PrefixJoin:
    """Self-join on materialized prefixes. An entry pair is two entries, ``larger`` and ``smaller``, of one shingle."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        self.corpus = documents_with_ids(docs)
        self.prefixes = adaptive_prefixes(self.corpus, similarity)
        self.copies = broadcast_if_small(self._copies())
        self.entries = self._shared_entries()

    def members(self) -> DataFrame:
        return self.prefixes.join(self.copies, "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("original_id", "doc_id").alias("original_id"),
        )

    def links_with_leaders(self) -> DataFrame:
        """Match entries to their shingle's leaders: per size bucket, the document with the fewest rarer shingles."""
        entry, leader = F.col("entry"), F.col("leader")
        by_size = self.entries.groupBy("shingle", F.floor(20 * F.ln(entry["size"])))
        leaders = by_size.agg(
            F.min_by(entry, F.struct(entry["place"], entry["doc_id"])).alias("leader")
        )
        joined = self.entries.join(
            stored(leaders.select("shingle", "leader"), "leaders"), "shingle"
        )
        entry_pairs = joined.select(
            F.greatest(entry, leader).alias("larger"),
            F.least(entry, leader).alias("smaller"),
        )
        return self._verified(self._candidates(entry_pairs))

    def links_across(self, clusters: DataFrame) -> DataFrame:
        """Return all verified pairs whose documents belong to different clusters.

        Two documents that both appear in a packed posting list are paired through :func:`short_lists`, where a single
        match is enough. Skipping the packed lists does not lose a match for any other pair.
        """
        with_roots = self.entries.join(
            broadcast_if_small(clusters), F.col("entry.doc_id") == F.col("node"), "left"
        )
        entries = with_roots.select(
            "shingle", "entry", F.coalesce("root", "entry.doc_id").alias("family")
        )
        list_stats = _multi_family_lists(entries)
        postings = entries.join(list_stats.filter("NOT packed"), "shingle")
        if not list_stats.filter("packed").isEmpty():
            packed = entries.join(list_stats.filter("packed"), "shingle").select(
                "entry.doc_id", "entry.size", "family"
            )
            members = self.corpus.join(
                broadcast_if_small(stored(packed.distinct(), "packed")), "doc_id"
            )
            entry = F.struct(
                "size", "doc_id", F.lit(1).alias("matches"), F.lit(0).alias("place")
            ).alias("entry")
            rekeyed = short_lists(members, self.similarity).select(
                F.col("list").alias("shingle"), entry, "family"
            )
            rekeyed = stored(rekeyed, "short-lists")
            postings = postings.union(
                rekeyed.join(_multi_family_lists(rekeyed), "shingle")
            )
        entry_pairs = self._meetings(stored(postings, "mixed-lists"))
        return self._verified(
            self._candidates(entry_pairs.filter(self._parities_allow_a_link()))
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Return all cross-cluster entry pairs, without joining a posting list's largest cluster to itself."""
        crowded = postings.filter("crowded").withColumn("doc_id", F.col("entry.doc_id"))
        with_parities = stored(
            crowded.join(self.prefixes.select("doc_id", "parities"), "doc_id"),
            "crowded-lists",
        )
        combined = postings.filter("NOT crowded").unionByName(
            with_parities, allowMissingColumns=True
        )

        in_main = F.col("family") == F.col("main")
        tile_id = F.pmod(F.xxhash64("entry.doc_id"), F.col("tiles"))
        all_tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        larger = combined.select(
            "shingle",
            "family",
            "parities",
            F.col("entry").alias("larger"),
            in_main.alias("larger_in_main"),
            tile_id.alias("row"),
            all_tile_ids.alias("column"),
        )
        smaller = combined.withColumn("row", all_tile_ids).select(
            "shingle",
            F.col("family").alias("other_family"),
            F.col("parities").alias("other_parities"),
            F.col("entry").alias("smaller"),
            F.explode(
                F.when(in_main, F.lit([False])).otherwise(F.lit([False, True]))
            ).alias("larger_in_main"),
            "row",
            tile_id.alias("column"),
        )
        probe_side = larger.filter(
            self._within_prefix(
                "larger", F.col("larger.size") * self.similarity.percent / 100
            )
        )
        joined = probe_side.join(
            smaller, ["shingle", "larger_in_main", "row", "column"]
        )
        return joined.filter("family != other_family AND larger > smaller")

    def _candidates(self, entry_pairs: DataFrame) -> DataFrame:
        """Return the document pairs that pass the length, prefix and match-count filters."""
        percent = self.similarity.percent
        larger = F.col("larger")
        smaller = F.col("smaller")
        overlap = (larger["size"] + smaller["size"]) * percent / (100 + percent)
        matching = entry_pairs.filter(
            (larger > smaller) & (100 * smaller["size"] >= percent * larger["size"])
        ).filter(
            self._within_prefix("larger", overlap)
            & self._within_prefix("smaller", overlap)
        )
        match_counts = matching.groupBy(
            F.least(larger["doc_id"], smaller["doc_id"]).alias("doc_id"),
            F.greatest(larger["doc_id"], smaller["doc_id"]).alias("other_id"),
            larger["matches"].alias("matches"),
        ).count()
        return stored(
            match_counts.filter("count >= matches")
            .select("doc_id", "other_id")
            .distinct(),
            "candidates",
        )

    def _parities_allow_a_link(self) -> Column:
        """Build a parity filter that prunes most similar but below-threshold pairs, with no false negatives."""
        percent = self.similarity.percent
        distance = sum(
            F.expr(f"bit_count(parities[{word}] ^ other_parities[{word}])")
            for word in range(PARITY_WORDS)
        )
        scaled_limit = (F.col("larger.size") + F.col("smaller.size")) * (100 - percent)
        return F.coalesce(distance * (100 + percent) <= scaled_limit, F.lit(True))

    @staticmethod
    def _within_prefix(side: str, overlap: Column) -> Column:
        return F.col(f"{side}.place") < F.col(f"{side}.size") - F.ceil(overlap) + F.col(
            "larger.matches"
        )

    def _copies(self) -> DataFrame:
        digests = self.prefixes.filter("size > 0").select("doc_id", "digest")
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original_id"), F.count("*").alias("members")
        )
        members = digests.join(
            broadcast_if_small(stored(groups.filter("members > 1"), "classes")),
            "digest",
        )
        return stored(
            members.filter("doc_id != original_id").select("doc_id", "original_id"),
            "copies",
        )

    def _shared_entries(self) -> DataFrame:
        """Return the prefix entries of the deduplicated documents, excluding rare shingles found in only one prefix."""
        originals = self.prefixes.join(self.copies, "doc_id", "left_anti")
        entries = originals.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        is_rare = F.col("place") < F.col("n_rare")
        with_counts = entries.filter(is_rare).withColumn(
            "holders", F.count("*").over(Window.partitionBy("shingle"))
        )
        shared = (
            with_counts.filter("holders > 1")
            .drop("holders")
            .union(entries.filter(~is_rare))
        )
        entry = F.struct("size", "doc_id", "matches", "place")
        return stored(shared.select("shingle", entry.alias("entry")), "entries")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        width = self.similarity.words

        def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(
                    shingle_sets(batch["text"], width),
                    shingle_sets(batch["other_text"], width),
                )
                sizes = [
                    (
                        len(np.intersect1d(*pair, assume_unique=True)),
                        sum(map(len, pair)),
                    )
                    for pair in pairs
                ]
                n_shared, n_total = np.array(sizes, np.int64).reshape(-1, 2).T
                ids = {name: batch[name] for name in ("doc_id", "other_id")}
                yield pa.record_batch(
                    ids | {"n_shared": n_shared, "n_union": n_total - n_shared}
                )

        candidate_ids = candidates.select(
            F.explode(F.array("doc_id", "other_id")).alias("doc_id")
        )
        texts = self.corpus.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        text_pairs = candidates.join(texts, "doc_id").join(
            texts.toDF("other_id", "other_text"), "other_id"
        )
        overlaps = text_pairs.mapInArrow(
            compare_sets, "doc_id long, other_id long, n_shared long, n_union long"
        )
        return stored(
            overlaps.filter(f"100 * n_shared >= {self.similarity.percent} * n_union"),
            "links",
        )


def _multi_family_lists(entries: DataFrame) -> DataFrame:
    """Return the largest cluster (``main``), tile count and skew flags of each multi-cluster posting list."""
    n_outside_main = F.sum("count") - F.max("count")
    list_stats = (
        entries.groupBy("shingle", "family")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("family", "count").alias("main"),
            F.ceil(
                F.sqrt(n_outside_main.cast("double") * F.sum("count") / PAIRS_PER_TILE)
            ).alias("tiles"),
            (n_outside_main > CROWDED_PAIRS_PER_ENTRY).alias("crowded"),
            (n_outside_main > PACKED_PAIRS_PER_ENTRY).alias("packed"),
        )
    )
    return stored(list_stats.filter("tiles > 0"), "lists")

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerline.llm import crowded_lists, jaccard
from ledgerline.llm.components import connected_components
from ledgerline.llm.jaccard import drop_near_duplicates, similar_groups, similar_pairs
from ledgerline.llm.queries import jaccard_join
from ledgerline.llm.shingles import SimilarityConfig, choose_prefix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lower,
    assign_ids,
    prose,
    perturb_words,
    words,
)
from tests.support import rows, read_stored_rows


def shingles(text, width):
    tokens = words(lower(text))
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)}
        if tokens
        else set()
    )


def reference_similar_pairs(sets, min_percent):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    )
    return [pair for pair in overlaps if 100 * pair[2] >= min_percent * pair[3]]


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def make_near_duplicate_docs():
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed, size in enumerate((4, 12, 22, 40, 150, 600)):
        base = prose(seed, size)
        texts += [
            base,
            base.replace("t", "T").replace(" ", "\n"),
            base.rpartition(" ")[0],
        ]
        texts += [
            perturb_words(base, variant, 1 + variant % 6)
            for variant in range(25)
            if size > 10
        ]
    tokens = prose(9, 400).split()
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 4)]
    texts += [prose(seed, 14, vocabulary=2) for seed in range(60)]
    return assign_ids(
        [*texts, prose(7, 120_000), perturb_words(prose(7, 120_000), 1, 200)]
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80),
        SimilarityConfig(2, 50, max_matches=3),
    ],
)
def test_groups_match_all_pairs_comparison(
    corpus, nothing_broadcast, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard, "PAIRS_PER_TILE", 50)
    docs = make_near_duplicate_docs()
    sets = {doc_id: shingles(text, similarity.words) for doc_id, text in docs}
    roots = reference_connected_components(
        sets, reference_similar_pairs(sets, similarity.percent)
    )
    actual = rows(
        similar_groups(corpus(docs), similarity), "doc_id", "n_shingles", "component_id"
    )
    assert actual == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(corpus):
    docs = make_near_duplicate_docs()
    sets = {doc_id: shingles(text, 3) for doc_id, text in docs}
    canonical_ids = {
        doc: min(other for other in sets if sets[other] == doc_set) if doc_set else doc
        for doc, doc_set in sets.items()
    }
    pairs_df, members_df = similar_pairs(corpus(docs), SimilarityConfig(3, 90))
    assert rows(members_df, "doc_id", "original_id") == sorted(canonical_ids.items())
    assert rows(pairs_df) == reference_similar_pairs(
        {doc: sets[doc] for doc in canonical_ids.values()}, 90
    )


@pytest.mark.parametrize("most_edits", [1, 12])
def test_large_cluster_avoids_all_pairs_verification(corpus, monkeypatch, most_edits):
    verify = jaccard._PrefixJoin._verified
    candidate_counts = []

    def count_and_verify(self, candidates_df):
        candidate_counts.append(candidates_df.count())
        return verify(self, candidates_df)

    monkeypatch.setattr(jaccard._PrefixJoin, "_verified", count_and_verify)
    docs = list(
        enumerate(
            perturb_words(prose(1, 200), seed, 1 + seed % most_edits)
            for seed in range(600)
        )
    )
    sets = {doc_id: shingles(text, 5) for doc_id, text in docs}
    actual = rows(similar_groups(corpus(docs)), "doc_id", "component_id")
    assert actual == list(
        reference_connected_components(sets, reference_similar_pairs(sets, 80)).items()
    )
    assert sum(candidate_counts) < 10 * len(docs)


def test_comparisons_scale_near_linearly_for_templated_documents(corpus, monkeypatch):
    generate_pairs = jaccard._PrefixJoin._meetings
    pair_counts = []

    def generate_and_count_pairs(self, postings_df):
        pair_counts.append(generate_pairs(self, postings_df).count())
        return generate_pairs(self, postings_df)

    monkeypatch.setattr(jaccard._PrefixJoin, "_meetings", generate_and_count_pairs)
    for size in (1000, 4000):
        slot_values = np.random.default_rng(size).integers(8, size=(size, 12))
        template = " ".join(
            "slot%d-{}" % pos if pos % 16 == 8 else f"word{pos}" for pos in range(200)
        )
        # Each slot affects 3 of 198 shingles, so documents match if they differ in at most 3 slots.
        edges = [
            (a, b)
            for a in range(size)
            for b in np.flatnonzero(
                (slot_values[:a] != slot_values[a]).sum(axis=1) <= 3
            )
        ]
        groups_df = similar_groups(
            corpus(list(enumerate(template.format(*row) for row in slot_values))),
            SimilarityConfig(3, 90),
        )
        assert edges and rows(groups_df, "doc_id", "component_id") == list(
            reference_connected_components(range(size), edges).items()
        )
    assert pair_counts[1] < 7 * pair_counts[0] and pair_counts[1] < 200 * 4000


def test_splitting_posting_lists_preserves_all_similar_pairs(corpus, monkeypatch):
    monkeypatch.setattr(jaccard, "PACKED_PAIRS_PER_ENTRY", 2)
    monkeypatch.setattr(crowded_lists, "PAIRS_PER_ENTRY", 0.5)
    docs = make_near_duplicate_docs()[:-2]
    pairs_df, members_df = similar_pairs(corpus(docs), SimilarityConfig(2, 80))
    canonical_ids = {
        canonical_id for (canonical_id,) in rows(members_df, "original_id")
    }
    assert rows(pairs_df) == reference_similar_pairs(
        {doc_id: shingles(text, 2) for doc_id, text in docs if doc_id in canonical_ids},
        80,
    )


def test_job_matches_all_pairs_comparison(spark, data_dir):
    sets = {
        doc["doc_id"]: set(map(hash, shingles(doc["text"], 3)))
        for doc in read_stored_rows(data_dir, "documents")
    }
    candidates = (
        pair
        for pair in combinations(sets, 2)
        if 0.9 <= len(sets[pair[0]]) / len(sets[pair[1]]) <= 1.12
    )
    roots = reference_connected_components(
        sets,
        [
            edge
            for a, b in candidates
            for edge in reference_similar_pairs({a: sets[a], b: sets[b]}, 90)
        ],
    )
    expected = [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)]
    assert rows(jaccard_join(spark, data_dir).drop("original_id")) == expected


def test_keeps_one_row_per_group_and_preserves_columns(corpus):
    text = "a b c d e f g h i j"
    docs = [(5, text), (5, text), (7, text[:-2]), (8, text[4:] + " k")]
    docs += [(1, "x"), (1, "y"), (2, None), (3, None), (None, text)]
    deduped_df = drop_near_duplicates(
        corpus(docs), SimilarityConfig(words=1, percent=90)
    )
    assert deduped_df.columns == corpus(docs).columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, text),
        (1, "y"),
        (2, None),
        (3, None),
        (5, text),
        (8, text[4:] + " k"),
    ]


def test_empty_input_returns_no_groups(corpus):
    assert rows(similar_groups(corpus([]))) == []


def test_prefix_grows_with_candidate_count_but_excludes_long_posting_lists():
    similarity = SimilarityConfig(percent=90)
    assert choose_prefix(np.zeros(200), similarity) == (1, 21)
    assert choose_prefix(np.ones(200), similarity) == (8, 28)
    assert choose_prefix(np.r_[np.ones(23), np.full(177, 1e6)], similarity) == (3, 23)


def test_connected_components_on_long_paths_and_random_graphs(table):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(160)),
        (7, 7),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(600), edges).items()
        if node != root
    ]
    assert rows(connected_components(table("a long, b long", *edges))) == expected

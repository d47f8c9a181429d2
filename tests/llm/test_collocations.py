import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerline.jobs import read_expected_sql
from ledgerline.llm import frequent_phrases
from ledgerline.llm.collocations import PhraseRules, split_score, top_collocations
from ledgerline.llm.queries import phrase_collocations
from tests.llm.corpora import EDGE_CASE_TEXTS, lower, assign_ids, prose
from tests.support import assert_matches_sql, assert_same_rows, get_query_plan, rows

DOC_SCHEMA = "doc_id long, text string, lang string"


def reference_collocations(docs, top_n, rules):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, rules.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(length)))
                )
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        phrases = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= rules.min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase in phrases
            for start in range(len(phrase))
            for end in range(start + 2, len(phrase) + 1)
            if end - start < len(phrase)
            and 100 * counts[phrase]
            >= rules.absorbed_percent * counts[phrase[start:end]]
        }
        scored = []
        for phrase in phrases - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (10**6 * counts[phrase] ** 2 // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], left, right, n_words, score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_n], 1))


@pytest.fixture(scope="module")
def docs():
    # Synthetic text covering every kind of word boundary.
    boundary_text = "New York, new\tYORK city; new  york city! NEW\nyork? ÉTÉ été. x y 🛴 \uffff\x0bnew\x00 york: a a a a"
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *[boundary_text] * 12,
        *(prose(seed, 300, 40) for seed in range(30)),
        prose(99, 20_000, 300),
    ]
    languages = ("en", None, "und", "", "EN")
    records = [(*row, languages[i % 5]) for i, row in enumerate(assign_ids(texts))]
    return [*records, records[70], records[70], (None, boundary_text, "en")]


@pytest.mark.parametrize(
    "top, rules", [(25, PhraseRules()), (10**6, PhraseRules(5, 2, 70, shards=1))]
)
def test_collocations_match_brute_force_counts(cluttered, docs, top, rules):
    assert_same_rows(
        top_collocations(cluttered(DOC_SCHEMA, docs), top, rules),
        reference_collocations(docs, top, rules),
    )


def test_small_buckets_and_saturated_sieve_do_not_affect_results(
    cluttered, docs, monkeypatch, nothing_broadcast
):
    limits = {
        "CHUNK_BYTES": 4000,
        "BUCKET_BYTES": 30_000,
        "ROWS_PER_MERGE": 500,
        "MAX_SIEVE_BYTES": 256,
    }
    for name, limit in (limits | {"SIEVE_SLICE_BYTES": 32}).items():
        monkeypatch.setattr(frequent_phrases, name, limit)
    rules = PhraseRules(min_count=7, shards=4)
    assert_same_rows(
        top_collocations(cluttered(DOC_SCHEMA, docs), 500, rules),
        reference_collocations(docs, 500, rules),
    )


def test_mines_all_buckets_with_one_shuffle_when_buckets_exceed_tasks(
    cluttered, docs, monkeypatch, capsys
):
    plans = []
    original_stored = frequent_phrases.stored

    def capture_plan(df, purpose):
        plans.append(get_query_plan(df, capsys))
        return original_stored(df, purpose)

    for name, value in {
        "BUCKET_BYTES": 20_000,
        "MAX_MINING_TASKS": 2,
        "stored": capture_plan,
    }.items():
        monkeypatch.setattr(frequent_phrases, name, value)
    assert_same_rows(
        top_collocations(cluttered(DOC_SCHEMA, docs)),
        reference_collocations(docs, 2000, PhraseRules()),
    )
    assert (
        "direct_shuffle_partition_id(slot" in plans[0]
        and "hashpartitioning(slot" not in plans[0]
    )


def test_finds_sparsely_distributed_phrases_and_prunes_most_candidates(
    cluttered, monkeypatch
):
    candidate_dfs = []
    find_candidates = frequent_phrases._locally_frequent
    monkeypatch.setattr(
        frequent_phrases,
        "_locally_frequent",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    docs = [
        (seed, f"{prose(seed, 200, 10**6)}. rare{seed % 30} pair{seed % 30}", "en")
        for seed in range(300)
    ]
    phrases = rows(
        top_collocations(cluttered(DOC_SCHEMA, docs)), "phrase", "a", "score"
    )
    assert phrases == sorted((f"rare{i} pair{i}", 10, 10**6) for i in range(30))
    assert candidate_dfs[0].count() < 300


@given(st.lists(st.integers(0, 10**15), min_size=1, max_size=20), st.integers(1, 1000))
def test_counts_below_every_local_support_sum_below_global_support(
    shard_bytes, min_count
):
    assert (
        sum(
            support - 1
            for support in frequent_phrases.local_supports(shard_bytes, min_count)
        )
        < min_count
    )


def test_scores_are_exact_beyond_64_bits(table):
    counts = [
        (10**15 - 1, 10**15, 10**15 - 1),
        (10**15, 10**15, 10**15),
        (3 * 10**12, 7 * 10**13 + 1, 10**13 + 3),
    ]
    scored_df = table("a long, l long, r long", *counts).withColumn(
        "score", split_score("a", "l", "r")
    )
    assert rows(scored_df) == sorted(
        (a, left, right, 10**6 * a * a // (left * right)) for a, left, right in counts
    )


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, " .", "en")]])
def test_input_without_words_returns_no_rows(cluttered, docs):
    assert rows(top_collocations(cluttered(DOC_SCHEMA, docs))) == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        phrase_collocations(spark, data_dir),
        read_expected_sql(phrase_collocations),
        data_dir,
    )

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import substrings
from ledgerline.llm.burrows_wheeler import (
    NO_POSITION,
    build_lcp_array,
    find_repeat_occurrences,
    build_suffix_array,
)
from ledgerline.llm.queries import substring_dedup
from ledgerline.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_ids, prose, perturb_words
from tests.support import assert_same_rows, rows, read_stored_rows


def reference_substring_dedup(docs, length):
    seen = set()
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def make_docs_with_repeats():
    passage = prose(1, 60)
    line = "".join(f"{number:03}," for number in range(25))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        line,
        f"a{line}",
        f"b{line[:99]}b",
        line[:50],
        line[50:],
        "é" * 50,
        "è" + "é" * 50,
    ]
    texts += [
        f"{prose(seed, seed)} {passage[seed:]} {prose(-seed, 9)}"
        for seed in range(2, 70)
    ]
    texts += [perturb_words(prose(0, 300), seed, seed % 5) for seed in range(30)]
    texts += [prose(seed, 150, vocabulary=2) for seed in range(10)] + [
        prose(size, size) * 40 for size in range(1, 20)
    ]
    return assign_ids([*texts, prose(99, 30_000) * 2])


@pytest.mark.parametrize(
    "length, crowded_bytes", [(100, 1 << 19), (100, 600), (7, 1 << 19)]
)
def test_removed_spans_match_sliding_window_reference(
    corpus, many_partitions, setting, length, crowded_bytes
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    assert_same_rows(
        remove_duplicate_substrings(
            corpus(make_docs_with_repeats()), length, crowded_bytes
        ),
        reference_substring_dedup(make_docs_with_repeats(), length),
    )


def test_removes_only_duplicate_documents_without_interval_expansion(
    corpus, monkeypatch
):
    monkeypatch.setattr(
        substrings,
        "_shared_windows",
        lambda shard, _: shard.select("doc_id", "start", "end").limit(0),
    )
    text = prose(1, 300)
    result_df = remove_duplicate_substrings(
        corpus([(1, text), (2, text), (3, f"{text} {text}")])
    )
    assert rows(result_df, "doc_id", "spans") == [
        (1, []),
        (2, [(0, len(text.encode()))]),
        (3, []),
    ]


def test_frequent_passage_is_distributed_across_shards(corpus, monkeypatch):
    passage_dfs = []
    original_passages = substrings._passages
    monkeypatch.setattr(
        substrings,
        "_passages",
        lambda followers: passage_dfs.append(original_passages(followers))
        or passage_dfs[-1],
    )
    docs = assign_ids(
        [f"{prose(seed, 5)} {prose(0, 60)} {seed}" for seed in range(1, 700)]
    )
    assert_same_rows(
        remove_duplicate_substrings(corpus(docs)), reference_substring_dedup(docs, 100)
    )
    assert (
        max(rows(passage_dfs[0].groupBy("anchor").count(), "count"))[0]
        < 3 * substrings.FOLLOWERS_PER_SHARD
    )


def test_skewed_anchor_is_spread_across_partitions_without_missing_rare_duplicates(
    corpus, many_partitions, monkeypatch
):
    linked_dfs = []
    original_link = substrings._link_followers
    monkeypatch.setattr(
        substrings,
        "_link_followers",
        lambda *dfs: linked_dfs.append(original_link(*dfs)) or linked_dfs[-1],
    )
    docs = assign_ids(
        [
            f"{seed} {prose(seed // 2 + 1, 4)} {prose(0, 30)} {seed}"
            for seed in range(1200)
        ]
    )
    assert_same_rows(
        remove_duplicate_substrings(corpus(docs)), reference_substring_dedup(docs, 100)
    )
    partition_counts_df = (
        linked_dfs[0]
        .selectExpr("anchor", "spark_partition_id() AS task")
        .groupBy("anchor", "task")
        .count()
    )
    assert max(rows(partition_counts_df, "count"))[0] < len(docs) / 3


@pytest.fixture
def passes(monkeypatch):
    """Capture the segments DataFrame shuffled in each pass."""
    segment_dfs = []
    original_link = substrings._link_followers
    monkeypatch.setattr(
        substrings,
        "_link_followers",
        lambda *dfs: segment_dfs.append(dfs[0]) or original_link(*dfs),
    )
    return segment_dfs


def test_near_duplicates_and_boilerplate_avoid_per_window_shuffle(corpus, passes):
    texts = [perturb_words(prose(0, 50), seed, 2) for seed in range(2000)]
    texts += [
        f"{prose(seed, 8)}\n{prose(1, 10)}\n{prose(seed + 2000, 8)}"
        for seed in range(2, 2000)
    ]
    docs = assign_ids(texts)
    assert_same_rows(
        remove_duplicate_substrings(corpus(docs), crowded_bytes=1 << 15),
        reference_substring_dedup(docs, 100),
    )
    assert (
        sum(segments_df.count() for segments_df in passes)
        < sum(len(text.encode()) for text in texts) / 20
    )


def test_repeated_byte_runs_need_at_most_two_passes(
    corpus, many_partitions, setting, passes
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    docs = assign_ids(
        [f"{seed} {'=' * (100 + seed % 300)} {seed}" for seed in range(900)]
    )
    assert_same_rows(
        remove_duplicate_substrings(corpus(docs), crowded_bytes=1 << 15),
        reference_substring_dedup(docs, 100),
    )
    assert len(passes) <= 2


def test_handles_duplicate_and_null_ids(corpus, nothing_broadcast):
    docs = [(2, "abcd"), (2, "abcd"), (None, "wxyz"), (3, None), (3, "wxyzabc")]
    assert_same_rows(
        remove_duplicate_substrings(corpus(docs), 3),
        [(2, 4, [], b"abcd"), (3, 7, [(4, 7)], b"wxyz")],
    )


def test_empty_input_returns_no_rows(corpus):
    assert rows(remove_duplicate_substrings(corpus([]))) == []


def test_job_hashes_deduplicated_text(spark, data_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_stored_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(docs, 100)
    ]
    assert rows(substring_dedup(spark, data_dir)) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes), st.integers(1, 12)
)
def test_interval_expansion_builds_bounded_lcp_array(text, limit):
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == suffix_array
    bwt = np.array([text[start - 1] + 1 if start else 0 for start in suffix_array])
    expected = [
        min(limit, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(bwt, limit).tolist() == [0, *expected]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\x00", b"abab", b"ba" * 20])).map(b"".join),
    st.integers(1, 40),
)
def test_suffix_sort_bounded_by_min_length_finds_all_repeats(text, length):
    starts = np.arange(len(text))
    positions = np.where(starts + length <= len(text), starts, NO_POSITION)
    expected = [
        start
        for start in range(len(text) - length + 1)
        if text.find(text[start : start + length]) < start
    ]
    assert (
        find_repeat_occurrences(
            np.frombuffer(text, np.uint8), positions, length
        ).tolist()
        == expected
    )

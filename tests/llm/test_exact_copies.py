import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import read_expected_sql
from ledgerline.llm import exact_copies
from ledgerline.llm.exact_copies import (
    find_duplicate_groups,
    drop_exact_duplicates,
    without_case_and_spacing,
)
from ledgerline.llm.queries import exact_dedup
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_ids, prose
from tests.support import assert_matches_sql, assert_same_rows, rows, values

LONG_TEXT = prose(1, 100_000)
# Synthetic texts that differ only well past the byte prefix stored in a range boundary.
SIMILAR_TEXTS = [f"{prose(2, 40)} {i % 17}" for i in range(60)]


def reference_exact_duplicates(docs, choose_id):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = choose_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.fixture
def many_ranges(monkeypatch, setting):
    monkeypatch.setattr(exact_copies, "ROWS_PER_RANGE", 20)
    monkeypatch.setattr(exact_copies, "FAN_IN", 4)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_reference(corpus, many_ranges, keep, choose):
    docs = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[:9],
            *SIMILAR_TEXTS,
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
            *["common"] * 90,
        ]
    )
    docs += [
        docs[6],
        docs[6],
        (None, "one"),
        (None, "nameless"),
        (None, "nameless"),
        (docs[0][0], "another text"),
    ]
    assert_same_rows(
        find_duplicate_groups(corpus(docs), keep=keep),
        reference_exact_duplicates(docs, choose),
    )


def test_hash_collisions_do_not_affect_results(
    corpus, many_ranges, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(
        exact_copies, "_tie_break", lambda: (F.length("content") % 2).cast("long")
    )
    docs = assign_ids([*SIMILAR_TEXTS, *SIMILAR_TEXTS, *EDGE_CASE_TEXTS])
    assert_same_rows(
        find_duplicate_groups(corpus(docs)), reference_exact_duplicates(docs, min)
    )


def test_skewed_group_is_split_across_ranges(corpus, many_ranges, monkeypatch):
    stored_dfs = []
    original_stored = exact_copies.stored
    monkeypatch.setattr(
        exact_copies,
        "stored",
        lambda *args: stored_dfs.append(original_stored(*args)) or stored_dfs[-1],
    )
    groups_df = find_duplicate_groups(
        corpus(assign_ids(["common"] * 300 + SIMILAR_TEXTS))
    )
    assert max(values(groups_df, "group_size")) == 300
    assert max(map(len, values(stored_dfs[0], "members"))) < 60


def test_distinct_invalid_utf8_bytes_are_not_duplicates(table):
    docs_df = table(
        "doc_id long, text binary", (1, b"\xff"), (2, b"\xfe"), (3, b"\xff")
    )
    assert rows(
        find_duplicate_groups(docs_df.withColumn("text", F.col("text").cast("string"))),
        "keep_id",
    ) == [(1,), (1,), (2,)]


def test_deduplicates_on_normalised_text_and_preserves_original_rows(corpus):
    docs_df = corpus(
        [
            (1, " Café AU  lait"),
            (2, "café au lait\n"),
            (3, None),
            (3, None),
            (4, " "),
            (None, ""),
        ]
    )
    deduped_df = drop_exact_duplicates(docs_df, without_case_and_spacing)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, ""),
        (1, " Café AU  lait"),
        (3, None),
    ]


def test_handles_empty_input_and_rejects_invalid_keep_option(corpus):
    assert (
        rows(find_duplicate_groups(corpus([])))
        == rows(drop_exact_duplicates(corpus([])))
        == []
    )
    with pytest.raises(ValueError, match="keep"):
        find_duplicate_groups(corpus([]), keep="first")


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        exact_dedup(spark, data_dir), read_expected_sql(exact_dedup), data_dir
    )

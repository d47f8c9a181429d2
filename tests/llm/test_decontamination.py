import random

import numpy as np
import pytest

from ledgerline.llm import qgrams
from ledgerline.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    find_benchmark_matches,
    flag_contamination,
)
from ledgerline.llm.qgrams import QGramIndex
from ledgerline.llm.queries import decontamination
from tests.llm.corpora import DOC_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, rows, read_stored_rows, values

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distances(pattern, text, window_size):
    """Return each pattern window's minimum edit distance to any substring of ``text``, using full alignment."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.array(pattern), min(window_size, len(pattern))
    )
    text, offsets = np.array(text, np.int32), np.arange(len(text) + 1, dtype=np.int32)
    costs = np.zeros((len(windows), len(offsets)), np.int32)
    for pattern_chars in windows.T:
        prev_costs, costs = costs, costs + 1
        np.minimum(
            costs[:, 1:],
            prev_costs[:, :-1] + (text != pattern_chars[:, None]),
            out=costs[:, 1:],
        )
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return costs.min(axis=1).tolist()


def folded(text):
    return list(
        map(
            ord,
            " ".join(
                "".join(
                    char.casefold()[0] if char.isalnum() else " " for char in text
                ).split()
            ),
        )
    )


def inject_typos(sequence, n_edits, rng, alphabet):
    """Return a copy of ``sequence`` with random insertions, deletions and substitutions."""
    edited = list(sequence)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[pos : pos + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return edited


@pytest.mark.parametrize("hits_per_sort", [1 << 20, 30])
def test_qgram_filter_finds_all_full_alignment_matches(monkeypatch, hits_per_sort):
    monkeypatch.setattr(qgrams, "HITS_PER_SORT", hits_per_sort)
    monkeypatch.setattr(qgrams, "SECTION_WINDOWS", 25)
    rng = random.Random(hits_per_sort)
    alphabet = [1, 2, 3, 4]
    patterns = [rng.choices(alphabet, k=length) for length in (4, 9, 20, 33, 47, 120)]
    index = QGramIndex(
        [np.array(pattern, np.uint32) for pattern in patterns],
        window=33,
        error_percent=15,
        q=4,
    )
    for trial in range(150):
        noisy_pattern = inject_typos(
            patterns[2 + trial % 4][trial % 7 :], trial % 11, rng, alphabet
        )
        text = (
            rng.choices(alphabet, k=trial % 37)
            + noisy_pattern
            + rng.choices(alphabet, k=trial % 5)
        )
        min_edits = {}
        for matches in index.search(np.pad(np.array(text, np.uint32), index.margin)):
            for pattern_id, window, _, edits in zip(*matches):
                min_edits[pattern_id, window] = min(
                    edits, min_edits.get((pattern_id, window), edits)
                )
        assert min_edits == {
            (pattern_id, window): distance
            for pattern_id, pattern in enumerate(patterns)
            for window, distance in enumerate(
                reference_edit_distances(pattern, text, 33)
            )
            if 100 * distance <= 15 * min(len(pattern), 33)
        }


def test_job_matches_full_alignment_at_every_offset(spark, table, folder_of):
    rng = random.Random(4)
    long_item = prose(1, 80)[:512]
    items = [
        long_item,
        prose(2, 14),
        "Who wrote Hamlet?",
        "谁写了哈姆雷特这部伟大的悲剧作品呢",
        "Is 2 + 2 four or five?",
        "Qxj",
    ]
    texts = [
        long_item[start : start + rng.randrange(80, 151)] for start in range(0, 420, 21)
    ] + items[1:] * 4
    texts = [
        "".join(inject_typos(text, rng.randrange(len(text) // 7 + 2), rng, "xyz"))
        for text in texts * 2
    ]
    docs = [
        (i, f"{prose(-i, 3)} {text} {prose(i + 99, 2)}")
        for i, text in enumerate(texts, 3)
    ]
    expected = []
    for doc_id, text in docs:
        alignments = [
            (reference_edit_distances(item, folded(text), 96), min(len(item), 96) // 10)
            for item in map(folded, items)
        ]
        coverages = [
            np.mean(np.array(edits) <= max_edits) for edits, max_edits in alignments
        ]
        expected.append(
            (doc_id, any(coverages), np.count_nonzero(coverages), max(coverages))
        )
    assert 20 < sum(row[1] for row in expected) < len(docs) - 10
    input_dir = folder_of(
        documents=table(DOC_SCHEMA, *docs),
        benchmark=table(ITEM_SCHEMA, *enumerate(items)),
    )
    assert_same_rows(decontamination(spark, input_dir), expected)


def test_scans_corpus_once_for_ten_million_character_benchmark(spark, table):
    items_df = spark.range(40_000).selectExpr(
        "id AS item_id", "sha2(string(id), 512) || sha2(string(-id), 512) AS text"
    )
    excerpts = {
        row.item_id: row.text[row.item_id % 150 :][:100]
        for row in items_df.filter("item_id % 1999 = 1").collect()
    }
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    matches_df = find_benchmark_matches(
        table(DOC_SCHEMA, *excerpts.items(), (0, prose(1, 99))).mapInArrow(
            count_rows, DOC_SCHEMA
        ),
        items_df,
    )
    assert (
        rows(matches_df, "doc_id", "item_id")
        == [(key, key) for key in sorted(excerpts)]
        and rows_scanned.value == len(excerpts) + 1
    )


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(block_bytes=300)]
)
def test_matching_tolerates_case_punctuation_and_typos(corpus, cluttered, tolerance):
    item_a = prose(1, 25)
    item_b = prose(2, 25)
    long_item = prose(3, 120)
    items = [
        (1, item_a),
        (1, item_a),
        (None, item_b),
        (3, long_item),
        (4, None),
        (5, ""),
        (6, "one two"),
        (7, "?!" * 40),
    ]
    docs = [
        (1, f"{prose(10, 50)} {item_a} {prose(11, 50)}"),
        (2, item_a.upper().replace(" ", "!!\n")),
        (3, "".join(inject_typos(item_a, 12, random.Random(1), "xyz"))),
        (4, f"{prose(12, 200_000)} {item_b} {item_a}"),
        (5, long_item[300:560]),
        (6, item_a[:60]),
        (7, item_a[60:120]),
        (8, " ".join(reversed(item_a.split()))),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    matches_df = find_benchmark_matches(
        corpus(docs), cluttered(ITEM_SCHEMA, items), tolerance
    )
    assert rows(matches_df, "doc_id", "item_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, None),
        (4, 1),
        (5, 3),
        (18, 6),
        (19, 6),
    ]
    full_match = matches_df.filter("doc_id = 1").first()
    assert (
        full_match.coverage,
        full_match.edits,
        docs[0][1][full_match.start : full_match.end],
    ) == (1, 0, item_a)
    assert matches_df.filter("doc_id = 5").first().coverage < 0.5


def test_rows_with_same_id_are_flagged_independently(corpus, table, nothing_broadcast):
    item, clean_text = prose(1, 25), prose(2, 25)
    docs_df = corpus(
        [
            (1, item),
            (1, item),
            (1, clean_text),
            (None, item),
            (None, clean_text),
            (2, None),
        ]
    )
    items_df = table(ITEM_SCHEMA, (1, item))
    expected_flags = [
        (None, False),
        (None, True),
        (1, False),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert (
        rows(flag_contamination(docs_df, items_df), "doc_id", "contaminated")
        == expected_flags
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (2, None),
    ]


def test_handles_empty_benchmark_and_empty_corpus(corpus, table):
    assert values(
        drop_contaminated(corpus([(1, "text")]), table(ITEM_SCHEMA)), "doc_id"
    ) == [1]
    assert (
        rows(flag_contamination(corpus([]), table(ITEM_SCHEMA, (1, prose(1, 25)))))
        == []
    )


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [item["text"] for item in read_stored_rows(data_dir, "benchmark")]
    docs = read_stored_rows(data_dir, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = set(
        values(decontamination(spark, data_dir).filter("contaminated"), "doc_id")
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )

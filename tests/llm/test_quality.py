from collections import Counter

from ledgerline.llm.quality import (
    MAX_NGRAM_FRACTIONS,
    evaluate_quality,
    filter_by_quality,
)
from ledgerline.llm.queries import quality_rules
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_ids, prose, words
from tests.support import assert_same_rows, rows, read_stored_rows


def reference_quality_metrics(doc_id, text):
    doc_words = words(text)
    n_chars = sum(map(len, doc_words))
    line_counts = Counter(line for line in (text or "").split("\n") if words(line))
    dup_line_fraction = sum(
        (count - 1) * len("".join(words(line))) for line, count in line_counts.items()
    ) / max(n_chars, 1)

    def repeated_word_indices(length, skip):
        ngram_starts = {}
        for start in range(len(doc_words) - length + 1):
            ngram_starts.setdefault(
                tuple(doc_words[start : start + length]), []
            ).append(start)
        repeated_starts = (
            start
            for starts in ngram_starts.values()
            if len(starts) > 1
            for start in starts[skip:]
        )
        return {start + offset for start in repeated_starts for offset in range(length)}

    ngram_fractions = [
        sum(len(doc_words[i]) for i in repeated_word_indices(length, 1))
        / max(n_chars, 1)
        for length in MAX_NGRAM_FRACTIONS
    ]
    n_repeat = len(repeated_word_indices(5, 0))
    base_failed = len(doc_words) < 10 or 100 * n_repeat > 20 * len(doc_words)
    passed = (
        not base_failed
        and dup_line_fraction <= 0.2
        and all(map(float.__le__, ngram_fractions, MAX_NGRAM_FRACTIONS.values()))
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(doc_words),
        n_chars,
        n_symbols,
        line_counts.total() - len(line_counts),
        n_repeat,
        base_failed,
        passed,
        dup_line_fraction,
        *ngram_fractions,
    )


def test_metrics_match_reference(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\na \n a\n\n\n \n \na\r\né\né",
        "a\n",
        "a",
        "<#*$%&|> b",
        prose(1, 110_000),
    ]
    texts += [
        prose(seed, 10 * seed, 2 + seed % 9).replace(" mo ", "\n") for seed in range(40)
    ]
    docs = [*assign_ids(texts), (None, prose(2, 30)), (1, "twice"), (1, "twice")]
    assert_same_rows(
        evaluate_quality(corpus(docs)),
        [reference_quality_metrics(*doc) for doc in docs],
    )


def test_thresholds_are_inclusive(corpus):
    def distinct_words(count):
        return " ".join(f"word{i}" for i in range(count))

    repeated_phrase = "a b c d e - a b c d e "
    repeated_words = " ".join(f"w{i} " * 5 for i in range(20))
    docs = enumerate(
        [
            distinct_words(9),
            distinct_words(10),
            repeated_phrase + distinct_words(38),
            repeated_phrase + distinct_words(39),
            repeated_words,
        ]
    )
    expected = [
        (0, True, False),
        (1, False, True),
        (2, True, False),
        (3, False, True),
        (4, False, False),
    ]
    assert (
        rows(evaluate_quality(corpus(docs)), "doc_id", "base_failed", "kept")
        == expected
    )


def test_filter_preserves_input_columns(corpus):
    docs_df = corpus(
        [
            (1, prose(1, 50)),
            (1, prose(1, 50)),
            (2, "no " * 50),
            (3, None),
            (None, prose(2, 50)),
        ]
    )
    assert rows(filter_by_quality(docs_df), "doc_id", "kept") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert rows(filter_by_quality(corpus([]))) == []


def test_repetition_thresholds_rarely_reject_documents_labelled_good(spark, data_dir):
    good_ids = {
        label["doc_id"]
        for label in read_stored_rows(data_dir, "labels")
        if label["quality"]
    }
    rejected_ids = {
        row.doc_id
        for row in quality_rules(spark, data_dir)
        .filter("NOT kept AND NOT base_failed")
        .collect()
    }
    assert len(good_ids & rejected_ids) <= len(good_ids) // 200

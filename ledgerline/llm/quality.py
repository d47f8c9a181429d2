"""Repetition-based quality filters: measure the fraction of a text covered by its duplicate n-grams and lines.

Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.arrays import Texts, WordSpans
from ledgerline.llm.corpus import text_or_empty

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maximum fraction of characters in duplicate n-grams, by n-gram length. Lengths 5 to 10 follow Rae et al. (2021);
# the limits for shorter n-grams catch back-to-back repetition and are set far above the levels of normal prose.
MAX_NGRAM_FRACTIONS = {
    2: 0.60,
    3: 0.40,
    5: 0.15,
    6: 0.14,
    7: 0.13,
    8: 0.12,
    9: 0.11,
    10: 0.10,
}


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds. Shares are fractions of word characters and do not count first occurrences."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=MAX_NGRAM_FRACTIONS.copy
    )


def evaluate_quality(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``repetition`` fields for every row, including duplicate rows and null ids.

    Other columns are ignored regardless of name, and empty input produces no rows.
    """
    return docs.select("doc_id", repetition("text", rules).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Keep the rows whose text passes the rules, preserving all columns. Duplicate rows get the same outcome."""
    return docs.filter(repetition("text", rules)["kept"])


def repetition(
    text: Column | str, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct of metrics and pass/fail flags. Words are split on ASCII whitespace and compared exactly.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``SYMBOLS`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in 5-grams that occur more than once, including the first occurrence.
    - ``dup_line_share``, ``dup_<n>gram_share``: fraction of ``word_chars`` in previously seen lines or n-grams.
    - ``base_failed``: too few words or too many repeated words. ``kept``: not ``base_failed``, all shares within limits.

    A null or empty text has all-zero metrics and is not kept. Long texts are not truncated, and a metric equal to its
    threshold passes.
    """
    fraction_cols = [
        "dup_line_share",
        *(f"dup_{length}gram_share" for length in sorted(rules.max_ngram_shares)),
    ]
    fields = dict.fromkeys(COUNTS, "long") | {
        "base_failed": "boolean",
        "kept": "boolean",
    }
    fields |= dict.fromkeys(fraction_cols, "double")

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        chunk_metrics = [
            _compute_metrics(Texts.of(texts[rows]), rules)
            for rows in arrays.slice_by_text_size(texts)
        ]
        columns = [
            np.concatenate([metrics[name] for metrics in chunk_metrics])
            for name in fields
        ]
        return pa.StructArray.from_arrays(columns, list(fields))

    return measure_repetition(text_or_empty(text))


def _compute_metrics(texts: Texts, rules: RepetitionRules) -> dict[str, np.ndarray]:
    words = texts.words()
    continuation_word_idx = (
        np.searchsorted(
            words.starts, np.flatnonzero(texts.data & 0xC0 == 0x80), "right"
        )
        - 1
    )
    n_chars = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_idx, minlength=len(words.starts))
    )
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    )
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": arrays.segment_sums(n_chars, words.offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
    }

    def count_per_text(idx: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(idx, words.offsets))

    def compute_char_fraction(idx: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(
            n_chars[idx], np.searchsorted(idx, words.offsets)
        ) / np.maximum(metrics["word_chars"], 1)

    first_words, line_lengths = _repeated_lines(texts, words)
    metrics["n_dup_lines"] = count_per_text(first_words)
    metrics["dup_line_share"] = compute_char_fraction(
        arrays.ranges(first_words, line_lengths)
    )
    passed = metrics["dup_line_share"] <= rules.max_line_share

    for length, starts, seen_before in _repeated_ngrams(
        texts, words, max([BASE_WINDOW, *rules.max_ngram_shares])
    ):
        if length == BASE_WINDOW:
            metrics["n_repeat_words"] = count_per_text(_covered_words(starts, length))
        if length in rules.max_ngram_shares:
            metrics[f"dup_{length}gram_share"] = compute_char_fraction(
                _covered_words(starts[seen_before], length)
            )
            passed &= (
                metrics[f"dup_{length}gram_share"] <= rules.max_ngram_shares[length]
            )

    is_repetitive = (
        100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"]
    )
    metrics["base_failed"] = (metrics["n_words"] < rules.min_words) | is_repetitive
    metrics["kept"] = passed & ~metrics["base_failed"]
    return metrics


def _repeated_ngrams(
    texts: Texts, words: WordSpans, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, the start word indices of n-grams repeated within a text, and a mask of non-first occurrences.

    The rolling hashes grow by one word per length. An n-gram can only repeat if its first n - 1 words do, which prunes
    most candidates.
    """
    word_hashes = arrays.span_hashes(texts.data, words.starts, words.ends)
    text_idx = arrays.owners(words.offsets)
    starts = np.arange(len(word_hashes))
    hashes = arrays.mix64(text_idx.astype(np.uint64))
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= words.offsets[text_idx[starts] + 1]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * arrays.GOLDEN_GAMMA + word_hashes[starts + length - 1]
        )
        is_repeated, seen_before = _flag_duplicates(hashes)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield length, starts, seen_before[is_repeated]


def _repeated_lines(texts: Texts, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each line that duplicates an earlier line in the same text."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate((texts.offsets[:-1], newlines + 1)))
    ends = np.sort(np.concatenate((texts.offsets[1:], newlines)))
    first_words = np.searchsorted(words.starts, starts)
    lengths = np.searchsorted(words.starts, ends) - first_words
    text_idx = np.searchsorted(texts.offsets, starts, "right").astype(np.uint64)
    _, seen_before = _flag_duplicates(
        arrays.span_hashes(texts.data, starts, ends) + arrays.mix64(text_idx)
    )
    is_duplicate = seen_before & (lengths > 0)
    return first_words[is_duplicate], lengths[is_duplicate]


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs more than once, and whether it has an earlier occurrence."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1, ~arrays.changes(np.maximum.accumulate(codes))


def _covered_words(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct word indices covered by the n-grams at ``starts``, which must be in ascending order."""
    return arrays.ranges(
        starts, np.minimum(np.diff(starts, append=starts[-1:] + length), length)
    )

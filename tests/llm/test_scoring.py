import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.queries import context_tree_scores
from ledgerline.llm.scoring import score_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, lower, prose, words
from tests.support import assert_same_rows, rows, read_stored_rows


class ReferenceContextTree:
    """Reference implementation of context-tree weighting, computed bit by bit with block probabilities."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def log10(self, text, learn=False):
        data = b"\xff" * self.depth + lower(text).encode() + b"\xff"
        log_prob = 0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            log_prob += sum(
                self._step(data[pos - self.depth : pos], bits[:n], int(bits[n]), learn)
                for n in range(8)
            )
        return log_prob / math.log(10)

    def _step(self, context, bit_prefix, bit, learn):
        delta = 0
        for offset in range(self.depth + 1):
            node = bit_prefix, context[offset:]
            estimated = self.estimated[node] + math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            children = self.children[node] + delta
            weighted = (
                np.logaddexp(estimated, children) - math.log(2) if offset else estimated
            )
            delta = weighted - self.weighted[node]
            if learn:
                self.counts[node][bit] += 1
                self.estimated[node], self.children[node], self.weighted[node] = (
                    estimated,
                    children,
                    weighted,
                )
        return delta


def tokens(text):
    return [*words(lower(text)), None]


def reference_unigram_scores(docs, is_training):
    counts = Counter(
        token for doc_id, text in docs if is_training(doc_id) for token in tokens(text)
    )
    total = counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, not is_training(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


@pytest.mark.parametrize("depth, broadcast_keys", [(5, 1_000_000), (3, 0), (6, 40)])
def test_scores_match_sequential_reference(corpus, depth, broadcast_keys):
    docs = list(
        enumerate(
            [
                *(text and text[:150] for text in EDGE_CASE_TEXTS),
                *(prose(seed, 25) for seed in range(10)),
            ]
        )
    )
    tree = ReferenceContextTree(depth)
    for doc_id, text in docs:
        tree.log10(text, learn=doc_id % 3 > 0)
    scores = [(tree.log10(text), len((text or "").encode()) + 1) for _, text in docs]
    expected = [
        (*unigram_row, score, -score / math.log10(2) / n_bytes)
        for unigram_row, (score, n_bytes) in zip(
            reference_unigram_scores(docs, lambda doc_id: doc_id % 3 > 0), scores
        )
    ]
    assert_same_rows(
        score_documents(corpus(docs), F.col("doc_id") % 3 > 0, depth, broadcast_keys),
        expected,
    )


def test_untrained_model_scores_eight_bits_per_byte(corpus):
    docs = [
        (1, "a"),
        (1, "two words"),
        (None, "no id"),
        (2, None),
        (3, prose(1, 150_000)),
    ]
    scored_df = score_documents(corpus(docs), F.lit(None).cast("boolean"))
    expected = [(1, True, 3, 0, 8.0), (2, True, 1, 0, 8.0), (3, True, 150_001, 0, 8.0)]
    assert_same_rows(
        scored_df.select("doc_id", "held_out", "n_tokens", "n_known", "bits_per_byte"),
        expected,
    )


def test_empty_input_returns_no_scores(corpus):
    assert rows(score_documents(corpus([]), F.lit(True))) == []


def test_held_out_documents_have_low_bits_per_byte(spark, data_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_stored_rows(data_dir, "documents")
    ]
    scored_df = context_tree_scores(spark, data_dir)
    expected = reference_unigram_scores(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0
    )
    assert_same_rows(scored_df.drop("score", "bits_per_byte"), expected)
    assert (
        mean(row.bits_per_byte for row in scored_df.filter("held_out").collect()) < 2.5
    )

"""Score documents with a language model trained on a subset of the same corpus."""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays, context_tree
from ledgerline.llm.arrays import Texts
from ledgerline.llm.corpus import documents_with_ids
from ledgerline.llm.key_counts import BROADCAST_KEYS, count_keys, sum_weights

SMOOTHING = 0.1
END_KEY = 0


def score_documents(
    docs: DataFrame,
    is_train: Column,
    depth: int = 5,
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Score each text, lowercased (A-Z only), with models trained on the rows where ``is_train`` is true.

    - ``score``: log10 probability of the text's bytes and end marker, using context-tree weighting over contexts of
      up to ``depth`` bytes. ``bits_per_byte`` is the code length per byte, counting the end marker as one byte.
    - ``base_score``: the same score under a baseline word unigram model with additive smoothing. Its tokens are the
      words split on ASCII whitespace plus one end marker. ``n_tokens`` counts them, ``n_known`` counts those seen in
      training, and ``train_tokens`` is the total number of training tokens.
    - ``held_out``: whether ``is_train`` was false or null.

    A null text is treated as empty and has only the end marker. Long texts are not truncated for training or scoring.
    For duplicate ids the greatest text is used, and rows with a null id are dropped. Other columns are ignored unless
    ``is_train`` references them. Empty input produces no rows, and with no training data every byte costs eight bits.
    """
    if depth not in context_tree.DEPTHS:
        raise ValueError(f"depth must lie in {context_tree.DEPTHS}")
    corpus = documents_with_ids(docs, learn=F.coalesce(is_train, F.lit(False)))

    extract_ngrams = partial(_lowercase_ngrams, depth=depth)
    model = context_tree.ngram_log_probabilities(
        count_keys(corpus, extract_ngrams), depth
    )
    byte_scores = sum_weights(corpus, extract_ngrams, model, broadcast_keys).select(
        "doc_id",
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_keys")).alias("bits_per_byte"),
    )
    held_out_flags = corpus.select("doc_id", (~F.col("learn")).alias("held_out"))
    return held_out_flags.join(_unigram_scores(corpus, broadcast_keys), "doc_id").join(
        byte_scores, "doc_id"
    )


def _unigram_scores(corpus: DataFrame, broadcast_keys: int) -> DataFrame:
    counts = count_keys(corpus, _token_hashes)
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(learnt), 0)", "count_if(learnt > 0)"
    ).first()
    weights = counts.select(
        "key",
        "seen",
        (F.col("learnt") > 0).cast("double").alias("known"),
        F.log10(
            (F.col("learnt") + SMOOTHING)
            / (train_tokens + SMOOTHING * (vocab_size + 1))
        ).alias("base_score"),
    )
    return sum_weights(corpus, _token_hashes, weights, broadcast_keys).select(
        "doc_id",
        F.col("n_keys").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _lowercase_ngrams(texts: Texts, depth: int) -> Texts:
    return context_tree.byte_ngrams(texts.lower(), depth)


def _token_hashes(texts: Texts) -> Texts:
    words = texts.words()
    hashes = (
        arrays.span_hashes(texts.lower().data, words.starts, words.ends) >> 1
    ).view(np.int64)
    return Texts(
        np.insert(hashes, words.offsets[1:], END_KEY),
        words.offsets + np.arange(len(words.offsets)),
    )

"""Count all frequent phrases exactly with the two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A phrase that occurs ``min_count`` times in the corpus must reach at least one shard's proportional share of
``min_count``. The first pass mines each shard in full at this lower support threshold, and the union of the results
forms the candidate set. The second pass counts the candidates over the whole corpus.

The shard count stays small at any corpus size, because with ``min_count`` or more shards the local support is 1 and
prunes nothing. Each shard is mined by many tasks, using four-byte fingerprints whose collisions can only add
candidates. Only the second pass builds the phrase strings, and it counts them by their exact bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.arrays import Texts
from ledgerline.session import stored

# Phrases never span these delimiters. Words are split on these, spaces and tabs.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 22
# Bytes of shard text per hash bucket. A shard's phrases that hash to the same bucket are mined together.
BUCKET_BYTES = 1 << 23
# Buckets are assigned round-robin to at most this many tasks, each of which holds one bucket in memory at a time.
MAX_MINING_TASKS = 1 << 17
ROWS_PER_MERGE = 1 << 20
# Candidates are sent to the second pass as a Bloom filter. Once it reaches its maximum size, more false positives are
# counted, which costs time but does not affect the result.
BITS_PER_CANDIDATE = 16
MAX_SIEVE_BYTES = 1 << 26
SIEVE_SLICE_BYTES = 1 << 16


class _Words(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as indices into ``vocabulary`` and ``languages``."""

    vocabulary: pa.Array
    languages: pa.Array
    word: np.ndarray
    language: np.ndarray
    # Whether the next word is in the same segment, with no phrase delimiter or text boundary in between.
    goes_on: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> "_Words":
        data, offsets = Texts.of(chunk["text"])
        normalised = (
            data.tobytes()
            .lower()
            .translate(
                bytes.maketrans(PHRASE_DELIMITERS, b"\n" * len(PHRASE_DELIMITERS))
            )
        )
        texts = Texts(np.frombuffer(normalised, np.uint8), offsets)
        starts, ends, word_offsets = texts.words()
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.flatnonzero(texts.data == ord("\n")))
        ] = True
        is_segment_start[word_offsets] = True
        words = (
            Texts(texts.data[texts.in_word()], arrays.sizes_to_offsets(ends - starts))
            .to_binary()
            .dictionary_encode()
        )
        languages = chunk["lang"].dictionary_encode()
        language_ids = np.repeat(languages.indices.to_numpy(), np.diff(word_offsets))
        return cls(
            words.dictionary,
            languages.dictionary,
            words.indices.to_numpy(),
            language_ids,
            ~is_segment_start[1:],
        )

    def phrases(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each phrase length from 1, yield a mask of valid start positions and their (language, phrase) hashes."""
        word_hashes = _hashes(self.vocabulary)[self.word]
        is_valid = np.ones(len(self.word), bool)
        hashes = _hashes(self.languages)[self.language]
        for offset in range(max_words):
            hashes = arrays.mix64(hashes * arrays.GOLDEN_GAMMA + word_hashes[offset:])
            yield is_valid, hashes
            is_valid = (is_valid & self.goes_on[offset:])[:-1]
            hashes = hashes[:-1]


class _BloomFilter(NamedTuple):
    """An approximate set of fingerprints. Lookups may return false positives."""

    bits: np.ndarray
    n_buckets: int

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        positions = _fingerprints(hashes, self.n_buckets) & 8 * len(self.bits) - 1
        return (self.bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1).view(
            bool
        )


def frequent_phrases(
    corpus: DataFrame, min_count: int, max_words: int, n_shards: int
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of 1 to ``max_words`` words seen at least ``min_count`` times.

    The count of the empty phrase is its language's total word count. ``corpus`` must have ``doc_id`` and non-null
    ``lang`` and ``text`` columns.
    """
    sharded = corpus.select(
        "lang",
        "text",
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).alias("shard"),
    )
    sizes = dict(sharded.groupBy("shard").agg(F.sum(F.octet_length("text"))).collect())
    shard_bytes = [sizes.get(shard, 0) for shard in range(n_shards)]
    n_buckets = max(shard_bytes) // BUCKET_BYTES + 1
    candidates = _locally_frequent(
        sharded, local_supports(shard_bytes, min_count), max_words, n_buckets
    )
    bitmap = corpus.sparkSession.sparkContext.broadcast(_build_bitmap(candidates))

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in arrays.rechunk_batches(batches, "text", CHUNK_BYTES):
            pending += _candidate_counts(
                _Words.of(chunk), _BloomFilter(bitmap.value, n_buckets), max_words
            )
            if sum(map(len, pending)) >= ROWS_PER_MERGE:
                yield from _added_up(pending)
                pending = []
        if pending:
            yield from _added_up(pending)

    partial_counts = corpus.select("lang", "text").mapInArrow(
        count_candidates, "lang string, phrase string, count long"
    )
    counts = partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    frequent = stored(counts.where(F.col("count") >= min_count), "frequent-phrases")
    bitmap.unpersist()
    return frequent


def local_supports(shard_bytes: list[int], min_count: int) -> list[int]:
    """Return each shard's support threshold: its proportional share of ``min_count``, rounded up.

    A phrase below the threshold in every shard cannot reach ``min_count`` overall.
    """
    total_bytes = max(sum(shard_bytes), 1)
    return [max(-(-min_count * size // total_bytes), 1) for size in shard_bytes]


def _locally_frequent(
    sharded: DataFrame, supports: list[int], max_words: int, n_buckets: int
) -> DataFrame:
    """Return the ``fingerprint`` of every phrase that meets the support threshold in at least one shard."""

    def bucket_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text", CHUNK_BYTES):
            for shard, support in enumerate(supports):
                words = _Words.of(chunk.filter(pc.equal(chunk["shard"], shard)))
                fingerprints = [
                    _fingerprints(hashes[is_valid], n_buckets)
                    for is_valid, hashes in words.phrases(max_words)
                ]
                ordered = np.sort(np.concatenate(fingerprints))
                # Occurrences beyond the support threshold are redundant; drop them so frequent phrases cause no skew.
                capped = ordered[~_has_earlier_duplicates(ordered, support)]
                bucket_offsets = arrays.run_offsets(capped >> 32)
                buckets = capped[bucket_offsets[:-1]] >> 32
                packed = Texts(capped.astype(np.uint32), bucket_offsets).to_binary()
                yield pa.record_batch(
                    {
                        "slot": (shard * n_buckets + buckets).astype(np.int32),
                        "packed": packed,
                    }
                )

    def mine_bucket(key: tuple, parts: pa.Table) -> pa.Table:
        shard, bucket = divmod(key[0].as_py(), n_buckets)
        ordered = np.sort(
            Texts.of(parts["packed"].combine_chunks()).data.view(np.uint32)
        )
        frequent = np.unique(
            ordered[_has_earlier_duplicates(ordered, supports[shard] - 1)]
        )
        return pa.table({"fingerprint": frequent.astype(np.int64) | bucket << 32})

    bucketed = sharded.mapInArrow(bucket_fingerprints, "slot int, packed binary")
    buckets = bucketed.repartitionById(
        min(len(supports) * n_buckets, MAX_MINING_TASKS), "slot"
    ).groupBy("slot")
    return stored(
        buckets.applyInArrow(mine_bucket, "fingerprint long").distinct(),
        "candidate-phrases",
    )


def _build_bitmap(candidates: DataFrame) -> np.ndarray:
    """Build a bitmap of power-of-two size with a bit set for each candidate. Tasks fill its slices in parallel."""
    n_bytes = min(
        1 << (candidates.count() * BITS_PER_CANDIDATE // 8).bit_length(),
        MAX_SIEVE_BYTES,
    )
    slice_bytes = min(SIEVE_SLICE_BYTES, n_bytes)

    def fill_slice(key: tuple, positions: pa.Table) -> pa.Table:
        bits = np.zeros(8 * slice_bytes, bool)
        bits[positions["place"].to_numpy() % len(bits)] = True
        return pa.table(
            {
                "slice": [key[0]],
                "bits": [np.packbits(bits, bitorder="little").tobytes()],
            }
        )

    positions = candidates.select((F.col("fingerprint") % (8 * n_bytes)).alias("place"))
    if n_bytes == MAX_SIEVE_BYTES:
        positions = positions.distinct()
    slices = positions.withColumn(
        "slice", F.expr(f"place div {8 * slice_bytes}")
    ).groupBy("slice")
    bitmap = np.zeros((n_bytes // slice_bytes, slice_bytes), np.uint8)
    for slice_index, bits in slices.applyInArrow(
        fill_slice, "slice long, bits binary"
    ).collect():
        bitmap[slice_index] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _candidate_counts(
    words: _Words, bloom_filter: _BloomFilter, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate phrase counts for each phrase length.

    A phrase's id is derived from its prefix id and its last word, so equal ids imply equal bytes.
    """
    totals = np.bincount(words.language, minlength=len(words.languages))
    counts = pa.record_batch(
        {"lang": words.languages, "phrase": pa.repeat("", len(totals)), "count": totals}
    )
    yield counts
    vocabulary = words.vocabulary.cast(pa.string())
    starts = np.arange(len(words.word))
    phrase_ids = words.language.astype(np.int64)
    for offset, (is_valid, hashes) in enumerate(words.phrases(max_words)):
        # Apriori pruning: every prefix of a frequent phrase is frequent, so only candidates are extended.
        in_bounds = starts[: np.searchsorted(starts, len(is_valid))]
        candidate_indices = np.flatnonzero(
            is_valid[in_bounds] & bloom_filter.admits(hashes[in_bounds])
        )
        starts = starts[candidate_indices]
        phrase_ids, unique_keys = pd.factorize(
            phrase_ids[candidate_indices] << 32 | words.word[starts + offset]
        )
        prefixes = counts.take(unique_keys >> 32)
        phrases = vocabulary.take(unique_keys & 0xFFFFFFFF)
        if offset:
            phrases = pc.binary_join_element_wise(prefixes["phrase"], phrases, " ")
        counts = pa.record_batch(
            {
                "lang": prefixes["lang"],
                "phrase": phrases,
                "count": np.bincount(phrase_ids),
            }
        )
        yield counts


def _added_up(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = (
        pa.Table.from_batches(counts)
        .group_by(["lang", "phrase"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"}).to_batches()


def _hashes(values: pa.Array) -> np.ndarray:
    data, offsets = Texts.of(values)
    return arrays.span_hashes(data, offsets[:-1], offsets[1:])


def _fingerprints(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its bucket number."""
    return ((hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _has_earlier_duplicates(sorted_values: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the values preceded by at least ``n`` equal values."""
    mask = np.zeros(len(sorted_values), bool)
    mask[n:] = sorted_values[n:] == sorted_values[: max(len(sorted_values) - n, 0)]
    return mask

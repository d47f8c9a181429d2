"""Word shingling and adaptive prefix filtering for set similarity joins.

All sets use the same global order, rarest shingles first. If two sets share ``o`` shingles, then their first
``size - o + m`` shingles have at least ``m`` in common, for every ``m`` up to ``o`` (Wang, Li and Feng, 2012). A
larger ``m`` scans more posting list entries but produces fewer candidates. Each document uses the ``m`` with the
lowest estimated cost. The estimates only affect the order and ``m``; the result is exact regardless of their accuracy.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.llm import arrays
from ledgerline.llm.arrays import Texts
from ledgerline.session import stored

# The frequency sketch has one counter per BYTES_PER_COUNTER bytes of text and is aggregated in bands of BAND counters.
BYTES_PER_COUNTER = 32
BAND = 1 << 16
SKETCH_CHUNK_BYTES = 16 << 20
# Each counter is quantized to one byte, on a log scale with this many steps per doubling.
STEPS_PER_DOUBLING = 8
# Fraction of a counter's collision noise added to each frequency estimate, as a rare-looking shingle may be shared.
HIDDEN_SHARE = 0.05
# A shingle is rare if it occurs in fewer than this many other documents, after allowing for hash collisions.
RARE_DOC_FREQUENCY = 32
# Costs relative to a single match between two prefix shingles.
COST_PER_CANDIDATE = 20
COST_PER_VERIFIED_SHINGLE = 0.2
# Each set's shingles are hashed into 64 * PARITY_WORDS buckets, with one parity bit stored per bucket.
PARITY_WORDS = 16

PREFIX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "parities": pa.list_(pa.int64()),
        "matches": pa.int32(),
        "n_rare": pa.int32(),
        "prefix": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.
    ``max_matches`` limits prefix extension, and ``max_counters`` limits the size of the broadcast sketch in bytes.
    """

    words: int = 5
    percent: int = 80
    max_matches: int = 8
    max_counters: int = 1 << 27

    def __post_init__(self):
        if self.words < 1 or self.max_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and max_matches must be positive, and percent between 1 and 100"
            )


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles. Fewer than ``width`` words form one shingle."""
    for rows in arrays.slice_by_text_size(column):
        texts = Texts.of(column[rows]).lower()
        words = texts.words()
        pad_indices = np.repeat(words.offsets[1:], width - 1)
        padded = np.insert(
            arrays.span_hashes(texts.data, words.starts, words.ends), pad_indices, 0
        )
        hashes = padded
        for step in range(1, width):
            hashes = hashes[:-1] * arrays.GOLDEN_GAMMA + padded[step:]
        for doc_idx, (start, n_words) in enumerate(
            zip(words.offsets.tolist(), np.diff(words.offsets).tolist())
        ):
            shingles = np.sort(
                hashes[start + doc_idx * (width - 1) :][
                    : max(n_words - width + 1, min(n_words, 1))
                ]
            )
            yield shingles[arrays.changes(shingles)]


def adaptive_prefixes(corpus: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's shingle set ``size``, ``digest``, ``prefix`` and required number of prefix ``matches``.

    The first ``n_rare`` prefix shingles are known to have a low document frequency. ``parities`` is a bitmap of the
    buckets with an odd shingle count, so the Hamming distance of two bitmaps is a lower bound on the size of the
    sets' symmetric difference.
    """
    sketch = _frequency_sketch(corpus, config)
    counts = 2 ** (np.arange(256) / STEPS_PER_DOUBLING) - 1
    noise_floor = counts[int(np.median(sketch[:BAND]))]
    doc_freq_by_level = np.maximum(counts - noise_floor, 0) + HIDDEN_SHARE * np.sqrt(
        noise_floor
    )
    sketch_bc = corpus.sparkSession.sparkContext.broadcast(sketch)

    def build_prefix_row(shingles: np.ndarray) -> tuple:
        levels = sketch_bc.value[shingles % np.uint64(len(sketch_bc.value))]
        order = np.argsort(levels, kind="stable")
        doc_freqs = doc_freq_by_level[levels[order]]
        matches, length = choose_prefix(doc_freqs, config)
        n_rare = int(np.searchsorted(doc_freqs, RARE_DOC_FREQUENCY + noise_floor))
        prefix = shingles[order[:length]].view(np.int64)
        buckets = np.bincount(
            shingles.view(np.int64) & 64 * PARITY_WORDS - 1, minlength=64 * PARITY_WORDS
        )
        parities = np.packbits(buckets & 1).view(np.int64)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            parities,
            matches,
            n_rare,
            prefix,
        )

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text"):
            columns = zip(
                *map(build_prefix_row, shingle_sets(chunk["text"], config.words))
            )
            yield pa.record_batch([chunk["doc_id"], *columns], schema=PREFIX_SCHEMA)

    return stored(
        corpus.mapInArrow(compute_prefixes, from_arrow_schema(PREFIX_SCHEMA)),
        "prefixes",
    )


def choose_prefix(doc_freqs: np.ndarray, config: SimilarityConfig) -> tuple[int, int]:
    """Return the lowest-cost number of required matches and the prefix length.

    ``doc_freqs`` estimates how many other documents contain each shingle. A candidate accounts for ``m`` posting
    list entries, so there are at most entries / ``m`` candidates. The prefix is also long enough for any larger set,
    regardless of how many matches that set requires.
    """
    size, percent = len(doc_freqs), config.percent
    if not size:
        return 1, 0
    max_unmatched = size * (100 - percent) // 100
    n_entries = np.cumsum(doc_freqs[: max_unmatched + config.max_matches])[
        max_unmatched:
    ]
    match_counts = np.arange(1, len(n_entries) + 1)
    n_candidates = np.minimum.accumulate(n_entries / match_counts)
    costs = (
        match_counts
        + n_entries
        + n_candidates * (COST_PER_CANDIDATE + COST_PER_VERIFIED_SHINGLE * size)
    )
    matches = int(match_counts[costs.argmin()])
    return matches, max(
        max_unmatched + matches,
        size * (100 - percent) // (100 + percent) + config.max_matches,
    )


def _frequency_sketch(corpus: DataFrame, config: SimilarityConfig) -> np.ndarray:
    """Build a log-scale sketch of shingle document frequencies, with each band's minimum count subtracted."""
    text_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_bands = max(1, min(text_bytes // BYTES_PER_COUNTER, config.max_counters) // BAND)

    def emit_band_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text", SKETCH_CHUNK_BYTES):
            slots = np.concatenate(list(shingle_sets(chunk["text"], config.words)))
            slots %= np.uint64(n_bands * BAND)
            slots.sort()
            offsets = np.searchsorted(
                slots, np.arange(n_bands + 1, dtype=np.uint64) * BAND
            )
            yield pa.record_batch(
                {
                    "band": np.arange(n_bands),
                    "hit": Texts(slots.astype("u2"), offsets).to_binary(),
                }
            )

    def sum_band(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hits = (
            Texts.of(chunk["hit"]).data.view("u2")
            for chunk in arrays.rechunk_batches(batches, "hit")
        )
        counts = sum(np.bincount(hit, minlength=BAND) for hit in hits)
        levels = (
            np.rint(STEPS_PER_DOUBLING * np.log2(1 + counts - counts.min()))
            .clip(0, 255)
            .astype(np.uint8)
        )
        yield pa.record_batch({"band": [key[0].as_py()], "levels": [levels.tobytes()]})

    band_hits = corpus.mapInArrow(emit_band_hits, "band long, hit binary")
    sketch = np.zeros((n_bands, BAND), np.uint8)
    for row in stored(
        band_hits.groupBy("band").applyInArrow(sum_band, "band long, levels binary"),
        "sketch",
    ).collect():
        sketch[row.band] = np.frombuffer(row.levels, np.uint8)
    return sketch.ravel()

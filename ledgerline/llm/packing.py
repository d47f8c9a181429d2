"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's hashed token counts are projected to a low-dimensional point. Sorting by that point's Hilbert key puts
similar documents next to each other. Documents are concatenated in that order and split every ``length`` tokens, so
only the final sequence needs padding. Only keys and sizes are sorted, not the tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays, tokens
from ledgerline.llm.arrays import Texts
from ledgerline.llm.corpus import PortableBroadcast, documents, with_prefix_sum
from ledgerline.session import broadcast_if_small, stored

FEATURES = 256
DIMENSIONS = 4
BITS_PER_DIMENSION = 15
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096
) -> DataFrame:
    """Return one row per document piece, with its position in the document and in its sequence.

    ``start`` and ``offset`` are the piece's token offsets in the document and the sequence. ``ids`` holds little-endian
    unsigned 32-bit integers. ``doc_tokens`` includes ``end_id``, which is the only token of a null or empty text.

    Every row is treated as a document, even with a duplicate or null id. Ties on the key are broken by id and content,
    so the result does not depend on input partitioning. Long texts span multiple sequences, other columns are ignored,
    and empty input produces no rows.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    encoder = tokens.Encoder(tokenizer_path, end_id)
    broadcast_encoder = PortableBroadcast(docs.sparkSession, encoder)
    dtype = encoder.dtype

    def encode_with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text"):
            ids = broadcast_encoder.value.encode(chunk["text"])
            keys = hilbert_keys(
                project(ids, broadcast_encoder.value.id_count), BITS_PER_DIMENSION
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "key": keys,
                    "doc_tokens": np.diff(ids.offsets),
                    "ids": ids.to_binary(),
                }
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(chunk, dtype, length)
            for chunk in arrays.rechunk_batches(batches, "ids")
        )

    keyed = documents(docs).mapInArrow(
        encode_with_keys, "doc_id long, key long, doc_tokens long, ids binary"
    )
    with_row_ids = keyed.withColumns(
        {"row": F.monotonically_increasing_id(), "content": F.xxhash64("ids")}
    )
    encoded = stored(with_row_ids, "encoded")
    with_positions = with_prefix_sum(
        encoded.drop("ids"),
        ["key", "doc_id", "content", "row"],
        "doc_tokens",
        "position",
    )
    positions = broadcast_if_small(
        stored(with_positions.select("row", "position"), "positions")
    )
    return (
        encoded.join(positions, "row")
        .select("doc_id", "position", "ids")
        .mapInArrow(split_documents, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``length``, ``n_tokens``, and its documents' ids and offsets."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.rpad(concatenated_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def project(ids: Texts, vocab_size: int) -> np.ndarray:
    """Map each document to a grid cell by a fixed random projection of the square roots of its hashed token counts."""
    token_to_feature = (
        arrays.mix64(np.arange(vocab_size, dtype=np.uint64)) % FEATURES
    ).astype(np.uint8)
    features = np.split(token_to_feature[ids.data], ids.offsets[1:-1])
    counts = np.array(
        [np.bincount(doc_features, minlength=FEATURES) for doc_features in features]
    )
    # Round to integers so that sums are exact and a document's cell does not depend on the other rows in the batch.
    vectors = np.rint(16 * np.sqrt(counts))
    # Each axis has equal numbers of +1 and -1 weights, which cancels the component common to all documents.
    draws = arrays.mix64(
        np.arange(1, FEATURES * DIMENSIONS + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    signs = np.argsort(draws.reshape(FEATURES, DIMENSIONS), axis=0) % 2 * 2.0 - 1
    points = np.tanh(vectors @ signs / np.sqrt((vectors**2).sum(axis=1, keepdims=True)))
    return ((points + 1) / 2 * (2**BITS_PER_DIMENSION - 1)).astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _split_into_pieces(
    chunk: pa.RecordBatch, dtype: np.dtype, length: int
) -> pa.RecordBatch:
    data, offsets = Texts.of(chunk["ids"])
    sizes = np.diff(offsets) // dtype.itemsize
    positions = chunk["position"].to_numpy()
    first_seq_ids = positions // length
    n_pieces = (positions + sizes - 1) // length - first_seq_ids + 1
    doc_idx = arrays.owners(arrays.sizes_to_offsets(n_pieces))
    seq_ids = arrays.ranges(first_seq_ids, n_pieces)
    starts = np.maximum(positions[doc_idx], seq_ids * length)
    ends = np.minimum((positions + sizes)[doc_idx], (seq_ids + 1) * length)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "start": starts - positions[doc_idx],
            "length": ends - starts,
            "ids": tokens.to_uint32_binary(
                Texts(data.view(dtype), arrays.sizes_to_offsets(ends - starts))
            ),
            "doc_tokens": sizes[doc_idx],
            "sequence_id": seq_ids,
            "offset": starts - seq_ids * length,
        }
    )

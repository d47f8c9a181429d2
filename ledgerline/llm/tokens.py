"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm import arrays
from ledgerline.llm.arrays import Texts

MAX_VOCABULARY_BYTES = 256 << 20
# Each worker caches the token ids of one word per slot, and resets the cache once it exceeds REMEMBERED_IDS ids.
SLOTS = 1 << 22
REMEMBERED_IDS = 1 << 24
WORDS_PER_CALL = 256
# Split from the preceding word, so the word is not re-encoded for each punctuation mark.
TRAILING_PUNCTUATION = b".,!"
# Covers every kind of whitespace and trailing punctuation, next to letters, digits and other punctuation.
PROBE_TEXT = (
    " It's 12  o'clock,\tΣΑΣ\n\nsaid.\r\nso . \x0b\u0301x\x0c(y) yes!! e.g., a,b"
)


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to send to the executors."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


class Encoder:
    """Encodes texts without truncation or special tokens, and appends ``end_id`` to each.

    If the tokenizer drops whitespace and splits off punctuation, a text can be encoded word by word, so each word
    is encoded once and cached by its 64-bit hash. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_buffer(read_vocabulary(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.id_count = max(end_id, *self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        probe = " ".join(
            [
                PROBE_TEXT,
                *(
                    token.content
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        texts = Texts.of(pa.array([probe]))
        words = _decode_spans(texts.data, *texts.words(TRAILING_PUNCTUATION)[:2])
        self.by_word = self._ids(probe) == [
            token for word in words for token in self._ids(word)
        ]
        self._memory: _WordCache | None = None

    def encode(self, column: pa.Array) -> Texts:
        ids, offsets = (
            self._word_by_word(Texts.of(column))
            if self.by_word
            else self._text_by_text(column)
        )
        return Texts(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _text_by_text(self, column: pa.Array) -> Texts:
        encoded = [np.array(self._ids(text), self.dtype) for text in column.to_pylist()]
        return Texts(
            np.concatenate(encoded),
            arrays.sizes_to_offsets([len(ids) for ids in encoded]),
        )

    def _word_by_word(self, texts: Texts) -> Texts:
        if self._memory is None or self._memory.used > REMEMBERED_IDS:
            self._memory = _WordCache(self.dtype)
        cache = self._memory
        words = texts.words(TRAILING_PUNCTUATION)
        hashes = arrays.span_hashes(texts.data, words.starts, words.ends)
        entries = cache.slots.take(_slot(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_words = _decode_spans(
            texts.data, words.starts[misses[first_idx]], words.ends[misses[first_idx]]
        )
        entries[misses] = cache.add(new_hashes, self._encode_words(new_words))[
            inverse_idx
        ]
        ids = cache.ids[arrays.ranges(entries["start"], entries["count"])]
        return Texts(
            ids,
            arrays.sizes_to_offsets(
                arrays.segment_sums(entries["count"], words.offsets)
            ),
        )

    def _encode_words(self, words: list[str]) -> Texts:
        ids, counts = [], []
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            batch = words[batch_start : batch_start + WORDS_PER_CALL]
            encoding = self.tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = arrays.sizes_to_offsets([len(word) + 1 for word in batch]) - 1
            ids += encoding.ids
            counts += np.diff(
                np.searchsorted([start for start, _ in encoding.offsets], word_ends)
            ).tolist()
        return Texts(np.array(ids, self.dtype), arrays.sizes_to_offsets(counts))


class _WordCache:
    """Direct-mapped cache of token ids, keyed by word hash. A slot collision evicts the existing entry."""

    def __init__(self, dtype: np.dtype):
        self.slots = np.zeros(
            SLOTS, [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self.ids = np.empty(0, dtype)
        self.used = 0

    def add(self, hashes: np.ndarray, ids: Texts) -> np.ndarray:
        start, self.used = self.used, self.used + len(ids.data)
        if self.used > len(self.ids):
            self.ids = np.pad(self.ids, (0, self.used))
        self.ids[start : self.used] = ids.data
        entries = np.rec.fromarrays(
            [hashes, start + ids.offsets[:-1], np.diff(ids.offsets)], self.slots.dtype
        )
        self.slots[_slot(hashes)] = entries
        return entries


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & SLOTS - 1


def _decode_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    buffer = data.tobytes()
    return [
        buffer[start:end].decode() for start, end in zip(starts.tolist(), ends.tolist())
    ]


def to_uint32_binary(ids: Texts) -> pa.Array:
    """Serialize token id sequences to the output format: a binary column of little-endian uint32 values."""
    return Texts(ids.data.astype("<u4"), ids.offsets).to_binary()

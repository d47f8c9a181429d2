"""NumPy helpers for working on many texts at once inside a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Text worked on at once. Small enough for the CPU's cache; a longer text is worked on alone and whole.
CHUNK_BYTES = 1 << 19
# Charged to a chunk for each row, so that it also bounds the number of very short texts.
ROW_BYTES = 256
# Spans up to this length are hashed side by side, longer ones one by one.
SHORT_SPAN = 32

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class WordSpans(NamedTuple):
    """Byte ranges of words. Text ``i`` has the words ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Texts end to end. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """The bytes of a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.data.itemsize),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def lower(self) -> "Texts":
        """With A-Z in lower case."""
        return Texts(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.offsets,
        )

    def in_word(self) -> np.ndarray:
        """For each byte, whether it is neither a space nor one of tab to carriage return."""
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)

    def words(self, also_before: bytes = b"") -> WordSpans:
        """The runs between white space. After a letter a-z, each byte of ``also_before`` starts a new word too."""
        inside = self.in_word()
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.offsets] = False
        for mark in also_before:
            joined[1:-1] &= (self.data[1:] != mark) | (
                self.data[:-1] - np.uint8(ord("a")) >= 26
            )
        starts = np.flatnonzero(inside & ~joined[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(inside & ~joined[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to at most ``limit``; a larger item stands alone."""
    before, low = sizes_to_offsets(sizes), 0
    while low < len(sizes):
        high = max(
            low + 1, int(np.searchsorted(before, before[low] + limit, "right")) - 1
        )
        yield slice(low, high)
        low = high


def slice_by_text_size(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(np.diff(Texts.of(column).offsets) + ROW_BYTES, limit)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of the named column."""
    for batch in batches:
        for rows in slice_by_text_size(batch[column], limit):
            yield batch[rows]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    filled = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(len(offsets) - 1, dtype)
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether it is the first or differs from the row before."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and the number of rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scatter unsigned 64-bit numbers one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one little-endian number."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span that depends on its bytes alone."""
    loads = sliding_uint64(data)
    lengths = ends - starts
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    hashes = mix64(
        (lengths + 1).astype(np.uint64) * GOLDEN_GAMMA
        ^ (loads[starts] & masks[np.minimum(lengths, 8)])
    )
    unfinished = np.flatnonzero((lengths > 8) & (lengths <= SHORT_SPAN))
    for done in range(8, SHORT_SPAN, 8):
        left = lengths[unfinished] - done
        hashes[unfinished] = mix64(
            hashes[unfinished]
            ^ (loads[starts[unfinished] + done] & masks[np.minimum(left, 8)])
        )
        unfinished = unfinished[left > 8]
    long = np.flatnonzero(lengths > SHORT_SPAN)
    view = memoryview(data)
    spans = zip(starts[long].tolist(), ends[long].tolist())
    hashes[long] = np.array(
        [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans], np.uint64
    )
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` values, for uses in which a collision only costs time. Use its high bits."""
    factors = iter(mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1))
    return _reduce_windows(
        (values + np.uint64(1)) * GOLDEN_GAMMA,
        width,
        lambda left, right: left * next(factors) + right,
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    return _reduce_windows(values, width, np.minimum)


def _reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values

"""Exact integer inner products using the Method of Four Russians.

Each vector is stored as the bit planes of its two's complement components, packed eight dimensions per byte. For each
group of eight dimensions, an anchor has a lookup table of all 256 subset sums of its components. Each byte of a plane
indexes that table to get a partial inner product, and the planes are combined by shift-and-add.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerline.llm import arrays

GROUP_SIZE = 8
# Vectors scored per batch, sized so that the accumulators stay in the CPU cache.
VECTORS_PER_STEP = 1024


class BitPlaneLayout(NamedTuple):
    """The number of planes and groups per vector, and an integer dtype wide enough for every score."""

    planes: int
    groups: int
    score_type: type

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Return a zero-padded dense matrix with one row per vector."""
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), GROUP_SIZE * self.groups), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix

    def pack(self, vectors: pa.ListArray) -> pa.Array:
        """Pack each vector's bit planes into bytes, sign plane first."""
        matrix = self.matrix(vectors)
        planes = [
            np.packbits(matrix >> bit & 1, axis=1, bitorder="little")
            for bit in reversed(range(self.planes))
        ]
        offsets = np.arange(len(vectors) + 1) * self.planes * self.groups
        return arrays.Texts(np.hstack(planes).ravel(), offsets).to_binary()

    def codes(self, packed: pa.Array) -> np.ndarray:
        """Rearrange the output of :meth:`pack` into a byte array of shape (planes, groups, vectors)."""
        by_vector = arrays.Texts.of(packed).data.reshape(
            len(packed), self.planes, self.groups
        )
        return np.ascontiguousarray(by_vector.transpose(1, 2, 0))

    def subset_sums(self, anchors: pa.ListArray) -> np.ndarray:
        """Build lookup tables where ``[group, byte, anchor]`` sums the anchor's components at the byte's set bits."""
        components = (
            self.matrix(anchors)
            .T.reshape(self.groups, GROUP_SIZE, 1, len(anchors))
            .astype(self.score_type)
        )
        tables = np.zeros((self.groups, 1 << GROUP_SIZE, len(anchors)), self.score_type)
        for bit in range(GROUP_SIZE):
            tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + components[:, bit]
        return tables


def inner_products(tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return scores of shape (anchors, vectors). Partial sums may overflow; scores that fit the dtype stay exact."""
    scores = np.empty((tables.shape[2], codes.shape[2]), tables.dtype)
    for start in range(0, codes.shape[2], VECTORS_PER_STEP):
        planes = codes[:, :, start : start + VECTORS_PER_STEP]
        acc, lookup_buffer = np.zeros(
            (2, planes.shape[2], tables.shape[2]), tables.dtype
        )
        for plane_index, plane in enumerate(planes):
            acc <<= 1
            for table, subset_masks in zip(tables, plane):
                acc += table.take(subset_masks, axis=0, out=lookup_buffer, mode="clip")
            if plane_index == 0:
                np.negative(acc, out=acc)
        scores[:, start : start + VECTORS_PER_STEP] = acc.T
    return scores

"""Find approximate matches of any window of a pattern, using the q-gram lemma.

A match of ``w`` characters with at most ``k`` edits retains at least ``w + 1 - q * (k + 1)`` of their q-grams, and its
alignment stays within ``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in overlapping bands of
diagonals, using a sliding window along each band (Rasmussen, Stoye and Myers, 2006), and only the regions that reach
this threshold are aligned. The filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from ledgerline.llm import arrays

HITS_PER_SORT = 1 << 20
CELLS_PER_ALIGNMENT = 1 << 18
# Approximate number of slots per pattern q-gram in the prefilter table, which rejects most non-matching q-grams.
FILTER_RATIO = 16
# Long patterns are indexed as overlapping sections of this many windows each.
SECTION_WINDOWS = 320
POSITION_BITS = 16
MAX_WINDOW = 1 << POSITION_BITS - 2


class Matches(NamedTuple):
    """Each match's pattern index, window start in the pattern, end position in the text, and edit distance."""

    patterns: np.ndarray
    windows: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


class _Regions(NamedTuple):
    """Candidate regions: character ranges [``lows``, ``highs``) of sections, in bands starting at ``diagonals``."""

    sections: np.ndarray
    diagonals: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def usable_q(width: int, error_percent: int, q: int) -> int:
    """Halve ``q`` until the q-gram lemma guarantees a shared q-gram for a window of this width."""
    while q > width // (width * error_percent // 100 + 1):
        q //= 2
    return q


class QGramIndex:
    """Index of patterns (non-zero code points) for matching any ``window`` with an edit rate up to ``error_percent``.

    A pattern shorter than ``window`` is a single window. ``q`` must satisfy :func:`usable_q` for every pattern.
    """

    def __init__(
        self, patterns: Sequence[np.ndarray], window: int, error_percent: int, q: int
    ):
        n_windows = np.array(
            [max(len(pattern) - window + 1, 1) for pattern in patterns]
        )
        pattern_offsets = arrays.sizes_to_offsets(
            (n_windows - 1) // SECTION_WINDOWS + 1
        )
        self.patterns = arrays.owners(pattern_offsets)
        self.origins = (
            np.arange(pattern_offsets[-1]) - pattern_offsets[self.patterns]
        ) * SECTION_WINDOWS
        section_length = SECTION_WINDOWS + window - 1
        sections = [
            patterns[idx][start : start + section_length]
            for idx, start in zip(self.patterns, self.origins)
        ]
        self.characters = np.concatenate(sections)
        self.offsets = arrays.sizes_to_offsets(list(map(len, sections)))
        self.lengths = np.diff(self.offsets)

        self.q = q
        self.widths = np.minimum(self.lengths, window)
        self.budgets = self.widths * error_percent // 100
        self.bounds = self.widths + 1 - q * (self.budgets + 1)
        self.bin_bits = int(self.budgets.max()).bit_length()
        self.band = 2 << self.bin_bits
        # How far a band can extend past one of its q-grams. Texts must be padded with this many zeros at both ends.
        self.margin = int(self.lengths.max()) + self.band

        section_idx = arrays.owners(self.offsets)
        section_pos = np.arange(len(section_idx)) - self.offsets[section_idx]
        starts = np.flatnonzero(section_pos + q <= self.lengths[section_idx])
        hashes = arrays.window_hashes(self.characters, q)[starts]
        order = np.argsort(hashes)
        self.lists = arrays.run_offsets(hashes[order])
        self.grams = pd.Index(hashes[order][self.lists[:-1]])
        # Adding a text position to an entry gives the section in the high 32 bits and the diagonal in the low 32 bits.
        self.entries = ((section_idx << 32) - section_pos)[starts[order]]
        self.sieve_shift = 64 - (FILTER_RATIO * len(self.grams)).bit_length()
        self.sieve = np.zeros(1 << 64 - self.sieve_shift, bool)
        self.sieve[hashes >> self.sieve_shift] = True

    def search(self, text: np.ndarray) -> Iterator[Matches]:
        """Yield every window that matches within the edit budget, with its best match in each band."""
        batch_size = max(
            CELLS_PER_ALIGNMENT // (self.band * (self.budgets.max() + 1)), 1
        )
        candidates = [self._full_regions(*hits) for hits in self._hits(text)]
        if candidates:
            regions = np.hstack(candidates)
            regions = regions[:, np.argsort(regions[3] - regions[2])]
            for start in range(0, regions.shape[1], batch_size):
                yield self._align(
                    text, _Regions(*regions[:, start : start + batch_size])
                )

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield q-gram hits (packed section and diagonal) and their positions, in chunks overlapping by ``margin``."""
        hashes = arrays.window_hashes(text, self.q)
        positions = np.flatnonzero(
            self.sieve[(hashes >> self.sieve_shift).view(np.int64)]
        )
        gram_idx = self.grams.get_indexer(hashes[positions])
        positions = positions[gram_idx >= 0]
        gram_idx = gram_idx[gram_idx >= 0]
        starts = self.lists[gram_idx]
        counts = self.lists[gram_idx + 1] - self.lists[gram_idx]
        for chunk in arrays.slice_by_size(counts, HITS_PER_SORT):
            extended = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + self.margin),
            )
            hit_positions = np.repeat(positions[extended], counts[extended])
            yield self.entries[
                arrays.ranges(starts[extended], counts[extended])
            ] + hit_positions, hit_positions

    def _full_regions(self, hits: np.ndarray, positions: np.ndarray) -> _Regions:
        """Return, per band (two adjacent bins), the region covering all windows that reach the hit threshold."""
        bands = self._full_bands(hits >> self.bin_bits)
        in_band = np.flatnonzero(
            pd.Index(hits >> self.bin_bits).isin(np.concatenate((bands, bands + 1)))
        )
        bins = hits[in_band] >> self.bin_bits
        hit_offsets = positions[in_band] - (hits[in_band] & 0xFFFFFFFF)
        band_idx = pd.Index(bands).get_indexer(np.concatenate((bins, bins - 1)))
        hit_keys = np.unique(
            (band_idx << POSITION_BITS | np.tile(hit_offsets, 2))[band_idx >= 0]
        )

        band_idx = hit_keys >> POSITION_BITS
        section_pos = hit_keys % (1 << POSITION_BITS)
        section_idx = bands[band_idx] >> 32 - self.bin_bits
        end_idx = np.arange(len(hit_keys)) + self.bounds[section_idx] - 1
        span_lengths = hit_keys.take(end_idx, mode="clip") - hit_keys + self.q
        dense_idx = np.flatnonzero(
            (end_idx < len(hit_keys)) & (span_lengths <= self.widths[section_idx])
        )
        runs = arrays.run_offsets(band_idx[dense_idx])
        first = dense_idx[runs[:-1]]
        last = dense_idx[runs[1:] - 1]
        sections = section_idx[first]
        lows = np.maximum(
            section_pos[first] + span_lengths[first] - self.widths[sections], 0
        )
        highs = np.minimum(
            section_pos[last] + self.widths[sections], self.lengths[sections]
        )
        return _Regions(
            sections, bands[band_idx[first]] << self.bin_bits & 0xFFFFFFFF, lows, highs
        )

    def _full_bands(self, hit_bins: np.ndarray) -> np.ndarray:
        """Return the first bin of each band whose total hit count reaches the threshold."""
        bins, hit_counts = np.unique(hit_bins, return_counts=True)
        next_is_adjacent = np.append(np.diff(bins) == 1, False)
        thresholds = self.bounds[bins >> 32 - self.bin_bits]
        starts_here = (
            hit_counts + next_is_adjacent * np.roll(hit_counts, -1) >= thresholds
        )
        starts_in_empty_bin = (hit_counts >= thresholds) & ~np.roll(next_is_adjacent, 1)
        return np.concatenate((bins[starts_here], bins[starts_in_empty_bin] - 1))

    def _align(self, text: np.ndarray, regions: _Regions) -> Matches:
        """Run a vectorized banded alignment of all windows in all regions, one pattern row at a time.

        For each edit count and diagonal, ``longest`` is the length of the longest pattern substring that ends at the
        current row and aligns within that many edits. A window match ends here if that length reaches the window width.
        """
        sections, diagonals, lows, highs = regions
        widths = self.widths[sections]
        max_edits = self.budgets[sections]
        rows = np.arange((highs - lows).max() + self.band)[:, None]
        pattern_chars = self.characters.take(
            self.offsets[sections] + lows + rows, mode="clip"
        )
        text_chars = text.take(diagonals + lows + rows, mode="clip")
        longest = np.zeros((max_edits.max() + 1, self.band, len(sections)), np.int16)
        matches = [np.empty((len(Matches._fields), 0), np.int64)]
        for row in range(len(rows) - self.band):
            extended = longest + 1
            longest = extended * (
                text_chars[row : row + self.band] == pattern_chars[row]
            ).astype(np.int16)
            np.maximum(longest[1:], extended[:-1], out=longest[1:])
            np.maximum(longest[1:, :-1], extended[:-1, 1:], out=longest[1:, :-1])
            for prev_level, level in zip(longest, longest[1:]):
                np.maximum(level[1:], prev_level[:-1], out=level[1:])
            matched = np.flatnonzero(
                (longest[-1].max(axis=0) >= widths) & (lows + row < highs)
            )
            if len(matched):
                is_match = longest.reshape(-1, len(sections)).take(
                    matched, axis=1
                ) >= widths[matched].astype(np.int16)
                edits, shifts = np.divmod(is_match.argmax(axis=0), self.band)
                section_idx = sections[matched]
                ends = lows[matched] + row + 1
                windows = self.origins[section_idx] + ends - widths[matched]
                candidates = np.stack(
                    (
                        self.patterns[section_idx],
                        windows,
                        diagonals[matched] + ends + shifts,
                        edits,
                    )
                )
                matches.append(candidates[:, edits <= max_edits[matched]])
        return Matches(*np.hstack(matches))

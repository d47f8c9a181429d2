"""Find fixed-length repeated substrings in a text shard using the Burrows-Wheeler transform (BWT)."""

import math

import numpy as np

from ledgerline.llm import arrays

# Two ranks and a position must fit in one 64-bit sort key, which limits the shard size.
KEY_BITS = 63
MAX_BYTES = (1 << KEY_BITS // 3) - 1
NO_POSITION = -1


def find_repeat_occurrences(
    text: np.ndarray, corpus_positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted offsets of ``length``-byte substrings that also occur at an earlier corpus position.

    ``corpus_positions`` gives each offset's order in the corpus. Ties are allowed; ``NO_POSITION`` entries are ignored.
    """
    suffix_array = build_suffix_array(text, length)
    bwt = np.concatenate(([0], text.astype(np.uint16) + 1)).astype(np.uint16)[
        suffix_array
    ]
    substring_ids = np.cumsum(build_lcp_array(bwt, length) < length)
    valid_rows = np.flatnonzero(
        np.append(corpus_positions != NO_POSITION, False)[suffix_array]
    )
    starts = suffix_array[valid_rows]
    run_offsets = arrays.run_offsets(substring_ids[valid_rows])
    first_positions = np.repeat(
        np.minimum.reduceat(corpus_positions[starts], run_offsets[:-1]),
        np.diff(run_offsets),
    )
    return np.sort(starts[corpus_positions[starts] > first_positions])


def build_suffix_array(text: np.ndarray, max_depth: int = MAX_BYTES) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, beginning with the empty suffix.

    Each sort pass multiplies the ranked prefix length by the number of ranks that fit in a key. Repetitive text has
    few distinct prefixes, so its ranks take fewer bits and it needs few passes. Suffixes that share their first
    ``max_depth`` bytes may appear in any order, which does not affect the interval of any string up to that length.
    """
    if len(text) > MAX_BYTES:
        raise ValueError(f"a shard has at most {MAX_BYTES} bytes")
    positions = np.arange(len(text) + 1)
    position_bits = len(text).bit_length()
    byte_ranks = np.cumsum(np.bincount(text, minlength=256) > 0)
    ranks = np.append(byte_ranks.take(text), 0)
    max_rank = int(byte_ranks[-1])
    depth = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = min(
            (KEY_BITS - position_bits) // rank_bits, math.ceil(max_depth / depth)
        )
        keys = ranks.copy()
        for shift in range(depth, ranks_per_key * depth, depth):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = keys & (1 << position_bits) - 1
        depth = ranks_per_key * depth
        if depth >= max_depth or max_rank == len(text):
            return suffix_array
        new_ranks = np.cumsum(arrays.changes(keys >> position_bits)[1:])
        ranks[suffix_array[1:]], max_rank = new_ranks, int(new_ranks[-1])


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``max_lcp``.

    Each iteration uses backward search to extend the intervals of the current length by every preceding symbol. An
    interval with a previously unseen end position sets the LCP there to that length, and only those intervals are
    extended further (Beller, Gog, Ohlebusch and Schnattinger, 2013). LCP values are therefore found in increasing
    order, and the search stops at ``max_lcp`` regardless of how long the repeats are.

    An interval's symbols are read from the run-length encoded BWT, so many duplicates cost no more than two.
    """
    n_suffixes = len(bwt)
    run_offsets = arrays.run_offsets(bwt)
    run_ids = arrays.owners(run_offsets)
    symbols = bwt.take(run_offsets[:-1])
    run_order = np.argsort(symbols, kind="stable")
    is_first = arrays.changes(symbols.take(run_order))
    # For each run: its LF-mapping row shift, and the previous and next runs of the same symbol.
    lf_shifts, prev_run, next_run = np.empty((3, len(symbols)), np.int64)
    lf_shifts[run_order] = arrays.sizes_to_offsets(
        np.diff(run_offsets).take(run_order)
    )[:-1] - run_offsets.take(run_order)
    prev_run[run_order] = np.where(is_first, -1, np.roll(run_order, 1))
    next_run[run_order] = np.where(
        np.roll(is_first, -1), n_suffixes, np.roll(run_order, -1)
    )

    lcp = np.full(n_suffixes + 1, max_lcp, np.int32)
    lcp[[0, n_suffixes]] = 0
    low, high = np.array([0]), np.array([n_suffixes])
    for length in range(max_lcp):
        first_run = run_ids.take(low)
        last_run = run_ids.take(high - 1)
        n_runs = last_run - first_run + 1
        interval_ids = np.arange(len(low)).repeat(n_runs)
        runs = (last_run + 1 - n_runs.cumsum()).take(interval_ids) + np.arange(
            len(interval_ids)
        )
        shifts = lf_shifts.take(runs)
        starts = np.maximum(run_offsets.take(runs), low.take(interval_ids)) + shifts
        ends = np.minimum(run_offsets[1:].take(runs), high.take(interval_ids)) + shifts
        starts = np.sort(
            starts.compress(prev_run.take(runs) < first_run.take(interval_ids))
        )
        ends = np.sort(ends.compress(next_run.take(runs) > last_run.take(interval_ids)))
        is_new = lcp.take(ends) == max_lcp
        low = starts.compress(is_new)
        high = ends.compress(is_new)
        lcp[high] = length
    return lcp[:n_suffixes]

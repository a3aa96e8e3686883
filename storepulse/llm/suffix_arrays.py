"""Suffix arrays, LCP arrays and sorted-run merging for the text in a single partition."""

from collections import deque

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Kasai's algorithm is vectorized across lanes of this many consecutive positions.
LANE_LENGTH = 64

# With positions of at most this many bits, two ranks and a position fit in one 64-bit word.
POSITION_BITS = 21


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the bytes ``data``, in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007). Suffixes with the
    same prefix form a group whose rank is its first index. Each pass sorts within groups by the
    rank of the suffix ``depth`` bytes ahead, doubling the depth. Singleton groups are already
    sorted and are skipped in later passes.
    """
    size, depth = len(data), 5
    prefixes = (_uint64_windows(data).byteswap() >> 8 * (8 - depth)).view(np.int64)
    keys = prefixes << 3 | np.minimum(np.arange(size, 0, -1), depth)

    order, slots = np.arange(size), np.arange(size)
    ranks = np.full(size + 1, -1, np.int32)
    suffixes = np.arange(size)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, size)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        new_ranks = np.maximum.accumulate(slots * is_boundary[:-1])
        order[slots], ranks[suffixes] = suffixes, new_ranks

        unsorted = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = new_ranks[unsorted] * (size + 1) + ranks[depth:][suffixes] + 1
        depth *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) array of suffix array ``order``, capped at ``limit``.

    Kasai et al., CPM 2001: in text order, a suffix's LCP with its lexicographic predecessor drops
    by at most one byte per position, so each comparison resumes from that lower bound.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[order] = np.concatenate([[size], order])[:size]
    words = _uint64_windows(data, padding=1)
    windows = sliding_window_view(np.pad(data, (0, limit)), limit)

    lcp = np.zeros(size, np.int64)
    matched = np.zeros(len(lcp[::LANE_LENGTH]), np.int64)
    for step in range(min(LANE_LENGTH, size)):
        pos = np.arange(step, size, LANE_LENGTH)
        pred_pos = predecessors[step::LANE_LENGTH]
        max_lcp = np.minimum(size - np.maximum(pos, pred_pos), limit)
        matched = np.minimum(matched[: len(pos)], max_lcp)

        diff_bits = words[pos + matched] ^ words[pred_pos + matched]
        extension = (np.bitwise_count(~diff_bits & diff_bits - 1) >> 3).astype(np.int64)
        pending = np.flatnonzero((diff_bits == 0) & (matched + 8 < max_lcp))
        equal = (
            windows[(pos + matched)[pending]] == windows[(pred_pos + matched)[pending]]
        )
        extension[pending] = np.where(equal.all(axis=1), limit, equal.argmin(axis=1))

        lcp[step::LANE_LENGTH] = matched = np.minimum(matched + extension, max_lcp)
        matched = np.maximum(matched - 1, 0)
    return lcp[order]


def flag_cross_run_duplicates(runs: list[np.ndarray]) -> np.ndarray:
    """Return a mask over the concatenated ``runs`` marking keys that also occur in another run.

    Each run must be sorted and have unique keys. Runs are merged pairwise, using binary search to
    locate the keys of one run in the other.
    """
    ends = np.cumsum([len(run) for run in runs])
    is_duplicate = np.zeros(ends[-1], bool)
    queue = deque((run, np.arange(end - len(run), end)) for run, end in zip(runs, ends))
    while len(queue) > 1:
        (keys, indices), (probe_keys, probe_indices) = queue.popleft(), queue.popleft()
        slots = np.searchsorted(keys, probe_keys)
        found = slots < len(keys)
        found[found] = keys[slots[found]] == probe_keys[found]
        is_duplicate[probe_indices[found]] = is_duplicate[indices[slots[found]]] = True
        insert_at = slots[~found]
        queue.append(
            (
                np.insert(keys, insert_at, probe_keys[~found]),
                np.insert(indices, insert_at, probe_indices[~found]),
            )
        )
    return is_duplicate


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Sort both arrays by key, packed into uint64 if they fit (several times faster than argsort)."""
    if size >= 2**POSITION_BITS:
        sort_order = np.argsort(keys)
        return keys[sort_order], suffixes[sort_order]
    packed = (keys << POSITION_BITS | suffixes).view(np.uint64)
    packed.sort()
    return packed >> POSITION_BITS, packed.view(np.int64) & (2**POSITION_BITS - 1)


def _uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return each sliding 8-byte window as a little-endian uint64, zero-padded past the end."""
    padded = np.pad(data, (0, 8))
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,)).copy()

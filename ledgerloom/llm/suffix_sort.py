"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort separates most suffixes within their first few bytes. The remaining ties share
long prefixes, which quicksort would have to compare key by key. Blind tries skip directly to the
bytes where those suffixes differ. Both phases are vectorised over all unresolved groups.
"""

import numpy as np

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    segment_ids,
    find_runs,
    expand_ranges,
)

KEY_BYTES = 8
SHALLOW_KEYS = 2
SHALLOW_BYTES = KEY_BYTES * SHALLOW_KEYS


def deep_shallow_sort(
    suffixes: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket, then lexicographically.

    ``suffixes`` has one row of bytes per suffix, truncated to the comparison depth, which must exceed
    ``SHALLOW_BYTES``. Returns the suffix array and a mask of where each run of equal rows starts.
    """
    order = np.argsort(buckets)
    is_run_start = np.append(run_start_mask(buckets[order]), True)
    _multikey_quicksort(suffixes[:, :SHALLOW_BYTES], order, is_run_start)
    _blind_trie_sort(suffixes[:, SHALLOW_BYTES:], order, is_run_start)
    return order, is_run_start[:-1]


def _multikey_quicksort(
    prefixes: np.ndarray, order: np.ndarray, is_run_start: np.ndarray
) -> None:
    """Sort groups in place by three-way partitioning. Only pivot ties advance to the next key."""
    keys = np.ascontiguousarray(prefixes).view(">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    active_idx = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
    depths = np.zeros(len(active_idx), np.int64)
    while len(active_idx):
        run_starts, sizes = find_runs(is_run_start[active_idx])
        key = keys[order[active_idx], depths]
        pivot = np.repeat(key[run_starts + rng.integers(sizes)], sizes)
        sides = (key >= pivot).view(np.int8) + (key > pivot)

        partition_sizes = np.bincount(
            3 * segment_ids(sizes) + sides, minlength=3 * len(sizes)
        )
        partition_starts = lengths_to_offsets(partition_sizes)[:-1]
        permutation = np.empty(len(active_idx), np.int64)
        for side in range(3):
            permutation[
                expand_ranges(partition_starts[side::3], partition_sizes[side::3])
            ] = np.flatnonzero(sides == side)
        order[active_idx] = order[active_idx[permutation]]
        is_run_start[active_idx[partition_starts[partition_sizes > 0]]] = True

        depths = (depths + (sides == 1))[permutation]
        is_active = ~(is_run_start[active_idx] & is_run_start[active_idx + 1]) & (
            depths < SHALLOW_KEYS
        )
        active_idx = active_idx[is_active]
        depths = depths[is_active]


def _blind_trie_sort(
    tails: np.ndarray, order: np.ndarray, is_run_start: np.ndarray
) -> None:
    """Sort each tied group in place by the left-to-right leaf order of its blind trie.

    A blind trie stores only each node's depth and each branch's byte. A subtrie starts as a single
    leaf. Every suffix in it is compared with that leaf once to find the depth at which they
    diverge. Suffixes that take the same branch form the next subtrie.
    """
    width = tails.shape[1]
    active_idx = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
    while len(active_idx):
        run_starts, sizes = find_runs(is_run_start[active_idx])
        active_tails = tails[order[active_idx]]
        leaf_idx = np.repeat(run_starts, sizes)
        row_idx = np.arange(len(active_idx))
        branch_depths = (active_tails != active_tails[leaf_idx]).argmax(axis=1)
        branch_bytes = active_tails[row_idx, branch_depths]
        leaf_bytes = active_tails[leaf_idx, branch_depths]

        # Order: left branches by increasing depth, the leaf, then right branches by decreasing depth.
        matches_leaf = branch_bytes == leaf_bytes
        branch_keys = (
            np.where(
                branch_bytes < leaf_bytes, branch_depths, 2 * width - branch_depths
            )
            * 256
            + branch_bytes
        )
        sort_keys = segment_ids(sizes) * (2 * width + 1) * 256 + np.where(
            matches_leaf, width * 256, branch_keys
        )
        permutation = np.argsort(sort_keys)
        order[active_idx] = order[active_idx[permutation]]
        is_run_start[active_idx] = run_start_mask(sort_keys[permutation])
        active_idx = active_idx[
            ~matches_leaf[permutation]
            & ~(is_run_start[active_idx] & is_run_start[active_idx + 1])
        ]

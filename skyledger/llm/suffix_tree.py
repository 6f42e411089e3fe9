"""A single task's subtree of a sparse suffix tree, used to find repeated windows.

The tree is stored as its sorted leaves and their longest common prefix (LCP) array, the depth at
which each leaf branches from the previous one (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix
trees with enhanced suffix arrays", 2004). An internal node is then an interval of leaves whose
LCP values are at least the node's depth.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """A suffix tree built from a symbol matrix with one suffix per row."""

    def __init__(self, suffixes: np.ndarray) -> None:
        n_suffixes, width = suffixes.shape
        sort_keys = np.ascontiguousarray(suffixes, ">u4").view(f"V{4 * width}").ravel()
        self._leaves = np.argsort(sort_keys)
        sorted_suffixes = suffixes[self._leaves]
        mismatches = np.ones((n_suffixes, width + 1), bool)
        mismatches[1:, :-1] = sorted_suffixes[1:] != sorted_suffixes[:-1]
        self._branch_depths = mismatches.argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each suffix, the id of its shallowest ancestor at ``depth`` or deeper."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._branch_depths < depth)
        return node_ids


def find_repeated_windows(
    symbols: np.ndarray,
    offsets: np.ndarray,
    context_lengths: np.ndarray,
    doc_ids: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id.

    Element ``[i, k]`` refers to the ``k``-th window of excerpt ``i``. ``offsets`` splits
    ``symbols`` into excerpts, each a sampled suffix preceded by ``context_lengths[i]`` symbols of
    left context. Identical windows start the same distance before their suffixes. A window that
    starts ``shift`` symbols before its suffix repeats wherever another suffix shares its node at
    depth ``window_size - shift`` and the match extends ``shift`` symbols to the left. A second
    tree, built from the reversed left contexts, checks this for all leaves at once.
    """
    anchors = offsets[:-1] + context_lengths
    n_shifts = int(context_lengths.max()) + 1
    forward_tree = SuffixTree(
        _gather_padded_symbols(
            symbols, anchors, offsets[1:] - anchors, np.arange(window_size)
        )
    )
    reverse_tree = SuffixTree(
        _gather_padded_symbols(
            symbols, anchors - 1, context_lengths, -np.arange(n_shifts)
        )
    )
    n_windows = np.diff(offsets) - window_size + 1
    doc_order = np.argsort(doc_ids)
    is_repeated = np.zeros((len(context_lengths), n_shifts), bool)
    for shift in range(n_shifts):
        window_idx = context_lengths - shift
        leaves = doc_order[((window_idx >= 0) & (window_idx < n_windows))[doc_order]]
        window_keys = (
            forward_tree.nodes_at(window_size - shift)[leaves] << 32
            | reverse_tree.nodes_at(shift)[leaves]
        )
        _, first_idx, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_repeated[leaves, window_idx[leaves]] = (
            doc_ids[leaves[first_idx]][inverse] < doc_ids[leaves]
        )
    return is_repeated


def _gather_padded_symbols(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    relative_offsets: np.ndarray,
) -> np.ndarray:
    """Gather one zero-padded row of symbols per start, adding 1 to reserve zero for padding."""
    rows = symbols.take(starts[:, None] + relative_offsets, mode="clip") + 1
    return np.where(np.abs(relative_offsets) < lengths[:, None], rows, 0)

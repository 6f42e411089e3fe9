"""Bit-sliced Hamming search that compares a fingerprint with 64 others per machine word.

Fingerprints are transposed so that word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints
in block ``b``. The 64 distance counters are also bit-sliced, with one word per counter bit, and a
carry-save adder accumulates two planes at a time. A lane whose counter overflows is outside the
radius, and a block is pruned once all of its lanes have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from skyledger.llm.batches import chunk_by_size, concat_ranges

BITS = LANES = 64
BLOCKS_PER_CHUNK = 1 << 15
PRUNE_INTERVAL_PLANES = 8

_ALL_LANES_MASK = np.uint64(2**64 - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose 64-bit fingerprints into 64 bit planes with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return (
        np.packbits(unpack_bits(padded).T, axis=1, bitorder="little").copy().view("<u8")
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    unsigned = fingerprints.view(np.uint64)
    starts = np.arange(len(fingerprints)) + 1
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for chunk in chunk_by_size(n_blocks, BLOCKS_PER_CHUNK):
        query_idx = np.repeat(starts[chunk] - 1, n_blocks[chunk])
        block_idx = concat_ranges(starts[chunk] // LANES, n_blocks[chunk])
        start_lane = starts[query_idx] - LANES * block_idx
        end_lane = ends[query_idx] - LANES * block_idx
        lane_masks = _lane_mask_from(start_lane) & ~_lane_mask_from(end_lane)
        pair_idx, lane_masks = _find_lanes_within_radius(
            radius, planes, unsigned[query_idx], block_idx, lane_masks
        )
        match_idx, lane = np.nonzero(unpack_bits(lane_masks))
        yield query_idx[pair_idx[match_idx]], LANES * block_idx[
            pair_idx[match_idx]
        ] + lane


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        _ALL_LANES_MASK << lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _find_lanes_within_radius(
    radius: int,
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of unpruned (query, block) pairs and masks of their matching lanes."""
    counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    pair_idx = np.arange(len(lane_masks))
    for plane in range(0, BITS, 2):
        a, b = (
            planes[p][blocks] ^ _ALL_LANES_MASK * (queries >> p & 1)
            for p in (plane, plane + 1)
        )
        half_sum = a ^ b
        carry, counters[0] = a & b | half_sum & counters[0], half_sum ^ counters[0]
        for bit in range(1, counter_bits):
            carry, counters[bit] = carry & counters[bit], carry ^ counters[bit]
        lane_masks = lane_masks & ~carry
        if (plane + 2) % PRUNE_INTERVAL_PLANES == 0:
            active = np.flatnonzero(lane_masks)
            pair_idx, queries, blocks, lane_masks = (
                pair_idx[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return pair_idx, lane_masks

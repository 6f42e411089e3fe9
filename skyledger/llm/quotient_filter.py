"""A counting quotient filter with bulk construction and lossless merging.

The layout follows Pandey, Bender, Johnson and Patro, "A general-purpose counting filter" (SIGMOD
2017). A fingerprint's high bits (the quotient) select its home slot, and only the remainder is
stored. Remainders with the same quotient form a sorted run that starts at the home slot or the next
free slot. One bit vector marks the quotients that have a run, another the slots where runs end. A
count above one is stored in the slot after its remainder, so a million duplicates need two slots.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from skyledger.llm.batches import concat_ranges


@dataclass(frozen=True)
class CountingQuotientFilter:
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    holds_count: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        """Build a filter sized to fit distinct, ascending fingerprints of ``bits`` bits."""
        widths = 1 + (counts > 1)
        quotient_bits = min(bits, int(widths.sum()).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        offsets = np.cumsum(widths) - widths
        first_slots = np.maximum.accumulate(quotients - offsets) + offsets
        last_slots = first_slots + widths - 1

        size = max(1 << quotient_bits, last_slots.max(initial=0) + 1)
        occupied, run_ends, holds_count = np.zeros((3, size), bool)
        slots = np.zeros(size, np.int64)
        slots[last_slots] = counts
        slots[first_slots] = fingerprints - (quotients << remainder_bits)
        occupied[quotients] = holds_count[last_slots[counts > 1]] = True
        run_ends[last_slots[np.diff(quotients, append=-1) != 0]] = True
        return cls(remainder_bits, occupied, run_ends, holds_count, slots)

    @classmethod
    def merge(
        cls, filters: Iterable[CountingQuotientFilter], bits: int
    ) -> CountingQuotientFilter:
        """Merge filters of any size into one, summing the counts for each fingerprint.

        Each filter returns its entries in order, so this is a merge of sorted lists. The result has
        more slots and shorter remainders, with no loss of information.
        """
        entries = zip(*(cqf.entries() for cqf in filters), strict=True)
        fingerprints, counts = map(np.concatenate, entries)
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        return cls.build(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts), bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        home_slots = np.repeat(quotients, ends - starts)
        is_remainder = ~self.holds_count[used_slots]
        used_slots = used_slots[is_remainder]
        home_slots = home_slots[is_remainder]
        next_slots = np.minimum(used_slots + 1, len(self.slots) - 1)
        counts = np.where(self.holds_count[next_slots], self.slots[next_slots], 1)
        return home_slots << self.remainder_bits | self.slots[used_slots], counts

    def to_bytes(self) -> bytes:
        header_and_slots = np.append(
            [self.remainder_bits, len(self.slots)], self.slots
        ).astype("<i8")
        bitmaps = np.packbits([self.occupied, self.run_ends, self.holds_count])
        return header_and_slots.tobytes() + bitmaps.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        remainder_bits, size = np.frombuffer(data, "<i8", 2).tolist()
        bitmaps = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=8 * (size + 2)), count=3 * size
        )
        slots = np.frombuffer(data, "<i8", size, offset=16)
        return cls(remainder_bits, *bitmaps.view(bool).reshape(3, size), slots)

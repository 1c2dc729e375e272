"""A counting quotient filter: a compact and exact multiset of fixed-width fingerprints.

A fingerprint's high bits, its *quotient*, select a home slot, and only its *remainder* is stored.
Remainders with the same quotient form a sorted *run*, which starts at the home slot unless earlier
runs shift it right. The n-th occupied quotient maps to the n-th run, so fingerprints can be
enumerated in order and filters of any size merge losslessly (Pandey, Bender, Johnson and
Patro, A general-purpose counting filter, SIGMOD 2017).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

FILTER_FIELDS = (
    "quotient_bits bigint, remainder_bits bigint, "
    "occupied binary, run_ends binary, counters binary, slots binary"
)


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter stored as three bitmaps and a slot array.

    ``occupied`` marks the quotients that have a run, and ``run_ends`` marks each run's last
    remainder. A remainder with a count above one is followed by counter slots, marked in
    ``counters``, which hold the digits of count - 1, least significant first.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, width: int
    ) -> QuotientFilter:
        """Build from one or more ``width``-bit fingerprints, which may be unsorted or repeated."""
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        fingerprints = fingerprints[order[group_starts]]
        repeats = np.add.reduceat(counts[order], group_starts) - 1

        quotient_bits = min(len(fingerprints).bit_length(), width)
        remainder_bits = width - quotient_bits
        slot_type = _slot_type(remainder_bits)
        shifts = range(0, 64, 8 * slot_type.itemsize)
        sizes = 1 + sum((repeats >> shift > 0).astype(np.int64) for shift in shifts)
        quotients = fingerprints >> remainder_bits
        packed_offsets = sizes.cumsum() - sizes
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        slots = np.zeros(positions[-1] + sizes[-1], slot_type)
        slots[positions] = fingerprints & (2**remainder_bits - 1)
        counters = []
        for digit, shift in enumerate(shifts, 1):
            counters.append(positions[sizes > digit] + digit)
            slots[counters[-1]] = (repeats[sizes > digit] >> shift).astype(slot_type)
        run_ends = positions[np.diff(quotients, append=-1) != 0]
        bitmaps = (
            _pack_bitmap(x, len(slots))
            for x in (quotients, run_ends, np.hstack(counters))
        )
        # Empty slots can be inferred from the bitmaps, so they are not stored.
        used_slots = np.sort(np.hstack([positions, *counters]))
        return cls(quotient_bits, remainder_bits, *bitmaps, slots[used_slots].tobytes())

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter], width: int) -> QuotientFilter:
        """Merge filters, summing counts. Each is presorted, so the sort only interleaves them."""
        fingerprints, counts = zip(*(part.entries() for part in filters))
        return cls.build(np.hstack(fingerprints), np.hstack(counts), width)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        quotients = _set_bits(self.occupied)
        run_ends = _set_bits(self.run_ends)
        counters = _set_bits(self.counters)
        slot_indices = np.arange(run_ends[-1] + 1)
        run_ids = np.searchsorted(run_ends, slot_indices)
        used_slots = np.union1d(
            slot_indices[quotients[run_ids] <= slot_indices], counters
        )
        slot_type = _slot_type(self.remainder_bits)
        values = np.frombuffer(self.slots, slot_type).astype(np.int64)

        is_counter = np.isin(used_slots, counters)
        positions = used_slots[~is_counter]
        entry_indices = np.searchsorted(positions, counters) - 1
        shifts = (counters - positions[entry_indices] - 1) * 8 * slot_type.itemsize
        counts = np.ones(len(positions), np.int64)
        np.add.at(counts, entry_indices, values[is_counter] << shifts)
        return (
            quotients[run_ids[positions]] << self.remainder_bits | values[~is_counter],
            counts,
        )


def _slot_type(remainder_bits: int) -> np.dtype:
    return np.min_scalar_type(2**remainder_bits - 1)


def _pack_bitmap(positions: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _set_bits(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))

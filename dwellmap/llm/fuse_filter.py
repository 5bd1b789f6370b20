"""Static membership filters for 64-bit keys: about 9 bits per key, 1/256 false positive rate.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). Each key maps
to one slot in each of three consecutive segments, and the XOR of those slots is its fingerprint.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from dwellmap.llm.arrays import mix64


@dataclass(frozen=True)
class FuseFilter:
    """A three-wise binary fuse filter with 8-bit fingerprints."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from unsigned keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        # Segment length and slots per key follow the paper's sizing formulas.
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_size / math.log(3.33) + 2.25), 18)
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(math.ceil(len(keys) * slots_per_key / segment_length), 3)
        for seed in count():
            # Construction rarely fails. Adding a segment every four retries ensures eventual success.
            slots = np.zeros((num_segments + seed // 4) * segment_length, np.uint8)
            candidate = cls(seed, segment_length, slots)
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask, with rare false positives and no false negatives."""
        slot_indices, fingerprints = self._hash(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _hash(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys + np.uint64(self.seed))
        first_segment = (hashes >> 8) % (len(self.slots) // self.segment_length - 2)
        segment_offsets = np.arange(3, dtype=np.uint64)
        slot_offsets = (mix64(hashes)[:, None] >> 21 * segment_offsets) & (
            self.segment_length - 1
        )
        slot_indices = (
            first_segment[:, None] + segment_offsets
        ) * self.segment_length + slot_offsets
        return slot_indices.astype(np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign the slots in reverse order.

        Return False if some keys cannot be peeled.
        """
        slot_indices, fingerprints = self._hash(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.repeat(np.arange(len(keys)), 3)
        )

        peel_rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.repeat(peeled, 3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False

        for peeled, assigned_slots in reversed(peel_rounds):
            other_slots_xor = np.bitwise_xor.reduce(
                self.slots[slot_indices[peeled]], axis=1
            )
            self.slots[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return True

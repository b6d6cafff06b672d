"""A static binary fuse filter (Graf and Lemire, 2022): three probes and about nine bits per key."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from caretally.llm.hashing import mix64


@dataclass(frozen=True)
class FuseFilter:
    """A membership filter with no false negatives and a false positive rate of 1 in 256.

    Each key maps to one slot in each of three consecutive segments, and the bytes in those slots
    XOR to the key's fingerprint.
    """

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys, retrying with new seeds until peeling succeeds."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for 3-wise filters.
        segment_length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(3, math.ceil(capacity / segment_length))
        for seed in count():
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
            if candidate._solve(keys):
                return candidate

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        probes, fingerprints = self._probes(keys)
        return np.bitwise_xor.reduce(self.slots[probes], axis=1) == fingerprints

    def _probes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64) + np.uint64(self.seed))
        first_segment = (hashes >> 8) % (len(self.slots) // self.segment_length - 2)
        probe_index = np.arange(3, dtype=np.uint64)
        offsets = (mix64(hashes)[:, None] >> 20 * probe_index) & (
            self.segment_length - 1
        )
        probes = (first_segment[:, None] + probe_index) * self.segment_length + offsets
        return probes.astype(np.int64), hashes.astype(np.uint8)

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign slots in reverse order.

        Return False if some keys cannot be peeled.
        """
        probes, fingerprints = self._probes(keys)
        key_counts = np.bincount(probes.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(key_index_sums, probes.ravel(), np.arange(len(keys)).repeat(3))
        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled_keys, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled_keys, singleton_slots[first_indices]))
            affected_slots = probes[peeled_keys].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled_keys.repeat(3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled_keys, assigned_slots in reversed(rounds):
            other_slots_xor = np.bitwise_xor.reduce(
                self.slots[probes[peeled_keys]], axis=1
            )
            self.slots[assigned_slots] = fingerprints[peeled_keys] ^ other_slots_xor
        return True

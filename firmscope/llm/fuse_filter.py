"""Binary fuse filter (Graf and Lemire, 2022), built in a single task for each shard of keys."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from firmscope.llm.arrays import mix64


@dataclass(frozen=True)
class FuseFilter:
    """A static membership filter for 64-bit keys, with a false positive rate of 1/256.

    Uses about nine bits per key. Each key maps to one slot in each of three consecutive segments,
    and the XOR of those slots equals its fingerprint.
    """

    seed: int
    segment_length: int
    fingerprints: bytes

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        table = np.frombuffer(self.fingerprints, np.uint8)
        slots, fingerprints = _compute_slots_and_fingerprints(
            keys, self.seed, self.segment_length, len(table)
        )
        return np.bitwise_xor.reduce(table[slots]) == fingerprints


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from `keys`, which may contain duplicates. Sizing follows the paper."""
    keys = np.unique(keys)
    log_size = math.log(max(len(keys), 2))
    segment_length = 1 << min(int(log_size / math.log(3.33) + 2.25), 18)
    capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
    table = np.zeros(
        max(math.ceil(capacity / segment_length), 3) * segment_length, np.uint8
    )
    for seed in count():
        slots, fingerprints = _compute_slots_and_fingerprints(
            keys, seed, segment_length, len(table)
        )
        if (layers := _peel_keys(slots, len(table))) is not None:
            break
    for key_indices, assigned_slots in reversed(layers):
        table[assigned_slots] = fingerprints[key_indices] ^ np.bitwise_xor.reduce(
            table[slots[:, key_indices]]
        )
    return FuseFilter(seed, segment_length, table.tobytes())


def _compute_slots_and_fingerprints(
    keys: np.ndarray, seed: int, segment_length: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each key."""
    hash1 = mix64(keys.view(np.uint64) + np.uint64(seed))
    hash2 = mix64(hash1)
    segment = hash1 % (size // segment_length - 2)
    slots = [
        (segment + k) * segment_length + (hash2 >> 18 * k) % segment_length
        for k in range(3)
    ]
    return np.array(slots, np.int64), (hash2 >> 56).astype(np.uint8)


def _peel_keys(
    slots: np.ndarray, size: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys into layers, assigning each a slot no later key uses. Return None on failure."""
    degrees = np.bincount(slots.ravel(), minlength=size)
    key_index_sums = np.zeros(size, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(key_indices, 3))
        singleton_slots = affected_slots[degrees[affected_slots] == 1]
    return None if degrees.any() else layers

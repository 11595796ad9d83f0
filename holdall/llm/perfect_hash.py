"""Minimal perfect hashing of 64-bit keys using hash and displace (Belazzougui et al., 2009).

Keys are hashed into buckets of about two. Each bucket stores a 32-bit pilot: either a salt that
hashes all its keys to free slots or, for a single-key bucket, the bitwise complement of its slot.
The n keys map one-to-one to slots 0 .. n - 1, and each lookup reads a single pilot.
"""

import numpy as np

from holdall.llm.arrays import salted_hash, sizes_to_offsets, scale

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2
_BUCKET_SALT = 1 << 40


def bucket_count(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def hash_to_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return scale(salted_hash(keys, _BUCKET_SALT), bucket_count(n_keys))


def hash_to_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys collide with existing keys."""
    return np.where(pilots < 0, ~pilots, scale(salted_hash(keys, pilots), n_keys))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, placing the largest buckets first while most slots are free."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("A perfect hash needs distinct keys.")
    buckets = hash_to_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = sizes_to_offsets(sizes)
    keys_by_bucket = keys[np.argsort(buckets)]
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = hash_to_slots(bucket_keys, pilots[pending, None], n_keys)
            _, inverse, counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            placed = (
                ~occupied[slots] & (counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[placed]] = True
            pending = pending[~placed]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots

"""Minimal perfect hashing using hash-and-displace, mapping ``n`` keys to slots 0 to ``n - 1``.

Each key hashes to a bucket, whose pilot value determines the slot. A positive pilot seeds a second
hash; a negative pilot directly encodes the slot of a single-key bucket. This uses 16 bits per key.
"""

from itertools import count

import numpy as np

from martline.llm.words import mix64

KEYS_PER_BUCKET = 2
PILOT = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (mix64(keys) % bucket_count(n_keys)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. Unknown keys collide with existing keys."""
    seeds = mix64(np.maximum(pilots, 0).astype(np.uint64))
    return np.where(
        pilots < 0, ~pilots, (mix64(keys ^ seeds) % n_keys).astype(np.int64)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct 64-bit ``keys``.

    Larger buckets are placed first, while most slots are still free.
    """
    if np.any(np.diff(np.sort(keys)) == 0):
        raise ValueError("A perfect hash needs distinct keys.")
    n_keys = len(keys)
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(n_keys), PILOT)
    is_occupied = np.zeros(n_keys, bool)
    slot_owners = np.zeros(n_keys, np.int64)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(sizes == size)
        pending = pending[np.argsort(buckets[pending], kind="stable")].reshape(-1, size)
        for pilot in count(1):
            if not len(pending):
                break
            slots = compute_slots(keys[pending], np.array([pilot]), n_keys)
            slot_owners[slots] = pending
            is_collision_free = (
                (slot_owners[slots] == pending) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pilots[buckets[pending[is_collision_free, 0]]] = pilot
            pending = pending[~is_collision_free]
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots

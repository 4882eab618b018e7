"""Minimal perfect hashing using "hash and displace": n distinct keys map to slots 0 to n - 1.

Keys are hashed into small buckets, each with one displacement. A negative displacement encodes the
slot of the bucket's only key; otherwise it seeds a hash that places the keys without collisions.
"""

from __future__ import annotations

import numpy as np

from fleetscope.llm.words import mix64

DISPLACEMENT = np.dtype("<i4")
_KEYS_PER_BUCKET = 2


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return collision-free fingerprints of 64-bit keys."""
    return mix64(keys.astype(np.int64).view(np.uint64))


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and thus displacements, in a table of ``n_keys`` keys."""
    return n_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each fingerprint."""
    return (fingerprints % np.uint64(bucket_count(n_keys))).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, displacements: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return the slot of each fingerprint, given the displacement of its bucket."""
    hashed_slots = mix64(
        fingerprints ^ mix64(displacements.astype(np.uint64))
    ) % np.uint64(n_keys)
    return np.where(
        displacements < 0, -1 - displacements, hashed_slots.astype(np.int64)
    )


def find_displacements(fingerprints: np.ndarray) -> np.ndarray:
    """Return displacements that map each of the distinct ``fingerprints`` to a unique slot."""
    n_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(fingerprints, n_keys)
    bucket_sizes = np.bincount(buckets)[buckets]
    bucket_order = np.argsort(buckets)
    displacements = np.zeros(bucket_count(n_keys), DISPLACEMENT)
    is_occupied = np.zeros(n_keys, bool)

    # Place large buckets first, while most slots are free. Each seed is tried on all pending
    # buckets of the same size at once.
    for size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending = bucket_order[bucket_sizes[bucket_order] == size].reshape(-1, size)
        seed = 0
        while len(pending):
            slots = compute_slots(fingerprints[pending], np.array([seed]), n_keys)
            _, inverse, counts = np.unique(
                slots.ravel(), return_inverse=True, return_counts=True
            )
            can_place = (
                ~is_occupied[slots] & (counts[inverse] == 1).reshape(slots.shape)
            ).all(axis=1)
            is_occupied[slots[can_place]] = True
            displacements[buckets[pending[can_place, 0]]] = seed
            pending, seed = pending[~can_place], seed + 1

    displacements[np.sort(buckets[bucket_sizes == 1])] = -1 - np.flatnonzero(
        ~is_occupied
    )
    return displacements

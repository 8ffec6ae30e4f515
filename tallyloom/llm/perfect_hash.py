"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps ``n`` keys, each given as two 64-bit hashes, one-to-one onto slots 0 to ``n - 1``. Keys are hashed into buckets,
and each bucket has one *pilot*: a seed that maps its keys to free slots or, for a single key, the bitwise complement
of its slot. A lookup reads one pilot regardless of ``n``. Unknown keys map to an arbitrary slot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tallyloom.llm.ragged import lengths_to_offsets

KEYS_PER_BUCKET = 2
PILOT = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // KEYS_PER_BUCKET + 1


def assign_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket of each key. ``hashes`` has two rows of unsigned hashes and one column per key."""
    return (_mix64(hashes[0]) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def assign_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each key, given the pilot of its bucket."""
    hashed_slots = _mix64(
        hashes[0] ^ _mix64(hashes[1] + pilots.astype(np.uint64))
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots for distinct keys, largest buckets first. Each seed is tried on same-sized buckets in one batch."""
    n_keys = hashes.shape[1]
    buckets = assign_buckets(hashes, n_keys)
    order = np.lexsort((*hashes, buckets))
    if not np.diff(hashes[:, order]).any(axis=0).all():
        raise ValueError("two keys have the same hashes")
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        seeds = count()
        while len(pending):
            pilots[pending] = next(seeds)
            slots = assign_slots(
                hashes[:, order[offsets[pending, None] + np.arange(size)]],
                pilots[pending, None],
                n_keys,
            )
            placed = _conflict_free_rows(slots, occupied)
            occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _conflict_free_rows(slots: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Return the indices of rows whose slots are all free, distinct and not requested by an earlier candidate row."""
    candidate_rows = np.flatnonzero(~occupied[slots].any(axis=1))
    is_first = np.zeros(len(candidate_rows) * slots.shape[1], bool)
    is_first[np.unique(slots[candidate_rows], return_index=True)[1]] = True
    return candidate_rows[is_first.reshape(-1, slots.shape[1]).all(axis=1)]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31

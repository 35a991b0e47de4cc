"""A minimal perfect hash index: n keys, n slots, no key stored."""

from __future__ import annotations

import numpy as np

from tidewell.llm.arrow_text import mixed

KEYS_PER_BUCKET = 4
SEEDS_AT_ONCE = 256


def _hash(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    return mixed(keys.astype(np.int64).view(np.uint64) + np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _buckets(keys: np.ndarray, n: int) -> np.ndarray:
    return (_hash(keys, 1) % np.uint64(n // KEYS_PER_BUCKET + 1)).astype(np.int64)


def build(keys: np.ndarray) -> np.ndarray:
    """Of different 64-bit keys: per bucket, the seed that gives all its keys slots of their own.

    Buckets are placed from the largest down. A bucket with one key names its
    slot directly, as -1 - slot, so the last free slots cost no search.
    """
    n, buckets = len(keys), _buckets(keys, len(keys))
    order = np.argsort(buckets, kind="stable")
    counts = np.bincount(buckets, minlength=n // KEYS_PER_BUCKET + 1)
    begins = np.cumsum(counts) - counts
    taken, seeds = np.zeros(n, bool), np.zeros(len(counts), np.int64)
    for bucket in np.argsort(-counts, kind="stable")[:(counts > 1).sum()].tolist():
        own = keys[order[begins[bucket]:begins[bucket] + counts[bucket]]]
        for first in range(2, 2**31, SEEDS_AT_ONCE):
            slots = (_hash(own[None], np.arange(first, first + SEEDS_AT_ONCE)[:, None]) % np.uint64(n)).astype(np.int64)
            ordered = np.sort(slots, 1)
            fits = ~taken[slots].any(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
            if fits.any():
                break
        chosen = int(fits.argmax())
        taken[slots[chosen]], seeds[bucket] = True, first + chosen
    single = np.flatnonzero(counts == 1)
    seeds[single] = -1 - np.flatnonzero(~taken)[:len(single)]
    return seeds


def slots(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key among n, in constant time; a key that was never indexed gets any slot."""
    seed = seeds[_buckets(keys, n)]
    return np.where(seed < 0, -1 - seed, (_hash(keys, np.maximum(seed, 0)) % np.uint64(n)).astype(np.int64))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits by which a slot recognises its key."""
    return (_hash(keys, 0) >> np.uint64(32)).astype(np.uint32)

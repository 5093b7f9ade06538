"""Stateless random sampling from 64-bit keys, so results are the same regardless of which task computes them."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Largest size sampled exactly from a CDF table, and outcomes per size. Larger sizes use the normal approximation.
_TABLED_SIZE, _TABLED_OUTCOMES = 128, 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def derive_keys(keys: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive an independent key from each key and salt."""
    return mix64(keys + (np.array(salts, ndmin=1).astype(np.uint64) + 1) * GOLDEN_GAMMA)


def seed_key(seed: int) -> np.ndarray:
    """Return the key for a seed as a single-element array."""
    return derive_keys(np.zeros(1, np.uint64), seed)


def row_keys(x: np.ndarray) -> np.ndarray:
    """Hash each row's values to a key. Low-order bits are dropped because they vary in features derived from a mean."""
    keys = np.zeros(len(x), np.uint64)
    for column in (x + 0.0).astype(np.float32).view(np.uint32).T:
        keys = derive_keys(keys, column)
    return keys


def uniform(keys: np.ndarray) -> np.ndarray:
    """Map keys to uniform values in [0, 1)."""
    return (keys >> 24).view(np.int64) * 2.0**-40


def _build_cdf_table(pmfs: list[list[float]]) -> np.ndarray:
    """Build a flat table with one CDF per size, each offset by its size so that the whole table is sorted."""
    return (
        np.minimum(np.cumsum(pmfs, axis=1), 1) + np.arange(len(pmfs))[:, None]
    ).ravel()


@lru_cache(maxsize=1)
def _poisson_cdf_table() -> np.ndarray:
    outcomes = range(_TABLED_OUTCOMES)
    return _build_cdf_table(
        [
            [n**k / math.factorial(k) * math.exp(-n) for k in outcomes]
            for n in range(_TABLED_SIZE + 1)
        ]
    )


@lru_cache(maxsize=16)
def _binomial_cdf_table(share: float) -> np.ndarray:
    def pmf(n: int, k: int) -> float:
        return math.comb(n, k) * share**k * (1 - share) ** (n - k) if k <= n else 0.0

    return _build_cdf_table(
        [[pmf(n, k) for k in range(_TABLED_OUTCOMES)] for n in range(_TABLED_SIZE + 1)]
    )


def _sample_counts(
    keys: np.ndarray,
    sizes: np.ndarray,
    cdf_table: np.ndarray,
    mean: float,
    variance: float,
) -> np.ndarray:
    counts = (
        np.searchsorted(cdf_table, sizes + uniform(keys), "right")
        - sizes * _TABLED_OUTCOMES
    )
    if (is_large := sizes > _TABLED_SIZE).any():
        keys, sizes = keys[is_large], sizes[is_large]
        normal = np.sqrt(-2 * np.log1p(-uniform(keys))) * np.cos(
            2 * np.pi * uniform(mix64(keys))
        )
        counts[is_large] = np.rint(
            sizes * mean + np.sqrt(sizes * variance) * normal
        ).clip(0)
    return counts


def sample_poisson(keys: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Sample Poisson counts with integer means, i.e. bootstrap counts for groups of that many rows."""
    return _sample_counts(
        keys, np.broadcast_to(means, keys.shape), _poisson_cdf_table(), 1, 1
    )


def binomial(keys: np.ndarray, sizes: np.ndarray, share: float) -> np.ndarray:
    """Sample binomial counts with ``sizes`` trials and success probability ``share``."""
    return np.minimum(
        _sample_counts(
            keys, sizes, _binomial_cdf_table(share), share, share * (1 - share)
        ),
        sizes,
    )

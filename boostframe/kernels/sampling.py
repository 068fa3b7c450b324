"""Deterministic row sampling based only on a cell's content hash and a seed, so task retries sample the same rows."""

import numpy as np


def sample_row_counts(
    hashes: np.ndarray, row_counts: np.ndarray, fraction: float, seed: int
) -> np.ndarray:
    """Return the number of sampled rows per cell, drawn exactly from Binomial(row_counts, fraction).

    Conceptually, each row gets a uniform variate. The median of an odd number of them follows a symmetric beta
    distribution, which has a closed-form generator (Ulrich, 1984). Comparing the median with the sampling
    probability accepts or rejects half of the remaining rows per iteration.
    """
    sampled_counts = np.zeros_like(row_counts)
    cells = np.arange(len(row_counts))
    probs = np.full(len(row_counts), fraction)
    state = hashes + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    while len(cells):
        u_extra_row, u_radius, u_angle = [
            ((state := _splitmix64(state)) >> 11) / 2.0**53 for _ in range(3)
        ]
        is_even = row_counts % 2 == 0
        odd_counts = row_counts - is_even
        median = (
            1.0
            + np.sqrt(-np.expm1(np.log1p(-u_radius) * 2.0 / odd_counts))
            * np.cos(np.pi * u_angle)
        ) / 2.0
        accepted = median < probs
        sampled_counts[cells] += (is_even & (u_extra_row < probs)) + accepted * (
            odd_counts + 1.0
        ) / 2.0
        probs = (probs - accepted * median) / np.where(accepted, 1.0 - median, median)
        active = odd_counts > 1
        cells, row_counts, probs, state = (
            cells[active],
            (odd_counts[active] - 1.0) / 2.0,
            probs[active],
            state[active],
        )
    return sampled_counts


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Return the next 64 pseudorandom bits, using the standard SplitMix64 increment, shifts and multipliers."""
    mixed = state + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)

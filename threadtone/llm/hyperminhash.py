"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in a quarter of the space.

Hashes are assigned to 256 buckets by their first byte. Each bucket's minimum is stored like a float
in a 16-bit register: a leading-zero count and the ten bits after the first set bit. Sketches are
densified: an empty bucket copies the register of a non-empty one, in an order shared by all
sketches, so that LSH bands are as informative for short texts as for long ones.
"""

import math

import numpy as np

REGISTERS = 256
MANTISSA_BITS = 10

# Maximum probability that two sets at the similarity threshold share no LSH band.
FALSE_NEGATIVE_RATE = 1e-6

_VALUE_BITS = 56
_STANDARD_ERRORS = 5

# Registers of two unrelated, equal-sized sets collide with probability this * 2 ** -MANTISSA_BITS.
_COLLISION_CONSTANT = 0.169919487159739


def donor_order() -> np.ndarray:
    """Build the densification table.

    Entry ``[donor, bucket]`` holds the bucket's rank for that donor in the high byte and the donor
    index in the low byte.
    """
    ranks = np.random.default_rng(0).random((REGISTERS, REGISTERS)) - np.eye(REGISTERS)
    ranks = ranks.argsort(axis=0).argsort(axis=0)
    return (ranks * REGISTERS + np.arange(REGISTERS)[:, None]).astype(np.uint16)


def sketch(sorted_hashes: np.ndarray, donor_table: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a non-empty set of 64-bit hashes."""
    bucket_starts = np.arange(REGISTERS, dtype=np.uint64) << _VALUE_BITS
    minima = (
        sorted_hashes.take(np.searchsorted(sorted_hashes, bucket_starts), mode="clip")
        ^ bucket_starts
    )
    fractions, exponents = np.frexp((minima | 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.maximum(_VALUE_BITS - exponents, 0) << MANTISSA_BITS | mantissas
    is_occupied = minima >> _VALUE_BITS == 0
    return registers[donor_table[is_occupied].min(axis=0) % REGISTERS].astype("<u2")


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard similarity between one sketch and many, correcting for random collisions."""
    size_ratios = size / other_sizes
    collision_rates = (
        _COLLISION_CONSTANT
        * 2.0**-MANTISSA_BITS
        * 4
        * size_ratios
        / (1 + size_ratios) ** 2
    )
    match_rates = (other_registers == registers).sum(
        axis=1, dtype=np.uint16
    ) / REGISTERS
    return (match_rates - collision_rates) / (1 - collision_rates)


def similarity_lower_bound(threshold: float) -> float:
    """Return a high-confidence lower bound on the estimate for two sets at the threshold."""
    return threshold - _STANDARD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / REGISTERS
    )


def band_width(threshold: float) -> int:
    """Return the largest number of registers per band that satisfies ``FALSE_NEGATIVE_RATE``."""
    widths = range(1, REGISTERS + 1)
    valid_widths = (
        n
        for n in widths
        if (1 - threshold**n) ** (REGISTERS // n) <= FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)

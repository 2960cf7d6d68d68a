"""Repeatable randomness inside tasks, by hashing keys and not by drawing from a generator."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_keys(*keys: np.ndarray | int) -> np.ndarray:
    """64 random bits for each combination of some integer keys, which are broadcast against each other."""
    hashes = np.zeros(1, np.uint64)
    for key in keys:
        hashes = mix64(hashes + GOLDEN_GAMMA + np.asarray(key).astype(np.uint64))
    return hashes

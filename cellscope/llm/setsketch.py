"""SetSketch registers: exponentially spaced, truncated minima of hashed sets.

A register holds the rounded logarithm of the least of the set's exponential random
values. Registers of two sets merge by their maximum into those of the union, and are
equal with about the probability of the sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from cellscope.llm.text import mix

#: Registers of a sketch; a power of two.
REGISTERS = 128
#: Ratio of neighbouring register values. The closer to 1, the closer equality follows similarity.
SPACING = 1.001
#: Scale of the exponential values, which puts those of sets of 1 to 10^18 elements within 16 bits.
_SCALE = 2e-5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def registers(sets: list[np.ndarray], m: int = REGISTERS) -> np.ndarray:
    """Return one row of m 16-bit registers for each set of distinct 64-bit hashes; 0 stands for an empty set.

    Each element gives its m registers ascending values in a random order, and stops at
    the first value above the set's largest minimum: later ones could not change a register.
    """
    least = np.full((len(sets), m), np.inf)
    x = np.concatenate([np.zeros(0, np.uint64), *sets])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    value = np.zeros(len(x))
    place, stride = (x & np.uint64(m - 1)).astype(np.int64), (x >> np.uint64(20)).astype(np.int64) & (m - 1) | 1
    for k in range(m):
        x = mix(x + _STEP)
        value = value - np.log(((x >> np.uint64(11)).astype(np.float64) + 1) / 2**53) / (m - k)
        live = value < least.max(axis=1)[row]
        if not live.any():
            break
        x, row, value, place, stride = x[live], row[live], value[live], place[live], stride[live]
        np.minimum.at(least.reshape(-1), row * m + (place + k * stride) % m, value)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(_SCALE * least) / np.log(SPACING)), 0, 65535).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sets of known sizes, row by row.

    The numbers of registers that are larger in a, larger in b and equal follow from the
    similarity; their joint likelihood is concave in it, and its peak is found by bisection.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u
    base = SPACING

    def chance(x):  # that one register exceeds the other, for the share x of the union only in its set
        return -np.log1p(-x * (base - 1) / base) / np.log(base)

    def slope(j):
        x, y = np.maximum(u - v * j, 1e-12), np.maximum(v - u * j, 1e-12)
        dx = -v * (base - 1) / base / (1 - x * (base - 1) / base) / np.log(base)
        dy = -u * (base - 1) / base / (1 - y * (base - 1) / base) / np.log(base)
        return above * dx / chance(x) + below * dy / chance(y) - equal * (dx + dy) / np.maximum(1 - chance(x) - chance(y), 1e-12)

    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(20):
        middle = (low + high) / 2
        rising = slope(middle) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2

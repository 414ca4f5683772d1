"""Word and shingle hashes of whole texts, computed in bulk on their UTF-8 bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. A to Z count as a to z; other letters are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so that work arrays stay small.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> np.ndarray:
    """Powers 0 to n of the hash base, and of its inverse."""
    global _powers
    if _powers.shape[1] <= n:
        rows = np.ones((2, max(n, SLICE_BYTES) + 1), np.uint64)
        rows[0, 1:], rows[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(rows, axis=1)
    return _powers


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for runs of whole texts. NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word of the texts; return the hashes and, for each text, where its words begin (plus the total).

    With longest, only so many of a word's first bytes count.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_BLANK[data]
    inside = word.copy()  # bytes that carry on the word of the byte before
    inside[0] = False
    inside[1:] &= word[:-1]
    inside[offsets[:-1][offsets[:-1] < len(data)]] = False
    first = np.flatnonzero(word & ~inside)
    last = np.flatnonzero(word & ~np.append(inside[1:], False))
    if longest:
        last = np.minimum(last, first + longest - 1)
    power, inverse = _power_tables(len(data))
    total = _LETTER[data]
    total *= power[: len(data)]
    np.cumsum(total, out=total)
    hashes = total[last]
    hashes[first > 0] -= total[first[first > 0] - 1]
    return mix(hashes * inverse[first]), np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, n: int = 5) -> Iterator[np.ndarray]:
    """Yield each text's distinct n-word shingles as sorted hashes.

    A text of fewer words is one shingle, a text without words none.
    """
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i, factor in enumerate(factors):
        runs += words[i : i + len(runs)] * factor
    runs = mix(runs)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= n:
            found = np.sort(runs[a : b - n + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)

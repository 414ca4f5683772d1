"""Range asymmetric numeral system coding of token ids in independent blocks.

A block is a little-endian header (magic, lanes, tokens, words, crc32 of what follows),
then checkpoints (the position in the words and every lane's state), then 32-bit words.
Token i belongs to lane i mod lanes. Lanes run side by side and share the words. Decoding
can begin at any checkpoint, since each one stands before a fixed number of steps.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

MAGIC = 0x52414E31
LANES = 2048
#: Steps between checkpoints; a step codes one token of each lane.
CHECKPOINT_STEPS = 256
#: Frequencies of a table add up to 2 to this power.
BITS = 20

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << BITS) - 1)
_SHIFT = np.uint64(BITS)


@dataclass
class FrequencyTable:
    """Frequencies of all ids from 0 on; those never counted have 0 and cannot be coded."""

    frequency: np.ndarray

    def __post_init__(self):
        self.frequency = self.frequency.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to the fixed total, with at least 1 for each id that occurs."""
        counts = counts.astype(np.float64)
        if not counts.sum():
            counts = np.ones(1)
        scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / counts.sum() * (1 << BITS))), 0).astype(np.int64)
        excess = int(scaled.sum()) - (1 << BITS)
        if excess > 0:  # many rare ids were raised to 1; the frequent ones make room in proportion
            order = np.argsort(-scaled)
            room = np.maximum(scaled[order] - 1, 0)
            if room.sum() < excess:
                raise ValueError(f"more than {1 << BITS} distinct ids")
            cut = np.minimum(room, np.ceil(room * (excess / room.sum())).astype(np.int64))
            cut = np.diff(np.minimum(np.cumsum(cut), excess), prepend=0)
            scaled[order] -= cut
        else:
            scaled[scaled.argmax()] -= excess
        return cls(scaled)


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ids to one block."""
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, table.frequency.argmax(), np.int64)
    padded[: len(ids)] = ids
    if len(ids) and table.frequency[padded].min() == 0:
        raise ValueError("an id is missing from the frequency table")
    rows = padded.reshape(steps, LANES)
    state, words, size, checkpoints = np.full(LANES, _LOW), [], 0, []
    for step in range(steps - 1, -1, -1):
        frequency, start = table.frequency[rows[step]], table.start[rows[step]]
        full = state >= frequency << np.uint64(63 - BITS)
        if full.any():
            out = state[full]
            words.append(out.astype(np.uint32))
            size += len(out)
            state[full] = out >> _WORD
        quotient, rest = np.divmod(state, frequency)
        state = (quotient << _SHIFT) + rest + start
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((size, state.copy()))
    stream = np.concatenate(words[::-1] or [np.zeros(0, np.uint32)])  # in the order of decoding
    body = b"".join(np.uint64(size - at).tobytes() + lanes.tobytes() for at, lanes in reversed(checkpoints)) + stream.tobytes()
    return np.array([MAGIC, LANES, len(ids), size, zlib.crc32(body)], "<u4").tobytes() + body


def decode(block: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode a block's ids, or those from checkpoint first up to checkpoint last."""
    magic, lanes, total, size, crc = np.frombuffer(block, "<u4", 5).tolist()
    if magic != MAGIC or zlib.crc32(block[20:]) != crc:
        raise ValueError("damaged block")
    steps = -(-total // lanes)
    stream = np.frombuffer(block, np.uint32, size, len(block) - 4 * size)
    begin, end = first * CHECKPOINT_STEPS, steps if last is None else min(steps, last * CHECKPOINT_STEPS)
    if begin >= end:
        return np.zeros(0, np.uint32)
    at = 20 + first * 8 * (lanes + 1)
    position = int(np.frombuffer(block, np.uint64, 1, at)[0])
    state = np.frombuffer(block, np.uint64, lanes, at + 8).copy()
    out = np.empty((end - begin, lanes), np.uint32)
    for step in range(end - begin):
        slot = state & _MASK
        symbol = table.symbol[slot]
        out[step] = symbol
        state = table.frequency[symbol] * (state >> _SHIFT) + slot - table.start[symbol]
        low = state < _LOW
        needed = int(np.count_nonzero(low))
        if needed:
            state[low] = (state[low] << _WORD) | stream[position : position + needed]
            position += needed
    return out.reshape(-1)[: total - begin * lanes]

"""Static range asymmetric numeral system (rANS) over arrays of token ids.

One frequency table serves a whole segment. The segment is cut into blocks of equal length that are
coded independently; each block interleaves 64 coder states, so numpy advances all states of all
blocks together. A block's final states are the checkpoint from which it can be decoded alone: with
the word count of each block they say where in the stream it starts. A checksum covers each block.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 64
BLOCK_TOKENS = 1 << 16
_LOW = np.uint64(1 << 31)
_SHIFT, _HALF, _MASK = np.uint64(SCALE_BITS), np.uint64(32), np.uint64(0xFFFFFFFF)


@dataclass
class Segment:
    """A coded run of ids: table, checkpoints, streams and checksums."""

    n_tokens: int
    symbols: bytes
    frequencies: bytes
    states: bytes
    block_words: list[int]
    block_crc32: list[int]
    stream: bytes


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to sum to 2**SCALE_BITS, each at least 1."""
    total = 1 << SCALE_BITS
    if len(counts) > total:
        raise ValueError("more distinct ids than the table can hold")
    scaled = np.maximum(1, counts * total // counts.sum()).astype(np.int64)
    spare = total - int(scaled.sum())
    if spare > 0:
        scaled[np.argmax(scaled)] += spare
    while spare < 0:
        big = np.flatnonzero(scaled > 1)
        take = np.minimum(scaled[big] - 1, np.maximum(1, -spare * scaled[big] // scaled[big].sum()))
        over = np.cumsum(take) + spare
        take = np.maximum(0, take - np.maximum(0, over))
        scaled[big] -= take
        spare += int(take.sum())
    return scaled


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, the place of each id among them, and their counts."""
    if ids.max() >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    every = np.bincount(ids)
    symbols = np.flatnonzero(every)
    place = np.zeros(len(every), np.int32)
    place[symbols] = np.arange(len(symbols))
    return symbols, place[ids], every[symbols]


def _layout(n: int) -> tuple[int, int]:
    """Blocks and steps for ``n`` ids; the last steps may hold padding."""
    blocks = -(-n // BLOCK_TOKENS)
    return blocks, -(-n // (blocks * LANES))


def encode(ids: np.ndarray) -> Segment:
    """Code an array of ids (unsigned 32-bit); an empty one gives an empty segment."""
    if not len(ids):
        return Segment(0, b"", b"", b"", [], [], b"")
    symbols, index, counts = _counted(ids)
    frequencies = scaled_frequencies(counts)
    blocks, steps = _layout(len(ids))
    padded = np.full(blocks * steps * LANES, np.argmax(counts), np.int32)
    padded[:len(ids)] = index
    grid = padded.reshape(blocks, steps, LANES)
    f = frequencies.astype(np.uint64)
    c = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    x = np.full((blocks, LANES), _LOW)
    words = np.empty((blocks, steps, LANES), np.uint32)
    sent = np.empty((blocks, steps, LANES), bool)
    for t in range(steps - 1, -1, -1):
        s = grid[:, t]
        fs = f[s]
        full = x >= fs << np.uint64(31 - SCALE_BITS + 32)
        words[:, t] = x & _MASK
        sent[:, t] = full
        x = np.where(full, x >> _HALF, x)
        q = x // fs
        x = (q << _SHIFT) + (x - q * fs) + c[s]
    size = steps * LANES
    return Segment(len(ids), zlib.compress(symbols.astype("<u4").tobytes()), zlib.compress(frequencies.astype("<u4").tobytes()),
                   x.astype("<u8").tobytes(), sent.sum((1, 2)).tolist(),
                   [zlib.crc32(ids[k:k + size].astype("<u4").tobytes()) for k in range(0, blocks * size, size)],
                   words[sent].astype("<u4").tobytes())


def decode(segment: Segment, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of some of its blocks; raises ValueError if a checksum differs."""
    if not segment.n_tokens:
        return np.zeros(0, "<u4")
    symbols = np.frombuffer(zlib.decompress(segment.symbols), "<u4")
    frequencies = np.frombuffer(zlib.decompress(segment.frequencies), "<u4")
    f = frequencies.astype(np.uint64)
    c = (np.cumsum(f) - f).astype(np.uint64)
    by_slot = np.repeat(np.arange(len(f), dtype=np.int32), frequencies)
    blocks, steps = _layout(segment.n_tokens)
    chosen = slice(first_block, blocks if last_block is None else last_block)
    starts = np.cumsum([0, *segment.block_words])[:-1][chosen]
    stream = np.append(np.frombuffer(segment.stream, "<u4"), np.uint32(0)).astype(np.uint64)
    x = np.frombuffer(segment.states, "<u8").reshape(blocks, LANES)[chosen].astype(np.uint64)
    at = starts.astype(np.int64)[:, None] - 1
    out = np.empty((len(x), steps, LANES), np.int32)
    slots = np.uint64((1 << SCALE_BITS) - 1)
    for t in range(steps):
        slot = x & slots
        s = by_slot[slot]
        out[:, t] = s
        x = f[s] * (x >> _SHIFT) + slot - c[s]
        short = x < _LOW
        taken = at + np.cumsum(short, axis=1)
        x = np.where(short, (x << _HALF) | stream[np.minimum(taken, len(stream) - 1)], x)
        at = taken[:, -1:]
    size = steps * LANES
    ids = symbols[out.reshape(-1)][:segment.n_tokens - chosen.start * size]
    for k, crc in enumerate(segment.block_crc32[chosen]):
        if zlib.crc32(ids[k * size:(k + 1) * size].tobytes()) != crc:
            raise ValueError(f"block {chosen.start + k} doesn't match its checksum")
    return ids

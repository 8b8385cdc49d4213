"""Vectorised hashes of the words in Arrow text columns, used inside tasks."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 20                      # bytes hashed at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)   # odd, so that it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
WHITE = (9, 10, 11, 12, 13, 32)         # ASCII white space
SPACE = (32,)


@functools.cache
def _codes(lower: bool, separators: tuple[int, ...]) -> np.ndarray:
    """A random number for each byte, 0 for separators; A-Z like a-z if ``lower``."""
    codes = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
    codes[list(separators)] = 0
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@functools.cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of runs made of a left and a right part."""
    return mix(left * _BASE + right)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts, with the end; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), starts


def word_spans(data: np.ndarray, starts: np.ndarray, lower: bool = False,
               separators: tuple[int, ...] = WHITE):
    """All words of a column of texts: hashes, first bytes, ends, and each text's first word.

    Words are runs of other bytes than ``separators``.  Long columns and long texts are
    hashed in segments cut between words, so memory follows the number of words.
    """
    codes, parts, at, end = _codes(lower, separators), [], int(starts[0]), int(starts[-1])
    apart = codes == 0
    while at < end:
        stop = min(at + _SEGMENT, end)
        while stop < end and not apart[data[stop]]:
            ahead = np.flatnonzero(apart[data[stop:min(stop + 4096, end)]])
            stop = stop + int(ahead[0]) if len(ahead) else min(stop + 4096, end)
        piece = data[at:stop]
        solid = ~apart[piece]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        edges = starts[np.searchsorted(starts, at, "right"):np.searchsorted(starts, stop)] - at
        first[edges] |= solid[edges]
        last[edges - 1] |= solid[edges - 1]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        size = max(_SEGMENT + 4096, 1 << (len(piece)).bit_length())
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * _powers(int(_BASE), size)[:len(piece)], out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * _powers(int(_INVERSE), size)[begins])
        parts.append((hashes, begins + at, ends + at))
        at = stop
    hashes, begins, ends = ([np.concatenate(p) for p in zip(*parts)] if parts
                            else [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)])
    return hashes, begins, ends, np.searchsorted(begins, starts)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive items; the last ones wrap and mean nothing."""
    result, done, run, size = None, 0, hashes, 1
    while length:
        if length & 1:
            shifted = np.roll(run, -done)
            result = shifted if result is None else joined(result, shifted)
            done += size
        length >>= 1
        if length:
            run, size = joined(run, np.roll(run, -size)), size * 2
    return result

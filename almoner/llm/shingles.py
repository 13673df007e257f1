"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 250_000
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, grown to the longest chunk seen."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return h ^ (h >> np.uint64(29))


def _chunk_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = b" ".join(texts).translate(_FOLD) + b" "
    code = np.frombuffer(data, np.uint8)
    inside = code != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(code))
    total = np.cumsum(np.where(inside, _BYTE[code] * power[:len(code)], np.uint64(0)), dtype=np.uint64)
    words = _mix((total[ends - 1] - total[starts] + _BYTE[code[starts]] * power[starts]) * inverse[starts])
    limits = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    windows = words[:max(0, len(words) - SHINGLE_WORDS + 1)]
    for k in range(1, SHINGLE_WORDS):
        windows = _mix(windows) * _STEP + words[k:len(words) - SHINGLE_WORDS + 1 + k]
    windows = _mix(windows)
    for first, last in zip(limits[:-1], limits[1:], strict=True):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(windows[first:last - SHINGLE_WORDS + 1])
        elif last > first:
            short = np.array([last - first], np.uint64)
            for k in range(first, last):
                short = _mix(short) * _STEP + words[k]
            yield _mix(short)
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A-Z are lower-cased, words are split at ASCII white space, and a shingle is five words in a
    row. A text of one to four words is one shingle; a text without words has none.
    """
    chunk, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if chunk and size + len(data) > CHUNK_BYTES:
            yield from _chunk_sets(chunk)
            chunk, size = [], 0
        chunk.append(data)
        size += len(data)
    if chunk:
        yield from _chunk_sets(chunk)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)

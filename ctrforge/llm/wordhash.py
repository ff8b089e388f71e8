"""Word spans and 64-bit word hashes of a batch of texts, computed on the raw UTF-8 bytes.

A word is a run of bytes outside space and \\x09-\\x0D; ASCII capitals count as
small letters. Bytes are hashed by a random table and a polynomial modulo 2^64,
so the hash of any span is a difference of two running sums. Texts are worked
through in slabs of bounded size, whatever their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 16
_GAPS = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(_GAPS)] = False
_BYTE_CODE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]


def _powers(base: int, length: int) -> np.ndarray:
    """base^0 .. base^(length-1) modulo 2^64."""
    steps = np.full(length, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, SLAB_BYTES)
_DOWN = _powers(_BASE_INVERSE, SLAB_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def in_word(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a word."""
    return _IN_WORD[data]


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts end to end, n + 1 offsets); null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _slab_hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and unmixed hashes of the words in one slab; no word crosses a cut."""
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    before = cuts[cuts > 0] - 1
    last[before] = inside[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    running = np.cumsum(_BYTE_CODE[data] * _UP[:len(data)], dtype=np.uint64)
    total = running[ends] - np.where(starts > 0, running[starts - 1], np.uint64(0))
    return starts, total * _DOWN[starts]


def _slabs(data: np.ndarray, offsets: np.ndarray):
    """Ranges of at most SLAB_BYTES that end at a gap or a text's end.

    Only a word longer than a slab goes on in the next one.
    """
    at = 0
    while at < len(data):
        end = min(at + SLAB_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~_IN_WORD[data[at:end]])
            text_end = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            best = max(at + int(gaps[-1]) + 1 if len(gaps) else 0, text_end)
            end = best if best > at else end
        yield at, end
        at = end


def _join_pieces(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray,
                 hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the unmixed hashes of a long word's later pieces to its first one, whatever its length."""
    later = np.flatnonzero((starts > 0) & _IN_WORD[data[starts - 1]])
    later = later[offsets[np.searchsorted(offsets, starts[later])] != starts[later]]
    if not len(later):
        return starts, hashes
    first = np.ones(len(starts), dtype=bool)
    first[later] = False
    heads = np.maximum.accumulate(np.where(first, np.arange(len(starts)), 0))[later]
    steps = [pow(_BASE, distance, 1 << 64) for distance in (starts[later] - starts[heads]).tolist()]
    np.add.at(hashes, heads, hashes[later] * np.array(steps, dtype=np.uint64))
    return starts[first], hashes[first]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, n + 1 offsets of the texts' words)."""
    data, offsets = utf8_view(texts)
    starts, hashes = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
    for lo, hi in _slabs(data, offsets):
        inner = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        found, values = _slab_hashes(data[lo:hi], np.unique(inner))
        starts.append(found + lo)
        hashes.append(values)
    places, values = _join_pieces(data, offsets, np.concatenate(starts), np.concatenate(hashes))
    return mix(values), np.searchsorted(places, offsets)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct hashes of every text's runs of `size` words, n + 1 offsets).

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    weights = _powers(0xD6E8FEB86659FD93, size + 1)[1:]
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        runs += padded[k:k + len(words)] * weights[k]
    runs = mix(runs)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        lo, hi = offsets[row], offsets[row + 1]
        whole = (words[lo:hi] * weights[:hi - lo]).sum(dtype=np.uint64, keepdims=True)
        runs[lo] = mix(whole + np.uint64(hi - lo))[0]
    wanted = np.minimum(counts, np.maximum(counts - size + 1, 1))
    keep = np.zeros(len(words), dtype=bool)
    for lo, n in zip(offsets[:-1].tolist(), wanted.tolist()):
        if n:
            part = runs[lo:lo + n]
            part.sort()
            keep[lo] = True
            np.not_equal(part[1:], part[:-1], out=keep[lo + 1:lo + n])
    return runs[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]

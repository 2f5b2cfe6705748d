"""Words of many texts at once, as arrays over their UTF-8 bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes read as one number, and the mask that keeps the first n of them.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_LONG_WORD = 512


class Texts(NamedTuple):
    """UTF-8 bytes of several texts one after another, and where each begins; 8 zero bytes follow."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of all words, a 64-bit hash of each, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def parts(column: pa.Array, most_bytes: int = 4_000_000) -> Iterator[tuple[int, Texts]]:
    """Split a text column into runs of rows of limited bytes; gives each run's first row.

    A null counts as empty. A text over the limit is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        piece = every[bounds[row] : bounds[stop]]
        yield row, Texts(np.concatenate([piece, np.zeros(8, np.uint8)]), bounds[row : stop + 1] - bounds[row])
        row = stop


def split_words(texts: Texts) -> Words:
    """Words are the longest runs of bytes other than the six ASCII white-space characters."""
    data, offsets = texts
    size = int(offsets[-1])
    letter = ~SPACE[data[:size]]
    opens, closes = letter.copy(), letter.copy()
    opens[1:] &= ~letter[:-1]
    closes[:-1] &= ~letter[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens[filled] = letter[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    closes[last] = letter[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, hash_ranges(data, start, end), np.searchsorted(start, offsets))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes. ``data`` has 8 bytes to spare."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    length = end - start
    result = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    long = np.flatnonzero(length > _LONG_WORD)
    for i in long:
        digest = hashlib.blake2b(data[start[i] : end[i]], digest_size=8).digest()
        result[i] = int.from_bytes(digest, "little")
    active = np.flatnonzero(length <= _LONG_WORD) if len(long) else np.arange(len(start))
    done = 0
    while len(active):
        left = length[active] - done
        value = eights[start[active] + done] & _KEEP[np.minimum(left, 8)]
        result[active] = mix(result[active] ^ value) + np.uint64(done + 1)
        done += 8
        active = active[left > 8]
    return result


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``width`` words that begin at each word, and whether they lie in one text."""
    n = len(words.hash)
    total = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        total[: n - k] = mix(total[: n - k] * np.uint64(3) + words.hash[k:])
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    return total, room >= width


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values in each range between neighbouring bounds."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return running[bounds[1:]] - running[bounds[:-1]]

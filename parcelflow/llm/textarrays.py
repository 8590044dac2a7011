"""Words, word hashes and word windows of many texts at once, as numpy arrays.

The operators that work on words run inside ``mapInArrow``. They read the UTF-8 bytes of a batch
where Arrow keeps them, so no Python string is made per word. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together; a longer text is handled alone.
CHUNK_BYTES = 1 << 21

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_FACTOR = np.uint64(0xD6E8FEB86659FD93)

#: Bytes of words that end at a space or at one of the characters 0x09 to 0x0D.
SPACED = ~np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Bytes of words made of ASCII letters, ASCII digits and all characters beyond ASCII.
ALPHANUMERIC = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)


class Texts(NamedTuple):
    """Some texts of a batch: the first one's row, their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte ranges, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column in pieces of at most ``limit`` bytes; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        low, high = offsets[first], offsets[last]
        yield Texts(first, data[low:high], offsets[first : last + 1] - low)
        first = last


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _LOWER[data]


def find_words(texts: Texts, kept: np.ndarray = SPACED) -> Words:
    """Longest runs of ``kept`` bytes within each text."""
    size = len(texts.data)
    inside = np.zeros(size + 1, bool)
    inside[:size] = kept[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = texts.offsets[1:-1]
    begins[bounds] = inside[bounds]
    starts = np.flatnonzero(begins)
    stops = np.zeros(size + 1, bool)
    stops[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    return Words(starts, np.flatnonzero(stops), np.searchsorted(starts, texts.offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(factor: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range; ranges are ascending, not empty and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    at = place + np.repeat(starts, lengths)
    values = (data[at].astype(np.uint64) + np.uint64(1)) * powers(_FACTOR, int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, also across texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= _WINDOW_FACTOR
        total += hashes[k : k + n]
    return mixed(total + np.uint64(width))


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """For each text the ascending distinct hashes of its windows of ``width`` words, A-Z lowered.

    A text of fewer words has its whole sequence as its only window, one without words has none.
    """
    words = find_words(texts)
    hashes = range_hashes(lowered(texts.data), words.starts, words.ends)
    windows = window_hashes(hashes, width)
    bounds = words.of_text.tolist()
    out = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a >= width:
            own = np.sort(windows[a : b - width + 1])
            distinct = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=distinct[1:])
            out.append(own[distinct])
        else:
            out.append(window_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return out

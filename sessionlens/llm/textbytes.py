"""Arrow string columns as plain byte arrays, for numpy code that works on whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each starts (one more than texts).

    A null counts as an empty text. No bytes are copied unless there are nulls.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    first = column.offset
    starts = np.frombuffer(offsets, kind)[first : first + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def in_slices(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`utf8` of consecutive runs of whole texts, each run about ``most_bytes`` or one text.

    Numpy code needs many bytes of memory per byte of text; slices bound that
    by the longest text instead of the Arrow batch.
    """
    data, offsets = utf8(column)
    low, count = 0, len(offsets) - 1
    while low < count:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most_bytes, "right")) - 1)
        yield data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


#: ASCII white space, which separates words.
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: A random number for each byte, the same for A-Z and a-z.
_BYTE = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its 64-bit hash; A-Z count as a-z.

    Words are runs of anything but ASCII white space and end with their text. All
    hashes come from one running sum over the bytes, weighted by powers of an odd
    number, whose inverse takes a word's position out again.
    """
    solid = ~_BLANK[data]
    edge = np.diff(solid, prepend=False).astype(bool)
    inner = offsets[1:-1]
    edge[inner[inner < len(data)]] = True
    starts = np.flatnonzero(edge & solid)
    stop = np.flatnonzero(np.append(edge, True))
    ends = stop[np.searchsorted(stop, starts, "right")]
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * np.cumprod(powers)[:-1], out=sums[1:])
    powers[1:] = _UNBASE
    hashes = (sums[ends] - sums[starts]) * np.cumprod(powers)[starts]
    return starts, mixed(hashes + (ends - starts).astype(np.uint64))


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text, as sorted hashes, and where each text's start.

    A text with fewer words has all of them as its one shingle; without words it has none.
    """
    starts, word = words(data, offsets)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    number = np.where(count > size, count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), number)
    at = np.arange(len(text)) + np.repeat(first[:-1] - np.cumsum(number) + number, number)
    hashes = np.zeros(len(text), np.uint64)
    word = np.append(word, np.zeros(size, np.uint64))
    for step in range(size):
        inside = at + step < first[1:][text]
        hashes = hashes * np.uint64(_BASE) + np.where(inside, word[at + step], np.uint64(0))
    hashes = mixed(hashes)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))

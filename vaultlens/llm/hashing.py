"""Vectorised hashes of every window in a batch of texts.

A batch is one array of UTF-8 bytes plus the offset of each text. All
functions work on the whole batch at once, so thousands of short texts cost
no more calls than one long one. Windows are hashed by doubling: the hash of
2n units joins the hashes of two neighbouring runs of n units.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def batch_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and its len + 1 offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, values = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or values is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(values, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def text_groups(texts: pa.Array, most_bytes: int = 1 << 21):
    """Neighbouring texts in slices of about `most_bytes`; a longer text comes alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets = batch_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of `length` units; empty if there are fewer units."""
    count = len(units) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    hashes, size = units.astype(np.uint64), 1
    while size < length:
        shift = min(size, length - size)
        hashes = mix(hashes[: len(hashes) - shift] * _STEP + (hashes[shift:] ^ np.uint64(size)))
        size += shift
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values; empty if there are fewer values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size < width:
        shift = min(size, width - size)
        values = np.minimum(values[: len(values) - shift], values[shift:])
        size += shift
    return values


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words (runs without white space) of a batch.

    A word never crosses from one text into the next.
    """
    inside = ~SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _BYTE_VALUES[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Which values are the smallest of some run of `width` neighbours."""
    least = sliding_minimum(hashes, width)
    if not len(least):
        return np.zeros(len(hashes), dtype=bool)
    edge = np.zeros(width - 1, dtype=np.uint64)
    # The largest of the minima around a value is the value itself if it is one of them.
    return ~sliding_minimum(~np.concatenate([edge, least, edge]), width) == hashes


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The given words, each followed by one space, and where each one begins."""
    lengths = ends - starts
    begins = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), 32, dtype=np.uint8)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    place = np.arange(int(lengths.sum()))
    joined[place + np.repeat(np.arange(len(lengths)), lengths)] = data[place + shift]
    return joined.tobytes(), begins

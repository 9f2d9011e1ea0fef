"""Words of whole batches of UTF-8 texts, found and hashed with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; one longer text makes a longer block.
BLOCK_BYTES = 1 << 18


def plain_words() -> np.ndarray:
    """Byte table for words of letters, digits and non-ASCII characters, A-Z lower-cased; 0 separates words."""
    table = np.zeros(256, np.uint8)
    for keep in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
        table[keep.start : keep.stop] = np.arange(keep.start, keep.stop)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


def raw_texts(column: pa.Array) -> pa.Array:
    """The UTF-8 bytes of a string column, null as empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows that fill about ``limit`` bytes: (first row, bounds of each text, bytes)."""
    texts = raw_texts(column)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        last = min(last, first + 4096, len(texts))
        yield first, ends[first : last + 1] - ends[first], data[ends[first] : ends[last]]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Masks that keep the first 0 to 8 bytes of a little-endian 64-bit integer.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0xD6E8FEB86659FD93)


def hashed_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, row) of each word, in order. ``table`` maps bytes, 0 for separators.

    A word's hash depends on its own bytes alone, which are read eight at a time.
    """
    seen = np.zeros(len(data) + 8, np.uint8)
    np.take(table, data, out=seen[: len(data)])
    inside = seen[: len(data) + 1] != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.append(0, edges)
    # A word also ends where its text does, with no separator before the next text.
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(data) + 1, "<u8", seen, strides=(1,))
    hashes = (eights[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]) * _ODD
    longer = np.flatnonzero(lengths > 8)
    at = 8
    while len(longer):
        rest = eights[starts[longer] + at] & _FIRST_BYTES[np.minimum(lengths[longer] - at, 8)]
        hashes[longer] = (mix(hashes[longer]) + rest) * _ODD
        at += 8
        longer = longer[lengths[longer] > at]
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds)))
    return mix(hashes), starts, rows

"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes that are not separators; it never spans two
documents. Hashing a column at a time keeps Python out of the per-word path:
every step is one NumPy pass over the column's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; bounds the temporary arrays (about 40 bytes each).
CHUNK_BYTES = 4 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C15 | 3
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 3


class Words(NamedTuple):
    """Words of a run of documents: hash, byte range in ``data``, and each document's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per document, plus the total
    data: np.ndarray


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


_WHITE = separator_table(WHITE_SPACE)
#: Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into slices of about ``max_bytes``; a longer text gets a slice of its own."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    begin, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and held + size > max_bytes:
            yield begin, texts.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < len(texts):
        yield begin, texts.slice(begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each document's byte offsets; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = _WHITE) -> Words:
    """Every word of every document of ``texts``, in order, with its hash."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return Words(empty.astype(np.uint64), empty, empty, np.zeros(len(texts) + 1, np.int64), data)
    inside = ~separators[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:n]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), starts, ends, first, data)
    return Words(span_hashes(data, starts, ends), starts, ends, first, data)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every span; no span may be empty."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    values = _BYTE_VALUE[data[place + np.repeat(starts, lengths)]] * powers(_BYTE_BASE, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, begins))


def window_hashes(hashes: np.ndarray, width: int, base: int = _WORD_BASE) -> np.ndarray:
    """Hash of the ``width`` words from each position; positions too near the end are left out.

    Windows may run across documents: callers keep the positions they want
    (``window_starts``).
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(base, width)):
        out += hashes[k: k + n] * factor
    return mix(out)


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window of ``width`` words fits inside its document, and that document's index."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    docs = np.repeat(np.arange(len(counts)), counts)
    begins = np.concatenate(([0], np.cumsum(counts)[:-1])) if len(counts) else counts
    return np.arange(int(counts.sum())) - np.repeat(begins, counts) + first[:-1][docs], docs

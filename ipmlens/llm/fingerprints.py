"""SimHash fingerprints of whole texts.

A text's 4-word shingles each vote on 64 bits with their hash; a bit of the
fingerprint is set when over half of the shingles set it. Texts that share
most shingles get fingerprints that differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.llm.words import split_words, text_slices

SHINGLE_WORDS = 4
HASH_SEED = 42

_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A"): ord("Z") + 1] += 32
#: Row b holds the eight bits of byte b, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)


def _shingle_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(text[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())),
                       np.uint64, len(starts))


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of every text of a column; zero for a text without words."""
    words = split_words(texts)
    docs = len(texts)
    if len(words.starts) == 0:
        return np.zeros(docs, np.uint64)
    # The words again, lower-cased, each followed by one space.
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes)
    begins = ends - sizes
    source = np.arange(ends[-1]) + np.repeat(words.starts - begins, sizes)
    joined = _UPPER[words.data[np.minimum(source, len(words.data) - 1)]]
    joined[ends - 1] = 0x20
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    doc = np.repeat(np.arange(docs), shingles)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[:-1][doc]
    last = np.minimum(at + shingle_words, words.first[1:][doc]) - 1
    hashes = _shingle_hashes(joined.tobytes(), begins[at], ends[last] - 1)
    # Count each document's bytes by position, then turn byte counts into bit counts.
    cell = (doc[:, None] * 8 + np.arange(8)) * 256 + hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    votes = np.bincount(cell.ravel(), minlength=docs * 2048).reshape(docs, 8, 256) @ _BITS
    bits = votes.reshape(docs, 64) * 2 > shingles[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in text_slices(batch.column(1), 1 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, len(texts)), pa.array(simhash(texts, shingle_words).view(np.int64))],
                names=["doc_id", "bits"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint ``bits`` (a signed long), one row per input row.

    Null and empty texts get fingerprint zero; a null id is kept.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, bits long")

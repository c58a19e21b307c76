"""Digests of long texts that arrive in parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, length = None, None, 0
    for batch in batches:
        ended = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or key != current:
                if digest is not None:
                    ended.append((current, digest.hexdigest(), length))
                current, digest, length = key, hashlib.sha256(), 0
            digest.update((text or "").encode())
            length += len(text or "")
        yield _rows(ended)
    if digest is not None:
        yield _rows([(current, digest.hexdigest(), length)])


def _rows(ended: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*ended)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64()))],
                                      names=["key", "sha256", "chars"])


def joined_digest(parts: DataFrame, key: str, order: str, text: str) -> DataFrame:
    """SHA-256 (``sha256``) and length (``chars``) of each key's texts, joined in order.

    The parts of a key pass through one task one after the other and are never held together, so a
    text may be of any length. A null text is empty.
    """
    sorted_parts = parts.select(F.col(key).cast("long").alias("key"), F.col(order).alias("place"), F.col(text).alias("text")
                                ).repartition("key").sortWithinPartitions("key", "place")
    return sorted_parts.select("key", "text").mapInArrow(_stream, "key long, sha256 string, chars long").withColumnRenamed(
        "key", key)

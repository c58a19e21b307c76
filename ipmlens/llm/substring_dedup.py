"""Remove long word passages that an earlier document already has.

A passage is a window of ``WINDOW`` consecutive words. A word goes when some
window over it has a word sequence that also starts in a document with a
smaller id. Windows are judged on the input, never on what is left.

Hashing every window of every document would shuffle one key per word. Difference-cover
anchors avoid that: only positions whose remainder modulo ``PERIOD`` is in
``COVER`` are hashed, over ``ANCHOR`` words. Every difference modulo the period
is a difference of two cover positions, so two equal windows always share an
anchor at the same offset, wherever they start. Anchors that two documents
share are then extended to the full windows around them, and only those are
compared.

Both comparisons send packed arrays of keys rather than a row per word. Each
task first settles what its own documents decide and passes on one entry per
key, so a passage that a third of the corpus repeats costs a few bytes per
task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.llm.words import mix, split_words, text_slices, window_hashes, window_starts

WINDOW = 13
PERIOD = 7
#: 0, 1 and 3 have every remainder modulo 7 as a difference.
COVER = (0, 1, 3)
#: An aligned anchor starts at most PERIOD - 1 words into a window and must end inside it.
ANCHOR = WINDOW - PERIOD + 1

#: Bytes of text whose keys share a bucket. More text makes more buckets, not larger ones.
BUCKET_BYTES = 64 << 20

_BUCKET_BASE = 0xD6E8FEB86659FD93

_PACKED = "bucket int, settled boolean, keys binary, docs binary, places binary"
_MARKS = "home int, docs binary, places binary"


def _planes(values: np.ndarray) -> bytes:
    """Differences of a sorted-ish column, byte plane by byte plane: mostly zeros, so it compresses well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(raw: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(raw, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def _decide(keys: np.ndarray, docs: np.ndarray, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which entries another document settles, and which must still meet other tasks' entries.

    With ``keep_first`` an entry is settled when a smaller document has its
    key, else when any other document has it.
    """
    if len(keys) == 0:
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.argsort(keys, kind="stable")
    ranked, by_doc = keys[order], docs[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    begins = np.flatnonzero(fresh)
    group = np.cumsum(fresh) - 1
    low = np.minimum.reduceat(by_doc, begins)[group]
    if keep_first:
        hit = by_doc != low
        open_ = ~hit
    else:
        hit = np.maximum.reduceat(by_doc, begins)[group] != low
        open_ = ~hit | fresh
    settled, pending = np.empty(len(keys), bool), np.empty(len(keys), bool)
    settled[order], pending[order] = hit, open_
    return settled, pending


def _pack(keys: np.ndarray, spread: np.ndarray, docs: np.ndarray, places: np.ndarray,
          buckets: int, keep_first: bool) -> pa.RecordBatch:
    settled, pending = _decide(keys, docs, keep_first)
    rows = []
    if settled.any():
        own = docs[settled]
        rows.append((int(own[0] % buckets), True, b"", _planes(own), _planes(places[settled])))
    keys, docs, places, bucket = (x[pending] for x in (keys, docs, places, spread % np.uint64(buckets)))
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        part = order[cuts[b]: cuts[b + 1]]
        rows.append((b, False, keys[part].tobytes(), _planes(docs[part]), _planes(places[part])))
    columns = list(zip(*rows)) or [[]] * 5
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["bucket", "settled", "keys", "docs", "places"])


def _anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch.column(0), dtype=np.int64)
        for begin, texts in text_slices(batch.column(1)):
            words = split_words(texts)
            at, doc = window_starts(words.first, ANCHOR)
            place = at - words.first[doc]
            chosen = np.isin(place % PERIOD, COVER)
            at, doc, place = at[chosen], doc[chosen], place[chosen]
            keys = window_hashes(words.hashes, ANCHOR)[at] if len(at) else np.zeros(0, np.uint64)
            yield _pack(keys, mix(keys + np.uint64(1)), ids[begin + doc], place.astype(np.int32), buckets, False)


def _windows(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Full windows around each document's shared anchors."""
    for batch in batches:
        batch = batch.filter(batch.column(2).is_valid())
        ids = np.asarray(batch.column(0), dtype=np.int64)
        for begin, texts in text_slices(batch.column(1)):
            words = split_words(texts)
            anchors = batch.column(2).slice(begin, len(texts))
            per_doc = np.asarray(pc.list_value_length(anchors))
            doc = np.repeat(np.arange(len(texts)), per_doc)
            place = np.asarray(anchors.flatten(), dtype=np.int64)
            wanted = np.zeros(len(words.hashes) + 1, bool)
            for back in range(PERIOD):
                ok = place >= back
                at = words.first[doc[ok]] + place[ok] - back
                wanted[at[at < words.first[doc[ok] + 1]]] = True
            at, doc = window_starts(words.first, WINDOW)
            chosen = wanted[at]
            at, doc = at[chosen], doc[chosen]
            if len(at) == 0:
                continue
            # Two independent hashes: one is the key, the other picks the bucket, so
            # equal entries agree in both.
            keys = window_hashes(words.hashes, WINDOW)[at]
            spread = window_hashes(words.hashes, WINDOW, _BUCKET_BASE)[at]
            yield _pack(keys, spread, ids[begin + doc], (at - words.first[doc]).astype(np.int32), buckets, True)


def _meet(table: pa.Table, buckets: int, keep_first: bool) -> pa.Table:
    """Settle the entries of one bucket and send their places home, to the bucket of their document."""
    docs, places = [], []
    keys, open_docs, open_places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for row in table.select(["settled", "keys", "docs", "places"]).to_pylist():
        by_doc, by_place = _from_planes(row["docs"], np.int64), _from_planes(row["places"], np.int32)
        if row["settled"]:
            docs.append(by_doc)
            places.append(by_place)
        else:
            keys.append(np.frombuffer(row["keys"], np.uint64))
            open_docs.append(by_doc)
            open_places.append(by_place)
    open_docs, open_places = np.concatenate(open_docs), np.concatenate(open_places)
    settled, _ = _decide(np.concatenate(keys), open_docs, keep_first)
    doc = np.concatenate([*docs, open_docs[settled]])
    place = np.concatenate([*places, open_places[settled]])
    home = (mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((place, doc, home))
    homes, begins = np.unique(home[order], return_index=True)
    parts = np.split(order, begins[1:])
    return pa.table({
        "home": pa.array(homes, pa.int32()),
        "docs": pa.array([_planes(doc[part]) for part in parts if len(part)], pa.binary()),
        "places": pa.array([_planes(place[part]) for part in parts if len(part)], pa.binary())})


def _gather(table: pa.Table) -> pa.Table:
    """All places of the documents of one home bucket, a row per document."""
    doc = np.concatenate([_from_planes(x, np.int64) for x in table["docs"].to_pylist()])
    place = np.concatenate([_from_planes(x, np.int32) for x in table["places"].to_pylist()])
    order = np.argsort(doc, kind="stable")
    ids, begins = np.unique(doc[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(doc)), pa.int32()), pa.array(place[order]))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "places": lists})


def _exchange(entries: DataFrame, buckets: int, keep_first: bool) -> DataFrame:
    """Places per document that other documents settle."""
    marks = entries.groupBy("bucket").applyInArrow(lambda bucket: _meet(bucket, buckets, keep_first), _MARKS)
    return marks.groupBy("home").applyInArrow(lambda home: _gather(home), "doc_id long, places array<int>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words under each document's repeated windows."""
    for batch in batches:
        for begin, texts in text_slices(batch.column(1)):
            words = split_words(texts)
            n = len(words.hashes)
            windows = batch.column(2).slice(begin, len(texts)).fill_null([])
            doc = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(windows)))
            at = words.first[doc] + np.asarray(windows.flatten(), dtype=np.int64)
            fits = at + WINDOW <= words.first[doc + 1]
            change = np.zeros(n + 1, np.int64)
            at = np.unique(at[fits])
            change[at] += 1
            np.subtract.at(change, at + WINDOW, 1)
            kept = np.flatnonzero(np.cumsum(change)[:n] == 0)
            totals = np.diff(words.first)
            left = np.searchsorted(kept, words.first)
            counts = np.diff(left)
            # Copy each kept word and the separator before it, except before a document's first.
            gap = np.ones(len(kept), np.int64)
            gap[left[:-1][counts > 0]] = 0
            sizes = words.ends[kept] - words.starts[kept] + gap
            ends = np.concatenate(([0], np.cumsum(sizes)))
            source = np.arange(ends[-1]) + np.repeat(words.starts[kept] - gap - ends[:-1], sizes)
            out = words.data[source] if len(source) else np.zeros(0, np.uint8)
            out[ends[:-1][gap == 1]] = 0x20
            text = pa.Array.from_buffers(pa.large_string(), len(texts), [
                None, pa.py_buffer(ends[left].astype(np.int64)), pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, len(texts)), pa.array(totals, pa.int64()),
                 pa.array(totals - counts, pa.int64()), text.cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])


def bucket_count(texts: DataFrame) -> int:
    """Buckets for a table with a column ``text``: one per ``BUCKET_BYTES``, and at least one per shuffle partition."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             buckets: int | None = None) -> DataFrame:
    """Each document without the passages that a document with a smaller id has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words
    left, joined by one space), one row per input row. Other columns of
    ``docs`` are not read.

    A null or empty text has no words. A row without an id keeps all its words
    and removes none elsewhere. Rows that share an id are one document: their
    equal passages stay, and a place removed in one is removed in all.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = buckets or bucket_count(texts)
    known = texts.where(F.col("doc_id").isNotNull())
    shared = _exchange(known.mapInArrow(partial(_anchors, buckets=buckets), _PACKED), buckets, keep_first=False)
    # Both joins keep every document, so Spark shuffles the texts once and uses that twice.
    around = texts.join(shared, "doc_id", "left").select("doc_id", "text", "places")
    repeated = _exchange(around.mapInArrow(partial(_windows, buckets=buckets), _PACKED), buckets, keep_first=True)
    return texts.join(repeated, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string")


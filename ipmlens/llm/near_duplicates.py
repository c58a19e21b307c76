"""Near-duplicate documents by SimHash, found through a byte-position index.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at
most that many of their eight bytes, so they share at least ``8 - max_bits``
bytes at the same position. The index lists fingerprints by what they hold at
given positions; for the pairs that meet in a list the shared positional bytes
are tallied, pairs below the guaranteed minimum are dropped, and the rest are
verified by counting the bits that differ.

A list for a single byte would hold one in 256 of all fingerprints, so its
pairs would grow with the square of the corpus. The index therefore uses several
positions at once: a family of position sets, one less than the minimum wide,
of which every possible set of shared positions contains at least one.

Copies share a fingerprint and enter the index once. Inside a list, a document
already reached through another is not compared again, so a large group
of near copies gives a few links each, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipmlens.llm.components import connected_components, join_split
from ipmlens.llm.fingerprints import SHINGLE_WORDS, fingerprints

BYTES = 8
MAX_BITS = 4


def index_positions(min_shared: int) -> list[tuple[int, ...]]:
    """Position sets such that any ``min_shared`` shared positions contain one of them."""
    width = max(1, min_shared - 1)
    open_ = set(combinations(range(BYTES), min_shared))
    chosen = []
    while open_:
        best = max(combinations(range(BYTES), width), key=lambda c: sum(set(c) <= set(o) for o in open_))
        chosen.append(best)
        open_ = {o for o in open_ if not set(best) <= set(o)}
    return chosen


def _list_key(number: int, positions: tuple[int, ...]) -> Column:
    mask = sum(0xFF << (8 * p) for p in positions)
    return F.xxhash64(F.lit(number), F.col("bits").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))


def _links_in_list(bits: np.ndarray, min_shared: int, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links that join everything in one index list that is linked at all."""
    rest, found = bits, []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            differ = rest ^ one
            tally = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            close = tally >= min_shared
            close[close] = np.bitwise_count(differ[close]) <= max_bits
            if close.any():
                found.append((one, rest[close]))
                queue.extend(rest[close])
                rest = rest[~close]
    return found


def _links(batches: Iterator[pa.RecordBatch], min_shared: int, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of every index list of a partition sorted by list."""
    held_key, held_bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links_of(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for k in np.flatnonzero(np.diff(cuts) > 1).tolist():
            for one, others in _links_in_list(bits[cuts[k]: cuts[k + 1]], min_shared, max_bits):
                left.append(np.full(len(others), one))
                right.append(others)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate((held_key, np.asarray(batch.column(0))))
        bits = np.concatenate((held_bits, np.asarray(batch.column(1)).view(np.uint64)))
        if len(keys) == 0:
            continue
        full = np.searchsorted(keys, keys[-1])  # the last list may go on in the next batch
        held_key, held_bits = keys[full:], bits[full:]
        if full:
            yield links_of(keys[:full], bits[:full])
    if len(held_key):
        yield links_of(held_key, held_bits)


def fingerprint_links(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``bits`` has one column of distinct fingerprints. Every pair that close is
    connected, though not always by a link of its own.
    """
    min_shared = BYTES - max_bits
    if min_shared < 1:
        raise ValueError("max_bits must be below 8: farther pairs need not share any byte")
    keys = [_list_key(i, p) for i, p in enumerate(index_positions(min_shared))]
    postings = bits.select(F.explode(F.array(*keys)).alias("list"), "bits")
    return postings.repartition("list").sortWithinPartitions("list").mapInArrow(
        partial(_links, min_shared=min_shared, max_bits=max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are in one group when a chain of fingerprints, each at most
    ``max_bits`` bits from the next, connects them. ``component_id`` is the
    group's smallest id; a document alone has its own.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows that share an id are kept. A row without an id joins its group, whose
    id comes from the others; with none, ``component_id`` is null.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(classes.select("bits"), max_bits))
    members = roots.union(roots.select("root", "root").distinct()).toDF("bits", "root")
    rooted = classes.join(members, "bits", "left").select("bits", "first_id", "root")
    linked = rooted.where("root is not null")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    alone = rooted.where("root is null").select("bits", F.col("first_id").alias("component_id"))
    groups = alone.union(join_split(linked, lowest, "root").select("bits", "component_id"))
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group, the one with the smallest id.

    All columns stay. Rows without an id are kept, since nothing can name
    them as the copy to drop. Rows that share an id but not their text are judged one by one.
    """
    groups = near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, max_bits)
    is_copy = F.col("doc_id") != F.col("component_id")
    ids = groups.groupBy("doc_id").agg(F.bool_or(is_copy).alias("copy"), F.bool_and(is_copy).alias("all_copies")).where(
        "copy").select(F.col("doc_id").alias(id_col), "all_copies")
    mixed = ids.where("not all_copies").select(id_col).checkpoint()
    kept = docs.join(ids.select(id_col), id_col, "left_anti").select(*docs.columns)
    if mixed.isEmpty():
        return kept
    # Ids with a copy and a first text: the rows' own fingerprints tell which is which.
    shared = docs.join(mixed, id_col, "left_semi").select(*docs.columns).withColumn("_key", F.xxhash64(text_col))
    prints = fingerprints(shared, "_key", text_col, shingle_words).distinct().select(
        F.col("doc_id").alias("_key"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("_fingerprint"))
    first = groups.where(~is_copy).select(F.col("doc_id").alias(id_col), F.col("fingerprint").alias("_fingerprint")).distinct()
    return kept.unionByName(shared.join(prints, "_key").join(first, [id_col, "_fingerprint"], "left_semi").select(*docs.columns))

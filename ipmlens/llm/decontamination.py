"""Find documents that contain benchmark items, reordered passages included.

Documents and items are joined on shared seeds, runs of ``MIN_MATCH`` tokens with
equal Karp-Rabin hashes. Each pair is then tiled greedily: the longest run
of equal tokens is marked on both sides, then the longest run left, and so on, so no token counts
twice and the order of the passages does not matter. A document holds an item
when the tiles cover ``MIN_COVERAGE`` of the item's tokens. An item shorter than a seed is found
where all its tokens stand in a row.

Tokens are lower-cased and free of punctuation, so layout does not hide a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.llm.words import PUNCTUATION, Words, split_words, text_slices, window_hashes, window_starts

MIN_MATCH = 5
MIN_COVERAGE = 0.7
#: Benchmark items sent to the tasks at once.
ITEM_BLOCK = 20_000


class Seeds(NamedTuple):
    """Every seed of a block of items, sorted by hash, with its item and place."""

    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    size: np.ndarray  # tokens of each item
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: whole items shorter than a seed, as hash and item


def _tokens(texts: pa.Array):
    return split_words(pc.utf8_lower(texts.cast(pa.string())), PUNCTUATION)


def item_seeds(items: pa.Array, min_match: int = MIN_MATCH) -> Seeds:
    words = _tokens(items)
    at, item = window_starts(words.first, min_match)
    hashes = window_hashes(words.hashes, min_match)[at] if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(hashes, kind="stable")
    size, short = np.diff(words.first), {}
    for width in range(1, min_match):
        items_so_long = np.flatnonzero(size == width)
        if len(items_so_long):
            whole = window_hashes(words.hashes, width)[words.first[items_so_long]]
            ranked = np.argsort(whole, kind="stable")
            short[width] = whole[ranked], items_so_long[ranked]
    return Seeds(hashes[order], item[order], (at - words.first[item])[order], size, short)


def tiled_tokens(left: np.ndarray, right: np.ndarray, min_match: int = MIN_MATCH) -> int:
    """Tokens that greedy string tiling marks, given the places of all shared seeds on both sides."""
    order = np.lexsort((left, right - left))
    left, right = left[order], right[order]
    new = np.ones(len(left), bool)
    new[1:] = (np.diff(left) != 1) | (np.diff(right) != 1)
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(left))) + min_match - 1
    runs = [(-n, a, b) for n, a, b in zip(sizes.tolist(), left[begins].tolist(), right[begins].tolist())]
    heapify(runs)
    used_left: set[int] = set()
    used_right: set[int] = set()
    while runs:
        size, a, b = heappop(runs)
        free = [a + k not in used_left and b + k not in used_right for k in range(-size)]
        if all(free):
            used_left.update(range(a, a - size))
            used_right.update(range(b, b - size))
            continue
        # Longer tiles took part of this run; what is left of it queues again.
        begin = None
        for k, ok in enumerate([*free, False]):
            if ok and begin is None:
                begin = k
            elif not ok and begin is not None:
                if k - begin >= min_match:
                    heappush(runs, (begin - k, a + begin, b + begin))
                begin = None
    return len(used_left)


def _equal(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of an entry of ``hashes`` and an equal one of the sorted ``known``."""
    low = np.searchsorted(known, hashes)
    hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == hashes)
    low = low[hit]
    count = np.searchsorted(known, hashes[hit], side="right") - low
    return np.repeat(hit, count), np.arange(int(count.sum())) + np.repeat(low - (np.cumsum(count) - count), count)


def _match(texts: pa.Array, seeds: Seeds, min_match: int, min_coverage: float) -> list[tuple[int, int, float]]:
    """Text, item and coverage of every pair that reaches ``min_coverage``."""
    words = _tokens(texts)
    whole = set()
    for width, (known, items) in seeds.short.items():
        at, doc = window_starts(words.first, width)
        if len(at):
            hit, item = _equal(window_hashes(words.hashes, width)[at], known)
            whole.update(zip(doc[hit].tolist(), items[item].tolist()))
    return [(text, item, 1.0) for text, item in sorted(whole)] + _tiled(words, seeds, min_match, min_coverage)


def _tiled(words: Words, seeds: Seeds, min_match: int, min_coverage: float) -> list[tuple[int, int, float]]:
    """The pairs whose shared seeds, tiled, reach ``min_coverage``."""
    at, doc = window_starts(words.first, min_match)
    if len(at) == 0 or len(seeds.hashes) == 0:
        return []
    hit, seed = _equal(window_hashes(words.hashes, min_match)[at], seeds.hashes)
    item, left = seeds.item[seed], seeds.place[seed]
    text, right = doc[hit], at[hit] - words.first[doc[hit]]
    order = np.lexsort((item, text))
    text, item, left, right = text[order], item[order], left[order], right[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0)
    cuts = np.append(np.flatnonzero(new), len(text))
    found = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        size = seeds.size[item[a]]
        # A seed marks at most min_match tokens of its own: too few seeds cannot reach the coverage.
        if len(np.unique(left[a:b])) * min_match >= min_coverage * size:
            coverage = tiled_tokens(left[a:b], right[a:b], min_match) / size
            if coverage >= min_coverage:
                found.append((int(text[a]), int(item[a]), float(coverage)))
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                       min_coverage: float = MIN_COVERAGE, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Pairs ``doc_id``, ``item_id``, ``coverage`` of documents and the benchmark items they hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Null and empty texts match nothing. Repeated rows give repeated pairs. A large benchmark is searched in blocks, each in one pass
    over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for shared in _item_blocks(benchmark, min_match, item_block):
        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, seeds = shared.value
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for begin, texts in text_slices(batch.column(1)):
                    rows = [(ids[begin + t], names[i], c) for t, i, c in _match(texts, seeds, min_match, min_coverage)]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))],
                            names=["doc_id", "item_id", "coverage"])

        part = docs.mapInArrow(match, "doc_id long, item_id long, coverage double")
        found = part if found is None else found.union(part)
    return found


def _item_blocks(benchmark: DataFrame, min_match: int, item_block: int) -> Iterator[Broadcast]:
    """The benchmark's item ids and seeds, in blocks of about ``item_block`` items that every task gets."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = max(1, -(-items.count() // item_block))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for b in range(blocks):
        table = items.where(number == b).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            (table.column(0).to_pylist(), item_seeds(table.column(1).combine_chunks(), min_match)))


def without_contamination(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                          min_coverage: float = MIN_COVERAGE, item_block: int = ITEM_BLOCK) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Every row is judged by its own text while it is read, so nothing is shuffled and
    rows without an id, or with one that others share, are treated like any other.
    """
    for shared in _item_blocks(benchmark, min_match, item_block):
        def drop(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for begin, texts in text_slices(batch.column("text")):
                    clean[[begin + t for t, _, _ in _match(texts, shared.value[1], min_match, min_coverage)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(drop, docs.schema)
    return docs

"""Exact top-k inner-product search over integer vectors, by MaxScore.

Every dimension is a term, a vector's value there its weight. Within a shard a term
can add at most its query weight times the shard's extreme value. Terms are ordered by
that bound: the non-essential ones are the tail whose bounds together cannot reach the
query's current k-th score. The essential terms' postings are traversed in full; what is
still competitive is then probed term by term in the tail, and dropped as soon as
it cannot catch up. Results are exact, ties included.

Queries go to the shards in blocks of bounded size, one block after another; each task
keeps k results a query over all its shards, and Spark merges those. A block's results
are written before the next block is read, so neither the driver nor an executor
ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.session import work_dir

#: Queries sent to the tasks at once.
QUERY_BLOCK = 16_384
#: Vectors searched together; the term bounds hold within such a shard.
SHARD_ROWS = 8_192
#: Tail terms probed between two checks.
PROBE_TERMS = 8

SCALE = 256


def integer_matrix(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows of a vector column and their components as ``floor(256 * x)``, a column per row.

    Null vectors and those with a null or non-finite component are left out;
    missing components count as zero, those beyond ``width`` are not looked at.
    """
    sizes = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0), dtype=np.int64)
    flat = np.asarray(pc.fill_null(pc.cast(vectors.flatten(), pa.float64()), np.nan), dtype=np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    usable = np.asarray(vectors.is_valid()).astype(bool)
    usable[row[~np.isfinite(flat)]] = False
    out = np.zeros((width or int(sizes.max(initial=0)), len(sizes)))
    inside = usable[row] & (place < len(out))
    out[place[inside], row[inside]] = np.floor(flat[inside] * SCALE)
    return np.flatnonzero(usable), out[:, usable]


def _search_shard(query: np.ndarray, shard: np.ndarray, high: np.ndarray, low: np.ndarray,
                  least: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of a shard that score ``least`` or more, with their scores."""
    bound = np.maximum(np.maximum(query * high, query * low), 0)
    order = np.argsort(-bound)
    tail = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what the terms from here on can add
    split = int(np.argmax(tail < least)) if tail[-1] < least else len(order)
    essential = order[:split]
    score = query[essential] @ shard[essential]
    alive = np.flatnonzero(score + tail[split] >= least)
    score = score[alive]
    for begin in range(split, len(order), PROBE_TERMS):
        end = min(begin + PROBE_TERMS, len(order))
        terms = order[begin: end]
        score = score + query[terms] @ shard[np.ix_(terms, alive)]
        keep = score + tail[end] >= least
        alive, score = alive[keep], score[keep]
    return alive, score


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` best-scoring rows of ``vectors`` for every row of ``queries``, its own id left out.

    Both tables have an id and a vector. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with
    fewer candidates gets them all. Rows without an id, and vectors that are null or hold
    a null or non-finite component, take no part. A query id that occurs more than once is
    asked once, with the smallest of its vectors.
    """
    pick = [F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")]
    vectors = vectors.select(*pick).where("vec_id is not null")
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    queries = queries.select(*pick).where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(
        F.min("vector").alias("vector"))
    spark = vectors.sparkSession
    folder = f"{work_dir(spark, 'top-k')}/found"
    queries = queries.checkpoint()
    blocks = max(1, -(-queries.count() // query_block))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for b in range(blocks):
        block = _query_block(queries.where(number == b))
        _search_block(vectors, block, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
        block.destroy()
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(folder)


def _query_block(queries: DataFrame) -> Broadcast:
    """Ids and integer vectors of one block of queries, for every task."""
    table = queries.toArrow()
    usable, terms = integer_matrix(table.column(1).combine_chunks())
    return queries.sparkSession.sparkContext.broadcast(
        (np.asarray(table.column(0), dtype=np.int64)[usable], np.ascontiguousarray(terms.T)))


def _search_block(vectors: DataFrame, block: Broadcast, k: int) -> DataFrame:
    """Per task, the ``k`` best rows for each query of one block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights = block.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            for begin in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(begin, SHARD_ROWS)
                rows, shard = integer_matrix(part.column(1), weights.shape[1])
                if len(rows) == 0:
                    continue
                names = np.asarray(part.column(0), dtype=np.int64)[rows]
                high, low = shard.max(axis=1), shard.min(axis=1)
                for i, own in enumerate(ids):
                    scores, held = best[i]
                    least = scores[-1] if len(scores) == k else -np.inf
                    at, score = _search_shard(weights[i], shard, high, low, least)
                    other = names[at] != own
                    scores = np.concatenate((scores, score[other]))
                    held = np.concatenate((held, names[at][other]))
                    first = np.lexsort((held, -scores))[:k]
                    best[i] = scores[first], held[first]
        counts = [len(held) for _, held in best]
        if sum(counts):
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(ids, counts),
                "vec_id": np.concatenate([held for _, held in best]),
                "score": np.concatenate([scores for scores, _ in best]).astype(np.int64)})

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")

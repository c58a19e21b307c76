"""Phrases whose words occur together more often than their parts suggest.

The search grows phrases word by word from sorted occurrence relations, as SETM does. A
relation holds the words of every document in order, and marks the places where a
frequent phrase of the current length starts. One step joins the relation with itself on
the next place of the same piece of text (both sides are sorted, so the merge is one
pass over neighbours), counts the longer phrases, keeps the frequent ones, and writes the
next relation with only those places marked.

A phrase can only be frequent when its parts are, so dropping the others early loses nothing.
That semi-join uses a bitmap of fixed size built from all frequent phrases. Where two phrases share a
bit a rare one may stay marked; the exact count of the next step then drops it.
Words are 64-bit hashes seeded by language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.llm.words import mix, separator_table, split_words, text_bytes, text_slices
from ipmlens.session import work_dir

#: Characters that end a piece of text; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
#: Bits of the frequent-phrase bitmap (8 MB), whatever the size of the corpus.
FILTER_BITS = 1 << 26
#: Bytes of a relation handled at a time, 8 for each word.
RELATION_BYTES = 8 << 20
#: Rows of counts handed to Spark at a time.
ROWS_OUT = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_ENDS_PIECE = separator_table(PIECE_ENDS)
_ENDS_WORD = separator_table(PIECE_ENDS + b" \t")
_BUCKET_BITS = 1 << 15  # bits in one of Spark's bitmap buckets


def _lowered(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case, as bytes."""
    data, offsets = text_bytes(texts)
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_LOWER[data])])


def _keyed_words(texts: pa.Array, seeds: np.ndarray):
    """Words of lower-cased texts, their keys (never 0) and the number of pieces begun before each."""
    words = split_words(_lowered(texts), _ENDS_WORD)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    keys = mix(words.hashes + seeds[doc]) | np.uint64(1)
    pieces = np.cumsum(_ENDS_PIECE[words.data])[words.starts] if len(words.starts) else words.starts
    return words, keys, pieces + doc


def _seeds(langs: pa.Array) -> np.ndarray:
    """A number for every row's language.

    It is mixed once more than a word's hash: keys add the two, and "en" in German is not "de" in English.
    """
    codes = langs.dictionary_encode()
    names = split_words(codes.dictionary.cast(pa.string()), np.zeros(256, bool))
    # An empty name has no word; it gets a seed of its own.
    values = np.full(len(codes.dictionary), 7, np.uint64)
    values[np.diff(names.first) > 0] = mix(names.hashes)
    return values[np.asarray(codes.indices)]


def _batches(columns: dict[str, pa.Array | np.ndarray]) -> Iterator[pa.RecordBatch]:
    table = pa.table(columns)
    yield from table.to_batches(max_chunksize=ROWS_OUT)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``w1``, ``lang``, ``word`` and ``n`` for the distinct words of each part of the texts."""
    for batch in batches:
        seeds = _seeds(batch.column(0))
        for begin, texts in text_slices(batch.column(1)):
            words, keys, _ = _keyed_words(texts, seeds[begin: begin + len(texts)])
            found, at, counts = np.unique(keys, return_index=True, return_counts=True)
            starts, sizes = words.starts[at], (words.ends - words.starts)[at]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            spelled = words.data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
            names = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(spelled)])
            docs = np.searchsorted(words.first, at, side="right") - 1 + begin
            yield from _batches({"w1": found.view(np.int64), "lang": batch.column(0).take(pa.array(docs)),
                                 "word": names.cast(pa.string()), "n": counts.astype(np.int64)})


def _slots(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Bit of the filter for phrases given as one array per word; ``_slot`` is the same in Spark."""
    mixed = reduce(np.bitwise_xor, [w >> np.uint64(7 * i) for i, w in enumerate(parts)])
    return mixed & np.uint64(FILTER_BITS - 1)


def _slot(length: int) -> Column:
    parts = [F.shiftrightunsigned(F.col(f"w{i + 1}"), 7 * i) for i in range(length)]
    return reduce(Column.bitwiseXOR, parts).bitwiseAND(F.lit(FILTER_BITS - 1))


def _filter(frequent: DataFrame, length: int) -> np.ndarray:
    """Bitmap of all frequent phrases: at most ``FILTER_BITS`` bits reach the driver."""
    slot = _slot(length) + 1  # Spark's bitmaps count from 1
    buckets = frequent.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in buckets:
        begin = (r.bucket - 1) * _BUCKET_BITS // 8
        out[begin: begin + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out


def _passes(bitmap: np.ndarray, parts: Sequence[np.ndarray]) -> np.ndarray:
    slots = _slots(parts)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _first_relation(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every document's frequent words in order; 0 stands for any other word and for the end of a piece."""
    for batch in batches:
        seeds = _seeds(batch.column(0))
        for begin, texts in text_slices(batch.column(1)):
            words, keys, pieces = _keyed_words(texts, seeds[begin: begin + len(texts)])
            # One free place after each piece; places after empty pieces are closed up.
            steps = np.diff(pieces, prepend=pieces[:1]) > 0
            place = np.arange(len(keys)) + np.cumsum(steps)
            line = np.zeros(place[-1] + 1 if len(place) else 0, np.uint64)
            kept = _passes(bitmap, [keys])
            line[place[kept]] = keys[kept]
            cuts = np.append(place, len(line))[words.first].astype(np.int64) * 8
            raw = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer(line)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, len(texts)), pa.array(np.diff(words.first), pa.int64()), raw.cast(pa.binary())],
                names=["lang", "n_words", "words"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relation rows in parts of about ``RELATION_BYTES``, which bounds the arrays made from them."""
    for batch in batches:
        for begin, words in text_slices(batch.column("words"), RELATION_BYTES):
            yield batch.slice(begin, len(words))


def _joined(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """All words of a relation batch, its phrases one word longer than ``length``, and where they start.

    Phrases at neighbouring places of one document overlap in all but two words.
    """
    data, offsets = text_bytes(batch.column("words"))
    words, first = np.frombuffer(data.tobytes(), np.uint64), offsets // 8
    if length == 1:
        marked = words != 0
    else:
        marked = np.frombuffer(text_bytes(batch.column("marks"))[0].tobytes(), np.bool_)
    follows = np.append(marked[1:], False)[: len(marked)]
    follows[first[1:][first[1:] > 0] - 1] = False
    at = np.flatnonzero(marked & follows)
    return words, [words[at + i] for i in range(length + 1)], at


def _phrase_counts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """How often each joined phrase occurs in a batch of the relation."""
    for batch in _slices(batches):
        _, parts, at = _joined(batch, length)
        if len(at) == 0:
            continue
        # Number the phrases exactly: each further word refines the groups of the words before it.
        group = np.zeros(len(at), np.int64)
        for part in parts:
            _, code = np.unique(part, return_inverse=True)
            _, example, group, counts = np.unique(
                group * (int(code.max()) + 1) + code, return_index=True, return_inverse=True, return_counts=True)
        yield from _batches({**{f"w{i + 1}": part[example].view(np.int64) for i, part in enumerate(parts)},
                             "n": counts.astype(np.int64)})


def _next_relation(batches: Iterator[pa.RecordBatch], length: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The relation with marks where a frequent phrase of ``length + 1`` words starts."""
    for batch in _slices(batches):
        words, parts, at = _joined(batch, length)
        marks = np.zeros(len(words), np.bool_)
        marks[at[_passes(bitmap, parts)]] = True
        offsets = text_bytes(batch.column("words"))[1] // 8
        raw = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(marks)])
        yield pa.RecordBatch.from_arrays([batch.column("words"), raw.cast(pa.binary())], names=["words", "marks"])


def _keys(begin: int, length: int) -> list[str]:
    return [f"w{begin + i}" for i in range(length)]


def _part(frequent: DataFrame, begin: int, length: int, count: str, *others: tuple[str, str]) -> DataFrame:
    """Counts of phrases of ``length`` words, renamed to join words ``begin``... of longer phrases."""
    return frequent.select(*[F.col(f"w{i + 1}").alias(f"w{begin + i}") for i in range(length)],
                           F.col("n").alias(count), *[F.col(a).alias(b) for a, b in others])


def _scored(frequent: dict[int, DataFrame], length: int, absorbed_pct: int) -> DataFrame:
    """Phrases of ``length`` words with their score, but those that mostly occur inside a longer one."""
    out = frequent[length].withColumnRenamed("n", "a")
    inside = [_part(frequent[k], 1 - o, k, "longer").select(*_keys(1, length), "longer")
              for k in frequent if k > length for o in range(k - length + 1)]
    if inside:
        longest = reduce(DataFrame.unionAll, inside).groupBy(*_keys(1, length)).agg(F.max("longer").alias("longer"))
        out = out.join(longest, _keys(1, length), "left").where(
            F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_pct))
    for i in range(1, length + 1):
        out = out.join(_part(frequent[1], i, 1, f"n{i}_1", ("word", f"word{i}"), ("lang", f"lang{i}")), f"w{i}")
    for k in range(2, length):
        for begin in (1, length - k + 1):
            out = out.join(_part(frequent[k], begin, k, f"n{begin}_{k}"), _keys(begin, k))
    cuts = []
    for k in range(1, length):
        left, right = f"n1_{k}", f"n{k + 1}_{length - k}"
        wide = [f"cast({c} as decimal(18,0))" for c in ("a", "a", left, right)]
        score = F.expr(f"({wide[0]} * {wide[1]} * 1000000bd) div ({wide[2]} * {wide[3]})")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r")))
    return out.withColumn("_cut", F.array_min(F.array(*cuts))).select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", *[f"word{i}" for i in range(1, length + 1)]).alias("phrase"),
        "a", "_cut.l", "_cut.r", "_cut.score")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, min_count: int = 10,
                 absorbed_pct: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language, by how far they exceed their parts.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts at
    the cut that explains it best, the language's word count ``n`` and ``score`` (a * a / (l * r), in
    millionths). A phrase needs ``min_count`` occurrences, and is dropped when ``absorbed_pct`` percent of them
    lie inside one longer phrase.

    A null text has no words, a null language is ``und``. Repeated rows count each time; other
    columns are not read. No words give no rows. Relations and counts are written to the shared folder.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    words = texts.mapInArrow(_word_counts, "w1 long, lang string, word string, n long").groupBy("w1").agg(
        F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("n").alias("n"))
    frequent = {1: stored(words.where(F.col("n") >= min_count), "frequent-1")}
    relation = stored(texts.mapInArrow(partial(_first_relation, bitmap=_filter(frequent[1], 1)),
                                       "lang string, n_words long, words binary"), "relation-1")
    totals = relation.groupBy("lang").agg(F.sum("n_words").alias("n"))
    for length in range(1, longest):
        columns = ["words"] if length == 1 else ["words", "marks"]
        schema = ", ".join(f"{w} long" for w in _keys(1, length + 1)) + ", n long"
        counted = relation.select(*columns).mapInArrow(partial(_phrase_counts, length=length), schema)
        counted = counted.groupBy(*_keys(1, length + 1)).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        frequent[length + 1] = stored(counted, f"frequent-{length + 1}")
        if length + 1 < longest:
            relation = stored(relation.select(*columns).mapInArrow(
                partial(_next_relation, length=length, bitmap=_filter(frequent[length + 1], length + 1)),
                "words binary, marks binary"), f"relation-{length + 1}")

    phrases = reduce(DataFrame.unionAll, [_scored(frequent, k, absorbed_pct) for k in range(2, longest + 1)])
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are ranked in 64 parts first, so that no task sorts all of them.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")

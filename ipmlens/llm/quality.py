"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its chances depend on how it looks, on how the lines
next to it look, and on their labels, so a line of symbols inside clean prose weighs less than a
page of them. Forward-backward gives each line's probability of being good;
the document's score is their mean, weighted by line length.

Only documents carry labels, so in training every line has its document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.llm.words import Words, separator_table, split_words, text_slices

#: Most labelled documents that the model is fitted on.
TRAINING_DOCS = 6_000
TRAINING_STEPS = 200
#: Lines that one training chain spans; longer documents give several.
TRAINING_CHAIN = 64

_LINES = separator_table(b"\n")
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "space": b" \t\r\v\f",
}


class LineModel(NamedTuple):
    """Weights of the standardised line features, then a bias; bonuses for two bad and two good lines in a row."""

    weights: np.ndarray
    stay: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def _first_in_group(*keys: np.ndarray) -> np.ndarray:
    """Whether each row is the first with its keys."""
    order = np.lexsort(keys[::-1])
    same = np.ones(len(order), bool)
    same[:1] = False
    for key in keys:
        ranked = key[order]
        same[1:] &= ranked[1:] == ranked[:-1]
    fresh = np.empty(len(order), bool)
    fresh[order] = ~same
    return fresh


def line_features(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """A row of features for every line that is not blank, neighbours' included."""
    lines, words = split_words(texts, _LINES), split_words(texts)
    size = lines.ends - lines.starts
    columns = [np.log1p(size)]
    for members in _CLASSES.values():
        total = np.concatenate(([0], np.cumsum(separator_table(members)[lines.data])))
        columns.append((total[lines.ends] - total[lines.starts]) / size)
    columns.append(1 - sum(columns[1:]))  # every other symbol
    line = np.searchsorted(lines.starts, words.starts, side="right") - 1
    count = np.maximum(np.bincount(line, minlength=len(size)), 1)
    columns.append(np.bincount(line, _first_in_group(line, words.hashes), len(size)) / count)
    columns.append(np.log1p(size / count))
    doc = np.repeat(np.arange(len(texts)), np.diff(lines.first))
    columns.append(_first_in_group(doc, lines.hashes))
    own = np.stack(columns, axis=1) if len(size) else np.zeros((0, len(columns)))
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = doc[1:] == doc[:-1]
    before[1:][inner] = own[:-1][inner]
    after[:-1][inner] = own[1:][inner]
    return np.concatenate((own, before, after), axis=1), lines


def chain_marginals(lean: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected bad-bad and good-good neighbours.

    ``lean`` is the log-odds a line has by itself; ``first`` holds each chain's
    first line, plus the total. All chains advance together, a line at a time.
    """
    good = 1 / (1 + np.exp(-np.clip(lean, -30, 30)))
    own = np.stack((1 - good, good), axis=1)
    move = np.exp(np.diag(stay))
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begins, ranked = first[:-1][order], -length[order]
    forward, backward = own.copy(), np.ones_like(own)
    steps = range(1, int(length.max(initial=0)))
    active = [begins[: np.searchsorted(ranked, -t)] + t for t in steps]
    for at in active:
        step = (forward[at - 1] @ move) * own[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros(2)
    for at in reversed(active):
        ahead = own[at] * backward[at]
        both = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        pairs += both[:, [0, 1], [0, 1]].sum(axis=0)
        step = ahead @ move.T
        backward[at - 1] = step / step.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(axis=1), pairs


def fit_lines(features: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = TRAINING_STEPS) -> LineModel:
    """Fit the field to chains of lines; ``good`` has a 0 or 1 for every line.

    Maximises the likelihood with a small penalty on the weights. Without
    lines the model knows nothing and gives every line one half.
    """
    width = features.shape[1]
    if len(features) == 0:
        return LineModel(np.zeros(width + 1), np.zeros(2), np.zeros(width), np.ones(width))
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.concatenate(((features - mean) / spread, np.ones((len(features), 1))), axis=1)
    inner = np.ones(len(x), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    pair = (good[1:] == good[:-1]) & inner[1:]
    seen = np.array([(pair & (good[1:] == v)).sum() for v in (0, 1)])
    state = np.zeros(width + 3)
    drift, scale = np.zeros_like(state), np.zeros_like(state)
    for t in range(1, steps + 1):
        expected, pairs = chain_marginals(x @ state[:-2], first, state[-2:])
        slope = np.concatenate((x.T @ (good - expected), seen - pairs)) / len(x) - 1e-4 * state
        drift = 0.9 * drift + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        state = state + 0.1 * (drift / (1 - 0.9 ** t)) / (np.sqrt(scale / (1 - 0.99 ** t)) + 1e-8)
    return LineModel(state[:-2], state[-2:], mean, spread)


def score_texts(texts: pa.Array, model: LineModel) -> np.ndarray:
    """Quality of each text from 0 to 1; a text without lines scores what the model gives an average line."""
    features, lines = line_features(texts)
    lean = ((features - model.mean) / model.spread) @ model.weights[:-1] + model.weights[-1]
    good, _ = chain_marginals(lean, lines.first, model.stay)
    size = lines.ends - lines.starts
    doc = np.repeat(np.arange(len(texts)), np.diff(lines.first))
    total = np.bincount(doc, size, len(texts))
    blank = 1 / (1 + np.exp(-model.weights[-1]))
    return np.where(total > 0, np.bincount(doc, size * good, len(texts)) / np.maximum(total, 1), blank)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in text_slices(batch.column(1)):
            features, lines = line_features(texts)
            packed = [features[a:b].astype("<f4").tobytes() for a, b in zip(lines.first[:-1], lines.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), pa.array(packed, pa.binary())],
                                             names=["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineModel:
    """Learn from at most ``max_docs`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels and
    labels without a document are ignored.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(max_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(
        _training_rows, "label double, features binary").toArrow()
    width = line_features(pa.array(["a"]))[0].shape[1]
    tables = [np.frombuffer(x, "<f4").reshape(-1, width) for x in rows.column(1).to_pylist()]
    counts = np.array([len(t) for t in tables], dtype=np.int64)
    features = np.concatenate([np.zeros((0, width)), *tables])
    good = np.repeat(np.asarray(rows.column(0), dtype=np.float64), counts)
    begins = [np.arange(a, b, TRAINING_CHAIN) for a, b in zip(np.cumsum(counts) - counts, np.cumsum(counts))]
    return fit_lines(features, np.concatenate([*begins, [len(features)]]).astype(np.int64), good)


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``, from the whole text alone; null texts are empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array(score_texts(texts, model))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")

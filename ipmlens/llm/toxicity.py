"""Toxicity of whole texts by a chain of linear classifiers.

The categories are predicted in order. Each category's model sees the words of the text and the
probabilities of the categories before it. In training those probabilities come from models that did not see the
document (out-of-fold), so a later model learns how far the earlier ones can be trusted.

Abuse is inflected in many languages, so a word counts as itself and by its
beginnings. Only the few thousand forms that tell the categories apart are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipmlens.llm.words import PUNCTUATION, span_hashes, split_words, text_slices

#: Most labelled documents per value of a category that the chain is fitted on.
TRAINING_DOCS = 3_000
#: Forms kept for each category, and the documents one must occur in.
FORMS = 1_024
MIN_DOCUMENTS = 4
FOLDS = 5
#: A document is rejected from this probability on.
THRESHOLD = 0.45

_SLOTS = 1 << 22
_BEGINNINGS = (3, 4, 5, 6, 7, 8)


class Link(NamedTuple):
    """One category's model: weights of the kept forms, of the earlier probabilities, and a bias.

    It is not ``fitted`` when the category had no labels; its one half then says nothing.
    """

    category: str
    words: np.ndarray
    earlier: np.ndarray
    bias: float
    fitted: bool = True


class Chain(NamedTuple):
    forms: np.ndarray  # sorted slots
    links: list[Link]


def text_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct forms of every text, as slots, and the first one of each text (plus the total)."""
    words = split_words(pc.utf8_lower(texts.cast(pa.string())), PUNCTUATION)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    size = words.ends - words.starts
    slots, docs = [words.hashes], [doc]
    for length in _BEGINNINGS:
        longer = size > length
        begin = words.starts[longer]
        slots.append(span_hashes(words.data, begin, begin + length) + np.uint64(length))
        docs.append(doc[longer])
    both = np.unique(np.concatenate(docs) * _SLOTS + (np.concatenate(slots) % np.uint64(_SLOTS)).astype(np.int64))
    return both % _SLOTS, np.searchsorted(both, np.arange(len(texts) + 1) * _SLOTS)


def _kept(slots: np.ndarray, first: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's kept forms as positions in ``forms``, with the text's index."""
    at = np.minimum(np.searchsorted(forms, slots), max(len(forms) - 1, 0))
    hit = forms[at] == slots if len(forms) else np.zeros(len(slots), bool)
    return at[hit], np.repeat(np.arange(len(first) - 1), np.diff(first))[hit]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_link(form: np.ndarray, doc: np.ndarray, earlier: np.ndarray, truth: np.ndarray, rows: np.ndarray,
              weight: np.ndarray, forms: int, steps: int = 120) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on the documents ``rows`` marks, each with its weight; large coefficients cost a little."""
    inside = rows[doc]
    form, doc = form[inside], doc[inside]
    n, m = len(truth), earlier.shape[1]
    state = np.zeros(forms + m + 1)
    drift, scale = np.zeros_like(state), np.zeros_like(state)
    part = np.where(rows, weight, 0) / weight[rows].sum()
    for t in range(1, steps + 1):
        lean = np.bincount(doc, state[form], n) + earlier @ state[forms: forms + m] + state[-1]
        miss = part * (truth - _sigmoid(lean))
        slope = np.concatenate((np.bincount(form, miss[doc], forms), miss @ earlier, [miss.sum()]))
        slope[:-1] -= 1e-4 * state[:-1]
        drift = 0.9 * drift + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        state = state + 0.2 * (drift / (1 - 0.9 ** t)) / (np.sqrt(scale / (1 - 0.99 ** t)) + 1e-8)
    return state[:forms], state[forms: forms + m], float(state[-1])


def _telling_forms(slots: np.ndarray, doc: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Forms whose documents differ most from the rest in ``truth``, by their chi-square."""
    seen = np.bincount(slots, minlength=_SLOTS)
    common = np.flatnonzero(seen >= MIN_DOCUMENTS)
    share, count = truth.mean(), seen[common]
    surplus = np.bincount(slots, truth[doc], _SLOTS)[common] - count * share
    gain = surplus ** 2 / (count * max(share * (1 - share), 1e-9))
    best = np.argsort(-gain, kind="stable")[:FORMS]
    return common[best[gain[best] > 10]]


def fit_chain(slots: np.ndarray, first: np.ndarray, truth: np.ndarray, categories: Sequence[str],
              weight: np.ndarray | None = None) -> Chain:
    """Fit the chain to documents (``text_forms``) and their 0/1 categories, one column each.

    A document may lack a category (NaN); it then only takes part in the others. A category
    without examples gets no weights and one half. ``weight`` says how many documents each one
    stands for, one by default.
    """
    weight = np.ones(len(truth)) if weight is None else weight
    doc = np.repeat(np.arange(len(truth)), np.diff(first))
    forms = np.zeros(0, np.int64)
    for column in truth.T:
        known = np.isfinite(column)
        if known.any():
            inside = known[doc]
            forms = np.union1d(forms, _telling_forms(slots[inside], doc[inside], np.nan_to_num(column)))
    form, doc = _kept(slots, first, forms)
    fold = np.arange(len(truth)) % FOLDS
    earlier, links = np.zeros((len(truth), 0)), []
    for name, column in zip(categories, truth.T):
        known, value = np.isfinite(column), np.nan_to_num(column)
        if not known.any():
            links.append(Link(name, np.zeros(len(forms)), np.zeros(earlier.shape[1]), 0.0, False))
            earlier = np.column_stack((earlier, np.full(len(truth), 0.5)))
            continue
        links.append(Link(name, *_fit_link(form, doc, earlier, value, known, weight, len(forms))))
        unseen = np.zeros(len(truth))
        for k in range(FOLDS):
            rows = known & (fold != k)
            if rows.any():
                words, before, bias = _fit_link(form, doc, earlier, value, rows, weight, len(forms))
                lean = np.bincount(doc, words[form], len(truth)) + earlier @ before + bias
                unseen = np.where(fold == k, _sigmoid(lean), unseen)
        earlier = np.column_stack((earlier, unseen))
    return Chain(forms, links)


def predict(texts: pa.Array, chain: Chain) -> np.ndarray:
    """Probability of each category (columns, in order) for every text."""
    form, doc = _kept(*text_forms(texts), chain.forms)
    out = np.zeros((len(texts), 0))
    for link in chain.links:
        lean = np.bincount(doc, link.words[form], len(texts)) + out @ link.earlier + link.bias
        out = np.column_stack((out, _sigmoid(lean)))
    return out


def _form_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in text_slices(batch.column(0), 1 << 20):
            slots, first = text_forms(texts)
            packed = [slots[a:b].astype("<u4").tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1).slice(begin, len(texts))],
                                             names=["forms", "truth"])


def learn_chain(docs: DataFrame, labels: DataFrame, categories: Mapping[str, Column],
                max_docs: int = TRAINING_DOCS) -> Chain:
    """Fit a chain on labelled documents, ``max_docs`` at most for each value of the last category.

    ``categories`` names each category in prediction order, with its 0/1 column over
    ``labels``. Documents are chosen by a hash of their id and weighted by how many labels they
    stand for, so the share of each value does not depend on ``max_docs``. Null labels
    and labels without a document are ignored.
    """
    truth = F.array(*(c.cast("double") for c in categories.values()))
    chosen = labels.select("doc_id", truth.alias("truth")).withColumn("last", F.element_at("truth", -1))
    counts = {row["last"]: row["count"] for row in chosen.where("last in (0, 1)").groupBy("last").count().collect()}
    first_of = [chosen.where(F.col("last") == value).orderBy(F.xxhash64("doc_id"), "truth").limit(max_docs)
                for value in (0, 1)]
    chosen = first_of[0].union(first_of[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "truth").mapInArrow(
        _form_rows, "forms binary, truth array<double>").toArrow()
    slots = [np.frombuffer(x, "<u4") for x in rows.column(0).to_pylist()]
    first = np.concatenate(([0], np.cumsum([len(x) for x in slots]))).astype(np.int64)
    truth = np.array(rows.column(1).to_pylist(), dtype=np.float64).reshape(len(slots), len(categories))
    weight = np.array([max(1, counts[last] / max_docs) for last in truth[:, -1]])
    return fit_chain(np.concatenate([np.zeros(0, np.int64), *slots]).astype(np.int64), first, truth, list(categories),
                     weight)


def toxicity(text: Column, chain: Chain) -> Column:
    """A struct with the probability of each category, in order, from the whole text; a null text is empty."""
    names = [link.category for link in chain.links]

    def score(texts: pa.Array) -> pa.Array:
        parts = [predict(part, chain) for _, part in text_slices(texts, 1 << 20)]
        chances = np.concatenate([np.zeros((0, len(names))), *parts])
        return pa.StructArray.from_arrays([pa.array(c) for c in chances.T], names=names)

    return F.arrow_udf(score, ", ".join(f"{name} double" for name in names))(text)


def _is_toxic(chance: Column, chain: Chain, threshold: float) -> Column:
    return chance >= threshold if chain.links[-1].fitted else F.lit(False)


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, a probability per category and ``is_toxic`` for every row of ``docs``.

    ``is_toxic`` says whether the last category reaches ``threshold``; without labels for it no
    document is toxic. Null texts are
    empty and score by the bias alone; ids are passed on as they are.
    """
    chances = docs.select("doc_id", toxicity(F.col("text"), chain).alias("p"))
    names = [link.category for link in chain.links]
    return chances.select("doc_id", *(F.col(f"p.{name}").alias(f"p_{name}") for name in names),
                          _is_toxic(F.col(f"p.{names[-1]}"), chain, threshold).alias("is_toxic"))


def without_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose last category reaches ``threshold``; all of them without labels for it."""
    return docs.where(~_is_toxic(toxicity(F.col("text"), chain)[chain.links[-1].category], chain, threshold))

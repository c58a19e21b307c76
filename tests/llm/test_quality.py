import random
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ipmlens.llm.quality import chain_marginals, fit_quality, score_quality, score_texts


def test_marginals_equal_enumeration():
    lean, stay = np.random.default_rng(0).normal(size=9), np.array([0.7, -0.3])
    chances, pairs = chain_marginals(lean, np.array([0, 5, 5, 8, 9]), stay)
    expected_pairs = np.zeros(2)
    for a, b in ((0, 5), (5, 8), (8, 9)):
        weight = {y: np.exp(lean[a:b] @ y + sum(stay[p] for p, q in zip(y, y[1:]) if p == q))
                  for y in product((0, 1), repeat=b - a)}
        total = sum(weight.values())
        assert np.allclose(chances[a:b], sum(w * np.array(y) for y, w in weight.items()) / total)
        for v in (0, 1):
            expected_pairs[v] += sum(w * sum(p == q == v for p, q in zip(y, y[1:])) for y, w in weight.items()) / total
    assert np.allclose(pairs, expected_pairs)


def corpus(n):
    rng = random.Random(4)
    for i in range(n):
        good = rng.random() < 0.7
        lines = [" ".join(rng.choice(("river", "stone", "walks", "and", "the")) for _ in range(9)) for _ in range(8)]
        lines = [x + "." if good or rng.random() < 0.2 else f"$$$ {x.upper()} ***" for x in lines]
        yield i, "\n".join(lines), int(good)


def test_held_out_documents_and_odd_rows(spark):
    docs = spark.createDataFrame(list(corpus(300)), "doc_id long, text string, truth int")
    labels = docs.select("doc_id", F.col("truth").alias("quality"))
    extra = spark.createDataFrame([(5000, 1), (1, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels.where("doc_id < 200").union(extra))
    rows = docs.where("doc_id >= 200").select("doc_id", "text", F.col("truth").alias("score"))
    rows = rows.union(spark.createDataFrame([(1, None, 1), (None, "", 1), (2, "x" * 10**6, 1)], rows.schema))
    got = score_quality(rows, model).collect()
    truth = {r.doc_id: r.truth for r in docs.collect()}
    held = [r for r in got if (r.doc_id or 0) >= 200]
    assert len(got) == 103 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in held]) > 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_texts(pa.array(["any text", None]), model).tolist() == [0.5, 0.5]

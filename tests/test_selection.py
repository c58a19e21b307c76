"""Model choice and checks against refits, brute force and planted structure."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ipmlens.jobs import models as jobs


def _best_rising_fit(shares, weights):
    """The least-squares rising fit by its min-max formula: every run of neighbours is tried."""
    n = len(shares)
    mean = {(i, j): np.average(shares[i:j + 1], weights=weights[i:j + 1]) for i in range(n) for j in range(i, n)}
    return [max(min(mean[i, j] for j in range(k, n)) for i in range(k + 1)) for k in range(n)]


def test_models_work_after_a_query_was_observed(spark, sf0001):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert jobs.poverty_forest(spark, sf0001).collect()
    rows = jobs.model_results_bundle(spark, sf0001).collect()
    metrics = {(r.model, r.metric) for r in rows}
    assert {("forest", "confusion"), ("kmeans", "pct_poor"), ("kmeans", "avg_I5"), ("ridge", "rmse")} <= metrics
    sizes = sum(r.value for r in rows if r.metric == "size")
    assert sizes == jobs.usable_fact(spark, sf0001).count()

"""Model jobs checked against brute force, NumPy and the laws they must obey."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from ipmlens.jobs import models as jobs
from ipmlens.operators import models
from ipmlens.spec import INDICATORS, POOR_FLAG, RECORD_KEY


def test_classification_metrics_known_answer(spark):
    cells = [(1, 1, 36310), (1, 0, 978), (0, 0, 25957)]
    df = spark.createDataFrame(cells, "label int, prediction int, n long")
    expanded = df.select("label", "prediction", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    row = models.classification_metrics(expanded).first()
    assert (row.accuracy, row.precision, row.recall, row.f1) == (98.45, 98.51, 98.45, 98.46)


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 15, 200).astype(float)
    p = y + rng.normal(0, 0.5, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    row = models.regression_metrics(df, "y", "p").first()
    err = p - y
    assert row.rmse == round(float(np.sqrt(np.mean(err ** 2))), 4)
    assert row.mae == round(float(np.mean(np.abs(err))), 4)
    assert row.r2 == pytest.approx(1 - np.sum(err ** 2) / np.sum((y - y.mean()) ** 2), abs=1e-4)


def test_split_is_a_pure_function_of_the_key(spark):
    df = spark.range(1, 5001).select(F.col("id").alias("persona_fact_sk"))
    a = {r[0]: r[1] for r in df.repartition(7).select("persona_fact_sk", models.is_train()).collect()}
    b = {r[0]: r[1] for r in df.coalesce(1).select("persona_fact_sk", models.is_train()).collect()}
    assert a == b
    expect = {k: ((k % 1000003) * 7919 + 42) % 1009 < 807 for k in a}
    assert a == expect
    assert 0.75 < sum(a.values()) / len(a) < 0.85


def test_standardisation_matches_numpy(spark, sf0001):
    z = jobs.feature_standardization(spark, sf0001).toPandas().sort_values("persona_fact_sk")
    usable = jobs.usable_fact(spark, sf0001).toPandas().sort_values("persona_fact_sk")
    x = usable[list(INDICATORS)].to_numpy(float)
    sd = x.std(axis=0, ddof=1)
    expect = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(z[[f"z_{c}" for c in INDICATORS]].to_numpy(), expect)


def test_kmeans_is_a_converged_assignment(spark, sf0001):
    usable = jobs.usable_fact(spark, sf0001)
    stats = models.fit_standardizer(usable)
    out = jobs.kmeans_clusters(spark, sf0001).toPandas()
    z = jobs.feature_standardization(spark, sf0001).toPandas()
    scores = usable.select("persona_fact_sk", "ipm_score").toPandas()
    df = out.merge(z, on="persona_fact_sk").merge(scores, on="persona_fact_sk")
    x = df[[f"z_{c}" for c in INDICATORS]].to_numpy()
    labels = df["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centres = np.array([x[labels == k].mean(axis=0) for k in range(4)])
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d2[np.arange(len(x)), labels]
    assert np.all(own <= d2.min(axis=1) * (1 + 1e-6) + 1e-9)
    assert out["cost"].iloc[0] == pytest.approx(own.sum(), rel=1e-6)
    means = [df.loc[labels == k, "ipm_score"].mean() for k in range(4)]
    assert means == sorted(means)
    assert len(stats) == 15


def test_pca_matches_numpy(spark, sf0001):
    out = jobs.pca_projection(spark, sf0001).toPandas().sort_values("persona_fact_sk")
    z = jobs.feature_standardization(spark, sf0001).toPandas().sort_values("persona_fact_sk")
    x = z[[f"z_{c}" for c in INDICATORS]].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(out[f"pc{j + 1}"].to_numpy(), x @ v, atol=1e-6)
        assert out[f"explained{j + 1}"].iloc[0] == pytest.approx(vals[order[j]] / vals.sum(), rel=1e-6)


def test_ridge_solves_the_scaled_normal_equations(spark, sf0001):
    coefs = {r.term: r.coef for r in jobs.ridge_coefficients(spark, sf0001).collect()}
    scaled, _ = jobs._scaled(jobs.usable_fact(spark, sf0001))
    train = scaled.where(F.col("ipm_score").isNotNull()).where(models.is_train()).toPandas()
    x = train[[f"z_{c}" for c in INDICATORS]].to_numpy()
    y = train["ipm_score"].to_numpy()
    c = np.cov(x, rowvar=False, ddof=0)
    cxy = ((x - x.mean(axis=0)) * (y - y.mean())[:, None]).mean(axis=0)
    lam = 0.1 / y.std(ddof=0)
    beta = np.linalg.solve(c + lam * np.diag(np.diag(c)), cxy)
    assert np.allclose([coefs[c_] for c_ in INDICATORS], beta, atol=1e-4)
    assert coefs["intercept"] == pytest.approx(y.mean() - x.mean(axis=0) @ beta, abs=1e-4)


def test_forest_beats_the_majority_class(spark, sf0001):
    pred = jobs.poverty_forest(spark, sf0001)
    usable = jobs.usable_fact(spark, sf0001).where(F.col("es_pobre_ipm").isNotNull())
    test = usable.where(~models.is_train()).select("persona_fact_sk", "es_pobre_ipm")
    joined = pred.join(test, "persona_fact_sk").toPandas()
    train = usable.where(models.is_train()).toPandas()
    majority = int(train["es_pobre_ipm"].mode()[0])
    accuracy = (joined["prediction"] == joined["es_pobre_ipm"]).mean()
    assert len(joined) == test.count()
    assert accuracy >= (joined["es_pobre_ipm"] == majority).mean()
    imps = jobs.forest_feature_importances(spark, sf0001).collect()
    assert all(r.importance >= 0 for r in imps)
    assert abs(sum(r.importance for r in imps) - 100) <= 0.1


def test_percentages_round_exact_halves_up(spark):
    # 23 of 160 right is 14.375 percent.
    pred = spark.createDataFrame([(1, 1)] * 23 + [(1, 0)] * 137, "label int, prediction int")
    row = models.classification_metrics(pred).first()
    assert (row.accuracy, row.recall, row.precision) == (14.38, 14.38, 100.0)


def test_equal_published_importances_rank_by_indicator(spark):
    class Fitted:
        class featureImportances:
            @staticmethod
            def toArray():
                return np.array([0.10001, 0.10004, 0.79995])

    rows = models.importances_frame(spark, Fitted, ["I1", "I2", "I3"]).orderBy("rank").collect()
    assert [(r.codigo, r.importance) for r in rows] == [("I3", 80.0), ("I1", 10.0), ("I2", 10.0)]


def test_forest_counts_every_record_but_reads_few_rows(spark):
    # 3,000 made-up records with two patterns: poor people lack everything, the others nothing.
    rows = spark.range(3000).select(
        F.col("id").alias(RECORD_KEY), *[(F.col("id") % 3 == 0).cast("int").alias(c) for c in INDICATORS],
        (F.col("id") % 3 == 0).cast("int").alias(POOR_FLAG))
    shares = models.record_shares(rows)
    assert shares.count() <= 2 * models.SHARES
    assert dict(map(tuple, shares.groupBy(POOR_FLAG).agg(F.sum("weight")).collect())) == {0: 2000, 1: 1000}


def test_forest_of_many_records_does_not_depend_on_the_layout_of_its_input(spark, monkeypatch):
    monkeypatch.setattr(models, "SINGLE_RECORDS", 0)
    rows = spark.range(2000).select(
        F.col("id").alias(RECORD_KEY), *[(F.hash("id", F.lit(c)) % 3 == 0).cast("int").alias(c) for c in INDICATORS],
        (F.hash("id", F.lit("I1")) % 6 == 0).cast("int").alias(POOR_FLAG))
    one, many = (models.fit_forest(rows.repartition(n), trees=5, depth=3).featureImportances for n in (1, 7))
    assert one == many


def test_forest_of_few_records_draws_single_records(spark):
    rows = spark.range(0, 2000, 1, 3).select(
        F.col("id").alias(RECORD_KEY), *[(F.hash("id", F.lit(c)) % 3 == 0).cast("int").alias(c) for c in INDICATORS],
        (F.hash("id", F.lit("I1")) % 6 == 0).cast("double").alias(POOR_FLAG))
    plain = RandomForestClassifier(numTrees=5, maxDepth=3, seed=42, labelCol=POOR_FLAG).fit(models.indicator_features(rows))
    assert models.fit_forest(rows, trees=5, depth=3).featureImportances == plain.featureImportances


def test_trees_run_once_per_pattern_not_per_record(spark):
    rows = spark.range(2000).select(
        F.col("id").alias(RECORD_KEY), *[(F.hash("id", F.lit(c)) % 3 == 0).cast("int").alias(c) for c in INDICATORS],
        (F.hash("id", F.lit("I1")) % 6 == 0).cast("int").alias(POOR_FLAG))
    forest = models.fit_forest(rows, trees=5, depth=3)
    seen = []

    class Watched:
        @staticmethod
        def transform(patterns):
            seen.append(patterns.count())
            return forest.transform(patterns)

    scored = {r[RECORD_KEY]: (r.prediction, r.score) for r in models.forest_scores(Watched, rows.unionAll(rows)).collect()}
    plain = forest.transform(models.indicator_features(rows)).collect()
    assert scored == {r[RECORD_KEY]: (int(r.prediction), r.probability[1]) for r in plain}
    assert models.forest_predictions(Watched, rows.unionAll(rows)).count() == 4000
    assert seen == [models.MAX_PATTERNS] * 2

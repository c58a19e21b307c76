"""Models over the indicator block: scaling, split, K-Means, random forest, ridge, PCA.

Design notes for scale:

* Fifteen 0/1 flags take at most 2**15 distinct values. Clustering works on
  the distinct patterns weighted by their record counts (``weightCol``),
  which has exactly the objective of clustering every record but iterates
  over thousands of points instead of billions. The pattern -> cluster map
  is bounded by 2**15 rows, so it is broadcast back to the records.
* Scaling statistics, covariance matrices and model coefficients are a few
  hundred numbers; they are computed by one distributed aggregation (or by
  MLlib's fit) and applied as column expressions.
* The train/test split is a hash of the record key, so it does not depend
  on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ipmlens.functions.columns import pct_half_up
from ipmlens.operators.prepare import indicator_pattern
from ipmlens.spec import INDICATORS, POOR_FLAG, RECORD_KEY, SCORE

MAX_PATTERNS = 2 ** len(INDICATORS)
#: Equal records are drawn for the trees of a forest in at most so many shares.
SHARES = 64
#: Partitions of the shares; a fixed number, so that a forest does not depend on the layout of its input.
SHARE_PARTITIONS = 32
#: Up to so many records, the trees of a forest draw single records.
SINGLE_RECORDS = 1_000_000


# ---------------------------------------------------------------- scaling

def fit_standardizer(df: DataFrame, cols: Sequence[str] = INDICATORS,
                     weight: str | None = None) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation (divisor n-1) of each column, in one pass.

    With ``weight`` each row stands for that many identical rows.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    aggs = [F.sum(w).alias("_n")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.sum(w * x).alias(f"s_{c}"), F.sum(w * x * x).alias(f"q_{c}")]
    row = df.agg(*aggs).collect()[0]
    n = row["_n"] or 0.0
    out = {}
    for c in cols:
        s, q = row[f"s_{c}"] or 0.0, row[f"q_{c}"] or 0.0
        mean = s / n if n else 0.0
        var = (q - n * mean * mean) / (n - 1) if n > 1 else 0.0
        out[c] = (mean, max(var, 0.0) ** 0.5)
    return out


def standardized(cols: Sequence[str], stats: dict[str, tuple[float, float]], prefix: str = "z_") -> list[Column]:
    """z = (x - mean) / s per column; 0 when s is 0."""
    exprs = []
    for c in cols:
        mean, sd = stats[c]
        z = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        exprs.append(z.cast("double").alias(f"{prefix}{c}"))
    return exprs


# ------------------------------------------------------------------ split

def is_train(key: Column | str = RECORD_KEY) -> Column:
    """80/20 split from the record key alone: ((key mod 1000003) * 7919 + 42) mod 1009 < 807."""
    k = F.col(key) if isinstance(key, str) else key
    return (((k % F.lit(1000003)) * F.lit(7919) + F.lit(42)) % F.lit(1009)) < F.lit(807)


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Seeded random split. Unlike ``is_train`` it depends on partitioning and row order,
    so it is only repeatable on the same input layout."""
    return df.randomSplit(list(weights), seed)


# ---------------------------------------------------------------- K-Means

def pattern_table(usable: DataFrame, cols: Sequence[str] = INDICATORS) -> DataFrame:
    """Distinct flag patterns with record count and score sum / count of their records."""
    return usable.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("weight"),
        F.sum(SCORE).alias("score_sum"),
        F.count(SCORE).alias("score_n"),
    ).withColumn("pattern", indicator_pattern(cols))


def indicator_features(df: DataFrame, cols: Sequence[str] = INDICATORS, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def weighted_kmeans(patterns: DataFrame, stats: dict[str, tuple[float, float]], k: int = 4,
                    seed: int = 42, cols: Sequence[str] = INDICATORS, max_iter: int = 300):
    """Fit K-Means on z-scored patterns weighted by record count, run to convergence.

    Returns (model, assigned patterns with a raw ``_raw`` cluster and ``dist2``).
    """
    z = patterns.select("*", *standardized(cols, stats))
    zcols = [f"z_{c}" for c in cols]
    feats = indicator_features(z, zcols)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, weightCol="weight",
                   featuresCol="features", predictionCol="_raw", distanceMeasure="euclidean").fit(feats)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"K-Means did not converge in {max_iter} iterations")
    assigned = model.transform(feats)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centre_col = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    zarr = F.array(*[F.col(c) for c in zcols])
    own = F.element_at(centre_col, F.col("_raw") + 1)
    dist2 = F.aggregate(F.zip_with(zarr, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    return model, assigned.withColumn("dist2", dist2)


def relabel_by_score(assigned: DataFrame, k: int) -> DataFrame:
    """Map raw cluster ids to 0..k-1 by ascending mean member score, ties by size descending."""
    per = assigned.groupBy("_raw").agg(
        F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("_mean"), F.sum("weight").alias("_size"))
    # One row per cluster: the numbering window runs over k rows.
    w = Window.orderBy(F.col("_mean").asc_nulls_last(), F.col("_size").desc(), F.col("_raw").asc())
    labels = per.select("_raw", (F.row_number().over(w) - 1).cast("int").alias("cluster"))
    # ``labels`` has k rows.
    return assigned.join(F.broadcast(labels), "_raw")


def select_k(patterns: DataFrame, stats, ks: Sequence[int] = range(2, 9), seed: int = 42,
             cols: Sequence[str] = INDICATORS) -> list[tuple[int, float, float]]:
    """Elbow cost and weighted silhouette (squared Euclidean) for each k."""
    out = []
    for k in ks:
        model, assigned = weighted_kmeans(patterns, stats, k, seed, cols)
        cost = assigned.agg(F.sum(F.col("weight") * F.col("dist2"))).collect()[0][0]
        sil = ClusteringEvaluator(featuresCol="features", predictionCol="_raw", weightCol="weight",
                                  metricName="silhouette", distanceMeasure="squaredEuclidean"
                                  ).evaluate(assigned.withColumn("_raw", F.col("_raw").cast("double")))
        out.append((int(k), float(cost), float(sil)))
    return out


# ----------------------------------------------------------------- forest

def record_shares(train: DataFrame, cols: Sequence[str] = INDICATORS) -> DataFrame:
    """Records with equal flags and label, merged into up to ``SHARES`` rows with their number as ``weight``.

    Every record counts. The result has at most ``SHARES`` rows for each pattern and label, however
    many records there are, in an order of its own.
    """
    share = F.pmod(F.xxhash64(RECORD_KEY), F.lit(SHARES)).alias("share")
    keys = [*cols, POOR_FLAG, "share"]
    return train.groupBy(*cols, POOR_FLAG, share).agg(F.count("*").cast("double").alias("weight")).repartition(
        SHARE_PARTITIONS, *keys).sortWithinPartitions(*keys)


def fit_forest(train: DataFrame, cols: Sequence[str] = INDICATORS, trees: int = 50, depth: int = 8,
               seed: int = 42):
    """Random forest of the poverty flag on the flags.

    Every level of the trees reads all rows again. From ``SINGLE_RECORDS`` on, equal records are
    therefore merged first: a tree's random sample draws shares of them instead of single
    records, which changes importances and probabilities slightly.
    The narrow (features, label, weight) frame is persisted for the fit and
    released after it; a lost executor only makes Spark recompute its part.

    The result is a copy without the training summary. That summary holds on to
    the session, which cannot be sent to executors once it has observed a query.
    """
    def narrow(rows: DataFrame) -> DataFrame:
        return indicator_features(rows, cols).select(
            "features", F.col(POOR_FLAG).cast("double").alias(POOR_FLAG), "weight").persist(StorageLevel.MEMORY_AND_DISK)

    feats = narrow(record_shares(train, cols))
    if (feats.agg(F.sum("weight")).first()[0] or 0) <= SINGLE_RECORDS:
        feats.unpersist()
        feats = narrow(train.withColumn("weight", F.lit(1.0)))
    try:
        rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol=POOR_FLAG, weightCol="weight",
                                    featuresCol="features", predictionCol="prediction")
        return rf.fit(feats).copy()
    finally:
        feats.unpersist()


def forest_scores(model, rows: DataFrame, cols: Sequence[str] = INDICATORS) -> DataFrame:
    """``rows`` with the forest's ``prediction`` and its probability of poverty as ``score``.

    All flags must be 0 or 1. Equal flags get equal scores, so the trees run once for each
    possible pattern (``2**15`` for all indicators) and not for every row.
    """
    flags = [F.shiftright("id", i).bitwiseAND(1).cast("int").alias(c) for i, c in enumerate(cols)]
    patterns = rows.sparkSession.range(2 ** len(cols)).select(*flags)
    scores = model.transform(indicator_features(patterns, cols)).select(
        indicator_pattern(cols).alias("_pattern"), F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("score"))
    return rows.withColumn("_pattern", indicator_pattern(cols)).join(F.broadcast(scores), "_pattern").drop("_pattern")


def forest_predictions(model, test: DataFrame, cols: Sequence[str] = INDICATORS) -> DataFrame:
    return forest_scores(model, test, cols).select(RECORD_KEY, "prediction")


def importances_frame(spark: SparkSession, model, cols: Sequence[str] = INDICATORS) -> DataFrame:
    """Feature importances in percent (2 dp), ranked descending, ties by indicator number."""
    vals = model.featureImportances.toArray().tolist()
    df = spark.createDataFrame([(c, int(c[1:]), float(v)) for c, v in zip(cols, vals)],
                               "codigo string, num int, value double")
    df = df.withColumn("importance", F.round(F.col("value") * 100, 2))
    w = Window.orderBy(F.col("importance").desc(), F.col("num").asc())
    return df.select("codigo", "importance", F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- metrics

def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1, in percent (2 dp).

    Built from the confusion counts (one small aggregate), not from repeated
    passes of an evaluator.
    """
    cells = pred.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    actual = cells.groupBy(F.col(label).alias("c")).agg(F.sum("n").alias("actual"))
    predicted = cells.groupBy(F.col(prediction).alias("c")).agg(F.sum("n").alias("predicted"))
    true = cells.where(F.col(label) == F.col(prediction)).select(F.col(label).alias("c"), F.col("n").alias("tp"))
    per = actual.join(predicted, "c", "left").join(true, "c", "left").fillna(0, ["predicted", "tp"])
    total, hits = F.sum("actual"), F.sum("tp")
    # Weighted by support, recall is the share of right predictions.
    right = pct_half_up(hits, total, 2)
    precision = F.sum(F.when(F.col("predicted") > 0, F.col("tp") * F.col("actual") / F.col("predicted")))
    f1 = F.sum(2 * F.col("tp") * F.col("actual") / (F.col("actual") + F.col("predicted")))

    def percent(weighted: Column) -> Column:
        """Half-up to 2 dp; the first rounding takes off the binary error."""
        exact = F.round(F.coalesce(weighted, F.lit(0.0)) / total * 100, 10).cast("decimal(20,10)")
        return F.round(exact, 2).cast("double")

    return per.agg(right.alias("accuracy"), percent(precision).alias("precision"), right.alias("recall"),
                   percent(f1).alias("f1"))


def regression_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """RMSE, R squared and MAE (4 dp) in one aggregation."""
    err = F.col(prediction) - F.col(label)
    stats = pred.agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae"),
        F.sum(F.col(label)).alias("sy"), F.sum(F.col(label) * F.col(label)).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return stats.select(
        F.round(F.sqrt(F.try_divide(F.col("sse"), F.col("n"))), 4).alias("rmse"),
        F.round(F.lit(1.0) - F.try_divide(F.col("sse"), sst), 4).alias("r2"),
        F.round(F.try_divide(F.col("sae"), F.col("n")), 4).alias("mae"),
    )


# ------------------------------------------------------------------ ridge

def fit_ridge(train: DataFrame, zcols: Sequence[str], reg: float = 0.1, max_iter: int = 20):
    """L2-regularised least squares of the score on z-scored flags (normal equations).

    The solver reads its input more than once (summary statistics, then the
    normal equations), so the narrow (features, label) frame is persisted for
    the fit and released after it.
    """
    feats = indicator_features(train, zcols).select(
        "features", F.col(SCORE).cast("double").alias(SCORE)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LinearRegression(featuresCol="features", labelCol=SCORE, regParam=reg, elasticNetParam=0.0,
                              maxIter=max_iter, solver="normal", standardization=True)
        return lr.fit(feats)
    finally:
        feats.unpersist()


def ridge_predictions(model, test: DataFrame, zcols: Sequence[str]) -> DataFrame:
    return model.transform(indicator_features(test, zcols)).select(RECORD_KEY, F.col("prediction").cast("double"))


def coefficients_frame(spark: SparkSession, model, cols: Sequence[str] = INDICATORS) -> DataFrame:
    """Intercept (rank 0) and coefficients ranked by absolute value, ties by indicator number."""
    rows = [("intercept", 0, float(model.intercept))] + [
        (c, int(c[1:]), float(v)) for c, v in zip(cols, model.coefficients.toArray().tolist())]
    df = spark.createDataFrame(rows, "term string, num int, coef double")
    w = Window.orderBy(F.abs("coef").desc(), F.col("num").asc())
    ranked = df.where(F.col("term") != "intercept").withColumn("rank", F.row_number().over(w).cast("int"))
    return df.where(F.col("term") == "intercept").withColumn("rank", F.lit(0)).unionByName(ranked).select(
        "term", "coef", "rank")


# -------------------------------------------------------------------- PCA

def pca_fit(points: DataFrame, zcols: Sequence[str], k: int = 2):
    """PCA of the z-scored points; components signed so their largest-magnitude entry is positive."""
    model = PCA(k=k, inputCol="features", outputCol="_pc").fit(indicator_features(points, zcols))
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pc[:, j]
        idx = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(1.0 if col[idx] >= 0 else -1.0)
    return model, signs, [float(v) for v in model.explainedVariance.toArray()]


def pca_project(model, signs, explained, points: DataFrame, zcols: Sequence[str]) -> DataFrame:
    proj = model.transform(indicator_features(points, zcols)).select(RECORD_KEY, vector_to_array("_pc").alias("_p"))
    cols = [RECORD_KEY]
    for j, s in enumerate(signs):
        cols.append((F.col("_p")[j] * F.lit(s)).alias(f"pc{j + 1}"))
    for j, e in enumerate(explained):
        cols.append(F.lit(e).alias(f"explained{j + 1}"))
    return proj.select(*cols)


def top_share(importances: DataFrame, n: int) -> DataFrame:
    """The top ``n`` features by importance with their running cumulative share."""
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return importances.where(F.col("rank") <= n).select(
        "rank", "codigo", "importance", F.round(F.sum("importance").over(w), 2).alias("cumulative_share"))


__all__ = ["fit_standardizer", "standardized", "is_train", "pattern_table", "weighted_kmeans",
           "relabel_by_score", "select_k", "fit_forest", "forest_scores", "forest_predictions", "importances_frame",
           "classification_metrics", "regression_metrics", "fit_ridge", "ridge_predictions",
           "coefficients_frame", "pca_fit", "pca_project", "top_share", "random_split", "MAX_PATTERNS"]

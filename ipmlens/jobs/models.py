"""Model jobs: standardisation, split, segmentation, poverty forest, score ridge, PCA.

"Usable" records are the current records whose fifteen flags are all 0 or 1.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipmlens.operators import models, profiles
from ipmlens.operators.prepare import indicator_pattern, usable_records
from ipmlens.plans.star import bounded_broadcast, current_records, load_star
from ipmlens.session import checkpoint_root, result_dir
from ipmlens.sources.json_report import json_report_scan, json_report_sink
from ipmlens.sources.tables import read_table
from ipmlens.sources.versions import current_version, publish
from ipmlens.spec import INDICATORS, POOR_FLAG, RECORD_KEY, SCORE

ZCOLS = [f"z_{c}" for c in INDICATORS]


def usable_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current records whose fifteen flags are all 0 or 1."""
    return usable_records(current_records(read_table(spark, base_dir, "fact_caracteristicas")))


def _scaled(usable: DataFrame) -> tuple[DataFrame, dict]:
    stats = models.fit_standardizer(usable)
    return usable.select("*", *models.standardized(INDICATORS, stats)), stats


def feature_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of the fifteen flags per usable record (sample standard deviation)."""
    scaled, _ = _scaled(usable_fact(spark, base_dir))
    return scaled.select(RECORD_KEY, *ZCOLS)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-hash 80/20 split of usable records, independent of partitioning."""
    return usable_fact(spark, base_dir).select(RECORD_KEY, models.is_train().alias("is_train"))


def _patterns(spark: SparkSession, usable: DataFrame) -> DataFrame:
    """The weighted pattern table, checkpointed to the shared checkpoint folder.

    It holds at most 2**15 rows, and every K-Means iteration and every
    follow-up aggregate reads it, so it is materialised once (reliably, not
    on executor-local storage) instead of being recomputed from the fact.
    """
    checkpoint_root(spark)
    return models.pattern_table(usable).checkpoint(eager=True).coalesce(4)


def usable_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag patterns of the usable records with their weights."""
    return _patterns(spark, usable_fact(spark, base_dir))


def segmentation(spark: SparkSession, base_dir: str, k: int = 4):
    """Usable records, and their flag patterns with the K-Means segment (``cluster``) that each belongs to."""
    usable = usable_fact(spark, base_dir)
    patterns = _patterns(spark, usable)
    # Weighted pattern statistics equal the statistics over all usable records.
    stats = models.fit_standardizer(patterns, weight="weight")
    model, assigned = models.weighted_kmeans(patterns, stats, k)
    labelled = models.relabel_by_score(assigned, k).checkpoint(eager=True)
    return usable, labelled


def kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four segments of the z-scored flags, numbered by ascending mean score; total cost per row.

    Fitted on the distinct flag patterns weighted by their record counts (the
    same objective as fitting every record); the pattern -> segment map
    (at most 2**15 rows) is broadcast back to the records.
    """
    usable, labelled = segmentation(spark, base_dir)
    cost = labelled.agg(F.sum(F.col("weight") * F.col("dist2")).alias("cost"))
    mapping = labelled.select("pattern", "cluster")
    out = usable.select(RECORD_KEY, indicator_pattern().alias("pattern")).join(
        bounded_broadcast(mapping, models.MAX_PATTERNS, models.MAX_PATTERNS), "pattern")
    return _attach_total(out.select(RECORD_KEY, "cluster"), cost)


def _attach_total(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the single value of a one-row aggregate (a scalar) to every row, as a literal."""
    value = one_row.collect()[0][0]
    return df.withColumn("cost", F.lit(value).cast("double"))


def weighted_kmeans_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment of each indicator pattern from K-Means on pattern counts."""
    _, labelled = segmentation(spark, base_dir)
    return labelled.select("pattern", "cluster")


def kmeans_select_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elbow cost and silhouette for k = 2..8."""
    patterns = usable_patterns(spark, base_dir)
    stats = models.fit_standardizer(patterns, weight="weight")
    rows = models.select_k(patterns, stats)
    return spark.createDataFrame(rows, "k int, cost double, silhouette double")


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """First two principal components of the z-scored flags, with explained variance shares."""
    scaled, _ = _scaled(usable_fact(spark, base_dir))
    points = scaled.select(RECORD_KEY, *ZCOLS)
    model, signs, explained = models.pca_fit(points, ZCOLS)
    return models.pca_project(model, signs, explained, points, ZCOLS)


def fitted_forest(spark: SparkSession, base_dir: str):
    """The poverty forest fitted on the training records, and the test records."""
    data = usable_fact(spark, base_dir).where(F.col(POOR_FLAG).isNotNull()).withColumn(
        "_train", models.is_train())
    model = models.fit_forest(data.where("_train"))
    return model, data.where(~F.col("_train"))


def poverty_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest predictions of the poverty flag for the test records."""
    model, test = fitted_forest(spark, base_dir)
    return models.forest_predictions(model, test)


def forest_feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each indicator in the poverty forest (%), ranked."""
    model, _ = fitted_forest(spark, base_dir)
    return models.importances_frame(spark, model)


def top_feature_share(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The top n forest features and their cumulative share of importance."""
    model, _ = fitted_forest(spark, base_dir)
    return models.top_share(models.importances_frame(spark, model), n)


def _fixed_poverty_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    usable = usable_fact(spark, base_dir).where(F.col(POOR_FLAG).isNotNull())
    flags = sum((F.col(c) for c in INDICATORS), F.lit(0))
    return usable.select(F.col(POOR_FLAG).alias("label"),
                         F.when(flags >= 5, 1).otherwise(0).alias("prediction"))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the fixed rule 'at least 5 flags'."""
    return models.classification_metrics(_fixed_poverty_predictions(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per true poverty label and the fixed rule's prediction."""
    return _fixed_poverty_predictions(spark, base_dir).groupBy("label", "prediction").agg(
        F.count(F.lit(1)).alias("n"))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, R squared and MAE of the fixed prediction 'number of flags equal to 1'."""
    usable = usable_fact(spark, base_dir).where(F.col(SCORE).isNotNull())
    flags = sum((F.col(c) for c in INDICATORS), F.lit(0))
    return models.regression_metrics(usable.select(SCORE, flags.cast("double").alias("_pred")), SCORE, "_pred")


def _ridge(spark: SparkSession, base_dir: str):
    scaled, _ = _scaled(usable_fact(spark, base_dir))
    data = scaled.where(F.col(SCORE).isNotNull()).withColumn("_train", models.is_train())
    model = models.fit_ridge(data.where("_train"), ZCOLS)
    return model, data.where(~F.col("_train"))


def score_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge predictions of the score for the test records."""
    model, test = _ridge(spark, base_dir)
    return models.ridge_predictions(model, test, ZCOLS)


def ridge_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of the score ridge, ranked by absolute size."""
    model, _ = _ridge(spark, base_dir)
    return models.coefficients_frame(spark, model)


MODEL_RESULT_SCHEMA = "model string, metric string, item string, value double"


def model_results(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, float]]:
    """Flat rows (model, metric, item, value) of the three fitted models, and the seconds that each fit took."""
    seconds, started = {}, time.monotonic()
    usable, labelled = segmentation(spark, base_dir)
    seconds["kmeans"], started = time.monotonic() - started, time.monotonic()
    forest, test = fitted_forest(spark, base_dir)
    seconds["forest"], started = time.monotonic() - started, time.monotonic()
    ridge, rtest = _ridge(spark, base_dir)
    seconds["ridge"] = time.monotonic() - started
    km = labelled.groupBy("cluster").agg(F.sum("weight").alias("size"),
                                         F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("mean_score"))
    km_rows = km.select(F.lit("kmeans").alias("model"), F.lit("size").alias("metric"),
                        F.col("cluster").cast("string").alias("item"), F.col("size").cast("double").alias("value")
                        ).unionByName(km.select(F.lit("kmeans"), F.lit("mean_score"),
                                                F.col("cluster").cast("string"), "mean_score")
                                      .toDF("model", "metric", "item", "value"))
    cost = labelled.agg(F.sum(F.col("weight") * F.col("dist2")).alias("value")).select(
        F.lit("kmeans").alias("model"), F.lit("cost").alias("metric"), F.lit(None).cast("string").alias("item"),
        "value")
    # Fitted segments against the official groups: the pattern -> segment map
    # (at most 2**15 rows) is broadcast to the records, then joined to the
    # (row-checked) class dimension.
    star = load_star(spark, base_dir)
    mapping = bounded_broadcast(labelled.select("pattern", "cluster"), models.MAX_PATTERNS, models.MAX_PATTERNS)
    segmented = usable.withColumn("pattern", indicator_pattern()).join(mapping, "pattern")
    profile = profiles.segment_profile(segmented, "cluster").drop("n", "mean_score")
    figures = [c for c in profile.columns if c != "cluster"]
    profile_rows = profile.withColumns({c: F.col(c).cast("double") for c in figures}).unpivot(
        ["cluster"], figures, "metric", "value").select(
        F.lit("kmeans").alias("model"), "metric", F.col("cluster").cast("string").alias("item"), "value")
    groups = segmented.join(star.join_side("clasificacion", ["grupo_desc"]), "clasificacion_sk", "left")
    group_rows = profiles.segment_group_counts(groups, "cluster").withColumn(
        "value", F.col("n").cast("double")).select(
        F.lit("kmeans").alias("model"), F.lit("group_count").alias("metric"),
        F.concat_ws("|", F.col("cluster").cast("string"), F.coalesce("grupo_desc", F.lit(""))).alias("item"),
        "value")
    pred = models.forest_predictions(forest, test).join(test.select(RECORD_KEY, POOR_FLAG), RECORD_KEY)
    pred = pred.select(F.col(POOR_FLAG).alias("label"), "prediction")
    confusion = pred.groupBy("label", "prediction").agg(F.count("*").cast("double").alias("value")).select(
        F.lit("forest").alias("model"), F.lit("confusion").alias("metric"),
        F.concat_ws("|", "label", "prediction").alias("item"), "value")
    cm = models.classification_metrics(pred)
    cm_rows = cm.unpivot([], ["accuracy", "precision", "recall", "f1"], "metric", "value").select(
        F.lit("forest").alias("model"), "metric", F.lit(None).cast("string").alias("item"), "value")
    imp = models.importances_frame(spark, forest).select(
        F.lit("forest").alias("model"), F.lit("importance").alias("metric"), F.col("codigo").alias("item"),
        F.col("importance").alias("value"))
    rpred = models.ridge_predictions(ridge, rtest, ZCOLS).join(rtest.select(RECORD_KEY, SCORE), RECORD_KEY)
    rm = models.regression_metrics(rpred, SCORE, "prediction").unpivot([], ["rmse", "r2", "mae"], "metric", "value")
    rm_rows = rm.select(F.lit("ridge").alias("model"), "metric", F.lit(None).cast("string").alias("item"), "value")
    coef = models.coefficients_frame(spark, ridge).select(
        F.lit("ridge").alias("model"), F.lit("coefficient").alias("metric"), F.col("term").alias("item"),
        F.col("coef").alias("value"))
    out = km_rows
    for part in (cost, profile_rows, group_rows, confusion, cm_rows, imp, rm_rows, coef):
        out = out.unionByName(part)
    return out, seconds


def model_results_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the three models and publish their results as a JSON bundle; return the saved rows.

    The fit times differ from run to run, so they are saved beside the results, in ``fit_times``.
    """
    rows, seconds = model_results(spark, base_dir)

    def write(path: str) -> None:
        json_report_sink(rows.coalesce(1), f"{path}/results")
        json_report_sink(spark.createDataFrame(list(seconds.items()), "model string, seconds double").coalesce(1),
                         f"{path}/fit_times")

    publish(spark, result_dir(spark, "model_bundle", base_dir), write)
    return saved_results_readback(spark, base_dir)


def saved_results_readback(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model results last published for ``base_dir``, as flat rows for serving.

    Fits nothing; ``FileNotFoundError`` when no results have been published.
    """
    path = current_version(spark, result_dir(spark, "model_bundle", base_dir))
    return json_report_scan(spark, f"{path}/results", schema=spark.createDataFrame([], MODEL_RESULT_SCHEMA).schema)

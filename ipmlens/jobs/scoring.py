"""Poverty scores for new extracts, from a saved forest.

Fitting and scoring are separate jobs: ``save_poverty_model`` runs when the
registry changes, ``score_extract`` for every extract that arrives.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipmlens.jobs.models import fitted_forest
from ipmlens.operators.extract import current_extract
from ipmlens.operators.models import forest_scores
from ipmlens.operators.prepare import all_flags_valid
from ipmlens.session import result_dir
from ipmlens.sources.tables import read_table
from ipmlens.sources.versions import current_version, publish
from ipmlens.spec import INDICATORS


def save_poverty_model(spark: SparkSession, base_dir: str) -> str:
    """Fit the poverty forest on the star's training records and publish it; returns its folder."""
    model, _ = fitted_forest(spark, base_dir)
    return publish(spark, result_dir(spark, "poverty_model", base_dir), model.save)


def score_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the scores of the current extract rows, from the model last saved; returns the saved table.

    ``FileNotFoundError`` when no model has been saved. Rows with a missing or
    stray flag get no score; ``unscored_records`` lists them.
    """
    model = RandomForestClassificationModel.load(current_version(spark, result_dir(spark, "poverty_model", base_dir)))
    rows = current_extract(read_table(spark, base_dir, "registro_plano")).select(
        "num_ficha", *INDICATORS).where(all_flags_valid())
    scores = forest_scores(model, rows).select("num_ficha", F.col("score").alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    path = publish(spark, result_dir(spark, "poverty_scores", base_dir), scores.write.parquet)
    return spark.read.schema(scores.schema).parquet(path)


def unscored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current extract rows that cannot be scored, with the indicators at fault."""
    rows = current_extract(read_table(spark, base_dir, "registro_plano"))
    faults = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(c).isin(0, 1), F.lit(False)), F.lit(c)) for c in INDICATORS]))
    return rows.select("num_ficha", faults.alias("faults")).where(F.size("faults") > 0)


def extract_poverty_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save a model of the current registry, then score the extract with it."""
    save_poverty_model(spark, base_dir)
    return score_extract(spark, base_dir)

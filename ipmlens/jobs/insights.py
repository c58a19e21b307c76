"""Analyses beyond the standard reports: the dashboard cube, moves between surveys, joint deprivations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipmlens.functions.columns import pct_half_up
from ipmlens.jobs.models import usable_patterns
from ipmlens.operators.combinations import frequent_combinations
from ipmlens.operators.cube import boxplot_cube, measure_cube, score_summaries
from ipmlens.operators.packages import best_packages
from ipmlens.operators.prepare import usable_records
from ipmlens.operators.selection import as_bits
from ipmlens.operators.transitions import move_shares, poverty_moves
from ipmlens.plans.star import load_star
from ipmlens.session import result_dir
from ipmlens.sources.versions import publish

CUBE_DIMENSIONS = {"zone": "zona_desc", "group": "grupo_desc", "segment": "cluster_kmeans",
                   "municipality": "municipio_sk"}


def poverty_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the cube that filtered dashboards read instead of the records; returns the saved table.

    The table is partitioned by ``level``, so a dashboard reads only the
    combination that it shows.
    """
    star = load_star(spark, base_dir)
    records = star.left_records(["clasificacion", "zona"], {"clasificacion": ["grupo_desc"], "zona": ["zona_desc"]})
    cube = measure_cube(records, CUBE_DIMENSIONS)
    path = publish(spark, result_dir(spark, "poverty_cube", base_dir), lambda path: cube.hint(
        "rebalance", "level").write.partitionBy("level").parquet(path))
    return spark.read.schema(cube.schema).parquet(path).select(*cube.columns)


def score_boxplot_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box plots of the score for every dashboard filter by zone, group, segment and municipality.

    Publishes the summaries of the finest cells (``summaries``), from which ``boxplot_cube`` draws any slice.
    """
    star = load_star(spark, base_dir)
    records = star.left_records(["clasificacion", "zona"], {"clasificacion": ["grupo_desc"], "zona": ["zona_desc"]})
    summaries = score_summaries(records, CUBE_DIMENSIONS)
    path = publish(spark, result_dir(spark, "score_summaries", base_dir), summaries.write.parquet)
    return boxplot_cube(spark.read.schema(summaries.schema).parquet(path), CUBE_DIMENSIONS)


def intervention_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per municipality, the three deprivations whose joint removal lifts most people out of poverty."""
    star = load_star(spark, base_dir)
    usable = usable_records(star.records()).join(star.join_side("municipio", ["nom_municipio"]), "municipio_sk")
    best = best_packages(usable.withColumn("bits", as_bits()), ["municipio_sk", "nom_municipio"])
    return best.withColumn("lifted_pct", pct_half_up("lifted", "poor", 2))


def poverty_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How people move into and out of poverty between one survey and their next, by survey years."""
    return move_shares(poverty_moves(load_star(spark, base_dir).records()))


def deprivation_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of deprivations shared by at least 5% of the usable records, with support and lift."""
    return frequent_combinations(usable_patterns(spark, base_dir))

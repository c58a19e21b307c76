"""Jobs about places: codes for misspelt names, poverty hot spots and comparable rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipmlens.operators import places
from ipmlens.operators.extract import current_extract, place_names, with_clean_name
from ipmlens.plans.star import Star, bounded_broadcast, load_star
from ipmlens.session import checkpoint_root, result_dir
from ipmlens.sources.tables import read_table
from ipmlens.sources.versions import publish
from ipmlens.spec import PLACEHOLDER_MUNICIPALITY, POOR_FLAG

NEIGHBOURS = 5


def place_name_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The municipality code of every place name in the raw extract, misspelt names included.

    Publishes three tables: ``names`` (returned), ``open_names`` (the names without a
    decision, most frequent first, to be coded by hand) and ``records`` (the
    current extract rows with ``found_cod_mpio`` and ``name_status``).
    """
    raw = read_table(spark, base_dir, "registro_plano")
    dim = read_table(spark, base_dir, "dim_municipio")
    dim_rows = dim.count()
    spellings = place_names(raw)
    named = with_clean_name(raw, spellings)
    known = dim.select("cod_mpio").distinct().withColumn("_known", F.lit(1))
    per_record = named.join(bounded_broadcast(known, dim_rows), "cod_mpio", "left").groupBy(
        "cod_departamento", "clean_name", "num_ficha").agg(F.max(F.col("_known").isNull().cast("int")).alias("_uncoded"))
    names = per_record.groupBy("cod_departamento", "clean_name").agg(
        F.count("*").alias("records"), F.sum("_uncoded").alias("uncoded"))
    candidates = with_clean_name(dim, place_names(dim)).where(F.col("clean_name") != PLACEHOLDER_MUNICIPALITY.upper())
    resolved = places.resolve_names(names, candidates, dim_rows).withColumnRenamed("clean_name", "nom_municipio")

    def write(folder: str) -> None:
        resolved.write.parquet(f"{folder}/names")
        found = spark.read.parquet(f"{folder}/names")
        found.where("status = 'open'").orderBy(F.desc("records")).write.parquet(f"{folder}/open_names")
        codes = found.select("cod_departamento", F.col("nom_municipio").alias("clean_name"),
                             F.col("cod_mpio").alias("found_cod_mpio"), F.col("status").alias("name_status"))
        with_clean_name(current_extract(raw), spellings).join(
            bounded_broadcast(codes, codes.count()), ["cod_departamento", "clean_name"], "left").write.parquet(
            f"{folder}/records")

    return spark.read.parquet(f"{publish(spark, result_dir(spark, 'place_names', base_dir), write)}/names")


def _flagged_counts(star: Star) -> DataFrame:
    """People and poor of every municipality with records whose poverty flag is known."""
    known = star.records().where(F.col(POOR_FLAG).isin(0, 1))
    return known.groupBy("municipio_sk").agg(F.count("*").alias("people"), F.sum(POOR_FLAG).alias("poor"))


def municipality_hot_spots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipalities whose poverty rate resembles or contrasts with that of their nearest neighbours."""
    checkpoint_root(spark)
    star = load_star(spark, base_dir)
    coded = star.municipio.where(
        F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
        & (F.trim("nom_municipio") != PLACEHOLDER_MUNICIPALITY)).select("municipio_sk", "latitud", "longitud")
    rates = _flagged_counts(star).join(bounded_broadcast(coded, star.fixed_dimension_rows()["municipio"]), "municipio_sk")
    rates = rates.withColumn("rate", 100 * F.col("poor") / F.col("people")).checkpoint()
    near = places.nearest_neighbours(rates, "municipio_sk", NEIGHBOURS)
    return places.local_moran(rates, near, "municipio_sk")


def municipality_rates_smoothed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poverty rates that compare large with small municipalities: few records count for less."""
    star = load_star(spark, base_dir)
    counts = _flagged_counts(star).join(star.join_side("municipio", ["cod_departamento"]), "municipio_sk")
    return places.smoothed_rates(counts, "municipio_sk", "cod_departamento")

"""Taking a new raw extract into the registry and republishing the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipmlens.jobs.batch import BUNDLE_REPORTS, BUNDLE_SCHEMA, bundle_records, report_bundle
from ipmlens.jobs.ops import cleaned_extract
from ipmlens.plans.star import Star, bounded_broadcast, load_star
from ipmlens.session import result_dir
from ipmlens.sources.json_report import json_report_scan, json_report_sink
from ipmlens.sources.versions import publish
from ipmlens.spec import POOR_FLAG, SCORE


def extract_records(clean: DataFrame, star: Star) -> DataFrame:
    """Clean extract rows with the attributes that the standard reports group by.

    Places and classes come from the star's dimensions, the first key where several match.
    """
    rows = star.fixed_dimension_rows()

    def looked_up(dim: str, natural: str, key: str, attributes: list[str]) -> DataFrame:
        first = F.min_by(F.struct(*attributes), key)
        side = getattr(star, dim).where(F.col(natural).isNotNull()).groupBy(natural).agg(first.alias(f"_{dim}"))
        return bounded_broadcast(side, rows[dim])

    places = looked_up("municipio", "cod_mpio", "municipio_sk", ["nom_municipio", "nom_departamento"])
    classes = looked_up("clasificacion", "clasificacion_desc", "clasificacion_sk", ["grupo_desc", "clasificacion_desc"])
    joined = clean.drop("nom_municipio").join(places, "cod_mpio", "left").join(
        classes.withColumnRenamed("clasificacion_desc", "clasificacion"), "clasificacion", "left")
    return joined.select(
        "_municipio.nom_municipio", "_municipio.nom_departamento", "nivel_educativo", "actividad_economica",
        "cotiza_pension", "_clasificacion.grupo_desc", "_clasificacion.clasificacion_desc",
        F.col("zona").alias("zona_desc"), "anio", F.when(F.col(POOR_FLAG).isin(0, 1), F.col(POOR_FLAG)).alias(POOR_FLAG), SCORE)


def registry_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the raw extract to the registry's records and republish the seven standard reports over both.

    Publishes ``records`` (with their ``source``), ``quarantine`` (extract rows without a valid
    id) and ``reports``, a UTF-8 JSON bundle whose rows are returned.
    """
    star = load_star(spark, base_dir)
    clean, bad = cleaned_extract(spark, base_dir)
    columns = [*sorted({c for cols in BUNDLE_REPORTS.values() for c in cols}), POOR_FLAG, SCORE]

    def write(folder: str) -> None:
        bad.write.parquet(f"{folder}/quarantine")
        for source, rows in (("registry", bundle_records(star)), ("extract", extract_records(clean, star))):
            rows.select(*columns).write.parquet(f"{folder}/records/source={source}")
        records = spark.read.parquet(f"{folder}/records").fillna(0, [POOR_FLAG])
        json_report_sink(report_bundle(records).coalesce(1), f"{folder}/reports")

    path = publish(spark, result_dir(spark, "registry_refresh", base_dir), write)
    return json_report_scan(spark, f"{path}/reports", schema=spark.createDataFrame([], BUNDLE_SCHEMA).schema)

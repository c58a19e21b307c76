"""The batch poverty reports over current records left-joined to the star.

Each function takes a session and the folder holding the star tables and
returns a lazy ``DataFrame``; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ipmlens.functions.columns import age_band, capitalized, pct_half_up
from ipmlens.operators import profiles
from ipmlens.operators.prepare import derive_person_columns as derive
from ipmlens.plans.star import Star, load_star
from ipmlens.session import result_dir
from ipmlens.sources.json_report import json_report_scan, json_report_sink, nest_records
from ipmlens.sources.versions import publish
from ipmlens.spec import GROUP_A, GROUP_B, RURAL, URBAN


def poverty_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, poor, mean score and rate per department; orphan places form a null group."""
    star = load_star(spark, base_dir)
    recs = star.left_records(["municipio"], {"municipio": ["nom_departamento"]})
    return profiles.poverty_by_department(recs)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per official group and subclass, the unresolved pair included."""
    star = load_star(spark, base_dir)
    recs = star.left_records(["clasificacion"], {"clasificacion": ["grupo_desc", "clasificacion_desc"]})
    return profiles.class_distribution(recs)


def poverty_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, poor, mean score and rate per urban or rural zone; unknown zones form a null group."""
    star = load_star(spark, base_dir)
    recs = star.left_records(["zona"], {"zona": ["zona_desc"]})
    return profiles.poverty_by_zone(recs)


def poverty_by_education(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, mean score and rate per education level (unmatched persons form a null group)."""
    star = load_star(spark, base_dir)
    persons = star.persona.select("persona_sk", "nivel_educativo")
    return profiles.person_profile(star.records(), persons, ["nivel_educativo"],
                                   columns=("people", "avg_score", "rate"))


def activity_by_pension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per economic activity and pension status, missing values kept."""
    star = load_star(spark, base_dir)
    persons = star.persona.select("persona_sk", "actividad_economica", "cotiza_pension")
    return profiles.person_profile(star.records(), persons, ["actividad_economica", "cotiza_pension"],
                                   columns=("people",))


def poverty_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile per survey year; the time dimension is de-duplicated so no record counts twice."""
    star = load_star(spark, base_dir)
    recs = star.left_records(["tiempo"], {"tiempo": ["anio"]})
    return profiles.poverty_by_year(recs)


def top_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten municipality and department pairs with the highest rounded mean score."""
    star = load_star(spark, base_dir)
    recs = star.left_records(["municipio"], {"municipio": ["nom_municipio", "nom_departamento"]})
    return profiles.top_municipalities(recs, 10)


def poverty_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile per age band derived from the person's age (null band kept)."""
    star = load_star(spark, base_dir)
    persons = star.persona.select("persona_sk", age_band("edad").alias("age_band"))
    return profiles.person_profile(star.records(), persons, ["age_band"])


def poverty_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile per sex with spelling variants merged (null or unmatched kept as null)."""
    star = load_star(spark, base_dir)
    persons = star.persona.select("persona_sk", capitalized("sexo").alias("sexo"))
    return profiles.person_profile(star.records(), persons, ["sexo"])


def derive_person_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current record with its age band and a poor / not-poor label."""
    star = load_star(spark, base_dir)
    recs = star.left_records(["persona"], {"persona": ["edad"]})
    return derive(recs).select("persona_fact_sk", "edad", "age_band", "estado_pobreza")


def sliced_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department profile restricted to rural zones and groups A and B."""
    star = load_star(spark, base_dir)
    recs = star.left_records(
        ["municipio", "clasificacion", "zona"],
        {"municipio": ["nom_departamento"], "clasificacion": ["grupo_desc"], "zona": ["tipo"]},
    )
    sliced = recs.where((F.col("tipo") == RURAL) & F.col("grupo_desc").isin(GROUP_A, GROUP_B))
    return profiles.poverty_by_department(sliced)


def kmeans_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per stored segment and official group, in long form (null group kept)."""
    star = load_star(spark, base_dir)
    recs = star.left_records(["clasificacion"], {"clasificacion": ["grupo_desc"]})
    return profiles.segment_group_counts(recs, "cluster_kmeans")


def kmeans_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored segment: size, mean score, share poor and means of I1..I5."""
    star = load_star(spark, base_dir)
    return profiles.segment_profile(star.records(), "cluster_kmeans")


def municipality_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate per municipality and year, with the change from its previous year present."""
    star = load_star(spark, base_dir)
    recs = (star.records()
            .join(star.join_side("municipio", []), "municipio_sk", "inner")
            .join(star.join_side("tiempo", ["anio"]), "tiempo_sk", "inner"))
    prof = recs.groupBy("municipio_sk", "anio").agg(
        F.count(F.lit(1)).alias("people"),
        pct_half_up(F.sum("es_pobre_ipm"), F.count(F.lit(1)), 2).alias("rate"),
    )
    # The window runs over one row per municipality and year, partitioned by place.
    w = Window.partitionBy("municipio_sk").orderBy("anio")
    return prof.withColumn("change", F.round(F.col("rate") - F.lag("rate").over(w), 2))


def zone_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urban and rural poverty rate per year and the rural-minus-urban gap."""
    star = load_star(spark, base_dir)
    recs = (star.records()
            .join(star.join_side("zona", ["tipo"]), "zona_sk", "inner")
            .join(star.join_side("tiempo", ["anio"]), "tiempo_sk", "inner"))

    def rate_in(kind: str):
        inside = F.col("tipo") == kind
        return pct_half_up(F.sum(F.when(inside, F.col("es_pobre_ipm"))),
                           F.count_if(inside), 2)

    out = recs.groupBy("anio").agg(rate_in(URBAN).alias("urban_rate"),
                                   rate_in(RURAL).alias("rural_rate"))
    return out.withColumn("gap", F.round(F.col("rural_rate") - F.col("urban_rate"), 2))


BUNDLE_COLUMNS = ("report", "key1", "key2", "people", "poor", "avg_score", "rate")
BUNDLE_SCHEMA = ("report string, key1 string, key2 string, people bigint, poor bigint, "
                 "avg_score double, rate double")

# Report name -> its one or two grouping columns, in bundle order.
BUNDLE_REPORTS: dict[str, tuple[str, ...]] = {
    "by_department": ("nom_departamento",),
    "by_class": ("grupo_desc", "clasificacion_desc"),
    "by_zone": ("zona_desc",),
    "by_education": ("nivel_educativo",),
    "by_activity_pension": ("actividad_economica", "cotiza_pension"),
    "by_year": ("anio",),
    "top_municipalities": ("nom_municipio", "nom_departamento"),
}


def report_groups(records: DataFrame, measures: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Every group of the seven standard reports (report, key1, key2) with its ``measures``, per value of ``by``.

    All seven groupings are computed by a single aggregation with grouping
    sets: the wide records are read once, expanded per grouping set inside
    the map stage and combined before the shuffle.
    """
    names = list(BUNDLE_REPORTS)
    keys = sorted({c for cols in BUNDLE_REPORTS.values() for c in cols})
    rec = records.withColumn("anio", F.col("anio").cast("string"))
    sets = [[F.col(c) for c in (*by, *BUNDLE_REPORTS[n])] for n in names]
    agg = rec.groupingSets(sets, *by, *keys).agg(F.grouping_id(*by, *keys).alias("_gid"), *measures)
    # Which grouping set produced a row: the columns not grouped have their bit set.
    label = None
    for n in names:
        gid = sum(1 << (len(keys) - 1 - i) for i, c in enumerate(keys) if c not in BUNDLE_REPORTS[n])
        cond = F.col("_gid") == gid
        label = F.when(cond, F.lit(n)) if label is None else label.when(cond, F.lit(n))
    tagged = agg.withColumn("report", label)
    key1 = None
    key2 = None
    for n, cols in BUNDLE_REPORTS.items():
        cond = F.col("report") == n
        k1 = F.col(cols[0]).cast("string")
        k2 = F.col(cols[1]).cast("string") if len(cols) > 1 else F.lit(None).cast("string")
        key1 = F.when(cond, k1) if key1 is None else key1.when(cond, k1)
        key2 = F.when(cond, k2) if key2 is None else key2.when(cond, k2)
    others = [c for c in agg.columns if c not in (*by, *keys, "_gid")]
    return tagged.select(*by, "report", key1.alias("key1"), key2.alias("key2"), *others)


def top_groups_only(groups: DataFrame, top_k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """``groups`` with only the best ``top_k`` places by ``avg_score`` in the municipality report."""
    # The window runs over that report's groups (one row per municipality and department).
    w = Window.partitionBy(*by, "report").orderBy(
        F.col("avg_score").desc_nulls_last(), F.col("key1").asc_nulls_last(), F.col("key2").asc_nulls_last())
    ranked = groups.withColumn("_rank", F.when(F.col("report") == "top_municipalities", F.row_number().over(w)))
    return ranked.where(F.col("_rank").isNull() | (F.col("_rank") <= top_k)).drop("_rank")


def report_bundle(records: DataFrame, top_k: int = 10) -> DataFrame:
    """The seven standard reports as one long table (report, key1, key2, measures)."""
    return top_groups_only(report_groups(records, profiles.poverty_measures()), top_k).select(*BUNDLE_COLUMNS)


def bundle_records(star: Star, records: DataFrame | None = None) -> DataFrame:
    """Current (or the given) records with every attribute that the bundle's reports group by."""
    return star.left_records(
        ["municipio", "persona", "clasificacion", "zona", "tiempo"],
        {"municipio": ["nom_municipio", "nom_departamento"],
         "persona": ["nivel_educativo", "actividad_economica", "cotiza_pension"],
         "clasificacion": ["grupo_desc", "clasificacion_desc"], "zona": ["zona_desc"], "tiempo": ["anio"]}, records)


def batch_report_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch job: seven poverty reports written as one UTF-8 JSON bundle; returns the saved rows."""
    bundle = report_bundle(bundle_records(load_star(spark, base_dir)))
    path = publish(spark, result_dir(spark, "batch_report_bundle", base_dir),
                   lambda path: json_report_sink(bundle.coalesce(1), path))
    schema = spark.createDataFrame([], BUNDLE_SCHEMA).schema
    return json_report_scan(spark, path, schema=schema)


def report_nest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone report nested into one row of ordered records, as the JSON bundle stores it."""
    zones = poverty_by_zone(spark, base_dir)
    return nest_records(zones, "by_zone", ["zona_desc", "people", "poor", "avg_score", "rate"],
                        [("rate", False, True), ("zona_desc", True, True)])


def poverty_by_department_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, poor, mean score and rate per department and survey year (department trends).

    Current records left-joined to place and de-duplicated time; unknown
    places or months form null groups.
    """
    star = load_star(spark, base_dir)
    recs = star.left_records(["municipio", "tiempo"], {"municipio": ["nom_departamento"], "tiempo": ["anio"]})
    return profiles.poverty_profile(recs, ["nom_departamento", "anio"])

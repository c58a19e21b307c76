"""Data-engineering jobs: deduplication, loads, validation, change feeds, extracts.

Jobs that must leave a table behind write it below the session's
``spark.checkpoint.dir`` (a fresh folder per run) and return the table read
back, so the returned ``DataFrame`` starts from the written files rather than
from the whole lineage that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipmlens.functions.columns import days_between, late_delivery, pct_half_up, utc_month_key
from ipmlens.operators import extract, loads, prepare, quality, registry, stats
from ipmlens.plans.star import current_records, dedupe_dimension, load_star
from ipmlens.session import result_dir, work_dir
from ipmlens.sources.tables import SCHEMAS, read_table
from ipmlens.sources.versions import publish
from ipmlens.spec import INDICATORS


def _write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None,
                    schema=None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def fact_dedupe_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact with one current row per record (latest ``fecha_carga``) and return it."""
    fact = read_table(spark, base_dir, "fact_caracteristicas")
    path = f"{work_dir(spark, 'fact_dedupe_latest')}/fact_current"
    return _write_and_read(spark, current_records(fact), path, schema=SCHEMAS["fact_caracteristicas"])


def fact_incremental_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load deliveries day by day into a target table (restartable) and return the target."""
    fact = read_table(spark, base_dir, "fact_caracteristicas")
    target = result_dir(spark, "fact_incremental_append", base_dir)
    loads.apply_load_days(spark, fact, target)
    return loads.read_target(spark, target, SCHEMAS["fact_caracteristicas"])


def fact_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every delivery; write clean rows and quarantined failures; return the failures.

    The checks run once: the deliveries are written in one job into two
    folders, ``status=clean`` (the clean table) and ``status=quarantine``
    (failing deliveries with their reasons), and the failure list is read
    back from the quarantine folder.
    """
    star = load_star(spark, base_dir)
    checked = quality.checked_fact(star)
    root = work_dir(spark, "fact_validation_quarantine")
    status = F.when(F.size("_reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(
        f"{root}/deliveries")
    # Partition pruning reads only the quarantine folder (empty when nothing failed).
    quarantine = spark.read.parquet(f"{root}/deliveries").where(F.col("status") == "quarantine")
    return quality.failure_rows(quarantine)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, range, orphan, duplicate-key and repeated-row counts; written per run."""
    star = load_star(spark, base_dir)
    return _write_and_read(spark, quality.quality_report(star), f"{work_dir(spark, 'quality_report')}/report")


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per survey month: deliveries, late deliveries and the longest delay in days."""
    fact = read_table(spark, base_dir, "fact_caracteristicas")
    # Identical repeated deliveries share (record key, load time): count them once.
    rows = fact.select("persona_fact_sk", "fecha_carga", "fecha_encuesta").dropDuplicates(
        ["persona_fact_sk", "fecha_carga"])
    return rows.groupBy(utc_month_key("fecha_encuesta").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(late_delivery("fecha_encuesta", "fecha_carga")).alias("late"),
        F.max(days_between("fecha_carga", "fecha_encuesta")).alias("max_delay_days"),
    ).select("month", "deliveries", "late", pct_half_up("late", "deliveries", 2).alias("late_pct"),
             "max_delay_days")


def distinct_people_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct persons per municipality with a DataSketches HLL sketch.

    With lgConfigK 14 the relative standard error is about 0.8%; small sets
    are held as exact coupon lists, so tiny municipalities come out exact.
    Sketches are merged after the shuffle, so a municipality holding a large
    share of the rows costs one sketch per map task, and they can be stored
    and merged again for roll-ups.
    """
    fact = read_table(spark, base_dir, "fact_caracteristicas")
    sketches = fact.groupBy("municipio_sk").agg(F.hll_sketch_agg("persona_sk", 14).alias("_sketch"))
    return sketches.select("municipio_sk", F.hll_sketch_estimate("_sketch").cast("long").alias("people_approx"))


def score_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the score per municipality (rank error 1e-4)."""
    recs = current_records(read_table(spark, base_dir, "fact_caracteristicas"))
    q = recs.where(F.col("ipm_score").isNotNull()).groupBy("municipio_sk").agg(
        F.percentile_approx("ipm_score", [0.5, 0.9], 10_000).alias("_q"))
    return q.select("municipio_sk", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))


def deprivation_pattern_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per distinct combination of the fifteen flags, with its mean score."""
    recs = prepare.usable_records(current_records(read_table(spark, base_dir, "fact_caracteristicas")))
    pat = prepare.indicator_pattern()
    return recs.groupBy(pat.alias("pattern")).agg(
        F.count(F.lit(1)).alias("people"),
        F.round(F.avg("ipm_score"), 4).alias("mean_score"),
    ).select("pattern", (F.length("pattern") - F.length(F.regexp_replace("pattern", "1", "")))
             .cast("int").alias("deprivations"), "people", "mean_score")


def unpivot_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of the indicator block: one row per record and indicator."""
    recs = current_records(read_table(spark, base_dir, "fact_caracteristicas"))
    return prepare.unpivot_indicators(recs)


def time_dimension_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ``tiempo_sk`` of the time dimension."""
    return dedupe_dimension(read_table(spark, base_dir, "dim_tiempo"), "tiempo_sk")


def population_pyramid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered persons by sex (variants merged) and age band."""
    return prepare.population_pyramid(read_table(spark, base_dir, "dim_persona"), "age_band")


def variable_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of age in ten-year bins (0..110; 120 falls in the last bin) with shares."""
    p = read_table(spark, base_dir, "dim_persona")
    bins = spark.range(0, 120, 10).select(F.col("id").cast("int").alias("bin_start"))
    return stats.histogram(p, "edad", 10, 0, 120, bins)


def change_feed_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person changes of each normalised type per UTC day."""
    return registry.daily_change_counts(read_table(spark, base_dir, "novedades_persona"))


def person_registry_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed into the person dimension and write the merged version."""
    dim = read_table(spark, base_dir, "dim_persona")
    feed = read_table(spark, base_dir, "novedades_persona")
    merged = registry.apply_changes(dim, feed)
    root = result_dir(spark, "person_registry", base_dir)
    return spark.read.parquet(publish(spark, root, lambda path: merged.write.parquet(path)))


def person_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each person with its validity interval, written as a table."""
    dim = read_table(spark, base_dir, "dim_persona")
    feed = read_table(spark, base_dir, "novedades_persona")
    hist = registry.person_history(dim, feed)
    return _write_and_read(spark, hist, f"{work_dir(spark, 'person_history')}/history")


def cleaned_extract(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(clean and decoded current rows of the raw extract, current rows without a valid record id)."""
    raw = read_table(spark, base_dir, "registro_plano")
    book = read_table(spark, base_dir, "diccionario_codigos")
    book_rows = book.count()
    current = extract.current_extract(raw)
    valid, bad = extract.split_valid_ids(current)
    return extract.clean_and_decode(valid, book, book_rows, extract.place_names(raw)), bad


def extract_clean_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and decode the raw extract; quarantine bad record ids; write the clean table."""
    clean, bad = cleaned_extract(spark, base_dir)
    root = work_dir(spark, "extract_clean_decode")
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return _write_and_read(spark, clean, f"{root}/clean")


def star_build_from_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build five dimensions and a fact from the extract; report rows written per table.

    The clean rows are written once and every table is built from them; the
    dimensions are written first and their row counts decide which of them
    the fact's key lookups may broadcast.
    """
    clean, _ = cleaned_extract(spark, base_dir)
    root = work_dir(spark, "star_build")
    clean_path = f"{root}/_clean"
    clean.write.mode("errorifexists").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    written: dict[str, DataFrame] = {}
    for name, df in extract.build_dimensions(clean).items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        written[name] = spark.read.parquet(f"{root}/{name}")
    rows = {name: df.count() for name, df in written.items() if name != "persona"}
    extract.build_fact(clean, written, rows).write.mode("errorifexists").parquet(f"{root}/fact")
    written["fact"] = spark.read.parquet(f"{root}/fact")
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


WIDE_COLUMNS = ("persona_fact_sk", "persona_sk", "municipio_sk", "nom_municipio", "nom_departamento",
                "sexo", "edad", "alfabetismo", "nivel_educativo", "cotiza_pension", "actividad_economica",
                "grupo_desc", "clasificacion_desc", "zona_desc", "anio", "ipm_score", "es_pobre_ipm",
                "cluster_kmeans")


def _wide_records(spark: SparkSession, base_dir: str) -> DataFrame:
    star = load_star(spark, base_dir)
    wide = star.left_records(
        ["municipio", "persona", "clasificacion", "zona", "tiempo"],
        {"municipio": ["nom_municipio", "nom_departamento"],
         "persona": ["sexo", "edad", "alfabetismo", "nivel_educativo", "cotiza_pension",
                     "actividad_economica"],
         "clasificacion": ["grupo_desc", "clasificacion_desc"], "zona": ["zona_desc"],
         "tiempo": ["anio"]})
    return wide.select(*WIDE_COLUMNS, *INDICATORS)


def wide_table_materialize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the joined person-record table partitioned by year (null year in its own partition)."""
    wide = _wide_records(spark, base_dir)
    path = f"{work_dir(spark, 'wide_table')}/wide"
    # Gathers each year's rows, and splits a large year over several tasks.
    wide.hint("rebalance", F.col("anio")).write.mode("errorifexists").partitionBy("anio").parquet(path)
    return spark.read.parquet(path).select(*WIDE_COLUMNS, *INDICATORS)

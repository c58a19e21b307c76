"""Reports served to the web explorer, over matched records.

A record counts here only when its person, place, class and zone keys all
resolve (inner joins); see ``Star.matched_records``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ipmlens.functions.columns import (
    capitalized, mean_half_up, pct_half_up, rate_band, severity_level, spanish_sort_key,
    split_group_label,
)
from ipmlens.functions.text import normalised_answer
from ipmlens.operators import crosstabs, explore, indicators, profiles, stats
from ipmlens.plans.star import Star, load_star
from ipmlens.spec import (
    EDUCATION_INDICATORS, GROUP_A, HOUSING_INDICATORS, INDICATORS, PLACEHOLDER_MUNICIPALITY, RURAL,
    URBAN,
)

PAGE_SIZE = 15


def _matched(star: Star, persona=(), municipio=(), clasificacion=(), zona=(), extra_left=(),
             tiempo=()) -> DataFrame:
    attrs = {"persona": list(persona), "municipio": list(municipio),
             "clasificacion": list(clasificacion), "zona": list(zona), "tiempo": list(tiempo)}
    return star.matched_records(attrs, extra_left=extra_left)


def wide_person_table_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined person-record table of matched records, with the listed attributes."""
    star = load_star(spark, base_dir)
    m = _matched(star, ["sexo", "edad", "nivel_educativo", "actividad_economica"],
                 ["nom_municipio", "nom_departamento"], ["grupo_desc", "clasificacion_desc"],
                 ["zona_desc"])
    return m.select("persona_fact_sk", "nom_municipio", "nom_departamento", "sexo", "edad",
                    "nivel_educativo", "actividad_economica", "grupo_desc", "clasificacion_desc",
                    "zona_desc", "ipm_score", "es_pobre_ipm", "cluster_kmeans")


def poverty_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, poor and mean-based rate per economic activity over matched records."""
    star = load_star(spark, base_dir)
    return profiles.poverty_by_activity(_matched(star, ["actividad_economica"]))


def poverty_by_year_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly profile of matched records with a known year (mean-based rate)."""
    star = load_star(spark, base_dir)
    m = _matched(star, extra_left=["tiempo"], tiempo=["anio"]).where(F.col("anio").isNotNull())
    return profiles.poverty_profile(m, ["anio"], rate_form=profiles.MEAN,
                                    columns=("people", "poor", "rate", "avg_score"))


def headline_stats(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """One row of headline figures and the label of the commonest deprivation.

    The records are summed once, per municipality name and segment; everything
    else comes from those few cells. The fifteen indicator totals are then unpivoted,
    labelled from the catalogue, and folded back to one row.
    """
    star = load_star(spark, base_dir, with_catalogue=True, current_fact=current_fact)
    m = _matched(star, municipio=["nom_municipio"])
    cells = m.groupBy("nom_municipio", "cluster_kmeans").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("es_pobre_ipm") == 1).alias("poor"),
        F.count_if(F.col("es_pobre_ipm") == 0).alias("not_poor"),
        F.sum("es_pobre_ipm").alias("flags"), F.count("es_pobre_ipm").alias("flagged"),
        F.sum("ipm_score").alias("score"), F.count("ipm_score").alias("scored"),
        *[F.count_if(F.col(c) == 1).alias(c) for c in INDICATORS],
    )
    figures = ["records", "poor", "not_poor", "pct_poor", "mean_score", "municipalities", "segments"]
    summed = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("records", "poor", "not_poor", *INDICATORS)}
    main = cells.agg(
        summed["records"], summed["poor"], summed["not_poor"],
        pct_half_up(F.sum("flags"), F.sum("flagged"), 1).alias("pct_poor"),
        F.round(F.try_divide(F.sum("score"), F.sum("scored")), 2).alias("mean_score"),
        F.size(F.collect_set("nom_municipio")).cast("long").alias("municipalities"),
        F.size(F.collect_set("cluster_kmeans")).cast("long").alias("segments"),
        *[summed[c] for c in INDICATORS],
    )
    totals = main.unpivot(figures, list(INDICATORS), "codigo", "total")
    cat = star.catalogue_side().select("codigo", "etiqueta", "orden")
    labelled = totals.join(cat, "codigo", "left")
    top = F.min_by("etiqueta", F.struct((-F.col("total")).alias("t"), F.col("orden").alias("o")))
    return labelled.groupBy(*figures).agg(top.alias("top_deprivation"))


def dataset_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, places, first and last year, and the number of catalogue indicators."""
    star = load_star(spark, base_dir, with_catalogue=True)
    m = _matched(star, municipio=["nom_municipio"], extra_left=["tiempo"], tiempo=["anio"])
    main = m.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("nom_municipio").alias("municipalities"),
        F.min("anio").alias("first_year"),
        F.max("anio").alias("last_year"),
    )
    ind = star.catalogue.agg(F.count(F.lit(1)).alias("indicators"))
    return crosstabs.combine_single_rows(main, ind)


def group_distribution(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """People per official group in the dimension's order; null for an empty group."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    counts = _matched(star, clasificacion=["grupo_desc"]).groupBy("grupo_desc").agg(
        F.count(F.lit(1)).alias("people"))
    domain = crosstabs.domain_positions(star.clasificacion, "grupo_desc", "grupo_cod")
    return domain.join(counts, "grupo_desc", "left").select("position", "grupo_desc", "people")


def indicator_totals(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Deprived records per catalogue indicator with its label, ranked."""
    star = load_star(spark, base_dir, with_catalogue=True, current_fact=current_fact)
    return indicators.indicator_totals(_matched(star), star.catalogue_side())


def literacy_counts(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Records per literacy answer, spelling variants merged, nulls dropped.

    Records are first counted per stored spelling, so the Unicode
    normalisation runs once per distinct spelling rather than per record.
    """
    star = load_star(spark, base_dir, current_fact=current_fact)
    raw = _matched(star, ["alfabetismo"]).where(F.col("alfabetismo").isNotNull()).groupBy(
        "alfabetismo").agg(F.count(F.lit(1)).alias("people"))
    return raw.groupBy(normalised_answer("alfabetismo").alias("alfabetismo")).agg(
        F.sum("people").cast("long").alias("people"))


def score_boxplot(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Box-plot statistics of the score per official group."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    return stats.boxplot_stats(_matched(star, clasificacion=["grupo_desc"]), "grupo_desc", "ipm_score")


def segment_score_values(spark: SparkSession, base_dir: str, group: str = GROUP_A) -> DataFrame:
    """The non-null scores of one official group (the box plot's input)."""
    star = load_star(spark, base_dir)
    m = _matched(star, clasificacion=["grupo_desc"])
    return explore.segment_values(m, "grupo_desc", group, "ipm_score", id_col="persona_fact_sk")


def score_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose score lies outside their group's box-plot fences."""
    star = load_star(spark, base_dir)
    m = _matched(star, clasificacion=["grupo_desc"])
    max_groups = star.fixed_dimension_rows()["clasificacion"]
    return stats.fence_outliers(m, "grupo_desc", "ipm_score", "persona_fact_sk", max_groups)


def indicator_correlation(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Pearson correlation of all 225 ordered indicator pairs, with labels."""
    star = load_star(spark, base_dir, with_catalogue=True, current_fact=current_fact)
    corr = indicators.indicator_correlation(_matched(star))
    return indicators.label_pairs(corr, star.catalogue_side())


def correlation_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of the 105 indicator pairs within urban and within rural zones."""
    star = load_star(spark, base_dir)
    m = _matched(star, zona=["tipo"]).where(F.col("tipo").isin(URBAN, RURAL))
    return indicators.indicator_correlation(m, group_col="tipo", include_mirror=False)


def cluster_indicator_means(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Mean of each indicator within each stored segment (3 dp)."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    out = indicators.segment_indicator_means(_matched(star), "cluster_kmeans")
    return out.withColumnRenamed("cluster_kmeans", "cluster")


def cluster_stats(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Size, mean score and share poor of each stored segment."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    m = _matched(star).where(F.col("cluster_kmeans").isNotNull())
    return m.groupBy(F.col("cluster_kmeans").alias("cluster")).agg(
        F.count(F.lit(1)).alias("people"),
        mean_half_up("ipm_score", 2).alias("mean_score"),
        pct_half_up(F.sum("es_pobre_ipm"), F.count("es_pobre_ipm"), 1).alias("pct_poor"),
    )


def cluster_group_crosstab(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Records per stored segment and official group present, zero-filled."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    m = _matched(star, clasificacion=["grupo_desc"]).where(F.col("cluster_kmeans").isNotNull())
    m = m.withColumnRenamed("cluster_kmeans", "cluster")
    # Pivot on the dimension's labels (no extra pass to find them), then keep
    # only the groups that occur among these records.
    grid = crosstabs.zero_filled_grid(m, "cluster", "grupo_desc", _group_labels(star))
    # One row per segment and group: the window is bounded by the dimensions.
    grid = grid.withColumn("_group_total", F.sum("people").over(Window.partitionBy("grupo_desc")))
    return grid.where(F.col("_group_total") > 0).drop("_group_total")


def cluster_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored segment's majority official group and its purity (%)."""
    star = load_star(spark, base_dir)
    m = _matched(star, clasificacion=["grupo_desc"]).where(F.col("cluster_kmeans").isNotNull())
    counts = m.groupBy(F.col("cluster_kmeans").alias("cluster"), "grupo_desc").agg(
        F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("cluster").agg(
        F.sum("n").alias("people"),
        F.min_by("grupo_desc", F.struct((-F.col("n")).alias("neg"), F.col("grupo_desc").alias("g")))
        .alias("majority_group"),
        F.max("n").alias("_top"),
    )
    return per.select("cluster", F.col("people").cast("long"), "majority_group",
                      pct_half_up("_top", "people", 2).alias("purity"))


def _group_labels(star: Star) -> list[str]:
    """The official group labels, from the (fixed, row-checked) class dimension."""
    if star.fixed_dimension_rows()["clasificacion"] > 10_000:
        raise ValueError("class dimension is too large to use its groups as pivot columns")
    rows = star.clasificacion.select("grupo_desc", "grupo_cod").distinct().orderBy("grupo_cod").collect()
    return sorted({r["grupo_desc"] for r in rows if r["grupo_desc"] is not None})


def sex_group_crosstab(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Records per sex (variants merged) and each official group, zero-filled."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    m = _matched(star, ["sexo"], clasificacion=["grupo_desc"]).withColumn("sexo", capitalized("sexo"))
    m = m.where(F.col("sexo").isNotNull())
    return crosstabs.zero_filled_grid(m, "sexo", "grupo_desc", _group_labels(star))


def zone_group_crosstab(spark: SparkSession, base_dir: str, current_fact: str | None = None) -> DataFrame:
    """Records per zone and each official group, zero-filled."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    m = _matched(star, clasificacion=["grupo_desc"], zona=["zona_desc"])
    return crosstabs.zero_filled_grid(m, "zona_desc", "grupo_desc", _group_labels(star))


def top_municipalities_coded(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten coded municipalities with the highest mean score; the placeholder goes first."""
    star = load_star(spark, base_dir)
    m = explore.exclude_placeholder(_matched(star, municipio=["nom_municipio", "nom_departamento"]),
                                    "nom_municipio", PLACEHOLDER_MUNICIPALITY)
    prof = profiles.poverty_profile(m, ["nom_municipio", "nom_departamento"], rate_form=profiles.MEAN)
    order = [F.col("avg_score").desc_nulls_last(), F.col("nom_municipio").asc_nulls_last(),
             F.col("nom_departamento").asc_nulls_last()]
    return profiles.ranked_top(prof, order, k).select(
        "rank", "nom_municipio", "nom_departamento", "people", "poor", "avg_score", "rate")


def top_municipality_scores(spark: SparkSession, base_dir: str, k: int = 15,
                            current_fact: str | None = None) -> DataFrame:
    """The fifteen names with the highest unrounded mean score (equal names merge)."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    m = _matched(star, municipio=["nom_municipio"])
    prof = m.groupBy("nom_municipio").agg(F.avg("ipm_score").alias("_mean"))
    order = [F.col("_mean").desc_nulls_last(), F.col("nom_municipio").asc_nulls_last()]
    return profiles.ranked_top(prof, order, k).select(
        "rank", "nom_municipio", F.round("_mean", 2).alias("avg_score"))


def top_activities_by_poor(spark: SparkSession, base_dir: str, k: int = 8,
                           current_fact: str | None = None) -> DataFrame:
    """The eight activities with most poor records, with poor and not-poor counts."""
    star = load_star(spark, base_dir, current_fact=current_fact)
    m = _matched(star, ["actividad_economica"]).where(F.col("actividad_economica").isNotNull())
    counts = m.groupBy("actividad_economica").agg(
        F.count_if(F.col("es_pobre_ipm") == 1).alias("poor"),
        F.count_if(F.col("es_pobre_ipm") == 0).alias("not_poor"),
    )
    order = [F.col("poor").desc(), F.col("actividad_economica").asc()]
    return profiles.ranked_top(counts, order, k).select("rank", "actividad_economica", "poor", "not_poor")


def municipality_profile_of(star: Star) -> DataFrame:
    """Per municipality: people, poor, rate (1 dp), mean score, main zone and majority group.

    The records are aggregated once, into cells by municipality, zone and
    group. Zone and group totals are window sums over those few cells per
    municipality, and one final aggregate per municipality picks the totals,
    the main zone and the majority group, so the record pipeline runs once.
    """
    m = _matched(star, clasificacion=["grupo_desc"], zona=["zona_desc"])
    cells = m.groupBy("municipio_sk", "zona_desc", "grupo_desc").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("es_pobre_ipm").alias("poor"),
        F.sum("ipm_score").alias("score_sum"),
        F.count("ipm_score").alias("score_n"),
    )
    cells = cells.withColumn("_zone_n", F.sum("n").over(Window.partitionBy("municipio_sk", "zona_desc"))) \
        .withColumn("_group_n", F.sum("n").over(Window.partitionBy("municipio_sk", "grupo_desc")))
    # Ties go to the smaller label in byte order.
    totals = cells.groupBy("municipio_sk").agg(
        F.sum("n").alias("people"), F.sum("poor").alias("poor"),
        F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("_mean"),
        F.min_by("zona_desc", F.struct((-F.col("_zone_n")).alias("k"), F.col("zona_desc").alias("v")))
        .alias("main_zone"),
        F.min_by("grupo_desc", F.struct((-F.col("_group_n")).alias("k"), F.col("grupo_desc").alias("v")))
        .alias("majority_group"),
    )
    names = star.join_side("municipio", ["nom_municipio", "nom_departamento"])
    out = totals.join(names, "municipio_sk")
    return out.select(
        "municipio_sk", "nom_municipio", "nom_departamento",
        F.col("people").cast("long"), F.col("poor").cast("long"),
        pct_half_up("poor", "people", 1).alias("rate"),
        F.round("_mean", 2).alias("avg_score"), "main_zone", "majority_group")


def municipality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The explorer's municipality table."""
    return municipality_profile_of(load_star(spark, base_dir))


def _placed(profile: DataFrame, page_size: int) -> DataFrame:
    """``profile`` with each municipality's place and page, by rate then Spanish name order.

    The ordering window has no partition: it runs over the municipality
    profile, one row per municipality, which the place dimension bounds.
    """
    w = Window.orderBy(F.col("rate").desc_nulls_last(), spanish_sort_key("nom_municipio").asc(),
                       F.col("municipio_sk").asc())
    total = F.count(F.lit(1)).over(Window.partitionBy())
    return profile.withColumn("position", F.row_number().over(w).cast("long")).withColumns({
        "page": F.ceil(F.col("position") / page_size).cast("long"),
        "pages": F.ceil(total / page_size).cast("long")})


def explorer_page(spark: SparkSession, base_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every municipality placed on numbered pages, by rate then Spanish name order."""
    return _placed(municipality_profile_of(load_star(spark, base_dir)), page_size).select(
        "municipio_sk", "nom_municipio", "rate", "position", "page", "pages")


def page_of(placed: DataFrame, requests: Sequence[int]) -> DataFrame:
    """Rows of the requested pages, with ``requested``; a page past the last shows page 1 instead."""
    asked = placed.withColumn("requested", F.explode(F.array(*(F.lit(int(n)) for n in requests))))
    shown = F.when(F.col("requested") <= F.col("pages"), F.col("requested")).otherwise(1)
    return asked.where(F.col("page") == shown)


def explorer_page_select(spark: SparkSession, base_dir: str, requests: Sequence[int] = (2, 1000)) -> DataFrame:
    """The municipalities on each requested explorer page."""
    profile = municipality_profile_of(load_star(spark, base_dir))
    return page_of(_placed(profile, PAGE_SIZE), requests).select(
        "requested", "page", "pages", "position", "municipio_sk", "nom_municipio", "people", "poor", "rate",
        "avg_score", "main_zone", "majority_group")


def explorer_sort_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each municipality's place by lowest rate, by name and by largest population."""
    profile = municipality_profile_of(load_star(spark, base_dir))
    ties = [spanish_sort_key("nom_municipio").asc(), F.col("municipio_sk").asc()]
    orders = {"by_rate_asc": [F.coalesce("rate", F.lit(0.0)).asc(), *ties], "by_name": ties,
              "by_people": [F.col("people").desc(), *ties]}
    return profile.select("municipio_sk", *(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias(name) for name, order in orders.items()))


def headline_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline figures as text, ready to show."""
    styles = {"records": "count", "poor": "count", "not_poor": "count", "pct_poor": "percent", "mean_score": "decimal"}
    return headline_stats(spark, base_dir).select(
        *(explore.format_measure(c, style).alias(c) for c, style in styles.items()),
        F.col("municipalities").cast("string"), F.col("segments").cast("string"), "top_deprivation")


def targeting_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per municipality: poor people outside the poverty groups A and B, and people in them who are not poor."""
    star = load_star(spark, base_dir)
    people = star.records().where(F.col("es_pobre_ipm").isin(0, 1)).join(
        star.join_side("clasificacion", ["grupo_cod"]), "clasificacion_sk")
    poor, targeted = F.col("es_pobre_ipm") == 1, F.col("grupo_cod").isin(1, 2)
    counts = people.groupBy("municipio_sk").agg(
        F.count_if(poor).alias("poor"), F.count_if(poor & ~targeted).alias("missed"),
        F.count_if(targeted).alias("targeted"), F.count_if(targeted & ~poor).alias("leaked"))
    return counts.join(star.join_side("municipio", ["nom_municipio", "nom_departamento"]), "municipio_sk").select(
        "municipio_sk", "nom_municipio", "nom_departamento", "poor", "missed",
        pct_half_up("missed", "poor").alias("missed_pct"), "targeted", "leaked",
        pct_half_up("leaked", "targeted").alias("leaked_pct"))


def municipality_name_search(spark: SparkSession, base_dir: str, q: str = "san") -> DataFrame:
    """Municipalities whose name contains ``q``, ignoring case but not accents."""
    prof = municipality_profile_of(load_star(spark, base_dir))
    return explore.name_search(prof, "nom_municipio", q).select("municipio_sk", "nom_municipio")


def municipality_rate_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter band and display severity of each municipality's rate."""
    prof = municipality_profile_of(load_star(spark, base_dir))
    r = F.round("rate", 1)
    return prof.select(
        "municipio_sk", r.alias("rate_1dp"), rate_band(r).alias("band"),
        severity_level(r, [80, 50], ["alta", "media", "baja"]).alias("severity"))


def _indicator_profile(star: Star) -> DataFrame:
    return indicators.indicator_profile(_matched(star, zona=["tipo"]), star.catalogue_side())


def indicator_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per indicator: dimension, slug, people affected, overall, urban and rural prevalence."""
    return _indicator_profile(load_star(spark, base_dir, with_catalogue=True))


def indicator_level_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indicator's prevalence level, for filtering by level and dimension."""
    return indicators.indicator_level(_indicator_profile(load_star(spark, base_dir, with_catalogue=True)))


def indicator_zone_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urban and rural prevalence, signed gap, band and scaled bar per indicator."""
    return indicators.indicator_zone_gap(_indicator_profile(load_star(spark, base_dir, with_catalogue=True)))


def group_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per official group: size, share, zones, mean score, rate and commonest deprivation."""
    star = load_star(spark, base_dir)
    m = _matched(star, clasificacion=["grupo_desc"], zona=["tipo"])
    top_code, top_n = indicators.top_indicator()
    per = m.groupBy("grupo_desc").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("tipo") == URBAN).alias("urban"),
        F.count_if(F.col("tipo") == RURAL).alias("rural"),
        mean_half_up("ipm_score", 2).alias("avg_score"),
        pct_half_up(F.sum("es_pobre_ipm"), F.count("es_pobre_ipm"), 1).alias("rate"),
        top_code.alias("top_code"),
        top_n.alias("_top_n"),
    )
    code, name = split_group_label("grupo_desc")
    # One row per group: the grand total is a window over a handful of rows.
    total = F.sum("people").over(Window.partitionBy())
    return per.select(
        "grupo_desc", code.alias("code"), name.alias("name"), "people",
        pct_half_up(F.col("people"), total, 1).alias("share"), "urban", "rural", "avg_score",
        "rate", "top_code", pct_half_up("_top_n", "people", 1).alias("top_pct"))


def indicator_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prevalence of each indicator within each official group, long form."""
    star = load_star(spark, base_dir)
    return indicators.indicator_by_group(_matched(star, clasificacion=["grupo_desc"]))


def zone_gap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, mean score and rate per zone type, with the rural-minus-urban rate gap."""
    star = load_star(spark, base_dir)
    m = _matched(star, zona=["tipo"]).where(F.col("tipo").isin(URBAN, RURAL))
    per = m.groupBy("tipo").agg(
        F.count(F.lit(1)).alias("people"),
        mean_half_up("ipm_score", 2).alias("avg_score"),
        pct_half_up(F.sum("es_pobre_ipm"), F.count(F.lit(1)), 1).alias("rate"),
    )
    # At most two rows (one per zone type).
    everything = Window.partitionBy()
    rural = F.max(F.when(F.col("tipo") == RURAL, F.col("rate"))).over(everything)
    urban = F.max(F.when(F.col("tipo") == URBAN, F.col("rate"))).over(everything)
    return per.withColumn("rate_gap", F.round(rural - urban, 1))


def deprivation_by_subclass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education and housing deprivation rates by subclass, group subtotal and total (rollup)."""
    star = load_star(spark, base_dir)
    m = _matched(star, clasificacion=["grupo_desc", "clasificacion_desc"])

    def any_one(cols):
        cond = None
        for c in cols:
            cond = (F.col(c) == 1) if cond is None else cond | (F.col(c) == 1)
        return cond

    out = m.rollup("grupo_desc", "clasificacion_desc").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("people"),
        F.count_if(any_one(EDUCATION_INDICATORS)).alias("_edu"),
        F.count_if(any_one(HOUSING_INDICATORS)).alias("_housing"),
    )
    level = F.when(F.col("_gid") == 0, "subclass").when(F.col("_gid") == 1, "group").otherwise("total")
    return out.select(
        level.alias("level"), "grupo_desc", "clasificacion_desc", "people",
        pct_half_up("_edu", "people", 1).alias("edu_rate"),
        pct_half_up("_housing", "people", 1).alias("housing_rate"))


def municipality_group_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per municipality and group: coordinates, population rank, count and share."""
    star = load_star(spark, base_dir)
    m = _matched(star, clasificacion=["grupo_desc"])
    cells = m.groupBy("municipio_sk", "grupo_desc").agg(F.count(F.lit(1)).alias("people"))
    cells = crosstabs.share_within(cells, "people", ["municipio_sk"], 1, "_muni_total")
    # One row per municipality and group: the ranking window is bounded by the dimensions.
    cells = cells.withColumn("pop_rank", F.dense_rank().over(
        Window.orderBy(F.col("_muni_total").desc())).cast("int"))
    coords = star.join_side("municipio", ["longitud", "latitud"])
    return cells.join(coords, "municipio_sk", "left").select(
        "municipio_sk", "grupo_desc", "longitud", "latitud", "pop_rank", "people", "share")


def indicator_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prevalence (%, 1 dp) of each indicator within each department, for deprivation maps."""
    star = load_star(spark, base_dir)
    m = _matched(star, municipio=["nom_departamento"])
    return indicators.indicator_by_group(m, "nom_departamento")

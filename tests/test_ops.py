"""Data-engineering jobs: change feeds, restartable loads, validation and extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ipmlens.jobs import ops
from ipmlens.operators import loads, registry
from ipmlens.plans.star import current_records, load_star
from ipmlens.session import work_dir
from ipmlens.sources.tables import SCHEMAS, read_table
from tests.compare import normalised

T0 = dt.datetime(2025, 1, 1)


def _feed(spark, rows):
    # Made-up change-feed rows for the tests.
    cols = ("novedad_id", "persona_sk", "tipo_novedad", "sexo", "edad", "alfabetismo", "nivel_educativo",
            "cotiza_pension", "actividad_economica", "fecha_novedad", "fecha_carga")
    full = [(nid, p, t, s, e, "Sí", "Primaria", None, "Empleado", T0 + dt.timedelta(days=d),
             T0 + dt.timedelta(days=d + lag)) for nid, p, t, s, e, d, lag in rows]
    return spark.createDataFrame(full, SCHEMAS["novedades_persona"]).select(*cols)


def _dim(spark, rows):
    # Made-up person rows for the tests.
    return spark.createDataFrame(
        [(p, s, e, None, "Sí", "Primaria", "Cotiza", "Empleado") for p, s, e in rows], SCHEMAS["dim_persona"])


def test_upsert_last_change_wins_and_removal_deletes(spark):
    dim = _dim(spark, [(1, "Mujer", 30), (2, "Hombre", 40), (3, "Mujer", 50)])
    feed = _feed(spark, [
        (10, 1, " actualizacion ", "Mujer", 31, 5, 1),
        (11, 1, "ACTUALIZACION", "Mujer", 32, 3, 90),   # arrives later but is older: loses
        (10, 1, " actualizacion ", "Mujer", 31, 5, 1),  # repeated delivery counts once
        (12, 2, "Retiro", None, None, 4, 1),
        (13, 4, "INGRESO", "Hombre", 7, 2, 1),
        (14, 3, "RETIRO", None, None, 6, 1),
        (15, 3, "ACTUALIZACION", "Mujer", 51, 6, 1),    # same day, higher id: comes last
    ])
    out = {r.persona_sk: (r.edad, r.changed_at) for r in registry.apply_changes(dim, feed).collect()}
    assert out == {1: (31, T0 + dt.timedelta(days=5)), 3: (51, T0 + dt.timedelta(days=6)),
                   4: (7, T0 + dt.timedelta(days=2))}
    again = registry.apply_changes(
        registry.apply_changes(dim, feed).drop("changed_at").withColumn("grupo_edad", F.lit(None)), feed)
    assert normalised(again.collect()) == normalised(registry.apply_changes(dim, feed).collect())


def test_history_versions_and_intervals(spark):
    dim = _dim(spark, [(1, "Mujer", 30)])
    feed = _feed(spark, [(10, 1, "ACTUALIZACION", "Mujer", 31, 5, 1), (11, 1, "RETIRO", None, None, 9, 1),
                         (12, 2, "INGRESO", "Hombre", 7, 2, 1)])
    rows = {(r.persona_sk, r.version): (r.edad, r.valid_from, r.valid_to, r.is_current)
            for r in registry.person_history(dim, feed).collect()}
    d5, d9, d2 = (T0 + dt.timedelta(days=k) for k in (5, 9, 2))
    assert rows == {(1, 0): (30, None, d5, False), (1, 1): (31, d5, d9, False), (2, 1): (7, d2, None, True)}


def test_incremental_load_resumes_after_a_stop(spark, sf0001):
    fact = read_table(spark, sf0001, "fact_caracteristicas")
    target = work_dir(spark, "test-incremental")
    assert loads.apply_load_days(spark, fact, target, months_per_batch=6, stop_after_batches=2) == 2
    first = loads.committed_days(spark, target).count()
    applied = loads.apply_load_days(spark, fact, target, months_per_batch=6)
    assert applied > 0
    assert loads.apply_load_days(spark, fact, target, months_per_batch=6) == 0
    assert loads.committed_days(spark, target).count() > first
    got = loads.read_target(spark, target, SCHEMAS["fact_caracteristicas"])
    expect = current_records(fact)
    assert normalised(got.drop("load_day").collect()) == normalised(expect.collect())
    days = got.select((F.to_date("fecha_carga") == F.col("load_day")).alias("ok")).distinct().collect()
    assert [r.ok for r in days] == [True]


def test_a_month_in_two_extracts_keeps_every_record(spark, sf0001):
    fact = read_table(spark, sf0001, "fact_caracteristicas")
    march = fact.where("fecha_carga >= '2023-03-01' and fecha_carga < '2023-04-01'")
    target = work_dir(spark, "test-two-extracts")
    for part in (march.where("fecha_carga < '2023-03-15'"), march.where("fecha_carga >= '2023-03-15'"), march):
        loads.apply_load_days(spark, part, target)
    got = loads.read_target(spark, target, SCHEMAS["fact_caracteristicas"])
    assert normalised(got.drop("load_day").collect()) == normalised(current_records(march).collect())


def test_validation_reasons_and_clean_split(spark, sf001):
    from ipmlens.operators.quality import fact_failures

    star = load_star(spark, sf001)
    failures, clean = fact_failures(star)
    fact_rows = star.fact.dropDuplicates().count()
    failing_rows = failures.select("persona_fact_sk", "fecha_carga").distinct().count()
    assert clean.dropDuplicates().count() + failing_rows == fact_rows
    reasons = {r.reason for r in failures.select("reason").distinct().collect()}
    assert {"flag_range", "orphan_municipio", "orphan_persona", "orphan_zona", "orphan_tiempo"} <= reasons
    bad_flag = failures.where(F.col("reason") == "flag_range").join(star.fact, ["persona_fact_sk", "fecha_carga"])
    for r in bad_flag.limit(50).collect():
        first = next(c for c in [f"I{j}" for j in range(1, 16)] if r[c] is not None and r[c] not in (0, 1))
        assert r.column_name == first


@pytest.mark.parametrize("name", ["distinct_people_approx"])
def test_distinct_people_within_tolerance(spark, sf001, name):
    fact = read_table(spark, sf001, "fact_caracteristicas")
    exact = {r[0]: r[1] for r in fact.groupBy("municipio_sk").agg(F.count_distinct("persona_sk")).collect()}
    approx = {r[0]: r[1] for r in ops.distinct_people_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())


def test_quantiles_within_rank_tolerance(spark, sf001):
    recs = current_records(read_table(spark, sf001, "fact_caracteristicas")).where(F.col("ipm_score").isNotNull())
    values = {}
    for r in recs.select("municipio_sk", "ipm_score").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in ops.score_quantiles_approx(spark, sf001).collect():
        xs = sorted(values[r.municipio_sk])
        n = len(xs)
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(xs) if x == got]
            assert ranks, (r.municipio_sk, got)
            target = q * n
            assert min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * n + 1


def test_reports_from_a_materialised_current_fact(spark, sf001):
    from ipmlens.operators import profiles

    written = ops.fact_dedupe_latest(spark, sf001)
    path = written.inputFiles()[0].rsplit("/", 1)[0]
    raw = load_star(spark, sf001)
    mat = load_star(spark, sf001, current_fact=path)
    a = profiles.poverty_by_zone(raw.left_records(["zona"], {"zona": ["zona_desc"]}))
    b = profiles.poverty_by_zone(mat.left_records(["zona"], {"zona": ["zona_desc"]}))
    assert normalised(a.collect()) == normalised(b.collect())


def test_merge_on_read_person_state(spark):
    from ipmlens.streaming import person_upsert

    dim = _dim(spark, [(1, "Mujer", 30), (2, "Hombre", 40)])
    first = _feed(spark, [(10, 1, "ACTUALIZACION", "Mujer", 31, 5, 1), (11, 2, "RETIRO", None, None, 4, 1)])
    # The second batch arrives later: an older change for person 1 and an
    # older update for the removed person 2; neither may win.
    second = _feed(spark, [(9, 1, "ACTUALIZACION", "Mujer", 99, 3, 30), (8, 2, "ACTUALIZACION", "Hombre", 41, 2, 30),
                           (12, 3, "INGRESO", "Mujer", 5, 6, 1)])
    base = person_upsert._initial_state(dim)
    step1 = person_upsert.merge_changes(base, first)
    step2 = person_upsert.merge_changes(step1, second)
    rows = {r.persona_sk: (r.edad, r._deleted) for r in step2.collect()}
    assert rows == {1: (31, False), 2: (None, True), 3: (5, False)}
    # Merging all change rows at once (as a reader does) gives the same state.
    together = person_upsert.latest_state(base.unionByName(person_upsert.change_rows(first))
                                          .unionByName(person_upsert.change_rows(second)))
    assert normalised(together.collect()) == normalised(step2.collect())
    whole = registry.apply_changes(dim, first.unionByName(second))
    assert {r.persona_sk: r.edad for r in whole.collect()} == {1: 31, 3: 5}


def test_incremental_load_compaction_keeps_the_result(spark, sf0001):
    fact = read_table(spark, sf0001, "fact_caracteristicas")
    target = work_dir(spark, "test-compaction")
    loads.apply_load_days(spark, fact, target, months_per_batch=4, stop_after_batches=3)
    loads.compact_target(spark, target, SCHEMAS["fact_caracteristicas"])
    loads.apply_load_days(spark, fact, target, months_per_batch=4)
    got = loads.read_target(spark, target, SCHEMAS["fact_caracteristicas"])
    assert normalised(got.drop("load_day").collect()) == normalised(current_records(fact).collect())
    loads.compact_target(spark, target, SCHEMAS["fact_caracteristicas"])
    again = loads.read_target(spark, target, SCHEMAS["fact_caracteristicas"])
    assert normalised(again.collect()) == normalised(got.collect())


@pytest.mark.parametrize("name", ["late_arrival_report", "change_feed_daily_counts"])
def test_utc_days_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    from ipmlens.jobs.sql import reference_sql
    from tests.compare import assert_same_rows, duckdb_over

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        rows = getattr(ops, name)(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(rows, duckdb_over(sf001).execute(reference_sql()[name]).fetchall())

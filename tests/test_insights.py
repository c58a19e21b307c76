"""Moves between surveys, joint deprivations, dated reports and scoring with a saved model."""

import datetime as dt

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from ipmlens.jobs import dated_reports, insights, scoring
from ipmlens.operators.combinations import frequent_combinations
from ipmlens.operators.models import MAX_PATTERNS
from ipmlens.operators.transitions import poverty_moves
from ipmlens.plans.star import load_star
from ipmlens.sources.tables import SCHEMAS, table_path
from ipmlens.spec import INDICATORS, POOR_FLAG


def test_moves_link_the_months_of_one_person(spark):
    def at(*day):
        return dt.datetime(*day, tzinfo=dt.timezone.utc)

    rows = [(1, 1, at(2022, 12, 31, 23), 1), (1, 2, at(2023, 1, 1, 1), 0), (1, 3, at(2023, 1, 1, 1), 1),
            (1, 4, at(2023, 1, 9), 1), (1, 5, at(2024, 6, 1), 0), (1, 6, at(2024, 6, 2), None), (2, 7, at(2024, 1, 1), 1)]
    records = spark.createDataFrame(
        rows, "persona_sk long, persona_fact_sk long, fecha_encuesta timestamp, es_pobre_ipm int")
    assert sorted(map(tuple, poverty_moves(records).collect())) == [
        (2022, 2023, 1, 0), (2023, 2023, 0, 1), (2023, 2023, 1, 1), (2023, 2024, 1, 0)]


def test_combinations_at_exactly_the_least_share(spark):
    patterns = spark.createDataFrame([(1, 1, 0, 1), (1, 0, 1, 9), (0, 0, 0, 10)], "I1 int, I2 int, I3 int, weight long")
    got = {r.combination: r for r in frequent_combinations(patterns, cols=("I1", "I2", "I3")).collect()}
    assert {k: (r.size, r.people, r.support) for k, r in got.items()} == {"I1+I2": (2, 1, 5.0), "I1+I3": (2, 9, 45.0)}
    assert got["I1+I3"].lift == pytest.approx(0.45 / (0.5 * 0.45))
    assert frequent_combinations(patterns.limit(0), cols=("I1", "I2", "I3")).count() == 0


def test_changes_between_two_bundles(spark):
    schema = "report string, key1 string, key2 string, people long, rate double"
    before = spark.createDataFrame([("r", "a", None, 10, 20.1), ("r", None, None, 1, 0.0), ("r", "b", None, 5, 1.0)], schema)
    after = spark.createDataFrame([("r", "a", None, 12, 20.3), ("r", None, None, 1, 0.0), ("r", "c", None, 7, 2.0)], schema)
    got = {r.key1: tuple(r)[3:] for r in dated_reports.bundle_changes(before, after).collect()}
    assert got == {"a": (10, 12, 20.1, 20.3, 0.2, "kept"), None: (1, 1, 0.0, 0.0, 0.0, "kept"),
                   "b": (5, None, 1.0, None, None, "gone"), "c": (None, 7, None, 2.0, None, "new")}


def test_reports_of_an_unsaved_date_are_an_error(spark, sf0001):
    with pytest.raises(FileNotFoundError):
        dated_reports.saved_reports(spark, sf0001, dt.date(1999, 1, 1))


def test_dated_reports_count_only_earlier_deliveries(spark, sf0001):
    changes = dated_reports.report_bundle_changes(spark, sf0001)
    total = changes.where("report = 'by_zone'").agg(F.sum("people_before"), F.sum("people_after")).first()
    fact = spark.read.parquet(f"{sf0001}/fact_caracteristicas.parquet")
    early = fact.where(F.unix_seconds("fecha_carga") < 1704067200)
    assert tuple(total) == tuple(x.select("persona_fact_sk").distinct().count() for x in (early, fact))


def test_scores_depend_on_the_flags_alone(spark, sf0001):
    with pytest.raises(FileNotFoundError):
        scoring.score_extract(spark, f"{sf0001}/nothing")
    scores = scoring.extract_poverty_scoring(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/registro_plano.parquet")
    flags = F.concat_ws("", *[F.col(f"I{j}") for j in range(1, 16)]).alias("flags")
    latest = raw.groupBy("num_ficha").agg(F.max("fecha_extraccion").alias("fecha_extraccion"))
    known = raw.join(latest, ["num_ficha", "fecha_extraccion"]).dropDuplicates(["num_ficha"])
    per_flags = scores.join(known.select("num_ficha", flags), "num_ficha").groupBy("flags").agg(
        F.count_distinct("probability").alias("n"))
    assert per_flags.where("n > 1").count() == 0
    assert scores.count() + scoring.unscored_records(spark, sf0001).count() == latest.count()


def test_trees_run_once_per_pattern_not_per_extract_row(spark, tmp_path, monkeypatch):
    # 60 made-up records: poor people lack everything, the others nothing.
    values = {c: F.col("id") % 3 == 0 for c in (*INDICATORS, POOR_FLAG)}
    for table in ("fact_caracteristicas", "registro_plano"):
        spark.range(60).select(*[
            values.get(f.name, F.col("id")).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields
        ]).write.parquet(table_path(str(tmp_path), table))
    seen, transform = [], RandomForestClassificationModel.transform

    def watched(model, rows):
        seen.append(rows.count())
        return transform(model, rows)

    monkeypatch.setattr(RandomForestClassificationModel, "transform", watched)
    scores = scoring.extract_poverty_scoring(spark, str(tmp_path))
    assert scores.groupBy("prediction").count().orderBy("prediction").collect() == [(0, 40), (1, 20)]
    assert seen == [MAX_PATTERNS]


def test_stored_summaries_give_any_slice_within_one_percent_in_rank(spark, sf001):
    box = insights.score_boxplot_cube(spark, sf001)
    records = load_star(spark, sf001).records().where("ipm_score is not null")
    scores = {}
    for place, score in records.select("municipio_sk", "ipm_score").collect():
        scores.setdefault(place, []).append(score)
    scores[None] = [s for group in scores.values() for s in group]
    rows = box.where("level in ('municipality', 'total')").collect()
    assert {r.municipio_sk for r in rows} == set(scores)
    for r in rows:
        values = scores[r.municipio_sk]
        n = len(values)
        assert r.n == n and abs(r["mean"] - sum(values) / n) < 1e-9
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in values
            assert sum(v < q for v in values) <= (p + 0.01) * n and sum(v <= q for v in values) >= (p - 0.01) * n
        assert r.whisker_low == max(min(values), r.q1 - 1.5 * (r.q3 - r.q1))
        assert r.whisker_high == min(max(values), r.q3 + 1.5 * (r.q3 - r.q1))
    totals = {r[0]: r[1] for r in box.groupBy("level").sum("n").collect()}
    assert len(totals) == 16 and set(totals.values()) == {len(scores[None])}

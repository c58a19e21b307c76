"""Edge cases of the shared column expressions and small operators, on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from ipmlens.functions.columns import (
    label_slug, late_delivery, pct_half_up, rate_band, round_half_even, round_half_up, severity_level,
    signed_gap_text, spanish_sort_key, split_group_label,
)
from ipmlens.functions.text import normalised_answer
from ipmlens.operators import indicators, profiles, stats


def test_rate_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(1, 800), (1, 8), (2, 3), (0, 0), (None, 5), (-1, 8)], "n long, d long")
    got = [r[0] for r in df.select(pct_half_up("n", "d", 2)).collect()]
    assert got == [0.13, 12.5, 66.67, None, None, -12.5]


def test_half_up_and_half_even_differ_at_the_half(spark):
    row = spark.range(1).select(round_half_up(F.lit(0.125), 2), round_half_even(F.lit(0.125), 2)).first()
    assert (row[0], row[1]) == (0.13, 0.12)


def test_rate_forms_differ_when_flags_are_null(spark):
    # Made-up records.
    recs = spark.createDataFrame([("g", 1, 1.0), ("g", 0, 2.0), ("g", None, None)],
                                 "k string, es_pobre_ipm int, ipm_score double")
    ratio = profiles.poverty_profile(recs, ["k"]).first()
    mean = profiles.poverty_profile(recs, ["k"], rate_form=profiles.MEAN).first()
    assert ratio["rate"] == 33.33 and mean["rate"] == 50.0
    assert ratio["avg_score"] == 1.5


def test_boxplot_of_four_values(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 4, 100)] + [("b", None)], "g string, x double")
    rows = stats.boxplot_stats(df, "g", "x").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.q1, r.median, r.q3, r.mean) == (1.75, 3.0, 28.0, 26.75)
    assert (r.whisker_low, r.whisker_high) == (1.0, 67.375)


def test_band_edges(spark):
    df = spark.createDataFrame([(50.0,), (80.0,), (80.1,), (49.9,), (None,)], "r double")
    got = df.select(rate_band("r"), severity_level("r", [80, 50], ["alta", "media", "baja"])).collect()
    assert [tuple(r) for r in got] == [("medium", "baja"), ("medium", "media"), ("high", "alta"),
                                       ("low", "baja"), (None, None)]


def test_spanish_order_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("ZIPA",), ("ÚTICA",), ("UNE",)], "n string")
    assert [r.n for r in df.orderBy(spanish_sort_key("n")).collect()] == ["UNE", "ÚTICA", "ZIPA"]


def test_group_label_split_and_slug(spark):
    df = spark.createDataFrame([("A – Pobreza extrema",), ("Sin guion",)], "g string")
    code, name = split_group_label("g")
    assert [tuple(r) for r in df.select(code, name).collect()] == [("A", "Pobreza extrema"), (None, "Sin guion")]
    dims = spark.createDataFrame([("Vivienda y servicios públicos",), ("Niñez y  juventud",), ("Educación",)], "d string")
    assert [r[0] for r in dims.select(label_slug("d")).collect()] == [
        "vivienda-y-servicios-públicos", "ninez-y-juventud", "educacion"]


def test_gap_text(spark):
    df = spark.createDataFrame([(12.3,), (-4.0,), (0.0,), (None,)], "g double")
    assert [r[0] for r in df.select(signed_gap_text("g")).collect()] == ["+12.3", "-4.0", "0.0", None]


def test_literacy_spellings_merge(spark):
    # Made-up answers: a composed and a decomposed accent, upper case, and 'Si' without accent.
    df = spark.createDataFrame([("S\u00ed",), ("Si\u0301",), (" S\u00cd ",), ("Si",)], "a string")
    got = [r[0] for r in df.select(normalised_answer("a")).collect()]
    assert got == ["S\u00cd", "S\u00cd", "S\u00cd", "SI"]


def test_late_delivery_boundary(spark):
    survey = dt.datetime(2023, 1, 15, 10, 0, 0)
    deadline = dt.datetime(2023, 4, 2, 0, 0, 0)  # 2023-02-01 plus 60 days
    df = spark.createDataFrame([(survey, deadline), (survey, deadline + dt.timedelta(seconds=1))],
                               "s timestamp, c timestamp")
    assert [r[0] for r in df.select(late_delivery("s", "c")).collect()] == [False, True]


def test_constant_indicator_gives_null_correlation(spark):
    rows = [(1, 0, 1), (0, 0, 1), (1, 0, 0), (1, 0, None), (0, 0, 9)]
    df = spark.createDataFrame(rows, "I1 int, I2 int, I3 int")
    out = {(r.codigo_a, r.codigo_b): r.corr for r in
           indicators.indicator_correlation(df, indicators=("I1", "I2", "I3")).collect()}
    assert out[("I1", "I2")] is None and out[("I2", "I2")] is None
    assert out[("I1", "I1")] == 1.0
    # I1 and I3 over rows where both are 0/1: (1,1), (0,1), (1,0) -> r = -0.5
    assert out[("I1", "I3")] == -0.5 and out[("I3", "I1")] == -0.5


def test_dimension_dedupe_by_explicit_order(spark):
    from ipmlens.plans.star import dedupe_dimension

    # Made-up dimension rows: key 1 appears twice with different versions.
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1), (2, "c", 1)], "k int, v string, o int")
    assert sorted(tuple(r) for r in dedupe_dimension(df, "k", "o").collect()) == [(1, "b", 2), (2, "c", 1)]
    assert dedupe_dimension(df.where("k = 2"), "k").count() == 1


def test_gap_bar_rounds_exact_halves_up(spark):
    profile = spark.createDataFrame([("I1", 10.0, 10.3), ("I2", 10.0, 11.6)], "codigo string, urban double, rural double")
    assert [r.bar for r in indicators.indicator_zone_gap(profile).orderBy("codigo").collect()] == [18.8, 100.0]

"""CSV and JSON round trips, explorer helpers and display formats."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ipmlens.operators import explore
from ipmlens.operators.prepare import population_pyramid
from ipmlens.sources.csv import csv_scan


def test_csv_with_bom_empty_field_and_na(spark):
    # A made-up zone table with a byte-order mark, an empty field and the text NA.
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "dim_zona.csv"), "w", encoding="utf-8") as fh:
        fh.write("\ufeffzona_sk,zona_cod,zona_desc,tipo\n1,1,Cabecera urbana,Urbano\n2,,NA,Rural\n")
    rows = csv_scan(spark, folder, "dim_zona").orderBy("zona_sk").collect()
    assert rows[0].asDict() == {"zona_sk": 1, "zona_cod": 1, "zona_desc": "Cabecera urbana", "tipo": "Urbano"}
    assert rows[1].zona_cod is None and rows[1].zona_desc == "NA"
    assert csv_scan(spark, folder, "dim_zona", null_value="NA").orderBy("zona_sk").collect()[1].zona_desc is None
    inferred = csv_scan(spark, folder, "dim_zona", infer=True)
    assert inferred.columns == ["zona_sk", "zona_cod", "zona_desc", "tipo"]


def test_explorer_sort_modes_and_filters(spark):
    df = spark.createDataFrame([(1, "ZIPA", 50.0, 10), (2, "ÚTICA", 70.0, 30), (3, "UNE", 50.0, 20)],
                               "municipio_sk int, nom_municipio string, rate double, people long")
    assert [r.municipio_sk for r in explore.explorer_sort(df, "rate_desc").collect()] == [2, 3, 1]
    assert [r.municipio_sk for r in explore.explorer_sort(df, "rate_asc").collect()] == [3, 1, 2]
    assert [r.municipio_sk for r in explore.explorer_sort(df, "name").collect()] == [3, 2, 1]
    assert [r.municipio_sk for r in explore.explorer_sort(df, "population").collect()] == [2, 3, 1]
    assert [r.municipio_sk for r in explore.sliced(df, {"rate": [50.0]}).orderBy("municipio_sk").collect()] == [1, 3]


def test_display_formats(spark):
    df = spark.createDataFrame([(315612.0,), (None,)], "x double")
    got = df.select(explore.format_measure("x", "count"), explore.format_measure("x", "es_count"),
                    explore.format_measure(F.lit(59.0), "percent"), explore.format_measure(F.lit(3.314), "decimal"))
    rows = got.collect()
    assert tuple(rows[0]) == ("315,612", "315.612", "59.0%", "3.31")
    assert rows[1][0] is None and rows[1][1] is None


def test_population_pyramid_by_education(spark):
    # Made-up persons with spelling variants of sex.
    df = spark.createDataFrame([(" mujer", 30, "Primaria"), ("MUJER", 31, "Primaria"), (None, 5, "Ninguno"),
                                ("Hombre", 999, None)], "sexo string, edad int, nivel_educativo string")
    edu = {(r.sexo, r.nivel_educativo): r.people for r in population_pyramid(df, "nivel_educativo").collect()}
    assert edu == {("Mujer", "Primaria"): 2}
    ages = {(r.sexo, r.age_band): r.people for r in population_pyramid(df).collect()}
    assert ages == {("Mujer", "29-59"): 2}


def test_placeholder_search_band_and_segment_helpers(spark):
    df = spark.createDataFrame([(1, " pendiente DIVIPOLA ", 80.0, "A"), (2, "San Gil", 50.0, "A"),
                                (3, "SANTA VÍA", 49.9, "B"), (4, None, None, "A")],
                               "k int, name string, rate double, g string")
    assert [r.k for r in explore.exclude_placeholder(df, "name", "Pendiente DIVIPOLA").collect()] == [2, 3, 4]
    assert [r.k for r in explore.name_search(df, "name", "SAN").collect()] == [2, 3]
    assert [r.k for r in explore.name_search(df, "name", "via").collect()] == []
    assert explore.name_search(df, "name", "").count() == 4
    assert [r.k for r in explore.rate_band_filter(df, "rate", "medium").collect()] == [1, 2]
    assert [r.k for r in explore.rate_band_filter(df, "rate", "low").collect()] == [3]
    vals = explore.segment_values(df, "g", "A", "rate", id_col="k").collect()
    assert [(r.k, r.rate) for r in vals] == [(1, 80.0), (2, 50.0)]


def test_report_shapes(spark):
    df = spark.createDataFrame([("B", 2), ("A", 5), ("C", 1)], "g string, n long")
    cols = explore.report_columns(df, ["g", "n"], [F.col("g")]).first()
    assert cols.g == ["A", "B", "C"] and cols.n == [5, 2, 1]
    cells = spark.createDataFrame([("x", "A", 1), ("x", "B", 2), ("y", "A", 3)], "r string, c string, v long")
    m = {r.r: (r.A, r.B) for r in explore.labelled_matrix(cells, "r", "c", "v", ["A", "B"]).collect()}
    assert m == {"x": (1, 2), "y": (3, None)}

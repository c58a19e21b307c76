"""A hot key holding a third of the rows: results stay exact and the hot join partition is split."""

import contextlib
import datetime as dt
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ipmlens.operators import profiles
from ipmlens.plans.star import Star
from ipmlens.sources.tables import SCHEMAS


def _skewed_star(spark, n=3000):
    # Made-up registry rows: person 1 and municipality 1 hold a third of all records.
    base = dt.datetime(2023, 1, 1)
    fact = []
    for i in range(n):
        hot = i % 3 == 0
        persona = 1 if hot else 2 + i % 97
        muni = 1 if hot else 2 + i % 13
        flags = [(i >> j) & 1 for j in range(15)]
        fact.append((1000 + i, muni, persona, 1 + i % 30, 1 + i % 2, 202301, *flags, float(sum(flags)),
                     int(sum(flags) >= 5), i % 4, base, base + dt.timedelta(days=1)))
        if i % 50 == 0:  # a later correction of the same record
            fact.append((1000 + i, muni, persona, 1 + i % 30, 1 + i % 2, 202301, *flags, 0.0, 0, i % 4,
                         base, base + dt.timedelta(days=2)))
    persons = [(p, "Mujer" if p % 2 else "Hombre", 30, None, "Sí", "Primaria" if p % 3 else "Media",
                "Cotiza", "Empleado" if p % 5 else "Estudiante") for p in range(1, 100)]
    munis = [(m, m, 1, "DEPTO", f"M{m}", "Municipio", -75.0, 4.0) for m in range(1, 15)]
    clas = [(c, 1 + (c - 1) // 8, c, c, "ABCD"[(c - 1) // 8] + " – x", f"{'ABCD'[(c - 1) // 8]}{c}") for c in range(1, 31)]
    zona = [(1, 1, "Cabecera urbana", "Urbano"), (2, 2, "Centro poblado / rural", "Rural")]
    tiempo = [(202301, 2023, 1, 1)]
    mk = spark.createDataFrame
    return Star(fact=mk(fact, SCHEMAS["fact_caracteristicas"]), persona=mk(persons, SCHEMAS["dim_persona"]),
                municipio=mk(munis, SCHEMAS["dim_municipio"]), clasificacion=mk(clas, SCHEMAS["dim_clasificacion"]),
                zona=mk(zona, SCHEMAS["dim_zona"]), tiempo=mk(tiempo, SCHEMAS["dim_tiempo"])), fact, persons


def test_hot_keys_give_exact_profiles(spark):
    star, fact, persons = _skewed_star(spark)
    cols = SCHEMAS["fact_caracteristicas"].fieldNames()
    f = pd.DataFrame(fact, columns=cols).sort_values("fecha_carga").groupby("persona_fact_sk").tail(1)
    p = pd.DataFrame(persons, columns=SCHEMAS["dim_persona"].fieldNames())
    j = f.merge(p, on="persona_sk", how="left")
    want = j.groupby("nivel_educativo").agg(people=("persona_fact_sk", "size"), poor=("es_pobre_ipm", "sum"))
    got = profiles.poverty_profile(star.left_records(["persona"], {"persona": ["nivel_educativo"]}),
                                   ["nivel_educativo"]).toPandas().set_index("nivel_educativo")
    assert got["people"].to_dict() == want["people"].to_dict()
    assert got["poor"].to_dict() == want["poor"].to_dict()


def test_hot_person_partition_is_split(spark):
    star, _, _ = _skewed_star(spark, n=30000)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = star.matched_records({"persona": ["sexo"]})
        n = df.count()
        # Carry per-record values through the join, so the hot key's rows are
        # as large in bytes as in number.
        joined = df.groupBy("sexo").agg(F.sum("persona_fact_sk"), F.sum("ipm_score"), F.count(F.lit(1)))
        joined.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert n > 0
    text = out.getvalue()
    if "isFinalPlan=true" not in text:
        pytest.skip("final adaptive plan not available")
    assert "skew=true" in text

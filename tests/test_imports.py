"""Import of the star from CSV files."""

import datetime as dt

import pytest

from ipmlens.jobs import batch, imports
from ipmlens.sources.tables import SCHEMAS, read_table

ZONES = '﻿zona_sk,zona_cod,zona_desc,tipo\n1,10,"Cabecera, ""la"" grande\r\nnorte", Urbano \n2,20,"",\nx,30,Vereda,Rural\n'


@pytest.fixture()
def csv_dir(tmp_path):
    # Made-up tables: only zones and two records have rows.
    for table in imports.STAR_TABLES:
        header = ",".join(SCHEMAS[table].names)
        (tmp_path / f"{table}.csv").write_text(f"﻿{header}\n", encoding="utf-8", newline="")
    (tmp_path / "dim_zona.csv").write_text(ZONES, encoding="utf-8", newline="")
    fact = SCHEMAS["fact_caracteristicas"].names
    given = {"zona_sk": "1", "es_pobre_ipm": "1", "ipm_score": "3.1000000000000001",
             "fecha_encuesta": "2024-02-01T00:00:00.123456Z", "fecha_carga": "2024-02-02T00:00:00Z"}
    lines = [",".join(given.get(c, str(i) if c == fact[0] else "") for c in fact) for i in (1, 2)]
    with open(tmp_path / "fact_caracteristicas.csv", "a", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")
    return str(tmp_path)


def test_text_survives_and_misfits_are_reported(spark, csv_dir):
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in imports.star_csv_import(spark, csv_dir).collect()}
    assert profile["dim_zona", "zona_sk"] == (2, 0, None, None, 1.0, 2.0)
    assert profile["dim_zona", "zona_desc"] == (2, 0, "", 'Cabecera, "la" grande\r\nnorte', None, None)
    assert profile["dim_zona", "tipo"] == (2, 1, " Urbano ", " Urbano ", None, None)
    assert profile["dim_persona", "sexo"] == (0, 0, None, None, None, None)
    survey = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6 + 123456
    assert profile["fact_caracteristicas", "fecha_encuesta"] == (2, 0, None, None, survey, survey)
    folder = imports.imported_star(spark, csv_dir)
    assert [r[0] for r in spark.read.parquet(f"{folder}/dim_zona_misfits.parquet").select("zona_cod").collect()] == [30]


def test_reports_run_on_the_imported_tables(spark, csv_dir):
    with pytest.raises(FileNotFoundError):
        imports.imported_star(spark, csv_dir)
    folder = imports.import_star(spark, csv_dir)
    assert read_table(spark, folder, "fact_caracteristicas").schema == SCHEMAS["fact_caracteristicas"]
    assert [tuple(r)[1:] for r in batch.poverty_by_zone(spark, folder).collect()] == [(2, 2, 3.1, 100.0)]

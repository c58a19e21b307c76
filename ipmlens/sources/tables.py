"""Declared schemas of the star tables and a reader that applies them.

Reading with a declared schema skips inference passes and fails fast when a
delivery changes type, instead of silently propagating a new type downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ipmlens.spec import INDICATORS


_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
}


def _fields(spec: str) -> T.StructType:
    """Schema from "name TYPE, ..." pairs (flat columns only)."""
    pairs = (item.split() for item in spec.split(","))
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in pairs])


_FLAGS = ", ".join(f"{c} INT" for c in INDICATORS)

SCHEMAS: dict[str, T.StructType] = {
    "fact_caracteristicas": _fields(
        "persona_fact_sk BIGINT, municipio_sk INT, persona_sk BIGINT, clasificacion_sk INT, "
        f"zona_sk INT, tiempo_sk INT, {_FLAGS}, ipm_score DOUBLE, es_pobre_ipm INT, "
        "cluster_kmeans INT, fecha_encuesta TIMESTAMP, fecha_carga TIMESTAMP"
    ),
    "dim_persona": _fields(
        "persona_sk BIGINT, sexo STRING, edad INT, grupo_edad STRING, alfabetismo STRING, "
        "nivel_educativo STRING, cotiza_pension STRING, actividad_economica STRING"
    ),
    "novedades_persona": _fields(
        "novedad_id BIGINT, persona_sk BIGINT, tipo_novedad STRING, sexo STRING, edad INT, "
        "alfabetismo STRING, nivel_educativo STRING, cotiza_pension STRING, "
        "actividad_economica STRING, fecha_novedad TIMESTAMP, fecha_carga TIMESTAMP"
    ),
    "registro_plano": _fields(
        "num_ficha STRING, cod_departamento INT, cod_mpio INT, nom_municipio STRING, "
        "zona_cod INT, clasificacion STRING, sexo_cod INT, edad INT, alfabetismo_cod INT, "
        "nivel_educativo_cod INT, cotiza_pension_cod INT, actividad_cod INT, anio INT, mes INT, "
        f"{_FLAGS}, ipm_score DOUBLE, es_pobre_ipm INT, observaciones STRING, "
        "fecha_extraccion TIMESTAMP"
    ),
    "dim_municipio": _fields(
        "municipio_sk INT, cod_mpio INT, cod_departamento INT, nom_departamento STRING, "
        "nom_municipio STRING, tipo_entidad STRING, longitud DOUBLE, latitud DOUBLE"
    ),
    "dim_clasificacion": _fields(
        "clasificacion_sk INT, grupo_cod INT, clasificacion_cod INT, nivel INT, "
        "grupo_desc STRING, clasificacion_desc STRING"
    ),
    "dim_zona": _fields("zona_sk INT, zona_cod INT, zona_desc STRING, tipo STRING"),
    "dim_tiempo": _fields("tiempo_sk INT, anio INT, mes INT, trimestre INT"),
    "cat_indicadores": _fields("codigo STRING, etiqueta STRING, dimension STRING, orden INT"),
    "diccionario_codigos": _fields("variable STRING, codigo INT, descripcion STRING"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one star table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))

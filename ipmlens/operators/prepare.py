"""Record-level derivations and reshaping of the indicator block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.functions.columns import age_band, capitalized, valid_flag
from ipmlens.spec import INDICATORS, NOT_POOR_LABEL, POOR_FLAG, POOR_LABEL


def derive_person_columns(records: DataFrame, age_col: str = "edad") -> DataFrame:
    """Add ``age_band`` (from the age, ignoring any stored band) and ``estado_pobreza``."""
    flag = F.col(POOR_FLAG)
    return records.withColumn("age_band", age_band(age_col)).withColumn(
        "estado_pobreza",
        F.when(flag == 1, F.lit(POOR_LABEL)).when(flag == 0, F.lit(NOT_POOR_LABEL)),
    )


def population_pyramid(persons: DataFrame, by: str = "age_band") -> DataFrame:
    """Persons by normalised sex and either age band (from ``edad``) or another column
    such as ``nivel_educativo``; persons without sex or without the second value are left out."""
    second = age_band("edad") if by == "age_band" else F.col(by)
    p = persons.select(capitalized("sexo").alias("sexo"), second.alias(by))
    return p.where(F.col("sexo").isNotNull() & F.col(by).isNotNull()).groupBy("sexo", by).agg(
        F.count(F.lit(1)).alias("people"))


def unpivot_indicators(records: DataFrame, key: str = "persona_fact_sk",
                       indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """One row per record and indicator; stray flag values become null."""
    cleaned = records.select(key, *[valid_flag(c).alias(c) for c in indicators])
    return cleaned.unpivot([key], list(indicators), "codigo", "value")


def indicator_pattern(indicators: Sequence[str] = INDICATORS):
    """The flags as a string of '0'/'1' characters, in indicator order."""
    return F.concat(*[F.col(c).cast("string") for c in indicators])


def all_flags_valid(indicators: Sequence[str] = INDICATORS):
    """True when every flag is 0 or 1 (a null or stray value makes it false)."""
    cond = None
    for c in indicators:
        ok = F.coalesce(F.col(c).isin(0, 1), F.lit(False))
        cond = ok if cond is None else cond & ok
    return cond


def usable_records(records: DataFrame, indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Records whose flags are all 0 or 1: the inputs of the models."""
    return records.where(all_flags_valid(indicators))

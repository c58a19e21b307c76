"""Data quality: a whole-star quality report and row-level validation with reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipmlens.plans.star import Star, bounded_broadcast, shuffled
from ipmlens.spec import INDICATORS

FACT_FOREIGN_KEYS = ("municipio_sk", "persona_sk", "clasificacion_sk", "zona_sk", "tiempo_sk")
KEY_DIMENSION = {"municipio_sk": "municipio", "persona_sk": "persona",
                 "clasificacion_sk": "clasificacion", "zona_sk": "zona", "tiempo_sk": "tiempo"}
SIX_TABLES = {"fact_caracteristicas": "fact", "dim_persona": "persona", "dim_municipio": "municipio",
              "dim_clasificacion": "clasificacion", "dim_zona": "zona", "dim_tiempo": "tiempo"}


def _not_binary(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(0, 1)


def _outside(c: str, low: float, high: float) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < low) | (F.col(c) > high))


def _with_key_presence(df: DataFrame, star: Star, keys: Sequence[str]) -> DataFrame:
    """Add ``_has_<key>`` telling whether each non-null key resolves in its dimension.

    Fixed dimensions are broadcast after their size check; the person keys
    are joined by a shuffle.
    """
    for key in keys:
        dim = KEY_DIMENSION[key]
        present = star.dim(dim).select(key).distinct().withColumn(f"_has_{key}", F.lit(True))
        if dim == "persona":
            present = shuffled(present)
        else:
            present = bounded_broadcast(present, star.fixed_dimension_rows()[dim])
        df = df.join(present, key, "left")
    return df


def _long(frame: DataFrame, table: str, specs: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row frame of counts into (table_name, column_name, check_name, failing)."""
    rows = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(check).alias("check_name"), F.col(alias).cast("long").alias("failing"))
        for col, check, alias in specs
    ])
    return frame.select(F.inline(rows))


def _repeats(df: DataFrame, table: str) -> DataFrame:
    """Rows beyond the first with their first-column value, and rows that equal an earlier one.

    Equal rows are counted first, then keys over those counts, so whole rows are shuffled once.
    """
    first = df.columns[0]
    keys = df.groupBy(*df.columns).agg(F.count("*").alias("_copies")).groupBy(first).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_variants"))
    return _long(keys.agg((F.sum("_rows") - F.count(first)).alias("duplicate_key"),
                          F.sum(F.col("_rows") - F.col("_variants")).alias("repeated_row")).fillna(0),
                 table, [(first, "duplicate_key", "duplicate_key"), ("*", "repeated_row", "repeated_row")])


def _person_orphans(star: Star) -> DataFrame:
    """Records whose person is missing from the dimension, counted per person before the join."""
    people = star.fact.where(F.col("persona_sk").isNotNull()).groupBy("persona_sk").agg(F.count("*").alias("_n"))
    lost = people.join(shuffled(star.persona.select("persona_sk")), "persona_sk", "left_anti")
    return _long(lost.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan")), "fact_caracteristicas",
                 [("persona_sk", "orphan", "orphan")])


def quality_report(star: Star) -> DataFrame:
    """Null, range, orphan, duplicate-key and repeated-row counts over the raw tables.

    Null and range counts need no shuffle; fixed dimensions are broadcast for the
    orphan counts, and only counts per person meet the person dimension.
    """
    parts: list[DataFrame] = []
    fact = star.fact
    fixed_keys = [key for key in FACT_FOREIGN_KEYS if key != "persona_sk"]
    fact_checked = _with_key_presence(fact, star, fixed_keys)
    aggs, specs = [], []
    for c in fact.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        specs.append((c, "null", f"null__{c}"))
    for c in (*INDICATORS, "es_pobre_ipm"):
        aggs.append(F.count_if(_not_binary(c)).alias(f"range__{c}"))
        specs.append((c, "range", f"range__{c}"))
    aggs.append(F.count_if(_outside("ipm_score", 0, 15)).alias("range__ipm_score"))
    specs.append(("ipm_score", "range", "range__ipm_score"))
    for key in fixed_keys:
        aggs.append(F.count_if(F.col(key).isNotNull() & F.col(f"_has_{key}").isNull()).alias(f"orphan__{key}"))
        specs.append((key, "orphan", f"orphan__{key}"))
    parts += [_long(fact_checked.agg(*aggs), "fact_caracteristicas", specs), _person_orphans(star)]

    persona = star.persona
    p_aggs = [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in persona.columns]
    p_specs = [(c, "null", f"null__{c}") for c in persona.columns]
    p_aggs.append(F.count_if(_outside("edad", 0, 120)).alias("range__edad"))
    p_specs.append(("edad", "range", "range__edad"))
    parts.append(_long(persona.agg(*p_aggs), "dim_persona", p_specs))
    parts += [_repeats(getattr(star, attr), table) for table, attr in SIX_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checked_fact(star: Star) -> DataFrame:
    """Every fact delivery with ``_reasons``: the array of (reason, column_name) it fails.

    A null value never fails. An empty array means the delivery is clean.
    """
    fact = star.fact
    checked = _with_key_presence(fact, star, FACT_FOREIGN_KEYS)
    first_bad_flag = F.coalesce(*[F.when(_not_binary(c), F.lit(c)) for c in INDICATORS])
    reasons = [
        F.when(first_bad_flag.isNotNull(), F.struct(F.lit("flag_range").alias("reason"),
                                                    first_bad_flag.alias("column_name"))),
        F.when(_outside("ipm_score", 0, 15), F.struct(F.lit("score_range").alias("reason"),
                                                      F.lit("ipm_score").alias("column_name"))),
        F.when(_not_binary("es_pobre_ipm"), F.struct(F.lit("poor_range").alias("reason"),
                                                     F.lit("es_pobre_ipm").alias("column_name"))),
    ]
    for key in FACT_FOREIGN_KEYS:
        dim = key[: -len("_sk")]
        orphan = F.col(key).isNotNull() & F.col(f"_has_{key}").isNull()
        reasons.append(F.when(orphan, F.struct(F.lit(f"orphan_{dim}").alias("reason"),
                                               F.lit(key).alias("column_name"))))
    reasons.append(F.when(F.col("fecha_carga") < F.col("fecha_encuesta"),
                          F.struct(F.lit("load_before_survey").alias("reason"),
                                   F.lit("fecha_carga").alias("column_name"))))
    return checked.select(*fact.columns, F.filter(F.array(*reasons), lambda r: r.isNotNull())
                          .alias("_reasons"))


def failure_rows(checked: DataFrame) -> DataFrame:
    """One row per failing delivery and reason; identical repeated deliveries give one row."""
    return checked.where(F.size("_reasons") > 0).select(
        "persona_fact_sk", "fecha_carga", F.inline("_reasons")).dropDuplicates(
        ["persona_fact_sk", "fecha_carga", "reason"])


def fact_failures(star: Star) -> tuple[DataFrame, DataFrame]:
    """(failures, clean rows) of the fact deliveries."""
    checked = checked_fact(star)
    return failure_rows(checked), checked.where(F.size("_reasons") == 0).drop("_reasons")


__all__ = ["quality_report", "checked_fact", "failure_rows", "fact_failures"]

"""Poverty profiles: people, poor, mean score and poverty rate per group.

One general operator, ``poverty_profile``, serves every "by X" report; the
per-report functions only choose the grouping columns and the rate form.
Aggregation is a plain ``groupBy().agg()``, so Spark combines partial sums on
each map task before the shuffle; a group holding a large share of the rows
(a capital city, an urban zone) costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.functions.columns import capitalized, mean_half_up, pct_half_up, valid_flag
from ipmlens.plans.star import shuffled
from ipmlens.spec import POOR_FLAG, SCORE

RATIO = "ratio"  # poor * 100 / records
MEAN = "mean"  # mean of the non-null poverty flags * 100


def poverty_measures(rate_form: str = RATIO, rate_digits: int = 2,
                     score_digits: int = 2) -> list[Column]:
    """Aggregate expressions: people, poor, avg_score and rate."""
    poor = F.sum(POOR_FLAG)
    if rate_form == RATIO:
        rate = pct_half_up(poor, F.count(F.lit(1)), rate_digits)
    elif rate_form == MEAN:
        rate = pct_half_up(poor, F.count(POOR_FLAG), rate_digits)
    else:
        raise ValueError(f"unknown rate form {rate_form!r}")
    return [
        F.count(F.lit(1)).alias("people"),
        poor.cast("long").alias("poor"),
        mean_half_up(SCORE, score_digits).alias("avg_score"),
        rate.alias("rate"),
    ]


def poverty_profile(records: DataFrame, keys: Sequence[str | Column],
                    rate_form: str = RATIO, rate_digits: int = 2,
                    columns: Sequence[str] = ("people", "poor", "avg_score", "rate")) -> DataFrame:
    """People, poor, mean score and rate per combination of ``keys``.

    Null key values form their own group, as SQL grouping does.
    """
    agg = records.groupBy(*keys).agg(*poverty_measures(rate_form, rate_digits))
    names = [k if isinstance(k, str) else agg.columns[i] for i, k in enumerate(keys)]
    return agg.select(*names, *columns)


def poverty_by_department(records: DataFrame) -> DataFrame:
    return poverty_profile(records, ["nom_departamento"])


def poverty_by_zone(records: DataFrame) -> DataFrame:
    return poverty_profile(records, ["zona_desc"])


def poverty_by_education(records: DataFrame) -> DataFrame:
    return poverty_profile(records, ["nivel_educativo"], columns=("people", "avg_score", "rate"))


def poverty_by_year(records: DataFrame) -> DataFrame:
    return poverty_profile(records, ["anio"], columns=("people", "poor", "rate", "avg_score"))


def poverty_by_activity(records: DataFrame) -> DataFrame:
    """People, poor and mean-based rate per non-null activity."""
    kept = records.where(F.col("actividad_economica").isNotNull())
    return poverty_profile(kept, ["actividad_economica"], rate_form=MEAN,
                           columns=("people", "poor", "rate"))


def poverty_by_sex(records: DataFrame) -> DataFrame:
    """Profile per sex, with case and stray-space variants merged."""
    return poverty_profile(records.withColumn("sexo", capitalized("sexo")), ["sexo"])


def class_distribution(records: DataFrame) -> DataFrame:
    return records.groupBy("grupo_desc", "clasificacion_desc").agg(F.count(F.lit(1)).alias("people"))


def activity_by_pension(records: DataFrame) -> DataFrame:
    return records.groupBy("actividad_economica", "cotiza_pension").agg(
        F.count(F.lit(1)).alias("people"))


def ranked_top(profile: DataFrame, order: Sequence[Column], k: int,
               rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows of a small aggregate, with a 1-based rank.

    The limit runs as ``TakeOrderedAndProject`` (a bounded heap per task), so
    only ``k`` rows per task reach the final merge; the rank is then numbered
    over those ``k`` rows only.
    """
    top = profile.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_municipalities(records: DataFrame, k: int = 10) -> DataFrame:
    """Municipality and department pairs with the highest rounded mean score."""
    prof = poverty_profile(records, ["nom_municipio", "nom_departamento"],
                           columns=("people", "avg_score", "rate"))
    order = [F.col("avg_score").desc_nulls_last(), F.col("nom_municipio").asc_nulls_last(),
             F.col("nom_departamento").asc_nulls_last()]
    return ranked_top(prof, order, k).select(
        "rank", "nom_municipio", "nom_departamento", "people", "avg_score", "rate")


def person_profile(records: DataFrame, persons: DataFrame, keys: Sequence[str | Column],
                   rate_form: str = RATIO, rate_digits: int = 2,
                   columns: Sequence[str] = ("people", "poor", "avg_score", "rate")) -> DataFrame:
    """``poverty_profile`` over person attributes, aggregating records per person first.

    Records are summed per ``persona_sk`` (partial sums combined on each map
    task), so the join with the person dimension moves one row per person
    instead of one per record, and a person with very many records costs
    one partial row per task: the join has no hot key. Records whose person
    is missing from the dimension keep null attributes (a left join).
    ``keys`` are expressions over the person columns.
    """
    per_person = records.groupBy("persona_sk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(POOR_FLAG).alias("_poor"),
        F.count(POOR_FLAG).alias("_poor_n"),
        F.sum(SCORE).alias("_score"),
        F.count(SCORE).alias("_score_n"),
    )
    joined = per_person.join(shuffled(persons), "persona_sk", "left")
    agg = joined.groupBy(*keys).agg(
        F.sum("_n").alias("people"),
        F.sum("_poor").cast("long").alias("poor"),
        F.sum("_poor_n").alias("_poor_n"),
        F.try_divide(F.sum("_score"), F.sum("_score_n")).alias("_mean"),
    )
    den = F.col("people") if rate_form == RATIO else F.col("_poor_n")
    out = agg.select("*", F.round("_mean", 2).alias("avg_score"),
                     pct_half_up(F.col("poor"), den, rate_digits).alias("rate"))
    names = [k if isinstance(k, str) else out.columns[i] for i, k in enumerate(keys)]
    return out.select(*names, *columns)


def segment_profile(records: DataFrame, segment_col: str, indicators: Sequence[str] = ("I1", "I2", "I3", "I4", "I5"),
                    digits: int = 3) -> DataFrame:
    """Per segment (stored or fitted): size, mean score, share poor (2 dp) and mean of the
    given indicators (stray flag values ignored); null segments are left out."""
    recs = records.where(F.col(segment_col).isNotNull())
    return recs.groupBy(F.col(segment_col).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"),
        mean_half_up(SCORE, 2).alias("mean_score"),
        pct_half_up(F.sum(POOR_FLAG), F.count(POOR_FLAG), 2).alias("pct_poor"),
        *[F.round(F.avg(valid_flag(c)), digits).alias(f"avg_{c}") for c in indicators],
    )


def segment_group_counts(records: DataFrame, segment_col: str, group_col: str = "grupo_desc") -> DataFrame:
    """Records per segment and official group that occur (null group kept, null segment left out)."""
    return (records.where(F.col(segment_col).isNotNull())
            .groupBy(F.col(segment_col).alias("cluster"), group_col)
            .agg(F.count(F.lit(1)).alias("n")))

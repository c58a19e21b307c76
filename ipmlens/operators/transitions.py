"""Moves into and out of poverty between a person's consecutive surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.functions.columns import pct_half_up, utc_day
from ipmlens.spec import POOR_FLAG, RECORD_KEY, SURVEY_TS


def poverty_moves(records: DataFrame) -> DataFrame:
    """One row (``from_year``, ``to_year``, ``from_poor``, ``to_poor``) per record that another one follows.

    Records without a known poverty flag are left out. A person with very many
    records would fill one task if ordered as a whole, so records are first
    ordered within each person's survey month; the first and last record of
    every month are then enough to link the months.
    """
    day = utc_day(SURVEY_TS)
    known = records.where(F.col(POOR_FLAG).isin(0, 1)).select(
        "persona_sk", (F.year(day) * 12 + F.month(day) - 1).alias("month"), SURVEY_TS, RECORD_KEY,
        F.col(POOR_FLAG).alias("poor"))
    in_month = Window.partitionBy("persona_sk", "month").orderBy(SURVEY_TS, RECORD_KEY)
    ordered = known.withColumn("next_poor", F.lead("poor").over(in_month)).withColumn(
        "is_first", F.lag("poor").over(in_month).isNull())
    year = F.floor(F.col("month") / 12).cast("int")
    within = ordered.where(F.col("next_poor").isNotNull()).select(
        year.alias("from_year"), year.alias("to_year"), F.col("poor").alias("from_poor"),
        F.col("next_poor").alias("to_poor"))
    across = Window.partitionBy("persona_sk").orderBy(SURVEY_TS, RECORD_KEY)
    edges = ordered.where(F.col("next_poor").isNull() | F.col("is_first")).select(
        "persona_sk", "month", SURVEY_TS, RECORD_KEY, "poor").withColumn(
        "next", F.lead(F.struct("month", "poor")).over(across))
    between = edges.where(F.col("next.month") != F.col("month")).select(
        year.alias("from_year"), F.floor(F.col("next.month") / 12).cast("int").alias("to_year"),
        F.col("poor").alias("from_poor"), F.col("next.poor").alias("to_poor"))
    return within.unionByName(between)


def move_shares(moves: DataFrame) -> DataFrame:
    """Moves per kind, and their share among those from the same state between the same years."""
    counts = moves.groupBy("from_year", "to_year", "from_poor", "to_poor").agg(F.count("*").alias("moves"))
    alike = Window.partitionBy("from_year", "to_year", "from_poor")
    return counts.withColumn("share", pct_half_up("moves", F.sum("moves").over(alike), 2))

"""Poverty measures on every combination of a few dimensions, subtotals included."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipmlens.functions.columns import pct_half_up
from ipmlens.spec import POOR_FLAG, SCORE


#: Accuracy of the stored score summaries: ranks are off by about 0.3% of a slice at most.
SKETCH_SIZE = 1000


def _level(dimensions: Mapping[str, str]) -> Column:
    """Name of a cube row's subset of dimensions, from its grouping id in ``outside``."""
    names, levels = list(dimensions), []
    for outside in range(1 << len(names)):
        inside = [n for i, n in enumerate(names) if not outside >> (len(names) - 1 - i) & 1]
        levels += [F.lit(outside).cast("long"), F.lit("+".join(inside) or "total")]
    return F.create_map(*levels)[F.col("outside").cast("long")]


def score_summaries(records: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Count, sum, range and a quantile sketch of the scores in every finest cell of ``dimensions``.

    Summaries of cells merge into that of any slice, so box plots need no records.
    """
    score = F.col(SCORE).cast("double")
    return records.where(score.isNotNull()).groupBy(*dimensions.values()).agg(
        F.count("*").alias("n"), F.sum(score).alias("total"), F.min(score).alias("lowest"), F.max(score).alias("highest"),
        F.kll_sketch_agg_double(score, SKETCH_SIZE).alias("sketch"))


def boxplot_cube(summaries: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Box plots of every subset of ``dimensions`` (as in ``measure_cube``) from stored ``score_summaries``."""
    cols = list(dimensions.values())
    slices = summaries.cube(*cols).agg(
        F.grouping_id().alias("outside"), F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")).where("n > 0")
    boxes = slices.withColumns({name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
                                for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return boxes.select(
        _level(dimensions).alias("level"), *cols, "n", (F.col("total") / F.col("n")).alias("mean"), "q1", "median", "q3",
        F.greatest("lowest", F.col("q1") - reach).alias("whisker_low"),
        F.least("highest", F.col("q3") + reach).alias("whisker_high"))


def measure_cube(records: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """People, poor, mean score and rate for every subset of ``dimensions`` (short name -> column).

    ``level`` names the subset, ``total`` for none. A null attribute is a value
    of its own; dimensions outside the subset are null too, and ``level`` tells
    the two apart. Records are summed to the finest cells first, so only those
    are repeated for the subtotals. Scores are summed as decimals: a mean on a half step
    rounds up whatever the order of the rows.
    """
    cols = list(dimensions.values())
    cells = records.groupBy(*cols).agg(
        F.count("*").alias("people"), F.sum(POOR_FLAG).alias("poor"),
        F.sum(F.col(SCORE).cast("decimal(18,8)")).alias("score"), F.count(SCORE).alias("scored"))
    totals = cells.cube(*cols).agg(
        F.grouping_id().alias("outside"), F.sum("people").alias("people"),
        F.coalesce(F.sum("poor"), F.lit(0)).cast("long").alias("poor"),
        F.sum("score").alias("score"), F.sum("scored").alias("scored"))
    return totals.select(
        _level(dimensions).alias("level"), *cols, "people", "poor",
        F.round(F.try_divide("score", "scored"), 2).cast("double").alias("avg_score"),
        pct_half_up("poor", "people", 2).alias("rate"))

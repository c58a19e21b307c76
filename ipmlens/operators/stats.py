"""Distributions: box plots, outliers, histograms and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.functions.columns import pct_half_up
from ipmlens.plans.star import bounded_broadcast


def boxplot_stats(records: DataFrame, group_col: str, measure: str) -> DataFrame:
    """Quartiles (linear interpolation), mean and clamped whiskers per group.

    ``percentile`` is exact: its buffer keeps one counter per distinct value,
    so memory follows the number of distinct scores, not of records, and the
    partial buffers are merged after the shuffle like any other aggregate.
    Groups with no non-null value are omitted.
    """
    x = F.col(measure)
    stats = records.where(x.isNotNull()).groupBy(group_col).agg(
        F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"),
        F.avg(x).alias("mean"),
        F.min(x).alias("_min"),
        F.max(x).alias("_max"),
    )
    q1, med, q3 = (F.col("_q")[i] for i in range(3))
    iqr = q3 - q1
    return stats.select(
        group_col,
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), "mean",
        F.greatest(F.col("_min"), q1 - 1.5 * iqr).alias("whisker_low"),
        F.least(F.col("_max"), q3 + 1.5 * iqr).alias("whisker_high"),
    )


def fence_outliers(records: DataFrame, group_col: str, measure: str, key: str,
                   max_groups: int) -> DataFrame:
    """Records strictly outside their group's 1.5 x IQR fences, with the side.

    The fences hold one row per group; they are broadcast only when the number
    of groups is bounded by ``max_groups`` (the size of the group dimension).
    """
    x = F.col(measure)
    fences = records.where(x.isNotNull()).groupBy(group_col).agg(
        F.percentile(x, [0.25, 0.75]).alias("_q"))
    fences = fences.select(
        group_col,
        (F.col("_q")[0] - 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("_low"),
        (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("_high"),
    )
    joined = records.where(x.isNotNull()).join(bounded_broadcast(fences, max_groups), group_col)
    side = F.when(x < F.col("_low"), "low").when(x > F.col("_high"), "high")
    return joined.select(key, group_col, measure, side.alias("side")).where(F.col("side").isNotNull())


def histogram(values: DataFrame, col: str, width: int, low: int, high: int, bins_df: DataFrame) -> DataFrame:
    """Counts in fixed-width bins of ``col`` within [low, high] with shares (2 dp).

    ``bins_df`` holds the bin starts (``bin_start``); a bin with nobody gets 0.
    The top edge ``high`` falls in the last bin.
    """
    x = F.col(col)
    last = ((high - low) // width) * width + low
    if (high - low) % width == 0:
        last -= width
    start = F.least(F.floor((x - low) / width) * width + low, F.lit(last)).cast("int")
    counts = values.where((x >= low) & (x <= high)).groupBy(start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("people"))
    # One row per bin: the bin table is as small as the histogram itself.
    joined = F.broadcast(bins_df).join(counts, "bin_start", "left").select(
        "bin_start", F.coalesce("people", F.lit(0)).cast("long").alias("people"))
    # One row per bin, so the total over all bins is a window over a handful of rows.
    total = F.sum("people").over(Window.partitionBy())
    return joined.select("bin_start", "people", pct_half_up(F.col("people"), total, 2).alias("share"))

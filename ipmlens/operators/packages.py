"""Packages of deprivations: which few to remove so that most people leave poverty."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.spec import INDICATORS

#: Deprivations from which on a person counts as poor.
POOR_FROM = 5


def _bit(indicator: int) -> int:
    return 1 << (len(INDICATORS) - 1 - indicator)


def best_packages(records: DataFrame, by: Sequence[str], poor_from: int = POOR_FROM) -> DataFrame:
    """Per group, the three indicators whose removal lifts most poor records: ``poor``, ``package``, ``lifted``.

    ``records`` has the flags as a number in ``bits`` (see ``selection.as_bits``). A person with ``d``
    deprivations is lifted when the package holds at least ``d - poor_from + 1`` of them, so only
    three values of ``d`` matter. The number lifted by a package is a signed sum over its
    non-empty subsets of how many people have the whole subset. Records are therefore
    counted per subset (575 at most in a group), and packages are put together from those counts.
    At a tie the package with more flags among the poor wins, then the one with the lower indicators.
    """
    subsets = [c for size in (1, 2, 3) for c in combinations(range(len(INDICATORS)), size)]
    # Weight of a person who has all of a subset, by the subset's size and the excess of deprivations.
    weight = {(1, 0): 1, (2, 0): -1, (3, 0): 1, (2, 1): 1, (3, 1): -2, (3, 2): 1}
    excess = F.bit_count("bits") - poor_from
    poor = records.where(excess >= 0).groupBy(*by, "bits").agg(F.count("*").alias("n")).withColumn("excess", excess)
    size_weights = [F.struct(F.lit(i).alias("subset"), F.lit(sum(map(_bit, c))).alias("mask"),
                             F.array(*[F.lit(weight.get((len(c), e), 0)) for e in range(3)]).alias("weights"))
                    for i, c in enumerate(subsets)]
    held = F.filter(F.array(*size_weights), lambda t: (t["mask"].bitwiseAND(F.col("bits")) == t["mask"]) & (
        (t["subset"] < len(INDICATORS)) | (F.col("excess") < 3)))
    counts = poor.select(*by, "n", "excess", F.explode(held).alias("t")).groupBy(*by, F.col("t.subset").alias("subset")).agg(
        F.sum(F.col("n") * F.coalesce(F.get("t.weights", F.col("excess")), F.lit(0))).alias("lifted"),
        F.sum(F.when(F.col("t.subset") < len(INDICATORS), F.col("n")).otherwise(0)).alias("flags"))

    packages = list(combinations(range(len(INDICATORS)), 3))
    members = records.sparkSession.createDataFrame(
        [(subsets.index(part), *[-(i + 1) for i in p], "+".join(INDICATORS[i] for i in p))
         for p in packages for size in (1, 2, 3) for part in combinations(p, size)],
        "subset int, a int, b int, c int, package string")
    # 3,185 pairs of a package and one of its subsets.
    totals = counts.join(F.broadcast(members), "subset").groupBy(*by, "a", "b", "c", "package").agg(
        F.sum("lifted").alias("lifted"), F.sum("flags").alias("flags"))
    best = totals.groupBy(*by).agg(F.max(F.struct("lifted", "flags", "a", "b", "c", "package")).alias("best"))
    sizes = poor.groupBy(*by).agg(F.sum("n").alias("poor"))
    return sizes.join(best, list(by)).select(*by, "poor", "best.package", "best.lifted")

"""Sets of deprivations that occur together more often than a given share of people."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.functions.columns import pct_half_up
from ipmlens.spec import INDICATORS


def frequent_combinations(patterns: DataFrame, min_share: Fraction = Fraction(1, 20),
                          cols: Sequence[str] = INDICATORS) -> DataFrame:
    """Sets of two or more indicators that at least ``min_share`` of the people have in common.

    ``patterns`` holds the distinct flag patterns with their ``weight`` in
    people. Every pattern counts for all subsets of its deprivations. An
    indicator below ``min_share`` cannot be part of a frequent set, so it is
    left out first. ``lift`` compares a set's share with the product of its
    members' own shares: above 1 they meet more often than by chance.
    """
    row = patterns.agg(F.sum("weight").alias("_n"),
                       *[F.sum(F.col(c) * F.col("weight")).alias(c) for c in cols]).first()
    total = row["_n"] or 0
    share = {c: row[c] / total for c in cols if total and row[c] * min_share.denominator >= total * min_share.numerator}
    if len(share) < 2:
        share = dict.fromkeys(cols[:2], 1.0)  # no set can qualify; the filter below leaves nothing
    held = F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in share]))
    subsets = F.aggregate(held, F.array(F.array().cast("array<string>")), lambda sets, code: F.concat(
        sets, F.transform(sets, lambda s: F.concat(s, F.array(code)))))
    people = patterns.select("weight", F.explode(subsets).alias("codes")).where(F.size("codes") >= 2).groupBy(
        "codes").agg(F.sum("weight").alias("people"))
    frequent = people.where(F.col("people") * min_share.denominator >= F.lit(total * min_share.numerator))
    own = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    by_chance = F.aggregate("codes", F.lit(1.0), lambda product, code: product * own[code])
    return frequent.select(
        F.array_join("codes", "+").alias("combination"), F.size("codes").alias("size"), "people",
        pct_half_up("people", F.lit(total), 2).alias("support"),
        (F.col("people") / F.lit(float(total)) / by_chance).alias("lift"))

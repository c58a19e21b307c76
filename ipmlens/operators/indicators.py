"""Reports over the fifteen-indicator block.

Every report first counts records per distinct flag pattern (a small,
map-side combined aggregate), then reshapes only that pattern table to long
form with ``unpivot``. The record set is never exploded fifteen-fold, and no
report needs one aggregate expression per indicator or indicator pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.functions.columns import label_slug, pct_half_up, severity_level, signed_gap_text, valid_flag
from ipmlens.spec import INDICATORS, RURAL, URBAN


def _number(code: str) -> int:
    return int(code[1:])


def flag_counts(records: DataFrame, keys: Sequence[str] = (),
                indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Per key values and indicator: records with the flag equal to 1 (``ones``) and
    records with a valid 0/1 flag (``valid``).

    Records are first counted per distinct flag pattern (and key values), a
    hash aggregate combined on each map task, so only the small pattern table
    is reshaped to long form: the record set is never exploded fifteen-fold.
    """
    keys = list(keys)
    inds = list(indicators)
    flags = records.select(*keys, *[valid_flag(c).alias(c) for c in inds])
    patterns = flags.groupBy(*keys, *inds).agg(F.count(F.lit(1)).alias("_w"))
    long = patterns.unpivot([*keys, "_w"], inds, "codigo", "v")
    return long.groupBy(*keys, "codigo").agg(
        F.coalesce(F.sum(F.when(F.col("v") == 1, F.col("_w"))), F.lit(0)).cast("long").alias("ones"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("_w"))), F.lit(0)).cast("long").alias("valid"),
    )


def indicator_totals(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Records with each catalogue indicator equal to 1, ranked by total then ``orden``."""
    long = flag_counts(records).select("codigo", F.col("ones").alias("total"))
    joined = catalogue.select("codigo", "etiqueta", "orden").join(long, "codigo", "left")
    joined = joined.withColumn("total", F.coalesce("total", F.lit(0)).cast("long"))
    # At most one row per catalogue entry: a window with no partition is bounded here.
    w = Window.orderBy(F.col("total").desc(), F.col("orden").asc())
    return joined.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "codigo", "etiqueta", "total", "rank")


def indicator_profile(records: DataFrame, catalogue: DataFrame, zone_col: str = "tipo",
                      indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Per catalogue indicator: people affected and overall, urban and rural prevalence (1 dp)."""
    cells = flag_counts(records, [zone_col], indicators)

    def within(kind: str, col: str):
        return F.sum(F.when(F.col(zone_col) == kind, F.col(col)).otherwise(F.lit(0)))

    stats = cells.groupBy("codigo").agg(
        F.sum("ones").alias("affected"), F.sum("valid").alias("n"),
        within(URBAN, "ones").alias("affected_u"), within(URBAN, "valid").alias("n_u"),
        within(RURAL, "ones").alias("affected_r"), within(RURAL, "valid").alias("n_r"),
    ).select(
        "codigo",
        F.col("affected").cast("long").alias("affected"),
        pct_half_up("affected", "n", 1).alias("prevalence"),
        pct_half_up("affected_u", "n_u", 1).alias("urban"),
        pct_half_up("affected_r", "n_r", 1).alias("rural"),
    )
    cat = catalogue.select("codigo", "etiqueta", "dimension")
    return cat.join(stats, "codigo", "left").select(
        "codigo", "etiqueta", "dimension", label_slug("dimension").alias("slug"),
        F.coalesce("affected", F.lit(0)).cast("long").alias("affected"),
        "prevalence", "urban", "rural")


def indicator_level(profile: DataFrame) -> DataFrame:
    """Prevalence level for filtering: alta > 50, media > 20, baja > 10, else muy baja."""
    return profile.select(
        "codigo", "dimension", "prevalence",
        severity_level("prevalence", [50, 20, 10], ["alta", "media", "baja", "muy baja"]).alias("level"),
    )


def indicator_zone_gap(profile: DataFrame) -> DataFrame:
    """Signed rural-minus-urban gap per indicator, its band and a bar scaled to the largest gap."""
    gap = profile.select(
        "codigo", "urban", "rural", F.round(F.col("rural") - F.col("urban"), 1).alias("gap"))
    gap = gap.withColumn("abs_gap", F.abs("gap"))
    # One row per indicator, so the global maximum runs over fifteen rows.
    largest = F.max("abs_gap").over(Window.partitionBy())
    # Gaps have one decimal; in tenths the division is exact.
    tenths, most = (F.round(x * 10).cast("long") for x in (F.col("abs_gap"), largest))
    bar = pct_half_up(tenths, most, 1)
    return gap.select(
        "codigo", "urban", "rural", "gap", "abs_gap",
        signed_gap_text("gap").alias("gap_text"),
        severity_level("abs_gap", [20, 10], ["alta", "media", "baja"]).alias("band"),
        bar.alias("bar"),
    )


def indicator_by_group(records: DataFrame, group_col: str = "grupo_desc",
                       indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Prevalence (%, 1 dp) of each indicator within each group, long form."""
    cells = flag_counts(records, [group_col], indicators)
    return cells.select("codigo", group_col, pct_half_up("ones", "valid", 1).alias("prevalence"))


def segment_indicator_means(records: DataFrame, segment_col: str, digits: int = 3,
                            indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Mean of each valid flag per segment, long form (radar chart input)."""
    cells = flag_counts(records.where(F.col(segment_col).isNotNull()), [segment_col], indicators)
    mean = F.when(F.col("valid") > 0, F.col("ones") / F.col("valid"))
    return cells.select(segment_col, "codigo", F.round(mean, digits).alias("mean"))


def _pearson(n: Column, sa: Column, sb: Column, sab: Column, saa: Column, sbb: Column) -> Column:
    """Pearson correlation from raw moments; null for fewer than two rows or a constant side."""
    d = "decimal(38,0)"
    n, sa, sb, sab, saa, sbb = (x.cast(d) for x in (n, sa, sb, sab, saa, sbb))
    cov = n * sab - sa * sb
    va = n * saa - sa * sa
    vb = n * sbb - sb * sb
    ok = (n >= 2) & (va > 0) & (vb > 0)
    return F.when(ok & n.isNotNull(), cov.cast("double") / F.sqrt(va.cast("double") * vb.cast("double")))


def indicator_correlation(records: DataFrame, group_col: str | None = None,
                          indicators: Sequence[str] = INDICATORS, digits: int = 3,
                          include_mirror: bool = True) -> DataFrame:
    """Pearson correlation of every indicator pair over rows where both flags are valid.

    Three steps, all plain DataFrame operations:

    1. Count records per distinct combination of (valid or null) flags: a
       hash aggregate with map-side combining whose output is bounded by the
       number of flag patterns, not by the number of records.
    2. Reshape each pattern into its indicator pairs with two ``unpivot``
       steps (code-generated expands, no per-row arrays) and sum the
       weighted moments n, sum a, sum b, sum ab per pair. Flags are 0/1, so
       a flag's square is the flag.
    3. Turn the moments into correlations; with ``include_mirror`` each
       (a, b) row is also written as (b, a), and the diagonal is included.
    """
    keys = [group_col] if group_col else []
    inds = list(indicators)
    flags = records.select(*keys, *[valid_flag(c).alias(c) for c in inds])
    patterns = flags.groupBy(*keys, *inds).agg(F.count(F.lit(1)).alias("_w"))
    second = [f"_b_{c}" for c in inds]
    firsts = patterns.select(*keys, "_w", *[F.col(c).alias(b) for c, b in zip(inds, second)], *inds)
    by_a = firsts.unpivot([*keys, "_w", *second], inds, "codigo_a", "va")
    by_pair = by_a.unpivot([*keys, "_w", "codigo_a", "va"], second, "_b", "vb")
    position = F.create_map(*[x for i, c in enumerate(inds) for x in (F.lit(c), F.lit(i))])
    code_b = F.substring(F.col("_b"), 4, 1 << 20)
    pos_a, pos_b = position[F.col("codigo_a")], position[code_b]
    keep = pos_a <= pos_b if include_mirror else pos_a < pos_b
    pairs = by_pair.where(keep).select(*keys, "_w", "codigo_a", code_b.alias("codigo_b"), "va", "vb")
    # Every pattern emits every pair, so each pair of each group is present
    # even when no row has both flags valid (its moments are then null).
    w = F.when(F.col("va").isNotNull() & F.col("vb").isNotNull(), F.col("_w"))
    moments = pairs.groupBy(*keys, "codigo_a", "codigo_b").agg(
        F.sum(w).alias("n"), F.sum(w * F.col("va")).alias("sa"),
        F.sum(w * F.col("vb")).alias("sb"), F.sum(w * F.col("va") * F.col("vb")).alias("sab"))
    corr = F.round(_pearson(F.col("n"), F.col("sa"), F.col("sb"), F.col("sab"),
                            F.col("sa"), F.col("sb")), digits)
    out = moments.select(*keys, "codigo_a", "codigo_b", corr.alias("corr"))
    if not include_mirror:
        return out
    both_ways = F.array(
        F.struct(F.col("codigo_a").alias("a"), F.col("codigo_b").alias("b")),
        F.struct(F.col("codigo_b").alias("a"), F.col("codigo_a").alias("b")))
    mirrored = out.select(*keys, "corr", F.explode(F.array_distinct(both_ways)).alias("_p"))
    return mirrored.select(*keys, F.col("_p.a").alias("codigo_a"), F.col("_p.b").alias("codigo_b"), "corr")


def label_pairs(corr: DataFrame, catalogue: DataFrame) -> DataFrame:
    labels = catalogue.select("codigo", "etiqueta")
    la = labels.select(F.col("codigo").alias("codigo_a"), F.col("etiqueta").alias("label_a"))
    lb = labels.select(F.col("codigo").alias("codigo_b"), F.col("etiqueta").alias("label_b"))
    return corr.join(la, "codigo_a", "left").join(lb, "codigo_b", "left").select(
        "codigo_a", "codigo_b", "label_a", "label_b", "corr")


def top_indicator(indicators: Sequence[str] = INDICATORS) -> tuple[Column, Column]:
    """Aggregates giving the indicator with most flags equal to 1 (ties to the lower
    number) and that count."""
    best = F.greatest(*[
        F.struct(F.count_if(F.col(c) == 1).alias("n"), F.lit(-_number(c)).alias("neg"),
                 F.lit(c).alias("code"))
        for c in indicators
    ])
    return best.getField("code"), best.getField("n")
